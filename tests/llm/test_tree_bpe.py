"""Encoding by halves gives the ids of the whole text, and decoding the text itself."""

import random

import pytest
from tokenizers import Tokenizer

from bankpulse.llm import tree_bpe
from bankpulse.llm.token_files import read_tokenizer

ALPHABETS = ["a", "ab", "ab'st Zé_7 \n\t .,!東", " \n", "'re sll", "$%&", "the is on re nation ", "x <|endoftext|>", "🙂é "]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


def plain(tokenizer, texts):
    library = Tokenizer.from_str(tokenizer)
    return [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]


def made_texts(rng, n, longest):
    for _ in range(n):
        parts = rng.choice(ALPHABETS)
        pieces = parts.split(" ") + [" "] if rng.random() < 0.5 else list(parts)
        yield "".join(rng.choices(pieces, k=rng.randint(0, longest)))


@pytest.mark.parametrize("part_bytes,window_bytes", [(8, 1), (50, 40), (300, 96)])
def test_halves_give_the_ids_of_the_whole(tokenizer, part_bytes, window_bytes):
    texts = list(made_texts(random.Random(part_bytes), 400, 900))
    found = tree_bpe.TreeEncoder(tokenizer, part_bytes, window_bytes)(texts)
    for text, ids, wanted in zip(texts, found, plain(tokenizer, texts)):
        assert ids.tolist() == wanted, repr(text[:200])


def test_very_long_runs(tokenizer):
    texts = [" " * 300_000, "a" * 100_000, "ab " * 100_000, "$" * 50_000 + "\n" * 50_000]
    found = tree_bpe.TreeEncoder(tokenizer)(texts)
    assert [ids.tolist() for ids in found] == plain(tokenizer, texts)


def test_round_trip_of_every_row(spark, tokenizer):
    texts = [None, "", " ", "It's  fine,\n\n\tisn't it?  ", "café 東京 🙂 <|endoftext|> on", "word, " * 5000, "", "it"]
    docs = spark.createDataFrame([(text, i, "x") for i, text in enumerate(texts)], "text string, token_ids int, doc string")
    found = tree_bpe.decode_documents(tree_bpe.encode_documents(docs, tokenizer), tokenizer).collect()
    assert len(found) == len(texts)
    wanted = plain(tokenizer, [text or "" for text in texts])
    for row in found:
        i = row["doc"]["token_ids"]
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (wanted[i], len(wanted[i]), texts[i] or "")


def test_empty_table(spark, tokenizer):
    docs = spark.createDataFrame([], "text string")
    assert tree_bpe.decode_documents(tree_bpe.encode_documents(docs, tokenizer), tokenizer).collect() == []
