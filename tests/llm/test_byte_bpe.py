"""Encoding in pieces gives the ids of the whole text, and decoding its bytes."""

import random

import numpy as np
import pytest

from bankpulse.llm import byte_bpe

TEXTS = [
    None, "", " ", "a", "It's  fine,\n\n\tisn't it?  ", "naïve café – 東京都 🙂🙂 <|endoftext|>", "x" * 3000, " \n \n", "1 234_5   b",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_pieces_give_the_ids_of_the_whole(ranks):
    encoder, rng = byte_bpe.encoding(ranks), random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices("ab'st Zé_7 \n\t .,!東", k=rng.randint(0, 300)))
        pieces = list(byte_bpe.safe_pieces(text, 20))
        assert "".join(pieces) == text
        assert [i for p in pieces for i in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


def test_round_trip_of_every_row(spark, ranks):
    encoder = byte_bpe.encoding(ranks)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "token_ids int, text string")
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        text = row["doc"]["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == encoder.encode_ordinary(text)
        assert row["n_tokens"] == len(row["token_ids"]) // 4
        assert bytes(row["decoded"]).decode() == text


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "text string")
    assert byte_bpe.encode_documents(docs, ranks).collect() == []


def test_very_long_runs_of_blanks(ranks, monkeypatch):
    encoder = byte_bpe.encoding(ranks)
    for blank in (" ", "\t", "\n", "\r\n"):
        text = "a" + blank * 1_000_000 + "b " + blank * 1_000_000
        assert byte_bpe.decode_ids(byte_bpe.encode_text(text, encoder), encoder).decode() == text
    # The same cuts at runs that the library can encode give its ids.
    monkeypatch.setattr(byte_bpe, "_LONG_BLANK", byte_bpe.re.compile(byte_bpe._LONG_BLANK.pattern.replace("50000", "3")))
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices(["ab", " ", "\n", "'s", "\u3000", ".", "é"], [1, 4, 2, 1, 1, 1, 1], k=rng.randint(0, 60)))
        assert np.frombuffer(byte_bpe.encode_text(text, encoder), "<u4").tolist() == encoder.encode_ordinary(text)
