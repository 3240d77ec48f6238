"""Simple-8b coding and token files: exact round trips."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bankpulse.llm import token_files
from bankpulse.session import fresh_work_path

TEXTS = [
    "two  blanks and\n a line", None, "", " ", "plain words go word by word", "  lead", "trail ", "é 東京 🙂 x y <|endoftext|>",
    "a b" * 500, "tab\t here \t there", "plain words go word by word", "it's they'll 12 345",
]


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.read_tokenizer()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.just(0), st.integers(0, 50_256), st.integers(0, 2**63)), max_size=200))
def test_packed_ids_come_back(ids):
    words, n_escapes = token_files.pack(np.array(ids, np.uint64))
    assert token_files.unpack(words, len(ids), n_escapes).tolist() == ids


def plain_ids(text, tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    return whole.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_gives_the_ids_of_the_whole(tokenizer):
    rng = random.Random(1)
    made = ["".join(rng.choices("ab'st Zé_7² \n\t .,!東\0\u3000-ǅ\u0301", k=rng.randint(0, 60))) for _ in range(2000)]
    texts = [*TEXTS, *made]
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    wanted = whole.encode_batch([text or "" for text in texts], add_special_tokens=False)
    # With room for few pieces, most are forgotten and learned again.
    for remembered in (10, 100_000):
        encoder = token_files.WordEncoder(tokenizer, remembered)
        found = [ids for start in range(0, len(texts), 300) for ids in encoder(pa.array(texts[start : start + 300], pa.string()))]
        assert len(found) == len(texts)
        for text, ids, plain in zip(texts, found, wanted):
            assert ids.tolist() == plain.ids, repr(text)


def test_files_hold_every_document_in_order(spark, tokenizer):
    rows = [(3 * (len(TEXTS) - i), t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tie int").repartition(5)
    path = fresh_work_path(spark, "token-test")
    token_files.write_token_files(docs, path, tokenizer)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows):
        ids = np.array([*plain_ids(text, tokenizer), token_files.END_ID], "<u4")
        assert found[doc_id]["start"] == start
        assert found[doc_id]["n_tokens"] == len(ids)
        assert found[doc_id]["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)
    assert len(found) == len(rows)


def test_no_ids_repeated_ids_and_no_rows(spark, tokenizer):
    docs = spark.createDataFrame([(None, "a"), (1, "b c"), (1, "b c"), (1, None)], "doc_id long, text string")
    for rows, n in ((docs, 4), (docs.limit(0), 0)):
        path = fresh_work_path(spark, "token-test")
        token_files.write_token_files(rows, path, tokenizer)
        found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
        assert len(found) == n
        assert [r["start"] for r in found] == np.cumsum([0, *[r["n_tokens"] for r in found]])[:n].tolist()
