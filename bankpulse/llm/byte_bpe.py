"""Byte-level BPE encoding and decoding with a local rank file.

Token ids travel as binary columns: unsigned 32-bit integers, lowest byte first.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern that the rank files' vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 100_000
#: Between a word character and a blank the split pattern always has a boundary.
_SAFE = re.compile(r"\w(?=[ \n])")
#: A run of white space on which the split pattern's look-ahead would exhaust the stack.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """A tokenizer without special tokens from the lines of a rank file."""
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("local_ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text only where encoding the pieces gives the ids of the whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size - 1)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode_text(text: str | None, encoder: tiktoken.Encoding) -> bytes:
    """Token ids of a whole text of any length, as bytes.

    The split pattern takes a run of white space as one match, less its last character if text
    follows. Very long runs are cut out by that rule and encoded without the pattern.
    """
    text, found, start = text or "", [], 0
    for run in _LONG_BLANK.finditer(text):
        found += map(encoder.encode_ordinary, safe_pieces(text[start : run.start()]))
        start = run.end() - (run.end() < len(text))
        found.append(encoder._encode_single_piece(text[run.start() : start]))
    found += map(encoder.encode_ordinary, safe_pieces(text[start:]))
    return np.concatenate([np.asarray(ids, "<u4") for ids in found]).tobytes()


def decode_ids(ids: bytes, encoder: tiktoken.Encoding) -> bytes:
    """The bytes behind the ids; a token may end inside a character, so this is no string."""
    return encoder.decode_bytes(np.frombuffer(ids, "<u4").tolist())


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole ``text``: ``doc`` (the input row), ``token_ids`` (binary), ``n_tokens``.

    NULL and empty texts have no tokens. Strings that look like special tokens are plain text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoding(shared.value)
        for texts in batches:
            yield pd.Series([encode_text(t, encoder) for t in texts], dtype=object)

    rows = docs.select(F.struct("*").alias("doc")).withColumn("token_ids", encode("doc.text"))
    return rows.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; NULL ids give empty bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoding(shared.value)
        for ids in batches:
            yield pd.Series([decode_ids(i or b"", encoder) for i in ids], dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))
