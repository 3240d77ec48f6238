"""BPE encoding of long texts by halves that are joined again, and decoding.

A long text is halved until its parts are short, wherever the cuts fall. The parts are encoded
side by side. Then neighbours are joined level by level: a window around each join is encoded
again, and grows until it has a token in common with either side. From such a token on, the
window and the side agree for good, for two reasons:

* Where a byte-level tokenizer splits a text depends on a few characters around the place, all
  of them nearer than ``GUARD`` bytes. So a common token counts if it is that far from the ends.
* A sequence of tokens is the encoding of its bytes if that holds for every two neighbours: a
  merge across a border would happen in the pair alone as well. Each pair here comes from a side
  or from the window.

The ids are therefore those that the tokenizers library gives for the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankpulse.llm.token_files import WordEncoder

#: Bytes of a part that is encoded at once, and of a join's first window on either side.
PART_BYTES, WINDOW_BYTES = 4096, 96
GUARD = 32
#: Pieces of text that an encoder remembers; a second Python process decodes beside it.
REMEMBERED = 300_000
#: Characters, or ids, of all rows that are worked on together.
ROWS_SIZE = 1_200_000


class Part(NamedTuple):
    """Tokens of a stretch of a text: the byte where it starts, ids, and where each of them ends."""

    start: int
    ids: np.ndarray
    ends: np.ndarray


def _char_start(data: bytes, at: int) -> int:
    """The first start of a character from ``at`` on."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return at


def _common_token(a: np.ndarray, b: np.ndarray, low: int, high: int) -> tuple[int, int] | None:
    """How many tokens of ``a`` and ``b`` end with their first common one within ``low`` to ``high``."""
    places = {end: i for i, end in enumerate(b.tolist())}
    first = int(np.searchsorted(a, low))
    before = None
    for i, end in enumerate(a[first : int(np.searchsorted(a, high, side="right"))].tolist(), first):
        at = places.get(end)
        if at is not None and before is not None and at == before + 1:
            return i + 1, at + 1
        before = at
    return None


@lru_cache(maxsize=1)
def _unlimited(tokenizer: str) -> Tokenizer:
    found = Tokenizer.from_str(tokenizer)
    found.no_truncation()
    found.no_padding()
    return found


class TreeEncoder:
    """Encodes texts of any length; ``part_bytes`` and ``window_bytes`` change no ids.

    Strings of special tokens become their one id, as the library has it by default.
    """

    def __init__(self, tokenizer: str, part_bytes: int = PART_BYTES, window_bytes: int = WINDOW_BYTES) -> None:
        self._words = WordEncoder(tokenizer, REMEMBERED)
        self._file = tokenizer
        self._specials = [token["content"] for token in json.loads(tokenizer)["added_tokens"]]
        self._part_bytes, self._window_bytes = part_bytes, window_bytes

    @cached_property
    def _library(self) -> Tokenizer:
        """The tokenizer that sees special tokens, for the few stretches with their strings."""
        return _unlimited(self._file)

    def _encode_stretches(self, texts: list[str]) -> list[np.ndarray]:
        found = list(self._words(pa.array(texts, pa.string())))
        for i, text in enumerate(texts):
            if any(special in text for special in self._specials):
                found[i] = np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4")
        return found

    def _parts(self, stretches: list[tuple[bytes, int, int]]) -> list[Part]:
        texts = [data[start:end].decode() for data, start, end in stretches]
        found = self._encode_stretches(texts)
        sizes = self._words.token_bytes
        return [Part(start, ids, start + np.cumsum(sizes[ids])) for (_, start, _), ids in zip(stretches, found)]

    def _join(self, pairs: list[tuple[bytes, Part, Part]]) -> list[Part]:
        """Join neighbours, all windows of a round in one call."""
        joined: list[Part | None] = [None] * len(pairs)
        open_pairs, width = list(range(len(pairs))), self._window_bytes
        while open_pairs:
            windows = []
            for i in open_pairs:
                data, left, right = pairs[i]
                last = int(right.ends[-1])
                # The window starts with a token of the left side, so that both are in step.
                k = int(np.searchsorted(left.ends, right.start - width, side="right"))
                start = _char_start(data, int(left.ends[k - 1])) if k else left.start
                windows.append((data, start, min(last, _char_start(data, right.start + width))))
            still = []
            for i, (_, start, end), window in zip(open_pairs, windows, self._parts(windows)):
                _, left, right = pairs[i]
                cut = right.start
                head, tail = (0, 0), (len(right.ids), len(window.ids))
                if start > left.start:
                    head = _common_token(left.ends, window.ends, start + GUARD, cut - GUARD)
                if end < right.ends[-1]:
                    tail = _common_token(right.ends, window.ends, cut + GUARD, end - GUARD)
                if head is None or tail is None:
                    still.append(i)
                    continue
                ids = [left.ids[: head[0]], window.ids[head[1] : tail[1]], right.ids[tail[0] :]]
                ends = [left.ends[: head[0]], window.ends[head[1] : tail[1]], right.ends[tail[0] :]]
                joined[i] = Part(left.start, np.concatenate(ids), np.concatenate(ends))
            open_pairs, width = still, 4 * width
        return joined

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        stretches, owners = [], []
        for i, text in enumerate(texts):
            data = (text or "").encode()
            n_parts = 1
            while len(data) > n_parts * self._part_bytes:
                n_parts *= 2
            cuts = sorted({_char_start(data, len(data) * k // n_parts) for k in range(n_parts + 1)})
            for start, end in zip(cuts, cuts[1:]):
                stretches.append((data, start, end))
                owners.append(i)
        parts, whole = self._parts(stretches), [np.empty(0, "<u4")] * len(texts)
        row = [(i, data, part) for i, (data, _, _), part in zip(owners, stretches, parts)]
        while row:
            above, pairs, k = [], [], 0
            while k < len(row):
                i, data, part = row[k]
                if k + 1 < len(row) and row[k + 1][0] == i:
                    pairs.append((data, part, row[k + 1][2]))
                    above.append((i, data, None))
                    k += 2
                    continue
                if part.start == 0 and (part.ends[-1] == len(data)):
                    whole[i] = part.ids
                else:
                    above.append((i, data, part))
                k += 1
            found = iter(self._join(pairs))
            row = [(i, data, part or next(found)) for i, data, part in above]
        return whole


def _few_rows(rows: Iterable) -> Iterator[list]:
    """Rows with a length, or None, in lists of bounded size; a longer row is alone."""
    held, size = [], 0
    for row in rows:
        length = 0 if row is None else len(row)
        if held and size + length > ROWS_SIZE:
            yield held
            held, size = [], 0
        held.append(row)
        size += length
    if held:
        yield held


@lru_cache(maxsize=1)
def tree_encoder(tokenizer: str) -> TreeEncoder:
    return TreeEncoder(tokenizer)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole ``text``: ``doc`` (the input row), ``token_ids`` (array), ``n_tokens``.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer. NULL and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = tree_encoder(shared.value)
        for texts in batches:
            found = (ids.astype(np.int32) for some in _few_rows(texts) for ids in encoder(some))
            yield pd.Series(list(found), dtype=object)
            pa.default_memory_pool().release_unused()

    rows = docs.select(F.struct("*").alias("doc")).withColumn("token_ids", encode("doc.text"))
    return rows.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for, special tokens included; NULL gives ''."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _unlimited(shared.value)
        for rows in batches:
            found = []
            for some in _few_rows(rows):
                ids = [[] if row is None else row.tolist() for row in some]
                found += decoder.decode_batch(ids, skip_special_tokens=False)
            yield pd.Series(found, dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))
