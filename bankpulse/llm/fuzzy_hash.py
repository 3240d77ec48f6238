"""Document fingerprints by context-triggered piecewise hashing.

A hash rolls over windows of seven bytes. Where its low bits are all zero a chunk ends, so
that an edit moves only the boundaries near it. Each chunk adds one symbol to the signature.
The block size is the power of two that lets 32 to 64 chunks be expected; a second
signature for twice that size makes texts comparable whose block sizes differ by one step.
Texts that repeat themselves can have many more chunks; each of them has its symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 7
EXPECTED_BITS = 6
#: Bytes hashed at a time, to bound memory for very long texts.
STRETCH = 1 << 20
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_FACTORS = [np.uint32(pow(0x01000193, k + 1, 1 << 32)) for k in range(WINDOW)]


def _rolling(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of the window that ends at each byte from the seventh on."""
    size = len(data) - WINDOW + 1
    mixed = np.zeros(size, np.uint32)
    for k, factor in enumerate(_FACTORS):
        mixed += (data[k : k + size].astype(np.uint32) + np.uint32(1)) * factor
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(12)
    mixed *= np.uint32(0x297A2D39)
    return mixed ^ (mixed >> np.uint32(15))


def _signature(sums: np.ndarray, strength: np.ndarray, block: int) -> str:
    """Two letters for each chunk; the last one holds all that follows the last boundary."""
    closing = np.flatnonzero(strength >= block)
    total = np.concatenate([[0], np.cumsum(sums)])
    edges = np.unique(np.concatenate([[0], closing + 1, [len(sums)]]))
    symbols = np.diff(total[edges]) * 0x9E3779B1 >> 20 & 0xFFF
    return "".join(_ALPHABET[s >> 6] + _ALPHABET[s & 63] for s in symbols.tolist())


def fingerprint(data: bytes) -> str:
    """``block:signature:signature of the doubled block``; all of the data counts."""
    if not data:
        return "0::"
    block = max(0, (len(data) - 1).bit_length() - EXPECTED_BITS)
    sums, strength = _chunks(np.frombuffer(bytes(WINDOW - 1) + data, np.uint8), block)
    return f"{block}:{_signature(sums, strength, block)}:{_signature(sums, strength, block + 1)}"


def _chunks(padded: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash sum of each chunk that ends in ``block`` zero bits, and how many zero bits it has.

    The last chunk is closed by the end of the data, with -1.
    """
    mask, sums, strength, carry = np.uint32((1 << block) - 1), [], [], np.uint64(0)
    for start in range(0, len(padded) - WINDOW + 1, STRETCH):
        rolled = _rolling(padded[start : start + STRETCH + WINDOW - 1])
        at = np.flatnonzero((rolled & mask) == 0)
        total = np.cumsum(rolled, dtype=np.uint64) + carry
        sums.append(np.diff(total[at], prepend=np.uint64(0)))
        carry = total[-1] - (total[at[-1]] if len(at) else np.uint64(0))
        hit = rolled[at]
        lowest = np.maximum(hit & (~hit + np.uint32(1)), np.uint32(1))
        strength.append(np.where(hit == 0, 32, np.log2(lowest)).astype(np.int64))
    return np.append(np.concatenate(sums), carry).astype(np.int64), np.append(np.concatenate(strength), -1)


def _common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one machine-word row for each symbol of b."""
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full
    for symbol in b:
        hit = open_ & places.get(symbol, 0)
        open_ = (open_ + hit | open_ - hit) & full
    return len(a) - open_.bit_count()


def _compare(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) over the length of both signatures."""
    left, right = ([x[i : i + 2] for i in range(0, len(x), 2)] for x in (a, b))
    total, same = len(left) + len(right), 0
    # Equal ends belong to a longest common subsequence; without them long signatures are quick.
    for _ in range(2):
        n = next((i for i, (x, y) in enumerate(zip(left, right)) if x != y), min(len(left), len(right)))
        same, left, right = same + n, left[n:][::-1], right[n:][::-1]
    return 2 * (same + _common_subsequence(left, right)) / max(1, total)


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, 0 to 1; block sizes more than one step apart give 0."""
    if a == b:
        return 1.0
    (size_a, one_a, two_a), (size_b, one_b, two_b) = (x.split(":") for x in (a, b))
    step = int(size_a) - int(size_b)
    if not one_a or not one_b or abs(step) > 1:
        return 0.0
    if step == 0:
        return max(_compare(one_a, one_b), _compare(two_a, two_b))
    return _compare(one_a, two_b) if step > 0 else _compare(two_a, one_b)


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of each whole text in UTF-8; NULL counts as empty. Equal texts agree."""

    @F.pandas_udf("string")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint((t or "").encode("utf-8", "replace")) for t in texts], dtype=object)

    return of_texts(text)


def likeness_column(left: Column, right: Column) -> Column:
    """Likeness of two fingerprint columns; NULL where one is NULL."""

    @F.pandas_udf("double")
    def of_pairs(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for a, b in batches:
            yield pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype=float)

    return of_pairs(left, right)
