"""Compression of vectors: each part is replaced by the number of a codebook's nearest entry.

Distances come from a lexicographic trie over the different parts. Each node stands for a prefix
of dimensions and holds its squared distances to all entries, which its children add to; so
parts that begin alike share that work. The trie is walked depth first, a small subtree at a time,
and never stored. All arithmetic is on integers, so that results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.vectors import grid_vectors, matrix, sum_over_tasks
from bankpulse.session import fresh_work_path

#: Rows of a subtree that are expanded together, and rows that a task sorts into one trie.
SUBTREE_ROWS, TRIE_ROWS = 256, 16_384


@dataclass(frozen=True)
class Codebooks:
    """Entries by part position, entry and dimension, on a grid of ``scale`` steps a unit."""

    entries: np.ndarray
    scale: float

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each part, the lowest of equal ones, and its squared distance.

    ``parts`` must be different from each other and in lexicographic order.
    """
    n, width = parts.shape
    codes, errors = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if not n:
        return codes, errors
    reach = int(max(parts.max(), entries.max()) - min(parts.min(), entries.min()))
    kind = np.int32 if reach * reach * width < 1 << 31 else np.int64
    values, columns = parts.astype(kind), np.ascontiguousarray(entries.T.astype(kind))
    # The first dimension in which a part leaves the path of the one before it.
    branch = np.concatenate([[0], (parts[1:] != parts[:-1]).argmax(axis=1)])

    def expand(low: int, high: int, depth: int, above: np.ndarray) -> None:
        """Add up the distances of a few neighbouring subtrees, level by level."""
        nodes, sums = np.array([low]), above[None, :]
        for level in range(depth, width):
            if len(nodes) < high - low:
                starts = np.union1d(low + np.flatnonzero(branch[low:high] <= level), [low])
                sums = sums[np.searchsorted(nodes, starts, side="right") - 1]
                nodes = starts
            steps = values[nodes, level, None] - columns[level]
            steps *= steps
            sums = sums + steps
        codes[low:high] = sums.argmin(axis=1)
        errors[low:high] = sums.min(axis=1)

    waiting = [(0, n, 0, np.zeros(len(entries), kind))]
    while waiting:
        low, high, depth, above = waiting.pop()
        if high - low <= SUBTREE_ROWS:
            expand(low, high, depth, above)
            continue
        children = np.union1d(low + np.flatnonzero(branch[low:high] <= depth), [low]).tolist() + [high]
        first = low
        for start, end in zip(children, children[1:]):
            large = end - start > SUBTREE_ROWS
            if first < start and (large or end - first > SUBTREE_ROWS):
                expand(first, start, depth, above)
                first = start
            if large:
                waiting.append((start, end, depth + 1, above + (values[start, depth] - columns[depth]) ** 2))
                first = end
        if first < high:
            expand(first, high, depth, above)
    return codes, errors


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted parts of one position with their counts, as many at a time as make a trie."""
    held: list[pa.RecordBatch] = []

    def parted() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        table = pa.Table.from_batches(held).combine_chunks()
        if table.num_rows:
            position, copies = table["part"].to_numpy(), table["copies"].to_numpy()
            values = matrix(table["x"].combine_chunks())
            for part in np.unique(position).tolist():
                mine = position == part
                yield part, values[mine], copies[mine]

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TRIE_ROWS:
            yield from parted()
            held.clear()
    if held:
        yield from parted()


def fit_codebooks(
    vectors: DataFrame,
    vector: str = "embedding",
    order_by: str = "vec_id",
    n_parts: int = 4,
    n_entries: int = 256,
    n_rounds: int = 4,
    scale: float = 1024,
) -> Codebooks:
    """Learn codebooks from all vectors in ``n_rounds`` rounds of assigning and averaging.

    A codebook starts as that part of the first ``n_entries`` vectors by ``order_by``, NULLs last and
    equal ones by their values. Equal parts are counted once and weighted, in sorted files that each
    round reads. See :func:`grid_vectors` for vectors that don't count. Without any, the codebooks
    are empty. The vectors' length must be a multiple of ``n_parts``.
    """
    grid = grid_vectors(vectors, vector, scale)
    first = grid.orderBy(F.col(f"row.{order_by}").asc_nulls_last(), "x").select("x").limit(n_entries).collect()
    if not first:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)
    start = np.array([row["x"] for row in first], np.int64)
    width, rest = divmod(start.shape[1], n_parts)
    if rest:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {n_parts} equal parts")
    entries = start.reshape(len(start), n_parts, width).transpose(1, 0, 2)
    slices = F.array(*[F.slice("x", k * width + 1, width) for k in range(n_parts)])
    parts = grid.select(F.posexplode(slices).alias("part", "x")).groupBy("part", "x").agg(F.count("*").alias("copies"))
    path = fresh_work_path(vectors.sparkSession, "vector-parts")
    parts.repartitionByRange("part", "x").sortWithinPartitions("part", "x").write.parquet(path)
    parts = vectors.sparkSession.read.parquet(path)
    for _ in range(n_rounds):
        entries = _averaged(parts, entries)
    return Codebooks(entries, scale)


def _averaged(parts: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts that are nearest to it."""
    n_parts, n_entries, width = entries.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for part, values, copies in _tries(batches):
            codes, _ = nearest_entries(values, entries[part])
            weighted = np.column_stack([values, np.ones_like(copies)]) * copies[:, None]
            order = np.argsort(codes, kind="stable")
            used, starts = np.unique(codes[order], return_index=True)
            sums[part, used] += np.add.reduceat(weighted[order], starts)
        return sums.reshape(-1, width + 1)

    sums = sum_over_tasks(parts, (n_parts * n_entries, width + 1), "long", partial).reshape(n_parts, n_entries, -1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), entries)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """``row`` (the input row), ``code`` (two hex digits for each part) and ``error``, the squared distance.

    Rows that :func:`grid_vectors` leaves out have no code and go. Needs no shuffle: each batch
    makes the tries of its own parts. Codebooks may have up to 256 entries.
    """
    entries = codebooks.entries

    @F.pandas_udf("code string, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            n = len(rows)
            codes, errors = np.zeros((n, len(entries)), np.uint8), np.zeros(n, np.int64)
            whole = np.stack(rows.tolist()).reshape(n, len(entries), -1) if n else np.zeros((0, len(entries), 0))
            for part in range(len(entries) if n else 0):
                different, places = np.unique(whole[:, part], axis=0, return_inverse=True)
                found, distances = nearest_entries(different, entries[part])
                codes[:, part], errors = found[places.ravel()], errors + distances[places.ravel()]
            yield pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": errors})

    grid = grid_vectors(vectors, vector, codebooks.scale)
    return grid.select("row", encode("x").alias("found")).select("row", "found.code", "found.error")
