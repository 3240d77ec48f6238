"""What the operators on vectors share: integer grids, and sums of matrices over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Grid values are held within this bound, so that squares of their differences can be summed.
GRID_LIMIT = 1 << 26
#: Columns of a matrix that travel in one row.
_BLOCK = 32


def _on_grid(vector: str, scale: float, offset: int) -> Column:
    def place(component: Column) -> Column:
        value = F.greatest(F.least(component.cast("double") * scale, F.lit(float(GRID_LIMIT))), F.lit(-float(GRID_LIMIT)))
        return F.floor(value) + F.lit(offset)

    return F.transform(vector, place)


def grid_vectors(rows: DataFrame, vector: str, scale: float, offset: int = 0) -> DataFrame:
    """``row`` (the input row) and ``x``: floor(scale * component) + offset for each component.

    Rows go whose vector is NULL or empty, or has a component that is NULL, NaN or infinite, and
    rows whose vector has not the most frequent length (of equally frequent ones the shortest).
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    whole = rows.where(finite & (F.size(vector) > 0))
    common = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    same = whole.where(F.size(vector) == (common["size"] if common else 0))
    return same.select(F.struct("*").alias("row"), _on_grid(vector, scale, offset).alias("x"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sum_over_tasks(
    rows: DataFrame, shape: tuple[int, int], kind: str, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """The sum of the matrices that ``partial`` makes of each task's rows.

    Spark adds them up, so that the driver gets one matrix whatever the number of tasks.
    ``kind`` is ``long`` or ``double``.
    """
    n_rows, n_columns = shape
    n_blocks = -(-n_columns // _BLOCK)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.zeros((n_rows, n_blocks * _BLOCK), np.int64 if kind == "long" else np.float64)
        padded[:, :n_columns] = partial(batches)
        blocks = padded.reshape(-1, _BLOCK)
        places = np.flatnonzero(blocks.any(axis=1))
        ends = np.arange(0, len(places) * _BLOCK + 1, _BLOCK, dtype=np.int32)
        sums = pa.ListArray.from_arrays(pa.array(ends), pa.array(blocks[places].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(places), sums], ["place", "sums"])

    found = rows.mapInArrow(emit, f"place long, sums array<{kind}>").groupBy("place")
    total = np.zeros((n_rows * n_blocks, _BLOCK), np.int64 if kind == "long" else np.float64)
    for place, *sums in found.agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(_BLOCK)]).collect():
        total[place] = sums
    return total.reshape(n_rows, -1)[:, :n_columns]
