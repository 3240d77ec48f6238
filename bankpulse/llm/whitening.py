"""Whitening of vectors: uncorrelated components of variance one.

Vectors are put on an integer grid, and equal ones are grouped. The covariance is that of the
different vectors, each weighted by its copies or by one. It is summed from centred blocks, since a
mean far from zero would drown it otherwise. Each different vector is whitened once and then
joined to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.llm.vectors import grid_vectors, matrix, sum_over_tasks
from bankpulse.session import fresh_work_path


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors (by weight) and their ``sums``; unit ``components`` in columns by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; whole numbers first, so that no digits are lost."""
        return (x - self.sums // self.n) - (self.sums % self.n) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components; NaN for those without variance."""
        spread = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return self.centred(x) @ self.components / spread

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of (n * x - sums)^2 for each row, exactly; None if no long can hold it."""
        steps = self.n * x - self.sums
        if float(np.abs(steps).max(initial=0)) ** 2 * steps.shape[1] >= 2.0**63:
            found = (steps.astype(object) ** 2).sum(axis=1).tolist()
            return [value if value < 1 << 63 else None for value in found]
        return (steps**2).sum(axis=1).tolist()


def different_vectors(grid: DataFrame, weight: str = "one") -> DataFrame:
    """Each different ``x`` once, with its ``weight``: ``one`` or its ``count``; written, since it is read again."""
    groups = grid.groupBy("x").agg(F.count("*").alias("copies"))
    path = fresh_work_path(grid.sparkSession, "different-vectors")
    groups.select("x", (F.lit(1) if weight == "one" else F.col("copies")).cast("long").alias("weight")).write.parquet(path)
    return grid.sparkSession.read.parquet(path)


def fit_whitening(fitted: DataFrame, n_components: int = 16) -> Whitening | None:
    """Whitening by the covariance (divisor n) of vectors ``x`` with their ``weight``; None without any."""
    first = fitted.select(F.size("x").alias("size")).first()
    if first is None:
        return None
    size = first["size"]

    def totals(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros((1, size + 1), np.int64)
        for batch in batches:
            x, weight = matrix(batch.column("x")), batch.column("weight").to_numpy()
            found += np.append(weight @ x, weight.sum())
        return found

    *sums, n = sum_over_tasks(fitted, (1, size + 1), "long", totals)[0].tolist()
    centre = Whitening(n, np.array(sums), np.empty(0), np.empty(0), 0.0)

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros((size, size))
        for batch in batches:
            x = centre.centred(matrix(batch.column("x")))
            found += (x * batch.column("weight").to_numpy()[:, None]).T @ x
        return found

    covariance = sum_over_tasks(fitted, (size, size), "double", products) / n
    variances, components = np.linalg.eigh((covariance + covariance.T) / 2)
    # What rounding leaves of a dimension without variance is no component.
    variances = np.where(variances > variances[-1] * size * np.finfo(float).eps, variances, 0.0)[::-1][:n_components]
    return Whitening(n, centre.sums, components[:, ::-1][:, :n_components].copy(), variances, float(np.trace(covariance)))


def whitened_vectors(fitted: DataFrame, model: Whitening) -> DataFrame:
    """``x``, ``weight``, ``whitened`` (array) and ``deviation`` of each different vector; written."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            found = model.apply(x)
            ends = pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32))
            whitened = pa.ListArray.from_arrays(ends, pa.array(found.ravel(), mask=np.isnan(found.ravel())))
            columns = [batch.column("x"), batch.column("weight"), whitened, pa.array(model.deviations(x), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["x", "weight", "whitened", "deviation"])

    path = fresh_work_path(fitted.sparkSession, "whitened-vectors")
    schema = "x array<long>, weight long, whitened array<double>, deviation long"
    fitted.mapInArrow(whiten, schema).write.parquet(path)
    return fitted.sparkSession.read.parquet(path)


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance less the identity, by absolute value."""
    used = np.flatnonzero(model.variances > 0)

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros((len(used) + 1, len(used) + 1))
        for batch in batches:
            values = matrix(batch.column("whitened")).astype(float)[:, used]
            values = np.column_stack([values, np.ones(len(values))])
            found += (values * batch.column("weight").to_numpy()[:, None]).T @ values
        return found

    if not len(used):
        return 0.0
    found = sum_over_tasks(whitened, (len(used) + 1,) * 2, "double", products) / model.n
    # The values are centred already: their mean is zero but for rounding.
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    return float(np.abs(covariance - np.eye(len(used))).max())


def whiten(
    vectors: DataFrame,
    vector: str = "embedding",
    n_components: int = 16,
    weight: str = "one",
    scale: float = 64,
    offset: int = 1_000_000,
) -> DataFrame:
    """Whiten every vector: ``row`` (the input row), ``whitened``, ``explained``, ``deviation``, ``n``, ``identity_error``.

    ``whitened`` and ``explained`` (shares of the variance) are arrays by component, of which there are as
    many as dimensions at most; a component without variance has NULL in ``whitened``. See
    :func:`grid_vectors` for rows that are left out. ``weight`` is ``one`` or ``count``.
    """
    grid = grid_vectors(vectors, vector, scale, offset)
    fitted = different_vectors(grid, weight)
    model = fit_whitening(fitted, n_components)
    if model is None:
        names = "array<double> whitened, array<double> explained, long deviation, long n, double identity_error"
        empty = [F.lit(None).cast(kind).alias(name) for kind, name in (item.split() for item in names.split(", "))]
        return grid.select("row", *empty)
    whitened = whitened_vectors(fitted, model)
    explained = [float(v) / model.trace if model.trace else None for v in model.variances]
    return grid.join(whitened, "x").select(
        "row",
        "whitened",
        F.array(*[F.lit(v).cast("double") for v in explained]).alias("explained"),
        "deviation",
        F.lit(model.n).cast("long").alias("n"),
        F.lit(identity_error(whitened, model)).alias("identity_error"),
    )
