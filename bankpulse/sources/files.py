"""Sinks and copies: comma-separated report folders, lake extracts and database reads.

Every write replaces earlier output of its folder (Spark's overwrite commit), so a
rerun after a stop at any point leaves the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of the report files: header row, NULL as an empty field, fields with
# commas, quotes or line breaks quoted, quotes doubled inside them, surrounding
# spaces kept.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# On read, a quoted empty field ("") yields the reader's ``emptyValue`` text, and an
# ``emptyValue`` equal to ``nullValue`` would turn it into NULL. Empty strings are
# therefore read as this marker (a lone NUL character) and mapped back to "".
EMPTY_MARKER = "\u0000"


def csv_export(df: DataFrame, path: str) -> int:
    """Write ``df`` as a folder of comma-separated part files with a header, replacing ``path``.

    Returns the number of rows, counted while they are written.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return seen.get["n_rows"]


def csv_read(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """Read a report folder back with its declared schema (quoted line breaks allowed).

    An empty field reads as NULL and a quoted empty field as an empty string. ``mode`` says what
    becomes of broken rows, as in Spark's reader.
    """
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", EMPTY_MARKER)
        .option("multiLine", "true")
        .option("mode", mode)
        .csv(path)
    )
    restored = [
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*restored)


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path`` and return what reads back with the same schema."""
    csv_export(df, path)
    return csv_read(spark, path, df.schema)


def extract_table(df: DataFrame, path: str, partitions: int, key: str) -> DataFrame:
    """Copy a table into the lake as Parquet, read in ``partitions`` ranges of the whole number ``key``.

    Each range is a filtered read, whose bounds let Parquet skip other row groups, and no row is
    shuffled. Every row is written exactly once and repeats stay; NULL keys go with the first range.
    """
    if partitions < 1:
        raise ValueError("partitions must be positive")
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        low = high = 0
    bounds = [low + (high - low + 1) * k // partitions for k in range(partitions + 1)]
    at, copied = F.col(key), df.where(F.col(key).isNull() | (F.col(key) < bounds[1]))
    for start, end in zip(bounds[1:], bounds[2:]):
        if start < end:
            copied = copied.unionByName(df.where((at >= start) & (at < end)))
    copied.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    fetchsize: int = 100_000,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table or query in parallel ranges of a numeric column.

    ``table_or_query`` is a table name or a parenthesised query with an alias. With a
    partition column and bounds, Spark issues ``num_partitions`` range queries, one
    per task, instead of streaming the whole result through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query).option("fetchsize", str(fetchsize))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
