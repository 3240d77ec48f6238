"""Structured Streaming jobs over the channel-event and transaction feeds.

Feeds arrive as Parquet files in a landing folder, in arrival (``ingested_at``)
order; the file source reads them oldest first. A micro-batch takes what has arrived, up to
``BATCH_BYTES``, or ``max_files_per_trigger`` files where a caller sets it. So a backlog takes
few batches, and a feed that is followed live takes small ones. Every job keeps its progress
in a checkpoint folder, so a restart after a stop at any point resumes where the last
committed batch ended.

Two patterns are used:

* The event table is an append-only file sink (exactly once through the sink's
  commit log) behind ``dropDuplicates`` on ``event_id``, whose state remembers every event
  on disk.
* Maintained results (daily counts, hourly totals, per-user latest login) keep a
  store of per-batch partial rows written under a folder named by batch id, so a
  replayed batch overwrites exactly what it wrote before. After each batch, only the
  result partitions the batch touched are recomputed from the store and replaced
  (dynamic partition overwrite). Late rows therefore update their own day or hour,
  and repeated deliveries change nothing because the recomputation counts distinct ids.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bankpulse.functions.text import normalize_key
from bankpulse.operators.logins import FRONT_OFFICE, LOGIN_TYPE
from bankpulse.session import create_marker, is_file, path_exists, remove_own_folder
from bankpulse.sources.tables import table_schema


#: Bytes of feed files in one micro-batch. Each batch rereads the late days it touches, so it should hold many days.
BATCH_BYTES = 1_000_000_000

#: Files that a batch writes into one partition, at most.
FILES_PER_PARTITION = 4


def read_feed(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a landing folder (or a single file) of Parquet feed files."""
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        # The file source lists a folder; a one-character class turns the single file
        # into a pattern that matches exactly that file.
        source = source[:-1] + f"[{source[-1]}]"
    return reader.parquet(source)


def _gathered(rows: DataFrame, partition: str) -> DataFrame:
    """Rows of one partition brought into few tasks, since every task writes its own file into each partition."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_PARTITION))
    return rows.repartition(partition, part)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: State kept in RocksDB: on the executors' disks, with one memory limit for all of a machine's
#: stores. Each commit writes a store's new rows to disk: kept in memory as a log of changes, they
#: would use up that limit, and the stores that are still filled would write tiny files.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Counting the rows would look up every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a stream that starts inside; it copies them, and the caller's return after."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# -- event table -------------------------------------------------------------------------


def login_event_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the channel-event feed to a table partitioned by ``event_date``, once per event.

    The stream's state remembers every ``event_id``, so that files may land in any order and
    an event may be delivered again at any time. It lies on disk, so that an executor's memory
    does not grow with the history. A stream begun with another kind of state keeps that kind.
    Late events keep their own ``event_date``.
    """
    events = (
        read_feed(spark, source, "channel_activity", max_files_per_trigger)
        .dropDuplicates(["event_id"])
        .withColumn("event_date", F.to_date("event_time"))
    )
    writer = (
        _gathered(events, "event_date").writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    with _settings(spark, STATE_ON_DISK):
        return _start(writer, available_now)


def read_event_table(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of the event table (files of unfinished batches are ignored)."""
    return spark.read.parquet(target)


# -- shared helpers for maintained results ---------------------------------------------------


def _write_batch_store(batch: DataFrame, store: str, batch_id: int, partition: str) -> None:
    """Write this batch's partial rows under ``batch=<id>``; a replay overwrites only them."""
    (
        _gathered(batch, partition)
        .withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition, "batch")
        .parquet(store)
    )


def _touched(batch: DataFrame, partition: str) -> list:
    """The partitions a batch has rows for: days or hash buckets, so a short list."""
    return [row[0] for row in batch.select(partition).distinct().collect()]


def _in_partitions(partition: str, values: list) -> Column:
    """A condition on literals, so that the scan lists and reads no other partition."""
    named = F.col(partition).isin([v for v in values if v is not None])
    return named | F.col(partition).isNull() if None in values else named


def _refresh(result: DataFrame, target: str, partition: str) -> None:
    """Replace only the partitions present in ``result``."""
    writer = _gathered(result, partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).parquet(target)


def _store_rows(spark: SparkSession, store: str, touched: list, partition: str) -> DataFrame:
    """The stored rows of the touched partitions; rows without a partition value have no result."""
    return spark.read.parquet(store).where(_in_partitions(partition, [v for v in touched if v is not None]))


# -- daily login counts ---------------------------------------------------------------------


def daily_counts_from(rows: DataFrame) -> DataFrame:
    """Attempts (distinct events) and users (distinct normalised usernames) per day, application, message."""
    return rows.groupBy("event_date", "application", "event_message").agg(
        F.count_distinct("event_id").alias("attempts"), F.count_distinct("username").alias("users")
    )


def streaming_daily_login_counts(
    spark: SparkSession, source: str, store: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily login attempts and users per application and message up to date as events arrive."""
    feed = read_feed(spark, source, "channel_activity", max_files_per_trigger).filter(
        F.col("transaction_type") == LOGIN_TYPE
    ).select(
        F.to_date("event_time").alias("event_date"),
        "application",
        "event_message",
        "event_id",
        normalize_key("username").alias("username"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        partial = batch.distinct()
        _write_batch_store(partial, store, batch_id, "event_date")
        touched = _touched(batch, "event_date")
        _refresh(daily_counts_from(_store_rows(spark, store, touched, "event_date")), target, "event_date")

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_daily_login_counts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("event_date", "application", "event_message", "attempts", "users")


# -- hourly transaction totals ----------------------------------------------------------------


def hourly_totals_from(rows: DataFrame) -> DataFrame:
    """Distinct transactions and their summed amount per hour and status."""
    distinct = rows.select("txn_date", "hour", "status", "txn_id", "amount").distinct()
    return distinct.groupBy("txn_date", "hour", "status").agg(
        F.count("*").alias("txns"), F.sum("amount").cast("decimal(28,2)").alias("amount")
    )


def streaming_hourly_txn_totals(
    spark: SparkSession, source: str, store: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep hourly transaction counts and amounts per status up to date as transactions arrive."""
    feed = read_feed(spark, source, "digital_txns", max_files_per_trigger).select(
        F.to_date("txn_time").alias("txn_date"),
        # Built from its parts: truncation would go through the session's time zone.
        F.expr("make_timestamp_ntz(year(txn_time), month(txn_time), day(txn_time), hour(txn_time), 0, 0)").alias("hour"),
        "status",
        "txn_id",
        "amount",
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        partial = batch.distinct()
        _write_batch_store(partial, store, batch_id, "txn_date")
        touched = _touched(batch, "txn_date")
        _refresh(hourly_totals_from(_store_rows(spark, store, touched, "txn_date")), target, "txn_date")

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_hourly_txn_totals(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("hour", "status", "txns", "amount")


# -- latest login per user --------------------------------------------------------------------

USER_BUCKETS = 64


def latest_from(bounds: DataFrame) -> DataFrame:
    """Per user, the ``(device, status)`` groups at the user's latest attempt (ties kept)."""
    per_group = bounds.groupBy("bucket", "username", "device", "login_status").agg(F.max("t").alias("t"))
    top = per_group.groupBy("bucket", "username").agg(F.max("t").alias("t"))
    return per_group.join(top, ["bucket", "username", "t"])


def streaming_last_login(
    spark: SparkSession, source: str, store: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each user's latest login attempt, with its device and status, as events arrive.

    The store holds per-batch maxima per ``(username, device, status)``, a hash bucket
    of the username as partition; each batch refreshes only the buckets it touched.
    """
    feed = read_feed(spark, source, "channel_activity", max_files_per_trigger).filter(
        (F.col("transaction_type") == LOGIN_TYPE)
        & F.col("application").isNotNull()
        & (F.col("application") != FRONT_OFFICE)
    ).select(
        normalize_key("username").alias("username"),
        F.col("application").alias("device"),
        F.col("event_message").alias("login_status"),
        F.col("event_time").alias("t"),
    ).filter(F.col("username").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.groupBy("username", "device", "login_status")
            .agg(F.max("t").alias("t"))
            .withColumn("bucket", F.pmod(F.xxhash64("username"), F.lit(USER_BUCKETS)).cast("int"))
        )
        _write_batch_store(partial, store, batch_id, "bucket")
        touched = _touched(partial, "bucket")
        _refresh(latest_from(_store_rows(spark, store, touched, "bucket")), target, "bucket")

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_last_login(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(
        "username",
        F.col("device").alias("last_device"),
        F.col("login_status").alias("last_login_status"),
        F.col("t").alias("last_login_attempt"),
    )


# -- transaction table with upserts ------------------------------------------------------------

#: Transaction numbers in one partition of the index of dates.
IDS_PER_RANGE = 1_000_000


def _dates_by_id(rows: DataFrame) -> DataFrame:
    """Index rows: where a transaction is stored, by the range its number lies in."""
    id_range = F.floor(F.col("txn_id") / IDS_PER_RANGE).cast("long").alias("id_range")
    return rows.select("txn_id", "txn_date", id_range).distinct()


def _earlier_dates(spark: SparkSession, index: str, batch: DataFrame) -> DataFrame:
    """The dates that held transactions of this batch before; only their ranges of the index are read."""
    ids = _dates_by_id(batch)
    stored = spark.read.schema(ids.schema).parquet(index).where(_in_partitions("id_range", _touched(ids, "id_range")))
    return stored.join(ids.select("txn_id"), "txn_id", "left_semi").select("txn_date")


def txn_ingest_upsert(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge the transaction feed into a table keyed by ``txn_id``, partitioned by ``txn_date``.

    Each batch replaces the date partitions of its transactions, those of their earlier
    deliveries included, by a merge that keeps the latest delivery (by ``ingested_at``) of each
    ``txn_id``. Where a delivery moves a transaction to another date, the old date keeps a row
    marked ``moved``, which ``read_txn_table`` leaves out.

    The merged partitions are staged under the checkpoint folder first. A batch that stopped
    while it replaced partitions finds them complete there and publishes them again; it
    never merges with a table that is only half replaced.

    An index beside the stream's progress tells which dates hold a transaction. New transactions
    have high numbers, so a batch reads little of it, and of the table only the dates it changes.
    """
    index = posixpath.join(checkpoint, "dates-by-id")
    whole = posixpath.join(index, "_WHOLE")
    feed = read_feed(spark, source, "digital_txns", max_files_per_trigger).withColumn("txn_date", F.to_date("txn_time"))

    def publish(staged: str) -> None:
        _refresh(spark.read.schema(_txn_table_schema()).parquet(staged), target, "txn_date")

    def apply(batch: DataFrame, batch_id: int) -> None:
        staged = posixpath.join(checkpoint, "staged", f"batch={batch_id}")
        complete = posixpath.join(staged, "_SUCCESS")
        if path_exists(spark, complete):
            publish(staged)
            return
        rows = batch
        if path_exists(spark, target):
            current = read_txn_table(spark, target)
            if not path_exists(spark, whole):
                # A table from before there was an index is listed once, again after a stop on the way.
                _write_batch_store(_dates_by_id(current), index, -1, "id_range")
            held = batch.select("txn_date").unionByName(_earlier_dates(spark, index, batch))
            rows = current.where(_in_partitions("txn_date", _touched(held, "txn_date"))).unionByName(batch)
        # Before the table changes, so that no stored row is ever missing from the index.
        _write_batch_store(_dates_by_id(batch), index, batch_id, "id_range")
        create_marker(spark, whole)
        writer = _gathered(merged_deliveries(rows), "txn_date").write.mode("overwrite").partitionBy("txn_date")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(staged)
        publish(staged)
        # The marker goes first: a half removed folder must not look complete.
        remove_own_folder(spark, complete)
        remove_own_folder(spark, staged)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", posixpath.join(checkpoint, "stream"))
    return _start(writer, available_now)


def _txn_table_schema() -> T.StructType:
    return table_schema("digital_txns").add("moved", "boolean").add("txn_date", "date")


def merged_deliveries(rows: DataFrame) -> DataFrame:
    """The latest delivery of each ``txn_id``, and a ``moved`` row on every other date it had."""
    values = [c for c in rows.columns if c not in ("txn_id", "ingested_at")]
    merged = rows.groupBy("txn_id").agg(
        F.max(F.struct("ingested_at", *values)).alias("latest"), F.collect_set(F.struct("txn_date")).alias("dates")
    )
    placed = merged.select("txn_id", "latest", F.explode("dates").alias("at"))
    moved = ~F.col("at.txn_date").eqNullSafe(F.col("latest.txn_date"))
    fields = [F.col(f"latest.{f.name}") for f in table_schema("digital_txns").fields if f.name != "txn_id"]
    return placed.select("txn_id", *fields, moved.alias("moved"), "at.txn_date")


def read_txn_table(spark: SparkSession, target: str) -> DataFrame:
    """One row for each transaction: its latest delivery."""
    return spark.read.schema(_txn_table_schema()).parquet(target).where("moved IS NOT TRUE").drop("moved")
