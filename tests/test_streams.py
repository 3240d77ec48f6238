"""Streaming feeds over files the test lands in stages.

Each test lands a first file, runs the stream to the end of its input, lands more
files (late rows, repeated deliveries, re-deliveries with a new status), restarts the
stream from the same checkpoint (also with its last commit marker removed, as after a
stop mid-batch), and compares the maintained result with a
brute-force recomputation in Python over everything landed so far.
"""

import datetime as dt
import decimal
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from bankpulse.sources.tables import table_schema
from bankpulse.streaming import feeds

T = dt.datetime
D = decimal.Decimal


def _key(v):
    return None if v is None else v.strip(" \t\r\n").lower()


def _land(spark, folder, name, rows, table):
    """Write one feed file into the landing folder (a file per delivery)."""
    staging = os.path.join(folder, "_staging", name)
    spark.createDataFrame(rows, table_schema(table)).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, part), os.path.join(folder, "landing", f"{name}.parquet"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def work(tmp_path):
    os.makedirs(tmp_path / "landing")
    return str(tmp_path)


# Channel events: (event_id, username, application, transaction_type, event_message,
# event_time, ingested_at, event_detail). Usernames, devices and events are made up.
EVENTS_1 = [
    (1, "Alice", "MOBILE", "LoginTransaction", "Success", T(2024, 3, 1, 8, 0), T(2024, 3, 1, 8, 1), None),
    (2, " alice\t", "WEB", "LoginTransaction", "Failed", T(2024, 3, 1, 9, 0), T(2024, 3, 1, 9, 1), "bad pin"),
    (3, "bob", "MOBILE", "LoginTransaction", "Success", T(2024, 3, 2, 7, 30), T(2024, 3, 2, 7, 31), None),
    (4, "bob", "FRONTOFFICE", "LoginTransaction", "Success", T(2024, 3, 2, 10, 0), T(2024, 3, 2, 10, 0), None),
    (5, "carol", "WEB", "Transfer", "Success", T(2024, 3, 2, 11, 0), T(2024, 3, 2, 11, 0), None),
    (6, None, "WEB", "LoginTransaction", "Failed", T(2024, 3, 2, 12, 0), T(2024, 3, 2, 12, 0), None),
    (7, "dave", None, "LoginTransaction", "Success", T(2024, 3, 2, 13, 0), T(2024, 3, 2, 13, 0), None),
    # The same event delivered twice in one file.
    (3, "bob", "MOBILE", "LoginTransaction", "Success", T(2024, 3, 2, 7, 30), T(2024, 3, 2, 7, 31), None),
]
EVENTS_2 = [
    # A repeated delivery of an event from the first file.
    (2, " alice\t", "WEB", "LoginTransaction", "Failed", T(2024, 3, 1, 9, 0), T(2024, 3, 1, 9, 1), "bad pin"),
    # Late events for an earlier day.
    (8, "ALICE", "WEB", "LoginTransaction", "Success", T(2024, 3, 1, 23, 0), T(2024, 3, 3, 6, 0), None),
    (9, "erin", "USSD", "LoginTransaction", "Failed", T(2024, 3, 1, 10, 0), T(2024, 3, 3, 6, 0), None),
    (10, "bob", "WEB", "LoginTransaction", "Failed", T(2024, 3, 3, 6, 0), T(2024, 3, 3, 6, 1), None),
    # Two devices at the same latest time: both are kept.
    (11, "erin", "WEB", "LoginTransaction", "Success", T(2024, 3, 3, 8, 0), T(2024, 3, 3, 8, 0), None),
    (12, "Erin ", "MOBILE", "LoginTransaction", "Success", T(2024, 3, 3, 8, 0), T(2024, 3, 3, 8, 0), None),
]
EVENTS_3 = [
    (13, "bob", "MOBILE", "LoginTransaction", "Success", T(2024, 3, 4, 9, 0), T(2024, 3, 4, 9, 0), None),
]


def expected_event_table(rows):
    return sorted({r + (r[5].date(),) for r in rows}, key=lambda r: r[0])


def expected_daily_counts(rows):
    groups = {}
    for r in {r for r in rows if r[3] == "LoginTransaction"}:
        g = groups.setdefault((r[5].date(), r[2], r[4]), (set(), set()))
        g[0].add(r[0])
        if _key(r[1]) is not None:
            g[1].add(_key(r[1]))
    return sorted(((k[0], k[1], k[2], len(v[0]), len(v[1])) for k, v in groups.items()), key=str)


def expected_last_login(rows):
    logins = [
        (_key(r[1]), r[2], r[4], r[5])
        for r in rows
        if r[3] == "LoginTransaction" and r[2] is not None and r[2] != "FRONTOFFICE" and _key(r[1]) is not None
    ]
    latest = {}
    for user, _, _, t in logins:
        latest[user] = max(latest.get(user, t), t)
    return sorted({(u, d, s, t) for u, d, s, t in logins if t == latest[u]}, key=str)


def test_event_ingest_appends_each_event_once_across_restarts(spark, work):
    _land(spark, work, "f1", EVENTS_1, "channel_activity")
    target, checkpoint = f"{work}/table", f"{work}/checkpoint"
    _run(feeds.login_event_ingest(spark, f"{work}/landing", target, checkpoint))
    got = [tuple(r) for r in feeds.read_event_table(spark, target).select(
        "event_id", "username", "application", "transaction_type", "event_message", "event_time", "ingested_at",
        "event_detail", "event_date").orderBy("event_id").collect()]
    assert got == expected_event_table(EVENTS_1)

    _land(spark, work, "f2", EVENTS_2, "channel_activity")
    _land(spark, work, "f3", EVENTS_3, "channel_activity")
    _run(feeds.login_event_ingest(spark, f"{work}/landing", target, checkpoint))
    table = feeds.read_event_table(spark, target)
    got = [tuple(r) for r in table.select(
        "event_id", "username", "application", "transaction_type", "event_message", "event_time", "ingested_at",
        "event_detail", "event_date").orderBy("event_id").collect()]
    assert got == expected_event_table(EVENTS_1 + EVENTS_2 + EVENTS_3)

    # A restart with nothing new landed changes nothing.
    _run(feeds.login_event_ingest(spark, f"{work}/landing", target, checkpoint))
    assert feeds.read_event_table(spark, target).count() == len(got)


def test_daily_login_counts_update_late_days_and_ignore_repeats(spark, work):
    paths = dict(store=f"{work}/store", target=f"{work}/counts", checkpoint=f"{work}/checkpoint")

    def counts():
        rows = feeds.read_daily_login_counts(spark, paths["target"]).collect()
        return sorted((tuple(r) for r in rows), key=str)

    _land(spark, work, "f1", EVENTS_1, "channel_activity")
    _run(feeds.streaming_daily_login_counts(spark, f"{work}/landing", **paths))
    assert counts() == expected_daily_counts(EVENTS_1)

    _land(spark, work, "f2", EVENTS_2, "channel_activity")
    _run(feeds.streaming_daily_login_counts(spark, f"{work}/landing", **paths))
    assert counts() == expected_daily_counts(EVENTS_1 + EVENTS_2)

    _land(spark, work, "f3", EVENTS_3, "channel_activity")
    _run(feeds.streaming_daily_login_counts(spark, f"{work}/landing", **paths))
    assert counts() == expected_daily_counts(EVENTS_1 + EVENTS_2 + EVENTS_3)


def test_daily_login_counts_equal_the_batch_summary(spark, work):
    """The maintained counts equal the batch job over the same rows."""
    from bankpulse.operators.metrics import daily_login_summary

    rows = EVENTS_1 + EVENTS_2 + EVENTS_3
    for i, chunk in enumerate([EVENTS_1, EVENTS_2, EVENTS_3]):
        _land(spark, work, f"f{i}", chunk, "channel_activity")
    paths = dict(store=f"{work}/store", target=f"{work}/counts", checkpoint=f"{work}/checkpoint")
    _run(feeds.streaming_daily_login_counts(spark, f"{work}/landing", max_files_per_trigger=1, **paths))
    batch = daily_login_summary(spark.createDataFrame(rows, table_schema("channel_activity")))
    got = sorted((tuple(r) for r in feeds.read_daily_login_counts(spark, paths["target"]).collect()), key=str)
    want = sorted((tuple(r) for r in batch.select("event_date", "application", "event_message", "attempts", "users").collect()), key=str)
    assert got == want


def test_last_login_keeps_latest_attempt_and_ties(spark, work):
    paths = dict(store=f"{work}/store", target=f"{work}/latest", checkpoint=f"{work}/checkpoint")

    def latest():
        return sorted((tuple(r) for r in feeds.read_last_login(spark, paths["target"]).collect()), key=str)

    _land(spark, work, "f1", EVENTS_1, "channel_activity")
    _run(feeds.streaming_last_login(spark, f"{work}/landing", **paths))
    assert latest() == expected_last_login(EVENTS_1)

    _land(spark, work, "f2", EVENTS_2, "channel_activity")
    _land(spark, work, "f3", EVENTS_3, "channel_activity")
    _run(feeds.streaming_last_login(spark, f"{work}/landing", **paths))
    assert latest() == expected_last_login(EVENTS_1 + EVENTS_2 + EVENTS_3)
    erin = [r for r in latest() if r[0] == "erin"]
    assert {r[1] for r in erin} == {"WEB", "MOBILE"}


# Transactions: (txn_id, customer_id, contract_number, account_number, txn_time,
# status, type, operation, amount, beneficiary, ingested_at). All values are made up.
TXNS_1 = [
    (1, 10, "c10", 100, T(2024, 3, 1, 8, 15), "EXECUTED", "TRANSFER", "OUT", D("10.50"), "x", T(2024, 3, 1, 8, 16)),
    (2, 10, "c10", 100, T(2024, 3, 1, 8, 45), "PENDING", "TRANSFER", "OUT", D("5.00"), None, T(2024, 3, 1, 8, 46)),
    (3, 11, " C11 ", 101, T(2024, 3, 1, 9, 5), "EXECUTED", "BILL", "OUT", D("99.99"), "y", T(2024, 3, 1, 9, 5)),
    (3, 11, " C11 ", 101, T(2024, 3, 1, 9, 5), "EXECUTED", "BILL", "OUT", D("99.99"), "y", T(2024, 3, 1, 9, 5)),
    (4, None, None, None, T(2024, 3, 2, 0, 0), "FAILED", "BILL", "OUT", None, None, T(2024, 3, 2, 0, 1)),
]
TXNS_2 = [
    # Re-delivery of a pending transaction, now executed.
    (2, 10, "c10", 100, T(2024, 3, 1, 8, 45), "EXECUTED", "TRANSFER", "OUT", D("5.00"), None, T(2024, 3, 2, 9, 0)),
    # Exact repeat of a delivered row.
    (1, 10, "c10", 100, T(2024, 3, 1, 8, 15), "EXECUTED", "TRANSFER", "OUT", D("10.50"), "x", T(2024, 3, 1, 8, 16)),
    # Late transaction for an earlier hour.
    (5, 12, "c12", 102, T(2024, 3, 1, 8, 59), "EXECUTED", "TRANSFER", "IN", D("0.01"), None, T(2024, 3, 3, 0, 0)),
    (6, 12, "c12", 102, T(2024, 3, 3, 14, 0), "EXECUTED", "AIRTIME", "OUT", D("1.00"), None, T(2024, 3, 3, 14, 0)),
]


def expected_latest_txns(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[10] > latest[r[0]][10]:
            latest[r[0]] = r
    return sorted((r + (r[4].date(),) for r in latest.values()), key=lambda r: r[0])


def expected_hourly(rows):
    groups = {}
    for r in {(r[4].replace(minute=0, second=0, microsecond=0), r[5], r[0], r[8]) for r in rows}:
        n, total = groups.get((r[0], r[1]), (0, None))
        amount = r[3]
        groups[(r[0], r[1])] = (n + 1, total if amount is None else (amount if total is None else total + amount))
    return sorted(((k[0], k[1], v[0], v[1]) for k, v in groups.items()), key=str)


def test_txn_upsert_keeps_the_latest_delivery(spark, work):
    target, checkpoint = f"{work}/table", f"{work}/checkpoint"

    def table():
        return [tuple(r) for r in feeds.read_txn_table(spark, target).orderBy("txn_id").collect()]

    _land(spark, work, "t1", TXNS_1, "digital_txns")
    _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
    assert table() == expected_latest_txns(TXNS_1)

    _land(spark, work, "t2", TXNS_2, "digital_txns")
    _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
    assert table() == expected_latest_txns(TXNS_1 + TXNS_2)
    assert dict((r[0], r[5]) for r in table())[2] == "EXECUTED"


def test_hourly_totals_count_each_transaction_once(spark, work):
    paths = dict(store=f"{work}/store", target=f"{work}/totals", checkpoint=f"{work}/checkpoint")

    def totals():
        return sorted((tuple(r) for r in feeds.read_hourly_txn_totals(spark, paths["target"]).collect()), key=str)

    _land(spark, work, "t1", TXNS_1, "digital_txns")
    _run(feeds.streaming_hourly_txn_totals(spark, f"{work}/landing", **paths))
    assert totals() == expected_hourly(TXNS_1)

    # Repeated deliveries are exact copies here; a status change would move a
    # transaction between status groups, which the totals do not model.
    repeats = [r for r in TXNS_2 if r[0] != 2]
    _land(spark, work, "t2", repeats, "digital_txns")
    _run(feeds.streaming_hourly_txn_totals(spark, f"{work}/landing", **paths))
    assert totals() == expected_hourly(TXNS_1 + repeats)


def _forget_last_commit(checkpoint):
    """Drop the last commit marker, as if the job stopped after writing a batch but before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batches_change_nothing(spark, work):
    for name, chunk in [("f1", EVENTS_1), ("f2", EVENTS_2)]:
        _land(spark, work, name, chunk, "channel_activity")
    landing = f"{work}/landing"

    events = f"{work}/events"
    _run(feeds.login_event_ingest(spark, landing, f"{events}/table", f"{events}/checkpoint"))
    _forget_last_commit(f"{events}/checkpoint")
    _run(feeds.login_event_ingest(spark, landing, f"{events}/table", f"{events}/checkpoint"))
    got = [tuple(r) for r in feeds.read_event_table(spark, f"{events}/table").select(
        "event_id", "username", "application", "transaction_type", "event_message", "event_time", "ingested_at",
        "event_detail", "event_date").orderBy("event_id").collect()]
    assert got == expected_event_table(EVENTS_1 + EVENTS_2)

    counts = dict(store=f"{work}/c/store", target=f"{work}/c/counts", checkpoint=f"{work}/c/checkpoint")
    _run(feeds.streaming_daily_login_counts(spark, landing, **counts))
    _forget_last_commit(counts["checkpoint"])
    _run(feeds.streaming_daily_login_counts(spark, landing, **counts))
    got = sorted((tuple(r) for r in feeds.read_daily_login_counts(spark, counts["target"]).collect()), key=str)
    assert got == expected_daily_counts(EVENTS_1 + EVENTS_2)


def test_replayed_upsert_batch_changes_nothing(spark, work):
    for name, chunk in [("t1", TXNS_1), ("t2", TXNS_2)]:
        _land(spark, work, name, chunk, "digital_txns")
    target, checkpoint = f"{work}/table", f"{work}/checkpoint"
    _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
    _forget_last_commit(f"{checkpoint}/stream")
    _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
    got = [tuple(r) for r in feeds.read_txn_table(spark, target).orderBy("txn_id").collect()]
    assert got == expected_latest_txns(TXNS_1 + TXNS_2)


def test_upsert_keeps_one_row_of_a_transaction_that_changes_its_date(spark, work):
    target, checkpoint = f"{work}/table", f"{work}/checkpoint"
    # Transaction 4 is the only one of its date; 1 leaves others behind.
    moved = [
        (4, None, None, None, T(2024, 3, 5, 0, 0), "FAILED", "BILL", "OUT", None, None, T(2024, 3, 6, 0, 0)),
        (1, 10, "c10", 100, T(2024, 3, 5, 8, 15), "EXECUTED", "TRANSFER", "OUT", D("10.50"), "x", T(2024, 3, 6, 0, 0)),
    ]
    back = [(4, None, None, None, T(2024, 3, 2, 0, 0), "FAILED", "BILL", "OUT", None, None, T(2024, 3, 7, 0, 0))]
    landed = []
    for name, chunk in [("t1", TXNS_1), ("t2", moved), ("t3", back)]:
        _land(spark, work, name, chunk, "digital_txns")
        landed += chunk
        _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
        got = [tuple(r) for r in feeds.read_txn_table(spark, target).orderBy("txn_id").collect()]
        assert got == expected_latest_txns(landed)


def test_upsert_survives_a_stop_while_it_replaces_partitions(spark, work, monkeypatch):
    """The stop comes after a date's old folder is gone and before its new one is there."""
    target, checkpoint = f"{work}/table", f"{work}/checkpoint"
    _land(spark, work, "t1", TXNS_1, "digital_txns")
    _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
    _land(spark, work, "t2", TXNS_2, "digital_txns")

    def stop(result, path, partition):
        shutil.rmtree(os.path.join(path, "txn_date=2024-03-01"))
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(feeds, "_refresh", stop)
        with pytest.raises(StreamingQueryException):
            feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint).awaitTermination()
    _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
    got = [tuple(r) for r in feeds.read_txn_table(spark, target).orderBy("txn_id").collect()]
    assert got == expected_latest_txns(TXNS_1 + TXNS_2)


def test_batches_read_only_the_partitions_they_touch(spark, work):
    store = f"{work}/store"
    rows = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 2))], "event_id long, event_date date")
    feeds._write_batch_store(rows, store, 0, "event_date")
    read = feeds._store_rows(spark, store, [dt.date(2024, 3, 2)], "event_date")
    assert [r["event_id"] for r in read.collect()] == [2]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "2024-03-02" in plan.split("PartitionFilters")[1].split("]")[0]


def test_upsert_reads_only_the_index_ranges_and_dates_it_needs(spark, work):
    index = f"{work}/dates-by-id"
    far = 5 * feeds.IDS_PER_RANGE
    stored = spark.createDataFrame([(1, dt.date(2024, 3, 1)), (far, dt.date(2024, 3, 2))], "txn_id long, txn_date date")
    feeds._write_batch_store(feeds._dates_by_id(stored), index, 0, "id_range")
    batch = spark.createDataFrame([(far, dt.date(2024, 3, 9)), (far + 1, dt.date(2024, 3, 9))], stored.schema)
    earlier = feeds._earlier_dates(spark, index, batch)
    assert [r["txn_date"] for r in earlier.collect()] == [dt.date(2024, 3, 2)]
    plan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "id_range" in plan.split("PartitionFilters")[1].split("]")[0]


def test_upsert_lists_a_table_that_has_no_index_yet(spark, work):
    target, checkpoint = f"{work}/table", f"{work}/checkpoint"
    _land(spark, work, "t1", TXNS_1, "digital_txns")
    _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
    shutil.rmtree(f"{checkpoint}/dates-by-id")
    _land(spark, work, "t2", TXNS_2, "digital_txns")
    _run(feeds.txn_ingest_upsert(spark, f"{work}/landing", target, checkpoint))
    got = [tuple(r) for r in feeds.read_txn_table(spark, target).orderBy("txn_id").collect()]
    assert got == expected_latest_txns(TXNS_1 + TXNS_2)


def test_event_ids_are_remembered_on_disk_and_settings_return(spark, work):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    _land(spark, work, "e1", EVENTS_1, "channel_activity")
    _run(feeds.login_event_ingest(spark, f"{work}/landing", f"{work}/table", f"{work}/checkpoint"))
    assert spark.conf.get(key, None) == before
    with open(f"{work}/checkpoint/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


# Each stream as a function of (session, landing folder, work folder), with the folder its rows are written to.
STREAMS = {
    "last_login": (
        "channel_activity", "store",
        lambda s, src, w, **k: feeds.streaming_last_login(s, src, f"{w}/store", f"{w}/result", f"{w}/checkpoint", **k),
    ),
    "event_ingest": (
        "channel_activity", "result",
        lambda s, src, w, **k: feeds.login_event_ingest(s, src, f"{w}/result", f"{w}/checkpoint", **k),
    ),
    "daily_counts": (
        "channel_activity", "store",
        lambda s, src, w, **k: feeds.streaming_daily_login_counts(s, src, f"{w}/store", f"{w}/result", f"{w}/checkpoint", **k),
    ),
    "txn_upsert": (
        "digital_txns", "checkpoint/dates-by-id",
        lambda s, src, w, **k: feeds.txn_ingest_upsert(s, src, f"{w}/result", f"{w}/checkpoint", **k),
    ),
    "hourly_totals": (
        "digital_txns", "store",
        lambda s, src, w, **k: feeds.streaming_hourly_txn_totals(s, src, f"{w}/store", f"{w}/result", f"{w}/checkpoint", **k),
    ),
}


def _made_up_rows(table, n):
    """Made-up logins or transactions of one day, each by another user."""
    day = T(2024, 3, 1)
    if table == "channel_activity":
        return [(i, f"user{i}", "WEB", "LoginTransaction", "Success", day, day, None) for i in range(n)]
    return [(i, i, f"c{i}", i, day, "EXECUTED", "BILL", "OUT", D("1.00"), None, day) for i in range(n)]


@pytest.mark.parametrize("name", STREAMS)
def test_a_backlog_takes_one_batch_and_few_files(spark, work, name):
    table, written, start = STREAMS[name]
    rows = _made_up_rows(table, 3000)
    _land(spark, work, "b1", rows[:1500], table)
    _land(spark, work, "b2", rows[1500:], table)
    _run(start(spark, f"{work}/landing", work))
    commits = f"{work}/checkpoint/stream/commits" if name == "txn_upsert" else f"{work}/checkpoint/commits"
    assert [f for f in os.listdir(commits) if f.isdigit()] == ["0"]
    for folder, _, files in os.walk(f"{work}/{written}"):
        assert len([f for f in files if f.endswith(".parquet")]) <= feeds.FILES_PER_PARTITION, folder


@pytest.mark.parametrize("name", STREAMS)
def test_small_batches_give_the_result_of_one_batch(spark, work, name):
    table, _, start = STREAMS[name]
    chunks = [EVENTS_1, EVENTS_2, EVENTS_3] if table == "channel_activity" else [TXNS_1, TXNS_2]
    for i, chunk in enumerate(chunks):
        _land(spark, work, f"s{i}", chunk, table)
    results = []
    for folder, options in (("one", {}), ("many", {"max_files_per_trigger": 1})):
        _run(start(spark, f"{work}/landing", f"{work}/{folder}", **options))
        result = spark.read.parquet(f"{work}/{folder}/result")
        results.append(sorted((tuple(r) for r in result.select(sorted(result.columns)).collect()), key=str))
    assert results[0] == results[1]


def test_a_stream_begun_with_state_logs_goes_on_without_them(spark, work, monkeypatch):
    _land(spark, work, "l1", EVENTS_1, "channel_activity")
    with monkeypatch.context() as patched:
        patched.setitem(feeds.STATE_ON_DISK, "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        _run(feeds.login_event_ingest(spark, f"{work}/landing", f"{work}/table", f"{work}/checkpoint"))
    _land(spark, work, "l2", EVENTS_2, "channel_activity")
    _run(feeds.login_event_ingest(spark, f"{work}/landing", f"{work}/table", f"{work}/checkpoint"))
    ids = [r["event_id"] for r in feeds.read_event_table(spark, f"{work}/table").collect()]
    assert sorted(ids) == sorted({r[0] for r in EVENTS_1 + EVENTS_2})
