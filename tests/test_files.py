"""Report files, lake extracts and the input check, on rows built here."""

import datetime as dt
import os

import pytest

from bankpulse import queries
from bankpulse.config import DEFAULT_CONFIG
from bankpulse.plans.daily_run import daily_report_run
from bankpulse.sources import files
from bankpulse.sources.tables import (
    REQUIRED_COLUMNS,
    MissingColumnsError,
    Tables,
    required_columns_check,
    table_schema,
    validate_inputs,
)

T = dt.datetime

# Made-up customers whose text needs quoting or must survive unchanged.
CUSTOMERS = [
    (1, "Plain Name", "M", 10, "S1", T(2020, 1, 1), 1, "+254 (700) 000001", "Y"),
    (2, 'Says "hi", twice', "F", None, "S2", T(2020, 1, 2, 3, 4, 5, 123456), 2, None, "N"),
    (3, "Line one\nline two", None, 11, None, None, None, "0700", None),
    (4, "  spaced  ", "F", 12, "S1", T(1999, 12, 31, 23, 59, 59), 3, " 0711 ", "Y"),
    (5, "Åsa Øberg-Ñúñez", "M", 13, "S3", T(2021, 6, 1), 4, "", "Y"),
    (6, "comma, inside", "M", 14, "S3", T(2021, 6, 1), 4, "0722", ""),
    (6, "comma, inside", "M", 14, "S3", T(2021, 6, 1), 4, "0722", ""),
    (7, None, None, None, None, None, None, None, None),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_csv_round_trip_returns_every_row_unchanged(spark, tmp_path):
    df = spark.createDataFrame(CUSTOMERS, table_schema("bank_customers"))
    back = files.csv_round_trip(spark, df, str(tmp_path / "out"))
    assert back.schema == df.schema
    assert rows(back) == rows(df)


def test_csv_export_replaces_earlier_output(spark, tmp_path):
    df = spark.createDataFrame(CUSTOMERS, table_schema("bank_customers"))
    path = str(tmp_path / "out")
    files.csv_export(df, path)
    files.csv_export(df, path)
    back = files.csv_read(spark, path, df.schema)
    assert back.count() == len(CUSTOMERS)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv") and os.path.getsize(os.path.join(path, f)))) as fh:
        assert fh.readline().strip() == ",".join(c for c, _ in REQUIRED_COLUMNS["bank_customers"])


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_extract_keeps_every_row_whatever_the_partition_count(spark, tmp_path, partitions):
    # Made-up events, with repeated deliveries, a NULL id and a very long detail.
    long_detail = "x" * 50_000
    events = [
        (i, f"user{i % 5}" if i % 4 else None, "WEB", "LoginTransaction", "Success", T(2024, 1, 1), T(2024, 1, 1), None)
        for i in range(1, 60)
    ]
    events += events[:10]
    events.append((None, None, None, None, None, None, None, long_detail))
    df = spark.createDataFrame(events, table_schema("channel_activity"))
    out = files.extract_table(df, str(tmp_path / "lake"), partitions, "event_id")
    assert out.schema == df.schema
    assert rows(out) == rows(df)
    out_again = files.extract_table(df, str(tmp_path / "lake"), partitions, "event_id")
    assert out_again.count() == len(events)


def test_extract_rejects_a_non_positive_partition_count(spark, tmp_path):
    df = spark.createDataFrame([], table_schema("channel_activity"))
    with pytest.raises(ValueError):
        files.extract_table(df, str(tmp_path / "lake"), 0, "event_id")


def _broken_tables(spark, sample):
    """The sample tables with one column dropped and one retyped."""
    customers = spark.read.parquet(os.path.join(sample, "bank_customers.parquet")).drop("phone")
    branches = spark.read.parquet(os.path.join(sample, "branch_dim.parquet"))
    branches = branches.withColumn("branch_id", branches["branch_id"].cast("string"))
    return Tables(spark, sample).with_table("bank_customers", customers).with_table("branch_dim", branches)


def test_required_columns_check_reports_missing_and_mistyped(spark, sf0001):
    good = required_columns_check(Tables(spark, sf0001)).collect()
    assert len(good) == sum(len(v) for v in REQUIRED_COLUMNS.values())
    assert all(r.ok for r in good)

    bad = {(r.table_name, r.column_name): r for r in required_columns_check(_broken_tables(spark, sf0001)).collect()}
    assert bad[("bank_customers", "phone")].found_type is None
    assert bad[("bank_customers", "phone")].ok is False
    assert bad[("branch_dim", "branch_id")].found_type == "string"
    assert bad[("branch_dim", "branch_id")].ok is False
    assert sum(not r.ok for r in bad.values()) == 2
    with pytest.raises(MissingColumnsError):
        validate_inputs(_broken_tables(spark, sf0001))


def test_daily_run_stops_before_writing_when_inputs_are_wrong(spark, sf0001, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in REQUIRED_COLUMNS:
        if name != "bank_customers":
            os.symlink(os.path.join(sf0001, f"{name}.parquet"), root / f"{name}.parquet")
    spark.read.parquet(os.path.join(sf0001, "bank_customers.parquet")).drop("phone").write.parquet(
        str(root / "bank_customers.parquet")
    )
    out = tmp_path / "reports"
    with pytest.raises(MissingColumnsError):
        daily_report_run(spark, str(root), str(out), DEFAULT_CONFIG)
    assert not out.exists()


def test_daily_run_twice_leaves_the_same_folders(spark, sf0001, tmp_path):
    out = str(tmp_path / "reports")
    first = {r.report: r.row_count for r in daily_report_run(spark, sf0001, out).collect()}
    snapshot = {name: sorted(os.listdir(os.path.join(out, name))) for name in first}
    second = {r.report: r.row_count for r in daily_report_run(spark, sf0001, out).collect()}
    assert first == second
    assert set(first) == {"customer_engagement", "recent_transactions", "follow_up_conversion", "customer_geography"}
    for name in first:
        parts = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]
        assert len(parts) == len([f for f in snapshot[name] if f.endswith(".csv")])


@pytest.mark.parametrize("job", ["customer_geography_report", "recent_transactions_report", "follow_up_conversion_report"])
def test_report_jobs_return_what_they_wrote_as_text(spark, sf0001, job):
    report = getattr(queries, job)(spark, sf0001)
    written = report.inputFiles()
    assert written and all(path.endswith(".csv") for path in written)
    first = spark.read.text(written[0]).first()[0]
    assert first == ",".join(report.columns)
