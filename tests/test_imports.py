"""Loading of badly typed text files. All rows here are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from bankpulse.session import fresh_work_path
from bankpulse.sources.imports import coerce_types, import_text_table

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
        T.StructField("note", T.StringType()),
    ]
)


@pytest.mark.parametrize(
    "row,wanted",
    [
        (("7", " 12.50 ", "2024-02-29 10:11:12.123456", "2024-02-29", " a "), (7, Decimal("12.50"), dt.datetime(2024, 2, 29, 10, 11, 12, 123456), dt.date(2024, 2, 29), " a ", None)),
        ((None, None, None, None, None), (None,) * 6),
        (("x", "1", "2024-13-45 10:00:00", "2023-02-29", ""), (None, Decimal("1.00"), None, None, "", "id,at,day")),
        (("1.5", "n/a", "2024", "2024-01", "\n"), (None, None, None, None, "\n", "id,amount,at,day")),
        (("", "1.005", "", "", "NULL"), (None, None, None, None, "NULL", "id,amount,at,day")),
        (("99999999999999999999", "12345678901234567.00", "2024-1-2", "2024-1-2", '"'), (None, None, dt.datetime(2024, 1, 2), dt.date(2024, 1, 2), '"', "id,amount")),
        (("-3", "-0.10", "2024-01-02T03:04:05", "2024-01-02", "é,\r\n"), (-3, Decimal("-0.10"), dt.datetime(2024, 1, 2, 3, 4, 5), dt.date(2024, 1, 2), "é,\r\n", None)),
    ],
)
def test_each_value_is_read_or_reported(spark, row, wanted):
    raw = spark.createDataFrame([row], "id string, amount string, at string, day string, note string")
    assert tuple(coerce_types(raw, SCHEMA).first()) == wanted


def test_files_with_quotes_line_breaks_and_short_rows(spark):
    path = fresh_work_path(spark, "delivery-test")
    lines = ["id,amount,at,day,note", '1,2.5,,,"a ""b"", c\nd"', '2,,,,""', "3,oops,,,", "4"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(path)
    found = {r.id: (r.amount, r.note, r.unreadable) for r in import_text_table(spark, path, SCHEMA).collect()}
    assert found == {1: (Decimal("2.50"), 'a "b", c\nd', None), 2: (None, "", None), 3: (None, None, "amount"), 4: (None, None, None)}


def test_missing_columns_are_null(spark):
    raw = spark.createDataFrame([("5",)], "ID string")
    assert tuple(coerce_types(raw, SCHEMA).first()) == (5, None, None, None, None, None)
