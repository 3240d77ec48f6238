"""Input tables: where they live, what columns the jobs need, and a check of both.

Each table is read lazily from ``<root>/<name>.parquet`` (a file or a folder of part
files). Nothing is read until a job runs, and Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.session import path_exists

# Columns and Spark types each input table must carry. Extra columns are allowed.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "region_dim": [("region_code", "int"), ("region_name", "string")],
    "branch_dim": [("branch_id", "int"), ("branch_name", "string"), ("region_code", "int")],
    "bank_customers": [
        ("customer_id", "bigint"),
        ("customer_name", "string"),
        ("gender", "string"),
        ("occupation_id", "bigint"),
        ("sector_code", "string"),
        ("customer_open_date", "timestamp_ntz"),
        ("branch_id", "int"),
        ("phone", "string"),
        ("digital_flag", "string"),
    ],
    "customer_details": [
        ("customer_id", "bigint"),
        ("name", "string"),
        ("customer_type", "int"),
        ("gender", "string"),
        ("marital_status", "string"),
        ("date_of_birth", "timestamp_ntz"),
        ("town", "string"),
        ("district", "string"),
        ("region", "string"),
    ],
    "bank_accounts": [
        ("account_number", "bigint"),
        ("customer_id", "bigint"),
        ("account_open_date", "timestamp_ntz"),
        ("branch_id", "int"),
        ("closure_flag", "string"),
        ("product_code", "string"),
    ],
    "account_snapshots": [
        ("reporting_date", "date"),
        ("account_number", "bigint"),
        ("customer_id", "bigint"),
        ("branch_id", "int"),
        ("account_status", "string"),
        ("closure_flag", "string"),
    ],
    "enrol_connect": [
        ("contract_number", "bigint"),
        ("customer_id", "bigint"),
        ("contract_created", "timestamp_ntz"),
        ("trust_flag", "string"),
        ("trust_date", "timestamp_ntz"),
    ],
    "enrol_onboard": [
        ("contract_number", "string"),
        ("customer_id", "bigint"),
        ("onboarded_date", "timestamp_ntz"),
        ("status", "string"),
        ("trust_date", "timestamp_ntz"),
    ],
    "channel_activity": [
        ("event_id", "bigint"),
        ("username", "string"),
        ("application", "string"),
        ("transaction_type", "string"),
        ("event_message", "string"),
        ("event_time", "timestamp_ntz"),
        ("ingested_at", "timestamp_ntz"),
        ("event_detail", "string"),
    ],
    "digital_txns": [
        ("txn_id", "bigint"),
        ("customer_id", "bigint"),
        ("contract_number", "string"),
        ("account_number", "bigint"),
        ("txn_time", "timestamp_ntz"),
        ("status", "string"),
        ("type", "string"),
        ("operation", "string"),
        ("amount", "decimal(18,2)"),
        ("beneficiary", "string"),
        ("ingested_at", "timestamp_ntz"),
    ],
    "ledger_postings": [
        ("posting_id", "bigint"),
        ("account_number", "bigint"),
        ("transaction_date", "timestamp_ntz"),
        ("amount", "decimal(18,2)"),
        ("gl_code", "string"),
        ("debit_credit", "string"),
        ("narrative", "string"),
        ("serial_number", "int"),
    ],
    "follow_up_contacts": [
        ("customer_id", "bigint"),
        ("contacted_on", "timestamp_ntz"),
        ("agent_code", "string"),
        ("contact_method", "string"),
        ("outcome", "string"),
        ("notes", "string"),
    ],
}


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": T.DecimalType(18, 2),
}


def table_schema(name: str) -> T.StructType:
    """Declared schema of an input table, for streaming reads and CSV read-back."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in REQUIRED_COLUMNS[name]])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    spark = SparkSession.getActiveSession()
    if "://" in root or (path_exists(spark, candidate) if spark else os.path.exists(candidate)):
        return candidate
    return os.path.join(root, name)


class Tables:
    """Lazy access to the input tables under one root folder.

    ``tables.channel_activity`` returns a DataFrame over that table. Frames are
    cached per name only as plan objects, never as data.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in REQUIRED_COLUMNS:
            raise AttributeError(name)
        return self.get(name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy that reads ``name`` from ``df`` instead of the folder."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames)


def required_columns_check(tables: Tables, names: list[str] | None = None) -> DataFrame:
    """One row per required column: expected and found Spark type, and whether they agree.

    Only schemas are inspected (no data is read); the result is a small frame built on
    the driver from metadata.
    """
    rows = []
    for name in names or list(REQUIRED_COLUMNS):
        found = {f.name: f.dataType.simpleString() for f in tables.get(name).schema.fields}
        for column, expected in REQUIRED_COLUMNS[name]:
            got = found.get(column)
            rows.append((name, column, expected, got, got == expected))
    schema = "table_name string, column_name string, expected_type string, found_type string, ok boolean"
    return tables.spark.createDataFrame(rows, schema)


class MissingColumnsError(ValueError):
    """Raised when an input table lacks a required column or has the wrong type."""


def validate_inputs(tables: Tables, names: list[str] | None = None) -> None:
    """Stop a run before it writes anything if a required column is missing or mistyped."""
    bad = []
    for name in names or list(REQUIRED_COLUMNS):
        found = {f.name: f.dataType.simpleString() for f in tables.get(name).schema.fields}
        for column, expected in REQUIRED_COLUMNS[name]:
            if found.get(column) != expected:
                bad.append(f"{name}.{column}: expected {expected}, found {found.get(column)}")
    if bad:
        raise MissingColumnsError("; ".join(bad))
