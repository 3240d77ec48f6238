"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()], [d[0] for d in con.description]


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = spark_rows(spark_df)
    want, cols = duck_rows(con, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:5]
        only_w = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\nonly spark: {only_g}\nonly sql: {only_w}"
        )


TABLES = [
    "region_dim", "branch_dim", "bank_customers", "customer_details", "bank_accounts", "account_snapshots",
    "enrol_connect", "enrol_onboard", "channel_activity", "digital_txns", "ledger_postings", "follow_up_contacts",
    "leads",
]


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
