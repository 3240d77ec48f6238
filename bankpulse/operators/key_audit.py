"""An audit of links between tables: rows whose key finds no partner.

The reports drop or blank such rows without a word, so this says how many there are. Keys are
counted before they meet the parent tables: a key with millions of rows is one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.text import normalize_key
from bankpulse.operators.onboarding import contract_map
from bankpulse.sources.tables import Tables

CONTRACTS = "contract_map"
#: Child table, its columns, and the parent table of each.
LINKS: dict[str, dict[str, str]] = {
    "branch_dim": {"region_code": "region_dim"},
    "bank_customers": {"branch_id": "branch_dim"},
    "customer_details": {"customer_id": "bank_customers"},
    "bank_accounts": {"branch_id": "branch_dim", "customer_id": "bank_customers"},
    "account_snapshots": {"branch_id": "branch_dim", "customer_id": "bank_customers", "account_number": "bank_accounts"},
    "enrol_connect": {"customer_id": "bank_customers"},
    "enrol_onboard": {"customer_id": "bank_customers"},
    "digital_txns": {"customer_id": "bank_customers", "account_number": "bank_accounts", "contract_number": CONTRACTS},
    "follow_up_contacts": {"customer_id": "bank_customers"},
    "leads": {"customer_id": "bank_customers"},
    "ledger_postings": {"account_number": "bank_accounts"},
    "channel_activity": {"username": CONTRACTS},
}


def _key(column: str, parent: str) -> Column:
    """Contracts compare as normalised text, all other keys by their value."""
    return normalize_key(column) if parent == CONTRACTS else F.col(column).cast("string")


def unmatched_key_audit(tables: Tables, links: dict[str, dict[str, str]] = LINKS) -> DataFrame:
    """One row per link: its rows, those with a NULL key, and rows and keys that the parent lacks."""
    counted, parents = [], {}
    for child, columns in links.items():
        # One scan of a table serves all of its links.
        keys = [F.struct(F.lit(c).alias("child_column"), F.lit(p).alias("parent_table"), _key(c, p).alias("key")) for c, p in columns.items()]
        rows = tables.get(child).select(F.lit(child).alias("child_table"), F.explode(F.array(*keys)).alias("of"))
        counted.append(rows.select("child_table", "of.*"))
        for column, parent in columns.items():
            parents[parent] = "contract_number" if parent == CONTRACTS else column
    known = []
    for parent, column in parents.items():
        rows = contract_map(tables.enrol_connect, tables.enrol_onboard) if parent == CONTRACTS else tables.get(parent)
        known.append(rows.select(F.lit(parent).alias("parent_table"), _key(column, parent).alias("key")))
    link, key = ["child_table", "child_column", "parent_table"], ["parent_table", "key"]
    keys = _union(counted).groupBy(*link, "key").agg(F.count("*").alias("n_rows"))
    found = keys.join(_union(known).distinct().withColumn("known", F.lit(True)), key, "left")
    lacking = F.col("key").isNotNull() & F.col("known").isNull()
    measured = found.groupBy(*link).agg(
        F.sum("n_rows").alias("total_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("n_rows"))).alias("null_rows"),
        F.sum(F.when(lacking, F.col("n_rows"))).alias("unmatched_rows"),
        F.count_if(lacking).alias("unmatched_keys"),
    )
    # A link whose child table is empty has a row as well.
    every = tables.spark.createDataFrame([(t, c, p) for t, columns in links.items() for c, p in columns.items()], link)
    return every.join(measured, link, "left").na.fill(0)


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for frame in others:
        first = first.unionByName(frame)
    return first
