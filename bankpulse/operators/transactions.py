"""Digital transactions and ledger fees.

Repeated deliveries of a transaction are exact copies sharing ``txn_id``; measures
that count rows de-duplicate on ``txn_id`` first, while max/min measures need not.
Date filters are applied before de-duplication so they reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.text import contains_ignore_case, normalize_key
from bankpulse.functions.time import midnight, month_start, on_days, round_half_even_int, six_month_start

EXECUTED = "Executed"
TXN_COLUMNS = [
    "txn_id",
    "customer_id",
    "contract_number",
    "account_number",
    "txn_time",
    "status",
    "type",
    "operation",
    "amount",
    "beneficiary",
    "ingested_at",
]


def distinct_txns(digital_txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``.

    Repeated deliveries are exact copies, so a hash ``distinct`` over the projected
    columns removes them (partial aggregation map-side, no sort).
    """
    return digital_txns.distinct()


def txn_outcome(status: Column | str = "status") -> Column:
    """``Success`` for status exactly ``Executed``; anything else, NULL included, is ``Failed``."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == EXECUTED, "Success").otherwise("Failed")


def txn_history(digital_txns: DataFrame, today: Column, months: int = 6) -> DataFrame:
    """Transactions since the first day of the month ``months`` back, with their outcome."""
    start = F.trunc(F.add_months(today, -months), "month")
    return (
        distinct_txns(digital_txns.filter(F.col("txn_time") >= midnight(start)))
        .select(*TXN_COLUMNS, txn_outcome().alias("transaction_status"))
    )


def txn_period(ts: Column | str, anchor: Column, mode: str = "month_number") -> Column:
    """Month distance to the anchor.

    ``month_number`` compares month numbers only, ignoring the year (December against
    a January anchor is 11); ``calendar`` counts calendar months.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    if mode == "calendar":
        diff = F.lit(12) * (F.year(anchor) - F.year(t)) + F.month(anchor) - F.month(t)
    elif mode == "month_number":
        diff = F.month(anchor) - F.month(t)
    else:
        raise ValueError(f"unknown period mode {mode!r}")
    return F.abs(diff).cast("int")


def recent_transactions(digital_txns: DataFrame, anchor: Column, today: Column, max_period: int = 4, mode: str = "month_number", months: int = 6) -> DataFrame:
    """Transaction history with ``period < max_period``, normalised username, outcome and period."""
    period = txn_period("txn_time", anchor, mode)
    return (
        txn_history(digital_txns, today, months)
        .select(
            *TXN_COLUMNS,
            normalize_key("contract_number").alias("username"),
            "transaction_status",
            period.alias("period"),
        )
        .filter(F.col("period") < max_period)
    )


def txn_totals(recent: DataFrame) -> DataFrame:
    """Number of transactions per non-NULL username: ``username, total_txns``."""
    return recent.filter(F.col("username").isNotNull()).groupBy("username").agg(F.count("*").alias("total_txns"))


def txn_summary(recent: DataFrame) -> DataFrame:
    """Per username: outcome counts, whole-percent success rate and the latest transaction(s).

    The latest transactions are found by joining the per-user maximum back on
    ``(username, txn_time)``, which spreads a heavy user's rows over many keys.
    """
    users = recent.filter(F.col("username").isNotNull())
    stats = users.groupBy("username").agg(
        F.count_if(F.col("transaction_status") == "Failed").alias("failed"),
        F.count_if(F.col("transaction_status") == "Success").alias("success"),
        F.max("txn_time").alias("last_txn_date"),
    )
    total = F.col("failed") + F.col("success")
    stats = stats.select(
        "username",
        "failed",
        "success",
        total.alias("total_txns"),
        F.when(total > 0, round_half_even_int(F.col("success").cast("double") / total * 100)).alias("txn_success_rate"),
        "last_txn_date",
    )
    last = users.select(
        "username",
        F.col("txn_time").alias("last_txn_date"),
        F.col("transaction_status").alias("last_txn_status"),
        F.col("type").alias("last_txn"),
    )
    return stats.join(last, ["username", "last_txn_date"]).select(
        "username", "failed", "success", "total_txns", "txn_success_rate", "last_txn_date", "last_txn_status", "last_txn"
    )


def executed_txn_volume(digital_txns: DataFrame, today: Column, days: int = 90) -> DataFrame:
    """Executed transactions since ``today - days`` per customer, account, time and operation."""
    rows = distinct_txns(
        digital_txns.filter((F.col("status") == EXECUTED) & (F.col("txn_time") >= midnight(F.date_sub(today, days))))
    )
    return rows.groupBy("customer_id", "account_number", "txn_time", "operation").agg(
        F.count("customer_id").alias("volume"), F.min("txn_time").alias("first_txn_time")
    )


def latest_txns(digital_txns: DataFrame, today: Column, days: int = 30) -> DataFrame:
    """Latest time per known customer, type, amount and account in ``today - days .. today``.

    These rows answer for the customers and for the groups of that period, with one read.
    """
    return (
        digital_txns.filter(on_days("txn_time", F.date_sub(today, days), today) & F.col("customer_id").isNotNull())
        .groupBy("customer_id", "type", "amount", "account_number")
        .agg(F.max("txn_time").alias("txn_time"))
    )


def latest_txn_groups(digital_txns: DataFrame, today: Column, days: int = 30) -> DataFrame:
    """Latest transaction date per customer, type, amount and account in ``today - days .. today``."""
    return (
        digital_txns.filter(on_days("txn_time", F.date_sub(today, days), today))
        .groupBy("customer_id", "type", "amount", "account_number")
        .agg(F.max(F.to_date("txn_time")).alias("max_tran_date"))
        .select(
            "customer_id",
            "type",
            F.col("amount").alias("transaction_amount"),
            "account_number",
            "max_tran_date",
        )
    )


def txn_customers_between(digital_txns: DataFrame, first: Column, last: Column) -> DataFrame:
    """Distinct non-NULL customers with a transaction attempt dated ``first .. last``."""
    return (
        digital_txns.filter(on_days("txn_time", first, last) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )


def fee_postings(ledger_postings: DataFrame, gl_code: str = "26500", serial: int = 3) -> DataFrame:
    """Charge debits on the digital fee ledger code whose narrative mentions charges."""
    return ledger_postings.filter(
        (F.col("gl_code") == gl_code)
        & (F.col("debit_credit") == "D")
        & (F.col("serial_number") == serial)
        & contains_ignore_case("narrative", "charges")
    ).select(
        "posting_id",
        "account_number",
        "transaction_date",
        F.col("amount").alias("charge_amount"),
        "narrative",
    )


def fee_attribution(groups: DataFrame, fees: DataFrame) -> DataFrame:
    """Each transaction group with every fee posted to its account on its latest day.

    Both the account and the day are join keys, so a busy account spreads over its days.
    """
    day_fees = fees.select(
        F.col("account_number").alias("_acct"),
        F.to_date("transaction_date").alias("_day"),
        "transaction_date",
        "charge_amount",
        "narrative",
    )
    cond = (groups["account_number"] == day_fees["_acct"]) & (groups["max_tran_date"] == day_fees["_day"])
    return groups.join(day_fees, cond, "left").select(
        "customer_id",
        "type",
        "transaction_amount",
        "account_number",
        "max_tran_date",
        "transaction_date",
        "charge_amount",
        "narrative",
    )


def monthly_fee_income(fees: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Charge income per account and month, with the account's customer (aggregated before the join)."""
    per_month = fees.groupBy("account_number", month_start("transaction_date").alias("month")).agg(
        F.count("*").alias("fees"), F.sum("charge_amount").cast("decimal(28,2)").alias("fee_total")
    )
    owners = bank_accounts.select("account_number", "customer_id")
    return per_month.join(owners, "account_number", "left").select(
        "account_number", "month", "customer_id", "fees", "fee_total"
    )


def txn_outcomes_by_type_month(digital_txns: DataFrame) -> DataFrame:
    """Monthly attempts, executions, success rate, executed value and customers per type."""
    executed = F.col("status") == EXECUTED
    agg = (
        distinct_txns(digital_txns.select("txn_id", "txn_time", "type", "status", "amount", "customer_id"))
        .groupBy(month_start("txn_time").alias("month"), "type")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(executed).alias("executed"),
            F.coalesce(F.sum(F.when(executed, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("executed_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    return agg.select(
        "month",
        "type",
        "attempts",
        "executed",
        (F.col("executed").cast("double") / F.col("attempts") * 100).alias("success_rate"),
        "executed_amount",
        "customers",
    )


def approx_txn_amount_quantiles(digital_txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of executed amounts per type (sketch, no sort)."""
    rows = distinct_txns(digital_txns.filter(F.col("status") == EXECUTED).select("txn_id", "type", "amount"))
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.95], accuracy)
    return (
        rows.groupBy("type")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
