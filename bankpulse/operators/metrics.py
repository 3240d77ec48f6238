"""Dashboard measures: daily and monthly activity, approximate reach, lateness audit.

Approximate distinct counts use HyperLogLog++ sketches, which merge map-side and
keep a fixed, small state per group however many users a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.classify import channel_of
from bankpulse.functions.text import normalize_key
from bankpulse.functions.time import month_start
from bankpulse.operators.logins import STATUS_FAILED, login_type_events, success_flag

# Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.01
LATE_AFTER_MICROS = 3_600_000_000


def daily_login_summary(channel_activity: DataFrame) -> DataFrame:
    """Daily login attempts and distinct users per application and message, all applications."""
    events = login_type_events(channel_activity).select(
        "event_id",
        F.to_date("event_time").alias("event_date"),
        "application",
        "event_message",
        normalize_key("username").alias("username"),
    ).distinct()
    return events.groupBy("event_date", "application", "event_message").agg(
        F.count("*").alias("attempts"), F.count_distinct("username").alias("users")
    )


def monthly_active_users(logins: DataFrame) -> DataFrame:
    """Per month and channel: users with a success, attempts and failures."""
    return logins.groupBy(month_start("login_time").alias("month"), channel_of("device").alias("channel")).agg(
        F.count_distinct(F.when(success_flag(), F.col("username"))).alias("active_users"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("login_status") == STATUS_FAILED).alias("failed"),
    )


def approx_daily_active_users(logins: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per day and channel: successful logins (exact) and distinct users (sketch)."""
    return (
        logins.filter(success_flag())
        .groupBy(F.to_date("login_time").alias("day"), channel_of("device").alias("channel"))
        .agg(F.count("*").alias("logins"), F.approx_count_distinct("username", rsd).alias("approx_users"))
    )


def approx_monthly_reach(digital_txns: DataFrame, geography: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per month and customer region: distinct transactions (exact) and customers reached (sketch)."""
    rows = (
        digital_txns.filter(F.col("customer_id").isNotNull())
        .select("txn_id", "customer_id", month_start("txn_time").alias("month"))
        .distinct()
        .groupBy("customer_id", "month")
        .agg(F.count("*").alias("txns"))
    )
    regions = geography.select("customer_id", "region_name")
    return (
        rows.join(regions, "customer_id", "left")
        .groupBy("month", "region_name")
        .agg(F.sum("txns").alias("txns"), F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    )


def _lateness(df: DataFrame, source: str, id_col: str, time_col: str) -> DataFrame:
    delay = F.timestamp_diff("MICROSECOND", F.col(time_col), F.col("ingested_at"))
    return (
        df.select(id_col, time_col, "ingested_at")
        .distinct()
        .select(F.lit(source).alias("source"), F.to_date(time_col).alias("day"), delay.alias("_delay"))
    )


def late_arrival_audit(channel_activity: DataFrame, digital_txns: DataFrame) -> DataFrame:
    """Per source and event day: distinct rows, rows over an hour late, and the worst delay in seconds."""
    both = _lateness(channel_activity, "channel_activity", "event_id", "event_time").unionByName(
        _lateness(digital_txns, "digital_txns", "txn_id", "txn_time")
    )
    return both.groupBy("source", "day").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("_delay") > LATE_AFTER_MICROS).alias("late_rows"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )

