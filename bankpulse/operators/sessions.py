"""Visits to the digital channels: each user's logins, enquiries and transactions without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.text import normalize_key
from bankpulse.functions.time import micros
from bankpulse.operators.logins import FRONT_OFFICE, LOGIN_TYPE
from bankpulse.operators.transactions import EXECUTED, distinct_txns

MICROS_PER_MINUTE = 60_000_000
COUNTS = ["logins", "successful_logins", "other_events", "txns", "executed_txns"]


def _one_if(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("long")


def _in_slots(rows: DataFrame, name: str, time: str, slot_micros: int) -> DataFrame:
    """``rows`` with ``slot``, the start of their slot of the clock; equal names and slots lie in one task.

    Rows without a name or a time are left out.
    """
    known = rows.filter(F.col(name).isNotNull() & F.col(time).isNotNull())
    at = micros(time)
    return known.withColumn("slot", at - F.pmod(at, F.lit(slot_micros))).repartition(name, "slot")


def digital_actions(channel_activity: DataFrame, digital_txns: DataFrame, slot_micros: int) -> DataFrame:
    """One row for each event outside the front office and each transaction, with what it counts as.

    ``username`` is spelled as delivered. Repeated deliveries share it and their slot, so that they
    meet where the slot is added up, and the actions are shuffled only once.
    """
    events = channel_activity.filter(F.col("application").isNotNull() & (F.col("application") != FRONT_OFFICE)).select(
        "event_id", "username", "transaction_type", "event_message", "event_time"
    )
    login = _one_if(F.col("transaction_type") == LOGIN_TYPE)
    executed = _one_if(F.col("status") == EXECUTED)
    zero = F.lit(0).cast("long")
    from_events = _in_slots(events, "username", "event_time", slot_micros).distinct().select(
        "username",
        "slot",
        F.col("event_time").alias("at"),
        login.alias("logins"),
        (login * _one_if(F.lower("event_message") == "success")).alias("successful_logins"),
        (1 - login).alias("other_events"),
        zero.alias("txns"),
        zero.alias("executed_txns"),
        F.lit(0).cast("decimal(18,2)").alias("executed_amount"),
    )
    txns = digital_txns.select("txn_id", "contract_number", "txn_time", "status", "amount")
    from_txns = distinct_txns(_in_slots(txns, "contract_number", "txn_time", slot_micros)).select(
        F.col("contract_number").alias("username"),
        "slot",
        F.col("txn_time").alias("at"),
        zero.alias("logins"),
        zero.alias("successful_logins"),
        zero.alias("other_events"),
        F.lit(1).cast("long").alias("txns"),
        executed.alias("executed_txns"),
        F.when(executed == 1, F.col("amount")).alias("executed_amount"),
    )
    return from_events.unionByName(from_txns)


def digital_sessions(channel_activity: DataFrame, digital_txns: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's actions, each at most ``pause_minutes`` after the one before.

    Actions in one slot of the clock as long as the pause always belong together. They are
    added up first, so that a login shared by many people reaches the window, which joins
    neighbouring slots, as a few rows a day. Actions without a user or a time are left out.
    """
    pause = pause_minutes * MICROS_PER_MINUTE
    sums = [F.sum(c).alias(c) for c in COUNTS]
    amount = F.sum("executed_amount").alias("executed_amount")
    slots = (
        digital_actions(channel_activity, digital_txns, pause)
        .groupBy("username", "slot")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), *sums, amount)
        .withColumn("username", normalize_key("username"))
    )
    in_order = Window.partitionBy("username").orderBy("first")
    # Slots of two spellings of one name can overlap, so the latest action so far counts.
    so_far = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(micros("first") - micros(so_far) > pause, F.lit(True))
    numbered = slots.withColumn("new", new.cast("int")).withColumn("visit", F.sum("new").over(in_order))
    visits = numbered.groupBy("username", "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), *sums, amount
    )
    total = F.coalesce("executed_amount", F.lit(0)).cast("decimal(28,2)").alias("executed_amount")
    return visits.select("username", "session_start", "session_end", *COUNTS, total)
