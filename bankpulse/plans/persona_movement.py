"""How digital profiles move between personas from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.text import normalize_key
from bankpulse.operators.logins import success_flag
from bankpulse.plans.engagement import persona


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _active_months(rows: DataFrame, user: Column, day: Column, name: str) -> DataFrame:
    """The numbers of the months in which each user has a row."""
    return rows.groupBy(user.alias("contract_number")).agg(F.collect_set(_month_number(day)).alias(name))


def persona_movement(logins: DataFrame, digital_txns: DataFrame, contracts: DataFrame) -> DataFrame:
    """``month, from_persona, to_persona, profiles``: profiles by their persona of a month and of the one before.

    ``contracts`` are enrolled contracts with ``enrolled_on``. Every month between the first and the
    last login counts, and each profile from the month of its enrolment on, also in months
    without activity. Each user's months are gathered first; the states are then spelled out
    and counted in the same stage, so that only counts are shuffled.
    """
    first, last = logins.agg(*[_month_number(f("login_time")) for f in (F.min, F.max)]).first()
    if first is None:
        first, last = 1, 0
    profiles = contracts.groupBy("contract_number").agg(_month_number(F.min("enrolled_on")).alias("enrolled"))
    logged = _active_months(logins.where(success_flag()), F.col("username"), F.col("login_time"), "logged")
    traded = _active_months(digital_txns, normalize_key("contract_number"), F.col("txn_time"), "traded")
    states = profiles.join(logged, "contract_number", "left").join(traded, "contract_number", "left")
    start = F.greatest("enrolled", F.lit(first))

    def state(month: Column) -> Column:
        active = [F.coalesce(F.array_contains(name, month), F.lit(False)).cast("int") for name in ("logged", "traded")]
        return persona(*active)

    def move(month: Column) -> Column:
        before = F.when(month > start, state(month - 1))
        return F.struct(month.alias("month"), before.alias("from_persona"), state(month).alias("to_persona"))

    moves = states.where(start <= last).select(F.explode(F.transform(F.sequence(start, F.lit(last)), move)).alias("move"))
    counted = moves.select("move.*").groupBy("month", "from_persona", "to_persona").agg(F.count("*").alias("profiles"))
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return counted.withColumn("month", day)
