"""Digital charges matched to the transactions that caused them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.time import micros
from bankpulse.operators.transactions import EXECUTED, distinct_txns

MICROS_PER_HOUR = 3_600_000_000


def charged_transactions(charges: DataFrame, txns: DataFrame, within_hours: int = 24) -> DataFrame:
    """Each charge with ``txn_id``, its account's latest transaction up to ``within_hours`` before it.

    Of several transactions at that same time the smallest ``txn_id`` counts; without any, it is NULL.
    Time is cut into stretches of ``within_hours``: the transaction lies in the charge's own stretch,
    or is the last one of the stretch before. So a busy account is spread over its stretches.
    """
    width = within_hours * MICROS_PER_HOUR

    def placed(df: DataFrame, time: str) -> DataFrame:
        at = micros(time)
        return df.withColumn("at", at).withColumn("stretch", (at - F.pmod(at, F.lit(width))))

    # The later struct is the later transaction, or the smaller id at the same time.
    candidate = F.struct("at", (-F.col("txn_id")).alias("order"), "txn_id")
    usable = txns.filter(F.col("account_number").isNotNull() & F.col("txn_time").isNotNull())
    from_txns = placed(usable, "txn_time").select("account_number", "stretch", "at", candidate.alias("txn"))
    from_charges = placed(charges, "transaction_date").select(
        "account_number", "stretch", "at", "posting_id", "transaction_date", "charge_amount", F.lit(True).alias("is_charge")
    )
    before = Window.partitionBy("account_number", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    own = (
        from_charges.unionByName(from_txns, allowMissingColumns=True)
        .withColumn("own", F.max("txn").over(before))
        .filter("is_charge")
    )
    last = from_txns.groupBy("account_number", (F.col("stretch") + width).alias("stretch")).agg(F.max("txn").alias("earlier"))
    near = F.when(F.col("earlier.at") >= F.col("at") - width, F.col("earlier.txn_id"))
    return own.join(last, ["account_number", "stretch"], "left").select(
        "posting_id", "account_number", "transaction_date", "charge_amount", F.coalesce("own.txn_id", near).alias("txn_id")
    )


def charge_reconciliation(fees: DataFrame, digital_txns: DataFrame, within_hours: int = 24) -> DataFrame:
    """Every charge with its transaction, and every executed transaction that nobody charged.

    ``outcome`` is ``charged``, ``not charged`` (no charge) or ``no transaction``. Each charge
    appears once, so ``charge_amount`` adds up to the total of all charges.
    """
    executed = digital_txns.filter(F.col("status") == EXECUTED)
    txns = distinct_txns(executed.select("txn_id", "account_number", "type", "txn_time"))
    matched = charged_transactions(fees, txns, within_hours)
    # Charges without a transaction have no key; their own number spreads them over the tasks.
    alone = F.when(F.col("txn_id").isNull(), F.col("posting_id")).otherwise(0)
    charges = matched.withColumn("alone", alone).withColumnRenamed("account_number", "charged_account").withColumn("has_charge", F.lit(True))
    both = txns.withColumn("alone", F.lit(0).cast("long")).withColumn("has_txn", F.lit(True)).join(charges, ["txn_id", "alone"], "full")
    outcome = F.when(F.col("has_txn") & F.col("has_charge"), "charged").when(F.col("has_txn"), "not charged").otherwise("no transaction")
    return both.select(
        "txn_id",
        "posting_id",
        F.coalesce("account_number", "charged_account").alias("account_number"),
        "type",
        "txn_time",
        "transaction_date",
        "charge_amount",
        outcome.alias("outcome"),
    )
