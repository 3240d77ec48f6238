"""Digital status of enrolled customers with open accounts, and their open accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.operators import accounts, logins, onboarding, transactions
from bankpulse.functions.text import normalize_key

ACTIVE = "ACTIVE"
DORMANT = "DORMANT"


def _regional_active_customers(account_snapshots: DataFrame, branch_dim: DataFrame, region_dim: DataFrame, yesterday: Column) -> DataFrame:
    """Active snapshot accounts at branches whose region is known, with that region's name.

    Branch and region tables are fixed-size references and are broadcast.
    """
    regions = F.broadcast(
        branch_dim.select("branch_id", "region_code").join(region_dim.select("region_code", "region_name"), "region_code")
    )
    return accounts.active_account_flags(account_snapshots, yesterday).join(regions, "branch_id")


def onboarded_open_accounts(
    enrol_connect: DataFrame,
    enrol_onboard: DataFrame,
    bank_accounts: DataFrame,
    account_snapshots: DataFrame,
    branch_dim: DataFrame,
    region_dim: DataFrame,
    yesterday: Column,
) -> DataFrame:
    """Open accounts, with onboarding dates, of enrolled customers active at a branch with a known region."""
    qualifying = _regional_active_customers(account_snapshots, branch_dim, region_dim, yesterday).select("customer_id").distinct()
    enrolments = enrol_connect.select("customer_id", F.col("contract_created").alias("onboarded_date")).unionByName(
        enrol_onboard.select("customer_id", "onboarded_date")
    )
    open_accounts = bank_accounts.filter(F.col("closure_flag") == "N").select(
        "customer_id", "account_open_date", "account_number"
    )
    return (
        enrolments.join(qualifying, "customer_id", "left_semi")
        .join(open_accounts, "customer_id")
        .select("customer_id", "onboarded_date", "account_open_date", "account_number")
        .distinct()
    )


def digital_status(
    enrol_connect: DataFrame,
    enrol_onboard: DataFrame,
    bank_accounts: DataFrame,
    digital_txns: DataFrame,
    account_snapshots: DataFrame,
    branch_dim: DataFrame,
    region_dim: DataFrame,
    channel_activity: DataFrame,
    today: Column,
    yesterday: Column,
    days: int = 90,
) -> DataFrame:
    """Enrolled contracts of customers with open accounts, labelled ``ACTIVE`` or ``DORMANT``.

    Executed volume is reduced to one row per customer (count and first time over
    ``days``) before it meets the contracts, so a heavy corporate customer adds one
    row, not one per transaction. Each contract row pairs with the customer's active
    snapshot accounts at branches with a known region; ``last_login_90`` marks
    contracts with a login-type event in the window.
    """
    contracts = onboarding.open_account_contracts(enrol_connect, enrol_onboard, bank_accounts)
    volume = (
        transactions.executed_txn_volume(digital_txns, today, days)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("volume").alias("volume"), F.min("first_txn_time").alias("first_txn_time"))
    )
    active = _regional_active_customers(account_snapshots, branch_dim, region_dim, yesterday).select(
        "customer_id", "branch_id", "region_name", "transacting"
    )
    presence = logins.login_presence(channel_activity, today, days)
    rows = (
        contracts.withColumn("_user", normalize_key("contract_number"))
        .join(volume, "customer_id", "left")
        .join(active, "customer_id")
        .join(presence.withColumnRenamed("username", "_user"), "_user", "left")
    )
    vol = F.coalesce("volume", F.lit(0)).cast("long")
    return rows.select(
        "customer_id",
        "region_name",
        "branch_id",
        "onboarded_date",
        "first_txn_time",
        vol.alias("volume"),
        F.when(vol > 0, ACTIVE).otherwise(DORMANT).alias("digital_status"),
        "transacting",
        "trust_flag",
        "trust_date",
        "contract_number",
        F.coalesce("last_login_90", F.lit(0)).cast("int").alias("last_login_90"),
    )
