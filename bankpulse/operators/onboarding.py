"""Digital enrolments: contract maps, onboarded profiles and their reconciliation with logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.text import normalize_key
from bankpulse.functions.time import midnight
from bankpulse.operators.grouping import with_group_measures

REGISTERED = "Registered"
NOT_REGISTERED = "Not-registered"


def contract_map(enrol_connect: DataFrame, enrol_onboard: DataFrame) -> DataFrame:
    """Customer/contract pairs: distinct pairs of the first source plus every row of the second.

    Contract numbers come back as normalised text, the form login usernames take.
    """
    first = enrol_connect.select("customer_id", F.col("contract_number").cast("string").alias("contract_number")).distinct()
    second = enrol_onboard.select("customer_id", "contract_number")
    return first.unionByName(second).select("customer_id", normalize_key("contract_number").alias("contract_number"))


def enrolled_contracts(enrol_connect: DataFrame, enrol_onboard: DataFrame) -> DataFrame:
    """Each customer and contract of the contract map once, with ``enrolled_on``, its earliest enrolment date."""
    first = enrol_connect.select("customer_id", "contract_number", F.col("contract_created").alias("enrolled"))
    second = enrol_onboard.select("customer_id", "contract_number", F.col("onboarded_date").alias("enrolled"))
    both = first.withColumn("contract_number", F.col("contract_number").cast("string")).unionByName(second)
    return both.groupBy("customer_id", normalize_key("contract_number").alias("contract_number")).agg(
        F.to_date(F.min("enrolled")).alias("enrolled_on")
    )


def onboarded_profiles(enrol_connect: DataFrame, enrol_onboard: DataFrame, bank_customers: DataFrame) -> DataFrame:
    """All enrolments of both sources with each customer's earliest onboarding date and phone.

    The first source also takes the customer's earliest trust date; the second keeps
    its own. Rows identical in both sources appear twice.
    """
    connect = with_group_measures(
        enrol_connect.select("customer_id", "trust_flag", "trust_date", "contract_created", "contract_number"),
        "customer_id",
        F.min("trust_date").alias("_first_trust"),
        F.min("contract_created").alias("_first_created"),
    )
    first = connect.select(
        "customer_id",
        F.col("trust_flag").alias("status"),
        F.col("_first_trust").alias("trust_date"),
        F.col("_first_created").alias("onboarded_date"),
        F.col("contract_number").cast("string").alias("username"),
    ).distinct()
    onboard = with_group_measures(
        enrol_onboard.select("customer_id", "status", "trust_date", "onboarded_date", "contract_number"),
        "customer_id",
        F.min("onboarded_date").alias("_first_onboarded"),
    )
    second = onboard.select(
        "customer_id",
        "status",
        "trust_date",
        F.col("_first_onboarded").alias("onboarded_date"),
        F.col("contract_number").alias("username"),
    ).distinct()
    phones = bank_customers.select("customer_id", "phone")
    return (
        first.unionByName(second)
        .join(phones, "customer_id", "left")
        .select(
            "customer_id",
            "status",
            "trust_date",
            "onboarded_date",
            normalize_key("username").alias("username"),
            "phone",
        )
    )


def transacting_customers(digital_txns: DataFrame, today: Column, months: int = 6) -> DataFrame:
    """Distinct ``(username, customer_id)`` of transactions since the month ``months`` back."""
    start = F.trunc(F.add_months(today, -months), "month")
    return (
        digital_txns.filter((F.col("txn_time") >= midnight(start)) & F.col("customer_id").isNotNull())
        .select(normalize_key("contract_number").alias("username"), "customer_id")
        .distinct()
    )


def recovered_txn_customers(digital_txns: DataFrame, contracts: DataFrame, today: Column) -> DataFrame:
    """Customers known for each transacting username, and whether the username is enrolled."""
    known = contracts.select(F.col("contract_number").alias("username")).distinct().withColumn("_hit", F.lit(True))
    return (
        transacting_customers(digital_txns, today)
        .join(known, "username", "left")
        .select("username", "customer_id", F.coalesce("_hit", F.lit(False)).alias("enrolled"))
    )


def profile_login_overview(profiles: DataFrame, users: DataFrame, recovered: DataFrame) -> DataFrame:
    """Full outer join of enrolled profiles and digital users on username.

    Where the customer id is missing it is recovered from transactions; a username
    transacting for several customers gives one row per customer. ``users`` may carry
    any per-user columns, which pass through.
    """
    joined = profiles.join(users, "username", "full")
    rec = recovered.select(F.col("username").alias("_u"), F.col("customer_id").alias("_cid"))
    cond = joined["customer_id"].isNull() & (joined["username"] == rec["_u"])
    filled = joined.join(rec, cond, "left")
    cols = [c for c in joined.columns if c != "customer_id"]
    return filled.select(F.coalesce(joined["customer_id"], rec["_cid"]).alias("customer_id"), *cols)


OVERVIEW_COLUMNS = [
    "customer_id",
    "username",
    "status",
    "trust_date",
    "onboarded_date",
    "phone",
    "login_attempts",
    "login_success_rate",
    "last_login_attempt",
]


def customer_onboarding_sets(profiles: DataFrame) -> DataFrame:
    """Distinct onboarding facts per customer, as the engagement report attaches them."""
    return profiles.select(
        "customer_id",
        F.col("status").alias("trustfactor_status"),
        F.col("trust_date").alias("trustfactor"),
        F.col("onboarded_date").alias("onboarded"),
        F.col("phone").alias("contact"),
    ).distinct()


def open_account_contracts(enrol_connect: DataFrame, enrol_onboard: DataFrame, bank_accounts: DataFrame) -> DataFrame:
    """Contracts of customers holding an open account, with a registration flag.

    First source: distinct contracts of such customers. Second source: one row per
    contract and open account, flagged ``Registered`` when it has a trust date.
    """
    open_accounts = bank_accounts.filter(F.col("closure_flag") == "N").select("customer_id")
    first = (
        enrol_connect.join(open_accounts.distinct(), "customer_id", "left_semi")
        .select(
            "customer_id",
            F.col("contract_created").alias("onboarded_date"),
            "trust_flag",
            "trust_date",
            F.col("contract_number").cast("string").alias("contract_number"),
        )
        .distinct()
    )
    second = enrol_onboard.join(open_accounts, "customer_id").select(
        "customer_id",
        "onboarded_date",
        F.when(F.col("trust_date").isNotNull(), REGISTERED).otherwise(NOT_REGISTERED).alias("trust_flag"),
        "trust_date",
        "contract_number",
    )
    return first.unionByName(second)
