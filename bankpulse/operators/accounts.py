"""Accounts and customers: snapshots, statuses, account summaries, geography and demographics.

``branch_dim`` and ``region_dim`` are fixed-size reference tables (tens of rows
whatever the bank's size), so they are broadcast; every other join is left to
adaptive execution, which measures sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.classify import age_bracket, customer_segment
from bankpulse.functions.text import clean_branch_name, clean_contact
from bankpulse.operators.grouping import with_group_measures

DEMOGRAPHIC_COLUMNS = [
    "name",
    "customer_type",
    "gender",
    "marital_status",
    "date_of_birth",
    "town",
    "district",
    "region",
]


def open_account_snapshot(account_snapshots: DataFrame, yesterday: Column) -> DataFrame:
    """Distinct snapshot rows of ``yesterday`` whose account is not closed (flag exactly ``N``)."""
    return account_snapshots.filter(
        (F.col("reporting_date") == yesterday) & (F.col("closure_flag") == "N")
    ).distinct()


def active_account_flags(account_snapshots: DataFrame, yesterday: Column) -> DataFrame:
    """Accounts with status ``A`` and closure flag not ``Y`` in ``yesterday``'s snapshot."""
    return (
        account_snapshots.filter(
            (F.col("reporting_date") == yesterday)
            & (F.col("account_status") == "A")
            & (F.col("closure_flag") != "Y")
        )
        .select("customer_id", "account_number", "branch_id")
        .distinct()
        .withColumn("transacting", F.lit("Y"))
    )


def _accounts_with_branch(bank_accounts: DataFrame, branch_dim: DataFrame) -> DataFrame:
    branches = F.broadcast(branch_dim.select("branch_id", F.col("branch_name").alias("branch")))
    return bank_accounts.join(branches, "branch_id", "left").select(
        "customer_id", "account_number", "account_open_date", "branch"
    )


def _customer_statuses(snapshot: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, account_status)``: pairing by customer is per status, not per row."""
    return snapshot.select("customer_id", "account_status").distinct()


def _account_pairs(snapshot: DataFrame, bank_accounts: DataFrame, branch_dim: DataFrame, customer_details: DataFrame | None = None) -> DataFrame:
    """Each customer status paired with every account (and detail row) of the customer.

    The pairing is by customer, so closed accounts and accounts missing from the
    snapshot take part. Statuses are reduced to distinct values first, which keeps
    the pairing linear in accounts per customer. All joins are on ``customer_id``,
    so the result stays hash-partitioned on it.
    """
    pairs = _customer_statuses(snapshot).join(_accounts_with_branch(bank_accounts, branch_dim), "customer_id", "left")
    if customer_details is not None:
        pairs = pairs.join(customer_details.select("customer_id", *DEMOGRAPHIC_COLUMNS).distinct(), "customer_id", "left")
    return pairs


def account_status_extract(snapshot: DataFrame, bank_accounts: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """Distinct customer, status, account open date and account branch from the open snapshot."""
    return (
        _account_pairs(snapshot, bank_accounts, branch_dim)
        .select("customer_id", "account_status", "account_open_date", "branch")
        .distinct()
    )


ACCOUNT_DETAIL_COLUMNS = [
    "customer_id",
    "account_status",
    "account_number",
    "account_open_date",
    *DEMOGRAPHIC_COLUMNS,
    "branch",
]


def account_details(snapshot: DataFrame, bank_accounts: DataFrame, customer_details: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """The status extract plus account number and the customer's demographics (one row per detail row)."""
    return _account_pairs(snapshot, bank_accounts, branch_dim, customer_details).select(*ACCOUNT_DETAIL_COLUMNS).distinct()


ACCOUNT_SUMMARY_COLUMNS = [
    "customer_id",
    "joined_date",
    "branch",
    "no_accounts",
    "status",
    *DEMOGRAPHIC_COLUMNS,
]


def account_summary(snapshot: DataFrame, bank_accounts: DataFrame, customer_details: DataFrame, branch_dim: DataFrame, count_by: str = "account_open_date") -> DataFrame:
    """Per customer: first account date and its cleaned branch, account count, status, demographics.

    ``no_accounts`` counts distinct open dates by default (accounts opened together
    count once); ``count_by="account_number"`` counts accounts. Status is ``A`` when any
    status is ``A``, else ``D``; customers with only NULL statuses are left out. The
    per-customer measures are aggregated on the pairing, which is already partitioned
    by customer, and joined back to it.
    """
    pairs = _account_pairs(snapshot, bank_accounts, branch_dim, customer_details).filter(F.col("customer_id").isNotNull())
    is_active = (F.col("account_status") == "A").cast("int")
    status = F.when(F.max(is_active) == 1, "A").when(F.count("account_status") > 0, "D")
    with_measures = with_group_measures(
        pairs,
        "customer_id",
        F.min("account_open_date").alias("joined_date"),
        F.count_distinct(count_by).cast("long").alias("no_accounts"),
        status.alias("status"),
        null_keys=False,
    )
    return (
        with_measures.filter(F.col("status").isNotNull() & F.col("account_open_date").eqNullSafe(F.col("joined_date")))
        .withColumn("branch", clean_branch_name("branch"))
        .select(*ACCOUNT_SUMMARY_COLUMNS)
        .distinct()
    )


def customer_geography(bank_customers: DataFrame, branch_dim: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Branch and region name of every customer, as stored; unknown codes give NULL."""
    branches = F.broadcast(branch_dim.select("branch_id", "branch_name", "region_code"))
    regions = F.broadcast(region_dim.select("region_code", "region_name"))
    return (
        bank_customers.select("customer_id", "branch_id")
        .join(branches, "branch_id", "left")
        .join(regions, "region_code", "left")
        .select("customer_id", "branch_name", "region_name")
    )


def customer_lookup(bank_customers: DataFrame, ids: DataFrame) -> DataFrame:
    """Master rows of the customers in a one-column id table (repeats and NULLs allowed)."""
    key = ids.select(F.col(ids.columns[0]).alias("customer_id")).filter(F.col("customer_id").isNotNull())
    return bank_customers.join(key, "customer_id", "left_semi")


def clean_branch_names(branch_dim: DataFrame) -> DataFrame:
    """Branch names for reporting: upper case, no ``BRANCH``, no surrounding spaces."""
    return branch_dim.select("branch_id", "branch_name", clean_branch_name("branch_name").alias("clean_name"))


def clean_contacts(bank_customers: DataFrame) -> DataFrame:
    """Phone numbers without ``+``, ``(`` and ``)``."""
    return bank_customers.select("customer_id", "phone", clean_contact("phone").alias("contact"))


def customer_age(birth: Column | str, anchor: Column) -> Column:
    """Anchor year minus birth year, ignoring birthdays; NULL without a birth date."""
    b = F.col(birth) if isinstance(birth, str) else birth
    return (F.year(anchor) - F.year(b)).cast("int")


def customer_demographic_segments(customer_details: DataFrame, anchor: Column) -> DataFrame:
    """Age at the anchor year, age bracket and retail-or-entity segment per distinct detail row."""
    age = customer_age("date_of_birth", anchor)
    return (
        customer_details.distinct()
        .select(
            "customer_id",
            "date_of_birth",
            "customer_type",
            age.alias("age"),
            age_bracket(age).alias("age_bracket"),
            customer_segment("customer_type").alias("segment"),
        )
    )


def active_bank_customer_flags(profiles: DataFrame, summary: DataFrame) -> DataFrame:
    """``is_active_bank_customer`` per distinct enrolled customer: 1 when the summary status is ``A``."""
    active = summary.filter(F.col("status") == "A").select("customer_id").distinct().withColumn("_hit", F.lit(1))
    return (
        profiles.filter(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .join(active, "customer_id", "left")
        .select("customer_id", F.coalesce("_hit", F.lit(0)).cast("int").alias("is_active_bank_customer"))
    )


def account_status_history(account_snapshots: DataFrame) -> DataFrame:
    """The daily snapshots as periods in which an account's customer, branch, status and closure stay the same.

    A period lasts until the day before the next one begins, also over days on which the account was
    not delivered; ``missing_days`` counts these among the days that have snapshots at all. The last
    period has no end. Exact repeats count once. An account has one row a day, so its window stays small.
    """
    state = ["customer_id", "branch_id", "account_status", "closure_flag"]
    rows = account_snapshots.select("account_number", "reporting_date", *state).distinct()
    # One row for each calendar day at most.
    all_days = account_snapshots.select("reporting_date").filter("reporting_date IS NOT NULL").distinct()
    every_day = Window.orderBy("reporting_date")
    days = all_days.select(
        "reporting_date",
        F.row_number().over(every_day).alias("day_no"),
        F.count("*").over(every_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n_days"),
    )
    account = Window.partitionBy("account_number")
    in_order = account.orderBy("reporting_date")
    seen = (
        rows.join(F.broadcast(days), "reporting_date")
        .withColumn("missed", F.col("day_no") - F.row_number().over(in_order))
        .withColumn("missed_in_all", F.col("n_days") - F.count("*").over(account))
        .withColumn("before", F.lag(F.struct(*state)).over(in_order))
    )
    starts = seen.filter(~F.struct(*state).eqNullSafe(F.col("before")))
    until = F.date_sub(F.lead("reporting_date").over(in_order), 1)
    missing = F.coalesce(F.lead("missed").over(in_order), F.col("missed_in_all")) - F.col("missed")
    return starts.select(
        "account_number",
        *state,
        F.col("reporting_date").alias("valid_from"),
        until.alias("valid_to"),
        missing.cast("long").alias("missing_days"),
    )
