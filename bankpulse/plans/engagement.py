"""Customer engagement: personas, profile roll-ups and the one-row-per-customer report.

``EngagementPlan`` builds every intermediate frame of the report lazily from the
input tables and one ``ReportConfig``; the report itself is a single logical plan
that Catalyst optimises end to end. All per-customer and per-user steps shuffle on
``customer_id`` or ``username`` only after the raw events have been reduced by hash
aggregation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.config import DEFAULT_CONFIG, ReportConfig
from bankpulse.functions.classify import INACTIVE_SENTINEL, age_bracket, customer_segment, inactivity_bracket
from bankpulse.functions.text import clean_contact
from bankpulse.functions.time import elapsed_days, midnight, round_half_even_int
from bankpulse.operators import accounts, logins, onboarding, transactions
from bankpulse.operators.grouping import with_group_measures
from bankpulse.sources.tables import Tables

PERSONA_NONE = "Never logged in"
PERSONA_LOGIN_ONLY = "Logged in, Not Transacting"
PERSONA_BOTH = "Logged in, Transacting"
PERSONA_TXN_ONLY = "Not Logged in, Transacting"

# Defaults for gaps in an active customer's profile row.
NUMERIC_DEFAULTS = [
    "app",
    "ussd",
    "web",
    "no_of_channels",
    "login_attempts",
    "days_since_last_attempt",
    "login_failure_rate",
    "login_success_rate",
]
LABEL_DEFAULTS = [
    "preferred_channel",
    "preferred_device",
    "last_login_status",
    "last_device",
    "first_login_status",
    "first_device",
]
TXN_COUNT_DEFAULTS = ["failed", "success", "total_txns"]
NOT_AVAILABLE = "NA"

ENGAGEMENT_COLUMNS = [
    "customer_id",
    "all_txns",
    "highest_login",
    "no_profiles",
    "username",
    "app",
    "ussd",
    "web",
    "no_of_channels",
    "login_attempts",
    "preferred_channel",
    "preferred_device",
    "last_device",
    "last_login_status",
    "last_login_attempt",
    "last_login_window_in_days",
    "customer_status",
    "login_failure_rate",
    "login_success_rate",
    "trustfactor_status",
    "trustfactor",
    "onboarded",
    "contact",
    "is_active_bank_customer",
    "joined_date",
    "branch",
    "no_accounts",
    "name",
    "customer_type",
    "gender",
    "marital_status",
    "date_of_birth",
    "town",
    "district",
    "region",
    "days_since_last_attempt",
    "failed",
    "success",
    "total_txns",
    "txn_success_rate",
    "last_txn_date",
    "last_txn_status",
    "last_txn",
    "persona",
    "inactive_period",
    "inactive_bracket",
    "age",
    "age_bracket",
    "last_90_days_this_month",
    "last_90_days_last_month",
    "no_months",
    "new_user",
]


def persona(login_attempts: Column, total_txns: Column) -> Column:
    """Digital persona from counted login attempts and transactions (failed ones included)."""
    logged, traded = login_attempts > 0, total_txns > 0
    return (
        F.when(logged & traded, PERSONA_BOTH)
        .when(logged, PERSONA_LOGIN_ONLY)
        .when(traded, PERSONA_TXN_ONLY)
        .otherwise(PERSONA_NONE)
    )


def inactive_period(login_attempts: Column, onboarded: Column, anchor: Column) -> Column:
    """Sentinel for profiles with login attempts, else fractional days from onboarding to the anchor."""
    return F.when(login_attempts > 0, F.lit(INACTIVE_SENTINEL)).otherwise(elapsed_days(onboarded, midnight(anchor)))


def one_row_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per ``keys`` by a total order, so the survivor never depends on row order.

    Rows with login attempts come first, then the latest last attempt, then username
    and onboarding date, then every other column by name; NULLs sort last throughout.
    """
    lead = [
        (F.col("login_attempts") > 0).desc_nulls_last(),
        F.col("last_login_attempt").desc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("onboarded").asc_nulls_last(),
    ]
    named = {"login_attempts", "last_login_attempt", "username", "onboarded", *keys}
    rest = [F.col(c).asc_nulls_last() for c in sorted(df.columns) if c not in named]
    order = Window.partitionBy(*keys).orderBy(*lead, *rest)
    return df.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1).drop("_rn")


class EngagementPlan:
    """Lazily built frames of the engagement report for one set of tables and one config."""

    def __init__(self, tables: Tables, config: ReportConfig = DEFAULT_CONFIG):
        self.t = tables
        self.config = config
        self.as_of = config.as_of_col()
        self.today = config.today_col()
        self.yesterday = config.yesterday_col()

    # -- logins ---------------------------------------------------------------
    @cached_property
    def logins(self) -> DataFrame:
        return logins.login_events(self.t.channel_activity)

    @cached_property
    def anchor(self) -> Column:
        return logins.anchor_column(self.t.channel_activity, self.config.anchor)

    @cached_property
    def history(self) -> DataFrame:
        return logins.login_history(self.logins, self.anchor, self.config.history_days)

    @cached_property
    def recent(self) -> DataFrame:
        return logins.recent_logins(self.history, self.config.recent_days)

    @cached_property
    def login_master(self) -> DataFrame:
        return logins.login_profile(
            self.logins, self.recent, self.as_of, self.anchor, ordered=False, active_days=self.config.active_days
        )

    @cached_property
    def successful(self) -> DataFrame:
        return logins.successful_users(self.recent, self.logins)

    @cached_property
    def cohorts(self) -> DataFrame:
        return logins.activity_cohorts(self.history, self.anchor, self.config.recent_days)

    # -- enrolment and identity ----------------------------------------------
    @cached_property
    def contracts(self) -> DataFrame:
        return onboarding.contract_map(self.t.enrol_connect, self.t.enrol_onboard)

    @cached_property
    def profiles(self) -> DataFrame:
        return onboarding.onboarded_profiles(self.t.enrol_connect, self.t.enrol_onboard, self.t.bank_customers)

    @cached_property
    def recovered(self) -> DataFrame:
        return onboarding.transacting_customers(self.t.digital_txns, self.today, self.config.txn_months_back)

    @cached_property
    def overview(self) -> DataFrame:
        """Enrolled profiles reconciled with successful digital users (contract columns)."""
        return onboarding.profile_login_overview(self.profiles, self.successful, self.recovered).select(
            *onboarding.OVERVIEW_COLUMNS
        )

    # -- accounts -------------------------------------------------------------
    @cached_property
    def open_snapshot(self) -> DataFrame:
        return accounts.open_account_snapshot(self.t.account_snapshots, self.yesterday)

    @cached_property
    def account_summary(self) -> DataFrame:
        return accounts.account_summary(self.open_snapshot, self.t.bank_accounts, self.t.customer_details, self.t.branch_dim)

    # -- transactions ---------------------------------------------------------
    @cached_property
    def recent_txns(self) -> DataFrame:
        return transactions.recent_transactions(self.t.digital_txns, self.anchor, self.today, self.config.txn_max_period, months=self.config.txn_months_back)

    @cached_property
    def txn_summary(self) -> DataFrame:
        return transactions.txn_summary(self.recent_txns)

    @cached_property
    def txn_totals(self) -> DataFrame:
        return transactions.txn_totals(self.recent_txns)

    # -- profile-level results -----------------------------------------------
    def profile_personas(self) -> DataFrame:
        """Persona of every username with a successful login profile or recent transactions."""
        users = self.successful.select("username", "login_attempts")
        joined = users.join(self.txn_totals, "username", "full")
        la = F.coalesce("login_attempts", F.lit(0)).cast("long")
        tt = F.coalesce("total_txns", F.lit(0)).cast("long")
        return joined.select("username", la.alias("login_attempts"), tt.alias("total_txns"), persona(la, tt).alias("persona"))

    def inactivity_brackets(self) -> DataFrame:
        """Enrolled profiles with their days without digital use since onboarding, bracketed."""
        rows = self.overview.filter(F.col("customer_id").isNotNull())
        la = F.coalesce("login_attempts", F.lit(0)).cast("long")
        period = inactive_period(la, F.col("onboarded_date"), self.anchor)
        return rows.select(
            "customer_id",
            "username",
            "onboarded_date",
            la.alias("login_attempts"),
            period.alias("inactive_period"),
            inactivity_bracket(period).alias("inactive_bracket"),
        )

    def profile_rollup(self) -> DataFrame:
        """Per customer over all its profiles: profiles, transactions and the latest login attempt."""
        pairs = self.overview.filter(F.col("customer_id").isNotNull()).select("customer_id", "username").distinct()
        last = logins.last_login_times(self.logins)
        enriched = pairs.join(self.txn_totals, "username", "left").join(last, "username", "left")
        named = F.col("username").isNotNull()
        return enriched.groupBy("customer_id").agg(
            F.count_distinct("username").alias("no_profiles"),
            F.coalesce(F.sum(F.when(named, F.coalesce("total_txns", F.lit(0)))), F.lit(0)).cast("long").alias("all_txns"),
            F.max("last_login_attempt").alias("highest_login"),
        )

    def active_bank_customer_flags(self) -> DataFrame:
        return accounts.active_bank_customer_flags(self.profiles, self.account_summary)

    def customer_onboarding_sets(self) -> DataFrame:
        return onboarding.customer_onboarding_sets(self.profiles)

    # -- the report -------------------------------------------------------------
    @cached_property
    def active_profiles(self) -> DataFrame:
        """Profiles of active bank customers with login, onboarding and account measures, gaps filled."""
        users = self.login_master.filter(F.col("login_success_rate") > 0)
        overview = onboarding.profile_login_overview(self.profiles, users, self.recovered)
        onboarding_sets = onboarding.customer_onboarding_sets(self.profiles)
        with_sets = overview.drop("status", "trust_date", "onboarded_date", "phone").join(
            onboarding_sets, "customer_id", "left"
        )
        active = self.account_summary.filter(F.col("status") == "A")
        rows = with_sets.join(active, "customer_id").withColumn("is_active_bank_customer", F.lit(1))
        rows = rows.withColumn(
            "days_since_last_attempt",
            round_half_even_int(elapsed_days("last_login_attempt", midnight(self.anchor))),
        )
        rows = rows.fillna(0, subset=NUMERIC_DEFAULTS).fillna(NOT_AVAILABLE, subset=LABEL_DEFAULTS)
        return rows

    def engagement_defaults(self) -> DataFrame:
        """Active customers' profile rows with the report's defaults for counts, labels and status."""
        cols = ["customer_id", "username", *NUMERIC_DEFAULTS, *LABEL_DEFAULTS, "customer_status"]
        return self.active_profiles.select(*cols).fillna("Inactive", subset=["customer_status"])

    def _profile_summary(self) -> DataFrame:
        rows = self.active_profiles.join(self.txn_summary, "username", "left").fillna(0, subset=TXN_COUNT_DEFAULTS)
        rows = rows.withColumn("persona", persona(F.col("login_attempts"), F.col("total_txns")))
        rows = rows.withColumn("contact", clean_contact("contact"))
        period = inactive_period(F.col("login_attempts"), F.col("onboarded"), self.anchor)
        return rows.withColumn("inactive_period", period).withColumn("inactive_bracket", inactivity_bracket(period))

    def representative_profiles(self, rollup: str = "one_profile") -> DataFrame:
        """One profile row per active customer with the customer's profile totals.

        ``one_profile`` (the report's historical behaviour) reduces to one row per
        customer before the roll-up, so totals describe that single profile.
        ``all_profiles`` keeps one row per customer and username, rolls up over them,
        then keeps the most recently used profile.
        """
        summary = self._profile_summary()
        named = F.col("username").isNotNull()
        if rollup == "one_profile":
            return (
                one_row_per(summary, ["customer_id"])
                .withColumn("no_profiles", named.cast("long"))
                .withColumn("all_txns", F.when(named, F.col("total_txns")).otherwise(0).cast("long"))
                .withColumn("highest_login", F.col("last_login_attempt"))
                .fillna("Inactive", subset=["customer_status"])
            )
        if rollup != "all_profiles":
            raise ValueError(f"unknown rollup {rollup!r}")
        kept = one_row_per(summary, ["customer_id", "username"])
        kept = with_group_measures(
            kept,
            "customer_id",
            F.count_distinct("username").cast("long").alias("no_profiles"),
            F.sum(F.when(named, F.col("total_txns")).otherwise(0)).cast("long").alias("all_txns"),
            F.max("last_login_attempt").alias("highest_login"),
            null_keys=False,
        )
        return one_row_per(kept, ["customer_id"]).fillna("Inactive", subset=["customer_status"])

    def customer_engagement(self, rollup: str = "one_profile") -> DataFrame:
        """The engagement report: one row per active bank customer with a digital profile."""
        main = self.representative_profiles(rollup)
        age = accounts.customer_age("date_of_birth", self.anchor)
        main = (
            main.drop("first_device", "first_login_status", "first_login_attempt", "status")
            .withColumn("age", age)
            .withColumn("age_bracket", age_bracket(age))
            .withColumn("customer_type", customer_segment("customer_type"))
        )
        cohorts = self.cohorts.select("username", "last_90_days_this_month", "last_90_days_last_month", "no_months")
        final = main.join(cohorts, "username", "left")
        new_user = F.when(
            F.col("last_90_days_last_month").isNull() & F.col("last_90_days_this_month").isNotNull(), 1
        ).otherwise(0)
        return final.withColumn("new_user", new_user.cast("int")).select(*ENGAGEMENT_COLUMNS)

    def persona_distribution(self, geography: DataFrame) -> DataFrame:
        """Profiles and customers per customer region and persona."""
        owners = self.overview.filter(F.col("customer_id").isNotNull()).select("username", "customer_id")
        rows = self.profile_personas().join(owners, "username").join(
            geography.select("customer_id", "region_name"), "customer_id", "left"
        )
        return rows.groupBy("region_name", "persona").agg(
            F.count_distinct("username").alias("profiles"), F.count_distinct("customer_id").alias("customers")
        )
