"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input tables and
returns a lazy DataFrame for the default reporting time (``ReportConfig``). Jobs
that write files (exports, the daily run) do so into a fresh folder under the
cluster's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession

from bankpulse.config import DEFAULT_CONFIG, ReportConfig
from bankpulse.operators import accounts, campaigns, identity, key_audit, logins, metrics, onboarding, reconciliation, sessions, transactions, uplift
from bankpulse.plans import lapse_risk as lapses
from bankpulse.plans import persona_movement as movement
from bankpulse.plans import status
from bankpulse.plans.daily_run import daily_report_run as run_daily_reports
from bankpulse.plans.engagement import PERSONA_BOTH, EngagementPlan
from bankpulse.session import fresh_work_path, shared_work_dir
from bankpulse.sources import files
from bankpulse.sources.tables import Tables, required_columns_check as check_columns, table_path
from bankpulse.streaming import feeds


def _plan(spark: SparkSession, root: str, config: ReportConfig = DEFAULT_CONFIG) -> EngagementPlan:
    return EngagementPlan(Tables(spark, root), config)


def _report_folder(spark: SparkSession, root: str, name: str) -> str:
    """The folder of one report on the tables under ``root``; the same on every run, which replaces its content."""
    return os.path.join(shared_work_dir(spark), "reports", f"{zlib.crc32(root.encode()):08x}", name)


def _written_report(spark: SparkSession, root: str, report: DataFrame, name: str) -> DataFrame:
    """Write a report as comma-separated text; return the rows read back."""
    return files.csv_round_trip(spark, report, _report_folder(spark, root, name))


# -- accounts and customers ---------------------------------------------------------


def open_account_snapshot(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return p.open_snapshot


def active_account_flags(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return accounts.active_account_flags(p.t.account_snapshots, p.yesterday)


def account_status_extract(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return accounts.account_status_extract(p.open_snapshot, p.t.bank_accounts, p.t.branch_dim)


def account_details(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return accounts.account_details(p.open_snapshot, p.t.bank_accounts, p.t.customer_details, p.t.branch_dim)


def account_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unchanged status of every account."""
    return accounts.account_status_history(Tables(spark, root).account_snapshots)


def account_summary(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).account_summary


def customer_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Master rows of the customers on the campaign contact list."""
    t = Tables(spark, root)
    return accounts.customer_lookup(t.bank_customers, t.follow_up_contacts.select("customer_id"))


def clean_branch_names(spark: SparkSession, root: str) -> DataFrame:
    return accounts.clean_branch_names(Tables(spark, root).branch_dim)


def clean_contacts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.clean_contacts(Tables(spark, root).bank_customers)


def customer_demographic_segments(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return accounts.customer_demographic_segments(p.t.customer_details, p.anchor)


def _customer_geography(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accounts.customer_geography(t.bank_customers, t.branch_dim, t.region_dim)


def customer_geography_report(spark: SparkSession, root: str) -> DataFrame:
    """Branch and region of every customer, as written to the geography file."""
    return _written_report(spark, root, _customer_geography(spark, root), "customer-geography")


def active_bank_customer_flags(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).active_bank_customer_flags()


# -- logins --------------------------------------------------------------------------


def login_events(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).logins


def latest_login_anchor(spark: SparkSession, root: str) -> DataFrame:
    return logins.latest_login_date(_plan(spark, root).logins)


def login_history(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).history


def login_attempt_bounds(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_attempt_bounds(_plan(spark, root).logins)


def first_login(spark: SparkSession, root: str) -> DataFrame:
    return logins.first_login(_plan(spark, root).logins)


def last_login(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return logins.last_login(p.logins, p.as_of, p.anchor)


def login_outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    return logins.login_outcome_rates(_plan(spark, root).recent)


def channel_usage(spark: SparkSession, root: str) -> DataFrame:
    return logins.channel_usage(_plan(spark, root).recent)


def preferred_device(spark: SparkSession, root: str) -> DataFrame:
    return logins.preferred_device(_plan(spark, root).recent)


def login_profile(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return logins.login_profile(p.logins, p.recent, p.as_of, p.anchor)


def successful_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).successful


def activity_cohorts(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return logins.activity_cohorts(p.history, p.anchor)


def new_user_flags(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return logins.new_user_flags(p.history, p.anchor)


def logins_as_of(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return logins.logins_as_of(p.logins, p.today)


def login_presence_90d(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return logins.login_presence(p.t.channel_activity, p.today)


def top_login_usernames(spark: SparkSession, root: str) -> DataFrame:
    return logins.top_login_usernames(_plan(spark, root).recent)


def dormant_enrolled_contracts(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return logins.dormant_enrolled_contracts(p.contracts, p.logins, p.anchor)


def username_spellings(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return logins.username_spellings(p.t.channel_activity, p.contracts)


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return metrics.monthly_active_users(_plan(spark, root).logins)


def daily_login_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_login_summary(Tables(spark, root).channel_activity)


def digital_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits to the digital channels, and what came of them."""
    t = Tables(spark, root)
    return sessions.digital_sessions(t.channel_activity, t.digital_txns)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_daily_active_users(_plan(spark, root).logins)


# -- enrolment and profiles ---------------------------------------------------------------


def onboarded_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).profiles


def contract_map(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).contracts


def profile_login_overview(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).overview


def customer_onboarding_sets(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).customer_onboarding_sets()


def open_account_contracts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return onboarding.open_account_contracts(t.enrol_connect, t.enrol_onboard, t.bank_accounts)


def recovered_txn_customers(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return onboarding.recovered_txn_customers(p.t.digital_txns, p.contracts, p.today)


def username_customer_links(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return identity.username_customer_links(spark, p.contracts, p.t.digital_txns)


def inactivity_brackets(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).inactivity_brackets()


def profile_personas(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).profile_personas()


def profile_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).profile_rollup()


def representative_profile(spark: SparkSession, root: str) -> DataFrame:
    """The most recently used profile of each active customer, with totals over all its profiles."""
    cols = [
        "customer_id",
        "no_profiles",
        "all_txns",
        "highest_login",
        "username",
        "last_login_attempt",
        "login_attempts",
        "total_txns",
        "persona",
    ]
    return _plan(spark, root).representative_profiles("all_profiles").select(*cols)


def engagement_defaults(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).engagement_defaults()


def persona_distribution(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    geography = accounts.customer_geography(p.t.bank_customers, p.t.branch_dim, p.t.region_dim)
    return p.persona_distribution(geography)


def customer_engagement_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per active bank customer with a digital profile, as written to the engagement file."""
    return _written_report(spark, root, _plan(spark, root).customer_engagement(), "customer-engagement")


# -- transactions and fees ------------------------------------------------------------------


def txn_history(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return transactions.txn_history(p.t.digital_txns, p.today, p.config.txn_months_back)


def recent_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of about four months, as written to the recent-transactions file."""
    return _written_report(spark, root, _plan(spark, root).recent_txns, "recent-transactions")


def txn_period_calendar(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return transactions.recent_transactions(p.t.digital_txns, p.anchor, p.today, p.config.txn_max_period, mode="calendar")


def txn_summary(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).txn_summary


def executed_txn_volume(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return transactions.executed_txn_volume(p.t.digital_txns, p.today)


def fee_postings(spark: SparkSession, root: str) -> DataFrame:
    c = DEFAULT_CONFIG
    return transactions.fee_postings(Tables(spark, root).ledger_postings, c.fee_gl_code, c.fee_serial)


def latest_txn_groups(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return transactions.latest_txn_groups(p.t.digital_txns, p.today, p.config.follow_up_days)


def fee_attribution(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    groups = transactions.latest_txn_groups(p.t.digital_txns, p.today, p.config.follow_up_days)
    return transactions.fee_attribution(groups, fee_postings(spark, root))


def charge_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Digital charges and the executed transactions behind them, with what is missing on either side."""
    return reconciliation.charge_reconciliation(fee_postings(spark, root), Tables(spark, root).digital_txns)


def monthly_fee_income(spark: SparkSession, root: str) -> DataFrame:
    return transactions.monthly_fee_income(fee_postings(spark, root), Tables(spark, root).bank_accounts)


def txn_outcomes_by_type_month(spark: SparkSession, root: str) -> DataFrame:
    return transactions.txn_outcomes_by_type_month(Tables(spark, root).digital_txns)


def approx_txn_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return transactions.approx_txn_amount_quantiles(Tables(spark, root).digital_txns)


def approx_monthly_reach(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.approx_monthly_reach(t.digital_txns, _customer_geography(spark, root))


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return metrics.late_arrival_audit(t.channel_activity, t.digital_txns)


# -- campaigns ----------------------------------------------------------------------------


def resolved_login_customers(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return campaigns.resolved_login_customers(p.t.channel_activity, p.contracts)


def contact_login_flags(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return campaigns.contact_login_flags(p.t.follow_up_contacts, p.t.channel_activity, p.contracts, p.today, p.config.follow_up_days)


def contact_txn_flags(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return campaigns.contact_txn_flags(p.t.follow_up_contacts, p.t.digital_txns, p.today, p.config.follow_up_days)


def contact_last_login_dates(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return campaigns.last_login_dates(p.t.channel_activity, p.contracts, p.today, p.config.recent_days)


def follow_up_conversion_report(spark: SparkSession, root: str) -> DataFrame:
    """What contacted customers did afterwards, as written to the conversion file."""
    p = _plan(spark, root)
    report = campaigns.follow_up_conversion(
        p.t.follow_up_contacts, p.t.channel_activity, p.contracts, p.t.digital_txns, fee_postings(spark, root), p.today
    )
    return _written_report(spark, root, report, "follow-up-conversion")


def campaign_conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    return campaigns.campaign_conversion_summary(
        p.t.follow_up_contacts,
        p.t.channel_activity,
        p.contracts,
        p.t.digital_txns,
        fee_postings(spark, root),
        p.t.bank_accounts,
        p.today,
        p.config.follow_up_days,
    )


def lead_follow_up_status(spark: SparkSession, root: str) -> DataFrame:
    """Contacts marked by the updated utilization lead list, with the list's persona."""
    t = Tables(spark, root)
    return campaigns.lead_follow_up_status(t.follow_up_contacts, t.get("leads"))


def next_contact_list(spark: SparkSession, root: str) -> DataFrame:
    """Active customers to call in the next campaign."""
    p = _plan(spark, root)
    return campaigns.next_contact_list(
        p.customer_engagement(), p.t.bank_customers, p.t.follow_up_contacts, p.today, PERSONA_BOTH, p.config.follow_up_days
    )


def follow_up_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per contact method, how many more dormant customers return than comparable ones nobody contacted."""
    p = _plan(spark, root)
    contracts = onboarding.enrolled_contracts(p.t.enrol_connect, p.t.enrol_onboard)
    return uplift.follow_up_uplift(p.t.follow_up_contacts, p.logins, contracts, p.anchor)


def persona_movement(spark: SparkSession, root: str) -> DataFrame:
    """Profiles by persona and month, with the persona of the month before."""
    p = _plan(spark, root)
    contracts = onboarding.enrolled_contracts(p.t.enrol_connect, p.t.enrol_onboard)
    return movement.persona_movement(p.logins, p.t.digital_txns, contracts)


def lapse_risk(spark: SparkSession, root: str) -> DataFrame:
    """Each active user's risk to stop logging in for 30 days, predicted 30 days before the anchor."""
    p = _plan(spark, root)
    return lapses.lapse_risk(p.logins, p.anchor)


def unmatched_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose key finds no partner, for every link between the tables."""
    return key_audit.unmatched_key_audit(Tables(spark, root))


# -- status reports -------------------------------------------------------------------------


def digital_status_report(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    t = p.t
    return status.digital_status(
        t.enrol_connect,
        t.enrol_onboard,
        t.bank_accounts,
        t.digital_txns,
        t.account_snapshots,
        t.branch_dim,
        t.region_dim,
        t.channel_activity,
        p.today,
        p.yesterday,
    )


def onboarded_open_accounts(spark: SparkSession, root: str) -> DataFrame:
    p = _plan(spark, root)
    t = p.t
    return status.onboarded_open_accounts(
        t.enrol_connect, t.enrol_onboard, t.bank_accounts, t.account_snapshots, t.branch_dim, t.region_dim, p.yesterday
    )


# -- inputs, exports and the daily run ----------------------------------------------------------


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    return check_columns(Tables(spark, root))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Customers written as CSV to a fresh shared folder and read back."""
    t = Tables(spark, root)
    return files.csv_round_trip(spark, t.bank_customers, fresh_work_path(spark, "csv-round-trip"))


def channel_activity_extract(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """The channel event table copied into the lake in ``partitions`` event-id ranges."""
    t = Tables(spark, root)
    return files.extract_table(t.channel_activity, _report_folder(spark, root, "channel-activity"), partitions, "event_id")


def daily_report_run(spark: SparkSession, root: str) -> DataFrame:
    """The four report folders for the default reporting time, written under the shared folder."""
    out = _report_folder(spark, root, "daily")
    return run_daily_reports(spark, root, out, DEFAULT_CONFIG)


# -- streams ---------------------------------------------------------------------------------
# Each stream reads the table as its feed until no input is left (available-now
# trigger), keeping its checkpoint and results in a fresh shared folder.


def _run_stream(spark: SparkSession, label: str, start) -> str:
    work = fresh_work_path(spark, label)
    query = start(work)
    query.awaitTermination()
    return work


def login_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "channel_activity")
    work = _run_stream(
        spark, "login-event-ingest", lambda w: feeds.login_event_ingest(spark, source, f"{w}/table", f"{w}/checkpoint")
    )
    return feeds.read_event_table(spark, f"{work}/table").select(
        "event_id", "username", "application", "transaction_type", "event_message", "event_time", "ingested_at",
        "event_detail", "event_date",
    )


def txn_ingest_upsert(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "digital_txns")
    work = _run_stream(
        spark, "txn-ingest-upsert", lambda w: feeds.txn_ingest_upsert(spark, source, f"{w}/table", f"{w}/checkpoint")
    )
    return feeds.read_txn_table(spark, f"{work}/table")


def streaming_daily_login_counts(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "channel_activity")
    work = _run_stream(
        spark,
        "daily-login-counts",
        lambda w: feeds.streaming_daily_login_counts(spark, source, f"{w}/store", f"{w}/counts", f"{w}/checkpoint"),
    )
    return feeds.read_daily_login_counts(spark, f"{work}/counts")


def streaming_hourly_txn_totals(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "digital_txns")
    work = _run_stream(
        spark,
        "hourly-txn-totals",
        lambda w: feeds.streaming_hourly_txn_totals(spark, source, f"{w}/store", f"{w}/totals", f"{w}/checkpoint"),
    )
    return feeds.read_hourly_txn_totals(spark, f"{work}/totals")


def streaming_last_login(spark: SparkSession, root: str) -> DataFrame:
    source = table_path(root, "channel_activity")
    work = _run_stream(
        spark,
        "last-login",
        lambda w: feeds.streaming_last_login(spark, source, f"{w}/store", f"{w}/latest", f"{w}/checkpoint"),
    )
    return feeds.read_last_login(spark, f"{work}/latest")
