"""Campaign follow-up: resolving logins to customers, conversion flags and fee attribution.

Flags are mark joins against small key sets: events are first reduced to distinct
usernames (partial aggregation absorbs the heavy shared login), then resolved to
customers, and only those keys meet the contact list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankpulse.functions.text import clean_contact, normalize_key, strip_ws
from bankpulse.functions.time import on_days
from bankpulse.operators.grouping import join_spread
from bankpulse.operators.logins import LOGIN_TYPE, login_type_events
from bankpulse.operators.transactions import fee_attribution, latest_txn_groups, latest_txns, txn_customers_between

TRANSFORMED = "TRANSFORMED"
NOT_TRANSFORMED = "NOT_TRANSFORMED"
# Labels of the transaction flag, spelled as the conversion file has always carried them.
TRANSACTED = "Logged_in_and_transacated"
NOT_TRANSACTED = "not_transacted"

CONTACT_COLUMNS = ["customer_id", "contacted_on", "agent_code", "contact_method", "outcome", "notes"]


def _pairs_by_username(contracts: DataFrame) -> DataFrame:
    return contracts.select(F.col("contract_number").alias("username"), "customer_id").distinct()


def resolved_login_customers(channel_activity: DataFrame, contracts: DataFrame) -> DataFrame:
    """Login-type events (front office and failures included) with the customers of their contract.

    One row per event and matching customer, or one row with a NULL customer. The events of a
    shared login meet its customers in many tasks.
    """
    events = login_type_events(channel_activity).select(
        "event_id",
        normalize_key("username").alias("username"),
        "application",
        "event_message",
        "event_time",
    )
    found = join_spread(events, _pairs_by_username(contracts), "username", by="event_id", how="left", once=True)
    return found.select(
        "event_id", "username", "customer_id", "application", "event_message", "event_time"
    )


def latest_login_events(channel_activity: DataFrame, today: Column, days: int) -> DataFrame:
    """The latest login-type event of each username in ``today - days .. today``.

    A user logged in during a shorter period up to ``today`` exactly if this event lies in it, so
    that questions about several such periods share one read of the events.
    """
    return (
        login_type_events(channel_activity)
        .filter(on_days("event_time", F.date_sub(today, days), today))
        .groupBy(normalize_key("username").alias("username"))
        .agg(F.max("event_time").alias("event_time"))
        .filter(F.col("username").isNotNull())
        .withColumn("transaction_type", F.lit(LOGIN_TYPE))
    )


def login_customers_between(channel_activity: DataFrame, contracts: DataFrame, first: Column, last: Column) -> DataFrame:
    """Distinct customers whose contract has a login-type event dated ``first .. last``."""
    users = (
        login_type_events(channel_activity)
        .filter(on_days("event_time", first, last))
        .select(normalize_key("username").alias("username"))
        .filter(F.col("username").isNotNull())
        .distinct()
    )
    return users.join(_pairs_by_username(contracts), "username").select("customer_id").distinct()


def _mark(contacts: DataFrame, keys: DataFrame, name: str, yes: str, no: str) -> DataFrame:
    hits = keys.select("customer_id").distinct().withColumn("_hit", F.lit(True))
    return contacts.join(hits, "customer_id", "left").select(
        *contacts.columns, F.when(F.col("_hit"), yes).otherwise(no).alias(name)
    )


def contact_login_flags(follow_ups: DataFrame, channel_activity: DataFrame, contracts: DataFrame, today: Column, days: int = 30) -> DataFrame:
    """Each contact row with ``new_status``: ``TRANSFORMED`` after a login in the last ``days`` days."""
    keys = login_customers_between(channel_activity, contracts, F.date_sub(today, days), today)
    return _mark(follow_ups.select(*CONTACT_COLUMNS), keys, "new_status", TRANSFORMED, NOT_TRANSFORMED)


def contact_txn_flags(follow_ups: DataFrame, digital_txns: DataFrame, today: Column, days: int = 30) -> DataFrame:
    """Each contact row with ``did_transact`` from any transaction attempt in the last ``days`` days."""
    keys = txn_customers_between(digital_txns, F.date_sub(today, days), today)
    return _mark(follow_ups.select(*CONTACT_COLUMNS), keys, "did_transact", TRANSACTED, NOT_TRANSACTED)


def last_login_dates(channel_activity: DataFrame, contracts: DataFrame, today: Column, days: int = 90) -> DataFrame:
    """Latest login-type event date per username and resolved customer in ``today - days .. today``.

    Reduced to one row per username before resolving, so the heavy shared login
    never meets the join as raw events.
    """
    per_user = (
        login_type_events(channel_activity)
        .filter(on_days("event_time", F.date_sub(today, days), today))
        .groupBy(normalize_key("username").alias("username"))
        .agg(F.max(F.to_date("event_time")).alias("max_log_in_date"))
    )
    return per_user.join(_pairs_by_username(contracts), "username", "left").select(
        "username", "customer_id", "max_log_in_date"
    )


FOLLOW_UP_COLUMNS = [
    *CONTACT_COLUMNS,
    "new_status",
    "max_log_in_date",
    "did_transact",
    "max_tran_date",
    "transaction_date",
    "type",
    "account_number",
    "transaction_amount",
    "charge_amount",
    "narrative",
]


def follow_up_conversion(
    follow_ups: DataFrame,
    channel_activity: DataFrame,
    contracts: DataFrame,
    digital_txns: DataFrame,
    fees: DataFrame,
    today: Column,
    flag_days: int = 30,
    login_days: int = 90,
) -> DataFrame:
    """Every contact with conversion flags, recent login dates, transaction groups and same-day fees.

    Rows multiply by the customer's usernames, transaction groups and fees, so summing
    ``charge_amount`` over this report over-counts; sum the fee postings instead.
    """
    latest = latest_login_events(channel_activity, today, max(flag_days, login_days))
    flagged = contact_login_flags(follow_ups, latest, contracts, today, flag_days)
    txns = latest_txns(digital_txns, today, flag_days)
    txn_keys = txn_customers_between(txns, F.date_sub(today, flag_days), today)
    flagged = _mark(flagged, txn_keys, "did_transact", TRANSACTED, NOT_TRANSACTED)
    logins = (
        last_login_dates(latest, contracts, today, login_days)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", "max_log_in_date")
    )
    # Only groups of contacted customers, and only fees of the days that groups can have, meet.
    contacted = follow_ups.select("customer_id").distinct()
    groups = latest_txn_groups(txns, today, flag_days).join(contacted, "customer_id", "left_semi")
    groups = fee_attribution(groups, fees.filter(on_days("transaction_date", F.date_sub(today, flag_days), today)))
    return (
        flagged.join(logins, "customer_id", "left")
        .join(groups, "customer_id", "left")
        .select(*FOLLOW_UP_COLUMNS)
    )


def campaign_conversion_summary(
    follow_ups: DataFrame,
    channel_activity: DataFrame,
    contracts: DataFrame,
    digital_txns: DataFrame,
    fees: DataFrame,
    bank_accounts: DataFrame,
    today: Column,
    days: int = 30,
) -> DataFrame:
    """Per contact method: customers contacted, converted to login, transacting, and their fee income."""
    first = F.date_sub(today, days)
    contacted = follow_ups.filter(F.col("customer_id").isNotNull()).select("contact_method", "customer_id").distinct()
    logged = login_customers_between(channel_activity, contracts, first, today).withColumn("_login", F.lit(1))
    traded = txn_customers_between(digital_txns, first, today).withColumn("_txn", F.lit(1))
    owners = bank_accounts.select("account_number", "customer_id")
    fee_by_customer = (
        fees.filter(on_days("transaction_date", first, today))
        .groupBy("account_number")
        .agg(F.sum("charge_amount").alias("_fee"))
        .join(owners, "account_number")
        .groupBy("customer_id")
        .agg(F.sum("_fee").alias("_fee"))
    )
    joined = (
        contacted.join(logged, "customer_id", "left")
        .join(traded, "customer_id", "left")
        .join(fee_by_customer, "customer_id", "left")
    )
    return joined.groupBy("contact_method").agg(
        F.count("*").alias("contacted"),
        F.count("_login").alias("transformed"),
        F.count("_txn").alias("transacted"),
        F.coalesce(F.sum("_fee"), F.lit(0)).cast("decimal(28,2)").alias("fee_total"),
    )


def lead_follow_up_status(follow_ups: DataFrame, leads: DataFrame) -> DataFrame:
    """Each contact with ``follow_up_status`` (``TRANSFORMED`` when on the lead list) and the lead's persona.

    ``leads`` holds ``customer_id, persona``; exact repeats count once, and a customer listed
    with two personas fans out.
    """
    lead_rows = leads.select(F.col("customer_id").alias("_lead"), "persona").distinct()
    cond = follow_ups["customer_id"] == lead_rows["_lead"]
    return follow_ups.join(lead_rows, cond, "left").select(
        *follow_ups.columns,
        F.when(F.col("_lead").isNotNull(), TRANSFORMED).otherwise(NOT_TRANSFORMED).alias("follow_up_status"),
        "persona",
    )


def next_contact_list(
    engagement: DataFrame, bank_customers: DataFrame, follow_ups: DataFrame, today: Column, engaged: str, rest_days: int = 30
) -> DataFrame:
    """Whom to call next: customers of the engagement report whose persona is not ``engaged``.

    Customers contacted in the last ``rest_days`` days are left in peace, since the success of such
    a contact is still open. Customers without a phone number in the master table are left out.
    """
    phones = bank_customers.select("customer_id", clean_contact("phone").alias("contact"))
    contacted = follow_ups.groupBy("customer_id").agg(F.to_date(F.max("contacted_on")).alias("last_contacted"))
    candidates = engagement.filter(~F.col("persona").eqNullSafe(engaged)).select(
        "customer_id", "name", "branch", "region", "persona", "last_login_attempt"
    )
    return (
        candidates.join(phones.filter(strip_ws("contact") != ""), "customer_id")
        .join(contacted, "customer_id", "left")
        .filter(F.col("last_contacted").isNull() | (F.col("last_contacted") < F.date_sub(today, rest_days)))
        .select("customer_id", "name", "contact", "branch", "region", "persona", "last_login_attempt", "last_contacted")
    )
