"""Login events: extraction, history windows, per-user profiles and activity cohorts.

Skew note: one shared agent login can carry a large share of all events. Every
per-user measure here is therefore a hash aggregate (partial aggregation on the map
side collapses the hot key before the shuffle), and arg-min / arg-max lookups run on
the already-aggregated ``(username, device, status)`` bounds, never as a window over
raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankpulse.functions.classify import (
    COUNTED_CHANNELS,
    channel_of,
    device_type,
    preferred_of,
)
from bankpulse.functions.text import normalize_key
from bankpulse.functions.time import elapsed_days, midnight, on_days, round_half_even_int

LOGIN_TYPE = "LoginTransaction"
FRONT_OFFICE = "FRONTOFFICE"
STATUS_SUCCESS = "Success"
STATUS_FAILED = "Failed"


def login_type_events(channel_activity: DataFrame) -> DataFrame:
    """Channel events of the login type, any application or message."""
    return channel_activity.filter(F.col("transaction_type") == LOGIN_TYPE)


def customer_login_rows(channel_activity: DataFrame) -> DataFrame:
    """Login-type events outside the front office, projected, repeats not yet removed."""
    return (
        login_type_events(channel_activity)
        .filter(F.col("application").isNotNull() & (F.col("application") != FRONT_OFFICE))
        .select(
            "event_id",
            normalize_key("username").alias("username"),
            F.col("application").alias("device"),
            F.col("event_message").alias("login_status"),
            F.col("event_time").alias("login_time"),
        )
    )


def login_events(channel_activity: DataFrame) -> DataFrame:
    """Customer login attempts, one row per event.

    Login-type events outside the front office (a NULL application is dropped too);
    repeated deliveries of an event collapse. Columns: ``event_id, username`` (stripped,
    lower case), ``device, login_status, login_time``. Repeats are exact copies, so a
    hash ``distinct`` over the narrow projection removes them in one partial-then-final
    aggregate.
    """
    return customer_login_rows(channel_activity).distinct()


def latest_login_date(logins: DataFrame) -> DataFrame:
    """One row: ``anchor``, the calendar date of the latest login attempt (NULL if none)."""
    return logins.agg(F.to_date(F.max("login_time")).alias("anchor"))


def resolve_anchor(channel_activity: DataFrame):
    """The anchor date of the tables: the latest customer login date, or ``None`` without logins.

    One small job: a scan with a map-side partial maximum (a maximum needs no
    de-duplication). Only that single value reaches the driver.
    """
    row = latest_login_date(customer_login_rows(channel_activity)).first()
    return None if row is None else row["anchor"]


def anchor_column(channel_activity: DataFrame, anchor=None) -> Column:
    """The anchor as a date literal, resolved from the data when not given.

    A literal (rather than a subquery) lets Catalyst fold every window bound and push
    the date ranges into the Parquet scan, and is evaluated once per run.
    """
    value = anchor if anchor is not None else resolve_anchor(channel_activity)
    if value is None:
        return F.lit(None).cast("date")
    return F.lit(str(value)).cast("date")


def success_flag(status: Column | str = "login_status") -> Column:
    """Success in any letter case, as the cohort and activity measures count it."""
    s = F.col(status) if isinstance(status, str) else status
    return F.lower(s) == "success"


def login_history(logins: DataFrame, anchor: Column, days: int = 150) -> DataFrame:
    """Logins dated ``anchor - days .. anchor`` with day distance and month number."""
    return logins.filter(on_days("login_time", F.date_sub(anchor, days), anchor)).select(
        "event_id",
        "username",
        "device",
        "login_status",
        "login_time",
        F.datediff(anchor, F.to_date("login_time")).cast("int").alias("days_since_last_login"),
        F.month("login_time").cast("int").alias("login_month"),
    )


def recent_logins(history: DataFrame, days: int = 90) -> DataFrame:
    """History rows of the last ``days`` days up to the anchor."""
    return history.filter(F.col("days_since_last_login") < days + 1)


def logins_as_of(logins: DataFrame, today: Column, days: int = 90) -> DataFrame:
    """Logins dated ``today - days .. today`` by the wall clock rather than the anchor."""
    return logins.filter(on_days("login_time", F.date_sub(today, days), today))


def login_attempt_bounds(logins: DataFrame) -> DataFrame:
    """First and last attempt per ``(username, device, login_status)``; NULLs form groups."""
    return logins.groupBy("username", "device", "login_status").agg(
        F.min("login_time").alias("first_attempt"),
        F.max("login_time").alias("last_attempt"),
    )


def _extreme_attempts(bounds: DataFrame, column: str, pick) -> DataFrame:
    """Bounds rows whose ``column`` equals the per-user extreme (ties kept)."""
    per_user = Window.partitionBy("username")
    return (
        bounds.filter(F.col("username").isNotNull())
        .withColumn("_extreme", pick(column).over(per_user))
        .filter(F.col(column) == F.col("_extreme"))
    )


def first_login(logins: DataFrame) -> DataFrame:
    """Device, status and time of each user's first ever attempt; ties give several rows."""
    return _extreme_attempts(login_attempt_bounds(logins), "first_attempt", F.min).select(
        "username",
        F.col("device").alias("first_device"),
        F.col("login_status").alias("first_login_status"),
        F.col("first_attempt").alias("first_login_attempt"),
    )


def last_login(logins: DataFrame, as_of: Column, anchor: Column, active_days: int = 91) -> DataFrame:
    """Each user's last attempt (ties kept) with its age in days and an activity status.

    ``last_login_window_in_days`` is the age at ``as_of``; ``days_since_last_attempt``
    the age at anchor midnight (negative for attempts later on the anchor day). Both
    are fractional days rounded half to even.
    """
    window_days = round_half_even_int(elapsed_days("last_attempt", as_of))
    return _extreme_attempts(login_attempt_bounds(logins), "last_attempt", F.max).select(
        "username",
        F.col("device").alias("last_device"),
        F.col("login_status").alias("last_login_status"),
        F.col("last_attempt").alias("last_login_attempt"),
        window_days.alias("last_login_window_in_days"),
        F.when(window_days < active_days, "Active").otherwise("Inactive").alias("customer_status"),
        round_half_even_int(elapsed_days("last_attempt", midnight(anchor))).alias("days_since_last_attempt"),
    )


def outermost_logins(logins: DataFrame) -> DataFrame:
    """The first and the last attempt of each ``(username, device, login_status)``, as two rows like those of ``logins``.

    ``first_login`` and ``last_login`` find the same in these rows as in all logins, and both then
    rest on one read of the events.
    """
    return login_attempt_bounds(logins).select(
        "username", "device", "login_status", F.explode(F.array("first_attempt", "last_attempt")).alias("login_time")
    )


def last_login_times(logins: DataFrame) -> DataFrame:
    """Latest attempt per non-NULL username: ``username, last_login_attempt``."""
    return (
        logins.filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.max("login_time").alias("last_login_attempt"))
    )


def _rate(part: Column, total: Column) -> Column:
    """Whole percent ``part / total * 100`` (divide first, half to even); NULL when total is 0."""
    return F.when(total > 0, round_half_even_int(part.cast("double") / total * 100))


def recent_login_counts(recent: DataFrame) -> DataFrame:
    """All per-user measures of the recent window in one aggregate.

    Outcome counts and rates, channel counts and the preferred channel, and the
    most used raw device (ties to the lowest code point). Events are counted per user and
    device first, so that the second aggregate sees a few rows for each user.
    """
    per_device = (
        recent.filter(F.col("username").isNotNull())
        .groupBy("username", "device")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("login_status") == STATUS_FAILED).alias("failed"),
            F.count_if(F.col("login_status") == STATUS_SUCCESS).alias("success"),
        )
    )
    channel = channel_of("device")

    def attempts(on_channel: Column) -> Column:
        return F.sum(F.when(on_channel, F.col("n")).otherwise(0))

    counts = per_device.groupBy("username").agg(
        F.sum("failed").alias("failed"),
        F.sum("success").alias("success"),
        attempts(channel == "App").alias("app"),
        attempts(channel == "USSD").alias("ussd"),
        attempts(channel == "Web").alias("web"),
        attempts(~channel.isin(*COUNTED_CHANNELS)).alias("_other"),
        F.min(F.struct(-F.col("n"), F.col("device")))["device"].alias("raw_device"),
    )
    failure_rate = _rate(F.col("failed"), F.col("failed") + F.col("success"))
    used = [(F.col(c) > 0).cast("int") for c in ("app", "ussd", "web", "_other")]
    return counts.select(
        "username",
        "failed",
        "success",
        failure_rate.alias("login_failure_rate"),
        (F.lit(100) - failure_rate).cast("int").alias("login_success_rate"),
        "app",
        "ussd",
        "web",
        (used[0] + used[1] + used[2] + used[3]).cast("int").alias("no_of_channels"),
        (F.col("web") + F.col("app") + F.col("ussd")).alias("login_attempts"),
        preferred_of({"Web": F.col("web"), "App": F.col("app"), "USSD": F.col("ussd")}).alias("preferred_channel"),
        "raw_device",
        device_type("raw_device").alias("preferred_device"),
    )


def login_outcome_rates(recent: DataFrame) -> DataFrame:
    """Per user: failed and successful attempts and whole-percent failure and success rates.

    Only the exact values ``Failed`` and ``Success`` count; rates are NULL when neither occurs.
    """
    return recent_login_counts(recent).select(
        "username", "failed", "success", "login_failure_rate", "login_success_rate"
    )


def channel_usage(recent: DataFrame) -> DataFrame:
    """Per user: attempts on App, USSD and Web, channels used and the preferred channel."""
    return recent_login_counts(recent).select(
        "username", "app", "ussd", "web", "no_of_channels", "login_attempts", "preferred_channel"
    )


def preferred_device(recent: DataFrame) -> DataFrame:
    """Per user: the most used raw device and its device type."""
    return recent_login_counts(recent).select("username", "raw_device", "preferred_device")


LOGIN_PROFILE_COLUMNS = [
    "username",
    "app",
    "ussd",
    "web",
    "no_of_channels",
    "login_attempts",
    "preferred_channel",
    "preferred_device",
    "login_failure_rate",
    "login_success_rate",
    "first_device",
    "first_login_status",
    "first_login_attempt",
    "last_device",
    "last_login_status",
    "last_login_attempt",
    "last_login_window_in_days",
    "customer_status",
]


def order_by_login_activity(profile: DataFrame) -> DataFrame:
    """Most attempts first, then lowest failure rate (NULLs last), then username."""
    return profile.orderBy(
        F.col("login_attempts").desc(),
        F.col("login_failure_rate").asc_nulls_last(),
        F.col("username").asc(),
    )


def login_profile(logins: DataFrame, recent: DataFrame, as_of: Column, anchor: Column, ordered: bool = True, active_days: int = 91) -> DataFrame:
    """Per digital user with recent logins: channel use, device type, rates, first and last attempts.

    Users need rows in every part; tie rows of the first or last attempt multiply
    the user's rows.
    """
    counts = recent_login_counts(recent)
    ends = outermost_logins(logins)
    joined = counts.join(first_login(ends), "username").join(last_login(ends, as_of, anchor, active_days), "username")
    result = joined.select(*LOGIN_PROFILE_COLUMNS)
    if ordered:
        result = order_by_login_activity(result)
    return result


def successful_users(recent: DataFrame, logins: DataFrame) -> DataFrame:
    """Users whose rounded recent success rate is above zero, with attempts and last attempt.

    A user failing 99.5% of counted attempts or more rounds to 0 and drops out.
    """
    return (
        recent_login_counts(recent)
        .filter(F.col("login_success_rate") > 0)
        .join(last_login_times(logins), "username")
        .select("username", "login_attempts", "login_success_rate", "last_login_attempt")
    )


def activity_windows(anchor: Column, recent_days: int = 90, include_end_day: bool = False):
    """Bounds of the current and previous cohort windows as ``(start, end, inclusive_end)``.

    The current window ends at anchor midnight; the previous one at anchor midnight one
    calendar month earlier (clipped to the month's end). With ``include_end_day`` both
    windows run through the whole end day.
    """
    previous = F.add_months(anchor, -1)
    windows = []
    for end in (anchor, previous):
        start = midnight(F.date_sub(end, recent_days))
        windows.append((start, midnight(F.date_add(end, 1)) if include_end_day else midnight(end)))
    return windows, include_end_day


def _in_window(ts: Column, bounds, exclusive_end: bool) -> Column:
    start, end = bounds
    return (ts >= start) & ((ts < end) if exclusive_end else (ts <= end))


def cohort_measures(history: DataFrame, anchor: Column, recent_days: int = 90, include_end_day: bool = False) -> DataFrame:
    """Per non-NULL user of the history: last success in each window, success months, new-user flag.

    One aggregate: the month count uses a bitmask of months, so no distinct
    aggregation (and no extra shuffle) is needed.
    """
    (this_w, last_w), exclusive = activity_windows(anchor, recent_days, include_end_day)
    ok = success_flag()
    t = F.col("login_time")
    month_bits = F.bit_or(F.when(ok, F.expr("shiftleft(1, login_month)")))
    agg = (
        history.filter(F.col("username").isNotNull())
        .groupBy("username")
        .agg(
            F.max(F.when(ok & _in_window(t, this_w, exclusive), t)).alias("last_90_days_this_month"),
            F.max(F.when(ok & _in_window(t, last_w, exclusive), t)).alias("last_90_days_last_month"),
            month_bits.alias("_months"),
        )
    )
    return agg.select(
        "username",
        "last_90_days_this_month",
        "last_90_days_last_month",
        F.coalesce(F.bit_count("_months"), F.lit(0)).cast("int").alias("no_months"),
        F.when(
            F.col("last_90_days_this_month").isNotNull() & F.col("last_90_days_last_month").isNull(), 1
        )
        .otherwise(0)
        .cast("int")
        .alias("new_user"),
    )


def activity_cohorts(history: DataFrame, anchor: Column, recent_days: int = 90, include_end_day: bool = False) -> DataFrame:
    """Users with a success in either cohort window: both last successes and success months."""
    return (
        cohort_measures(history, anchor, recent_days, include_end_day)
        .filter(F.col("last_90_days_this_month").isNotNull() | F.col("last_90_days_last_month").isNotNull())
        .select("username", "last_90_days_this_month", "last_90_days_last_month", "no_months")
    )


def new_user_flags(history: DataFrame, anchor: Column, recent_days: int = 90, include_end_day: bool = False) -> DataFrame:
    """``new_user`` is 1 for a success in the current window and none in the previous one."""
    return cohort_measures(history, anchor, recent_days, include_end_day).select("username", "new_user")


def login_presence(channel_activity: DataFrame, today: Column, days: int = 90) -> DataFrame:
    """Usernames with any login-type event (front office included) in ``today - days .. today``."""
    return (
        login_type_events(channel_activity)
        .filter(on_days("event_time", F.date_sub(today, days), today))
        .select(normalize_key("username").alias("username"))
        .filter(F.col("username").isNotNull())
        .distinct()
        .withColumn("last_login_90", F.lit(1).cast("int"))
    )


def top_login_usernames(recent: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` usernames with most recent attempts (ties by username), with failures and devices.

    Two-level aggregation counts devices without a distinct aggregate; the top-k is a
    per-partition take-ordered, so only ``k`` rows per partition reach the final merge.
    """
    per_device = (
        recent.filter(F.col("username").isNotNull())
        .groupBy("username", "device")
        .agg(F.count("*").alias("n"), F.count_if(F.col("login_status") == STATUS_FAILED).alias("f"))
    )
    per_user = per_device.groupBy("username").agg(
        F.sum("n").alias("attempts"), F.sum("f").alias("failed"), F.count("device").alias("devices")
    )
    top = per_user.orderBy(F.col("attempts").desc(), F.col("username").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("attempts").desc(), F.col("username").asc()))
    return top.select(rank.cast("int").alias("rank"), "username", "attempts", "failed", "devices")


def dormant_enrolled_contracts(contracts: DataFrame, logins: DataFrame, anchor: Column, days: int = 90) -> DataFrame:
    """Enrolled contracts with no successful login in ``anchor - days .. anchor``.

    ``contracts`` holds ``customer_id, contract_number`` (normalised). Successes are
    first reduced to one row per username, then joined to the contracts.
    """
    ok = success_flag()
    in_window = on_days("login_time", F.date_sub(anchor, days), anchor)
    per_user = (
        logins.filter(ok & F.col("username").isNotNull())
        .groupBy("username")
        .agg(
            F.max("login_time").alias("last_success"),
            F.max(F.when(in_window, F.col("login_time"))).alias("_recent"),
        )
    )
    pairs = contracts.select(F.col("contract_number").alias("username"), "customer_id").distinct()
    return (
        pairs.join(per_user, "username", "left")
        .filter(F.col("_recent").isNull())
        .select("username", "customer_id", "last_success")
    )


def username_spellings(channel_activity: DataFrame, contracts: DataFrame) -> DataFrame:
    """How raw usernames collapse under normalisation: spellings, events and enrolment.

    ``contracts`` holds normalised ``contract_number`` values of both enrolment sources.
    """
    events = (
        channel_activity.filter(F.col("username").isNotNull())
        .select("event_id", "username")
        .distinct()
        .withColumn("normalized", normalize_key("username"))
    )
    per_spelling = events.groupBy("normalized", "username").agg(F.count("*").alias("n"))
    per_key = per_spelling.groupBy("normalized").agg(
        F.count("*").alias("spellings"), F.sum("n").alias("events")
    )
    known = contracts.select(F.col("contract_number").alias("normalized")).distinct().withColumn("_hit", F.lit(True))
    return per_key.join(known, "normalized", "left").select(
        "normalized", "spellings", "events", F.coalesce("_hit", F.lit(False)).alias("enrolled")
    )
