"""The lapse model learns from the past only, and ranks and scales its predictions well."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankpulse.operators.logins import login_events
from bankpulse.plans.lapse_risk import lapse_risk
from bankpulse.sources.tables import Tables

ANCHOR = dt.date(2024, 7, 28)


@pytest.fixture(scope="module")
def logins(spark, sf001):
    return login_events(Tables(spark, sf001).channel_activity)


def ranked(pairs):
    """The share of pairs of a lapsed and a staying user that the score puts in order."""
    lapsed, stayed = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((a > b) + (a == b) / 2 for a in lapsed for b in stayed) / (len(lapsed) * len(stayed))


def test_better_than_the_share_and_than_recency(spark, logins):
    rows = lapse_risk(logins, F.lit(ANCHOR)).collect()
    assert len(rows) >= 500 and len({r.username for r in rows}) == len(rows)
    share = sum(r.lapsed for r in rows) / len(rows)
    assert sum((r.lapse_risk - r.lapsed) ** 2 for r in rows) / len(rows) < share * (1 - share)
    recency = ranked([(-r.last_success.timestamp(), r.lapsed) for r in rows])
    assert ranked([(r.lapse_risk, r.lapsed) for r in rows]) >= recency - 0.02


def test_later_events_change_no_prediction(spark, logins):
    cut = F.lit(dt.date(2024, 6, 1))
    before = logins.where(F.to_date("login_time") <= cut)
    all_rows = {r.username: (r.last_success, r.lapse_risk) for r in lapse_risk(logins, F.lit(ANCHOR), cut).collect()}
    assert all_rows == {r.username: (r.last_success, r.lapse_risk) for r in lapse_risk(before, F.lit(ANCHOR), cut).collect()}


def test_outcomes_of_made_up_users(spark):
    days = {"stays": (0, 29), "leaves": (-5,), "returns late": (-89, 31), "long gone": (-90,), "failed": ()}
    cut = dt.datetime(2024, 6, 28, 12)
    made = [(u, "success", cut + dt.timedelta(days=d)) for u, ds in days.items() for d in ds] + [("failed", "Failed", cut), (None, "Success", cut)]
    logins = spark.createDataFrame(made, "username string, login_status string, login_time timestamp_ntz")
    found = {r.username: r.lapsed for r in lapse_risk(logins, F.lit(ANCHOR)).collect()}
    assert found == {"stays": 0, "leaves": 1, "returns late": 1}
    unknown = lapse_risk(logins, F.lit(ANCHOR), F.lit(dt.date(2024, 6, 29))).collect()
    assert {r.lapsed for r in unknown} == {None} and all(0 <= r.lapse_risk <= 1 for r in unknown)
    assert lapse_risk(logins.limit(0), F.lit(ANCHOR)).collect() == []
