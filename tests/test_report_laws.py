"""Properties that the open-ended reports must keep on the sample and the NULL-heavy tables.

These reports have no single fixed answer to compare with, so each test states what
must hold whatever the details: one row per key, defaults leave no gaps, labels come
from their fixed sets, and totals agree with the frames they are built from.
"""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bankpulse import queries as Q
from bankpulse.plans.engagement import (
    ENGAGEMENT_COLUMNS,
    LABEL_DEFAULTS,
    NUMERIC_DEFAULTS,
    PERSONA_BOTH,
    PERSONA_LOGIN_ONLY,
    PERSONA_NONE,
    PERSONA_TXN_ONLY,
    EngagementPlan,
)
from bankpulse.sources.tables import Tables

PERSONAS = {PERSONA_BOTH, PERSONA_LOGIN_ONLY, PERSONA_NONE, PERSONA_TXN_ONLY}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def unique_on(df, *keys):
    return df.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def active_customers(spark, root):
    plan = EngagementPlan(Tables(spark, root))
    return {r.customer_id for r in plan.account_summary.filter(F.col("status") == "A").select("customer_id").collect()}


def test_engagement_report_has_one_row_per_active_customer(spark, tables):
    report = Q.customer_engagement_report(spark, tables)
    assert report.columns == ENGAGEMENT_COLUMNS
    rows = report.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    assert None not in ids
    assert set(ids) <= active_customers(spark, tables)
    for r in rows:
        assert r.is_active_bank_customer == 1
        assert r.persona in PERSONAS
        assert r.new_user in (0, 1)
        assert r.no_profiles >= (1 if r.username is not None else 0)
        assert r.customer_status is not None
        assert (r.persona in (PERSONA_BOTH, PERSONA_LOGIN_ONLY)) == (r.login_attempts > 0)
        assert (r.persona in (PERSONA_BOTH, PERSONA_TXN_ONLY)) == (r.total_txns > 0)
        if r.highest_login is not None and r.last_login_attempt is not None:
            assert r.highest_login >= r.last_login_attempt


def test_representative_profile_totals_cover_all_profiles(spark, tables):
    rep = Q.representative_profile(spark, tables)
    assert unique_on(rep, "customer_id")
    plan = EngagementPlan(Tables(spark, tables))
    summary = plan._profile_summary()
    # A profile may span several summary rows; its transaction total counts once.
    per_profile = summary.select("customer_id", "username", "total_txns").distinct()
    assert unique_on(per_profile, "customer_id", "username")
    totals = per_profile.groupBy("customer_id").agg(
        F.count_distinct("username").alias("n"),
        F.coalesce(F.sum(F.when(F.col("username").isNotNull(), F.col("total_txns"))), F.lit(0)).alias("t"),
    )
    latest = summary.groupBy("customer_id").agg(F.max("last_login_attempt").alias("h"))
    expected = {r.customer_id: (r.n, r.t, r.h) for r in totals.join(latest, "customer_id").collect()}
    got = {r.customer_id: r for r in rep.collect()}
    assert set(got) == set(expected)
    for customer, (n, t, h) in expected.items():
        r = got[customer]
        assert (r.no_profiles, r.all_txns, r.highest_login) == (n, t, h)
        assert r.persona in PERSONAS
    owners = {(r.customer_id, r.username) for r in summary.select("customer_id", "username").collect()}
    assert all((c, r.username) in owners for c, r in got.items())


def test_engagement_defaults_leave_no_gaps(spark, tables):
    df = Q.engagement_defaults(spark, tables)
    for column in [*NUMERIC_DEFAULTS, *LABEL_DEFAULTS, "customer_status"]:
        assert df.filter(F.col(column).isNull()).count() == 0, column
    assert set(active_customers(spark, tables)) >= {r.customer_id for r in df.select("customer_id").distinct().collect()}


def test_lead_status_marks_exactly_the_listed_customers(spark, tables):
    df = Q.lead_follow_up_status(spark, tables)
    leads = defaultdict(set)
    for r in Tables(spark, tables).get("leads").collect():
        leads[r.customer_id].add(r.persona)
    expected = Counter()
    for contact in Tables(spark, tables).follow_up_contacts.collect():
        listed = contact.customer_id is not None and contact.customer_id in leads
        for persona in leads[contact.customer_id] if listed else [None]:
            expected[(*contact, "TRANSFORMED" if listed else "NOT_TRANSFORMED", persona)] += 1
    assert Counter(map(tuple, df.collect())) == expected


def test_digital_status_labels_follow_volume(spark, tables):
    df = Q.digital_status_report(spark, tables)
    for r in df.collect():
        assert r.volume >= 0
        assert r.digital_status == ("ACTIVE" if r.volume > 0 else "DORMANT")
        assert r.last_login_90 in (0, 1)
        assert r.customer_id is not None
