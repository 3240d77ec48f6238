"""Sketch-based measures checked against exact answers within their stated error.

Distinct-count sketches must land within 5% + 2 of the exact count per group;
approximate percentiles must return an amount whose sorted position lies within 1%
of the requested rank. Both are checked on the sample tables (exact answers from
DuckDB) and on small rows built here.
"""

import datetime as dt
import decimal

import pytest

from bankpulse import queries as Q
from bankpulse.operators import logins as L
from bankpulse.operators import metrics, transactions
from bankpulse.sources.tables import table_schema

from compare import duck

T = dt.datetime
D = decimal.Decimal


def within(approx, exact):
    return abs(approx - exact) <= 0.05 * exact + 2


def rank_ok(value, amounts, p, slack=0.01):
    """``value`` is one of ``amounts`` at a 1-based sorted position near ``p * n``.

    The allowed distance is ``slack * n``, but at least one position, since a small
    group may have no position within ``slack * n`` of ``p * n`` at all.
    """
    ordered = sorted(amounts)
    n = len(ordered)
    positions = [i + 1 for i, a in enumerate(ordered) if a == value]
    return bool(positions) and min(abs(pos - p * n) for pos in positions) <= max(slack * n, 1)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_daily_active_users_within_bound(spark, sf001, con):
    got = {(r.day, r.channel): (r.logins, r.approx_users) for r in Q.approx_daily_active_users(spark, sf001).collect()}
    exact = con.execute(
        """
        WITH ev AS (
          SELECT DISTINCT event_id, lower(trim(username, ' \t\r\n')) AS username, application AS device,
                 event_message AS login_status, event_time AS login_time
          FROM channel_activity
          WHERE transaction_type = 'LoginTransaction' AND application IS NOT NULL AND application <> 'FRONTOFFICE'
        )
        SELECT CAST(login_time AS DATE) AS day,
               CASE device WHEN 'WEB' THEN 'Web' WHEN 'ANDROID' THEN 'App' WHEN 'IOS' THEN 'App'
                           WHEN 'USSD' THEN 'USSD' ELSE 'Other' END AS channel,
               count(*) AS logins, count(DISTINCT username) AS users
        FROM ev WHERE lower(login_status) = 'success' GROUP BY ALL
        """
    ).fetchall()
    assert len(got) == len(exact)
    for day, channel, n, users in exact:
        logins, approx = got[(day, channel)]
        assert logins == n
        assert within(approx, users), (day, channel, approx, users)


def test_monthly_reach_within_bound(spark, sf001, con):
    got = {(r.month, r.region_name): (r.txns, r.approx_customers) for r in Q.approx_monthly_reach(spark, sf001).collect()}
    exact = con.execute(
        """
        WITH g AS (
          SELECT c.customer_id, r.region_name
          FROM bank_customers c
          LEFT JOIN branch_dim b ON c.branch_id = b.branch_id
          LEFT JOIN region_dim r ON b.region_code = r.region_code
        ), t AS (
          SELECT DISTINCT txn_id, customer_id, date_trunc('month', txn_time)::DATE AS month
          FROM digital_txns WHERE customer_id IS NOT NULL
        )
        SELECT month, g.region_name, count(DISTINCT txn_id), count(DISTINCT t.customer_id)
        FROM t LEFT JOIN (SELECT DISTINCT customer_id, region_name FROM g) g USING (customer_id)
        GROUP BY ALL
        """
    ).fetchall()
    assert len(got) == len(exact)
    for month, region, txns, customers in exact:
        n, approx = got[(month, region)]
        assert n == txns
        assert within(approx, customers), (month, region, approx, customers)


def test_amount_quantiles_within_rank_bound(spark, sf001, con):
    got = {r.type: r for r in Q.approx_txn_amount_quantiles(spark, sf001).collect()}
    rows = con.execute(
        "SELECT DISTINCT txn_id, type, CAST(amount AS DOUBLE) FROM digital_txns WHERE status = 'Executed'"
    ).fetchall()
    by_type = {}
    for _, kind, amount in rows:
        by_type.setdefault(kind, []).append(amount)
    assert set(got) == set(by_type)
    for kind, amounts in by_type.items():
        r = got[kind]
        assert r.n == len(amounts)
        non_null = [a for a in amounts if a is not None]
        if not non_null:
            assert r.p50 is None and r.p95 is None
            continue
        assert rank_ok(r.p50, non_null, 0.5), (kind, r.p50)
        assert rank_ok(r.p95, non_null, 0.95), (kind, r.p95)


def _events(spark, rows):
    return L.login_events(spark.createDataFrame(rows, table_schema("channel_activity")))


def test_daily_active_users_on_built_rows(spark):
    # Made-up login events: repeated deliveries, mixed-case names, NULL usernames,
    # failed logins and front-office rows that must not count.
    rows = []
    day = T(2024, 5, 1, 9, 0)
    for i in range(500):
        user = f"User{i % 200}" if i % 50 else None
        device = ["WEB", "ANDROID", "IOS", "USSD", "KIOSK"][i % 5]
        status = "Success" if i % 7 else "failed"
        rows.append((i, user, device, "LoginTransaction", status, day, day, None))
    rows += rows[:40]
    rows.append((9999, "user1", "FRONTOFFICE", "LoginTransaction", "Success", day, day, None))
    rows.append((9998, "user1", "WEB", "LoginTransaction", "SUCCESS", day, day, None))
    events = _events(spark, rows)
    got = {r.channel: (r.logins, r.approx_users) for r in metrics.approx_daily_active_users(events).collect()}

    exact = {}
    seen = set()
    for r in rows:
        if r[0] in seen or r[2] == "FRONTOFFICE" or r[4].lower() != "success":
            continue
        seen.add(r[0])
        channel = {"WEB": "Web", "ANDROID": "App", "IOS": "App", "USSD": "USSD"}.get(r[2], "Other")
        n, users = exact.get(channel, (0, set()))
        if r[1] is not None:
            users = users | {r[1].strip().lower()}
        exact[channel] = (n + 1, users)
    assert set(got) == set(exact)
    for channel, (n, users) in exact.items():
        assert got[channel][0] == n
        assert within(got[channel][1], len(users))


def test_amount_quantiles_on_built_rows(spark):
    # Made-up transactions: skewed amounts, repeated deliveries, NULL amounts, other statuses.
    rows = []
    t = T(2024, 5, 1)
    for i in range(1, 2001):
        amount = D(i % 97) + D("0.25") if i % 10 else D(100000 + i)
        rows.append((i, 1, "c", 1, t, "Executed", "TRANSFER", "OUT", amount, None, t))
    rows += rows[:300]
    rows.append((5000, 1, "c", 1, t, "Executed", "BILL", "OUT", None, None, t))
    rows.append((5001, 1, "c", 1, t, "Executed", "BILL", "OUT", D("7.00"), None, t))
    rows.append((5002, 1, "c", 1, t, "Failed", "BILL", "OUT", D("9999.00"), None, t))
    df = spark.createDataFrame(rows, table_schema("digital_txns"))
    got = {r.type: r for r in transactions.approx_txn_amount_quantiles(df).collect()}
    assert got["TRANSFER"].n == 2000
    assert got["BILL"].n == 2
    assert got["BILL"].p50 == 7.0 and got["BILL"].p95 == 7.0
    amounts = [float(r[8]) for r in rows[:2000]]
    assert rank_ok(got["TRANSFER"].p50, amounts, 0.5)
    assert rank_ok(got["TRANSFER"].p95, amounts, 0.95)
