"""Every job with a fully determined result matches its DuckDB check SQL at sf0.01."""

import pytest

from bankpulse import queries as Q
from bankpulse.operators import (
    accounts_sql,
    campaigns_sql,
    key_audit_sql,
    logins_sql,
    metrics_sql,
    onboarding_sql,
    transactions_sql,
)
from bankpulse.plans import engagement_sql, movement_sql, status_sql
from bankpulse.streaming import feeds_sql

from compare import assert_same_rows, duck

MODULES = [accounts_sql, campaigns_sql, logins_sql, metrics_sql, onboarding_sql, transactions_sql, engagement_sql, status_sql, feeds_sql, key_audit_sql, movement_sql]
CHECKS = sorted(
    (name.lower(), sql)
    for module in MODULES
    for name, sql in vars(module).items()
    if name.isupper() and isinstance(sql, str) and hasattr(Q, name.lower())
)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name,sql", CHECKS, ids=[c[0] for c in CHECKS])
def test_job_matches_check_sql(spark, sf001, con, name, sql):
    df = getattr(Q, name)(spark, sf001)
    assert_same_rows(df, con, sql)


@pytest.mark.parametrize("name,sql", CHECKS, ids=[c[0] for c in CHECKS])
def test_job_matches_check_sql_on_odd_rows(spark, odd, odd_con, name, sql):
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    df = getattr(Q, name)(spark, odd)
    assert_same_rows(df, odd_con, sql)
