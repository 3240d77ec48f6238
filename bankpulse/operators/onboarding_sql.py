"""Check SQL (DuckDB) for the enrolment and profile jobs."""

from __future__ import annotations

from bankpulse.operators.common_sql import (
    ANCHOR_CTE,
    CONTRACT_MAP_CTE,
    COUNTS_CTE,
    HISTORY_CTE,
    LAST_TIMES_CTE,
    LOGIN_EVENTS_CTE,
    ONBOARDED_CTE,
    OVERVIEW_CTE,
    RECENT_CTE,
    RECOVERED_CTE,
    SUCCESSFUL_CTE,
    with_ctes,
)

CONTRACT_MAP = with_ctes(CONTRACT_MAP_CTE) + "SELECT * FROM cm"

ONBOARDED_PROFILES = with_ctes(ONBOARDED_CTE) + "SELECT * FROM ob"

CUSTOMER_ONBOARDING_SETS = with_ctes(ONBOARDED_CTE) + """
SELECT DISTINCT customer_id, status AS trustfactor_status, trust_date AS trustfactor, onboarded_date AS onboarded,
       phone AS contact
FROM ob"""

OVERVIEW_PARTS = (
    LOGIN_EVENTS_CTE,
    ANCHOR_CTE,
    HISTORY_CTE,
    RECENT_CTE,
    COUNTS_CTE,
    LAST_TIMES_CTE,
    SUCCESSFUL_CTE,
    ONBOARDED_CTE,
    RECOVERED_CTE,
    OVERVIEW_CTE,
)

PROFILE_LOGIN_OVERVIEW = with_ctes(*OVERVIEW_PARTS) + "SELECT * FROM plo"

RECOVERED_TXN_CUSTOMERS = with_ctes(CONTRACT_MAP_CTE, RECOVERED_CTE) + """
SELECT username, customer_id, username IN (SELECT contract_number FROM cm) AS enrolled FROM rp"""

OPEN_ACCOUNT_CONTRACTS = """
SELECT DISTINCT customer_id, contract_created AS onboarded_date, trust_flag, trust_date,
       CAST(contract_number AS VARCHAR) AS contract_number
FROM enrol_connect WHERE customer_id IN (SELECT customer_id FROM bank_accounts WHERE closure_flag = 'N')
UNION ALL
SELECT e.customer_id, e.onboarded_date,
       CASE WHEN e.trust_date IS NOT NULL THEN 'Registered' ELSE 'Not-registered' END AS trust_flag,
       e.trust_date, e.contract_number
FROM enrol_onboard e JOIN bank_accounts a ON a.customer_id = e.customer_id AND a.closure_flag = 'N'"""
