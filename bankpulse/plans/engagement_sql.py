"""Check SQL (DuckDB) for the profile-level engagement jobs."""

from __future__ import annotations

from bankpulse.operators.common_sql import (
    GEOGRAPHY_CTE,
    RECENT_TXNS_CTE,
    TXN_HISTORY_CTE,
    TXN_SUMMARY_CTE,
    with_ctes,
)
from bankpulse.operators.onboarding_sql import OVERVIEW_PARTS

_TXN_PARTS = (TXN_HISTORY_CTE, RECENT_TXNS_CTE, TXN_SUMMARY_CTE, "tt AS (SELECT DISTINCT username, total_txns FROM tsum)")

_PERSONAS = """pp AS (
  SELECT COALESCE(sp.username, tt.username) AS username, COALESCE(sp.login_attempts, 0) AS login_attempts,
         COALESCE(tt.total_txns, 0) AS total_txns
  FROM sp FULL OUTER JOIN tt ON tt.username = sp.username),
ppl AS (
  SELECT username, login_attempts, total_txns,
         CASE WHEN login_attempts > 0 AND total_txns > 0 THEN 'Logged in, Transacting'
              WHEN login_attempts > 0 THEN 'Logged in, Not Transacting'
              WHEN total_txns > 0 THEN 'Not Logged in, Transacting' ELSE 'Never logged in' END AS persona
  FROM pp)"""

PROFILE_PERSONAS = with_ctes(*OVERVIEW_PARTS, *_TXN_PARTS, _PERSONAS) + "SELECT * FROM ppl"

PROFILE_ROLLUP = with_ctes(*OVERVIEW_PARTS, *_TXN_PARTS) + """
, pr AS (SELECT DISTINCT customer_id, username FROM plo WHERE customer_id IS NOT NULL)
SELECT pr.customer_id, count(DISTINCT pr.username) AS no_profiles,
       CAST(COALESCE(sum(CASE WHEN pr.username IS NOT NULL THEN COALESCE(tt.total_txns, 0) END), 0) AS BIGINT) AS all_txns,
       max(lt.last_login_attempt) AS highest_login
FROM pr LEFT JOIN tt ON tt.username = pr.username LEFT JOIN lt ON lt.username = pr.username
GROUP BY pr.customer_id"""

INACTIVITY_BRACKETS = with_ctes(*OVERVIEW_PARTS) + """
, ib AS (
  SELECT customer_id, username, onboarded_date, COALESCE(login_attempts, 0) AS login_attempts,
         CASE WHEN COALESCE(login_attempts, 0) > 0 THEN 9999999999.0
              ELSE (epoch_us(CAST(anchor AS TIMESTAMP)) - epoch_us(onboarded_date)) / 86400000000.0 END AS inactive_period
  FROM plo, anc WHERE customer_id IS NOT NULL)
SELECT customer_id, username, onboarded_date, login_attempts, inactive_period,
       CASE WHEN inactive_period = 9999999999.0 THEN 'Active' WHEN inactive_period IS NULL THEN 'Unknown'
            WHEN inactive_period < 31 THEN '0-30' WHEN inactive_period < 91 THEN '31-90'
            WHEN inactive_period < 181 THEN '91-180' WHEN inactive_period < 366 THEN '181-365' ELSE '366+' END
         AS inactive_bracket
FROM ib"""

PERSONA_DISTRIBUTION = with_ctes(*OVERVIEW_PARTS, *_TXN_PARTS, _PERSONAS, GEOGRAPHY_CTE) + """
SELECT g.region_name, ppl.persona, count(DISTINCT ppl.username) AS profiles, count(DISTINCT o.customer_id) AS customers
FROM ppl JOIN (SELECT DISTINCT username, customer_id FROM plo WHERE customer_id IS NOT NULL) o ON o.username = ppl.username
LEFT JOIN geo g ON g.customer_id = o.customer_id
GROUP BY g.region_name, ppl.persona"""
