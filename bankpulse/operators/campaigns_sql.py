"""Check SQL (DuckDB) for the campaign follow-up jobs."""

from __future__ import annotations

from bankpulse.operators.common_sql import (
    CONTRACT_MAP_CTE,
    FEES_CTE,
    LOGIN_TYPE_CTE,
    RESOLVED_CTE,
    TODAY,
    TXN_GROUPS_CTE,
    with_ctes,
)

RESOLVED_LOGIN_CUSTOMERS = with_ctes(CONTRACT_MAP_CTE, LOGIN_TYPE_CTE, RESOLVED_CTE) + "SELECT * FROM rlc"

_LOGGED_30 = f"""l30 AS (
  SELECT DISTINCT customer_id FROM rlc
  WHERE customer_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN {TODAY} - 30 AND {TODAY})"""

_TRADED_30 = f"""t30 AS (
  SELECT DISTINCT customer_id FROM digital_txns
  WHERE customer_id IS NOT NULL AND CAST(txn_time AS DATE) BETWEEN {TODAY} - 30 AND {TODAY})"""

CONTACT_LOGIN_FLAGS = with_ctes(CONTRACT_MAP_CTE, LOGIN_TYPE_CTE, RESOLVED_CTE, _LOGGED_30) + """
SELECT f.customer_id, f.contacted_on, f.agent_code, f.contact_method, f.outcome, f.notes,
       CASE WHEN f.customer_id IN (SELECT customer_id FROM l30) THEN 'TRANSFORMED' ELSE 'NOT_TRANSFORMED' END AS new_status
FROM follow_up_contacts f"""

CONTACT_TXN_FLAGS = with_ctes(_TRADED_30) + """
SELECT f.customer_id, f.contacted_on, f.agent_code, f.contact_method, f.outcome, f.notes,
       CASE WHEN f.customer_id IN (SELECT customer_id FROM t30) THEN 'Logged_in_and_transacated' ELSE 'not_transacted' END
         AS did_transact
FROM follow_up_contacts f"""

_LAST_DATES = f"""lld AS (
  SELECT username, customer_id, max(CAST(event_time AS DATE)) AS max_log_in_date FROM rlc
  WHERE CAST(event_time AS DATE) BETWEEN {TODAY} - 90 AND {TODAY} GROUP BY username, customer_id)"""

CONTACT_LAST_LOGIN_DATES = with_ctes(CONTRACT_MAP_CTE, LOGIN_TYPE_CTE, RESOLVED_CTE, _LAST_DATES) + "SELECT * FROM lld"

FOLLOW_UP_CONVERSION_REPORT = with_ctes(
    CONTRACT_MAP_CTE, LOGIN_TYPE_CTE, RESOLVED_CTE, _LOGGED_30, _TRADED_30, _LAST_DATES, FEES_CTE, TXN_GROUPS_CTE
) + """
SELECT f.customer_id, f.contacted_on, f.agent_code, f.contact_method, f.outcome, f.notes,
       CASE WHEN f.customer_id IN (SELECT customer_id FROM l30) THEN 'TRANSFORMED' ELSE 'NOT_TRANSFORMED' END AS new_status,
       u.max_log_in_date,
       CASE WHEN f.customer_id IN (SELECT customer_id FROM t30) THEN 'Logged_in_and_transacated' ELSE 'not_transacted' END
         AS did_transact,
       g.max_tran_date, p.transaction_date, g.type, g.account_number, g.transaction_amount, p.charge_amount, p.narrative
FROM follow_up_contacts f
LEFT JOIN (SELECT * FROM lld WHERE customer_id IS NOT NULL) u ON u.customer_id = f.customer_id
LEFT JOIN (SELECT * FROM ltg WHERE customer_id IS NOT NULL) g ON g.customer_id = f.customer_id
LEFT JOIN fp p ON p.account_number = g.account_number AND CAST(p.transaction_date AS DATE) = g.max_tran_date"""

CAMPAIGN_CONVERSION_SUMMARY = with_ctes(CONTRACT_MAP_CTE, LOGIN_TYPE_CTE, RESOLVED_CTE, _LOGGED_30, _TRADED_30, FEES_CTE) + f"""
, mc AS (SELECT DISTINCT contact_method, customer_id FROM follow_up_contacts WHERE customer_id IS NOT NULL),
fc AS (SELECT a.customer_id, sum(p.charge_amount) AS fee FROM fp p JOIN bank_accounts a ON a.account_number = p.account_number
       WHERE CAST(p.transaction_date AS DATE) BETWEEN {TODAY} - 30 AND {TODAY} GROUP BY a.customer_id)
SELECT mc.contact_method, count(*) AS contacted,
       CAST(count(CASE WHEN mc.customer_id IN (SELECT customer_id FROM l30) THEN 1 END) AS BIGINT) AS transformed,
       CAST(count(CASE WHEN mc.customer_id IN (SELECT customer_id FROM t30) THEN 1 END) AS BIGINT) AS transacted,
       CAST(COALESCE(sum(fc.fee), 0) AS DECIMAL(28, 2)) AS fee_total
FROM mc LEFT JOIN fc ON fc.customer_id = mc.customer_id GROUP BY mc.contact_method"""
