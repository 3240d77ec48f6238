"""Check SQL (DuckDB) for the final state of each stream once the whole feed is read."""

from __future__ import annotations

from bankpulse.operators.common_sql import BOUNDS_CTE, LOGIN_EVENTS_CTE, with_ctes
from bankpulse.operators.logins_sql import DAILY_LOGIN_SUMMARY

LOGIN_EVENT_INGEST = "SELECT DISTINCT *, CAST(event_time AS DATE) AS event_date FROM channel_activity"

TXN_INGEST_UPSERT = "SELECT DISTINCT *, CAST(txn_time AS DATE) AS txn_date FROM digital_txns"

STREAMING_DAILY_LOGIN_COUNTS = DAILY_LOGIN_SUMMARY

STREAMING_HOURLY_TXN_TOTALS = """
SELECT date_trunc('hour', txn_time) AS hour, status, count(*) AS txns, CAST(sum(amount) AS DECIMAL(28, 2)) AS amount
FROM (SELECT DISTINCT txn_id, txn_time, status, amount FROM digital_txns) GROUP BY 1, 2"""

STREAMING_LAST_LOGIN = with_ctes(LOGIN_EVENTS_CTE, BOUNDS_CTE) + """
SELECT username, device AS last_device, login_status AS last_login_status, last_attempt AS last_login_attempt
FROM (SELECT *, max(last_attempt) OVER (PARTITION BY username) AS m FROM bounds WHERE username IS NOT NULL)
WHERE last_attempt = m"""
