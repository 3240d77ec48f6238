"""Check SQL (DuckDB) for the login jobs; see ``common_sql`` for the shared fragments."""

from __future__ import annotations

from bankpulse.operators.common_sql import (
    ANCHOR_CTE,
    BOUNDS_CTE,
    CONTRACT_MAP_CTE,
    COUNTS_CTE,
    FIRST_LOGIN_CTE,
    HISTORY_CTE,
    LAST_LOGIN_CTE,
    LAST_TIMES_CTE,
    LOGIN_EVENTS_CTE,
    RECENT_CTE,
    SUCCESSFUL_CTE,
    COHORT_CTE,
    TODAY,
    norm,
    with_ctes,
)

LOGIN_EVENTS = with_ctes(LOGIN_EVENTS_CTE) + "SELECT * FROM le"

LATEST_LOGIN_ANCHOR = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE) + "SELECT anchor FROM anc"

LOGIN_HISTORY = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, HISTORY_CTE) + "SELECT * FROM hist"

LOGIN_ATTEMPT_BOUNDS = with_ctes(LOGIN_EVENTS_CTE, BOUNDS_CTE) + "SELECT * FROM bounds"

FIRST_LOGIN = with_ctes(LOGIN_EVENTS_CTE, BOUNDS_CTE, FIRST_LOGIN_CTE) + "SELECT * FROM fl"

LAST_LOGIN = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, BOUNDS_CTE, LAST_LOGIN_CTE) + "SELECT * FROM ll"

_RECENT = (LOGIN_EVENTS_CTE, ANCHOR_CTE, HISTORY_CTE, RECENT_CTE, COUNTS_CTE)

LOGIN_OUTCOME_RATES = with_ctes(*_RECENT) + (
    "SELECT username, failed, success, login_failure_rate, "
    "CAST(100 - login_failure_rate AS INTEGER) AS login_success_rate FROM rates"
)

CHANNEL_USAGE = with_ctes(*_RECENT) + (
    "SELECT username, app, ussd, web, no_of_channels, login_attempts, preferred_channel FROM rates"
)

PREFERRED_DEVICE = with_ctes(*_RECENT) + "SELECT username, raw_device, preferred_device FROM pdev"

LOGIN_PROFILE = with_ctes(*_RECENT, BOUNDS_CTE, FIRST_LOGIN_CTE, LAST_LOGIN_CTE) + """
SELECT r.username, r.app, r.ussd, r.web, r.no_of_channels, r.login_attempts, r.preferred_channel, d.preferred_device,
       r.login_failure_rate, CAST(100 - r.login_failure_rate AS INTEGER) AS login_success_rate,
       fl.first_device, fl.first_login_status, fl.first_login_attempt,
       ll.last_device, ll.last_login_status, ll.last_login_attempt, ll.last_login_window_in_days, ll.customer_status
FROM rates r JOIN pdev d USING (username) JOIN fl USING (username) JOIN ll USING (username)
ORDER BY r.login_attempts DESC, r.login_failure_rate ASC NULLS LAST, r.username ASC"""

SUCCESSFUL_PROFILES = with_ctes(*_RECENT, LAST_TIMES_CTE, SUCCESSFUL_CTE) + (
    "SELECT username, login_attempts, CAST(login_success_rate AS INTEGER) AS login_success_rate, last_login_attempt FROM sp"
)

ACTIVITY_COHORTS = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, HISTORY_CTE, COHORT_CTE) + """
SELECT username, last_90_days_this_month, last_90_days_last_month, no_months FROM coh
WHERE last_90_days_this_month IS NOT NULL OR last_90_days_last_month IS NOT NULL"""

NEW_USER_FLAGS = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, HISTORY_CTE, COHORT_CTE) + """
SELECT username, CAST(CASE WHEN last_90_days_this_month IS NOT NULL AND last_90_days_last_month IS NULL THEN 1 ELSE 0 END
                      AS INTEGER) AS new_user
FROM coh"""

LOGINS_AS_OF = with_ctes(LOGIN_EVENTS_CTE) + f"""
SELECT * FROM le WHERE CAST(login_time AS DATE) BETWEEN {TODAY} - 90 AND {TODAY}"""

LOGIN_PRESENCE_90D = f"""
SELECT DISTINCT {norm('username')} AS username, CAST(1 AS INTEGER) AS last_login_90 FROM channel_activity
WHERE transaction_type = 'LoginTransaction' AND CAST(event_time AS DATE) BETWEEN {TODAY} - 90 AND {TODAY}
  AND username IS NOT NULL"""

TOP_LOGIN_USERNAMES = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, HISTORY_CTE, RECENT_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, username ASC) AS INTEGER) AS rank, username, attempts, failed, devices
FROM (SELECT username, count(*) AS attempts, CAST(count(CASE WHEN login_status = 'Failed' THEN 1 END) AS BIGINT) AS failed,
             count(DISTINCT device) AS devices
      FROM rec WHERE username IS NOT NULL GROUP BY username)
ORDER BY attempts DESC, username ASC LIMIT 20"""

DORMANT_ENROLLED_CONTRACTS = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, CONTRACT_MAP_CTE) + """
, su AS (
  SELECT username, max(login_time) AS last_success,
         max(CASE WHEN CAST(login_time AS DATE) BETWEEN anchor - 90 AND anchor THEN login_time END) AS recent
  FROM le, anc WHERE lower(login_status) = 'success' AND username IS NOT NULL GROUP BY username)
SELECT p.username, p.customer_id, su.last_success
FROM (SELECT DISTINCT contract_number AS username, customer_id FROM cm) p LEFT JOIN su USING (username)
WHERE su.recent IS NULL"""

USERNAME_SPELLINGS = with_ctes(CONTRACT_MAP_CTE) + f"""
, ev AS (SELECT DISTINCT event_id, username FROM channel_activity WHERE username IS NOT NULL)
SELECT {norm('username')} AS normalized, count(DISTINCT username) AS spellings, count(*) AS events,
       {norm('username')} IN (SELECT contract_number FROM cm) AS enrolled
FROM ev GROUP BY {norm('username')}"""

MONTHLY_ACTIVE_USERS = with_ctes(LOGIN_EVENTS_CTE) + """
SELECT CAST(date_trunc('month', login_time) AS DATE) AS month,
       CASE WHEN device = 'WEB' THEN 'Web' WHEN device IN ('ANDROID', 'IOS') THEN 'App' WHEN device = 'USSD' THEN 'USSD'
            ELSE 'Other' END AS channel,
       count(DISTINCT CASE WHEN lower(login_status) = 'success' THEN username END) AS active_users,
       count(*) AS attempts, CAST(count(CASE WHEN login_status = 'Failed' THEN 1 END) AS BIGINT) AS failed
FROM le GROUP BY 1, 2"""

DAILY_LOGIN_SUMMARY = f"""
SELECT CAST(event_time AS DATE) AS event_date, application, event_message, count(DISTINCT event_id) AS attempts,
       count(DISTINCT {norm('username')}) AS users
FROM channel_activity WHERE transaction_type = 'LoginTransaction' GROUP BY 1, 2, 3"""

DIGITAL_SESSIONS = f"""
WITH e AS (
  SELECT DISTINCT event_id, {norm('username')} AS username, event_time AS done_at, transaction_type = 'LoginTransaction' AS login,
         lower(event_message) = 'success' AS success
  FROM channel_activity WHERE application <> 'FRONTOFFICE'),
t AS (SELECT DISTINCT txn_id, {norm('contract_number')} AS username, txn_time AS done_at, status, amount FROM digital_txns),
a AS (
  SELECT username, done_at, login, success, NULL AS txn_id, NULL AS status, NULL AS amount FROM e WHERE username IS NOT NULL
  UNION ALL SELECT username, done_at, NULL, NULL, txn_id, status, amount FROM t WHERE username IS NOT NULL),
g AS (
  SELECT *, CASE WHEN done_at - lag(done_at) OVER (PARTITION BY username ORDER BY done_at) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM a),
v AS (SELECT *, sum(starts) OVER (PARTITION BY username ORDER BY done_at) AS visit FROM g)
SELECT username, min(done_at) AS session_start, max(done_at) AS session_end,
       count(*) FILTER (login) AS logins, count(*) FILTER (login AND success) AS successful_logins,
       count(*) FILTER (NOT login) AS other_events, count(txn_id) AS txns,
       count(*) FILTER (status = 'Executed') AS executed_txns,
       CAST(coalesce(sum(amount) FILTER (status = 'Executed'), 0) AS DECIMAL(28, 2)) AS executed_amount
FROM v GROUP BY username, visit"""
