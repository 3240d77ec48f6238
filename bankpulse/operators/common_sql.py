"""Shared DuckDB fragments for the check SQL of each job.

The check SQL restates, in plain SQL over the input tables, what each job returns at
the default reporting time (2024-07-29 09:00). Tests run it with DuckDB over the same
Parquet files and compare the result with the Spark job. Fragments here are common
table expressions that several statements reuse.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-07-29 09:00:00'"
TODAY = "DATE '2024-07-29'"
YESTERDAY = "(DATE '2024-07-29' - 1)"
SIX_MONTH_START = "CAST(date_trunc('month', DATE '2024-07-29' - INTERVAL 6 MONTH) AS TIMESTAMP)"

# Space, tab, carriage return and line feed: the characters stripped from key ends.
WS = "' ' || chr(9) || chr(13) || chr(10)"


def norm(expr: str) -> str:
    """Normalised key: text, stripped of surrounding white space, lower case."""
    return f"lower(trim(CAST({expr} AS VARCHAR), {WS}))"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


LOGIN_EVENTS_CTE = f"""le AS (
  SELECT DISTINCT event_id, {norm('username')} AS username, application AS device,
         event_message AS login_status, event_time AS login_time
  FROM channel_activity
  WHERE transaction_type = 'LoginTransaction' AND application IS NOT NULL AND application <> 'FRONTOFFICE')"""

ANCHOR_CTE = "anc AS (SELECT CAST(max(login_time) AS DATE) AS anchor FROM le)"

HISTORY_CTE = """hist AS (
  SELECT le.event_id, le.username, le.device, le.login_status, le.login_time,
         CAST(date_diff('day', CAST(le.login_time AS DATE), anc.anchor) AS INTEGER) AS days_since_last_login,
         CAST(month(le.login_time) AS INTEGER) AS login_month
  FROM le, anc
  WHERE CAST(le.login_time AS DATE) BETWEEN anc.anchor - 150 AND anc.anchor)"""

RECENT_CTE = "rec AS (SELECT * FROM hist WHERE days_since_last_login < 91)"

COUNTS_CTE = """cnt AS (
  SELECT username,
         CAST(count(CASE WHEN login_status = 'Failed' THEN 1 END) AS BIGINT) AS failed,
         CAST(count(CASE WHEN login_status = 'Success' THEN 1 END) AS BIGINT) AS success,
         CAST(count(CASE WHEN device IN ('ANDROID', 'IOS') THEN 1 END) AS BIGINT) AS app,
         CAST(count(CASE WHEN device = 'USSD' THEN 1 END) AS BIGINT) AS ussd,
         CAST(count(CASE WHEN device = 'WEB' THEN 1 END) AS BIGINT) AS web,
         CAST(count(DISTINCT CASE WHEN device = 'WEB' THEN 'Web' WHEN device IN ('ANDROID', 'IOS') THEN 'App'
                                  WHEN device = 'USSD' THEN 'USSD' ELSE 'Other' END) AS INTEGER) AS no_of_channels
  FROM rec WHERE username IS NOT NULL GROUP BY username),
rates AS (
  SELECT *,
         CASE WHEN failed + success > 0
              THEN CAST(round_even(CAST(failed AS DOUBLE) / (failed + success) * 100, 0) AS INTEGER) END AS login_failure_rate,
         web + app + ussd AS login_attempts,
         CASE WHEN web >= app AND web >= ussd THEN 'Web' WHEN app >= ussd THEN 'App' ELSE 'USSD' END AS preferred_channel
  FROM cnt),
devn AS (SELECT username, device, count(*) AS n FROM rec WHERE username IS NOT NULL GROUP BY username, device),
pdev AS (
  SELECT username, device AS raw_device,
         CASE device WHEN 'WEB' THEN 'Browser' WHEN 'ANDROID' THEN 'Android' WHEN 'IOS' THEN 'iOS'
                     WHEN 'USSD' THEN 'Feature phone' ELSE 'Other' END AS preferred_device
  FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY n DESC, device ASC) AS rn FROM devn)
  WHERE rn = 1)"""

BOUNDS_CTE = """bounds AS (
  SELECT username, device, login_status, min(login_time) AS first_attempt, max(login_time) AS last_attempt
  FROM le GROUP BY username, device, login_status)"""

FIRST_LOGIN_CTE = """fl AS (
  SELECT username, device AS first_device, login_status AS first_login_status, first_attempt AS first_login_attempt
  FROM (SELECT *, min(first_attempt) OVER (PARTITION BY username) AS m FROM bounds WHERE username IS NOT NULL)
  WHERE first_attempt = m)"""

LAST_LOGIN_CTE = f"""ll AS (
  SELECT username, device AS last_device, login_status AS last_login_status, last_attempt AS last_login_attempt,
         CAST(round_even((epoch_us({AS_OF}) - epoch_us(last_attempt)) / 86400000000.0, 0) AS INTEGER) AS last_login_window_in_days,
         CASE WHEN round_even((epoch_us({AS_OF}) - epoch_us(last_attempt)) / 86400000000.0, 0) < 91
              THEN 'Active' ELSE 'Inactive' END AS customer_status,
         CAST(round_even((epoch_us(CAST(anchor AS TIMESTAMP)) - epoch_us(last_attempt)) / 86400000000.0, 0) AS INTEGER)
           AS days_since_last_attempt
  FROM (SELECT *, max(last_attempt) OVER (PARTITION BY username) AS m FROM bounds WHERE username IS NOT NULL), anc
  WHERE last_attempt = m)"""

LAST_TIMES_CTE = """lt AS (SELECT username, max(login_time) AS last_login_attempt FROM le WHERE username IS NOT NULL GROUP BY username)"""

SUCCESSFUL_CTE = """sp AS (
  SELECT r.username, r.login_attempts, 100 - r.login_failure_rate AS login_success_rate, lt.last_login_attempt
  FROM rates r JOIN lt USING (username)
  WHERE 100 - r.login_failure_rate > 0)"""

COHORT_CTE = """coh AS (
  SELECT username,
         max(CASE WHEN lower(login_status) = 'success' AND login_time >= CAST(anchor - 90 AS TIMESTAMP)
                       AND login_time <= CAST(anchor AS TIMESTAMP) THEN login_time END) AS last_90_days_this_month,
         max(CASE WHEN lower(login_status) = 'success'
                       AND login_time >= CAST(CAST(anchor - INTERVAL 1 MONTH AS DATE) - 90 AS TIMESTAMP)
                       AND login_time <= CAST(CAST(anchor - INTERVAL 1 MONTH AS DATE) AS TIMESTAMP) THEN login_time END)
           AS last_90_days_last_month,
         CAST(count(DISTINCT CASE WHEN lower(login_status) = 'success' THEN login_month END) AS INTEGER) AS no_months
  FROM hist, anc WHERE username IS NOT NULL GROUP BY username)"""

CONTRACT_MAP_CTE = f"""cm AS (
  SELECT customer_id, {norm('contract_number')} AS contract_number
  FROM (SELECT DISTINCT customer_id, CAST(contract_number AS VARCHAR) AS contract_number FROM enrol_connect
        UNION ALL SELECT customer_id, contract_number FROM enrol_onboard))"""

ONBOARDED_CTE = f"""ob AS (
  SELECT u.customer_id, u.status, u.trust_date, u.onboarded_date, {norm('u.username')} AS username, c.phone
  FROM (SELECT DISTINCT customer_id, trust_flag AS status, min(trust_date) OVER (PARTITION BY customer_id) AS trust_date,
               min(contract_created) OVER (PARTITION BY customer_id) AS onboarded_date,
               CAST(contract_number AS VARCHAR) AS username
        FROM enrol_connect
        UNION ALL
        SELECT DISTINCT customer_id, status, trust_date, min(onboarded_date) OVER (PARTITION BY customer_id),
               contract_number
        FROM enrol_onboard) u
  LEFT JOIN (SELECT customer_id, phone FROM bank_customers) c ON c.customer_id = u.customer_id)"""

RECOVERED_CTE = f"""rp AS (
  SELECT DISTINCT {norm('contract_number')} AS username, customer_id FROM digital_txns
  WHERE txn_time >= {SIX_MONTH_START} AND customer_id IS NOT NULL)"""

OVERVIEW_CTE = """jo AS (
  SELECT ob.customer_id, COALESCE(ob.username, sp.username) AS username, ob.status, ob.trust_date, ob.onboarded_date,
         ob.phone, sp.login_attempts, sp.login_success_rate, sp.last_login_attempt
  FROM ob FULL OUTER JOIN sp ON ob.username = sp.username),
plo AS (
  SELECT COALESCE(jo.customer_id, rp.customer_id) AS customer_id, jo.username, jo.status, jo.trust_date,
         jo.onboarded_date, jo.phone, jo.login_attempts, jo.login_success_rate, jo.last_login_attempt
  FROM jo LEFT JOIN rp ON jo.customer_id IS NULL AND rp.username = jo.username)"""

TXN_HISTORY_CTE = f"""th AS (
  SELECT DISTINCT *, CASE WHEN status = 'Executed' THEN 'Success' ELSE 'Failed' END AS transaction_status
  FROM digital_txns WHERE txn_time >= {SIX_MONTH_START})"""

RECENT_TXNS_CTE = f"""rt AS (
  SELECT th.txn_id, th.customer_id, th.contract_number, th.account_number, th.txn_time, th.status, th.type,
         th.operation, th.amount, th.beneficiary, th.ingested_at, {norm('th.contract_number')} AS username,
         th.transaction_status, CAST(abs(month(anc.anchor) - month(th.txn_time)) AS INTEGER) AS period
  FROM th, anc WHERE abs(month(anc.anchor) - month(th.txn_time)) < 4)"""

TXN_SUMMARY_CTE = """tss AS (
  SELECT username, CAST(count(CASE WHEN transaction_status = 'Failed' THEN 1 END) AS BIGINT) AS failed,
         CAST(count(CASE WHEN transaction_status = 'Success' THEN 1 END) AS BIGINT) AS success, max(txn_time) AS last_txn_date
  FROM rt WHERE username IS NOT NULL GROUP BY username),
tsum AS (
  SELECT s.username, s.failed, s.success, s.failed + s.success AS total_txns,
         CAST(round_even(CAST(s.success AS DOUBLE) / (s.failed + s.success) * 100, 0) AS INTEGER) AS txn_success_rate,
         s.last_txn_date, r.transaction_status AS last_txn_status, r.type AS last_txn
  FROM tss s JOIN rt r ON r.username = s.username AND r.txn_time = s.last_txn_date)"""

OPEN_SNAPSHOT_CTE = f"""os AS (
  SELECT DISTINCT * FROM account_snapshots WHERE reporting_date = {YESTERDAY} AND closure_flag = 'N')"""

ACCOUNT_DETAILS_CTE = """ad AS (
  SELECT DISTINCT os.customer_id, os.account_status, a.account_number, a.account_open_date, d.name, d.customer_type,
         d.gender, d.marital_status, d.date_of_birth, d.town, d.district, d.region, b.branch_name AS branch
  FROM os LEFT JOIN bank_accounts a ON a.customer_id = os.customer_id
  LEFT JOIN customer_details d ON d.customer_id = os.customer_id
  LEFT JOIN branch_dim b ON b.branch_id = a.branch_id)"""

ACCOUNT_SUMMARY_CTE = f"""acs AS (
  SELECT customer_id, min(account_open_date) AS joined_date,
         CAST(count(DISTINCT account_open_date) AS BIGINT) AS no_accounts,
         CASE WHEN bool_or(account_status = 'A') THEN 'A' WHEN count(account_status) > 0 THEN 'D' END AS status
  FROM ad WHERE customer_id IS NOT NULL GROUP BY customer_id),
asum AS (
  SELECT DISTINCT acs.customer_id, acs.joined_date, trim(replace(upper(ad.branch), 'BRANCH', ''), {WS}) AS branch,
         acs.no_accounts, acs.status, ad.name, ad.customer_type, ad.gender, ad.marital_status, ad.date_of_birth,
         ad.town, ad.district, ad.region
  FROM acs JOIN ad ON ad.customer_id = acs.customer_id AND ad.account_open_date IS NOT DISTINCT FROM acs.joined_date
  WHERE acs.status IS NOT NULL)"""

FEES_CTE = """fp AS (
  SELECT posting_id, account_number, transaction_date, amount AS charge_amount, narrative FROM ledger_postings
  WHERE gl_code = '26500' AND debit_credit = 'D' AND serial_number = 3 AND lower(narrative) LIKE '%charges%')"""

TXN_GROUPS_CTE = f"""ltg AS (
  SELECT customer_id, type, amount AS transaction_amount, account_number, max(CAST(txn_time AS DATE)) AS max_tran_date
  FROM digital_txns WHERE CAST(txn_time AS DATE) BETWEEN {TODAY} - 30 AND {TODAY}
  GROUP BY customer_id, type, amount, account_number)"""

LOGIN_TYPE_CTE = f"""lte AS (
  SELECT DISTINCT event_id, {norm('username')} AS username, application, event_message, event_time
  FROM channel_activity WHERE transaction_type = 'LoginTransaction')"""

RESOLVED_CTE = """rlc AS (
  SELECT lte.event_id, lte.username, p.customer_id, lte.application, lte.event_message, lte.event_time
  FROM lte LEFT JOIN (SELECT DISTINCT contract_number, customer_id FROM cm) p ON p.contract_number = lte.username)"""

GEOGRAPHY_CTE = """geo AS (
  SELECT c.customer_id, b.branch_name, r.region_name FROM bank_customers c
  LEFT JOIN branch_dim b ON b.branch_id = c.branch_id LEFT JOIN region_dim r ON r.region_code = b.region_code)"""
