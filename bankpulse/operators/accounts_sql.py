"""Check SQL (DuckDB) for the account and customer jobs."""

from __future__ import annotations

from bankpulse.operators.common_sql import (
    ACCOUNT_DETAILS_CTE,
    ACCOUNT_SUMMARY_CTE,
    ANCHOR_CTE,
    GEOGRAPHY_CTE,
    LOGIN_EVENTS_CTE,
    OPEN_SNAPSHOT_CTE,
    ONBOARDED_CTE,
    WS,
    YESTERDAY,
    with_ctes,
)

OPEN_ACCOUNT_SNAPSHOT = with_ctes(OPEN_SNAPSHOT_CTE) + "SELECT * FROM os"

ACTIVE_ACCOUNT_FLAGS = f"""
SELECT DISTINCT customer_id, account_number, branch_id, 'Y' AS transacting FROM account_snapshots
WHERE reporting_date = {YESTERDAY} AND account_status = 'A' AND closure_flag <> 'Y'"""

ACCOUNT_STATUS_EXTRACT = with_ctes(OPEN_SNAPSHOT_CTE) + """
SELECT DISTINCT os.customer_id, os.account_status, a.account_open_date, b.branch_name AS branch
FROM os LEFT JOIN bank_accounts a ON a.customer_id = os.customer_id LEFT JOIN branch_dim b ON b.branch_id = a.branch_id"""

ACCOUNT_DETAILS = with_ctes(OPEN_SNAPSHOT_CTE, ACCOUNT_DETAILS_CTE) + "SELECT * FROM ad"

ACCOUNT_SUMMARY = with_ctes(OPEN_SNAPSHOT_CTE, ACCOUNT_DETAILS_CTE, ACCOUNT_SUMMARY_CTE) + "SELECT * FROM asum"

CUSTOMER_LOOKUP = """
SELECT * FROM bank_customers
WHERE customer_id IN (SELECT customer_id FROM follow_up_contacts WHERE customer_id IS NOT NULL)"""

CLEAN_BRANCH_NAMES = f"""
SELECT branch_id, branch_name, trim(replace(upper(branch_name), 'BRANCH', ''), {WS}) AS clean_name FROM branch_dim"""

CLEAN_CONTACTS = """
SELECT customer_id, phone, replace(replace(replace(phone, '+', ''), '(', ''), ')', '') AS contact FROM bank_customers"""

CUSTOMER_DEMOGRAPHIC_SEGMENTS = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE) + """
, seg AS (SELECT d.customer_id, d.date_of_birth, d.customer_type,
                 CAST(year(anc.anchor) - year(d.date_of_birth) AS INTEGER) AS age
          FROM (SELECT DISTINCT * FROM customer_details) d, anc)
SELECT customer_id, date_of_birth, customer_type, age,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN '0-17' WHEN age < 26 THEN '18-25'
            WHEN age < 36 THEN '26-35' WHEN age < 46 THEN '36-45' WHEN age < 61 THEN '46-60' ELSE '61+' END AS age_bracket,
       CASE WHEN customer_type IS NULL THEN NULL WHEN customer_type = 0 THEN 'Retail' ELSE 'Entity' END AS segment
FROM seg"""

CUSTOMER_GEOGRAPHY_REPORT = with_ctes(GEOGRAPHY_CTE) + "SELECT * FROM geo"

ACTIVE_BANK_CUSTOMER_FLAGS = with_ctes(OPEN_SNAPSHOT_CTE, ACCOUNT_DETAILS_CTE, ACCOUNT_SUMMARY_CTE, ONBOARDED_CTE) + """
SELECT DISTINCT ob.customer_id,
       CAST(CASE WHEN ob.customer_id IN (SELECT customer_id FROM asum WHERE status = 'A') THEN 1 ELSE 0 END AS INTEGER)
         AS is_active_bank_customer
FROM ob WHERE ob.customer_id IS NOT NULL"""

ACCOUNT_STATUS_HISTORY = """
WITH s AS (SELECT DISTINCT account_number, customer_id, branch_id, account_status, closure_flag, reporting_date FROM account_snapshots),
b AS (
  SELECT *, lag(reporting_date) OVER w IS NULL
            OR (customer_id, branch_id, account_status, closure_flag) IS DISTINCT FROM
               (lag(customer_id) OVER w, lag(branch_id) OVER w, lag(account_status) OVER w, lag(closure_flag) OVER w) AS starts
  FROM s WINDOW w AS (PARTITION BY account_number ORDER BY reporting_date)),
p AS (
  SELECT account_number, customer_id, branch_id, account_status, closure_flag, reporting_date AS valid_from,
         lead(reporting_date) OVER (PARTITION BY account_number ORDER BY reporting_date) - 1 AS valid_to
  FROM b WHERE starts),
d AS (SELECT DISTINCT reporting_date FROM account_snapshots)
SELECT p.account_number, p.customer_id, p.branch_id, p.account_status, p.closure_flag, p.valid_from,
       CAST(p.valid_to AS DATE) AS valid_to, count(*) - count(s.account_number) AS missing_days
FROM p JOIN d ON d.reporting_date >= p.valid_from AND (p.valid_to IS NULL OR d.reporting_date <= p.valid_to)
LEFT JOIN s ON s.account_number = p.account_number AND s.reporting_date = d.reporting_date
GROUP BY ALL"""
