"""Check SQL (DuckDB) for the open-account job of enrolled customers."""

from __future__ import annotations

from bankpulse.operators.common_sql import YESTERDAY

ONBOARDED_OPEN_ACCOUNTS = f"""
WITH q AS (
  SELECT DISTINCT s.customer_id FROM account_snapshots s
  JOIN branch_dim b ON b.branch_id = s.branch_id JOIN region_dim r ON r.region_code = b.region_code
  WHERE s.reporting_date = {YESTERDAY} AND s.account_status = 'A' AND s.closure_flag <> 'Y'),
e AS (SELECT customer_id, contract_created AS onboarded_date FROM enrol_connect
      UNION ALL SELECT customer_id, onboarded_date FROM enrol_onboard)
SELECT DISTINCT e.customer_id, e.onboarded_date, a.account_open_date, a.account_number
FROM e JOIN q ON q.customer_id = e.customer_id
JOIN bank_accounts a ON a.customer_id = e.customer_id AND a.closure_flag = 'N'"""
