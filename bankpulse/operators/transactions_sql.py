"""Check SQL (DuckDB) for the transaction and fee jobs."""

from __future__ import annotations

from bankpulse.operators.common_sql import (
    ANCHOR_CTE,
    FEES_CTE,
    LOGIN_EVENTS_CTE,
    RECENT_TXNS_CTE,
    TODAY,
    TXN_GROUPS_CTE,
    TXN_HISTORY_CTE,
    TXN_SUMMARY_CTE,
    norm,
    with_ctes,
)

TXN_HISTORY = with_ctes(TXN_HISTORY_CTE) + "SELECT * FROM th"

RECENT_TRANSACTIONS_REPORT = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, TXN_HISTORY_CTE, RECENT_TXNS_CTE) + "SELECT * FROM rt"

TXN_PERIOD_CALENDAR = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, TXN_HISTORY_CTE) + f"""
SELECT th.txn_id, th.customer_id, th.contract_number, th.account_number, th.txn_time, th.status, th.type, th.operation,
       th.amount, th.beneficiary, th.ingested_at, {norm('th.contract_number')} AS username, th.transaction_status,
       CAST(abs(12 * (year(anc.anchor) - year(th.txn_time)) + month(anc.anchor) - month(th.txn_time)) AS INTEGER) AS period
FROM th, anc
WHERE abs(12 * (year(anc.anchor) - year(th.txn_time)) + month(anc.anchor) - month(th.txn_time)) < 4"""

TXN_SUMMARY = with_ctes(LOGIN_EVENTS_CTE, ANCHOR_CTE, TXN_HISTORY_CTE, RECENT_TXNS_CTE, TXN_SUMMARY_CTE) + "SELECT * FROM tsum"

EXECUTED_TXN_VOLUME = f"""
SELECT customer_id, account_number, txn_time, operation, count(customer_id) AS volume, min(txn_time) AS first_txn_time
FROM (SELECT DISTINCT * FROM digital_txns
      WHERE status = 'Executed' AND CAST(txn_time AS DATE) >= {TODAY} - 90)
GROUP BY customer_id, account_number, txn_time, operation"""

FEE_POSTINGS = with_ctes(FEES_CTE) + "SELECT * FROM fp"

LATEST_TXN_GROUPS = with_ctes(TXN_GROUPS_CTE) + "SELECT * FROM ltg"

FEE_ATTRIBUTION = with_ctes(FEES_CTE, TXN_GROUPS_CTE) + """
SELECT g.customer_id, g.type, g.transaction_amount, g.account_number, g.max_tran_date, f.transaction_date,
       f.charge_amount, f.narrative
FROM ltg g LEFT JOIN fp f ON f.account_number = g.account_number AND CAST(f.transaction_date AS DATE) = g.max_tran_date"""

MONTHLY_FEE_INCOME = with_ctes(FEES_CTE) + """
SELECT m.account_number, m.month, a.customer_id, m.fees, m.fee_total
FROM (SELECT account_number, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS fees,
             CAST(sum(charge_amount) AS DECIMAL(28, 2)) AS fee_total
      FROM fp GROUP BY 1, 2) m
LEFT JOIN bank_accounts a ON a.account_number = m.account_number"""

TXN_OUTCOMES_BY_TYPE_MONTH = """
SELECT CAST(date_trunc('month', txn_time) AS DATE) AS month, type, count(*) AS attempts,
       CAST(count(CASE WHEN status = 'Executed' THEN 1 END) AS BIGINT) AS executed,
       CAST(count(CASE WHEN status = 'Executed' THEN 1 END) AS DOUBLE) / count(*) * 100 AS success_rate,
       CAST(COALESCE(sum(CASE WHEN status = 'Executed' THEN amount END), 0) AS DECIMAL(28, 2)) AS executed_amount,
       count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM digital_txns) GROUP BY 1, 2"""

CHARGE_RECONCILIATION = with_ctes(
    FEES_CTE,
    "tx AS (SELECT DISTINCT txn_id, account_number, type, txn_time FROM digital_txns WHERE status = 'Executed')",
    """m AS (
  SELECT fp.*, tx.txn_id, tx.type, tx.txn_time
  FROM fp LEFT JOIN tx ON tx.account_number = fp.account_number
   AND tx.txn_time BETWEEN fp.transaction_date - INTERVAL 24 HOUR AND fp.transaction_date
  QUALIFY row_number() OVER (PARTITION BY fp.posting_id ORDER BY tx.txn_time DESC NULLS LAST, tx.txn_id) = 1)""",
) + """
SELECT txn_id, posting_id, account_number, type, txn_time, transaction_date, charge_amount,
       CASE WHEN txn_id IS NULL THEN 'no transaction' ELSE 'charged' END AS outcome FROM m
UNION ALL
SELECT txn_id, NULL, account_number, type, txn_time, NULL, NULL, 'not charged'
FROM tx WHERE txn_id NOT IN (SELECT txn_id FROM m WHERE txn_id IS NOT NULL)"""
