"""Check SQL (DuckDB) for the audit of links between tables."""

from __future__ import annotations

from bankpulse.operators.common_sql import norm

_PLAIN_LINKS = (
    ("branch_dim", "region_code", "region_dim"),
    ("bank_customers", "branch_id", "branch_dim"),
    ("bank_accounts", "branch_id", "branch_dim"),
    ("account_snapshots", "branch_id", "branch_dim"),
    *((t, "customer_id", "bank_customers") for t in ("customer_details", "bank_accounts", "account_snapshots", "enrol_connect")),
    *((t, "customer_id", "bank_customers") for t in ("enrol_onboard", "digital_txns", "follow_up_contacts", "leads")),
    *((t, "account_number", "bank_accounts") for t in ("account_snapshots", "digital_txns", "ledger_postings")),
)


def _link(child: str, column: str, parent: str, key: str, keys: str) -> str:
    lacking = f"k IS NOT NULL AND k NOT IN (SELECT k FROM ({keys}) WHERE k IS NOT NULL)"
    return f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       count(*) AS total_rows, count(*) FILTER (k IS NULL) AS null_rows,
       count(*) FILTER ({lacking}) AS unmatched_rows, count(DISTINCT k) FILTER ({lacking}) AS unmatched_keys
FROM (SELECT {key} AS k FROM {child})"""


_CONTRACTS = f"SELECT {norm('contract_number')} AS k FROM enrol_connect UNION SELECT {norm('contract_number')} FROM enrol_onboard"

UNMATCHED_KEY_AUDIT = "\nUNION ALL\n".join(
    [_link(t, c, p, c, f"SELECT {c} AS k FROM {p}") for t, c, p in _PLAIN_LINKS]
    + [_link(t, c, "contract_map", norm(c), _CONTRACTS) for t, c in (("channel_activity", "username"), ("digital_txns", "contract_number"))]
)
