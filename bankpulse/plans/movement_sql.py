"""Check SQL (DuckDB) for persona movement and follow-up uplift, spelled out for every profile and month or day."""

from __future__ import annotations

from bankpulse.operators.common_sql import ANCHOR_CTE, LOGIN_EVENTS_CTE, norm, with_ctes

_CONTRACTS_CTE = f"""en AS (
  SELECT customer_id, {norm('contract_number')} AS contract, CAST(contract_created AS DATE) AS enrolled FROM enrol_connect
  UNION ALL SELECT customer_id, {norm('contract_number')}, CAST(onboarded_date AS DATE) FROM enrol_onboard)"""

PERSONA_MOVEMENT = with_ctes(
    LOGIN_EVENTS_CTE,
    _CONTRACTS_CTE,
    "p AS (SELECT contract, date_trunc('month', min(enrolled)) AS since FROM en GROUP BY contract)",
    """m AS (SELECT unnest(generate_series(date_trunc('month', min(login_time)), date_trunc('month', max(login_time)),
                            INTERVAL 1 MONTH)) AS month FROM le)""",
    "l AS (SELECT DISTINCT username AS contract, date_trunc('month', login_time) AS month FROM le WHERE lower(login_status) = 'success')",
    f"t AS (SELECT DISTINCT {norm('contract_number')} AS contract, date_trunc('month', txn_time) AS month FROM digital_txns)",
    """s AS (
  SELECT p.contract, m.month,
         CASE WHEN l.contract IS NOT NULL AND t.contract IS NOT NULL THEN 'Logged in, Transacting'
              WHEN l.contract IS NOT NULL THEN 'Logged in, Not Transacting'
              WHEN t.contract IS NOT NULL THEN 'Not Logged in, Transacting' ELSE 'Never logged in' END AS persona
  FROM p JOIN m ON m.month >= p.since
  LEFT JOIN l ON l.contract = p.contract AND l.month = m.month
  LEFT JOIN t ON t.contract = p.contract AND t.month = m.month)""",
) + """SELECT CAST(s.month AS DATE) AS month, b.persona AS from_persona, s.persona AS to_persona, count(*) AS profiles
FROM s LEFT JOIN s b ON b.contract = s.contract AND b.month = s.month - INTERVAL 1 MONTH
GROUP BY ALL"""

FOLLOW_UP_UPLIFT = with_ctes(
    LOGIN_EVENTS_CTE,
    ANCHOR_CTE,
    _CONTRACTS_CTE,
    "cu AS (SELECT customer_id, min(enrolled) AS enrolled FROM en GROUP BY customer_id)",
    """ac AS (SELECT DISTINCT en.customer_id, CAST(login_time AS DATE) AS day FROM le JOIN en ON en.contract = le.username
         WHERE lower(login_status) = 'success')""",
    "co AS (SELECT DISTINCT contact_method, customer_id, CAST(contacted_on AS DATE) AS day FROM follow_up_contacts)",
    """st AS (
  SELECT d.day, cu.customer_id, count(*) FILTER (ac.day BETWEEN d.day + 1 AND d.day + 30) > 0 AS back
  FROM (SELECT DISTINCT day FROM co) d JOIN cu ON cu.enrolled <= d.day LEFT JOIN ac ON ac.customer_id = cu.customer_id
  GROUP BY d.day, cu.customer_id
  HAVING count(*) FILTER (ac.day BETWEEN d.day - 90 AND d.day - 1) = 0)""",
    """ct AS (SELECT day, avg(CAST(back AS INTEGER)) AS share FROM st
         WHERE customer_id NOT IN (SELECT customer_id FROM follow_up_contacts WHERE customer_id IS NOT NULL) GROUP BY day)""",
    """r AS (
  SELECT contact_method, count(*) FILTER (co.day + 30 > anchor) AS pending,
         count(st.day) FILTER (co.day + 30 <= anchor) AS contacted,
         count(*) FILTER (co.day + 30 <= anchor AND st.back) AS returned,
         avg(ct.share) FILTER (co.day + 30 <= anchor AND st.day IS NOT NULL) AS control_rate
  FROM co CROSS JOIN anc LEFT JOIN st ON st.day = co.day AND st.customer_id = co.customer_id LEFT JOIN ct ON ct.day = co.day
  GROUP BY contact_method)""",
) + """SELECT contact_method, pending, contacted, returned, returned / nullif(contacted, 0) AS return_rate, control_rate,
       returned / nullif(contacted, 0) - control_rate AS uplift
FROM r"""
