"""Check SQL (DuckDB) for the exact dashboard measures."""

from __future__ import annotations

LATE_ARRIVAL_AUDIT = """
SELECT source, day, count(*) AS rows, CAST(count(CASE WHEN delay > 3600000000 THEN 1 END) AS BIGINT) AS late_rows,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (SELECT 'channel_activity' AS source, CAST(event_time AS DATE) AS day, epoch_us(ingested_at) - epoch_us(event_time) AS delay
      FROM (SELECT DISTINCT event_id, event_time, ingested_at FROM channel_activity)
      UNION ALL
      SELECT 'digital_txns', CAST(txn_time AS DATE), epoch_us(ingested_at) - epoch_us(txn_time)
      FROM (SELECT DISTINCT txn_id, txn_time, ingested_at FROM digital_txns))
GROUP BY source, day"""

CSV_ROUND_TRIP = "SELECT * FROM bank_customers"

CHANNEL_ACTIVITY_EXTRACT = "SELECT * FROM channel_activity"
