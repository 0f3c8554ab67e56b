-- late_arrival_report: reference SQL (DuckDB) over the input tables registered as views.
WITH d AS (
  SELECT aws_account_id,
         epoch_us(last_update_timestamp) - epoch_us(COALESCE(disconnect_timestamp, initiation_timestamp)) AS us
  FROM contact_records
)
SELECT aws_account_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE us > 86400000000) AS late_rows,
       100 * COUNT(*) FILTER (WHERE us > 86400000000) / COUNT(*) AS late_pct,
       CAST(SUM(CAST(us AS HUGEINT)) AS DOUBLE) / COUNT(us) / 6e7 AS avg_delay_minutes,
       MAX(us) / 6e7 AS max_delay_minutes
FROM d
GROUP BY aws_account_id
