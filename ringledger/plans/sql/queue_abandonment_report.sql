-- queue_abandonment_report: reference SQL (DuckDB) over the input tables registered as views.
WITH contacts AS (
  SELECT aws_account_id, queue_name, CAST(timezone('UTC', initiation_timestamp) AS DATE) AS call_date, contact_id,
         COUNT(disconnect_timestamp) > 0 AND COUNT(agent_connected_to_agent_timestamp) = 0 AS abandoned,
         MAX(queue_duration_ms) AS wait_ms
  FROM contact_records
  WHERE queue_name IS NOT NULL
  GROUP BY ALL
)
SELECT aws_account_id, queue_name, call_date, COUNT(*) AS queued_contacts,
       COUNT(*) FILTER (WHERE abandoned) AS abandoned_contacts,
       100 * COUNT(*) FILTER (WHERE abandoned) / COUNT(*) AS abandon_rate_pct,
       CAST(SUM(CAST(wait_ms AS HUGEINT)) FILTER (WHERE abandoned) AS DOUBLE)
         / COUNT(wait_ms) FILTER (WHERE abandoned) / 6e4 AS avg_abandoned_wait_minutes
FROM contacts
GROUP BY aws_account_id, queue_name, call_date
