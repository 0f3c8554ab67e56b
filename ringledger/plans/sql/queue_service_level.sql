-- queue_service_level: reference SQL (DuckDB) over the input tables registered as views.
WITH ops AS (
  SELECT *,
         epoch_us(disconnect_timestamp) // 1000 - epoch_us(initiation_timestamp) // 1000 AS ms,
         CASE WHEN contains(instance_id, 'prod') THEN 22000 WHEN contains(instance_id, 'dev') THEN 15000
              WHEN aws_account_id = '111111111111' THEN 20000 WHEN aws_account_id = '222222222222' THEN 18000
              ELSE 18000 END AS rate,
         CAST(timezone('UTC', initiation_timestamp) AS DATE) AS call_date,
         CAST(hour(timezone('UTC', initiation_timestamp)) AS INTEGER) AS call_hour
  FROM contact_records
)
SELECT aws_account_id, queue_name, call_date, COUNT(DISTINCT contact_id) AS queued_contacts,
       COUNT(DISTINCT contact_id) FILTER (WHERE agent_connected_to_agent_timestamp IS NOT NULL AND queue_duration_ms <= 20000) AS answered_in_time,
       100 * COUNT(DISTINCT contact_id) FILTER (WHERE agent_connected_to_agent_timestamp IS NOT NULL AND queue_duration_ms <= 20000) / COUNT(DISTINCT contact_id) AS service_level_pct,
       CAST(SUM(CAST(queue_duration_ms AS HUGEINT)) FILTER (WHERE agent_connected_to_agent_timestamp IS NOT NULL)
            AS DOUBLE)
         / COUNT(queue_duration_ms) FILTER (WHERE agent_connected_to_agent_timestamp IS NOT NULL) / 6e4
         AS avg_answer_wait_minutes
FROM ops
WHERE queue_name IS NOT NULL
GROUP BY aws_account_id, queue_name, call_date
