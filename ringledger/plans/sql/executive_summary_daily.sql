-- executive_summary_daily: reference SQL (DuckDB) over the input tables registered as views.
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
SELECT aws_account_id, call_date, COUNT(DISTINCT contact_id) AS total_contacts,
       COUNT(DISTINCT agent_username) AS active_agents, COUNT(DISTINCT queue_name) AS active_queues,
       CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / COUNT(ms) / 6e4 AS avg_call_duration, CAST(SUM(CAST(queue_duration_ms AS HUGEINT)) AS DOUBLE) / COUNT(queue_duration_ms) / 6e4 AS avg_queue_time,
       CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS daily_cost, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / COUNT(ms * rate) / 6e10 AS avg_cost_per_call,
       COUNT(*) FILTER (WHERE channel = 'VOICE') AS voice_calls,
       COUNT(*) FILTER (WHERE channel = 'CHAT') AS chat_contacts
FROM ops
GROUP BY aws_account_id, call_date
