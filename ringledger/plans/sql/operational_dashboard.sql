-- operational_dashboard: reference SQL (DuckDB) over the input tables registered as views.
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
SELECT call_date, call_hour, aws_account_id, channel, queue_name, agent_username,
       COUNT(DISTINCT contact_id) AS contact_count, CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / COUNT(ms) / 6e4 AS avg_duration,
       CAST(SUM(CAST(queue_duration_ms AS HUGEINT)) AS DOUBLE) / COUNT(queue_duration_ms) / 6e4 AS avg_queue_time, CAST(SUM(CAST(agent_interaction_duration_ms AS HUGEINT)) AS DOUBLE) / COUNT(agent_interaction_duration_ms) / 6e4 AS avg_talk_time,
       CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS total_cost, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / COUNT(ms * rate) / 6e10 AS avg_cost,
       COUNT(*) FILTER (WHERE disconnect_reason = 'CUSTOMER_DISCONNECT') AS customer_hangups,
       CAST(SUM(CAST(agent_number_of_holds AS HUGEINT)) AS DOUBLE) / COUNT(agent_number_of_holds) AS avg_holds
FROM ops
WHERE initiation_timestamp >= TIMESTAMPTZ '2024-03-18 00:00:00+00'
GROUP BY call_date, call_hour, aws_account_id, channel, queue_name, agent_username
