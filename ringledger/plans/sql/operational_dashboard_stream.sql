-- operational_dashboard_stream: reference SQL (DuckDB) over the input tables registered as views.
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
, w AS (
  SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', initiation_timestamp))) AS window_start FROM ops
  WHERE initiation_timestamp IS NOT NULL
)
SELECT window_start, aws_account_id, channel, queue_name, agent_username,
       COUNT(DISTINCT contact_id) AS contact_count,
       CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / COUNT(ms) / 6e4 AS avg_duration,
       CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS total_cost,
       COUNT(*) FILTER (WHERE disconnect_reason = 'CUSTOMER_DISCONNECT') AS customer_hangups
FROM w
WHERE NOT (last_update_timestamp > window_start + INTERVAL 25 HOURS)
GROUP BY ALL
