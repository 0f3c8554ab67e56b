-- instance_cost_summary: reference SQL (DuckDB) over the input tables registered as views.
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
, inst AS (
  SELECT instance_id AS connect_instance, aws_account_id AS billing_account, call_date AS cost_date,
         COUNT(DISTINCT contact_id) AS total_calls,
         SUM(CAST(ms AS HUGEINT) * rate) AS units, COUNT(ms * rate) AS priced,
         SUM(CASE WHEN channel = 'VOICE' THEN CAST(ms AS HUGEINT) * rate ELSE 0 END) AS voice_units,
         SUM(CASE WHEN channel = 'CHAT' THEN CAST(ms AS HUGEINT) * rate ELSE 0 END) AS chat_units,
         CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / 6e4 AS total_minutes,
         CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / COUNT(ms) / 6e4 AS avg_call_duration
  FROM ops
  GROUP BY instance_id, aws_account_id, call_date
)
SELECT connect_instance, billing_account, cost_date, total_calls,
       CAST(units AS DOUBLE) / 6e10 AS daily_instance_cost,
       CAST(units AS DOUBLE) / priced / 6e10 AS avg_cost_per_call,
       CAST(voice_units AS DOUBLE) / 6e10 AS voice_cost, CAST(chat_units AS DOUBLE) / 6e10 AS chat_cost,
       total_minutes, avg_call_duration
FROM inst
