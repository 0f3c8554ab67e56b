-- demo_cost_analysis: reference SQL (DuckDB) over the input tables registered as views.
WITH analysis AS (
  SELECT contact_id, aws_account_id,
         CASE aws_account_id WHEN '111111111111' THEN 'production' WHEN '222222222222' THEN 'development'
                             WHEN '333333333333' THEN 'test' ELSE 'unknown' END AS account_name,
         CASE aws_account_id WHEN '111111111111' THEN 0.025 WHEN '222222222222' THEN 0.020
                             WHEN '333333333333' THEN 0.015 ELSE 0.02 END::DOUBLE AS cost_per_minute,
         CASE aws_account_id WHEN '111111111111' THEN 25000 WHEN '222222222222' THEN 20000
                             WHEN '333333333333' THEN 15000 ELSE 20000 END AS rate,
         CAST(timezone('UTC', initiation_timestamp) AS DATE) AS call_date, channel, queue_name, agent_username,
         disconnect_reason, initiation_timestamp, disconnect_timestamp,
         epoch_us(disconnect_timestamp) // 1000 - epoch_us(initiation_timestamp) // 1000 AS ms
  FROM demo_contacts
  WHERE initiation_timestamp >= TIMESTAMPTZ '2024-02-24 00:00:00+00'
)
SELECT contact_id, aws_account_id, account_name, cost_per_minute, call_date, channel, queue_name, agent_username,
       disconnect_reason, ms / 6e4 AS call_duration_minutes, CAST(ms AS DOUBLE) * rate / 6e10 AS total_cost,
       initiation_timestamp, disconnect_timestamp
FROM analysis
