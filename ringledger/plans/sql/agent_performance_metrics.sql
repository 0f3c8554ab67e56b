-- agent_performance_metrics: reference SQL (DuckDB) over the input tables registered as views.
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
SELECT agent_username, aws_account_id, COUNT(DISTINCT contact_id) AS total_contacts,
       CAST(SUM(CAST(agent_interaction_duration_ms AS HUGEINT)) AS DOUBLE) / COUNT(agent_interaction_duration_ms) / 6e4 AS avg_interaction_time,
       CAST(SUM(CAST(agent_after_contact_work_duration_ms AS HUGEINT)) AS DOUBLE) / COUNT(agent_after_contact_work_duration_ms) / 6e4 AS avg_after_work_time,
       CAST(SUM(CAST(agent_number_of_holds AS HUGEINT)) AS DOUBLE) / COUNT(agent_number_of_holds) AS avg_holds_per_call,
       CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / COUNT(ms) / 6e4 AS avg_total_duration, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS total_cost, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / COUNT(ms * rate) / 6e10 AS avg_cost_per_call
FROM ops
WHERE agent_username IS NOT NULL
GROUP BY agent_username, aws_account_id
