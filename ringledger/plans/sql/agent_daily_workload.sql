-- agent_daily_workload: reference SQL (DuckDB) over the input tables registered as views.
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
SELECT aws_account_id, agent_username, call_date AS work_date,
       COUNT(DISTINCT contact_id) AS contacts, COUNT(*) AS rows,
       CAST(SUM(CAST(agent_interaction_duration_ms AS HUGEINT)) AS DOUBLE) / 6e4 AS talk_minutes,
       CAST(SUM(CAST(agent_customer_hold_duration_ms AS HUGEINT)) AS DOUBLE) / 6e4 AS hold_minutes,
       CAST(SUM(CAST(agent_after_contact_work_duration_ms AS HUGEINT)) AS DOUBLE) / 6e4 AS acw_minutes,
       SUM(agent_number_of_holds) AS holds
FROM ops
WHERE agent_username IS NOT NULL
GROUP BY aws_account_id, agent_username, call_date
