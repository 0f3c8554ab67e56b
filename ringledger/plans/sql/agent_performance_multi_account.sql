-- agent_performance_multi_account: reference SQL (DuckDB) over the input tables registered as views.
WITH contacts AS (
  SELECT account_id,
         CASE account_id WHEN '111111111111' THEN 'Production' WHEN '222222222222' THEN 'Development'
                         WHEN '333333333333' THEN 'Test' ELSE 'Unknown' END AS account_name,
         contact_id, instance_arn,
         timezone('UTC', epoch_ms(initiation_timestamp)) AS initiation_timestamp,
         timezone('UTC', epoch_ms(disconnect_timestamp)) AS disconnect_timestamp,
         initiation_method, channel, queue_name, agent_username,
         CAST(epoch_ms(initiation_timestamp) AS DATE) AS call_date,
         CAST(hour(epoch_ms(initiation_timestamp)) AS INTEGER) AS call_hour,
         CAST(date_trunc('month', epoch_ms(initiation_timestamp)) AS DATE) AS month_year,
         disconnect_timestamp - initiation_timestamp AS ms,
         CASE account_id WHEN '111111111111' THEN 25000 WHEN '222222222222' THEN 20000
                         WHEN '333333333333' THEN 15000 ELSE 25000 END AS rate
  FROM native_contacts
  WHERE disconnect_timestamp IS NOT NULL
)
SELECT account_id, account_name, agent_username,
       COUNT(*) AS total_contacts, CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / COUNT(ms) / 6e4 AS avg_interaction_time, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS total_cost,
       CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / COUNT(ms * rate) / 6e10 AS avg_cost_per_call, COUNT(DISTINCT queue_name) AS queues_handled,
       MIN(call_date) AS first_contact_date, MAX(call_date) AS last_contact_date
FROM contacts
GROUP BY account_id, account_name, agent_username
HAVING COUNT(*) >= 5
ORDER BY total_contacts DESC, account_id, account_name, agent_username
