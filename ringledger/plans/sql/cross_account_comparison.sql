-- cross_account_comparison: reference SQL (DuckDB) over the input tables registered as views.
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
SELECT comparison_type, total_calls, active_accounts, total_agents, total_cost,
       avg_cost_per_call, earliest_call, latest_call
FROM (
  SELECT 'All Accounts' AS comparison_type, COUNT(*) AS total_calls, COUNT(DISTINCT account_id) AS active_accounts, COUNT(DISTINCT agent_username) AS total_agents,
       CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS total_cost, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / COUNT(ms * rate) / 6e10 AS avg_cost_per_call,
       MIN(call_date) AS earliest_call, MAX(call_date) AS latest_call,
         NULL AS account_id, 0 AS grain
  FROM contacts
  UNION ALL
  SELECT account_name AS comparison_type, COUNT(*) AS total_calls, CAST(1 AS BIGINT) AS active_accounts, COUNT(DISTINCT agent_username) AS total_agents,
       CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS total_cost, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / COUNT(ms * rate) / 6e10 AS avg_cost_per_call,
       MIN(call_date) AS earliest_call, MAX(call_date) AS latest_call,
         account_id, 1 AS grain
  FROM contacts
  GROUP BY account_name, account_id
)
ORDER BY comparison_type ASC NULLS LAST, grain, account_id ASC NULLS LAST
