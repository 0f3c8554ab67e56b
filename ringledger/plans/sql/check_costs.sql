-- check_costs: reference SQL (DuckDB) over the input tables registered as views.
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
, per_name AS (
  SELECT account_name, COUNT(*) AS calls, SUM(CAST(ms AS HUGEINT) * rate) AS units, COUNT(ms * rate) AS priced
  FROM contacts
  GROUP BY account_name
)
SELECT account_name, calls,
       CASE WHEN priced > 0 THEN sign(units) * ((abs(units) * 2 + priced * 6000000) // (priced * 12000000)) / 1e4 END
         AS avg_cost,
       sign(units) * ((abs(units) * 2 + 600000000) // 1200000000) / 1e2 AS total_cost
FROM per_name
