-- demo_executive_summary: reference SQL (DuckDB) over the input tables registered as views.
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
SELECT account_name, aws_account_id, CAST(date_trunc('month', call_date) AS DATE) AS month_year,
       COUNT(*) AS monthly_calls, CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / 6e4 AS monthly_agent_minutes, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS monthly_cost,
       CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / COUNT(ms * rate) / 6e10 AS avg_cost_per_call,
       COUNT(*) FILTER (WHERE disconnect_reason = 'CUSTOMER_DISCONNECT') AS customer_disconnects,
       COUNT(*) FILTER (WHERE disconnect_reason = 'AGENT_DISCONNECT') AS agent_disconnects,
       (COUNT(*) FILTER (WHERE disconnect_reason = 'CUSTOMER_DISCONNECT') * 20000 + COUNT(*)) // (2 * COUNT(*)) / 100.0
         AS customer_disconnect_rate,
       (COUNT(*) FILTER (WHERE disconnect_reason = 'AGENT_DISCONNECT') * 20000 + COUNT(*)) // (2 * COUNT(*)) / 100.0
         AS agent_disconnect_rate
FROM analysis
GROUP BY ALL
ORDER BY month_year DESC NULLS LAST, monthly_cost DESC NULLS LAST, account_name ASC NULLS LAST,
         aws_account_id ASC NULLS LAST
