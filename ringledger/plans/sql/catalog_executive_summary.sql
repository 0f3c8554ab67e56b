-- catalog_executive_summary: reference SQL (DuckDB) over the input tables registered as views.
WITH priced AS (
  SELECT c.contact_id, c.aws_account_id, c.initiation_timestamp, c.disconnect_timestamp, c.channel, c.queue_name,
         c.agent_username, c.disconnect_reason,
         COALESCE(b.account_key, 'Unknown') AS account_name, COALESCE(b.cost_per_minute, 0.02) AS cost_per_minute,
         COALESCE(CAST(round(b.cost_per_minute * 1e6) AS BIGINT), 20000) AS rate,
         epoch_us(c.disconnect_timestamp) // 1000 - epoch_us(c.initiation_timestamp) // 1000 AS raw_ms,
         CAST(timezone('UTC', c.initiation_timestamp) AS DATE) AS call_date
  FROM contact_records c LEFT JOIN billing_accounts b ON c.aws_account_id = b.account_id
), analysis AS (
  SELECT *, CASE WHEN disconnect_timestamp IS NULL THEN 0 ELSE raw_ms END AS ms FROM priced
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
