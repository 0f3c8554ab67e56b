-- cost_variance_by_account: reference SQL (DuckDB) over the input tables registered as views.
WITH priced AS (
  SELECT c.contact_id, c.aws_account_id, c.initiation_timestamp, c.disconnect_timestamp, c.channel, c.queue_name,
         c.agent_username, c.disconnect_reason,
         COALESCE(b.account_key, 'Unknown') AS account_name, COALESCE(b.cost_per_minute, 0.02) AS cost_per_minute,
         COALESCE(CAST(round(b.cost_per_minute * 1e6) AS BIGINT), 20000) AS rate,
         epoch_us(c.disconnect_timestamp) // 1000 - epoch_us(c.initiation_timestamp) // 1000 AS raw_ms,
         CAST(timezone('UTC', c.initiation_timestamp) AS DATE) AS call_date
  FROM contact_records c LEFT JOIN billing_accounts b ON c.aws_account_id = b.account_id
), ds AS (SELECT *, raw_ms AS ms FROM priced)
, per_name AS (
  SELECT account_name, SUM(CAST(ms AS HUGEINT) * rate) AS units, COUNT(ms * rate) AS priced
  FROM ds GROUP BY account_name
), overall AS (
  SELECT CAST(SUM(units) AS DOUBLE) / SUM(priced) / 6e10 AS avg_all FROM per_name
), measures AS (
  SELECT account_name, CAST(units AS DOUBLE) / 6e10 AS total_cost,
         CASE WHEN priced > 0 THEN CAST(units AS DOUBLE) / priced / 6e10 END AS avg_cost_per_call, avg_all
  FROM per_name, overall
)
SELECT account_name, total_cost, avg_cost_per_call, avg_cost_per_call - avg_all AS variance,
       CASE WHEN avg_all <> 0 THEN 100 * (avg_cost_per_call - avg_all) / avg_all END AS variance_pct
FROM measures
