-- family_cost_reconciliation: reference SQL (DuckDB) over the input tables registered as views.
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
, p AS (
  SELECT o.aws_account_id, CAST(date_trunc('month', o.call_date) AS DATE) AS month_start, o.ms,
         CASE o.aws_account_id WHEN '111111111111' THEN 25000 WHEN '222222222222' THEN 20000
                               WHEN '333333333333' THEN 15000 ELSE 25000 END AS native_rate,
         o.rate AS ops_rate,
         COALESCE(CAST(round(b.cost_per_minute * 1e6) AS BIGINT), 20000) AS cfg_rate
  FROM ops o LEFT JOIN billing_accounts b ON o.aws_account_id = b.account_id
), s AS (
  SELECT aws_account_id, month_start, COUNT(*) AS rows, COUNT(ms) AS priced_rows,
         CAST(SUM(CAST(ms AS HUGEINT) * native_rate) AS DOUBLE) / 6e10 AS native_cost,
         CAST(SUM(CAST(ms AS HUGEINT) * ops_rate) AS DOUBLE) / 6e10 AS operational_cost,
         CAST(SUM(CAST(ms AS HUGEINT) * cfg_rate) AS DOUBLE) / 6e10 AS configured_cost
  FROM p GROUP BY aws_account_id, month_start
)
SELECT *, greatest(native_cost, operational_cost, configured_cost) - least(native_cost, operational_cost, configured_cost)
       AS max_gap
FROM s
