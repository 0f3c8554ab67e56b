-- daily_cost_alerts: reference SQL (DuckDB) over the input tables registered as views.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY last_update_timestamp DESC) AS rn FROM contact_records
), priced AS (
  SELECT c.aws_account_id, CAST(timezone('UTC', c.initiation_timestamp) AS DATE) AS call_date,
         CAST(epoch_us(c.disconnect_timestamp) // 1000 - epoch_us(c.initiation_timestamp) // 1000 AS HUGEINT)
           * COALESCE(CAST(round(b.cost_per_minute * 1e6) AS BIGINT), 20000) AS units
  FROM latest c LEFT JOIN billing_accounts b ON c.aws_account_id = b.account_id
  WHERE rn = 1 AND c.initiation_timestamp IS NOT NULL
), accounts AS (
  SELECT aws_account_id, min(call_date) AS first_date FROM priced GROUP BY aws_account_id
), days AS (
  SELECT a.aws_account_id, CAST(d.day AS DATE) AS call_date, CAST(d.day AS DATE) - a.first_date AS age
  FROM accounts a, (SELECT unnest(generate_series((SELECT min(call_date) FROM priced), (SELECT max(call_date) FROM priced), INTERVAL 1 DAY)) AS day) d
  WHERE CAST(d.day AS DATE) >= a.first_date
), daily AS (
  SELECT d.aws_account_id, d.call_date, d.age, count(p.call_date) AS contacts, COALESCE(CAST(SUM(p.units) AS DOUBLE) / 6e10, 0) AS daily_cost
  FROM days d LEFT JOIN priced p ON d.aws_account_id IS NOT DISTINCT FROM p.aws_account_id AND d.call_date = p.call_date
  GROUP BY ALL
), compared AS (
  SELECT d.aws_account_id, d.call_date, d.contacts, d.daily_cost,
         CASE WHEN d.age >= 28 THEN avg(e.daily_cost) END AS baseline_cost,
         CASE WHEN d.age >= 28 THEN stddev_pop(e.daily_cost) END AS baseline_stddev
  FROM daily d LEFT JOIN daily e ON d.aws_account_id IS NOT DISTINCT FROM e.aws_account_id
       AND e.call_date < d.call_date AND e.call_date >= d.call_date - 28
  GROUP BY d.aws_account_id, d.call_date, d.contacts, d.daily_cost, d.age
)
SELECT *, CASE WHEN contacts = 0 THEN 'silent' WHEN daily_cost > baseline_cost + 3 * baseline_stddev THEN 'high'
               WHEN daily_cost < baseline_cost - 3 * baseline_stddev THEN 'low' END AS alert
FROM compared
