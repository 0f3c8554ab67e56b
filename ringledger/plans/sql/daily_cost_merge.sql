-- daily_cost_merge: reference SQL (DuckDB) over the input tables registered as views.
WITH ops AS (
  SELECT *,
         epoch_us(disconnect_timestamp) // 1000 - epoch_us(initiation_timestamp) // 1000 AS ms,
         CASE WHEN contains(instance_id, 'prod') THEN 22000 WHEN contains(instance_id, 'dev') THEN 15000
              WHEN aws_account_id = '111111111111' THEN 20000 WHEN aws_account_id = '222222222222' THEN 18000
              ELSE 18000 END AS rate,
         CAST(timezone('UTC', initiation_timestamp) AS DATE) AS call_date,
         CAST(hour(timezone('UTC', initiation_timestamp)) AS INTEGER) AS call_hour
  FROM (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY last_update_timestamp DESC) AS rn
      FROM contact_records)
    WHERE rn = 1)
)
SELECT aws_account_id, call_date, COUNT(*) AS contacts,
       CAST(SUM(CAST(ms AS HUGEINT)) AS DOUBLE) / 6e4 AS total_minutes,
       CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS total_cost
FROM ops
GROUP BY aws_account_id, call_date
