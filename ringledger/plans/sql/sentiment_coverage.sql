-- sentiment_coverage: reference SQL (DuckDB) over the input tables registered as views.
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
, scored AS (
  SELECT DISTINCT contact_id FROM contact_sentiment WHERE sentiment_overall_score_customer IS NOT NULL
), contacts AS (
  SELECT DISTINCT aws_account_id, call_date, contact_id FROM ops
)
SELECT c.aws_account_id, c.call_date, COUNT(*) AS contacts, COUNT(s.contact_id) AS scored_contacts,
       100 * COUNT(s.contact_id) / COUNT(*) AS coverage_pct
FROM contacts c LEFT JOIN scored s ON c.contact_id = s.contact_id
GROUP BY c.aws_account_id, c.call_date
