-- repeat_contact_report: reference SQL (DuckDB) over the input tables registered as views.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY last_update_timestamp DESC) AS rn FROM contact_records
), calls AS (
  SELECT contact_id, aws_account_id, customer_endpoint_address AS number, queue_name, initiation_timestamp AS started,
         CAST(date_trunc('month', timezone('UTC', initiation_timestamp)) AS DATE) AS month_start,
         CAST(epoch_us(disconnect_timestamp) // 1000 - epoch_us(initiation_timestamp) // 1000 AS HUGEINT)
           * CASE WHEN contains(instance_id, 'prod') THEN 22 WHEN contains(instance_id, 'dev') THEN 15
                  WHEN aws_account_id = '111111111111' THEN 20 WHEN aws_account_id = '222222222222' THEN 18 ELSE 18 END AS units
  FROM latest WHERE rn = 1 AND initiation_method = 'INBOUND' AND customer_endpoint_address IS NOT NULL AND initiation_timestamp IS NOT NULL
), followed AS (
  SELECT a.contact_id, count(b.contact_id) > 0 AS again, arg_min(struct_pack(u := b.units), struct_pack(s := b.started, c := b.contact_id)) AS follow_up
  FROM calls a LEFT JOIN calls b ON a.number = b.number AND a.aws_account_id IS NOT DISTINCT FROM b.aws_account_id
       AND b.started > a.started AND b.started <= a.started + INTERVAL 168 HOURS
  GROUP BY a.contact_id
)
SELECT aws_account_id, queue_name, month_start, count(*) AS contacts, count(*) FILTER (again) AS followed_up,
       100 * count(*) FILTER (again) / count(*) AS followed_up_pct, CAST(SUM(follow_up.u) AS DOUBLE) / 6e7 AS follow_up_cost
FROM calls JOIN followed USING (contact_id)
GROUP BY ALL
