-- transfer_chain_cost: reference SQL (DuckDB) over the input tables registered as views.
WITH RECURSIVE ops AS (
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
, edges AS (
  SELECT contact_id AS id,
         CASE WHEN initial_contact_id <> contact_id THEN initial_contact_id END AS parent
  FROM ops
), walk(start_id, node, steps) AS (
  SELECT id, id, 0 FROM edges
  UNION ALL
  SELECT w.start_id, e.parent, w.steps + 1
  FROM walk w JOIN edges e ON w.node = e.id
  WHERE e.parent IS NOT NULL AND w.steps < 64
), roots AS (
  SELECT start_id, arg_max(node, steps) AS root, MAX(steps) AS depth FROM walk GROUP BY start_id
)
SELECT r.root AS chain_root_id, COUNT(*) AS contact_count, MAX(r.depth) AS chain_depth,
       CAST(SUM(CAST(o.ms AS HUGEINT)) AS DOUBLE) / 6e4 AS total_minutes,
       CAST(SUM(CAST(o.ms AS HUGEINT) * o.rate) AS DOUBLE) / 6e10 AS total_cost,
       MIN(o.initiation_timestamp) AS first_start
FROM roots r JOIN ops o ON r.start_id = o.contact_id
GROUP BY r.root
