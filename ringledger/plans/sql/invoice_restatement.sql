-- invoice_restatement: reference SQL (DuckDB) over the input tables registered as views.
WITH deliveries AS (
  SELECT DISTINCT c.contact_id, c.last_update_timestamp AS updated, c.aws_account_id,
         CAST(date_trunc('month', timezone('UTC', c.initiation_timestamp)) AS DATE) AS month_start,
         CAST(epoch_us(c.disconnect_timestamp) // 1000 - epoch_us(c.initiation_timestamp) // 1000 AS HUGEINT)
           * COALESCE(CAST(round(b.cost_per_minute * 1e6) AS BIGINT), 20000) AS units
  FROM contact_records c LEFT JOIN billing_accounts b ON c.aws_account_id = b.account_id
), months AS (
  SELECT DISTINCT month_start, timezone('UTC', CAST(month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP)) AS closed
  FROM deliveries WHERE month_start IS NOT NULL
), at_close AS (
  SELECT m.month_start AS closing, d.contact_id, max_by(struct_pack(a := d.aws_account_id, m := d.month_start, u := d.units), d.updated) AS v
  FROM months m JOIN deliveries d ON d.updated <= m.closed GROUP BY ALL
), final AS (
  SELECT contact_id, max_by(struct_pack(a := aws_account_id, m := month_start, u := units), updated) AS v FROM deliveries GROUP BY ALL
), counted AS (
  SELECT v.a AS account, v.m AS month_start, v.u AS invoiced, NULL AS final FROM at_close WHERE v.m = closing AND v.u IS NOT NULL
  UNION ALL SELECT v.a, v.m, NULL, v.u FROM final WHERE v.m IS NOT NULL AND v.u IS NOT NULL
), cents AS (
  SELECT account, month_start, count(invoiced) AS invoiced_contacts, COALESCE(SUM(invoiced), 0) AS i, count(final) AS final_contacts, COALESCE(SUM(final), 0) AS f
  FROM counted GROUP BY ALL
), rounded AS (
  SELECT account AS aws_account_id, month_start, invoiced_contacts, CAST(sign(i) * ((abs(i) * 2 + 600000000) // 1200000000) AS DECIMAL(18,2)) / 100 AS invoiced_amount,
         final_contacts, CAST(sign(f) * ((abs(f) * 2 + 600000000) // 1200000000) AS DECIMAL(18,2)) / 100 AS final_amount
  FROM cents
)
SELECT aws_account_id, month_start, invoiced_contacts, invoiced_amount, final_contacts, final_amount, round(final_amount - invoiced_amount, 2) AS adjustment FROM rounded
