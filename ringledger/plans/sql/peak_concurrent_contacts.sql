-- peak_concurrent_contacts: reference SQL (DuckDB) over the input tables registered as views.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY last_update_timestamp DESC) AS rn FROM contact_records
), spans AS (
  SELECT instance_id, channel, timezone('UTC', initiation_timestamp) AS s, timezone('UTC', disconnect_timestamp) AS e,
         unnest(generate_series(date_trunc('day', timezone('UTC', initiation_timestamp)), timezone('UTC', disconnect_timestamp) - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
  FROM latest WHERE rn = 1 AND disconnect_timestamp > initiation_timestamp
), daily AS (
  SELECT instance_id, channel, CAST(midnight AS DATE) AS day, greatest(s, midnight) AS s, e FROM spans
), moments AS (
  SELECT DISTINCT instance_id, channel, day, s AS at FROM daily
), levels AS (
  SELECT m.instance_id, m.channel, m.day, m.at, count(*) AS n
  FROM moments m JOIN daily d ON m.instance_id IS NOT DISTINCT FROM d.instance_id AND m.channel IS NOT DISTINCT FROM d.channel
       AND m.day = d.day AND d.s <= m.at AND d.e > m.at
  GROUP BY ALL
), totals AS (
  SELECT instance_id, channel, day, count(*) AS contacts FROM daily GROUP BY ALL
)
SELECT t.instance_id, t.channel, t.day, t.contacts, max(l.n) AS peak_contacts, timezone('UTC', arg_min(l.at, struct_pack(n := -l.n, a := l.at))) AS peak_start
FROM totals t JOIN levels l ON t.instance_id IS NOT DISTINCT FROM l.instance_id AND t.channel IS NOT DISTINCT FROM l.channel AND t.day = l.day
GROUP BY ALL
