-- queue_staffing_need: reference SQL (DuckDB) over the input tables registered as views.
WITH current AS (
  SELECT *, agent_interaction_duration_ms + COALESCE(agent_customer_hold_duration_ms, 0) + COALESCE(agent_after_contact_work_duration_ms, 0) AS ms
  FROM contact_records QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY last_update_timestamp DESC) = 1
), slots AS (
  SELECT aws_account_id, queue_name, time_bucket(INTERVAL 30 MINUTE, initiation_timestamp) AS slot_start, count(*) AS contacts,
         count(DISTINCT agent_username) AS agents_active, AVG(ms) / 1000 AS h
  FROM current WHERE channel = 'VOICE' AND queue_name IS NOT NULL AND initiation_timestamp IS NOT NULL GROUP BY ALL
), loads AS (
  SELECT DISTINCT contacts, h, contacts * h / 1800 AS a FROM slots WHERE h > 0
), tried AS (
  SELECT contacts, h, a, unnest(range(CAST(floor(a) AS BIGINT) + 1, CAST(ceil(a + h / 10) AS BIGINT) + 2)) AS n FROM loads
), waits AS (
  SELECT contacts, h, a, n, exp(n * ln(a) - lgamma(n + 1)) * n / (n - a) AS w, list_sum([exp(k * ln(a) - lgamma(k + 1)) for k in range(1, n)]) AS others FROM tried
), needs AS (
  SELECT contacts, h, min(n) AS agents_needed FROM waits WHERE 1 - w / (w + 1 + COALESCE(others, 0)) * exp(-20 * (n - a) / h) >= 0.8 GROUP BY ALL
)
SELECT aws_account_id, queue_name, slot_start, s.contacts, agents_active, s.h AS handling_seconds, agents_needed
FROM slots s LEFT JOIN needs d ON s.contacts = d.contacts AND s.h = d.h
