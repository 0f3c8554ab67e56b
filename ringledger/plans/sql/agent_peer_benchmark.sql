-- agent_peer_benchmark: reference SQL (DuckDB) over the input tables registered as views.
WITH current AS (
  SELECT * FROM contact_records QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY last_update_timestamp DESC) = 1
), own AS (
  SELECT aws_account_id, queue_name, channel, agent_username, count(*) AS n,
         SUM(agent_interaction_duration_ms + COALESCE(agent_customer_hold_duration_ms, 0) + COALESCE(agent_after_contact_work_duration_ms, 0)) AS ms
  FROM current WHERE agent_username IS NOT NULL AND agent_interaction_duration_ms IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT a.aws_account_id, a.queue_name, a.channel, a.agent_username, a.n, a.ms, SUM(b.ms) / SUM(b.n) AS others
  FROM own a JOIN own b ON a.aws_account_id IS NOT DISTINCT FROM b.aws_account_id AND a.queue_name IS NOT DISTINCT FROM b.queue_name
    AND a.channel IS NOT DISTINCT FROM b.channel AND a.agent_username <> b.agent_username
  GROUP BY ALL
)
SELECT aws_account_id, agent_username, CAST(SUM(n) AS BIGINT) AS contacts, SUM(ms) / 60000 AS handling_minutes,
       SUM(n * others) / 60000 AS expected_minutes, 100 * SUM(ms) / NULLIF(SUM(n * others), 0) AS handling_index
FROM compared GROUP BY ALL
