-- sentiment_analysis: reference SQL (DuckDB) over the input tables registered as views.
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
, pairs AS (
  SELECT o.aws_account_id, o.contact_id, o.agent_username, o.queue_name, o.call_date,
         s.sentiment_overall_score_customer, s.sentiment_overall_score_agent,
         s.total_conversation_duration_ms / 6e4 AS conversation_duration_min,
         CAST(o.ms AS DOUBLE) * o.rate / 6e10 AS cost_per_call, o.ms, o.rate,
         s.total_conversation_duration_ms AS conv_ms
  FROM ops o JOIN contact_sentiment s ON o.contact_id = s.contact_id
  WHERE s.sentiment_overall_score_customer IS NOT NULL
)
SELECT aws_account_id, contact_id, agent_username, queue_name, call_date,
       sentiment_overall_score_customer, sentiment_overall_score_agent, conversation_duration_min, cost_per_call
FROM pairs
