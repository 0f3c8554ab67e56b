-- contact_record_operational: reference SQL (DuckDB) over the input tables registered as views.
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
SELECT instance_id, aws_account_id, contact_id, initial_contact_id, channel, initiation_method,
       initiation_timestamp, disconnect_timestamp, disconnect_reason, queue_duration_ms, queue_name, queue_id,
       agent_connection_attempts, agent_connected_to_agent_timestamp, agent_interaction_duration_ms,
       agent_customer_hold_duration_ms, agent_number_of_holds, agent_after_contact_work_duration_ms,
       agent_username, agent_id, agent_routing_profile_name, customer_endpoint_address, system_endpoint_address,
       recording_status,
       queue_duration_ms / 6e4 AS queue_duration_min,
       agent_interaction_duration_ms / 6e4 AS agent_interaction_duration_min,
       agent_after_contact_work_duration_ms / 6e4 AS agent_after_contact_work_duration_min,
       ms AS total_duration_ms, ms / 6e4 AS total_duration_min, CAST(ms AS DOUBLE) * rate / 6e10 AS cost_per_call,
       instance_id AS connect_instance, aws_account_id AS billing_account
FROM ops
