-- contact_current_state: reference SQL (DuckDB) over the input tables registered as views.
SELECT contact_id, instance_id, aws_account_id, initial_contact_id, channel, initiation_method,
       initiation_timestamp, disconnect_timestamp, disconnect_reason, queue_duration_ms, queue_name, queue_id,
       agent_connection_attempts, agent_connected_to_agent_timestamp, agent_interaction_duration_ms,
       agent_customer_hold_duration_ms, agent_number_of_holds, agent_after_contact_work_duration_ms,
       agent_username, agent_id, agent_routing_profile_name, customer_endpoint_address, system_endpoint_address,
       recording_status, instance_arn, last_update_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY last_update_timestamp DESC) AS rn
  FROM contact_records
)
WHERE rn = 1
