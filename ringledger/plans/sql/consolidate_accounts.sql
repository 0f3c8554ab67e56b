-- consolidate_accounts: reference SQL (DuckDB) over the input tables registered as views.
SELECT NULL::VARCHAR AS instance_id, account_id AS aws_account_id, contact_id, NULL::VARCHAR AS initial_contact_id,
       channel, initiation_method, timezone('UTC', epoch_ms(initiation_timestamp)) AS initiation_timestamp,
       timezone('UTC', epoch_ms(disconnect_timestamp)) AS disconnect_timestamp, NULL::VARCHAR AS disconnect_reason,
       NULL::BIGINT AS queue_duration_ms, queue_name, NULL::VARCHAR AS queue_id, NULL::BIGINT AS agent_connection_attempts,
       NULL::TIMESTAMPTZ AS agent_connected_to_agent_timestamp, NULL::BIGINT AS agent_interaction_duration_ms,
       NULL::BIGINT AS agent_customer_hold_duration_ms, NULL::BIGINT AS agent_number_of_holds,
       NULL::BIGINT AS agent_after_contact_work_duration_ms, agent_username, NULL::VARCHAR AS agent_id,
       NULL::VARCHAR AS agent_routing_profile_name, NULL::VARCHAR AS customer_endpoint_address,
       NULL::VARCHAR AS system_endpoint_address, NULL::VARCHAR AS recording_status, instance_arn
FROM native_contacts
UNION ALL
SELECT instance_id, aws_account_id, contact_id, initial_contact_id, channel, initiation_method,
       initiation_timestamp, disconnect_timestamp, disconnect_reason, queue_duration_ms, queue_name, queue_id,
       agent_connection_attempts, agent_connected_to_agent_timestamp, agent_interaction_duration_ms,
       agent_customer_hold_duration_ms, agent_number_of_holds, agent_after_contact_work_duration_ms,
       agent_username, agent_id, agent_routing_profile_name, customer_endpoint_address, system_endpoint_address,
       recording_status, instance_arn
FROM contact_records
UNION ALL
SELECT NULL, aws_account_id, contact_id, NULL, channel, initiation_method, initiation_timestamp, disconnect_timestamp,
       disconnect_reason, NULL, queue_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, agent_username, NULL, NULL, NULL,
       NULL, NULL, instance_arn
FROM demo_contacts
