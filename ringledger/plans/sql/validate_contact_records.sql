-- validate_contact_records: reference SQL (DuckDB) over the input tables registered as views.
WITH flagged AS (
  SELECT c.*, b.account_id AS known_id,
         row_number() OVER (PARTITION BY c.contact_id, c.instance_id, c.aws_account_id, c.initial_contact_id, c.channel, c.initiation_method,
                      c.initiation_timestamp, c.disconnect_timestamp, c.disconnect_reason, c.queue_duration_ms,
                      c.queue_name, c.queue_id, c.agent_connection_attempts, c.agent_connected_to_agent_timestamp,
                      c.agent_interaction_duration_ms, c.agent_customer_hold_duration_ms, c.agent_number_of_holds,
                      c.agent_after_contact_work_duration_ms, c.agent_username, c.agent_id,
                      c.agent_routing_profile_name, c.customer_endpoint_address, c.system_endpoint_address,
                      c.recording_status, c.instance_arn, c.last_update_timestamp) AS copy_no
  FROM contact_records c LEFT JOIN (SELECT DISTINCT account_id FROM billing_accounts) b
    ON c.aws_account_id = b.account_id
), rules AS (
  SELECT initiation_timestamp IS NULL AS null_start,
         disconnect_timestamp IS NULL AS null_end,
         COALESCE(disconnect_timestamp < initiation_timestamp, FALSE) AS negative_duration,
         COALESCE(channel NOT IN ('VOICE', 'CHAT', 'TASK'), TRUE) AS bad_channel,
         known_id IS NULL AS unknown_account,
         COALESCE(CAST(timezone('UTC', initiation_timestamp) AS DATE) > DATE '2024-03-25', FALSE) AS future_start,
         copy_no > 1 AS repeated_row
  FROM flagged
), counts AS (
  SELECT COUNT(*) FILTER (WHERE null_start) AS null_start, COUNT(*) FILTER (WHERE null_end) AS null_end,
         COUNT(*) FILTER (WHERE negative_duration) AS negative_duration,
         COUNT(*) FILTER (WHERE bad_channel) AS bad_channel,
         COUNT(*) FILTER (WHERE unknown_account) AS unknown_account,
         COUNT(*) FILTER (WHERE future_start) AS future_start,
         COUNT(*) FILTER (WHERE repeated_row) AS repeated_row,
         COUNT(*) FILTER (WHERE null_start OR null_end OR negative_duration OR bad_channel OR unknown_account
                          OR future_start OR repeated_row) AS "any",
         COUNT(*) AS "all"
  FROM rules
)
UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE failing_rows
