-- voice_csv_export: reference SQL (DuckDB) over the input tables registered as views.
SELECT aws_account_id AS account_id, contact_id,
       epoch_us(initiation_timestamp) // 1000 AS initiation_timestamp,
       epoch_us(disconnect_timestamp) // 1000 AS disconnect_timestamp,
       initiation_method, channel, queue_name, agent_username, 'TELEPHONE_NUMBER' AS customer_endpoint_type
FROM contact_records
WHERE channel = 'VOICE'
