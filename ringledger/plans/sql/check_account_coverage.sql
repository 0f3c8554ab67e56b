-- check_account_coverage: reference SQL (DuckDB) over the input tables registered as views.
SELECT aws_account_id, COUNT(*) AS call_count, MIN(initiation_timestamp) AS earliest_call,
       MAX(initiation_timestamp) AS latest_call
FROM demo_contacts
GROUP BY aws_account_id
