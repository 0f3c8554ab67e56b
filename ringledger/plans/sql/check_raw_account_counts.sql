-- check_raw_account_counts: reference SQL (DuckDB) over the input tables registered as views.
SELECT aws_account_id, COUNT(*) AS record_count
FROM contact_records
GROUP BY aws_account_id
