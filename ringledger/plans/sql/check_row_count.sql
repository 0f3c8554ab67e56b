-- check_row_count: reference SQL (DuckDB) over the input tables registered as views.
SELECT COUNT(*) AS record_count FROM contact_records
