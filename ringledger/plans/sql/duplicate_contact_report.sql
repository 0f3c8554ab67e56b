-- duplicate_contact_report: reference SQL (DuckDB) over the input tables registered as views.
WITH distinct_rows AS (
  SELECT *, COUNT(*) AS copies FROM contact_records GROUP BY ALL
)
SELECT contact_id, SUM(copies) AS row_count, COUNT(DISTINCT last_update_timestamp) AS versions,
       SUM(copies) - COUNT(*) AS exact_copies, MIN(last_update_timestamp) AS first_update,
       MAX(last_update_timestamp) AS last_update,
       arg_max(disconnect_timestamp IS NOT NULL, last_update_timestamp) AS latest_is_complete
FROM distinct_rows
GROUP BY contact_id
HAVING SUM(copies) > 1
