-- unconfigured_accounts: reference SQL (DuckDB) over the input tables registered as views.
SELECT aws_account_id, COUNT(*) AS rows, MIN(initiation_timestamp) AS first_start,
       MAX(initiation_timestamp) AS last_start,
       COALESCE(regexp_replace(aws_account_id, '^\s+|\s+$', '', 'g') IN (SELECT account_id FROM billing_accounts), FALSE)
         AS near_match
FROM contact_records
WHERE aws_account_id IS NULL OR aws_account_id NOT IN (SELECT account_id FROM billing_accounts)
GROUP BY aws_account_id
