-- cost_rollup_consistency: reference SQL (DuckDB) over the input tables registered as views.
WITH contacts AS (
  SELECT account_id,
         CASE account_id WHEN '111111111111' THEN 'Production' WHEN '222222222222' THEN 'Development'
                         WHEN '333333333333' THEN 'Test' ELSE 'Unknown' END AS account_name,
         contact_id, instance_arn,
         timezone('UTC', epoch_ms(initiation_timestamp)) AS initiation_timestamp,
         timezone('UTC', epoch_ms(disconnect_timestamp)) AS disconnect_timestamp,
         initiation_method, channel, queue_name, agent_username,
         CAST(epoch_ms(initiation_timestamp) AS DATE) AS call_date,
         CAST(hour(epoch_ms(initiation_timestamp)) AS INTEGER) AS call_hour,
         CAST(date_trunc('month', epoch_ms(initiation_timestamp)) AS DATE) AS month_year,
         disconnect_timestamp - initiation_timestamp AS ms,
         CASE account_id WHEN '111111111111' THEN 25000 WHEN '222222222222' THEN 20000
                         WHEN '333333333333' THEN 15000 ELSE 25000 END AS rate
  FROM native_contacts
  WHERE disconnect_timestamp IS NOT NULL
)

, hourly AS (SELECT account_id, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS c FROM contacts GROUP BY account_id, account_name, call_hour, call_date),
daily AS (SELECT account_id, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS c FROM contacts GROUP BY account_id, account_name, call_date),
monthly AS (SELECT account_id, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS c FROM contacts GROUP BY account_id, account_name, month_year),
overall AS (SELECT account_id, CAST(SUM(CAST(ms AS HUGEINT) * rate) AS DOUBLE) / 6e10 AS c FROM contacts GROUP BY account_id, account_name),
stacked AS (
  SELECT account_id, c AS h, NULL::DOUBLE AS d, NULL::DOUBLE AS m, NULL::DOUBLE AS o FROM hourly
  UNION ALL SELECT account_id, NULL, c, NULL, NULL FROM daily
  UNION ALL SELECT account_id, NULL, NULL, c, NULL FROM monthly
  UNION ALL SELECT account_id, NULL, NULL, NULL, c FROM overall
),
totals AS (
  SELECT account_id, SUM(h) AS hourly_total, SUM(d) AS daily_total, SUM(m) AS monthly_total,
         SUM(o) AS overall_total
  FROM stacked GROUP BY account_id
)
SELECT account_id, hourly_total, daily_total, monthly_total, overall_total,
       CASE WHEN hourly_total IS NULL AND daily_total IS NULL AND monthly_total IS NULL AND overall_total IS NULL
              THEN TRUE
            WHEN hourly_total IS NULL OR daily_total IS NULL OR monthly_total IS NULL OR overall_total IS NULL
              THEN FALSE
            ELSE greatest(hourly_total, daily_total, monthly_total, overall_total)
                 - least(hourly_total, daily_total, monthly_total, overall_total)
                 <= 1e-9 * greatest(abs(hourly_total), abs(daily_total), abs(monthly_total), abs(overall_total))
       END AS consistent
FROM totals
