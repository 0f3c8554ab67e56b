"""Cost views that last: stored in a catalog database as SQL text, for any session.

The views hold no data.  They read the tables of their own database whenever
they are queried, so new rows show at the next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringledger.config import CONFIGURED_FALLBACK_LABEL, CONFIGURED_FALLBACK_RATE
from ringledger.sources.tables import read_catalog_table

ANALYSIS_VIEW, SUMMARY_VIEW = "multi_account_cost_analysis", "executive_summary"

# A contact without an end counts as zero minutes; one account ID must have one rate.
ANALYSIS = """
CREATE OR REPLACE VIEW {database}.{analysis}
COMMENT 'Contacts that started since {as_of} less {days} days, priced from the account configuration' AS
WITH accounts AS (
  SELECT account_id, min(account_key) AS account_key, min(cost_per_minute) AS cost_per_minute,
         CASE WHEN count(*) > 1 THEN raise_error(concat('configured twice: account ', account_id)) END AS problem
  FROM {database}.billing_accounts GROUP BY account_id
), priced AS (
  SELECT c.*, coalesce(a.account_key, '{label}') AS account_name, coalesce(a.cost_per_minute, {rate}D) AS cost_per_minute,
         CASE WHEN c.disconnect_timestamp IS NULL THEN 0L
              ELSE unix_millis(c.disconnect_timestamp) - unix_millis(c.initiation_timestamp) END AS ms
  FROM {database}.contact_records c LEFT JOIN accounts a ON c.aws_account_id = a.account_id AND a.problem IS NULL
  WHERE c.initiation_timestamp >= timestamp(date_sub(DATE'{as_of}', {days}))
)
SELECT contact_id, aws_account_id, account_name, cost_per_minute, to_date(initiation_timestamp) AS call_date, channel, queue_name,
       agent_username, disconnect_reason, ms / 6e4D AS call_duration_minutes,
       ms * round(cost_per_minute * 1e9D) / 6e13D AS total_cost, initiation_timestamp, disconnect_timestamp
FROM priced
"""

# Sums run over whole milliseconds and nano-dollars, so they do not depend on the order of rows.
SUMMARY = """
CREATE OR REPLACE VIEW {database}.{summary}
COMMENT 'Monthly calls, minutes, cost and disconnect rates per account' AS
WITH exact AS (
  SELECT account_name, aws_account_id, trunc(call_date, 'month') AS month_year, disconnect_reason,
         CAST(round(call_duration_minutes * 6e4D) AS BIGINT) AS ms, CAST(round(cost_per_minute * 1e9D) AS BIGINT) AS nanos
  FROM {database}.{analysis}
), totals AS (
  SELECT account_name, aws_account_id, month_year, count(*) AS calls, CAST(sum(CAST(ms AS DECIMAL(28,0))) AS DOUBLE) AS ms,
         CAST(sum(CAST(ms * nanos AS DECIMAL(28,0))) AS DOUBLE) AS units,
         count_if(disconnect_reason = 'CUSTOMER_DISCONNECT') AS by_customer, count_if(disconnect_reason = 'AGENT_DISCONNECT') AS by_agent
  FROM exact GROUP BY account_name, aws_account_id, month_year
)
SELECT account_name, aws_account_id, month_year, calls AS monthly_calls, ms / 6e4D AS monthly_agent_minutes, units / 6e13D AS monthly_cost,
       units / calls / 6e13D AS avg_cost_per_call, by_customer AS customer_disconnects, by_agent AS agent_disconnects,
       (by_customer * 20000 + calls) DIV (2 * calls) / 100D AS customer_disconnect_rate,
       (by_agent * 20000 + calls) DIV (2 * calls) / 100D AS agent_disconnect_rate
FROM totals
"""


def quoted(name: str) -> str:
    """A catalog name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def require_tables(spark: SparkSession, database: str, tables: tuple[str, ...]) -> None:
    """Raise an error that names the database or table that is missing."""
    if not spark.catalog.databaseExists(quoted(database)):
        raise LookupError(f"there is no database {database}")
    for table in tables:
        if not spark.catalog.tableExists(f"{quoted(database)}.{quoted(table)}"):
            raise LookupError(f"there is no table {database}.{table}")


def deploy_cost_views(spark: SparkSession, database: str, as_of: str, days: int = 30) -> None:
    """Create or replace the cost analysis and the executive summary in ``database``, over its tables
    ``contact_records`` and ``billing_accounts``."""
    require_tables(spark, database, ("contact_records", "billing_accounts"))
    names = dict(database=quoted(database), analysis=ANALYSIS_VIEW, summary=SUMMARY_VIEW, as_of=as_of, days=int(days),
                 label=CONFIGURED_FALLBACK_LABEL, rate=CONFIGURED_FALLBACK_RATE)
    for view in (ANALYSIS, SUMMARY):
        spark.sql(view.format(**names))


def read_executive_summary(spark: SparkSession, database: str) -> DataFrame:
    """Everything in the executive summary of ``database``, from any session."""
    require_tables(spark, database, (SUMMARY_VIEW,))
    return read_catalog_table(spark, SUMMARY_VIEW, quoted(database))
