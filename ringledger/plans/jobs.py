"""Runnable jobs: each reads the tables it needs from a data folder and
returns its report as a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file or folder per input table (``contact_records``, ``contact_sentiment``,
``native_contacts``, ``demo_contacts``, ``voice_csv_lines``,
``billing_accounts``).  Jobs with a look-back take ``as_of`` and ``days``;
``REPORTING_DATE`` is the reporting day the scheduled reports are pinned to.
Nothing is collected: the caller decides whether to show, write or count.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import validation, versions
from ringledger.operators.pricing import AccountRates
from ringledger.operators.state_store import BucketedState
from ringledger.plans import (callers, catalog_views, chains_report, configured, cost_changes, dashboard, incremental, monitoring, native, operational,
                              publish, quality, restatement, staffing)
from ringledger.schemas import CSV_CONTACTS, DEMO_CONTACTS, TABLE_SCHEMAS
from ringledger.session import new_work_dir, prepare
from ringledger.sources import archive, csv, normalize
from ringledger.sources.tables import public, read_table, table_path
from ringledger.streaming import hourly

# Reporting day of the scheduled look-back reports (the 7- and 30-day views).
REPORTING_DATE = "2024-03-25"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


def _rates(spark: SparkSession, data_dir: str) -> AccountRates:
    return AccountRates(_read(spark, data_dir, "billing_accounts"))


# ---- native export family ----------------------------------------------------

def _native_contacts(spark, data_dir):
    return native.multi_account_contacts(_read(spark, data_dir, "native_contacts"))


def _native_priced(spark, data_dir):
    return native.cost_per_call_analysis(_native_contacts(spark, data_dir))


def multi_account_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished native contacts labelled by account."""
    return _native_contacts(spark, data_dir)


def cost_per_call_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finished native contact priced at its account's fixed rate."""
    return public(_native_priced(spark, data_dir))


def daily_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, agents, minutes and cost per account and day from the priced native contacts."""
    return native.daily_cost_summary(_native_priced(spark, data_dir))


def executive_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, agents, queues and cost per account and month from the priced native contacts."""
    return native.executive_monthly_summary(_native_priced(spark, data_dir))


def agent_performance_multi_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-agent contacts, handle time, cost and queue spread per account (agents with five or more contacts)."""
    return native.agent_performance_multi_account(_native_priced(spark, data_dir))


def queue_performance_multi_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-queue contacts, agents, handle time and cost per account from the native contacts."""
    return native.queue_performance_multi_account(_native_priced(spark, data_dir))


def hourly_volume_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, average duration and cost per account, UTC date and hour of day."""
    return native.hourly_volume_analysis(_native_priced(spark, data_dir))


def cross_account_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """A grand-total row over all accounts stacked on one row per account."""
    return public(native.cross_account_comparison(_native_priced(spark, data_dir)))


def check_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished native contacts per account ID and label."""
    return native.check_account_counts(_native_contacts(spark, data_dir))


def check_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, rounded average cost and rounded total cost per account label."""
    return native.check_costs(_native_priced(spark, data_dir))


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest start date and the number of finished native contacts (one row)."""
    return native.check_date_range(_native_contacts(spark, data_dir))


def cost_rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, whether the hourly, daily, monthly and overall native totals agree."""
    return native.cost_rollup_consistency(_native_priced(spark, data_dir))


# ---- operational family ------------------------------------------------------

def _ops(spark, data_dir):
    return operational.contact_record_operational(_read(spark, data_dir, "contact_records"))


def _sentiment_pairs(spark, data_dir):
    return operational.sentiment_analysis(_ops(spark, data_dir), _read(spark, data_dir, "contact_sentiment"))


def contact_record_operational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operational record with minute conversions and a rule-based cost."""
    return public(_ops(spark, data_dir))


def agent_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent and account: distinct contacts and talk, after-work, hold, duration and cost averages."""
    return operational.agent_performance_metrics(_ops(spark, data_dir))


def queue_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and account: distinct contacts, queue wait, duration, disconnects and cost."""
    return operational.queue_performance_metrics(_ops(spark, data_dir))


def executive_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-account distinct contacts, agents and queues, durations, cost and channel counts."""
    return operational.executive_summary_daily(_ops(spark, data_dir))


def operational_dashboard(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE,
                          days: int = 7) -> DataFrame:
    """The operational grid of the last ``days`` days by date, hour, account, channel, queue and agent."""
    return operational.operational_dashboard(_ops(spark, data_dir), as_of, days)


def sentiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operational contacts paired with their customer-scored sentiment rows."""
    return public(_sentiment_pairs(spark, data_dir))


def instance_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost, calls, voice and chat cost and minutes per instance and billing account."""
    return public(operational.instance_cost_summary(_ops(spark, data_dir)))


def multi_account_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instance-day cost summaries rolled up to account-day (unweighted average of averages)."""
    return operational.multi_account_cost_rollup(operational.instance_cost_summary(_ops(spark, data_dir)))


def sentiment_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment, conversation minutes and cost per account and agent."""
    return operational.sentiment_by_agent(_sentiment_pairs(spark, data_dir))


def sentiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment per account and the share of negative customer scores."""
    return operational.sentiment_daily_trend(_sentiment_pairs(spark, data_dir))


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each account-day's distinct contacts that carry a customer score."""
    return operational.sentiment_coverage(_read(spark, data_dir, "contact_records"),
                                          _read(spark, data_dir, "contact_sentiment"))


def agent_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, agent and day: contacts, rows, talk, hold and after-work minutes, holds."""
    return operational.agent_daily_workload(_ops(spark, data_dir))


def approx_active_agents_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct agents and contacts per account and day."""
    return operational.approx_active_agents_daily(_read(spark, data_dir, "contact_records"))


def approx_handle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile duration per queue and account."""
    return operational.approx_handle_time_quantiles(_ops(spark, data_dir))


def rate_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which operational rate rule priced each instance and account, with volumes and cost."""
    return operational.rate_rule_coverage(_ops(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how long records take to arrive after the contact ends and how many are a day late."""
    return operational.late_arrival_report(_read(spark, data_dir, "contact_records"))


def check_raw_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw record rows per account ID, finished or not."""
    return operational.check_raw_account_counts(_read(spark, data_dir, "contact_records"))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the contact record feed (one row)."""
    return operational.check_row_count(_read(spark, data_dir, "contact_records"))


# ---- configured family and demo variant --------------------------------------

def _analysis(spark, data_dir, as_of, days):
    return configured.multi_account_cost_analysis(_read(spark, data_dir, "contact_records"),
                                                  _rates(spark, data_dir), as_of, days)


def _demo_analysis(spark, data_dir, as_of, days):
    return configured.demo_cost_analysis(_read(spark, data_dir, "demo_contacts"), as_of, days)


def multi_account_cost_analysis(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE,
                                days: int = 30) -> DataFrame:
    """Contacts of the last ``days`` days priced from the account table; unfinished cost zero."""
    return public(_analysis(spark, data_dir, as_of, days))


def executive_summary_monthly(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE,
                              days: int = 30) -> DataFrame:
    """Monthly calls, minutes, cost and disconnect rates per configured account (look-back window)."""
    return configured.executive_summary_monthly(_analysis(spark, data_dir, as_of, days))


def demo_cost_analysis(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE,
                       days: int = 30) -> DataFrame:
    """Demo contacts of the last ``days`` days priced at fixed demo rates."""
    return public(_demo_analysis(spark, data_dir, as_of, days))


def demo_executive_summary(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE,
                           days: int = 30) -> DataFrame:
    """The monthly executive summary over the priced demo contacts."""
    return configured.demo_executive_summary(_demo_analysis(spark, data_dir, as_of, days))


def check_account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demo rows and first and last start time per account."""
    return configured.check_account_coverage(_read(spark, data_dir, "demo_contacts"))


def preview_costs(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE, days: int = 30,
                  n: int = 10) -> DataFrame:
    """The first ``n`` priced demo contacts by start time, then contact ID."""
    return public(configured.preview_costs(_demo_analysis(spark, data_dir, as_of, days), n))


# ---- dashboard dataset and reports -------------------------------------------

def _dataset(spark, data_dir):
    return dashboard.cost_dataset(_read(spark, data_dir, "contact_records"), _rates(spark, data_dir))


def cost_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priced dashboard dataset: every record with account name, rate, minutes and cost."""
    return public(_dataset(spark, data_dir))


def demo_cost_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard dataset built over the demo contacts."""
    return public(dashboard.cost_dataset(_read(spark, data_dir, "demo_contacts"), _rates(spark, data_dir)))


def cost_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per configured account name."""
    return dashboard.cost_by_account(_dataset(spark, data_dir))


def cost_by_account_last_30_days(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE,
                                 days: int = 30) -> DataFrame:
    """Total cost per configured account name over the last ``days`` days."""
    return dashboard.cost_by_account(_dataset(spark, data_dir), days=days, as_of=as_of)


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per UTC start date and account name."""
    return dashboard.daily_cost_trend(_dataset(spark, data_dir))


def top_agents_by_cost(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Agent and account-name pairs by total cost (the first ``k`` when given)."""
    return dashboard.top_agents_by_cost(_dataset(spark, data_dir), k)


def top_10_agents_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten agent and account-name pairs with the highest total cost."""
    return dashboard.top_agents_by_cost(_dataset(spark, data_dir), 10)


def top_queues_by_cost(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Queue and account-name pairs by total cost (the first ``k`` when given)."""
    return dashboard.top_queues_by_cost(_dataset(spark, data_dir), k)


def filter_dataset(spark: SparkSession, data_dir: str, account_ids: tuple[str, ...] = ("111111111111",),
                   start_date: str = "2024-03-01", end_date: str = "2024-03-31") -> DataFrame:
    """Dataset rows of the given accounts and inclusive start-date range."""
    return public(dashboard.filter_dataset(_dataset(spark, data_dir), list(account_ids), start_date, end_date))


def contact_volume_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per configured account name."""
    return dashboard.contact_volume_by_account(_dataset(spark, data_dir))


def cost_variance_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account name, total and average cost and the gap to the overall average."""
    return dashboard.cost_variance_by_account(_dataset(spark, data_dir))


def daily_contact_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC start date and account name."""
    return dashboard.daily_contact_trend(_dataset(spark, data_dir))


def weekly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost per Monday-starting week and account name."""
    return dashboard.weekly_cost_trend(_dataset(spark, data_dir))


def volume_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per channel value as stored."""
    return dashboard.volume_by_channel(_dataset(spark, data_dir))


def disconnect_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each disconnect reason within each account name."""
    return dashboard.disconnect_reason_mix(_dataset(spark, data_dir))


def monthly_account_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly invoice lines per account and channel over priced rows."""
    return dashboard.monthly_account_invoice(_dataset(spark, data_dir))


# ---- data quality ------------------------------------------------------------

def family_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the three rate cards charge for the same contacts per account and month."""
    return quality.family_cost_reconciliation(_read(spark, data_dir, "contact_records"), _rates(spark, data_dir))


def duplicate_contact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts delivered more than once, separating copies from newer versions."""
    return quality.duplicate_contact_report(_read(spark, data_dir, "contact_records"))


def unconfigured_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account IDs without a configured rate, flagging ones that differ only by white space."""
    return quality.unconfigured_accounts(_read(spark, data_dir, "contact_records"),
                                         _read(spark, data_dir, "billing_accounts"))


# ---- sources, sinks and published views ---------------------------------------

def consolidate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native, operational and demo contacts stacked in the canonical shape."""
    return normalize.consolidate_accounts(_read(spark, data_dir, "native_contacts"),
                                          _read(spark, data_dir, "contact_records"),
                                          _read(spark, data_dir, "demo_contacts"))


def csv_contacts_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw CSV export lines, write valid rows as a contacts table and
    malformed lines to a quarantine table, and return the contacts table."""
    out_dir = out_dir or new_work_dir(spark, "csv-ingest")
    parsed = csv.parse_csv_lines(_read(spark, data_dir, "voice_csv_lines"))
    # One pass over the lines writes both tables, split by validity.
    (parsed.withColumn("status", F.when(F.col("reason").isNull(), "contacts").otherwise("quarantine"))
     .write.mode("errorifexists").partitionBy("status").parquet(out_dir))
    written = spark.read.schema(parsed.schema.add("status", "string")).parquet(out_dir)
    return csv.valid_contacts(written.where(F.col("status") == "contacts").drop("status"))


def voice_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export voice contacts as headed CSV and return the files read back."""
    out_dir = out_dir or new_work_dir(spark, "voice-csv")
    csv.export_voice_csv(_read(spark, data_dir, "contact_records"), out_dir)
    return csv.read_csv(spark, out_dir, CSV_CONTACTS)


def executive_summary_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 as_of: str = REPORTING_DATE, days: int = 30) -> DataFrame:
    """Export the monthly executive summary as headed CSV and return it read back."""
    out_dir = out_dir or new_work_dir(spark, "executive-summary-csv")
    report = executive_summary_monthly(spark, data_dir, as_of, days)
    csv.export_report(report, out_dir)
    back = csv.read_csv(spark, out_dir, report.schema)
    return back.orderBy(F.desc_nulls_last("month_year"), F.desc_nulls_last("monthly_cost"),
                        F.asc_nulls_last("account_name"), F.asc_nulls_last("aws_account_id"))


def partitioned_contact_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive contact records partitioned by start date and account and
    return the archive read back with its declared schema."""
    out_dir = out_dir or new_work_dir(spark, "contact-archive")
    archive.write_partitioned_archive(_read(spark, data_dir, "contact_records"), out_dir)
    return archive.read_partitioned_archive(spark, out_dir)


def dashboard_dataset_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the priced dashboard dataset as a snapshot (replacing any earlier
    one) and return the snapshot read back."""
    out_dir = out_dir or new_work_dir(spark, "dashboard-snapshot")
    dataset = cost_dataset(spark, data_dir)
    archive.snapshot_dataset(dataset, out_dir)
    return archive.read_snapshot(spark, out_dir, dataset.schema)


DEMO_TABLE = "demo_contacts_loaded"


def demo_load_and_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          table: str | None = None, as_of: str = REPORTING_DATE, days: int = 30) -> DataFrame:
    """Append demo contacts under a folder, register it as an external table
    (if absent), publish the demo cost views over it and read the summary
    back by view name.

    Without ``table`` the table is named after the load folder, so every new
    folder gets its own table and reruns into the same folder reuse it.
    """
    if out_dir is None:
        out_dir = new_work_dir(spark, "demo-load")
    if table is None:
        table = f"{DEMO_TABLE}_{hashlib.sha1(out_dir.encode()).hexdigest()[:12]}"
    archive.append_parquet(_read(spark, data_dir, "demo_contacts"), out_dir)
    archive.register_table(spark, table, out_dir, DEMO_CONTACTS)
    analysis = configured.demo_cost_analysis(spark.table(table), as_of, days)
    publish.publish_views({"demo_cost_analysis": public(analysis),
                           "demo_executive_summary": configured.demo_executive_summary(analysis)})
    return spark.table("demo_executive_summary")


def read_published_summary(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE,
                           days: int = 30) -> DataFrame:
    """Publish the demo cost views over the demo table and read the summary
    back by its view name."""
    analysis = _demo_analysis(spark, data_dir, as_of, days)
    publish.publish_views({"demo_cost_analysis": public(analysis),
                           "demo_executive_summary": configured.demo_executive_summary(analysis)})
    return spark.table("demo_executive_summary")


def publish_views(spark: SparkSession, data_dir: str, as_of: str = REPORTING_DATE) -> DataFrame:
    """Publish the twenty named report views and count each one's rows."""
    views = publish.named_views(_read(spark, data_dir, "contact_records"),
                                _read(spark, data_dir, "contact_sentiment"),
                                _read(spark, data_dir, "native_contacts"),
                                _read(spark, data_dir, "demo_contacts"),
                                _rates(spark, data_dir), as_of)
    return publish.view_row_counts(spark, publish.publish_views(views))


# ---- incremental state, validation and chains ------------------------------

def contact_current_state(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          batches: int = 2) -> DataFrame:
    """Merge the deliveries, in batches ordered by delivery time, into a table
    holding the latest version of every contact (stored bucketed by contact
    ID, so each merge shuffles only the new batch)."""
    out_dir = out_dir or new_work_dir(spark, "contact-state")
    records = _read(spark, data_dir, "contact_records")
    store = BucketedState(spark, out_dir, records.schema)
    for batch in versions.split_by_version(records, versions.version_boundaries(records, batches)):
        store.merge(batch)
    store.release_old_versions()
    return store.read()


def daily_cost_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     batches: int = 2) -> DataFrame:
    """Keep the daily per-account cost table current by merging deliveries
    batch by batch, replacing superseded contact versions."""
    out_dir = out_dir or new_work_dir(spark, "daily-cost-state")
    records = _read(spark, data_dir, "contact_records").select(*incremental.PRICING_COLUMNS)
    store = BucketedState(spark, f"{out_dir}/contacts", records.schema)
    costs = incremental.DailyCosts(spark, store, f"{out_dir}/daily_costs")
    for batch in versions.split_by_version(records, versions.version_boundaries(records, batches)):
        costs.merge(batch)
    store.release_old_versions()
    return incremental.daily_cost_report(costs.read())


def validate_contact_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             as_of: str = REPORTING_DATE) -> DataFrame:
    """Check every record against the validation rules, write failing rows
    (with the rules they fail) to a quarantine folder and passing rows to a
    clean folder, and count failing rows per rule."""
    out_dir = out_dir or new_work_dir(spark, "validation")
    records = _read(spark, data_dir, "contact_records")
    flagged = validation.flag_rows(records, _read(spark, data_dir, "billing_accounts"), as_of)
    staged = flagged.withColumn("status", F.when(F.size("failed_rules") > 0, "quarantine").otherwise("clean"))
    staged.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    written = spark.read.schema(staged.schema).parquet(out_dir)
    return validation.rule_counts(written)


def transfer_chain_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve transfer and callback chains over the current contact versions
    and total each chain's contacts, minutes and cost."""
    records = _read(spark, data_dir, "contact_records").select(*chains_report.CHAIN_COLUMNS)
    return chains_report.transfer_chain_cost(versions.latest_versions(records))


# ---- streaming -----------------------------------------------------------------

def hourly_cost_stream_restart(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               restarts: int = 1) -> DataFrame:
    """Stream the contact records into the hourly cost table, then restart the
    stream from its checkpoint (it finds nothing new) and read the table."""
    out_dir = out_dir or new_work_dir(spark, "hourly-stream")
    source = table_path(data_dir, "contact_records")
    table = None
    for _ in range(restarts + 1):
        table = hourly.run_hourly_cost_stream(prepare(spark), source, f"{out_dir}/table", f"{out_dir}/checkpoint")
    return table.read(spark)


def operational_dashboard_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the contact records into the live hourly operational grid,
    excluding (and separately recording) rows delivered over a day late."""
    out_dir = out_dir or new_work_dir(spark, "grid-stream")
    return hourly.run_operational_grid_stream(prepare(spark), table_path(data_dir, "contact_records"),
                                              f"{out_dir}/table", f"{out_dir}/late", f"{out_dir}/checkpoint")


def queue_abandonment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts that ended in a queue without reaching an agent, per account,
    queue and day."""
    return operational.queue_abandonment_report(_ops(spark, data_dir))


def queue_service_level(spark: SparkSession, data_dir: str, answer_within_seconds: int = 20) -> DataFrame:
    """Share of each queue's daily contacts answered within the service-level threshold."""
    return operational.queue_service_level(_ops(spark, data_dir), answer_within_seconds)


# ---- monitoring, restatement and planning --------------------------------------

def daily_cost_alerts(spark: SparkSession, data_dir: str, window: int = 28, threshold: int = 3) -> DataFrame:
    """Daily cost per account, with days flagged that are silent or far from the recent level."""
    return monitoring.daily_cost_alerts(_read(spark, data_dir, "contact_records"), _rates(spark, data_dir), window, threshold)


def invoice_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closed month's invoice per account as it was at the close and as it is known now."""
    return restatement.invoice_restatement(_read(spark, data_dir, "contact_records"), _rates(spark, data_dir))


def repeat_contact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, queue and month, how many callers called again within seven days, and the cost of that."""
    return callers.repeat_contact_report(_read(spark, data_dir, "contact_records"))


def peak_concurrent_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most contacts in progress at once per instance, channel and day, and when."""
    return monitoring.peak_concurrent_contacts(_read(spark, data_dir, "contact_records"))


# Last day that the staffing forecast learns from.
FORECAST_DATE = "2024-03-24"


def contact_volume_forecast(spark: SparkSession, data_dir: str, as_of: str = FORECAST_DATE, days: int = 7) -> DataFrame:
    """Expected contacts per account on each day of the coming week."""
    return monitoring.contact_volume_forecast(_read(spark, data_dir, "contact_records"), as_of, days)


def agent_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each agent's handling time beside what colleagues need for the same queues and channels."""
    return staffing.agent_peer_benchmark(_read(spark, data_dir, "contact_records"))


def queue_staffing_need(spark: SparkSession, data_dir: str, share: float = 0.8, within_seconds: int = 20) -> DataFrame:
    """Agents needed per queue and half-hour to answer calls in time, beside those who took calls."""
    return staffing.queue_staffing_need(_read(spark, data_dir, "contact_records"), share, within_seconds)


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's monthly cost change, split into volume, mix and length of contacts."""
    return cost_changes.cost_change_drivers(_read(spark, data_dir, "contact_records"), _rates(spark, data_dir))


def catalog_executive_summary(spark: SparkSession, data_dir: str, database: str | None = None, as_of: str = REPORTING_DATE,
                              days: int = 30) -> DataFrame:
    """Deploy the cost views in a catalog database and read the summary from another session.

    Without ``database``, a database named after ``data_dir`` is made if need be, with the tables of that
    folder.  A database that is named must exist and hold the tables.
    """
    prepare(spark)
    if database is None:
        database = f"contact_centre_{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"
        archive.create_database(spark, database, new_work_dir(spark, "database"))
        for table in ("contact_records", "billing_accounts"):
            archive.register_table(spark, f"{database}.{table}", table_path(data_dir, table), TABLE_SCHEMAS[table])
    catalog_views.deploy_cost_views(spark, database, as_of, days)
    return catalog_views.read_executive_summary(prepare(spark.newSession()), database)
