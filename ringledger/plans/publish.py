"""Publishing reports as named views for SQL users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.plans import configured, native, operational
from ringledger.operators.pricing import AccountRates
from ringledger.sources.tables import public


def named_views(records: DataFrame, sentiment: DataFrame, native_contacts: DataFrame, demo: DataFrame,
                rates: AccountRates, as_of: str) -> dict[str, DataFrame]:
    """The twenty named report views over the five input tables.

    Each view is the report of the same name; look-back views use ``as_of``
    (7 days for the operational dashboard, 30 for the cost analyses).
    """
    n_contacts = native.multi_account_contacts(native_contacts)
    n_priced = native.cost_per_call_analysis(n_contacts)
    ops = operational.contact_record_operational(records)
    instances = operational.instance_cost_summary(ops)
    analysis = configured.multi_account_cost_analysis(records, rates, as_of, 30)
    demo_analysis = configured.demo_cost_analysis(demo, as_of, 30)
    views = {
        "multi_account_contacts": n_contacts,
        "cost_per_call_analysis": n_priced,
        "daily_cost_summary": native.daily_cost_summary(n_priced),
        "executive_monthly_summary": native.executive_monthly_summary(n_priced),
        "agent_performance_multi_account": native.agent_performance_multi_account(n_priced),
        "queue_performance_multi_account": native.queue_performance_multi_account(n_priced),
        "hourly_volume_analysis": native.hourly_volume_analysis(n_priced),
        "cross_account_comparison": native.cross_account_comparison(n_priced),
        "contact_record_operational": ops,
        "agent_performance_metrics": operational.agent_performance_metrics(ops),
        "queue_performance_metrics": operational.queue_performance_metrics(ops),
        "executive_summary_daily": operational.executive_summary_daily(ops),
        "operational_dashboard": operational.operational_dashboard(ops, as_of, 7),
        "sentiment_analysis": operational.sentiment_analysis(ops, sentiment),
        "instance_cost_summary": instances,
        "multi_account_cost_rollup": operational.multi_account_cost_rollup(instances),
        "multi_account_cost_analysis": analysis,
        "executive_summary_monthly": configured.executive_summary_monthly(analysis),
        "demo_cost_analysis": demo_analysis,
        "demo_executive_summary": configured.demo_executive_summary(demo_analysis),
    }
    return {name: public(df) for name, df in views.items()}


def publish_views(views: dict[str, DataFrame]) -> list[str]:
    """Create or replace each view under its name; returns the names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def drop_views(spark: SparkSession, names: list[str]) -> None:
    """Drop published views; names that are not published are ignored."""
    for name in names:
        spark.catalog.dropTempView(name)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name and the number of rows selecting everything
    from it returns.  All counts run as one job over a union of aggregates."""
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in names]
    return reduce(DataFrame.unionByName, counts)
