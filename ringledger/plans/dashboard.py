"""The priced dashboard dataset and the reports behind each chart.

The dataset keeps every contact row (no time window, repeats kept) with its
configured account name, rate, minutes and cost; a contact missing either
time has NULL minutes and cost.  Each report is one aggregation over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.operators.pricing import AccountRates, apply_account_rates
from ringledger.schemas import DATASET_COLUMNS



def cost_dataset(contacts: DataFrame, rates: AccountRates) -> DataFrame:
    """Eight declared columns plus account name, rate, minutes and cost."""
    ms = t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")
    priced = apply_account_rates(contacts.select(*DATASET_COLUMNS), rates).withColumn("_ms", ms)
    return priced.select(*DATASET_COLUMNS, "account_name", "cost_per_minute",
                         money.minutes("_ms").alias("call_duration_minutes"),
                         money.cost("_ms", "_rate").alias("total_cost"), "_ms", "_rate")


def filter_dataset(dataset: DataFrame, account_ids: list[str] | None = None,
                   start_date: str | None = None, end_date: str | None = None,
                   channels: list[str] | None = None) -> DataFrame:
    """Rows matching every given criterion: exact account IDs, an inclusive
    range of UTC start dates, exact channels.  NULL never matches."""
    # Each criterion is its own conjunct on a bare column (a NULL result
    # drops the row), so every one can be pushed to the Parquet scan.
    if account_ids is not None:
        dataset = dataset.where(F.col("aws_account_id").isin(list(account_ids)))
    if start_date is not None:
        dataset = dataset.where(F.col("initiation_timestamp")
                                >= F.to_timestamp(F.lit(start_date).cast("date")))
    if end_date is not None:
        dataset = dataset.where(F.col("initiation_timestamp")
                                < F.to_timestamp(F.date_add(F.lit(end_date).cast("date"), 1)))
    if channels is not None:
        dataset = dataset.where(F.col("channel").isin(list(channels)))
    return dataset


def cost_by_account(dataset: DataFrame, days: int | None = None, as_of: str | None = None) -> DataFrame:
    """Total cost per account name; optionally only starts in the last ``days``."""
    if days is not None:
        if as_of is None:
            raise ValueError("a look-back needs as_of")
        dataset = dataset.where(F.col("initiation_timestamp") >= t.look_back_start(as_of, days))
    return dataset.groupBy("account_name").agg(money.sum_cost("_ms", "_rate").alias("total_cost"))


def daily_cost_trend(dataset: DataFrame) -> DataFrame:
    """Total cost per UTC start date and account name; empty days are absent."""
    return (dataset.groupBy(t.utc_date("initiation_timestamp").alias("call_date"), "account_name")
            .agg(money.sum_cost("_ms", "_rate").alias("total_cost")))


def _ranked_by_cost(dataset: DataFrame, key: str, k: int | None) -> DataFrame:
    ranked = (dataset.groupBy(key, "account_name")
              .agg(F.count("contact_id").alias("contact_count"),
                   money.sum_cost("_ms", "_rate").alias("total_cost"))
              .orderBy(F.desc_nulls_last("total_cost"), F.asc_nulls_last(key),
                       F.asc_nulls_last("account_name")))
    return ranked if k is None else ranked.limit(k)


def top_agents_by_cost(dataset: DataFrame, k: int | None = None) -> DataFrame:
    """Agent and account-name pairs by total cost, highest first; the first
    ``k`` when given (planned as a top-k, not a full sort)."""
    return _ranked_by_cost(dataset, "agent_username", k)


def top_queues_by_cost(dataset: DataFrame, k: int | None = None) -> DataFrame:
    """Queue and account-name pairs by total cost, highest first."""
    return _ranked_by_cost(dataset, "queue_name", k)


def contact_volume_by_account(dataset: DataFrame) -> DataFrame:
    """Rows per account name."""
    return dataset.groupBy("account_name").agg(F.count(F.lit(1)).alias("contact_count"))


def cost_variance_by_account(dataset: DataFrame) -> DataFrame:
    """Per account name: total and average cost, and the gap of the average
    to the overall per-contact average (absolute and in percent).

    The overall average is rebuilt from the per-account exact sums, so the
    contacts are aggregated once; the whole-result window then runs over one
    row per account name only.
    """
    units = money.sum_units("_ms", "_rate")
    per_account = (dataset.groupBy("account_name")
                   .agg(units.alias("_units"), F.count(money.cost_units("_ms", "_rate")).alias("_priced")))
    everything = Window.partitionBy()
    overall = (F.try_divide(F.sum("_units").over(everything).cast("double"),
                            F.sum("_priced").over(everything)) / F.lit(money.UNITS_PER_DOLLAR))
    avg = F.try_divide(F.col("_units").cast("double"), F.col("_priced")) / F.lit(money.UNITS_PER_DOLLAR)
    return (per_account
            .select("account_name",
                    (F.col("_units").cast("double") / F.lit(money.UNITS_PER_DOLLAR)).alias("total_cost"),
                    avg.alias("avg_cost_per_call"), overall.alias("_overall"))
            .select("account_name", "total_cost", "avg_cost_per_call",
                    (F.col("avg_cost_per_call") - F.col("_overall")).alias("variance"),
                    F.when(F.col("_overall") != 0,
                           F.lit(100) * (F.col("avg_cost_per_call") - F.col("_overall")) / F.col("_overall"))
                    .alias("variance_pct")))


def daily_contact_trend(dataset: DataFrame) -> DataFrame:
    """Rows per UTC start date and account name."""
    return (dataset.groupBy(t.utc_date("initiation_timestamp").alias("call_date"), "account_name")
            .agg(F.count(F.lit(1)).alias("contact_count")))


def weekly_cost_trend(dataset: DataFrame) -> DataFrame:
    """Total cost per Monday-starting week and account name."""
    return (dataset.groupBy(t.week_start("initiation_timestamp").alias("week_start"), "account_name")
            .agg(money.sum_cost("_ms", "_rate").alias("total_cost")))


def volume_by_channel(dataset: DataFrame) -> DataFrame:
    """Rows per channel value exactly as stored (TASK and NULL included)."""
    return dataset.groupBy("channel").agg(F.count(F.lit(1)).alias("contact_count"))


def disconnect_reason_mix(dataset: DataFrame) -> DataFrame:
    """Share of each disconnect reason within each account name (unrounded).

    The window runs over the aggregated (account, reason) rows, partitioned
    by account name.
    """
    counts = dataset.groupBy("account_name", "disconnect_reason").agg(F.count(F.lit(1)).alias("contact_count"))
    per_account = F.sum("contact_count").over(Window.partitionBy("account_name"))
    return counts.select("account_name", "disconnect_reason", "contact_count",
                         (F.lit(100) * F.col("contact_count") / per_account).alias("pct_of_account"))


def monthly_account_invoice(dataset: DataFrame) -> DataFrame:
    """Monthly invoice lines per account and channel over priced rows."""
    return (dataset.where(F.col("_ms").isNotNull())
            .groupBy("account_name", "aws_account_id",
                     t.month_start("initiation_timestamp").alias("month_start"), "channel")
            .agg(F.count(F.lit(1)).alias("billed_contacts"),
                 money.sum_minutes("_ms").alias("billed_minutes"),
                 money.sum_cost("_ms", "_rate").alias("amount"),
                 F.max("cost_per_minute").alias("rate")))
