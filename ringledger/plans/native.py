"""Reports over contacts exported with epoch-millisecond times.

This family labels accounts with fixed names, prices each finished contact at
its account's fixed per-minute rate, and counts every row (repeats included).
Contacts without an end time are left out entirely.

Every function maps a DataFrame to a DataFrame; the row-level views carry two
helper columns, ``_ms`` (signed duration in milliseconds) and ``_rate``
(nano-dollars per minute), that the aggregates use for exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.config import NATIVE_LABELS, NATIVE_RATES, AccountLabels, RateCard
from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.functions.rates import account_label, rate_nanos, rate_per_minute


def multi_account_contacts(native: DataFrame, labels: AccountLabels = NATIVE_LABELS) -> DataFrame:
    """Finished contacts, labelled by account, with epoch times as timestamps.

    Rows without a disconnect time are dropped; repeated rows stay.  Times are
    read as epoch milliseconds whatever their size.
    """
    return (native
            .where(F.col("disconnect_timestamp").isNotNull())
            .select(
                "account_id",
                account_label(labels, "account_id").alias("account_name"),
                "contact_id", "instance_arn",
                t.millis_to_timestamp("initiation_timestamp").alias("initiation_timestamp"),
                t.millis_to_timestamp("disconnect_timestamp").alias("disconnect_timestamp"),
                "initiation_method", "channel", "queue_name", "agent_username"))


def cost_per_call_analysis(contacts: DataFrame, card: RateCard = NATIVE_RATES) -> DataFrame:
    """Price each finished contact: minutes times its account's rate.

    Negative durations stay negative; a NULL start gives NULL minutes and cost.
    """
    ms = t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")
    return (contacts
            .select("*", ms.alias("_ms"), rate_nanos(card, "account_id").alias("_rate"))
            .select(
                "account_id", "account_name", "contact_id", "instance_arn",
                "initiation_timestamp", "disconnect_timestamp",
                money.minutes("_ms").alias("duration_minutes"),
                rate_per_minute(card, "account_id").alias("rate_per_minute"),
                money.cost("_ms", "_rate").alias("cost_per_call"),
                "queue_name", "agent_username", "channel", "_ms", "_rate"))


def daily_cost_summary(priced: DataFrame) -> DataFrame:
    """Contacts, agents, minutes and cost per account and UTC start date."""
    return (priced
            .groupBy("account_id", "account_name", t.utc_date("initiation_timestamp").alias("call_date"))
            .agg(F.count(F.lit(1)).alias("total_calls"),
                 F.count_distinct("agent_username").alias("active_agents"),
                 money.sum_minutes("_ms").alias("total_minutes"),
                 money.sum_cost("_ms", "_rate").alias("total_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost_per_call"),
                 money.avg_minutes("_ms").alias("avg_duration_minutes"))
            .orderBy(F.desc_nulls_last("call_date"), F.asc_nulls_last("account_id")))


def executive_monthly_summary(priced: DataFrame) -> DataFrame:
    """Calls, agents, queues and cost per account and UTC start month."""
    return (priced
            .groupBy("account_id", "account_name", t.month_start("initiation_timestamp").alias("month_year"))
            .agg(F.count(F.lit(1)).alias("total_calls"),
                 F.count_distinct("agent_username").alias("unique_agents"),
                 F.count_distinct("queue_name").alias("active_queues"),
                 money.sum_cost("_ms", "_rate").alias("monthly_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost_per_call"),
                 money.sum_minutes("_ms").alias("total_minutes"))
            .orderBy(F.desc_nulls_last("month_year"), F.asc_nulls_last("account_id")))


def agent_performance_multi_account(priced: DataFrame, min_contacts: int = 5) -> DataFrame:
    """Per agent and account: contacts, handle time, cost and queue spread,
    for agents with at least ``min_contacts`` rows (a NULL agent is a group)."""
    day = t.utc_date("initiation_timestamp")
    return (priced
            .groupBy("account_id", "account_name", "agent_username")
            .agg(F.count(F.lit(1)).alias("total_contacts"),
                 money.avg_minutes("_ms").alias("avg_interaction_time"),
                 money.sum_cost("_ms", "_rate").alias("total_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost_per_call"),
                 F.count_distinct("queue_name").alias("queues_handled"),
                 F.min(day).alias("first_contact_date"),
                 F.max(day).alias("last_contact_date"))
            .where(F.col("total_contacts") >= min_contacts)
            .orderBy(F.desc("total_contacts"), "account_id", "account_name", "agent_username"))


def queue_performance_multi_account(priced: DataFrame) -> DataFrame:
    """Per queue and account: contacts, agents, handle time and cost."""
    return (priced
            .groupBy("account_id", "account_name", "queue_name")
            .agg(F.count(F.lit(1)).alias("total_contacts"),
                 F.count_distinct("agent_username").alias("agents_assigned"),
                 money.avg_minutes("_ms").alias("avg_handle_time"),
                 money.sum_cost("_ms", "_rate").alias("queue_total_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost_per_contact"))
            .orderBy(F.desc("total_contacts"), "account_id", "account_name", "queue_name"))


def hourly_volume_analysis(priced: DataFrame) -> DataFrame:
    """Contacts, average duration and cost per account, UTC date and hour."""
    return (priced
            .groupBy("account_id", "account_name",
                     t.utc_hour("initiation_timestamp").alias("call_hour"),
                     t.utc_date("initiation_timestamp").alias("call_date"))
            .agg(F.count(F.lit(1)).alias("contact_count"),
                 money.avg_minutes("_ms").alias("avg_duration"),
                 money.sum_cost("_ms", "_rate").alias("hourly_cost"))
            .orderBy(F.desc_nulls_last("call_date"), F.asc_nulls_last("call_hour"),
                     F.asc_nulls_last("account_id"), F.asc_nulls_last("account_name")))


def _comparison_measures():
    day = t.utc_date("initiation_timestamp")
    return [
        F.count(F.lit(1)).alias("total_calls"),
        F.count_distinct("agent_username").alias("total_agents"),
        money.sum_cost("_ms", "_rate").alias("total_cost"),
        money.avg_cost("_ms", "_rate").alias("avg_cost_per_call"),
        F.min(day).alias("earliest_call"),
        F.max(day).alias("latest_call"),
    ]


def cross_account_comparison(priced: DataFrame) -> DataFrame:
    """A grand-total row over all accounts stacked on one row per account.

    The total row exists even on empty input (a global aggregate always yields
    one row).  Per-account rows are keyed by (name, ID), so several can read
    the fallback label.  ``_account_id`` keeps each row's account for
    reconciliation; it is NULL on the total row, where ``_grain`` is 'total'.
    """
    measures = ["total_calls", "total_agents", "total_cost", "avg_cost_per_call",
                "earliest_call", "latest_call"]
    total = (priced.agg(F.count_distinct("account_id").alias("active_accounts"), *_comparison_measures())
             .select(F.lit("All Accounts").alias("comparison_type"), "total_calls", "active_accounts",
                     *measures[1:], F.lit(None).cast("string").alias("_account_id"),
                     F.lit("total").alias("_grain")))
    per_account = (priced.groupBy("account_name", "account_id")
                   .agg(*_comparison_measures())
                   .select(F.col("account_name").alias("comparison_type"), "total_calls",
                           F.lit(1).cast("long").alias("active_accounts"), *measures[1:],
                           F.col("account_id").alias("_account_id"), F.lit("account").alias("_grain")))
    return (total.unionByName(per_account)
            .orderBy(F.asc_nulls_last("comparison_type"), F.desc("_grain"),
                     F.asc_nulls_last("_account_id")))


def check_account_counts(contacts: DataFrame) -> DataFrame:
    """Finished contacts per account ID and label."""
    return contacts.groupBy("account_id", "account_name").agg(F.count(F.lit(1)).alias("record_count"))


def check_costs(priced: DataFrame) -> DataFrame:
    """Contacts, average cost (4 places) and total cost (2 places) per label.

    Rounding is half away from zero on the exact value of the average or sum.
    """
    units = money.sum_units("_ms", "_rate")
    priced_rows = F.count(money.cost_units("_ms", "_rate"))
    avg_4dp = money.round_half_away(units, priced_rows.cast("decimal(20,0)") * F.lit(6_000_000_000)).cast("double") / F.lit(1e4)
    total_2dp = money.round_half_away(units, F.lit(600_000_000_000)).cast("double") / F.lit(1e2)
    return (priced.groupBy("account_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 avg_4dp.alias("avg_cost"),
                 total_2dp.alias("total_cost")))


def check_date_range(contacts: DataFrame) -> DataFrame:
    """Earliest and latest start date and the number of finished contacts;
    always exactly one row."""
    day = t.utc_date("initiation_timestamp")
    return contacts.agg(F.min(day).alias("earliest_date"), F.max(day).alias("latest_date"),
                        F.count(F.lit(1)).alias("total_records"))


def cost_rollup_consistency(priced: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Check per account that hourly, daily, monthly and overall totals agree.

    Each grain is aggregated from the priced contacts by its own report; the
    report rows (far fewer than contacts) are stacked and summed per account
    in one small aggregation, where a NULL account is a group like any other.
    The four totals must all be NULL, or all be set and agree within a
    relative ``tolerance``.
    """
    def part(report: DataFrame, measure: str, slot: int) -> DataFrame:
        cols = [F.lit(None).cast("double")] * 4
        cols[slot] = F.col(measure).cast("double")
        return report.select(F.col("account_id"), *[c.alias(f"t{i}") for i, c in enumerate(cols)])

    overall = (cross_account_comparison(priced).where(F.col("_grain") == "account")
               .withColumnRenamed("_account_id", "account_id"))
    stacked = (part(hourly_volume_analysis(priced), "hourly_cost", 0)
               .unionByName(part(daily_cost_summary(priced), "total_cost", 1))
               .unionByName(part(executive_monthly_summary(priced), "monthly_cost", 2))
               .unionByName(part(overall, "total_cost", 3)))
    names = ["hourly_total", "daily_total", "monthly_total", "overall_total"]
    totals = stacked.groupBy("account_id").agg(*[F.sum(f"t{i}").alias(n) for i, n in enumerate(names)])
    cols = [F.col(n) for n in names]
    nulls = sum(c.isNull().cast("int") for c in cols)
    spread = F.greatest(*cols) - F.least(*cols)
    close = spread <= F.lit(tolerance) * F.greatest(*[F.abs(c) for c in cols])
    consistent = F.when(nulls == 4, F.lit(True)).when(nulls == 0, close).otherwise(F.lit(False))
    return totals.select("account_id", *names, consistent.alias("consistent"))
