"""Reports priced from the account configuration, and their demo variant.

The configured family takes each account's name and per-minute rate from the
account table (``Unknown`` and 0.02 for any other account), keeps only
contacts that started in the look-back window, and counts an unfinished
contact as zero minutes and zero cost.  The demo variant uses fixed rates and
lower-case labels, and leaves an unfinished contact's cost NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.config import DEMO_LABELS, DEMO_RATES, AccountLabels, RateCard
from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.functions.rates import account_label, rate_nanos, rate_per_minute
from ringledger.operators.pricing import AccountRates, apply_account_rates

ANALYSIS_COLUMNS = [
    "contact_id", "aws_account_id", "account_name", "cost_per_minute", "call_date", "channel",
    "queue_name", "agent_username", "disconnect_reason", "call_duration_minutes", "total_cost",
    "initiation_timestamp", "disconnect_timestamp",
]


def _recent(contacts: DataFrame, as_of: str, days: int) -> DataFrame:
    # A NULL start fails the comparison, so it is dropped too.
    return contacts.where(F.col("initiation_timestamp") >= t.look_back_start(as_of, days))


def _analysis(priced: DataFrame, on_missing_end: str) -> DataFrame:
    ms = t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")
    if on_missing_end == "zero":
        ms = F.when(F.col("disconnect_timestamp").isNull(), F.lit(0).cast("long")).otherwise(ms)
    return (priced.withColumn("_ms", ms)
            .select("contact_id", "aws_account_id", "account_name", "cost_per_minute",
                    t.utc_date("initiation_timestamp").alias("call_date"), "channel", "queue_name",
                    "agent_username", "disconnect_reason",
                    money.minutes("_ms").alias("call_duration_minutes"),
                    money.cost("_ms", "_rate").alias("total_cost"),
                    "initiation_timestamp", "disconnect_timestamp", "_ms", "_rate"))


def multi_account_cost_analysis(records: DataFrame, rates: AccountRates, as_of: str,
                                days: int = 30) -> DataFrame:
    """Contacts of the last ``days`` days priced from the account configuration.

    An unfinished contact counts as zero minutes and zero cost.
    """
    return _analysis(apply_account_rates(_recent(records, as_of, days), rates), "zero")


def demo_cost_analysis(demo: DataFrame, as_of: str, days: int = 30,
                       labels: AccountLabels = DEMO_LABELS, card: RateCard = DEMO_RATES) -> DataFrame:
    """Demo contacts of the last ``days`` days priced at fixed demo rates.

    An unfinished contact keeps NULL minutes and cost.
    """
    labelled = _recent(demo, as_of, days).select(
        "*", account_label(labels, "aws_account_id").alias("account_name"),
        rate_per_minute(card, "aws_account_id").alias("cost_per_minute"),
        rate_nanos(card, "aws_account_id").alias("_rate"))
    return _analysis(labelled, card.on_missing_end)


def executive_summary_monthly(analysis: DataFrame) -> DataFrame:
    """Monthly calls, minutes, cost and disconnect rates per account.

    The average cost divides by the priced rows: with zero-cost unfinished
    contacts that is every row, with NULL-cost ones it skips them.  Rates are
    percentages of all rows rounded half up to 2 decimals.
    """
    reason = F.col("disconnect_reason")
    customer = F.count_if(reason == "CUSTOMER_DISCONNECT")
    agent = F.count_if(reason == "AGENT_DISCONNECT")
    return (analysis.groupBy("account_name", "aws_account_id", t.month_start("call_date").alias("month_year"))
            .agg(F.count(F.lit(1)).alias("monthly_calls"),
                 money.sum_minutes("_ms").alias("monthly_agent_minutes"),
                 money.sum_cost("_ms", "_rate").alias("monthly_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost_per_call"),
                 customer.alias("customer_disconnects"),
                 agent.alias("agent_disconnects"))
            .select("*",
                    money.percent_2dp("customer_disconnects", "monthly_calls").alias("customer_disconnect_rate"),
                    money.percent_2dp("agent_disconnects", "monthly_calls").alias("agent_disconnect_rate"))
            .orderBy(F.desc_nulls_last("month_year"), F.desc_nulls_last("monthly_cost"),
                     F.asc_nulls_last("account_name"), F.asc_nulls_last("aws_account_id")))


def demo_executive_summary(demo_analysis: DataFrame) -> DataFrame:
    """The monthly executive summary over priced demo contacts."""
    return executive_summary_monthly(demo_analysis)


def check_account_coverage(demo: DataFrame) -> DataFrame:
    """Demo rows and first and last start time per account."""
    return (demo.groupBy("aws_account_id")
            .agg(F.count(F.lit(1)).alias("call_count"),
                 F.min("initiation_timestamp").alias("earliest_call"),
                 F.max("initiation_timestamp").alias("latest_call")))


def preview_costs(demo_analysis: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` priced demo rows by start time, then contact ID.

    Planned as a top-k (each partition keeps its best ``n``), never a full sort.
    """
    return demo_analysis.orderBy(F.asc_nulls_last("initiation_timestamp"),
                                 F.asc_nulls_last("contact_id")).limit(n)
