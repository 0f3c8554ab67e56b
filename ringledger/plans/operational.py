"""Reports over the operational contact feed.

The feed carries queue, agent and hold durations in milliseconds.  Contacts
are priced by ordered rules (an instance-name rule beats an account rule);
contacts without an end time keep a NULL cost.  Contact totals are distinct
``contact_id`` counts, while every other measure uses all rows, repeated
deliveries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.config import OPERATIONAL_RATES, RateCard
from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.functions.rates import matched_rule, rate_nanos, rate_per_minute
from ringledger.schemas import OPERATIONAL_COLUMNS


def contact_record_operational(records: DataFrame, card: RateCard = OPERATIONAL_RATES) -> DataFrame:
    """Every record with minute conversions and a rule-based cost.

    Adds the ``_min`` conversions of the queue, talk and after-work durations,
    ``total_duration_ms`` (signed, times truncated to the millisecond),
    ``total_duration_min``, ``cost_per_call`` and the ``connect_instance`` /
    ``billing_account`` aliases.  Helper columns ``_ms`` and ``_rate`` carry
    the exact duration and rate.
    """
    ms = t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")
    rate = rate_nanos(card, "aws_account_id", "instance_id")
    return (records
            .select(*OPERATIONAL_COLUMNS, ms.alias("_ms"), rate.alias("_rate"))
            .select(*OPERATIONAL_COLUMNS,
                    money.minutes("queue_duration_ms").alias("queue_duration_min"),
                    money.minutes("agent_interaction_duration_ms").alias("agent_interaction_duration_min"),
                    money.minutes("agent_after_contact_work_duration_ms").alias(
                        "agent_after_contact_work_duration_min"),
                    F.col("_ms").alias("total_duration_ms"),
                    money.minutes("_ms").alias("total_duration_min"),
                    money.cost("_ms", "_rate").alias("cost_per_call"),
                    F.col("instance_id").alias("connect_instance"),
                    F.col("aws_account_id").alias("billing_account"),
                    "_ms", "_rate"))


def agent_performance_metrics(ops: DataFrame) -> DataFrame:
    """Per agent and account: distinct contacts and talk, after-work, hold,
    duration and cost averages over all of the agent's rows."""
    return (ops.where(F.col("agent_username").isNotNull())
            .groupBy("agent_username", "aws_account_id")
            .agg(F.count_distinct("contact_id").alias("total_contacts"),
                 money.avg_minutes("agent_interaction_duration_ms").alias("avg_interaction_time"),
                 money.avg_minutes("agent_after_contact_work_duration_ms").alias("avg_after_work_time"),
                 money.avg_long("agent_number_of_holds").alias("avg_holds_per_call"),
                 money.avg_minutes("_ms").alias("avg_total_duration"),
                 money.sum_cost("_ms", "_rate").alias("total_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost_per_call")))


def queue_performance_metrics(ops: DataFrame) -> DataFrame:
    """Per queue and account: distinct contacts, queue wait, duration,
    disconnect counts and cost."""
    reason = F.col("disconnect_reason")
    return (ops.where(F.col("queue_name").isNotNull())
            .groupBy("queue_name", "aws_account_id")
            .agg(F.count_distinct("contact_id").alias("total_contacts"),
                 money.avg_minutes("queue_duration_ms").alias("avg_queue_time"),
                 money.avg_minutes("_ms").alias("avg_total_duration"),
                 F.count_if(reason == "CUSTOMER_DISCONNECT").alias("customer_disconnects"),
                 F.count_if(reason == "AGENT_DISCONNECT").alias("agent_disconnects"),
                 money.sum_cost("_ms", "_rate").alias("total_queue_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost_per_call")))


def executive_summary_daily(ops: DataFrame) -> DataFrame:
    """Daily per-account distinct contacts, agents and queues, durations,
    cost and exact-match channel counts."""
    return (ops.groupBy("aws_account_id", t.utc_date("initiation_timestamp").alias("call_date"))
            .agg(F.count_distinct("contact_id").alias("total_contacts"),
                 F.count_distinct("agent_username").alias("active_agents"),
                 F.count_distinct("queue_name").alias("active_queues"),
                 money.avg_minutes("_ms").alias("avg_call_duration"),
                 money.avg_minutes("queue_duration_ms").alias("avg_queue_time"),
                 money.sum_cost("_ms", "_rate").alias("daily_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost_per_call"),
                 F.count_if(F.col("channel") == "VOICE").alias("voice_calls"),
                 F.count_if(F.col("channel") == "CHAT").alias("chat_contacts")))


def operational_dashboard(ops: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Operational grid of the last ``days`` days by date, hour, account,
    channel, queue and agent.

    Keeps starts at or after midnight of ``as_of - days`` with no upper bound.
    """
    return (ops.where(F.col("initiation_timestamp") >= t.look_back_start(as_of, days))
            .groupBy(t.utc_date("initiation_timestamp").alias("call_date"),
                     t.utc_hour("initiation_timestamp").alias("call_hour"),
                     "aws_account_id", "channel", "queue_name", "agent_username")
            .agg(F.count_distinct("contact_id").alias("contact_count"),
                 money.avg_minutes("_ms").alias("avg_duration"),
                 money.avg_minutes("queue_duration_ms").alias("avg_queue_time"),
                 money.avg_minutes("agent_interaction_duration_ms").alias("avg_talk_time"),
                 money.sum_cost("_ms", "_rate").alias("total_cost"),
                 money.avg_cost("_ms", "_rate").alias("avg_cost"),
                 F.count_if(F.col("disconnect_reason") == "CUSTOMER_DISCONNECT").alias("customer_hangups"),
                 money.avg_long("agent_number_of_holds").alias("avg_holds")))


def sentiment_analysis(ops: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Contact rows paired with their sentiment rows that carry a customer score.

    An inner equi-join on ``contact_id``: repeats on either side multiply.
    Sentiment grows with the feed, so no side is broadcast by hint; the
    optimizer picks the strategy from sizes at run time.
    """
    scored = (sentiment.where(F.col("sentiment_overall_score_customer").isNotNull())
              .select(F.col("contact_id").alias("_sid"), "sentiment_overall_score_customer",
                      "sentiment_overall_score_agent", "total_conversation_duration_ms"))
    contacts = ops.select("aws_account_id", "contact_id", "agent_username", "queue_name",
                          t.utc_date("initiation_timestamp").alias("call_date"),
                          "cost_per_call", "_ms", "_rate")
    return (contacts.join(scored, contacts.contact_id == scored._sid, "inner")
            .select("aws_account_id", "contact_id", "agent_username", "queue_name", "call_date",
                    "sentiment_overall_score_customer", "sentiment_overall_score_agent",
                    money.minutes("total_conversation_duration_ms").alias("conversation_duration_min"),
                    "cost_per_call", "_ms", "_rate",
                    F.col("total_conversation_duration_ms").alias("_conv_ms")))


def instance_cost_summary(ops: DataFrame) -> DataFrame:
    """Daily cost, calls, channel costs and minutes per instance and account.

    Voice and chat costs count other rows as zero, so they are 0 without such
    rows and NULL only when every row is of that channel and unpriced.
    Helper columns keep the exact unit sums for the account roll-up.
    """
    units = money.cost_units("_ms", "_rate")
    channel = F.col("channel")
    summary = (ops.groupBy("connect_instance", "billing_account",
                           t.utc_date("initiation_timestamp").alias("cost_date"))
               .agg(F.count_distinct("contact_id").alias("total_calls"),
                    money.exact_sum(units).alias("_units"),
                    F.count(units).alias("_priced"),
                    money.exact_sum(F.when(channel == "VOICE", units).otherwise(F.lit(0))).alias("_voice_units"),
                    money.exact_sum(F.when(channel == "CHAT", units).otherwise(F.lit(0))).alias("_chat_units"),
                    money.sum_minutes("_ms").alias("total_minutes"),
                    money.avg_minutes("_ms").alias("avg_call_duration")))
    scale = F.lit(money.UNITS_PER_DOLLAR)
    return summary.select(
        "connect_instance", "billing_account", "cost_date", "total_calls",
        (F.col("_units").cast("double") / scale).alias("daily_instance_cost"),
        (F.try_divide(F.col("_units").cast("double"), F.col("_priced")) / scale).alias("avg_cost_per_call"),
        (F.col("_voice_units").cast("double") / scale).alias("voice_cost"),
        (F.col("_chat_units").cast("double") / scale).alias("chat_cost"),
        "total_minutes", "avg_call_duration",
        "_units", "_voice_units", "_chat_units")


def multi_account_cost_rollup(instances: DataFrame) -> DataFrame:
    """Roll instance-day summaries up to account-day.

    Costs are re-summed from exact units; the average cost per call is the
    plain, unweighted average of the instance averages.
    """
    scale = F.lit(money.UNITS_PER_DOLLAR)
    return (instances.groupBy("billing_account", "cost_date")
            .agg(F.count_distinct("connect_instance").alias("active_instances"),
                 (F.sum("_units").cast("double") / scale).alias("account_daily_cost"),
                 F.sum("total_calls").alias("account_total_calls"),
                 F.avg("avg_cost_per_call").alias("account_avg_cost_per_call"),
                 (F.sum("_voice_units").cast("double") / scale).alias("account_voice_cost"),
                 (F.sum("_chat_units").cast("double") / scale).alias("account_chat_cost")))


def sentiment_by_agent(pairs: DataFrame) -> DataFrame:
    """Sentiment, conversation minutes and cost per account and agent."""
    return (pairs.groupBy("aws_account_id", "agent_username")
            .agg(F.count_distinct("contact_id").alias("scored_contacts"),
                 F.count(F.lit(1)).alias("scored_rows"),
                 money.avg_fixed_point("sentiment_overall_score_customer").alias("avg_customer_score"),
                 money.avg_fixed_point("sentiment_overall_score_agent").alias("avg_agent_score"),
                 money.sum_minutes("_conv_ms").alias("conversation_minutes"),
                 money.sum_cost("_ms", "_rate").alias("total_cost")))


def sentiment_daily_trend(pairs: DataFrame) -> DataFrame:
    """Daily sentiment per account and the share of negative customer scores."""
    negative = F.count_if(F.col("sentiment_overall_score_customer") < 0)
    rows = F.count(F.lit(1))
    return (pairs.groupBy("aws_account_id", "call_date")
            .agg(rows.alias("scored_rows"),
                 F.count_distinct("contact_id").alias("scored_contacts"),
                 money.avg_fixed_point("sentiment_overall_score_customer").alias("avg_customer_score"),
                 money.avg_fixed_point("sentiment_overall_score_agent").alias("avg_agent_score"),
                 (F.lit(100) * negative / rows).alias("negative_pct")))


def sentiment_coverage(records: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Share of each account-day's distinct contacts with a customer score.

    Both sides are reduced to distinct IDs before the join, so repeated rows
    change nothing and the shuffle carries one row per contact.
    """
    scored = (sentiment.where(F.col("sentiment_overall_score_customer").isNotNull())
              .select(F.col("contact_id").alias("_sid")).distinct()
              .select("_sid", F.lit(True).alias("_scored")))
    contacts = (records.select("aws_account_id", t.utc_date("initiation_timestamp").alias("call_date"),
                               "contact_id").distinct())
    return (contacts.join(scored, contacts.contact_id == scored._sid, "left")
            .groupBy("aws_account_id", "call_date")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.count_if(F.col("_scored")).alias("scored_contacts"))
            .select("aws_account_id", "call_date", "contacts", "scored_contacts",
                    (F.lit(100) * F.col("scored_contacts") / F.col("contacts")).alias("coverage_pct")))


def agent_daily_workload(ops: DataFrame) -> DataFrame:
    """Per account, agent and day: contacts, rows, talk, hold and
    after-contact-work minutes and holds."""
    return (ops.where(F.col("agent_username").isNotNull())
            .groupBy("aws_account_id", "agent_username",
                     t.utc_date("initiation_timestamp").alias("work_date"))
            .agg(F.count_distinct("contact_id").alias("contacts"),
                 F.count(F.lit(1)).alias("rows"),
                 money.sum_minutes("agent_interaction_duration_ms").alias("talk_minutes"),
                 money.sum_minutes("agent_customer_hold_duration_ms").alias("hold_minutes"),
                 money.sum_minutes("agent_after_contact_work_duration_ms").alias("acw_minutes"),
                 F.sum("agent_number_of_holds").alias("holds")))


def approx_active_agents_daily(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct agents and contacts per account and day.

    Each group keeps a fixed-size HyperLogLog sketch (``2**lg_config_k``
    registers, relative standard error about ``1.04 / 2**(lg_config_k/2)``,
    0.8 % at the default) that merges map-side, so no group ever gathers its
    values in one place.  Small groups stay in the sketch's exact list mode.
    The exact row count comes alongside.
    """
    def approx(c: str) -> F.Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).cast("double")

    return (records.groupBy("aws_account_id", t.utc_date("initiation_timestamp").alias("call_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 approx("agent_username").alias("approx_agents"),
                 approx("contact_id").alias("approx_contacts")))


def approx_handle_time_quantiles(ops: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile duration per queue and account.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    ``1 / accuracy``), merged across partitions.
    """
    minutes = F.col("total_duration_min")
    return (ops.where(F.col("queue_name").isNotNull() & minutes.isNotNull())
            .groupBy("queue_name", "aws_account_id")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.percentile_approx(minutes, 0.5, accuracy).alias("p50_minutes"),
                 F.percentile_approx(minutes, 0.9, accuracy).alias("p90_minutes")))


def rate_rule_coverage(ops: DataFrame, card: RateCard = OPERATIONAL_RATES) -> DataFrame:
    """Which rate rule priced each instance and account, with volumes and cost."""
    rule = matched_rule(card, "billing_account", "connect_instance")
    rate = rate_per_minute(card, "billing_account", "connect_instance")
    return (ops.groupBy("connect_instance", "billing_account", rule.alias("matched_rule"))
            .agg(F.max(rate).alias("rate_per_minute"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count("cost_per_call").alias("priced_rows"),
                 money.sum_minutes("_ms").alias("total_minutes"),
                 money.sum_cost("_ms", "_rate").alias("total_cost")))


def late_arrival_report(records: DataFrame, late_after_minutes: int = 1440) -> DataFrame:
    """Delivery delay per account: rows, late rows, their share, average and
    maximum delay in minutes.

    The delay runs from the end of the contact (or its start when it has no
    end) to the delivery of the record, in microseconds.
    """
    ref = F.coalesce(F.col("disconnect_timestamp"), F.col("initiation_timestamp"))
    delay_us = t.epoch_micros("last_update_timestamp") - t.epoch_micros(ref)
    late_us = late_after_minutes * 60_000_000
    rows = F.count(F.lit(1))
    late = F.count_if(F.col("_delay_us") > late_us)
    return (records.select("aws_account_id", delay_us.alias("_delay_us"))
            .groupBy("aws_account_id")
            .agg(rows.alias("rows"), late.alias("late_rows"),
                 (F.lit(100) * late / rows).alias("late_pct"),
                 (F.try_divide(money.sum_exact("_delay_us").cast("double"), F.count("_delay_us"))
                  / F.lit(6e7)).alias("avg_delay_minutes"),
                 (F.max("_delay_us") / F.lit(6e7)).alias("max_delay_minutes")))


def check_raw_account_counts(records: DataFrame) -> DataFrame:
    """Raw record rows per account ID, finished or not, repeats included."""
    return records.groupBy("aws_account_id").agg(F.count(F.lit(1)).alias("record_count"))


def check_row_count(records: DataFrame) -> DataFrame:
    """Number of rows in the feed; one row even for an empty table."""
    return records.agg(F.count(F.lit(1)).alias("record_count"))



def queue_abandonment_report(ops: DataFrame) -> DataFrame:
    """Per account, queue and UTC start date: contacts that reached the queue,
    those that ended without ever reaching an agent, their share, and how
    long the abandoned ones waited.

    All deliveries of a contact are taken together: it is abandoned when one
    has an end time and none an agent-connected time.  Its wait is the longest
    queue duration delivered.
    """
    contacts = (ops.where(F.col("queue_name").isNotNull())
                .groupBy("aws_account_id", "queue_name", t.utc_date("initiation_timestamp").alias("call_date"), "contact_id")
                .agg(F.count("disconnect_timestamp").alias("ends"), F.max("queue_duration_ms").alias("wait_ms"),
                     F.count("agent_connected_to_agent_timestamp").alias("answers")))
    abandoned = (F.col("ends") > 0) & (F.col("answers") == 0)
    summary = (contacts.groupBy("aws_account_id", "queue_name", "call_date")
               .agg(F.count("*").alias("queued_contacts"), F.count_if(abandoned).alias("abandoned_contacts"),
                    money.avg_minutes(F.when(abandoned, F.col("wait_ms"))).alias("avg_abandoned_wait_minutes")))
    return summary.select("aws_account_id", "queue_name", "call_date", "queued_contacts", "abandoned_contacts",
                          (F.lit(100) * F.col("abandoned_contacts") / F.col("queued_contacts"))
                          .alias("abandon_rate_pct"),
                          "avg_abandoned_wait_minutes")


def queue_service_level(ops: DataFrame, answer_within_seconds: int = 20) -> DataFrame:
    """Per account, queue and UTC start date: contacts that reached the queue,
    those answered by an agent within ``answer_within_seconds`` of queue
    time, and that share (the service level), plus the average queue wait
    of answered contacts.

    A contact counts as answered in time when one of its rows has an
    agent-connected time and a queue duration at or under the threshold.
    """
    in_time = (F.col("agent_connected_to_agent_timestamp").isNotNull()
               & (F.col("queue_duration_ms") <= answer_within_seconds * 1000))
    answered_wait = F.when(F.col("agent_connected_to_agent_timestamp").isNotNull(), F.col("queue_duration_ms"))
    summary = (ops.where(F.col("queue_name").isNotNull())
               .groupBy("aws_account_id", "queue_name", t.utc_date("initiation_timestamp").alias("call_date"))
               .agg(F.count_distinct("contact_id").alias("queued_contacts"),
                    F.count_distinct(F.when(in_time, F.col("contact_id"))).alias("answered_in_time"),
                    money.avg_minutes(answered_wait).alias("avg_answer_wait_minutes")))
    return summary.select("aws_account_id", "queue_name", "call_date", "queued_contacts", "answered_in_time",
                          (F.lit(100) * F.col("answered_in_time") / F.col("queued_contacts"))
                          .alias("service_level_pct"),
                          "avg_answer_wait_minutes")
