"""How long agents take compared with their colleagues, and how many of them a queue needs.

Both reports start from the latest version of every contact, so repeated and
superseded deliveries change nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.operators.versions import latest_versions

HANDLING_PARTS = ["agent_interaction_duration_ms", "agent_customer_hold_duration_ms", "agent_after_contact_work_duration_ms"]
SLOT_SECONDS = 1800


def handling_millis() -> Column:
    """Talk, hold and after-contact work of a contact; NULL if it has no talk time."""
    talk, *others = HANDLING_PARTS
    return sum((F.coalesce(part, F.lit(0)) for part in others), F.col(talk))


def agent_peer_benchmark(records: DataFrame) -> DataFrame:
    """Each agent's handling time beside what colleagues need for the same mix of queues and channels.

    A contact is expected to take as long as the average contact of all other agents in its account,
    queue and channel.  Contacts that no colleague can be compared on are left out.  Times are added up
    for each agent and segment first, so a busy queue or a shared login is never gathered in one task.
    """
    segment = ["aws_account_id", "queue_name", "channel"]
    current = latest_versions(records.select("contact_id", "last_update_timestamp", "agent_username", *segment, *HANDLING_PARTS))
    own = (current.withColumn("ms", handling_millis()).where("agent_username IS NOT NULL AND ms IS NOT NULL")
           .groupBy(*segment, "agent_username").agg(F.count("*").alias("contacts"), F.sum("ms").alias("ms")))
    everyone = Window.partitionBy(*segment)
    compared = (own.withColumns({"others": F.sum("contacts").over(everyone) - F.col("contacts"),
                                 "others_ms": F.sum("ms").over(everyone) - F.col("ms")})
                .where("others > 0").withColumn("expected_ms", F.col("contacts") * (F.col("others_ms") / F.col("others"))))
    return (compared.groupBy("aws_account_id", "agent_username")
            .agg(F.sum("contacts").alias("contacts"), (F.sum("ms") / money.MS_PER_MINUTE).alias("handling_minutes"),
                 (F.sum("expected_ms") / money.MS_PER_MINUTE).alias("expected_minutes"))
            .withColumn("handling_index", F.try_divide(100 * F.col("handling_minutes"), F.col("expected_minutes"))))


def agents_needed(load: Column, handling_seconds: Column, share: float, within_seconds: int) -> Column:
    """Fewest agents that answer ``share`` of calls within ``within_seconds`` by the Erlang C formula.

    ``load`` is the average number of calls in progress.  Agents are added one by one, which turns the
    chance that all are busy into that of one agent more without any factorial.  Even if every caller
    had to wait, the last number tried would be enough.
    """
    enough = F.ceil(load + handling_seconds * (math.log(1 / (1 - share)) / within_seconds)) + 1

    def add_agent(state: Column, following: Column) -> Column:
        agents, busy = following - 1, state["busy"]
        waits = agents * busy / (agents - load * (1 - busy))
        answered = 1 - waits * F.exp(-within_seconds * (agents - load) / handling_seconds)
        return F.struct((load * busy / (following + load * busy)).alias("busy"),
                        F.coalesce(state["needed"], F.when((agents > load) & (answered >= share), agents)).alias("needed"))

    none = F.struct(F.lit(1.0).alias("busy"), F.lit(None).cast("long").alias("needed"))
    return F.when(handling_seconds > 0, F.reduce(F.sequence(F.lit(1).cast("long"), enough + 1), none, add_agent, lambda state: state["needed"]))


def queue_staffing_need(records: DataFrame, share: float = 0.8, within_seconds: int = 20) -> DataFrame:
    """Per account, queue and UTC half-hour: voice contacts, the agents who took them, their average
    handling time, and the agents needed to answer ``share`` of them within ``within_seconds``.

    Without any handling time above 0 the need is NULL.
    """
    current = latest_versions(records.select("contact_id", "last_update_timestamp", "aws_account_id", "queue_name", "channel",
                                             "initiation_timestamp", "agent_username", *HANDLING_PARTS))
    start = t.epoch_micros("initiation_timestamp")
    slot = ["aws_account_id", "queue_name", "slot_start"]
    calls = (current.where("channel = 'VOICE' AND queue_name IS NOT NULL AND initiation_timestamp IS NOT NULL")
             .withColumns({"slot_start": F.timestamp_micros(start - F.pmod(start, F.lit(SLOT_SECONDS * 1_000_000))), "ms": handling_millis()}))
    # Grouped by agent first, so that counting distinct agents needs no copy of the calls.
    slots = (calls.groupBy(*slot, "agent_username").agg(F.count("*").alias("contacts"), F.count("ms").alias("timed"), F.sum("ms").alias("ms"))
             .groupBy(*slot).agg(F.sum("contacts").alias("contacts"), F.count("agent_username").alias("agents_active"),
                                 F.try_divide(F.sum("ms"), F.sum("timed") * 1000).alias("handling_seconds")))
    load = F.col("contacts") * F.col("handling_seconds") / SLOT_SECONDS
    return slots.withColumn("agents_needed", agents_needed(load, F.col("handling_seconds"), share, within_seconds))
