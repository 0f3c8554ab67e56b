"""Callers who had to call again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.config import OPERATIONAL_RATES, RateCard
from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.functions.rates import rate_nanos
from ringledger.operators.versions import latest_versions

CALLER = ["aws_account_id", "customer_endpoint_address"]


def with_next_contact(contacts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``next``: the contact (``start``, ``contact_id``, ``units``) that starts next after a row's own
    ``start`` among those with equal ``keys``, where NULL equals NULL.  Ties go to the smallest ID.

    Contacts are put in order within a day, and the last ones of a day are followed by the first
    contact of the next day that has any.  So a number that calls all the time is spread over many tasks.
    """
    contacts = contacts.withColumn("day", F.floor(F.col("start") / 86_400_000_000))
    contact = F.struct("start", "contact_id", "units")
    firsts = contacts.groupBy(*keys, "day").agg(F.min(contact).alias("first"))
    later = firsts.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("day").alias("_day"),
                          F.lead("first").over(Window.partitionBy(*keys).orderBy("day")).alias("later"))
    # Latest first, so that the rows before a row in this order are those that start after it.
    latest_first = Window.partitionBy(*keys, "day").orderBy(F.desc("start"), F.desc("contact_id"))
    first_of_start = ~F.lead("start").over(latest_first).eqNullSafe(F.col("start"))
    marked = contacts.withColumn("mark", F.when(first_of_start, contact))
    same_day = F.last("mark", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    on = F.col("day") == F.col("_day")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return marked.withColumn("same_day", same_day).join(later, on).select(*contacts.columns, F.coalesce("same_day", "later").alias("next"))


def repeat_contact_report(records: DataFrame, within_hours: int = 168, card: RateCard = OPERATIONAL_RATES) -> DataFrame:
    """Per account, queue and month: inbound ``contacts``, how many of them were followed by another
    one from the same number to the same account within ``within_hours``, and what those cost.

    A follow-up is booked under the queue and month of the contact that it follows.
    """
    current = latest_versions(records.select(
        "contact_id", "last_update_timestamp", *CALLER, "instance_id", "initiation_method", "initiation_timestamp", "disconnect_timestamp", "queue_name"))
    units = money.cost_units(t.elapsed_millis("initiation_timestamp", "disconnect_timestamp"), rate_nanos(card, "aws_account_id", "instance_id"))
    calls = (current.where("initiation_method = 'INBOUND' AND customer_endpoint_address IS NOT NULL AND initiation_timestamp IS NOT NULL")
             .select("contact_id", *CALLER, "queue_name", t.month_start("initiation_timestamp").alias("month_start"),
                     t.epoch_micros("initiation_timestamp").alias("start"), units.alias("units")))
    followed = F.coalesce(F.col("next.start") - F.col("start") <= within_hours * 3_600_000_000, F.lit(False))
    return (with_next_contact(calls, CALLER).withColumn("followed", followed).groupBy("aws_account_id", "queue_name", "month_start")
            .agg(F.count("*").alias("contacts"), F.count_if("followed").alias("followed_up"),
                 (money.exact_sum(F.when(F.col("followed"), F.col("next.units"))).cast("double") / money.UNITS_PER_DOLLAR).alias("follow_up_cost"))
            .select("aws_account_id", "queue_name", "month_start", "contacts", "followed_up",
                    (100 * F.col("followed_up") / F.col("contacts")).alias("followed_up_pct"), "follow_up_cost"))
