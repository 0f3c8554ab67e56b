"""Why an account's cost changed from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.operators.pricing import AccountRates, apply_account_rates
from ringledger.operators.versions import latest_versions


def cost_change_drivers(records: DataFrame, rates: AccountRates) -> DataFrame:
    """Split each account's monthly change of cost into three effects that add up to it.

    ``volume_effect`` is what more or fewer contacts would have cost at last month's average,
    ``mix_effect`` what the shift between queues and channels adds at last month's averages, and
    ``length_effect`` the rest: contacts that cost more or less than last month's in the same queue
    and channel.  A queue and channel without contacts last month counts at this month's average.
    Months without priced contacts in the month before have no row.
    """
    current = latest_versions(records.select("contact_id", "last_update_timestamp", "aws_account_id", "queue_name", "channel",
                                             "initiation_timestamp", "disconnect_timestamp"))
    timed = current.withColumn("_ms", t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")).where("_ms IS NOT NULL")
    segment = ["aws_account_id", "queue_name", "channel"]
    monthly = (apply_account_rates(timed, rates).groupBy(*segment, t.month_start("initiation_timestamp").alias("month"))
               .agg(F.count("*").alias("contacts"), money.sum_cost("_ms", "_rate").alias("cost")))
    # Every month is the current one of its own row and the previous one of the next month's.
    no_contacts, no_cost = F.lit(0).cast("long"), F.lit(0.0)
    views = F.array(
        F.struct(F.col("month").alias("month_start"), F.col("contacts").alias("n1"), F.col("cost").alias("cost1"), no_contacts.alias("n0"), no_cost.alias("cost0")),
        F.struct(F.add_months("month", 1).alias("month_start"), no_contacts.alias("n1"), no_cost.alias("cost1"), F.col("contacts").alias("n0"), F.col("cost").alias("cost0")))
    measures = ["n1", "cost1", "n0", "cost0"]
    segments = monthly.select(*segment, F.inline(views)).groupBy(*segment, "month_start").agg(*(F.sum(m).alias(m) for m in measures))
    at_old_averages = F.when(F.col("n0") > 0, F.col("n1") * F.try_divide("cost0", "n0")).otherwise(F.col("cost1"))
    totals = (segments.groupBy("aws_account_id", "month_start")
              .agg(*(F.sum(m).alias(m) for m in measures), F.sum(at_old_averages).alias("repriced")).where("n0 > 0 AND n1 > 0"))
    old_average = F.col("cost0") / F.col("n0")
    return totals.select("aws_account_id", "month_start", F.col("cost0").alias("previous_cost"), F.col("cost1").alias("current_cost"),
                         ((F.col("n1") - F.col("n0")) * old_average).alias("volume_effect"),
                         (F.col("repriced") - F.col("n1") * old_average).alias("mix_effect"),
                         (F.col("cost1") - F.col("repriced")).alias("length_effect"))
