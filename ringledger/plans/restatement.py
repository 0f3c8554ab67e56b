"""Invoices of closed months, restated for what arrived after the close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.operators.pricing import AccountRates, apply_account_rates

VERSION_COLUMNS = ["contact_id", "last_update_timestamp", "aws_account_id", "initiation_timestamp", "disconnect_timestamp"]


def invoice_restatement(records: DataFrame, rates: AccountRates, close_after_hours: int = 24) -> DataFrame:
    """What each account was invoiced for a month at its close, what is known now, and the difference.

    A delivery of a contact holds from its own update until the next one.  It was invoiced if it held
    when the month of its start closed, and it is final if nothing replaced it.  So one pass over each
    contact's deliveries gives both views.  Deliveries without a start or an end count nowhere.  Amounts
    are rounded once, from exact sums.
    """
    versions = records.select(*VERSION_COLUMNS).distinct()  # copies are combined before they are shuffled
    replaced = F.lead("last_update_timestamp").over(Window.partitionBy("contact_id").orderBy("last_update_timestamp"))
    month = t.month_start("initiation_timestamp")
    close = F.add_months(month, 1).cast("timestamp") + F.make_dt_interval(hours=F.lit(close_after_hours))
    known = (versions.withColumns({"replaced": replaced, "month_start": month, "close": close})
             .withColumns({"invoiced": (F.col("last_update_timestamp") <= F.col("close")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("close"))),
                           "final": F.col("replaced").isNull(), "_ms": t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")})
             .where("_ms IS NOT NULL AND (invoiced OR final)"))
    priced = apply_account_rates(known, rates)
    units = money.cost_units("_ms", "_rate")

    def amount(counted: str) -> F.Column:
        cents = money.round_half_away(money.exact_sum(F.when(F.col(counted), units)), F.lit(int(money.UNITS_PER_DOLLAR) // 100))
        return F.coalesce(cents.cast("decimal(20,0)") / 100, F.lit(0)).cast("decimal(18,2)")

    return (priced.groupBy("aws_account_id", "month_start")
            .agg(F.count_if("invoiced").alias("invoiced_contacts"), amount("invoiced").alias("invoiced_amount"),
                 F.count_if("final").alias("final_contacts"), amount("final").alias("final_amount"))
            .withColumn("adjustment", (F.col("final_amount") - F.col("invoiced_amount")).cast("decimal(18,2)")))
