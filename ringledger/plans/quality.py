"""Data-quality and audit reports over the operational feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.config import NATIVE_RATES, OPERATIONAL_RATES
from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.functions.rates import rate_nanos
from ringledger.operators.pricing import AccountRates, apply_account_rates


def family_cost_reconciliation(records: DataFrame, rates: AccountRates) -> DataFrame:
    """What the native, operational and configured rate cards charge for the
    same contacts, per account and start month, and the widest gap."""
    ms = t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")
    priced = (apply_account_rates(
        records.select("aws_account_id", "instance_id", "initiation_timestamp", ms.alias("_ms")), rates)
        .select("aws_account_id", t.month_start("initiation_timestamp").alias("month_start"), "_ms",
                rate_nanos(NATIVE_RATES, "aws_account_id").alias("_native"),
                rate_nanos(OPERATIONAL_RATES, "aws_account_id", "instance_id").alias("_ops"),
                F.col("_rate").alias("_configured")))
    costs = ["native_cost", "operational_cost", "configured_cost"]
    summary = (priced.groupBy("aws_account_id", "month_start")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count("_ms").alias("priced_rows"),
                    money.sum_cost("_ms", "_native").alias(costs[0]),
                    money.sum_cost("_ms", "_ops").alias(costs[1]),
                    money.sum_cost("_ms", "_configured").alias(costs[2])))
    return summary.select("*", (F.greatest(*costs) - F.least(*costs)).alias("max_gap"))


def duplicate_contact_report(records: DataFrame) -> DataFrame:
    """Contacts delivered more than once: rows, versions, exact copies, first
    and last delivery, and whether the latest version is complete.

    Rows equal in contact and delivery time are copies of each other.  They are
    counted first, which combines map-side, so even a contact delivered millions
    of times never lands in one task whole.
    """
    versions = (records.groupBy("contact_id", "last_update_timestamp")
                .agg(F.count(F.lit(1)).alias("_copies"), F.max(F.col("disconnect_timestamp").isNotNull()).alias("_complete")))
    return (versions.groupBy("contact_id")
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("versions"),
                 F.min("last_update_timestamp").alias("first_update"),
                 F.max("last_update_timestamp").alias("last_update"),
                 F.max_by("_complete", "last_update_timestamp").alias("latest_is_complete"))
            .where(F.col("row_count") > 1)
            .select("contact_id", "row_count", "versions", (F.col("row_count") - F.col("versions")).alias("exact_copies"),
                    "first_update", "last_update", "latest_is_complete"))


def _strip(c) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def unconfigured_accounts(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account IDs of the feed without a configured rate (NULL included), with
    row counts, first and last start, and whether trimming white space would
    match a configured ID.

    The feed is first reduced to one row per account ID; only that small
    result meets the account table, in two joins on exact and trimmed IDs.
    """
    per_account = (records.groupBy("aws_account_id")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.min("initiation_timestamp").alias("first_start"),
                        F.max("initiation_timestamp").alias("last_start")))
    ids = accounts.select(F.col("account_id").alias("_cfg")).distinct()
    unconfigured = per_account.join(ids, per_account.aws_account_id == ids._cfg, "left_anti")
    near = ids.select(F.col("_cfg").alias("_near"))
    return (unconfigured.join(near, _strip(unconfigured.aws_account_id) == near._near, "left")
            .select("aws_account_id", "rows", "first_start", "last_start",
                    F.col("_near").isNotNull().alias("near_match")))
