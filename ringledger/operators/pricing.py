"""Attach configured account names and rates to contacts.

The account table is joined on the exact account ID, whatever its size.  Spark
broadcasts it while it is small and shuffles both sides otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.config import CONFIGURED_FALLBACK_LABEL, CONFIGURED_FALLBACK_RATE, NANOS_PER_DOLLAR, to_nanos


@dataclass(frozen=True)
class AccountRates:
    """The account table, and what an account without a row in it gets."""

    table: DataFrame
    fallback_label: str = CONFIGURED_FALLBACK_LABEL
    fallback_rate: float = CONFIGURED_FALLBACK_RATE


def _checked(accounts: DataFrame) -> DataFrame:
    """One row per account ID; fails where an ID repeats or a rate has more than 9 decimal places."""
    rate = F.col("_cfg_rate") * F.lit(float(NANOS_PER_DOLLAR))
    problem = (F.when(F.col("_times") > 1, F.concat(F.lit("configured twice: account "), "_cfg_id"))
               .when(F.abs(rate - F.round(rate)) > 1e-4, F.concat(F.lit("rate with over 9 decimal places: account "), "_cfg_id")))
    return (accounts.groupBy(F.col("account_id").alias("_cfg_id"))
            .agg(F.min("account_key").alias("_cfg_name"), F.min("cost_per_minute").alias("_cfg_rate"), F.count("*").alias("_times"))
            .select("_cfg_id", "_cfg_name", "_cfg_rate",
                    F.when(problem.isNotNull(), F.raise_error(problem).cast("long")).otherwise(F.round(rate).cast("long")).alias("_cfg_nanos")))


def apply_account_rates(df: DataFrame, rates: AccountRates, account_col: str = "aws_account_id") -> DataFrame:
    """Add ``account_name``, ``cost_per_minute`` and the helper ``_rate``
    (nano-dollars per minute), matching ``account_col`` exactly."""
    table = _checked(rates.table)
    return (df.join(table, df[account_col] == table["_cfg_id"], "left")
            .select(*[df[c] for c in df.columns],
                    F.coalesce("_cfg_name", F.lit(rates.fallback_label)).alias("account_name"),
                    F.coalesce("_cfg_rate", F.lit(float(rates.fallback_rate))).alias("cost_per_minute"),
                    F.coalesce("_cfg_nanos", F.lit(to_nanos(rates.fallback_rate)).cast("long")).alias("_rate")))
