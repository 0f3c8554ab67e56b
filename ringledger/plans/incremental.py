"""Tables kept current by merging deliveries batch by batch.

``contact_current_state`` holds the latest version of every contact.  The
daily cost summary is maintained from it: a batch adds the contribution of
each contact version it makes current and subtracts the contribution of the
version it supersedes, so only the (account, day) rows a batch touches are
written and the final table equals a full recomputation.  Sums are carried as exact
integers (milliseconds and nano-dollar-milliseconds) so that subtracting a
superseded contribution is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.config import OPERATIONAL_RATES, RateCard
from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.functions.rates import rate_nanos
from ringledger.operators.state_store import BucketedState
from ringledger.streaming.sink import KeyedResultTable

_EXACT = "decimal(38,0)"
SUMMARY_KEYS = ["aws_account_id", "call_date"]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("aws_account_id", T.StringType()), T.StructField("call_date", T.DateType()),
    T.StructField("_contacts", T.LongType()), T.StructField("_ms_sum", T.DecimalType(38, 0)), T.StructField("_ms_n", T.LongType()),
    T.StructField("_units", T.DecimalType(38, 0)), T.StructField("_units_n", T.LongType()),
])


def _contribution(contacts: DataFrame, sign: int, card: RateCard) -> DataFrame:
    ms = t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")
    rate = rate_nanos(card, "aws_account_id", "instance_id")
    units = money.cost_units(ms, rate)
    return contacts.select(
        "aws_account_id", t.utc_date("initiation_timestamp").alias("call_date"),
        F.lit(sign).cast("long").alias("_contacts"),
        (ms.cast(_EXACT) * sign).cast(_EXACT).alias("_ms_sum"),
        F.when(ms.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("_ms_n"),
        (units * sign).cast(_EXACT).alias("_units"),
        F.when(units.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("_units_n"))


def _sum_parts(parts: DataFrame) -> DataFrame:
    return (parts.groupBy(*SUMMARY_KEYS)
            .agg(F.sum("_contacts").alias("_contacts"), F.sum("_ms_sum").cast(_EXACT).alias("_ms_sum"),
                 F.sum("_ms_n").alias("_ms_n"), F.sum("_units").cast(_EXACT).alias("_units"),
                 F.sum("_units_n").alias("_units_n")))


def summary_from_current(current: DataFrame, card: RateCard = OPERATIONAL_RATES) -> DataFrame:
    """The exact daily summary computed from a current-state table."""
    return _sum_parts(_contribution(current, 1, card))


# The columns a contact version needs for the daily cost summary.
PRICING_COLUMNS = ["contact_id", "last_update_timestamp", "aws_account_id", "instance_id",
                   "initiation_timestamp", "disconnect_timestamp"]


class DailyCosts:
    """The exact daily summary as a stored table, kept current with the versions in ``store``.

    A merge writes the (account, day) rows that it changes and leaves all other files as they are.
    Rows are numbered by the store's version, so a merge that stopped between the two is made up for
    when the table is next opened, also in another session.
    """

    def __init__(self, spark: SparkSession, store: BucketedState, root: str, card: RateCard = OPERATIONAL_RATES):
        self.spark, self.store, self.card = spark, store, card
        self.table = KeyedResultTable(root, SUMMARY_KEYS, SUMMARY_SCHEMA)
        if store.number > self.table.last_batch(spark):
            self._write(summary_from_current(store.read(), card), keep=False)

    def _write(self, parts: DataFrame, keep: bool = True) -> None:
        """Add ``parts`` to the rows with their keys, or put them in place of all rows."""
        known, numbers = self.table.read(self.spark), [c for c in SUMMARY_SCHEMA.fieldNames() if c not in SUMMARY_KEYS]
        if keep:
            touched = parts.select(*(F.col(k).alias(f"_{k}") for k in SUMMARY_KEYS)).distinct()
            known = known.join(touched, [known[k].eqNullSafe(touched[f"_{k}"]) for k in SUMMARY_KEYS], "left_semi")
        else:
            known = known.select(*SUMMARY_KEYS, *(F.lit(0).cast(SUMMARY_SCHEMA[c].dataType).alias(c) for c in numbers))
        self.table.merge_batch(_sum_parts(known.unionByName(parts)), self.store.number)

    def merge(self, deliveries: DataFrame) -> None:
        """Merge one batch of deliveries.  Only versions newer than the stored ones take effect: each adds
        its contribution to its row and removes that of the version it replaces."""
        cols = self.store.schema.fieldNames()
        changes = self.store.merge(deliveries).persist()
        added = _contribution(changes.select(*cols), 1, self.card)
        superseded = (changes.where(F.col("_old_contact_id").isNotNull())
                      .select(*[F.col(f"_old_{c}").alias(c) for c in cols]))
        self._write(_sum_parts(added.unionByName(_contribution(superseded, -1, self.card))))
        changes.unpersist()

    def read(self) -> DataFrame:
        """The current rows of days that have contacts."""
        return self.table.read(self.spark).where("_contacts != 0")


def daily_cost_report(summary: DataFrame) -> DataFrame:
    """Readable daily cost rows from the exact summary."""
    return summary.select(
        *SUMMARY_KEYS, F.col("_contacts").alias("contacts"),
        F.when(F.col("_ms_n") > 0, F.col("_ms_sum").cast("double") / F.lit(money.MS_PER_MINUTE))
        .alias("total_minutes"),
        F.when(F.col("_units_n") > 0, F.col("_units").cast("double") / F.lit(money.UNITS_PER_DOLLAR))
        .alias("total_cost"))
