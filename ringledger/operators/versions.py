"""Resolving repeated deliveries of a record to its latest version.

A delivery replaces the stored version of its key only when its version
timestamp is later; deliveries equal in key and version are copies.  The
choice per key is a maximum of ``(version, row)``, an associative and
commutative merge, so merging batches in any split, in any order, or merging
the same batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.session import checkpoint_root


def latest_versions(df: DataFrame, key: str = "contact_id",
                    version: str = "last_update_timestamp") -> DataFrame:
    """One row per ``key``: the row with the latest ``version``.

    Rows are hash-partitioned by ``key`` once and ordered within each key by
    version (descending), then by the remaining columns, so ties are broken
    the same way whatever the partitioning.  Keys are near-unique, so no
    partition holds a hot key.
    """
    others = [c for c in df.columns if c not in (key, version)]
    order = [F.desc_nulls_last(version)] + [F.asc_nulls_first(c) for c in others]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def merge_latest(state: DataFrame, deliveries: DataFrame, key: str = "contact_id",
                 version: str = "last_update_timestamp") -> DataFrame:
    """Upsert deliveries into a state table keyed by ``key``.

    An equal or older delivery changes nothing; an open earlier version never
    overwrites a later complete one.
    """
    return latest_versions(state.unionByName(deliveries.select(*state.columns)), key, version)


def merge_batches(state: DataFrame, batches: Iterable[DataFrame], key: str = "contact_id",
                  version: str = "last_update_timestamp") -> DataFrame:
    """Fold a sequence of delivery batches into ``state``.

    The state is checkpointed after every batch (to the session's
    ``spark.checkpoint.dir``), which cuts the lineage and lets a lost
    executor be recovered from the last merged state rather than from the
    first batch.
    """
    checkpoint_root(state.sparkSession)
    for batch in batches:
        state = merge_latest(state, batch, key, version).checkpoint(eager=True)
    return state


def split_by_version(df: DataFrame, boundaries: list, version: str = "last_update_timestamp") -> list[DataFrame]:
    """Split deliveries into batches ordered by ``version`` at the given
    boundaries, in epoch microseconds (each batch holds versions in
    [previous, next)).  A NULL version orders first, so it joins the first
    batch."""
    batches, lower = [], None
    at = F.col(version)  # compared as it is stored, so that the scan can skip files
    for upper in list(boundaries) + [None]:
        cond = at.isNull() if lower is None else (at >= F.timestamp_micros(F.lit(lower)))
        if upper is not None:
            before = at < F.timestamp_micros(F.lit(upper))
            cond = cond | before if lower is None else cond & before
        elif lower is None:
            cond = F.lit(True)
        batches.append(df.where(cond))
        lower = upper
    return batches


def version_boundaries(df: DataFrame, pieces: int, version: str = "last_update_timestamp") -> list:
    """``pieces - 1`` approximate quantiles of ``version`` in epoch
    microseconds, computed from a bounded summary (only the quantiles reach
    the driver)."""
    if pieces <= 1:
        return []
    probs = [i / pieces for i in range(1, pieces)]
    micros = df.select(F.unix_micros(F.col(version)).cast("double").alias("_us")).approxQuantile(
        "_us", probs, 0.001)
    return sorted({int(m) for m in micros})
