"""Intermediate tables kept in the cluster's shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.session import new_work_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame, purpose: str, key: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return a scan of it.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.  So the shuffle files behind them are freed at once.
    With a ``key`` the rows are stored in buckets of it, and a join by that
    column (see ``rows_with_keys``) leaves them where they are.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The write is planned anew from here, under the setting above.
        write = df.write.option("compression", "zstd")
        if key is None:
            write.parquet(path)
        else:
            table = os.path.basename(path).replace("-", "_")
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    if key is None:
        return spark.read.schema(df.schema).parquet(path)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # frees the name; the files of an external table stay
    return rows


def rows_with_keys(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of a table stored by ``key`` whose key is in ``keys``; only the keys are shuffled."""
    return stored.join(keys.select(key).hint("shuffle_hash"), key, "left_semi")


def text_key(text: Column) -> Column:
    """Address of a text; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def row_key(id_col: str, text_col: str) -> Column:
    """Identity of a row by its ID and text, which also tells apart rows that
    share an ID."""
    return F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("none")),
                                     F.coalesce(F.col(text_col), F.lit("")))))
