"""An exactly-once keyed result table for streaming aggregates.

Each micro-batch's updated rows are appended as their own Parquet folder
under the batch ID; a batch counts once its ``_SUCCESS`` marker
exists.  A batch replayed after a failure is skipped when it was already
committed, and otherwise written to a new attempt folder (an unfinished
attempt is never read), so restarts never count a batch twice and nothing is
overwritten.  A batch costs only its own updated rows, however large the
table has grown.  Reading takes, per
key, the row of the latest batch (NULL keys compare equal).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(batch ID, folder) of the committed batch attempts under ``root``."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    ids = sorted(int(name[len(_PREFIX):]) for name in names if name.startswith(_PREFIX))
    return [(i, folder) for i in ids if (folder := committed_attempt(spark, root, i))]


def committed_attempt(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Folder of the attempt that completed a batch, if one did."""
    fs, p, jvm = _fs(spark, f"{root}/{_PREFIX}{batch_id}")
    for status in fs.listStatus(p) if fs.exists(p) else []:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return status.getPath().toString()
    return None


class BatchLog:
    """Rows kept under ``root`` by the batch that brought them, each batch once."""

    def __init__(self, root: str, schema: T.StructType):
        self.root, self.schema = root.rstrip("/"), schema

    def rows(self, spark: SparkSession) -> DataFrame:
        """All committed rows, with their batch in ``_batch``."""
        log_schema = T.StructType(list(self.schema.fields) + [T.StructField("_batch", T.LongType())])
        paths = [folder for _, folder in committed_batches(spark, self.root)]
        return spark.read.schema(log_schema).parquet(*paths) if paths else spark.createDataFrame([], log_schema)

    def last_batch(self, spark: SparkSession) -> int:
        """Number of the last committed batch, or -1."""
        return max((i for i, _ in committed_batches(spark, self.root)), default=-1)

    def merge_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Record the rows of one batch, unless it is committed already."""
        if committed_attempt(rows.sparkSession, self.root, batch_id):
            return
        (rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("_batch"))
         .write.mode("errorifexists").parquet(f"{self.root}/{_PREFIX}{batch_id}/attempt-{uuid.uuid4().hex[:12]}"))


class KeyedResultTable(BatchLog):
    """A result table keyed by ``keys``, kept as a log of each batch's updated
    rows (one row per key) under ``root``."""

    def __init__(self, root: str, keys: list[str], schema: T.StructType):
        super().__init__(root, schema)
        self.keys = list(keys)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows: per key, the row written by the latest batch."""
        latest = F.row_number().over(Window.partitionBy(*self.keys).orderBy(F.desc("_batch")))
        return (self.rows(spark).withColumn("_rank", latest).where(F.col("_rank") == 1)
                .select(*self.schema.fieldNames()))
