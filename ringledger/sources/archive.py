"""Parquet archives, snapshots and external tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.functions import time as t
from ringledger.schemas import CONTACT_RECORDS

ARCHIVE_PARTITIONS = ("call_date", "aws_account_id")


def archive_schema(records_schema: T.StructType = CONTACT_RECORDS) -> T.StructType:
    """Record columns plus ``call_date``: the declared schema of an archive."""
    return T.StructType(list(records_schema.fields) + [T.StructField("call_date", T.DateType(), True)])


def write_partitioned_archive(records: DataFrame, path: str, mode: str = "errorifexists",
                              max_records_per_file: int = 5_000_000) -> None:
    """Write records as Parquet partitioned by UTC start date and account.

    A NULL start or account goes to Spark's default partition.  The rows are
    rebalanced on the partition columns first, so each task writes few
    partitions; adaptive execution splits a hot (day, account) partition
    across tasks instead of sending it to one, and ``maxRecordsPerFile``
    bounds file size.
    """
    with_date = records.withColumn("call_date", t.utc_date("initiation_timestamp"))
    (with_date.hint("rebalance", *ARCHIVE_PARTITIONS)
     .write.mode(mode)
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*ARCHIVE_PARTITIONS)
     .parquet(path))


def read_partitioned_archive(spark: SparkSession, path: str,
                             records_schema: T.StructType = CONTACT_RECORDS) -> DataFrame:
    """Read an archive with its declared schema, partition columns included,
    so partition values are never type-inferred (account IDs stay text).
    Columns come back in the record order followed by ``call_date``."""
    schema = archive_schema(records_schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


_CURRENT, _HIDDEN = "snapshot=", "_snapshot-"  # readers of Parquet folders pass over names that begin with _


def _snapshots(spark: SparkSession, path: str) -> tuple[object, dict[int, str]]:
    """The file system of ``path``, and the folder name of each snapshot there by number."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in (fs.listStatus(root) if fs.exists(root) else [])]
    return fs, {int(name[len(start):]): name for name in names for start in (_CURRENT, _HIDDEN) if name.startswith(start)}


def snapshot_dataset(df: DataFrame, path: str) -> str:
    """Materialise a dataset as the snapshot under ``path``, in place of the one before.

    The new snapshot is written under a hidden name and then takes the visible place, so any Parquet
    reader of ``path`` finds one copy, with the snapshot's number as an extra column.  A refresh that
    fails midway leaves the previous snapshot in use.  Replaced snapshots are hidden, not deleted.
    Returns the new snapshot's folder.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    fs, before = _snapshots(spark, root)
    number = max(before, default=-1) + 1
    df.write.mode("errorifexists").parquet(f"{root}/{_HIDDEN}{number}")
    moves = [(f"{_HIDDEN}{number}", f"{_CURRENT}{number}")]
    moves += [(name, f"{_HIDDEN}{n}") for n, name in before.items() if name.startswith(_CURRENT)]
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for old, new in moves:
        if not fs.rename(folder(f"{root}/{old}"), folder(f"{root}/{new}")):
            raise OSError(f"could not rename {root}/{old} to {new}")
    return f"{root}/{_CURRENT}{number}"


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current snapshot under ``path``."""
    current = [n for n, name in _snapshots(spark, path)[1].items() if name.startswith(_CURRENT)]
    if not current:
        raise FileNotFoundError(f"no snapshot under {path}")
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{_CURRENT}{max(current)}")


def write_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write contacts as Parquet; by default each run adds files under the
    same folder and earlier files stay."""
    df.write.mode(mode).parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows as new Parquet files under ``path``; earlier files stay."""
    write_parquet(df, path, "append")


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Make a catalog database whose own tables lie under ``path``; an existing one stays as it is."""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Expose the Parquet files under ``path`` as an external table with a
    declared schema; does nothing if the table already exists, except that
    its file listing is refreshed so newly appended files are seen."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a registered table (the files of an external table stay)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def partition_filter_date(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of an archive with ``call_date`` in [start, end]; only the
    matching partitions are listed and read."""
    return df.where(F.col("call_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
