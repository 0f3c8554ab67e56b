"""Streaming hourly cost and the live operational grid over the contact feed.

Both jobs read the contact record files as a stream and price each record as
the operational reports do.  Hourly costs keep running sums in Spark's state
store and record each micro-batch's updated rows in a keyed result table.  The
grid counts distinct contacts, so its stream keeps the priced records too, and each
batch sums the windows that it touches anew.  Progress lives in a checkpoint folder: a job can stop
and restart any number of times without losing or double counting a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.config import OPERATIONAL_RATES, RateCard
from ringledger.functions import money
from ringledger.functions import time as t
from ringledger.functions.rates import rate_nanos
from ringledger.schemas import CONTACT_RECORDS
from ringledger.streaming.sink import BatchLog, KeyedResultTable

HOURLY_KEYS = ["window_start", "aws_account_id"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("aws_account_id", T.StringType()),
    T.StructField("contacts", T.LongType()), T.StructField("total_minutes", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()),
])

GRID_KEYS = ["window_start", "aws_account_id", "channel", "queue_name", "agent_username"]
ON_TIME_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("aws_account_id", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("queue_name", T.StringType()),
    T.StructField("agent_username", T.StringType()), T.StructField("contact_id", T.StringType()),
    T.StructField("_ms", T.LongType()), T.StructField("_units", T.LongType()), T.StructField("_hangup", T.BooleanType()),
])
GRID_SCHEMA = T.StructType(ON_TIME_SCHEMA.fields[:5] + [
    T.StructField("contact_count", T.LongType()), T.StructField("avg_duration", T.DoubleType()),
    T.StructField("total_cost", T.DoubleType()), T.StructField("customer_hangups", T.LongType()),
])


def read_contact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Contact record files under ``path`` (a folder or a single Parquet
    file) as a stream, with the declared schema."""
    reader = spark.readStream.schema(CONTACT_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A file stream watches a folder; a single file is watched through a
        # name filter on its folder.
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def _priced(stream: DataFrame, card: RateCard) -> DataFrame:
    ms = t.elapsed_millis("initiation_timestamp", "disconnect_timestamp")
    return (stream.where(F.col("initiation_timestamp").isNotNull())
            .select("*", t.hour_start("initiation_timestamp").alias("window_start"),
                    ms.alias("_ms"), rate_nanos(card, "aws_account_id", "instance_id").alias("_rate")))


def hourly_cost_aggregate(stream: DataFrame, card: RateCard = OPERATIONAL_RATES) -> DataFrame:
    """Running hourly contacts, minutes and cost per account (no row is late)."""
    units = money.cost_units("_ms", "_rate")
    return (_priced(stream, card).groupBy(*HOURLY_KEYS)
            .agg(F.count(F.lit(1)).alias("contacts"),
                 money.exact_sum("_ms").alias("_ms_sum"),
                 money.exact_sum(units).alias("_units"))
            .select(*HOURLY_KEYS, "contacts",
                    (F.col("_ms_sum").cast("double") / F.lit(money.MS_PER_MINUTE)).alias("total_minutes"),
                    (F.col("_units").cast("double") / F.lit(money.UNITS_PER_DOLLAR)).alias("total_cost")))


def run_hourly_cost_stream(spark: SparkSession, source: str, sink_root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> KeyedResultTable:
    """Process every file available under ``source`` and stop.

    Re-running with the same ``checkpoint`` resumes after the last committed
    micro-batch: files already processed are not read again.
    """
    table = KeyedResultTable(sink_root, HOURLY_KEYS, HOURLY_SCHEMA)
    query = (hourly_cost_aggregate(read_contact_stream(spark, source, max_files_per_trigger))
             .writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: table.merge_batch(df, batch_id))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table


def late_condition(late_after_hours: int = 24) -> F.Column:
    """A record is late when it was delivered more than ``late_after_hours``
    after the end of its hour window."""
    deadline = F.col("window_start") + F.expr(f"INTERVAL {late_after_hours + 1} HOURS")
    return F.col("last_update_timestamp") > deadline


def on_time_rows(stream: DataFrame, card: RateCard = OPERATIONAL_RATES, late_after_hours: int = 24) -> DataFrame:
    """The priced records that are not late, with only what the grid needs."""
    return (_priced(stream, card).where(~F.coalesce(late_condition(late_after_hours), F.lit(False)))
            .select(*GRID_KEYS, "contact_id", "_ms", money.cost_units("_ms", "_rate").alias("_units"),
                    (F.col("disconnect_reason").eqNullSafe("CUSTOMER_DISCONNECT")).alias("_hangup")))


def operational_grid(on_time: DataFrame) -> DataFrame:
    """Hourly grid per account, channel, queue and agent over :func:`on_time_rows`."""
    return (on_time.groupBy(*GRID_KEYS)
            .agg(F.count_distinct("contact_id").alias("contact_count"), money.avg_minutes("_ms").alias("avg_duration"),
                 (money.exact_sum("_units").cast("double") / F.lit(money.UNITS_PER_DOLLAR)).alias("total_cost"),
                 F.count_if("_hangup").alias("customer_hangups")))


def late_rows(stream: DataFrame, card: RateCard = OPERATIONAL_RATES, late_after_hours: int = 24) -> DataFrame:
    """The records the grid excludes as late, with their window and delay."""
    return (_priced(stream, card).where(late_condition(late_after_hours))
            .select("window_start", "aws_account_id", "contact_id", "last_update_timestamp"))


def update_grid(kept: BatchLog, grid: KeyedResultTable, on_time: DataFrame, batch_id: int) -> None:
    """Keep one batch of :func:`on_time_rows`, and sum the grid rows that it touches anew.

    Only kept records from the batch's span of windows are read for that; they are stored in order of
    time, so the scan skips the rest.  A batch that is replayed changes nothing.
    """
    spark = on_time.sparkSession
    kept.merge_batch(on_time.repartitionByRange("window_start", "contact_id").sortWithinPartitions("window_start"), batch_id)
    rows = kept.rows(spark)
    batch = rows.where(F.col("_batch") == batch_id)
    at = t.epoch_micros("window_start")
    first, last = batch.agg(F.min(at), F.max(at)).first()
    if first is not None:
        same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"touched.{k}")) for k in GRID_KEYS]
        near = rows.where(F.col("window_start").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))).alias("rows")
        grid.merge_batch(operational_grid(near.join(batch.select(*GRID_KEYS).distinct().alias("touched"), same, "left_semi")), batch_id)


def run_operational_grid_stream(spark: SparkSession, source: str, sink_root: str, late_root: str,
                                checkpoint_root: str, late_after_hours: int = 24,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available file, stop, and return the grid over all records so far.

    Late records go to a Parquet folder of their own, exactly once.  No state or watermark decides what
    counts, so records may arrive in any order.
    """
    kept = BatchLog(f"{sink_root}/records", ON_TIME_SCHEMA)
    grid = KeyedResultTable(f"{sink_root}/grid", GRID_KEYS, GRID_SCHEMA)
    stream = lambda: read_contact_stream(spark, source, max_files_per_trigger)
    on_time = (on_time_rows(stream(), late_after_hours=late_after_hours).writeStream
               .foreachBatch(lambda rows, batch_id: update_grid(kept, grid, rows, batch_id)))
    late = late_rows(stream(), late_after_hours=late_after_hours).writeStream.format("parquet").option("path", late_root)
    running = [writer.option("checkpointLocation", f"{checkpoint_root}/{name}").trigger(availableNow=True).start()
               for writer, name in ((on_time, "grid"), (late, "late"))]
    for query in running:
        query.awaitTermination()
    return grid.read(spark)


def late_row_counts(spark: SparkSession, late_root: str) -> DataFrame:
    """Late rows per hour window and account from the side output."""
    schema = T.StructType([
        T.StructField("window_start", T.TimestampType()), T.StructField("aws_account_id", T.StringType()),
        T.StructField("contact_id", T.StringType()), T.StructField("last_update_timestamp", T.TimestampType()),
    ])
    return (spark.read.schema(schema).parquet(late_root)
            .groupBy("window_start", "aws_account_id").agg(F.count(F.lit(1)).alias("late_rows")))
