"""Scans of the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ringledger.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet file or
    folder per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan every Parquet file under ``path`` with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan input table ``name`` from ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Scan a table registered in the session catalog, optionally in ``database``."""
    return spark.table(f"{database}.{name}" if database else name)


def public(df: DataFrame) -> DataFrame:
    """Drop the exact-arithmetic helper columns (names starting with ``_``)."""
    return df.select([c for c in df.columns if not c.startswith("_")])


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root`` whose write was completed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in (fs.listStatus(path) if fs.exists(path) else [])
            if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
