"""Conversion of every contact shape to the canonical contact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.functions import time as t
from ringledger.schemas import CANONICAL

# Text layouts accepted for times given as strings: ISO 8601 (with or without
# 'T', fraction and offset) and the "yyyy-MM-dd HH:mm:ss[.SSSSSS] UTC" form.
_TEXT_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss[.SSSSSS] 'UTC'",)


def _as_timestamp(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return c.cast("timestamp")
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return t.millis_to_timestamp(c)
    if isinstance(dtype, T.StringType):
        parsed = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in _TEXT_TIME_FORMATS]
        return F.coalesce(*parsed, F.try_to_timestamp(c))
    raise TypeError(f"cannot read a time from {dtype.simpleString()}")


def normalize_contacts(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Convert any contact shape to the 25 canonical columns.

    Columns are renamed first (``account_id`` becomes ``aws_account_id``
    unless the input already has that column); times given as epoch
    milliseconds or text become UTC timestamps; columns the shape lacks are
    added as typed NULLs; extra columns are dropped.  Values are not trimmed,
    recased or validated.
    """
    renames = dict(renames or {})
    if "account_id" in df.columns and "aws_account_id" not in df.columns:
        renames.setdefault("account_id", "aws_account_id")
    for old, new in renames.items():
        df = df.withColumnRenamed(old, new)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in CANONICAL.fields:
        if field.name not in types:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            cols.append(_as_timestamp(F.col(field.name), types[field.name]).alias(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def consolidate_accounts(*frames: DataFrame) -> DataFrame:
    """Stack contact tables of any shape into one canonical table.

    Each input is normalised, then all are unioned by column name; nothing is
    deduplicated, so the row counts add up.  A union only concatenates the
    inputs' partitions: no shuffle.
    """
    if not frames:
        raise ValueError("consolidate_accounts needs at least one table")
    return reduce(DataFrame.unionByName, (normalize_contacts(f) for f in frames))
