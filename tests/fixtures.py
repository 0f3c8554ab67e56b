"""Small hand-built contact tables for the tests.

Account IDs are the repeated-digit placeholders; every row is made up for
the tests.  The eight contacts separate the three pricing families: rule
order, fallback rates and labels, a missing end time, a repeated ID, look-back
boundaries, a future row and a negative duration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.schemas import BILLING_ACCOUNTS, CONTACT_RECORDS, CONTACT_SENTIMENT, DEMO_CONTACTS

A1, A2, A3, A4, A5 = "111111111111", "222222222222", "333333333333", "444444444444", "555555555555"
UTC = dt.timezone.utc

# id, account, instance, start, seconds, channel, queue, agent, reason
GOLDEN = [
    ("c1", A1, "cc-prod-1", dt.datetime(2024, 1, 19, 9, 0, 0), 120, "VOICE", "Sales", "ag1", "CUSTOMER_DISCONNECT"),
    ("c2", A1, "cc-shared", dt.datetime(2024, 1, 19, 23, 59, 0), 240, "CHAT", "Sales", "ag1", "AGENT_DISCONNECT"),
    ("c3", A1, "cc-prod-1", dt.datetime(2024, 1, 19, 10, 0, 0), None, "VOICE", None, None, None),
    ("c1", A1, "cc-prod-1", dt.datetime(2024, 1, 19, 11, 0, 0), 60, "TASK", "Sales", "ag2", "SYSTEM_DISCONNECT"),
    ("c4", A2, "cc-dev-prod", dt.datetime(2023, 12, 21, 0, 0, 0), 600, "VOICE", "QA", "ag1", "CUSTOMER_DISCONNECT"),
    ("c5", A3, "cc-dev-1", dt.datetime(2023, 12, 20, 23, 59, 59, 999000), 60, "VOICE", "QA", "ag3",
     "AGENT_DISCONNECT"),
    ("c6", A4, "CC-PROD-2", dt.datetime(2024, 1, 13, 0, 0, 0), 60, "CHAT", "Sales", "ag4", "CUSTOMER_DISCONNECT"),
    ("c7", A5, None, dt.datetime(2024, 1, 25, 8, 0, 0), -60, "VOICE", "Sales", "ag5", "THIRD_PARTY_DISCONNECT"),
]
AS_OF = "2024-01-20"


def record(contact_id, account=None, instance=None, start=None, seconds=None, channel=None, queue=None,
           agent=None, reason=None, **extra) -> dict:
    start = start.replace(tzinfo=UTC) if start is not None else None
    end = start + dt.timedelta(seconds=seconds) if start is not None and seconds is not None else None
    row = {name: None for name in CONTACT_RECORDS.fieldNames()}
    row.update(contact_id=contact_id, aws_account_id=account, instance_id=instance,
               initiation_timestamp=start, disconnect_timestamp=end, channel=channel, queue_name=queue,
               agent_username=agent, disconnect_reason=reason, initiation_method="INBOUND",
               last_update_timestamp=(end or start or dt.datetime(2024, 1, 1, tzinfo=UTC)) + dt.timedelta(hours=1))
    row.update(extra)
    return row


def records_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[n] for n in CONTACT_RECORDS.fieldNames()) for r in rows],
                                 CONTACT_RECORDS)


def golden_records(spark: SparkSession) -> DataFrame:
    return records_df(spark, [record(*g) for g in GOLDEN])


def golden_native(spark: SparkSession) -> DataFrame:
    recs = golden_records(spark)
    return recs.select("contact_id", F.col("aws_account_id").alias("account_id"),
                       F.lit("instance/x").alias("instance_arn"),
                       F.unix_millis("initiation_timestamp").alias("initiation_timestamp"),
                       F.unix_millis("disconnect_timestamp").alias("disconnect_timestamp"),
                       "initiation_method", "channel", "queue_name", "agent_username")


def golden_demo(spark: SparkSession) -> DataFrame:
    recs = golden_records(spark)
    return recs.select(*[F.col(n) if n != "instance_arn" else F.lit("instance/x").alias(n)
                         for n in DEMO_CONTACTS.fieldNames()])


def default_accounts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("production", A1, 0.025, "prod"), ("development", A2, 0.020, "dev"),
                                  ("test", A3, 0.015, "test")], BILLING_ACCOUNTS)


def golden_sentiment(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("c1", 2.5, 1.0, 90000), ("c2", None, 1.0, 60000), ("c9", 1.0, 1.0, 60000)],
                                 CONTACT_SENTIMENT)
