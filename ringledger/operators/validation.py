"""Rule-based validation of contact records with a quarantine.

Every row is checked against every rule; the names of the rules it fails
are kept with it.  Failing rows go to a quarantine table, passing rows to a
clean table, and a count per rule comes from one aggregation over the
flagged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions import time as t

VALID_CHANNELS = ("VOICE", "CHAT", "TASK")
RULES = ("null_start", "null_end", "negative_duration", "bad_channel", "unknown_account",
         "future_start", "repeated_row")


COPIES_AT_ONCE = 10_000


def _numbered_copies(copies: DataFrame) -> DataFrame:
    """Expand each row to as many as ``_copies`` says, numbered from 1 in ``_copy``.

    Rows with very many copies are first cut into runs of copies that are dealt to
    different tasks.
    """
    first, last = F.col("_first"), F.least(F.col("_first") + COPIES_AT_ONCE - 1, F.col("_copies"))
    few = copies.where(F.col("_copies") <= COPIES_AT_ONCE).withColumn("_first", F.lit(1).cast("long"))
    starts = F.sequence(F.lit(1).cast("long"), F.col("_copies"), F.lit(COPIES_AT_ONCE).cast("long"))
    # With a fixed number, adaptive execution does not join these small partitions before they are expanded.
    partitions = int(copies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = copies.where(F.col("_copies") > COPIES_AT_ONCE).withColumn("_first", F.explode(starts)).repartition(partitions, "contact_id", "_first")
    return few.union(many).withColumn("_copy", F.explode(F.sequence(first, last)))


def flag_rows(records: DataFrame, account_ids: DataFrame, as_of: str) -> DataFrame:
    """Add ``failed_rules`` (array of rule names, empty when the row passes).

    ``repeated_row`` marks every copy of a row but one.  Copies are counted
    by a hash aggregation on the whole row (combined map-side, no sort), and
    each distinct row is expanded back to its copies, so every input row comes
    out once.  The account check is an exact-match left join against the
    configured IDs (reduced to distinct values first).
    """
    columns = records.columns
    ids = account_ids.select(F.col("account_id").alias("_known_id")).distinct()
    copies = records.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = _numbered_copies(copies)
    flagged = expanded.join(ids, expanded.aws_account_id == ids._known_id, "left")
    start, end = F.col("initiation_timestamp"), F.col("disconnect_timestamp")
    checks = {
        "null_start": start.isNull(),
        "null_end": end.isNull(),
        "negative_duration": end < start,
        "bad_channel": F.col("channel").isNull() | ~F.col("channel").isin(*VALID_CHANNELS),
        "unknown_account": F.col("_known_id").isNull(),
        "future_start": t.utc_date(start) > F.lit(as_of).cast("date"),
        "repeated_row": F.col("_copy") > 1,
    }
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in checks.items()]), lambda x: x.isNotNull())
    return flagged.select(*columns, failed.alias("failed_rules"))


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Rows failing each rule, plus 'any' (at least one rule) and 'all'
    (every row): always nine rows, zero when nothing fails."""
    counts = [F.count_if(F.array_contains("failed_rules", name)).alias(name) for name in RULES]
    counts += [F.count_if(F.size("failed_rules") > 0).alias("any"), F.count(F.lit(1)).alias("all")]
    names = list(RULES) + ["any", "all"]
    stack = "stack({}, {}) as (rule, failing_rows)".format(
        len(names), ", ".join(f"'{n}', `{n}`" for n in names))
    return flagged.agg(*counts).selectExpr(stack)
