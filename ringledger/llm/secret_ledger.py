"""Secret scans over a ledger of content-addressed texts.

Each distinct text (blob) is scanned once per rule version.  The ledger
records which rules a blob has been through and what they found, so a later
run scans only new texts, or old ones under new rules.  Findings are joined
back to every row that holds the blob.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``group`` is the capture that must have ``least``
    characters.  Raise ``version`` whenever the pattern changes."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Keys and digests are single runs, so their least length can stand in the pattern.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

SPANS = "array<struct<start:int,end:int>>"
LEDGER = f"blob binary, scans array<struct<rule:string,spans:{SPANS}>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Places of a rule's matches: the gaps between matches give the offsets."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    none = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(piece["part"]) >= rule.least, F.concat(state["spans"], found))
                        .otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
    return F.when(text.rlike(rule.pattern), walked["spans"]).otherwise(none)


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, created empty if there is none."""
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def blob_of(text: Column) -> Column:
    """Content address of a text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(texts: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES,
                text_col: str = "text") -> DataFrame:
    """Ledger rows for every blob that some rule version has not seen yet."""
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = (texts.select(blob_of(F.col(text_col)).alias("blob"), F.coalesce(text_col, F.lit("")).alias("body"))
             .groupBy("blob").agg(F.first("body").alias("body")))
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_list("scans.rule")).alias("seen"))
    due = (blobs.join(seen, "blob", "left")
           .withColumn("rules", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))))
           .where(F.size("rules") > 0))
    scans = F.array(*[F.when(F.array_contains("rules", r.key), F.struct(F.lit(r.key).alias("rule"), _spans(F.col("body"), r).alias("spans")))
                      for r in rules])
    return due.select("blob", F.filter(scans, lambda scan: scan.isNotNull()).alias("scans"))


def find_secrets(texts: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bring the ledger at ``ledger_path`` up to date and return, for each row
    of ``texts``, its ID and ``findings``: (start, rank of the rule, end) in
    code points, end exclusive, in order.

    Rows without a finding, NULL and empty texts have an empty list.  Repeated
    rows each keep their row; other columns are ignored.
    """
    spark = texts.sparkSession
    scan_unseen(texts, open_ledger(spark, ledger_path), rules, text_col).write.mode("append").parquet(ledger_path)
    # What another version of a rule found stays in the ledger, and does not count.
    ranked = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rank").alias("rank"), s["end"].alias("end")))
    found = (spark.read.schema(LEDGER).parquet(ledger_path).select("blob", F.inline("scans")).where(F.size("spans") > 0)
             .withColumn("rank", F.array_position(F.array(*[F.lit(r.key) for r in rules]), F.col("rule")).cast("int") - 1).where("rank >= 0")
             .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(ranked)))).alias("findings")))
    rows = texts.select(F.col(id_col), blob_of(F.col(text_col)).alias("blob"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return rows.join(found, "blob", "left").select(id_col, F.coalesce("findings", none).alias("findings"))


def summarize_findings(found: DataFrame, rules: tuple[Rule, ...] = RULES, base: int = len(BASE_RULES),
                       id_col: str = "doc_id") -> DataFrame:
    """Counts per base kind, a digest of the base spans and all spans as text."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("findings", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{rules[rank].kind}")

    return found.select(id_col, *[count(rank) for rank in range(base)],
                        F.sha2(joined(F.filter("findings", lambda s: s["rank"] < base)), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))
