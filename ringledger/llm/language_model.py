"""Scores of texts under a word-pair model learned from part of the corpus.

Counts of words and word pairs are gathered over all training texts and
quantised.  Those frequent enough go into a Bloom filter that every worker
holds, where repeated membership probes give them back; the others are joined.
A pair's probability is smoothed with that of its second word.  A plain
single-word score with exact counts stands beside it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.count_filter import CountFilter, build_segment, mix, segment_of
from ringledger.llm.staging import staged
from ringledger.llm.words import WordReader, chunks

SEGMENTS = 64
# Words that a worker handles at a time: many while counting, since repeats
# within a chunk merge there, and fewer while scoring, which needs more arrays.
COUNTED, SCORED = 600_000, 100_000
# Words and pairs count from this number on, whatever the corpus.  One seen once
# may come from the very text that is scored.
LEAST = 2
# So many words and pairs, the most frequent ones, are held in the filter at about
# 5 bytes each, whatever the corpus.  The counts of the others are joined.
HELD = 32_000_000
# So many of the most frequent words are held with their exact counts.
FREQUENT = 1_000_000
# Weight of a pair's own frequency against that of its second word.
PAIR_WEIGHT = 0.4


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """Key of each word with the one before it; the first follows ``END``."""
    return mix(np.roll(keys, 1)) ^ keys


def gram_counts(texts: DataFrame) -> DataFrame:
    """Count ``n`` of every word (``size`` 1) and pair (``size`` 2) in column
    ``text``, by key; pairs seen once are left out."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for _, chunk in chunks(batches, COUNTED):
            numbers, _ = reader.read(chunk)
            met = np.bincount(numbers, minlength=len(reader.keys))
            pairs, often = np.unique(pair_keys(reader.keys[numbers]), return_counts=True)
            for size, keys, n in ((1, reader.keys[met > 0], met[met > 0]), (2, pairs, often)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), size, np.int8)), pa.array(keys.view(np.int64)),
                                                  pa.array(n.astype(np.int64))], ["size", "key", "n"])

    return (texts.select("text").mapInArrow(count, "size byte, key long, n long")
            .groupBy("size", "key").agg(F.sum("n").alias("n")).where("size = 1 or n > 1"))


def build_filter(grams: DataFrame, least: int) -> CountFilter:
    """The filter over all words and pairs that occur ``least`` times or more."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = segment_of(batch.column("key").to_numpy().view(np.uint64), SEGMENTS)
            yield pa.RecordBatch.from_arrays([pa.array(segment), *batch.columns], ["segment", "key", "n"])

    def build(table: pa.Table) -> pa.Table:
        bits = build_segment(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy(), least)
        return pa.table({"segment": table["segment"][:1], "bits": pa.array([bits], pa.binary())})

    kept = grams.where(F.col("n") >= least).select("key", "n").mapInArrow(deal, "segment long, key long, n long")
    segments = kept.groupBy("segment").applyInArrow(build, "segment long, bits binary").collect()
    return CountFilter({row["segment"]: bytes(row["bits"]) for row in segments}, SEGMENTS, least)


def doubling(n: str) -> Column:
    """Power of two at or below a count, as its exponent."""
    return F.length(F.bin(n)) - 1


def least_count(sizes: dict[int, int], most: int) -> int:
    """The lowest power of two that at most ``most`` counts reach, given their number by ``doubling``."""
    least = max(sizes, default=0) + 1
    while least > 0 and sizes.get(least - 1, 0) <= most:
        least -= 1
        most -= sizes.get(least, 0)
    return 2 ** least


def _late_scores(late: DataFrame, grams: DataFrame, held: int, mass: int) -> DataFrame:
    """Sum up, by ``row``, the scores of tokens whose word, word before or pair
    occurs fewer than ``held`` times, with counts quantised as in the filter."""
    about = F.lit(2) ** (doubling("n") + 0.5)
    rare = grams.where((F.col("n") >= LEAST) & (F.col("n") < held))
    for size, name in ((1, "word"), (1, "before"), (2, "pair")):
        counts = rare.where(F.col("size") == size).select(F.col("key").alias(name), about.alias("about"))
        late = late.join(counts, name, "left").withColumn(
            f"n_{name}", F.when(F.col(f"n_{name}") > 0, F.col(f"n_{name}")).otherwise(F.coalesce("about", F.lit(0.0)))).drop("about", name)
    single = (F.col("n_word") + 1) / mass
    pair = F.least(F.lit(1.0), F.col("n_pair") / F.col("n_before"))
    smooth = F.when(F.col("n_before") > 0, (1 - PAIR_WEIGHT) * single + PAIR_WEIGHT * pair).otherwise(single)
    return late.groupBy("row").agg(F.sum(F.log10(smooth)).alias("late_score"))


def score_texts(docs: DataFrame, held_out: int = 2, folds: int = 7, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score each row of ``docs`` with counts from the rows outside one fold.

    The fold of a row is the CRC-32 of its ID as text, modulo ``folds``; rows
    in fold ``held_out`` teach nothing.  Returns the ID, ``held_out``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (single words, add-one) and ``score``
    (word pairs), both log10 of the text's probability.

    NULL and empty texts consist of their end alone; a NULL ID counts as empty
    text.  Repeated rows each count and keep their row; other columns are ignored.
    """
    spark = docs.sparkSession
    fold = F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds
    rows = docs.select(F.col(id_col).alias("id"), (fold == held_out).alias("held_out"), F.col(text_col).alias("text"))
    grams = staged(gram_counts(rows.where("not held_out")), "gram-counts")
    words = grams.where("size = 1")
    sizes = grams.groupBy("size", doubling("n").alias("doubling")).agg(F.count("*").alias("grams"), F.sum("n").alias("n")).collect()
    total, distinct = (sum(row[x] for row in sizes if row["size"] == 1) for x in ("n", "grams"))
    often = least_count({row["doubling"]: row["grams"] for row in sizes if row["size"] == 1}, FREQUENT)
    frequent = words.where(F.col("n") >= often).select("key", "n").toArrow()
    both = Counter()
    for row in sizes:
        both[row["doubling"]] += row["grams"]
    held = max(LEAST, least_count(both, HELD))
    pairs = build_filter(grams, held)
    shared = spark.sparkContext.broadcast((frequent["key"].to_numpy(), frequent["n"].to_numpy(), pairs))
    mass = total + distinct + 1

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_n, pairs = shared.value
        order = np.argsort(known)
        known, known_n = np.append(known[order], 0), np.append(known_n[order], 0)

        def describe(keys: np.ndarray) -> np.ndarray:
            """Exact count of a frequent word, else -1; count by the filter."""
            at = np.searchsorted(known[:-1], keys.view(np.int64))
            exact = np.where((at < len(known) - 1) & (known[at] == keys.view(np.int64)), known_n[at], -1)
            return np.stack([exact, pairs.counts(keys)], axis=1)

        reader = WordReader(describe)
        for batch, texts in chunks(batches, SCORED):
            numbers, starts = reader.read(texts)
            keys, (exact, single) = reader.keys[numbers], reader.facts[numbers].T
            before = np.roll(single, 1)
            likely = np.flatnonzero((before > 0) & (single > 0))  # a pair is no more frequent than its words
            both, pair = pair_keys(keys), np.zeros(len(keys))
            distinct_pairs, place = np.unique(both[likely], return_inverse=True)  # frequent ones take the most probes
            pair[likely] = pairs.counts(distinct_pairs)[place]
            weight = np.where(before > 0, PAIR_WEIGHT, 0)
            smooth = np.log10((1 - weight) * (single + 1) / mass + weight * np.minimum(1, pair / np.maximum(before, 1)))
            late = (pair == 0) & (pairs.least > LEAST)
            smooth[late] = 0
            late_cuts = np.concatenate([[0], np.cumsum(np.add.reduceat(late.astype(np.int64), starts))]).astype(np.int32)
            # A word whose count is known needs no lookup; the pair's key in its place spreads the join.
            looked_up = pa.StructArray.from_arrays([
                *(pa.array(np.where(n > 0, both, k)[late].view(np.int64)) for n, k in ((single, keys), (before, np.roll(keys, 1)))),
                pa.array(both[late].view(np.int64)), *(pa.array(n[late].astype(np.float64)) for n in (single, before, pair))],
                ["word", "before", "pair", "n_word", "n_before", "n_pair"])
            rare = exact < 0
            base = np.where(rare, 0, np.log10((np.maximum(exact, 0) + 1) / mass))
            cuts = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("row", "id", "held_out")),
                pa.array(np.diff(np.append(starts, len(keys)))), pa.array(np.add.reduceat((~rare).astype(np.int64), starts)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(smooth, starts)),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(keys[rare].view(np.int64))),
                pa.ListArray.from_arrays(pa.array(late_cuts), looked_up),
            ], ["row", "id", "held_out", "n_tokens", "n_frequent", "frequent_score", "score", "rare", "late"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored = staged(rows.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "held_out", "text").mapInArrow(
        score, f"row long, id {id_type}, held_out boolean, n_tokens long, n_frequent long, frequent_score double, "
               "score double, rare array<long>, late array<struct<word: long, before: long, pair: long, n_word: double, "
               "n_before: double, n_pair: double>>"), "text-scores")
    # Words below the frequent ones are too many for every worker, so they are joined.
    rest = (scored.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"),
                                F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / mass)).alias("rare_score")))
    if held > LEAST:
        late = _late_scores(scored.select("row", F.inline("late")), grams, held, mass)
        rest = rest.join(late, "row", "full")
    else:
        rest = rest.withColumn("late_score", F.lit(0.0))
    return scored.drop("rare", "late").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("late_score", F.lit(0.0))).alias("score"))
