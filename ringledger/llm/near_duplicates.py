"""Near-duplicate documents from bottom-k sketches.

A document is the set of its word shingles, hashed by one function; its sketch
is the smallest of those hashes.  Inverted lists of the retained values show
which sketches overlap.  The union of two sketches estimates their similarity,
and the full sets decide.  Texts of a list that this leaves apart are compared
through tries of their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.components import connected_components
from ringledger.llm.ngram_join import connected_texts, word_sets
from ringledger.llm.staging import row_key, staged, text_key
from ringledger.llm.words import WordReader, chunks, shingle_hashes

RETAINED = 32
# Two sets that are four fifths alike share fewer than 14 of 32 retained
# values with a chance of about one in a million.
SHARED = 14 / 32


def shingle_sets(texts: DataFrame, size: int, most: int | None = None) -> DataFrame:
    """Replace column ``text`` by ``n``, the size of its shingle set, and
    ``shingles``, the smallest ``most`` of them or all."""
    others = [c for c in texts.columns if c != "text"]

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch, chunk in chunks(batches, 200_000):
            numbers, starts = reader.read(chunk)
            sets = list(shingle_hashes(reader.keys[numbers], starts, size))
            kept = [s[:most] for s in sets]
            cuts = np.concatenate([[0], np.cumsum([len(s) for s in kept])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in others), pa.array([len(s) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(kept)))],
                [*others, "n", "shingles"])

    kinds = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in others)
    return texts.mapInArrow(hash_batches, f"{kinds}n long, shingles array<long>")


def inverted_lists(sets: DataFrame, share: float) -> DataFrame:
    """Rows ``value``, ``key``, ``central``: the values under which a text must
    be looked for, and how many texts its values are found in altogether.

    Sets that have at least ``share`` of their values in common share one even
    among all but that many of each.  The rarest are listed, which leaves out
    passages that many texts have in common, and values that occur once need
    no list.
    """
    values = sets.select("key", F.size("shingles").alias("size"), F.explode("shingles").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = values.join(common, "value")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("texts"), F.desc("value")))
    central = F.sum("texts").over(Window.partitionBy("key"))
    return (shared.withColumns({"rank": rank, "central": central})
            .where(F.col("rank") >= F.ceil(F.col("size") * share)).select("value", "key", "central"))


def _pairs_with_pivots(lists: DataFrame) -> DataFrame:
    """Pair each text with one text of its lists: of the most central texts
    there, the one it shares most lists with.

    Copies that were edited apart may no longer resemble each other, but they
    resemble the original, which has most values in common with all of them.
    """
    pivots = (lists.groupBy("value").agg(F.max_by("key", F.struct("central", "key")).alias("b"))
              .join(lists.select("value", F.col("key").alias("a")), "value"))
    met = pivots.where("a != b").groupBy("a", "b").agg(F.count("*").alias("lists"))
    return met.groupBy("a").agg(F.max_by("b", F.struct("lists", "b")).alias("b"))


def apart_in_lists(lists: DataFrame, roots: DataFrame, sketches: DataFrame) -> DataFrame:
    """The texts of lists that are not connected throughout: rows ``node``, ``size``, ``hub``,
    the first text of such a list, and how ``central`` the text is."""
    placed = lists.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    split = (placed.groupBy("value").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.min("key").alias("hub"))
             .where("least != most").select("value", "hub"))
    return (placed.join(split, "value").groupBy("key", "hub").agg(F.max("central").alias("central"))
            .join(sketches.select("key", F.col("n").alias("size")), "key").withColumnRenamed("key", "node"))


def _likely(a: Column, b: Column, alike: int) -> Column:
    """Whether two sets can be ``alike`` per cent the same, judged by the
    smallest values of their sketches' union and five standard deviations."""
    least = F.slice(F.array_sort(F.array_union(a, b)), 1, RETAINED)
    share = F.size(F.array_intersect(F.array_intersect(least, a), b)) / F.size(least)
    return share >= alike / 100 - 5 * math.sqrt(alike / 100 * (1 - alike / 100) / RETAINED)


def likely_pairs(pairs: DataFrame, sketches: DataFrame, alike: int) -> DataFrame:
    """The pairs that may be ``alike`` per cent the same, as a row for each of the two:
    ``node``, ``size``, ``hub`` (the pivot of the pair) and ``central`` (1 for the pivot)."""
    left, right = (sketches.select(F.col("key").alias(c), F.col("n").alias(f"n_{c}"), F.col("shingles").alias(f"in_{c}")) for c in "ab")
    likely = pairs.join(left, "a").join(right, "b").where(_likely(F.col("in_a"), F.col("in_b"), alike))
    both = F.array(*(F.struct(F.col(c).alias("node"), F.col(f"n_{c}").alias("size"), F.col("b").alias("hub"), F.lit(int(c == "b")).alias("central"))
                     for c in "ab"))
    return likely.select(F.inline(both))


def near_duplicate_groups(docs: DataFrame, words: int = 5, alike: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group the distinct texts of ``docs`` by shared word shingles.

    Texts are linked when their sets of ``words``-word shingles are at least
    ``alike`` per cent the same, and groups are what links connect.  Returns
    ``key`` (see ``text_key``), ``n_shingles``, ``root``, a number that stands for
    the group, and ``component_id``, the smallest ID in the group.  Texts
    without words are not listed.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    sketches = staged(shingle_sets(rows, words, RETAINED).where("n > 0").groupBy("text_key").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("shingles").alias("shingles"))
        .withColumn("key", F.monotonically_increasing_id()), "sketches")
    lists = staged(inverted_lists(sketches, SHARED), "inverted-lists")
    listed = sketches.select("key", "text_key").join(lists.select("key").distinct(), "key", "left_semi")
    texts = staged(rows.select("text_key", "text").join(listed, "text_key").groupBy("key").agg(F.first("text").alias("text")), "texts")
    nodes = texts.withColumnRenamed("key", "node")
    links = connected_texts(likely_pairs(_pairs_with_pivots(lists), sketches, alike), nodes, lambda: word_sets(words), alike)
    further = connected_texts(apart_in_lists(lists, links, sketches), nodes, lambda: word_sets(words), alike)
    roots = connected_components(links.union(further).toDF("a", "b"))
    placed = (sketches.select("key", "text_key", "id", "n").join(roots.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("root", F.coalesce("root", "key")))
    least = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(least, "root").select(F.col("text_key").alias("key"), F.col("n").alias("n_shingles"), "root", "component_id")


def mark_near_duplicates(docs: DataFrame, words: int = 5, alike: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to every row of ``docs``.

    The row with the smallest ID of a group is kept; rows that repeat that ID
    stay together.  NULL, empty and wordless texts have no shingles and are
    linked with nothing.  A NULL ID is kept only in a group without other IDs.
    Columns of ``docs`` with these names are replaced.
    """
    groups = near_duplicate_groups(docs, words, alike, id_col, text_col).select(
        F.col("key").alias("_key"), F.col("n_shingles").alias("_n"), F.col("component_id").alias("_component"))
    marked = docs.withColumn("_key", text_key(F.col(text_col))).join(groups, "_key", "left")
    component = F.when(F.col("_n").isNull(), F.col(id_col)).otherwise(F.col("_component"))
    return marked.withColumns({"n_shingles": F.coalesce("_n", F.lit(0)), "component_id": component}).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id"))).drop("_key", "_n", "_component")


def keep_one_of_each(docs: DataFrame, words: int = 5, alike: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies, with the group's smallest ID.

    Of several such rows, also where all IDs are NULL, the one with the smallest
    text key stays.  NULL, empty and wordless texts have no near copies; of those,
    rows that repeat both ID and text count as one.
    """
    groups = near_duplicate_groups(docs, words, alike, id_col, text_col).select(
        F.col("key").alias("_key"), F.col("root").alias("_root"), F.col("component_id").alias("_component"))
    first = F.col("_root").isNull() | F.col(id_col).eqNullSafe(F.col("_component"))
    return (docs.withColumn("_key", text_key(F.col(text_col))).join(groups, "_key", "left").where(first)
            .groupBy("_root", F.when(F.col("_root").isNull(), row_key(id_col, text_col)).alias("_alone"))
            .agg(F.min_by(F.struct(*docs.columns), "_key").alias("_row")).select("_row.*"))
