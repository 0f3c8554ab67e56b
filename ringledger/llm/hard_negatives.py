"""Hard negatives: rows of another label that score just below a positive.

The scores of an anchor's positives are upper limits.  They divide all lower
scores into slots that do not overlap.  Each task keeps the best few rows of a
slot, and merging slots from the lowest limit up answers every window at once,
however much the windows overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.staging import staged

ANCHOR_BYTES = 32_000_000  # of anchors that are searched for, and broadcast, at a time
TILE = 4_000_000  # scores that a task works out at a time


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers; an error where one does not fit 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([list(map(int, row)) for row in m], object).reshape(m.shape) for m in (a, b)]
    return (whole[0] @ whole[1].T).astype(np.int64)


class BestRows:
    """The ``most`` best rows of each group: highest score, then smallest ID."""

    def __init__(self, groups: int, most: int) -> None:
        self.most, self.rows = most, np.zeros((3, 0), np.int64)  # group, score, ID
        self.least = np.full(groups, np.iinfo(np.int64).min)  # score that a row needs to get in

    def offer(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([group, score, row_id])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.flatnonzero(np.diff(rows[0], prepend=-1))
        rank = np.arange(rows.shape[1]) - np.repeat(first, np.diff(first, append=rows.shape[1]))
        self.rows = rows[:, rank < self.most]
        full = rows[:, rank == self.most - 1]
        self.least[full[0]] = full[1]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // len(vectors))


def best_rows(rows: DataFrame, anchors: pa.Table, most: int, limits: np.ndarray | None = None, share: int = 0) -> DataFrame:
    """Rows ``anchor``, ``slot``, ``score``, ``id``: for each anchor its best rows of the same label.

    With ``limits``, each anchor's scores from high to low, rows of other labels
    count instead, the best of each slot: slot i takes scores up to limit i that are
    above limit i + 1 and at least ``share`` per cent of limit i.
    """
    slots = 1 if limits is None else limits.shape[1]
    given = rows.sparkSession.sparkContext.broadcast((*(anchors[c].to_numpy() for c in ("id", "label")), _matrix(
        anchors["vector"].combine_chunks()), limits))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, limits = given.value
        best, step = BestRows(len(ids) * slots, most), max(1, TILE // len(ids))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                scores = exact_products(_matrix(part.column("vector")), vectors)
                row_ids, same = part.column("id").to_numpy(), part.column("label").to_numpy()[:, None] == labels
                if limits is None:
                    slot, wanted = np.zeros(scores.shape, np.int8), same & (row_ids[:, None] != ids)
                else:
                    slot = sum((scores <= limits[:, i]).astype(np.int8) for i in range(slots)) - np.int8(1)
                    wanted = ~same & (slot >= 0)
                row, anchor = np.nonzero(wanted)
                slot, score = slot[row, anchor], scores[row, anchor]
                group = anchor * slots + slot
                good = score >= best.least[group]
                if limits is not None:
                    good &= 100 * score >= share * limits[anchor, slot]
                best.offer(group[good], score[good], row_ids[row[good]])
        group, score, row_id = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(ids[group // slots]), pa.array((group % slots).astype(np.int32)),
                                          pa.array(score), pa.array(row_id)], ["anchor", "slot", "score", "id"])

    found = rows.mapInArrow(search, "anchor long, slot int, score long, id long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _windows(slots: DataFrame, count: int, most: int) -> DataFrame:
    """Merge each anchor's slots: entry i of ``best`` has the best rows up to limit i, best first."""
    entry = F.struct((-F.col("score")).alias("below"), F.col("id"))
    merged = slots.groupBy("anchor").agg(*(F.collect_list(F.when(F.col("slot") == i, entry)).alias(f"slot{i}") for i in range(count)))
    for i in reversed(range(count)):
        rows = F.col(f"slot{i}") if i == count - 1 else F.concat(f"slot{i}", f"slot{i + 1}")
        merged = merged.withColumn(f"slot{i}", F.slice(F.array_sort(rows), 1, most))
    return merged.select("anchor", F.array(*(f"slot{i}" for i in range(count))).alias("best"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score at most as
    high as the positive and at least ``share`` per cent of that.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Components are rounded down to 1/``scale``, and a score is the inner product
    with the anchor in whole steps.  Positives have the anchor's label, negatives another one; ties go
    to the smaller ID.  Rows with a NULL ID, label, vector or component, or one that is not finite, take no
    part.  Of rows that repeat an ID, one is the anchor, none its positive, and each may be a negative.
    Vectors of different lengths are an error.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    anchors = staged(vectors.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    vectors = vectors.drop("is_anchor")
    number, length = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    batches = math.ceil(number * 8 * (length or 1) / ANCHOR_BYTES)
    found = []
    for i in range(batches):
        batch = anchors.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == i).toArrow()
        if not len(batch):
            continue
        near = staged(best_rows(vectors, batch, positives), "positives")
        limits = _limits(batch["id"].to_numpy(), near.select("anchor", "rank", "score").toArrow(), positives)
        slots = staged(best_rows(vectors, batch, negatives, limits, share), "negatives")
        found.append(near.join(_windows(slots, positives, negatives), "anchor").select(
            F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.posexplode(F.filter(F.get("best", F.col("rank") - 1), lambda x: -100 * x["below"] >= share * F.col("score"))).alias("at", "row")))
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found).select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
                                                 "positive_score", (-F.col("row.below")).alias("negative_score"))


def _limits(ids: np.ndarray, near: pa.Table, positives: int) -> np.ndarray:
    """The scores of each anchor's positives, from high to low; missing ones are below all scores."""
    order = np.argsort(ids)
    limits = np.full((len(ids), positives), np.iinfo(np.int64).min // 200)
    limits[order[np.searchsorted(ids[order], near["anchor"].to_numpy())], near["rank"].to_numpy() - 1] = near["score"].to_numpy()
    return limits
