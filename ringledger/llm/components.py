"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.staging import staged

CHUNK_EDGES = 1_000_000  # edges that a task contracts at a time


def least_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges that are connected with a smaller one, and the smallest such node of each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    a, b = ends[:len(a)], ends[len(a):]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _contracted(edges: DataFrame, tasks: int) -> DataFrame:
    """Replace the edges of each chunk by one from every node to the smallest that the chunk connects it with."""

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(c).to_numpy() for c in "ab"])
            size += batch.num_rows
            if size >= CHUNK_EDGES:
                yield pa.RecordBatch.from_arrays([*map(pa.array, least_connected(*map(np.concatenate, zip(*held))))], ["a", "b"])
                held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([*map(pa.array, least_connected(*map(np.concatenate, zip(*held))))], ["a", "b"])

    return edges.coalesce(tasks).mapInArrow(contract, "a long, b long")


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node, which hangs on none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))).alias("end")).select("end.*")
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("edges")).where("hangs > 0 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every node in ``edges`` (columns ``a`` and ``b``) to the smallest
    node it is connected with: columns ``node`` and ``root``.

    Tasks contract chunks of edges first, which settles a graph of one chunk.  In a larger one,
    two steps then repeat until every component is a star around its smallest
    node, which takes few rounds.  Roots themselves have no row.
    """
    edges = staged(edges.where("a != b").select("a", "b"), "components")
    chunks = -(-edges.count() // CHUNK_EDGES)
    edges = staged(_contracted(edges, max(1, chunks)), "components")
    while chunks > 1 and not _are_stars(edges):
        edges = staged(_hang_smaller(_hang_larger(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
