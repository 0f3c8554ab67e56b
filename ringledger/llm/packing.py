"""Packing of documents into training sequences of one length.

Texts become token IDs.  A long document fills whole sequences of its own;
what is left of it, and every short document, is one piece.  A cutting-stock
plan over the histogram of piece lengths says which lengths share a sequence,
and the pieces of each length are numbered and dealt to the plan's places.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringledger.llm.cutting_stock import cutting_plan
from ringledger.llm.staging import staged

# Lengths are planned in steps of so many tokens.
GRAIN = 8
GROUP = 20_000


class WordIds(dict):
    """Token IDs of a word as little-endian bytes, kept for words met before.

    The vocabulary must lower case and drop white space, so that a text's IDs
    are those of its words one after the other.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 700_000) -> None:
        super().__init__()
        self.tokenizer, self.most = tokenizer, most

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,;:!?#$%&*|")
        if core.isalpha():  # of bytes: a run of ASCII letters is one piece, and so is what follows it
            if core != word:
                return self[core] + self[word[len(core):]]
            ids = [token.id for token in self.tokenizer.model.tokenize(word.lower().decode())]
        else:
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        if len(self) >= self.most:
            self.clear()
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def of_text(self, text: bytes) -> bytes:
        """Token IDs of a text; special strings are told apart by case."""
        words = (text if b"<|" in text else text.lower()).split()
        return b"".join(map(self.__getitem__, words))


def cut_pieces(docs: DataFrame, tokenizer_json: str, length: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most ``length`` tokens, with ``doc_id``, ``start``,
    ``length``, ``ids_crc32`` and ``doc_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = struct.pack("<I", end_id)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(Tokenizer.from_str(shared.value))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = ids_of.of_text(text.as_py() or b"") + end
                rows += [(doc_id, at // 4, len(piece := ids[at:at + 4 * length]) // 4, zlib.crc32(piece), len(ids) // 4)
                         for at in range(0, len(ids), 4 * length)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _ranked(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each ``size`` from 0.  Pieces are numbered in
    groups of bounded size first, so that a common size is no single task."""
    groups = 1 + total // GROUP
    order = ["doc_id", "start", "ids_crc32", "length", "doc_tokens"]
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = (dealt.groupBy("size", "part").count().withColumn("before", F.coalesce(F.sum("count").over(
        Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("count"))
    inside = F.row_number().over(Window.partitionBy("size", "part").orderBy(*order)) - 1
    return (dealt.withColumn("inside", inside).join(before, ["size", "part"])
            .withColumn("rank", F.col("before") + F.col("inside")).drop("part", "inside", "before"))


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """For each size, runs of ranks and the sequences they go to:
    ``(size, first rank, end rank, first sequence, pieces in each sequence)``.

    The full size has sequences of its own and is not part of the plan.
    """
    whole = histogram.get(capacity, 0)
    places, next_rank, sequence = [(capacity, 0, whole, 0, 1)], np.zeros(capacity, int), whole
    demand = np.array([histogram.get(size, 0) for size in range(1, capacity)], int)
    for pattern, bars in cutting_plan(demand, capacity) if demand.any() else []:
        for i in np.flatnonzero(pattern):
            end = next_rank[i] + pattern[i] * bars
            places.append((int(i) + 1, int(next_rank[i]), int(end), sequence, int(pattern[i])))
            next_rank[i] = end
        sequence += bars
    return places


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack every row of ``docs`` into sequences of ``length`` tokens.

    A document's tokens are those of its text, then ``end_id``, so a NULL or
    empty text has one.  Returns a row per piece: ``doc_id``, ``start``,
    ``length``, ``ids_crc32`` (CRC-32 of the IDs as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset``.  Repeated rows
    and NULL IDs are packed like others; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = staged(cut_pieces(docs, f.read(), length, end_id, id_col, text_col), "token-pieces")
    sized = pieces.withColumn("size", F.ceil(F.col("length") / GRAIN).cast("int"))
    histogram = dict(map(tuple, sized.groupBy("size").count().collect()))  # at most length / GRAIN rows
    places = spark.createDataFrame(plan_places(histogram, length // GRAIN),
                                   "size int, first long, end long, sequence long, each long")
    spot = F.col("rank") - F.col("first")
    placed = (_ranked(sized, sum(histogram.values())).join(F.broadcast(places), "size")
              .where("rank >= first and rank < end")
              .withColumn("sequence_id", F.col("sequence") + F.floor(spot / F.col("each"))))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
