"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Character shingles give each line a MinHash signature.  Lines that agree in a
band of it are candidates, their full shingle sets decide, and connected lines
form one group, of which the first line stays.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.components import connected_components, least_connected
from ringledger.llm.ngram_join import connected_texts
from ringledger.llm.staging import row_key, staged

SHINGLE = 8
# Lines four fifths alike agree in one of ten bands of four with a chance of 99.5 %.
BANDS, ROWS = 10, 4
HUB_LINES, HUB_CHARACTERS = 2000, 500_000  # that a task compares with each other at once
COLUMNS = 5000  # shingles that are counted at a time


def line_key(line):
    """Address of a line's text, as a column."""
    return F.unhex(F.md5(line))


def _signatures(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Band hashes of each line, one row per line.  ``codes`` holds the
    characters of all lines, each closed by a line feed."""
    shingles = np.zeros(len(codes), np.uint32)
    for i in range(SHINGLE):
        shingles = (shingles ^ np.roll(codes, -i)) * np.uint32(0x01000193)
    shingles ^= shingles >> np.uint32(15)
    cuts = np.stack([starts, ends - SHINGLE + 1], axis=1).ravel()
    draw = np.random.default_rng(1)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for row in range(BANDS * ROWS):
        factor, shift = draw.integers(1, 2**32, 2, np.uint32)
        least = np.minimum.reduceat((shingles ^ shift) * (factor | np.uint32(1)), cuts)[::2]
        band = row // ROWS
        bands[:, band] = (bands[:, band] + least + np.uint64(band + 1)) * np.uint64(0x9E3779B97F4A7C15)
        bands[:, band] ^= bands[:, band] >> np.uint64(29)
    return bands.view(np.int64)


def line_bands(lines: DataFrame) -> DataFrame:
    """Rows ``node``, ``size`` (in characters) and ``band``, one for each band of each
    line's signature; every ``text`` must have at least ``SHINGLE`` characters."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                text = "\n".join([*part.column("text").to_pylist(), ""])
                codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
                ends = np.flatnonzero(codes == 10)
                starts = np.append(0, ends[:-1] + 1)
                columns = [np.repeat(part.column("node").to_numpy(), BANDS), np.repeat(ends - starts, BANDS)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(_signatures(codes, starts, ends).ravel())], ["node", "size", "band"])

    return lines.select("node", "text").mapInArrow(sign, "node long, size long, band long")


def _shingle_sets(lines: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct hashes of the character shingles of each line."""
    codes = np.frombuffer(b"\n".join([*lines, b""]).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(codes == 10)
    shingles = np.zeros(len(codes), np.uint64)
    for i in range(SHINGLE):
        shingles = (shingles ^ np.roll(codes, -i)) * np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(32)
    found = []
    for start, end in zip(np.append(0, ends[:-1] + 1), ends):
        line = np.sort(shingles[start:end - SHINGLE + 1])
        found.append(line[np.append(True, line[1:] != line[:-1])])
    return found


def _overlaps(lines: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """How many distinct shingles each two of ``n`` lines share; ``shingles`` are sorted numbers from 0."""
    shared = np.zeros((n, n), np.float32)
    cuts = np.searchsorted(shingles, np.arange(0, shingles[-1] + 1 + COLUMNS, COLUMNS))
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        held = np.zeros((n, min(COLUMNS, int(shingles[-1]) + 1 - i * COLUMNS)), np.float32)
        held[lines[start:end], shingles[start:end] - i * COLUMNS] = 1
        shared += held @ held.T
    return shared


def alike_in_units(lines: list[bytes], sizes: list[int], alike: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect alike lines of each unit; units follow each other and have so many lines."""
    sets = _shingle_sets(lines)
    line = np.repeat(np.arange(len(lines)), [len(s) for s in sets])
    unit = np.repeat(np.arange(len(sizes)), sizes)
    # The unit takes the upper 16 bits, so one sort arranges the shingles of all units.
    keys = unit.astype(np.uint64)[line] << np.uint64(48) | np.concatenate(sets) >> np.uint64(16)
    order = np.argsort(keys)
    keys, line = keys[order], line[order]
    number = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
    firsts = np.cumsum([0, *sizes])
    cuts = np.searchsorted(keys, np.arange(len(sizes) + 1, dtype=np.uint64) << np.uint64(48))
    found = []
    for first, n, start, end in zip(firsts, sizes, cuts, cuts[1:]):
        shared = _overlaps(line[start:end] - first, number[start:end] - number[start], n)
        own = shared.diagonal()
        a, b = np.nonzero(np.tril((100 + alike) * shared >= alike * (own[:, None] + own), -1))
        found.append((a + first, b + first))
    return least_connected(*map(np.concatenate, zip(*found)))


def links_around_hubs(meetings: DataFrame, alike: int) -> DataFrame:
    """Compare the lines (``node``, ``text``) of each ``hub`` with each other: links ``a``, ``b``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(
            *(batch.column(c).to_pylist() for c in ("hub", "node")), batch.column("text").cast(pa.binary()).to_pylist()))
        nodes, lines, sizes = [], [], []

        def links() -> pa.RecordBatch:
            found = alike_in_units(lines, sizes, alike)
            return pa.RecordBatch.from_arrays([pa.array(np.array(nodes)[side]) for side in found], ["a", "b"])

        for _, members in itertools.groupby(rows, lambda row: row[0]):
            _, more, texts = zip(*members)
            nodes += more
            lines += texts
            sizes.append(len(more))
            if len(lines) > 1000:
                yield links()
                nodes, lines, sizes = [], [], []
        if lines:
            yield links()

    return meetings.repartition("hub").sortWithinPartitions("hub").mapInArrow(compare, "a long, b long")


def similar_lines(lines: DataFrame, alike: int = 80) -> DataFrame:
    """Connect different lines that are nearly the same: ``node`` and ``root``.

    ``lines`` has ``node`` and ``text``, each line once.  Lines that share a band are compared in
    full, together with those of other bands that have the same first line (``hub``).  Where these
    are more than a task should hold, they are compared in blocks.
    """
    together = Window.partitionBy("band")
    met = staged(line_bands(lines).withColumns({"lines": F.count("*").over(together), "hub": F.min("node").over(together)})
                 .where("lines > 1").groupBy("node", "size", "hub").agg(F.sum("lines").alias("central")), "neighbours")
    fits = (F.count("*") <= HUB_LINES) & (F.sum("size") <= HUB_CHARACTERS)
    hubs = met.groupBy("hub").agg(fits.alias("fits"))
    meetings = staged(met.join(hubs, "hub").join(lines, "node"), "meetings")
    links = staged(links_around_hubs(meetings.where("fits").select("hub", "node", "text"), alike), "links")
    large = meetings.where("NOT fits")
    if not large.isEmpty():
        texts = staged(large.select("node", "text").distinct(), "texts")
        further = connected_texts(large.select("node", "size", "hub", "central"), texts, lambda: _shingle_sets, alike)
        links = links.union(further.toDF("a", "b"))
    return connected_components(links)


def repeated_lines(docs: DataFrame, alike: int = 80, shortest: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines of ``docs`` that repeat an earlier one: ``row`` (see ``row_key``),
    ``doc_id``, ``line_number`` from 0, and ``first_doc_id`` and ``first_line``
    for the line that stays.

    Earlier means a smaller ID, then a smaller line number; NULL IDs come
    first.  Lines with fewer than ``shortest`` characters between blanks are never
    listed, nor are blank ones.  Those with fewer than ``SHINGLE`` only count as repeats
    when they are exactly the same.
    """
    # The row's key is made before its lines are dealt out, so it is worked out once a row.
    rows = docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row"), F.split(text_col, "\n").alias("lines"))
    places = (rows.select("doc_id", "row", F.posexplode("lines").alias("line_number", "line"))
              .where(F.length(F.trim("line")) >= max(1, shortest)).withColumn("key", line_key(F.col("line"))))
    lines = staged(places.groupBy("key").agg(F.first("line").alias("text"), F.count("*").alias("n"),
                                             F.min(F.struct("doc_id", "line_number", "row")).alias("first"))
                   .withColumn("node", F.monotonically_increasing_id()), "lines")
    roots = similar_lines(lines.where(F.length(F.trim("text")) >= SHINGLE).select("node", "text"), alike)
    rooted = lines.select("node", "key", "n", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = rooted.groupBy("root").agg(F.sum("n").alias("n"), F.min("first").alias("first")).where("n > 1").drop("n")
    kept = rooted.select("key", "root").join(groups, "root").select("key", "first")
    return places.select("row", "doc_id", "line_number", "key").join(kept, "key").where(
        ~(F.col("row").eqNullSafe(F.col("first.row")) & (F.col("line_number") == F.col("first.line_number")))).select(
        "row", "doc_id", "line_number", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_number").alias("first_line"))


def drop_repeated_lines(docs: DataFrame, alike: int = 80, shortest: int = SHINGLE, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one (see :func:`repeated_lines`).

    Every row and column stays; a NULL text stays NULL, and a text of repeats
    alone becomes empty.  Rows equal in ID and text keep the same lines.
    """
    gone = repeated_lines(docs, alike, shortest, id_col, text_col).groupBy("row").agg(F.collect_set("line_number").alias("_gone"))
    lines = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("_gone", i))
    return (docs.withColumn("_row", row_key(id_col, text_col)).join(gone.withColumnRenamed("row", "_row"), "_row", "left")
            .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(lines, "\n")))
            .select(docs.columns))
