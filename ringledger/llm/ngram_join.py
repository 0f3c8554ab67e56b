"""Similarity join of texts by their word n-grams, through tries.

Sets that are alike differ in few n-grams.  Dealt into more parts than that,
they have some parts exactly in common, and such parts bring together the texts
that a trie then compares in full (see ``set_trie``).  Large clusters are cut
into blocks, so a task holds a bounded number of texts.  Those of them that hold
texts of different groups are dealt anew by the rarest n-grams of each text.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.components import connected_components
from ringledger.llm.count_filter import mix
from ringledger.llm.set_trie import linked_sets
from ringledger.llm.staging import rows_with_keys, staged, text_key
from ringledger.llm.words import WordReader, chunks, shingle_hashes

COMMON = 100  # texts that share a part before it counts as common
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 500_000
SPREAD = 64  # tasks that share the texts of a large cluster
CENTRES = 32  # texts of a large cluster that all its blocks are compared with


class Bands:
    """Ranges of set sizes, such that similar sets lie in the same or in neighbouring ones."""

    def __init__(self, alike: int) -> None:
        self.alike, self.starts = alike, [1]
        while self.starts[-1] < 2**40:
            self.starts.append(max(self.starts[-1] + 1, -(-self.starts[-1] * 100 // alike)))
        differ = [2 * (end - 1) * (100 - alike) // (100 + alike) for end in self.starts[1:]]
        # So many parts are the same in any two similar sets of a band, and the rest may differ.
        self.same = [2 + d // 4 if d else 1 for d in differ]
        self.parts = [d + s for d, s in zip(differ, self.same)]

    def of(self, size: int) -> list[int]:
        """The band of a set, and the next one if it has similar sets there."""
        band = int(np.searchsorted(self.starts, size, "right")) - 1
        return [band, band + 1] if 100 * size >= self.alike * self.starts[band + 1] else [band]


def part_signatures(shingles: np.ndarray, parts: int) -> np.ndarray:
    """Deal a set into ``parts`` by hash; each part's signature depends on all it holds."""
    hashes = mix(shingles.view(np.uint64))
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, (hashes % np.uint64(parts)).astype(np.int64), mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)))
    return mix(sums + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def signatures(texts: DataFrame, words: int, bands: Bands) -> DataFrame:
    """Rows ``node``, ``size``, ``band``, ``signature`` for each part of each text's
    set, and one without a band for the text itself."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch, chunk in chunks(batches, 100_000):
            numbers, starts = reader.read(chunk)
            nodes, found = batch.column("node").to_numpy(), []
            for node, shingles in zip(nodes, shingle_hashes(reader.keys[numbers], starts, words)):
                found.append((node, len(shingles), -1, np.array([node])))
                for band in bands.of(len(shingles)) if len(shingles) else []:
                    found.append((node, len(shingles), band, part_signatures(shingles, bands.parts[band])))
            times = [len(f[3]) for f in found]
            columns = [np.repeat(np.array([f[i] for f in found], np.int64), times) for i in range(3)]
            band = pa.array(columns[2].astype(np.int32), mask=columns[2] < 0)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:2]), band, pa.array(np.concatenate([f[3] for f in found]))],
                                             ["node", "size", "band", "signature"])

    return texts.select("node", "text").mapInArrow(sign, "node long, size long, band int, signature long")


def shared_parts(parts: DataFrame) -> DataFrame:
    """For each text and the first text (``hub``) of those that share a part with it: the number
    of such ``parts``, how many are ``common``, and how ``central`` the text is among them."""
    together = Window.partitionBy("band", "signature")
    return (parts.withColumns({"texts": F.count("*").over(together), "hub": F.min("node").over(together)})
            .where("texts > 1 OR band IS NULL").groupBy("node", "size", "band", "hub")
            .agg(F.count("*").alias("parts"), F.count_if(F.col("texts") > COMMON).alias("common"), F.sum("texts").alias("central")))


def likely_neighbours(shared: DataFrame, bands: Bands) -> DataFrame:
    """Leave out what cannot lead to a similar text, with which a text has ``same`` parts in common.

    These are texts that have fewer parts in common with all others together, and meetings in common
    parts where the text has fewer of those: any similar text is met in another part too.
    """
    enough = F.element_at(F.array(*map(F.lit, bands.same)), F.col("band") + 1)
    text = Window.partitionBy("node", "band")
    return (shared.where("band IS NOT NULL")
            .withColumns({"all_parts": F.sum("parts").over(text), "all_common": F.sum("common").over(text)})
            .where((F.col("all_parts") >= enough) & ((F.col("parts") > F.col("common")) | (F.col("all_common") >= enough))))


def _blocks(texts: str, shingles: str) -> F.Column:
    return F.ceil(F.greatest(F.col(texts) / BLOCK_TEXTS, F.col(shingles) / BLOCK_SHINGLES, F.lit(1)))


def clusters(neighbours: DataFrame) -> DataFrame:
    """Texts that may be connected: ``node``, ``size``, ``central``, ``cluster``, and the ``block``
    of the cluster's ``blocks`` that the text is in."""
    nodes = neighbours.groupBy("node", "size").agg(F.sum("central").alias("central"))
    roots = connected_components(neighbours.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    placed = nodes.join(roots, "node", "left").withColumn("cluster", F.coalesce("root", "node")).drop("root")
    sizes = placed.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles")).where("texts > 1")
    return (placed.join(sizes, "cluster").withColumn("blocks", _blocks("texts", "shingles"))
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).drop("texts", "shingles"))


def blocks_with_centres(members: DataFrame) -> DataFrame:
    """Each block of a cluster, and with it the most central texts of the cluster."""
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("central"), "node"))
    centres = members.where("blocks > 1").withColumn("rank", rank).where(F.col("rank") <= CENTRES)
    everywhere = centres.select("node", "cluster", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    return members.select("node", "cluster", "block").union(everywhere).distinct().withColumn("other", F.lit(0).cast("long"))


def _with_cluster_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Join ``facts``, a row for each of few large clusters, to the texts of those clusters,
    each of which is spread over several tasks."""
    part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    return (rows.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int"))
            .join(facts.select("*", part), ["cluster", "part"]).drop("part"))


def blocks_with_outsiders(members: DataFrame, roots: DataFrame) -> DataFrame:
    """For clusters of several blocks: each block with each block of the texts
    that are not connected with the largest group of the cluster."""
    placed = members.where("blocks > 1").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = (placed.groupBy("cluster", "root").agg(F.count("*").alias("texts")).groupBy("cluster")
            .agg(F.max_by("root", F.struct("texts", "root")).alias("main")))
    outside = _with_cluster_facts(placed, main).where("root != main").select("node", "cluster", "size", "blocks")
    several = (outside.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles"))
               .select("cluster", _blocks("texts", "shingles").alias("others")))
    first = F.lit(0).cast("long")
    inside = _with_cluster_facts(members, several).select("node", "cluster", "block", F.explode(F.sequence(first, F.col("others") - 1)).alias("other"))
    beside = _with_cluster_facts(outside, several).select(
        "node", "cluster", F.explode(F.sequence(first, F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("node"), "others").alias("other"))
    return inside.union(beside).distinct()


Sets = Callable[[list[bytes]], list[np.ndarray]]


def word_sets(words: int) -> Sets:
    """The word shingles of each text, for texts that have words."""
    reader = WordReader()

    def sets(texts: list[bytes]) -> list[np.ndarray]:
        numbers, starts = reader.read(texts)
        return list(shingle_hashes(reader.keys[numbers], starts, words))

    return sets


def links_within(units: DataFrame, texts: DataFrame, sets: Callable[[], Sets], alike: int) -> DataFrame:
    """Compare the texts of each unit (``cluster``, ``block``, ``other``) in a trie of the
    sets that ``sets``, called once a task, makes of them.  Returns links ``a``, ``b`` that
    connect what is connected in the unit."""
    unit = ["cluster", "block", "other"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = sets()
        rows = (row for batch in batches for row in zip(
            *(batch.column(c).to_pylist() for c in [*unit, "node"]), batch.column("text").cast(pa.binary()).to_pylist()))
        for _, members in itertools.groupby(rows, lambda row: row[:3]):
            *_, nodes, found = zip(*sorted(members))
            group = linked_sets(make(list(found)), alike)
            nodes, moved = np.array(nodes), group != np.arange(len(group))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[group[moved]])], ["a", "b"])

    rows = units.join(texts.select("node", "text"), "node").select(*unit, "node", "text")
    return rows.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(compare, "a long, b long")


def apart_in_clusters(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of clusters of several blocks that are not connected throughout: ``node`` and ``root``."""
    placed = members.where("blocks > 1").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("cluster").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    return _with_cluster_facts(placed, split).select("node", "root")


def set_members(texts: DataFrame, sets: Callable[[], Sets]) -> DataFrame:
    """Rows ``node``, ``root``, ``size`` and ``value``, one for each value of each text's set."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = sets()
        for batch, chunk in chunks(batches, 100_000):
            found = make(chunk)
            sizes = np.array([len(s) for s in found], np.int64)
            columns = [np.repeat(c, sizes) for c in (batch.column("node").to_numpy(), batch.column("root").to_numpy(), sizes)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.concatenate(found).view(np.int64))],
                                             ["node", "root", "size", "value"])

    return texts.select("node", "root", "text").mapInArrow(spread, "node long, root long, size long, value long")


def meetings_in_rare_values(values: DataFrame, alike: int) -> DataFrame:
    """Bring together texts of different roots that can be ``alike`` per cent the same:
    ``node``, ``size``, ``hub`` and ``central``.

    The rarest values of a set, one more than may be missing from a similar one, include a value
    that is also among the rarest of the similar set.  So passages that many texts have in common
    bring none together, as long as enough of each text is its own.
    """
    held = values.groupBy("value").agg(F.count("*").alias("texts"), F.min("root").alias("least"), F.max("root").alias("most"))
    text = Window.partitionBy("node")
    # Values that one text alone holds come first and need no row.
    place = F.col("size") - F.count("*").over(text) + F.row_number().over(text.orderBy("texts", "value"))
    rare = (values.join(held.where("texts > 1"), "value").withColumn("place", place)
            .where(F.col("place") <= F.floor(F.col("size") * (100 - alike) / 100) + 1).where("least != most"))
    together = Window.partitionBy("value")
    return (rare.withColumns({"texts": F.count("*").over(together), "hub": F.min("node").over(together)})
            .where("texts > 1").groupBy("node", "size", "hub").agg(F.sum("texts").alias("central")))


def connected_texts(neighbours: DataFrame, texts: DataFrame, sets: Callable[[], Sets], alike: int) -> DataFrame:
    """Connect texts whose sets are ``alike`` per cent the same: ``node`` and ``root``.

    ``neighbours`` has ``node``, ``size``, ``hub`` and ``central``; texts are only compared when such rows
    connect them.  ``texts`` has ``node`` and ``text``.
    """
    members = staged(clusters(staged(neighbours, "neighbours")), "clusters")
    links = staged(links_within(blocks_with_centres(members), texts, sets, alike), "links")
    roots = connected_components(links)
    apart = staged(apart_in_clusters(members, roots), "apart")
    if apart.isEmpty():
        return roots
    values = staged(set_members(texts.join(apart, "node"), sets), "values")
    members = staged(clusters(staged(meetings_in_rare_values(values, alike), "neighbours")), "clusters")
    links = links.union(staged(links_within(blocks_with_centres(members), texts, sets, alike), "links"))
    roots = connected_components(links)
    if members.where("blocks > 1").isEmpty():
        return roots
    further = staged(links_within(blocks_with_outsiders(members, roots), texts, sets, alike), "links")
    return roots if further.isEmpty() else connected_components(links.union(further))


def texts_to_compare(neighbours: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the texts that have ``neighbours``, from all ``texts``, which are stored by ``key``."""
    keys = texts.select("node", "key").join(neighbours.select("node"), "node", "left_semi")
    return rows_with_keys(texts, keys, "key").select("node", "text")


def link_similar(docs: DataFrame, words: int = 5, alike: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its ID, ``n_shingles`` and ``component_id``, the smallest ID that links lead to.

    Two texts are linked when their sets of ``words``-word shingles are at least ``alike`` per cent
    the same.  A text with fewer words is one shingle.  NULL, empty and wordless texts have none and
    are linked with nothing, so their component is their own ID.  Repeated rows stay; rows with equal
    texts are linked, and a NULL ID stands only for a component without other IDs.
    """
    bands = Bands(alike)
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    texts = staged(rows.groupBy("key").agg(F.min("id").alias("id"), F.first("text").alias("text"))
                   .withColumn("node", F.monotonically_increasing_id()), "texts", key="key")
    shared = staged(shared_parts(signatures(texts, words, bands)), "shared-parts")
    neighbours = staged(likely_neighbours(shared, bands), "neighbours")
    compared = staged(texts_to_compare(neighbours, texts), "texts")
    roots = connected_texts(neighbours, compared, lambda: word_sets(words), alike)
    sizes = shared.where("band IS NULL").select("node", F.col("size").alias("n_shingles"))
    placed = (texts.select("node", "key", "id").join(sizes, "node").where("n_shingles > 0").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    least = placed.groupBy("root").agg(F.min("id").alias("least"))
    found = placed.join(least, "root").select("key", "n_shingles", "least")
    return rows.select("id", "key").join(found, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"),
        F.when(F.col("n_shingles").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))
