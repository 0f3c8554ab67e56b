"""Removal of long passages that an earlier document already holds, byte for byte.

Every string of ``LENGTH`` bytes has an anchor: the one of its short substrings
that hashes lowest.  Equal strings have equal anchors, so only strings around
equal anchors need to meet.  Neighbouring strings mostly share an anchor and
travel as one piece of text, about one piece for 20 bytes.  Where pieces meet,
their strings are sorted and equal neighbours found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.count_filter import mix
from ringledger.llm.staging import staged
from ringledger.llm.suffix_order import HashedText, equal_strings

LENGTH = 50
ANCHOR = 12
CHUNK_BYTES = 4_000_000
BUCKET_BYTES = 8_000_000
SHARE_BYTES = 2_000_000  # of pieces, whose strings are matched at a time

# A piece holds ``count`` strings, the first of them at byte ``at`` of its
# document; its anchor lies ``anchor`` bytes into it.
PIECE = np.dtype([("doc_id", "i8"), ("row", "i8"), ("at", "i8"), ("count", "u1"), ("anchor", "u1")])


def _sections(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Texts in lists of about ``CHUNK_BYTES``; longer ones are cut so that no string is lost."""
    ready, size = [], 0
    for batch in batches:
        for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text"))):
            data = (text.as_py() or "").encode("utf-8", "replace")
            for at in range(0, len(data) - LENGTH + 1, CHUNK_BYTES):
                part = data[at:at + CHUNK_BYTES + LENGTH - 1]
                ready.append((doc_id.as_py(), row.as_py(), at, part))
                size += len(part)
                if size >= CHUNK_BYTES:
                    yield ready
                    ready, size = [], 0
    if ready:
        yield ready


def cut_pieces(sections: list[tuple[int, int, int, bytes]]) -> tuple[HashedText, np.ndarray, np.ndarray, np.ndarray]:
    """The joined text, its pieces, where each starts in it and the hash of its anchor."""
    text = HashedText(np.frombuffer(b"".join(s[3] for s in sections), np.uint8))
    sizes = np.array([len(s[3]) for s in sections])
    begins = np.cumsum(sizes) - sizes
    places = np.arange(len(text.data) - ANCHOR + 1)
    # The lowest hash, and of equal ones the leftmost; places take the lower 24 bits.
    lowest = mix(text.all_hashes(ANCHOR)) & ~np.uint64(2**24 - 1) | places.astype(np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchor = (lowest & np.uint64(2**24 - 1)).astype(np.int64)
    section = np.repeat(np.arange(len(sections)), sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= (begins + sizes)[section]
    new = inside & ((np.diff(anchor, prepend=-1) != 0) | (np.diff(section, prepend=-1) != 0))
    first = np.flatnonzero(new)
    pieces = np.zeros(len(first), PIECE)
    for i, name in enumerate(("doc_id", "row", "at")):
        pieces[name] = np.array([s[i] for s in sections], np.int64)[section[first]]
    pieces["at"] += first - begins[section[first]]
    pieces["count"] = np.bincount(np.cumsum(new)[inside] - 1, minlength=len(first))
    pieces["anchor"] = anchor[first] - first
    return text, pieces, first, mix(text.hashes(anchor[first], ANCHOR))


def settle_copies(text: HashedText, pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which pieces equal one of a document with a smaller ID, as a whole."""
    length = pieces["count"].astype(np.int64) + LENGTH - 1
    key = mix(text.hashes(first, length) + length.astype(np.uint64))
    order = np.lexsort((pieces["doc_id"], key))
    new = np.diff(key[order], prepend=~key[order[:1]]) != 0
    leader = np.empty(len(order), np.int64)
    leader[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    copies = np.flatnonzero((pieces["doc_id"] > pieces["doc_id"][leader]) & (length == length[leader]))
    settled = np.zeros(len(pieces), bool)
    settled[copies] = text.same(first[copies], first[leader[copies]], length[copies])
    return settled


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All whole numbers from each start on, ``count`` of them."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(int(count.sum()))


def repeated_strings(text: HashedText, pieces: np.ndarray, first: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and place in it of every string that a smaller ``doc_id`` also has."""
    count = pieces["count"].astype(np.int64)
    piece = np.repeat(np.arange(len(pieces)), count)
    at = _ranges(first, count)
    offset = at - first[piece]
    # Equal strings agree in the anchor, its place and both ends.
    ends = text.hashes(at, 8) * np.uint64(3) + text.hashes(at + LENGTH - 8, 8)
    group = mix(mix(anchors[piece] + (pieces["anchor"][piece] - offset).astype(np.uint64)) + ends)
    order = np.argsort(group, kind="stable")
    twice = np.diff(group[order]) == 0
    order = order[np.append(twice, False) | np.append(False, twice)] if len(order) else order
    if not len(order):
        return order, order
    _, number = np.unique(group[order], return_inverse=True)
    sorted_, string = equal_strings(text, at[order], number, LENGTH)
    order = order[sorted_]
    doc_id = pieces["doc_id"][piece[order]]
    least = np.minimum.reduceat(doc_id, np.flatnonzero(np.diff(string, prepend=-1)))
    gone = np.sort(order[doc_id > least[string]])
    return piece[gone], offset[gone]


def _spans(row: np.ndarray, at: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Repeated strings by row: ``count`` of them from each ``at`` on, as ``64 * at + count``."""
    order = np.argsort(row, kind="stable")
    rows, begins = np.unique(row[order], return_index=True)
    spans = pa.ListArray.from_arrays(pa.array(np.append(begins, len(row)), pa.int32()), pa.array((64 * at + count)[order], pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), spans], ["row", "spans"])


def _pack_pieces(docs: DataFrame, buckets: int) -> DataFrame:
    """Pieces packed by bucket of their anchor; ``row`` and ``spans`` instead where a copy is settled at once."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sections in _sections(batches):
            text, pieces, first, anchors = cut_pieces(sections)
            settled = settle_copies(text, pieces, first)
            if settled.any():
                spans = _spans(*(pieces[c][settled].astype(np.int64) for c in ("row", "at", "count")))
                bucket = pa.array(mix(spans["row"].to_numpy().view(np.uint64)) % np.uint64(buckets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [bucket, pa.nulls(len(spans), pa.int64()), pa.nulls(len(spans), pa.binary()), *spans.columns],
                    ["bucket", "n", "pieces", "row", "spans"])
            bucket = (anchors % np.uint64(buckets)).astype(np.int64)
            order = np.flatnonzero(~settled)
            order = order[np.argsort(bucket[order], kind="stable")]
            numbers, begins = np.unique(bucket[order], return_index=True)
            packed, compress = [], zstandard.ZstdCompressor(level=5).compress
            for members in np.split(order, begins[1:]) if len(order) else []:
                own = pieces[members]
                body = text.data[_ranges(first[members], own["count"].astype(np.int64) + LENGTH - 1)]
                packed.append(compress(b"".join(_steps(own[c]) for c in PIECE.names) + body.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int64()), pa.array(np.diff(np.append(begins, len(order))), pa.int64()),
                 pa.array(packed, pa.binary()), pa.nulls(len(packed), pa.int64()), pa.nulls(len(packed), pa.list_(pa.int64()))],
                ["bucket", "n", "pieces", "row", "spans"])

    return docs.mapInArrow(pack, "bucket long, n long, pieces binary, row long, spans array<long>")


def _steps(numbers: np.ndarray) -> bytes:
    """Differences between neighbours, all lowest bytes first, which compress well."""
    return np.diff(numbers, prepend=numbers.dtype.type(0)).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpack(n: int, packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces, their text and the hash of each one's anchor."""
    data, pieces, at = zstandard.ZstdDecompressor().decompress(packed), np.zeros(n, PIECE), 0
    for name in PIECE.names:
        width = PIECE[name].itemsize
        steps = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T
        pieces[name] = np.cumsum(np.ascontiguousarray(steps).view(PIECE[name]).ravel(), dtype=PIECE[name])
        at += n * width
    body = np.frombuffer(data, np.uint8, offset=at)
    length = pieces["count"].astype(np.int64) + LENGTH - 1
    return pieces, body, mix(HashedText(body).hashes(np.cumsum(length) - length + pieces["anchor"], ANCHOR))


def match_shares(pieces: np.ndarray, body: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and count of repeated strings among pieces, whose texts follow one another in ``body``.

    Equal strings have equal anchors, so a share of the anchors is matched at a time,
    which bounds the memory for hashes and order.
    """
    length = pieces["count"].astype(np.int64) + LENGTH - 1
    begins = np.cumsum(length) - length
    _, number, times = np.unique(anchors, return_inverse=True, return_counts=True)
    met = np.flatnonzero(times[number] > 1)
    shares = 1 + int(length[met].sum()) // SHARE_BYTES
    found = []
    for share in range(shares):
        members = met[number[met] % shares == share]
        text, own = HashedText(body[_ranges(begins[members], length[members])]), pieces[members]
        first = np.cumsum(length[members]) - length[members]
        copies = settle_copies(text, own, first)
        whole, own = own[copies], own[~copies]
        piece, offset = repeated_strings(text, own, first[~copies], anchors[members][~copies])
        starts = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(offset, prepend=-1) != 1))
        found.append((np.append(own["row"][piece[starts]], whole["row"]), np.append(own["at"][piece[starts]] + offset[starts], whole["at"]),
                      np.append(np.diff(np.append(starts, len(piece))), whole["count"])))
    row, at, count = (np.concatenate(f) for f in zip(*found))
    return row, at, count


def _match_pieces(bucket: pa.Table) -> pa.Table:
    """Spans of repeated strings among the pieces of one bucket, and those settled before."""
    settled = bucket.filter(pc.is_valid(bucket["row"])).select(["row", "spans"])
    sent = bucket.filter(pc.is_valid(bucket["n"]))
    if not len(sent):
        return settled
    parts = [_unpack(n.as_py(), packed.as_py()) for n, packed in zip(sent["n"], sent["pieces"])]
    spans = _spans(*match_shares(*(np.concatenate(p) for p in zip(*parts))))
    return pa.concat_tables([settled, pa.Table.from_batches([spans])])


def _shrink(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text for its way to its spans."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = [compress((t or "").encode("utf-8", "replace")) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(texts, pa.binary())], ["row", "doc_id", "text"])


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the bytes of repeated strings out of each text."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
            data = np.frombuffer(decompress(text.as_py()), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                at, count = np.divmod(np.concatenate([s.values.to_numpy() for s in spans]), 64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + count + LENGTH - 1, -1)
            removed = np.cumsum(edges)[:-1] > 0
            kept = data[~removed].tobytes()
            runs = int((np.diff(removed.astype(np.int8), prepend=0) > 0).sum())
            yield pa.RecordBatch.from_pylist([{
                "doc_id": doc_id.as_py(), "n_bytes": len(data), "n_removed": int(removed.sum()), "n_spans": runs,
                "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept}], pa.schema([
                    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept_sha256", pa.string()), ("kept", pa.binary())]))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each row of ``docs`` without passages of an earlier document.

    A byte goes if a string of ``LENGTH`` bytes around it also occurs in a
    document with a smaller ID.  Returns the ID, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept_sha256`` and ``kept``, the
    bytes that stay.  NULL texts are empty, a NULL ID comes after all others,
    and rows that share an ID do not affect each other.
    """
    last = F.lit(2**63 - 1)
    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"),
                       F.coalesce(F.col(id_col).cast("long"), last).alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    found = (_pack_pieces(rows, buckets).groupBy("bucket").applyInArrow(_match_pieces, "row long, spans array<long>"))
    spans = staged(found, "repeated-strings").groupBy("row").agg(F.collect_list("spans").alias("spans"))
    texts = rows.mapInArrow(_shrink, "row long, doc_id long, text binary")
    return (texts.join(spans, "row", "left").withColumn("doc_id", F.nullif("doc_id", last)).select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
