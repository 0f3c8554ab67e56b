"""Stretches of text that repeat one sequence of words over and over.

Every word of such a run occurs in it several times.  So a word that is rarer
than that within its segment splits the segment, and the parts are split again
until all words left are frequent enough.  Few segments of ordinary text survive.
In those, the lag from each position to the next copy of the words there shows
the runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.llm.words import Numbering, chunks

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _positions(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the segments, and the segment that each belongs to."""
    lengths = ends - starts
    segment = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths), segment


def frequent_segments(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Split the segments at words that occur in them fewer than ``repeats`` times, again and
    again, and keep what has ``least`` words or more and no such word."""
    settled = []
    while True:
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        at, segment = _positions(starts, ends)
        _, which, counts = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        frequent = counts[which] >= repeats
        whole = np.logical_and.reduceat(frequent, np.flatnonzero(np.diff(segment, prepend=-1)))
        settled.append(np.stack([starts[whole], ends[whole]]))
        left = frequent & ~whole[segment]
        at, segment = at[left], segment[left]
        first = (np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0)
        last = np.append(first[1:], True)[:len(first)]
        starts, ends = at[first], at[last] + 1
    found = np.concatenate(settled, axis=1) if settled else np.zeros((2, 0), np.int64)
    return found[0], found[1]


def find_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Rows (start, length, period) of the runs within the given segments of ``words``.

    Takes n log n steps.  Within a run of period p, any ``size`` >= p words recur
    first after exactly p words, so a stretch of positions with that lag is a run.
    """
    at, segment = _positions(*frequent_segments(words, starts, ends, least, repeats))
    runs, size = [np.zeros((0, 3), np.int64)], 1
    first_size = 2 ** int(np.log2(least / 1.5))
    _, copy = np.unique(segment * (int(words.max(initial=0)) + 1) + words[at], return_inverse=True)
    while len(at):
        if size >= first_size:
            order = np.argsort(copy, kind="stable")
            same = copy[order[1:]] == copy[order[:-1]]
            lag = np.zeros(len(at), np.int64)
            lag[order[:-1][same]] = (at[order[1:]] - at[order[:-1]])[same]
            lag[(lag > size) | ((lag <= size // 2) & (size > first_size))] = 0
            turns = np.flatnonzero((np.diff(lag, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
            period, times = lag[turns], np.diff(turns, append=len(lag))
            length = times - 1 + period + size
            runs.append(np.stack([at[turns], length, period], axis=1)[(period > 0) & (length >= np.maximum(least, repeats * period))])
        # Join each stretch of ``size`` words with the next one, where the segment has room.
        longer = np.flatnonzero(segment[size:] == segment[:-size]) if size < len(at) else np.zeros(0, np.int64)
        # ``at`` holds the starts that are left, so the next stretch begins ``size`` places on.
        _, joined = np.unique(copy[longer] * (int(copy.max()) + 1) + copy[longer + size], return_inverse=True)
        at, segment, copy, size = at[longer], segment[longer], joined, 2 * size
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 24, repeats: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its ID, ``runs`` and ``collapsed``, the text without their repetitions.

    A run is a longest stretch of words whose smallest period fits in ``repeats`` times or more, with
    at least ``least`` words; ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` by
    start.  Of each run the first period stays.  The words that stay are joined by one space.  NULL,
    empty and blank texts have no runs and collapse to an empty text.  Repeated rows and NULL IDs each
    keep their row; other columns are ignored.
    """
    if repeats < 3 or least < 2:
        raise ValueError("a run needs at least 3 repeats and 2 words")

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbering()
        for batch, texts in chunks(batches, 200_000):
            if len(numbers) > 500_000:
                numbers = Numbering()
            found = [text.split() for text in texts]
            ends = np.cumsum([len(w) for w in found])
            starts = np.concatenate([[0], ends[:-1]])
            words = np.fromiter((numbers[w] for text in found for w in text), np.int64, ends[-1])
            runs = find_runs(words, starts, ends, least, repeats)
            cuts = np.searchsorted(runs[:, 0], [*starts, ends[-1]])
            for i in np.flatnonzero(np.diff(cuts)):
                keep = np.ones(len(found[i]), bool)
                for start, length, period in runs[cuts[i]:cuts[i + 1]]:
                    keep[start - starts[i] + period:start - starts[i] + length] = False
                found[i] = [w for w, kept in zip(found[i], keep) if kept]
            runs[:, 0] -= np.repeat(starts, np.diff(cuts))
            listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(RUN))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), listed),
                                              pa.array([b" ".join(w) for w in found], pa.binary()).cast(pa.string())],
                                             ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_col)


def summarize_runs(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of :func:`collapse_runs`: how many runs it has, the one that repeats most often (the
    first of equals; NULL without runs), and digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    best = F.reduce(runs, F.get(runs, F.lit(0)), more)
    return collapsed.withColumn("best", best).select(
        id_col, F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
