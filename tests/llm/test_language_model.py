"""Language model: exact base scores, filter error, and held-out texts."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ringledger.llm import language_model as lm
from ringledger.llm.count_filter import CountFilter, build_segment, segment_of

# Made-up texts: NULL, empty, odd white space, case beyond A-Z and repeats.
TEXTS = [None, "", "The cat sat", "the\x0bCAT  sat\x1c on", "É é the", "a b c a b c a b", "the end", "the cat", "x"] * 3


def by_hand(rows):
    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    held = [zlib.crc32(str("" if i is None else i).encode()) % 7 == 2 for i, _ in rows]
    counts = Counter(t for h, (_, text) in zip(held, rows) if not h for t in tokens(text))
    total, mass = counts.total(), counts.total() + len(counts) + 1
    return [(i, h, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
             round(sum(math.log10((counts[t] + 1) / mass) for t in tokens(text)), 6)) for h, (i, text) in zip(held, rows)]


@pytest.mark.parametrize("frequent", [lm.FREQUENT, 10])
def test_base_scores_equal_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    rows = [*enumerate(TEXTS), (None, "the cat"), (3, "the cat")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = [(*r[:5], round(r["base_score"], 6)) for r in lm.score_texts(docs).collect()]
    assert sorted(got, key=str) == sorted(by_hand(rows), key=str)
    assert lm.score_texts(docs.limit(0)).count() == 0


def test_filter_keeps_counts_within_a_doubling():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, 60_000).astype(np.uint64)
    counts = np.maximum(3, rng.pareto(1, len(keys)) * 3).astype(np.int64)
    at = segment_of(keys, 8)
    held = CountFilter({i: build_segment(keys[at == i], counts[at == i], 3) for i in range(8)}, 8, 3)
    ratio = held.counts(keys) / counts
    assert ratio.min() > 0.7 and np.mean(ratio < 1.5) > 0.98
    assert np.mean(held.counts(rng.integers(0, 2**63, 60_000).astype(np.uint64)) > 0) < 0.02


def test_pairs_help_on_texts_with_fixed_phrases(spark):
    rng = np.random.default_rng(2)
    phrases = [" ".join(f"w{x}" for x in rng.integers(0, 400, 6)) for _ in range(60)]
    rows = [(i, " ".join(phrases[k] for k in rng.integers(0, 60, 30))) for i in range(300)]
    got = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert got and all(r["score"] > r["base_score"] + 20 for r in got)


def pair_scores(rows):
    """Scores from plain counts, each taken as the middle of its doubling; those of one count as none."""
    texts = {i: [*(text or "").split(), None] for i, text in rows}
    words, pairs = Counter(), Counter()
    for i, tokens in texts.items():
        if zlib.crc32(str("" if i is None else i).encode()) % 7 != 2:
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    mass = words.total() + len(words) + 1
    about = lambda n: 2 ** (n.bit_length() - 0.5) if n > 1 else 0

    def probability(before, word):
        single = (about(words[word]) + 1) / mass
        return 0.6 * single + 0.4 * min(1, about(pairs[before, word]) / about(words[before])) if about(words[before]) else single

    return {i: sum(math.log10(probability(*pair)) for pair in zip([None, *tokens], tokens)) for i, tokens in texts.items()}


@pytest.mark.parametrize("held", [lm.HELD, 300, 0])
def test_scores_equal_plain_counts_however_many_the_filter_holds(spark, monkeypatch, held):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{x}" for x in rng.zipf(1.5, 50) % 500)) for i in range(200)] + [(None, None), (900, "")]
    monkeypatch.setattr(lm, "HELD", held)
    got = {r["doc_id"]: r["score"] for r in lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = pair_scores(rows)
    missed = [abs(got[i] - want[i]) for i in want]
    assert got.keys() == want.keys() and np.median(missed) < 1e-6 and max(missed) < (1 if held else 1e-6)


def test_least_count():
    sizes = {0: 50, 1: 20, 3: 5}  # 50 counts of 1, 20 of 2 or 3, and 5 from 8 to 15
    assert [lm.least_count(sizes, most) for most in (100, 75, 74, 25, 24, 5, 4, 0)] == [1, 1, 2, 2, 4, 4, 16, 16]
    assert lm.least_count({}, 10) == 1


def test_held_out_documents_are_scored_like_training_ones(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    means = {r[0]: r[1] for r in lm.score_texts(docs).groupBy("held_out").agg({"score": "sum", "n_tokens": "sum"})
             .selectExpr("held_out", "`sum(score)` / `sum(n_tokens)`").collect()}
    assert means[True] < means[False] and abs(means[True] - means[False]) < 1.2
