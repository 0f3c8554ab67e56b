"""Near-duplicate groups against all pairs compared by hand."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from ringledger.llm import components
from ringledger.llm.components import connected_components
from ringledger.llm.near_duplicates import mark_near_duplicates


def by_hand(rows, size):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if min(len(a), len(sets[j])) >= 0.8 * max(len(a), len(sets[j])) > 0 and \
                    100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(x for x in (least.get(root(i)), doc_id, 10**9) if x is not None)
    return Counter((doc_id, len(s), least[root(i)], doc_id == least[root(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_all_pairs(spark, size):
    """Made-up texts: chains of small edits, a common passage, ties, NULL and short texts."""
    rng = np.random.default_rng(size)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É é", "é é", "a b c d", "A b\tc d"]
    for length in (8, 20, 40, 60, 200, 400):
        words = [f"w{x}" for x in rng.integers(0, 5000, length)]
        for _ in range(8):  # each text edits the one before it
            texts.append(" ".join(words))
            words = list(words)
            words[rng.integers(0, length)] = f"n{rng.integers(0, 10**6)}"
    texts += [passage + " " + " ".join(f"x{x}" for x in rng.integers(0, 10**6, 30)) for _ in range(40)]
    rows = list(enumerate(texts)) + [(500, texts[12]), (7, texts[7])]
    got = mark_near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int"), size)
    assert Counter(tuple(r) for r in got.select("doc_id", "n_shingles", "component_id", "kept").collect()) == by_hand(rows, size)


def test_groups_of_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    got = Counter(tuple(r) for r in mark_near_duplicates(docs, 4).select("doc_id", "n_shingles", "component_id", "kept").collect())
    assert got == by_hand([tuple(r) for r in docs.collect()], 4)
    assert mark_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(components, "CHUNK_EDGES", 50)
    edges = [(i, (i * 7 + 1) % 200) for i in range(200)] + [(i, i + 1) for i in range(1000, 1200)] + [(i, 2000) for i in range(2001, 2100)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    least = {n: n for edge in edges for n in edge}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    assert got == {n: root for n, root in least.items() if n != root}


def test_a_small_graph_takes_few_jobs(spark):
    """Every job of the rounds on a large graph shuffles the edges several times."""
    spark.sparkContext.setJobGroup("small-graph", "")
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert connected_components(edges).count() == 300
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("small-graph")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 6


def test_components_of_long_chains_and_wide_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(i, 500) for i in range(501, 540)] + [(7, 7), (9, 8), (8, 9)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 540)} | {9: 8}
