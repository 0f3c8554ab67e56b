"""The n-gram join against all pairs compared by hand."""

import os
from collections import Counter

import numpy as np
import pytest

from ringledger.llm import ngram_join
from ringledger.llm.ngram_join import Bands, link_similar, meetings_in_rare_values
from ringledger.llm.set_trie import linked_sets


def components(sets, alike):
    """The first set that each one is connected with, by comparing all pairs."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if 100 * min(len(a), len(b)) >= alike * max(len(a), len(b)) > 0 and group[i] != group[j] \
                    and 100 * len(a & b) >= alike * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def by_hand(rows, words, alike):
    def shingles(text):
        found = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = [shingles(text) for _, text in rows]
    group, least = components(sets, alike), {}
    for g, (doc_id, _) in zip(group, rows):
        least[g] = min((x for x in (least.get(g), doc_id) if x is not None), default=None)
    return Counter((doc_id, len(s), least[g]) for g, s, (doc_id, _) in zip(group, sets, rows))


def got(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("alike", [50, 85, 100])
def test_trie_links_equal_all_pairs(alike):
    rng = np.random.default_rng(alike)
    sets = [rng.choice(60, size, replace=False) for size in (1, 2, 5, 20, 40) for _ in range(20)]
    for base in (sets[-1], sets[-30]):
        sets += [np.union1d(rng.permutation(base)[2:], [100 + i]) for i in range(10)]
    assert linked_sets([np.sort(s) for s in sets], alike).tolist() == components([set(map(int, s)) for s in sets], alike)


@pytest.mark.parametrize("alike", [80, 85, 99])
def test_similar_sets_have_more_parts_in_common_than_may_be_dropped(alike):
    bands = Bands(alike)
    for larger in range(1, 3000):
        smaller = -(-larger * alike // 100)
        band = bands.of(larger)[0]
        assert band in bands.of(smaller)
        differ = (larger + smaller) * (100 - alike) // (100 + alike)
        assert bands.parts[band] - differ >= bands.same[band]


def made_up_rows(rng):
    """Made-up texts: chains of edits, a passage that many share, ties, NULL, blank, short and long texts."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É é", "é é", "a b c d", "A b\tc d"]
    for length in (7, 13, 20, 40, 60, 200, 400, 30_000):
        words = [f"w{x}" for x in rng.integers(0, 5000, length)]
        for _ in range(8):  # each text edits the one before it
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, length // 60)):
                words[rng.integers(0, length)] = f"n{rng.integers(0, 10**6)}"
    texts += [passage + " " + " ".join(f"x{x}" for x in rng.integers(0, 10**6, 30)) for _ in range(150)]
    return list(enumerate(texts)) + [(500, texts[12]), (7, texts[7]), (None, texts[14]), (None, "alone and without an id")]


def test_links_equal_all_pairs(spark):
    rows = made_up_rows(np.random.default_rng(4))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, key string")
    assert got(link_similar(docs, 4, 85)) == by_hand(rows, 4, 85)
    assert link_similar(docs.limit(0)).count() == 0


def test_clusters_of_many_blocks(spark, monkeypatch):
    """Small blocks, so that one group of copies that drift apart spans many."""
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(ngram_join, "CENTRES", 1)
    monkeypatch.setattr(ngram_join, "COMMON", 3)
    rows = made_up_rows(np.random.default_rng(5))
    rng, words = np.random.default_rng(6), [f"w{i}" for i in range(100)]
    for i in range(150):
        copy = list(words)
        for at in rng.integers(0, 100, rng.integers(0, 6)):
            copy[at] = f"m{rng.integers(0, 4)}"
        rows.append((1000 + i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert got(link_similar(docs, 4, 85)) == by_hand(rows, 4, 85)


def test_common_passages_bring_no_texts_together(spark):
    """Made-up sets: all hold the same 70 values, and only two of them are alike beyond that."""
    sets = {i: [*range(70), *range(1000 * i, 1000 * i + 30)] for i in range(1, 40)}
    sets[40] = [*sets[39][:-5], *range(90_000, 90_005)]
    values = spark.createDataFrame([(i, i, len(s), v) for i, s in sets.items() for v in s], "node long, root long, size long, value long")
    assert {(r["node"], r["hub"]) for r in meetings_in_rare_values(values, 85).collect()} == {(39, 39), (40, 39)}


def test_only_texts_with_likely_neighbours_are_read_again(spark, monkeypatch):
    """Made-up texts, of which only the last two are alike."""
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(50)]
    rows, read, compare = list(enumerate([*texts, texts[-1] + " end"])), [], ngram_join.links_within

    def links_within(units, texts, sets, alike):
        read.append(texts.count())
        return compare(units, texts, sets, alike)

    monkeypatch.setattr(ngram_join, "links_within", links_within)
    assert got(link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)) == by_hand(rows, 4, 85)
    assert read == [2]


def test_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    assert got(link_similar(docs, 4, 85)) == by_hand([tuple(r) for r in docs.collect()], 4, 85)
