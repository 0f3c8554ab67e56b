"""Periodic runs against a search by definition."""

import hashlib
import re
from fractions import Fraction

import numpy as np
import pytest

from ringledger.llm.periodic_runs import collapse_runs, find_runs, summarize_runs


def by_definition(words, least, repeats):
    """Stretches in which words a lag apart are equal, kept under their smallest lag."""
    runs = {}
    for lag in range(1, len(words) // repeats + 1):
        start = None
        for i in range(len(words) - lag + 1):
            if i < len(words) - lag and words[i] == words[i + lag]:
                start = i if start is None else start
            elif start is not None:
                if i + lag - start >= max(least, 2 * lag):
                    runs.setdefault((start, i + lag - start), lag)
                start = None
    return sorted((s, n, p) for (s, n), p in runs.items() if n >= repeats * p)


@pytest.mark.parametrize("least, repeats", [(24, 3), (2, 3), (5, 4), (40, 3)])
def test_runs_equal_definition(least, repeats):
    rng = np.random.default_rng(least)
    for kinds in (1, 2, 3, 5, 40):
        for _ in range(60):
            text = list(rng.integers(0, kinds, rng.integers(0, 60)))
            for _ in range(rng.integers(0, 4)):  # repeats of repeats
                at = int(rng.integers(0, len(text) + 1))
                text[at:at] = text[at:at + int(rng.integers(1, 12))] * int(rng.integers(1, 9))
            text = text[:400]
            got = find_runs(np.array(text, np.int64), np.array([0]), np.array([len(text)]), least, repeats)
            assert list(map(tuple, got.tolist())) == by_definition(text, least, repeats)


def expected(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = by_definition(words, 24, 3)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else (None, None, None)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in gone)))


def test_collapsed_texts(spark):
    """Made-up texts: nested and neighbouring runs, odd spaces, NULL, empty, repeated and long texts."""
    rng = np.random.default_rng(3)
    plain = [f"w{x}" for x in rng.integers(0, 300, 900)]
    texts = [None, "", " \t\n", "one", "ja " * 23, "ja " * 24, "Ja ja " * 12, "é b\x1cc " * 30,
             " ".join(plain), " ".join(plain[:50] + plain[10:40] * 5 + plain[60:] + ["x", "y", "z"] * 20),
             " ".join(["a"] * 30 + ["b"] * 30 + (["a"] * 4 + ["b"]) * 9), " ".join(plain[:400] * 3)]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(9, texts[9], None), (None, texts[6], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = summarize_runs(collapse_runs(docs))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((expected(i, t) for i, t, _ in rows), key=repr)
    assert summarize_runs(collapse_runs(docs.limit(0))).count() == 0


def test_very_long_text_of_few_words(spark):
    text = " ".join(f"w{x}" for x in np.random.default_rng(1).integers(0, 50, 400_000)) + " a b c" * 100_000
    [row] = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row.runs] == [(400_000, 300_000, 3)] and len(row.collapsed.split()) == 400_003
