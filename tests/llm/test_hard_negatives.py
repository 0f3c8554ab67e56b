"""Mined negatives against all scores sorted by hand."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringledger.llm import hard_negatives
from ringledger.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, slot int"


def by_hand(rows, every):
    usable = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = (label, [math.floor(256 * x) for x in vector])
    found = []
    for anchor, (label, vector) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in usable.items() if i != anchor)
        for below, positive in [s for s in scores if usable[s[1]][0] == label][:5]:
            near = [s for s in scores if usable[s[1]][0] != label and 80 * -below <= 100 * -s[0] <= 100 * -below][:5]
            found += [(anchor, positive, rank, i, -below, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


def mined(spark, rows, every):
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA).repartition(5)
    return sorted(map(tuple, mine_hard_negatives(docs, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("anchor_bytes", [200, 32_000_000])
def test_negatives_equal_sorted_scores(spark, monkeypatch, anchor_bytes):
    """Made-up vectors with many ties, few positives, NULL and infinite components, in few or many batches of anchors."""
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(hard_negatives, "TILE", 100)
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.integers(-2, 4, 3) / 4], int(rng.integers(0, 4))) for i in range(300)]
    rows += [(1000, [1.0, 1.0, 1.0], 9), (1001, [0.5, 1.0, 1.0], 9), (1020, [-1.0, 0.0, 0.0], 8), (1010, None, 1), (1030, [1.0, 1.0, 1.0], None),
             (1040, [1.0, None, 1.0], 1), (1050, [1.0, math.inf, 1.0], 1), (1060, [1.0, math.nan, 1.0], 1)]
    assert mined(spark, rows, 20) == by_hand(rows, 20)


def test_large_components_and_no_anchors(spark):
    rows = [(i, [float(2**(15 + i % 3)), 2.0**20 + i], i % 2) for i in range(40)]
    assert mined(spark, rows, 10) == by_hand(rows, 10) != []
    assert mined(spark, rows[1:10], 10) == []
    assert mined(spark, rows[:1], 10) == []


def test_rows_that_repeat(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2)]
    assert [r[:4] for r in mined(spark, rows, 10)] == [(0, 1, 1, 2), (0, 1, 2, 2)]


def test_embeddings(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "embeddings.parquet"))
    assert mined(spark, [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()], 50) == \
        by_hand([tuple(r) for r in table.select("vec_id", "embedding", "label").collect()], 50)
