"""Quality counts against plain Python, and the verdict on labelled documents."""

import os
import re
from collections import Counter

from ringledger.llm.quality_votes import judge_quality

PROSE = " ".join(f"word{i} follows number{i}." for i in range(30))
# Made-up texts: odd white space, repeats, overlapping windows and symbols.
TEXTS = [None, "", " \n\t", "a", "a a a a", "a b c a b c a b", "x y\x1c z\x0bq", "é🙂 #$% <|>\nsame\nsame\n \n \nSame",
         PROSE, PROSE + "\n" + PROSE, "one two three four one two three", "STOP!! NOW!! " * 40, "line one\r\nline one\r\nline one"]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts_equal_plain_python(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, PROSE, 7), (8, PROSE, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = judge_quality(docs).drop("probability", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(i, *by_hand(t)) for i, t, _ in rows], key=str)
    assert judge_quality(docs.limit(0)).count() == 0


def test_verdict_agrees_with_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).where("not base_failed")
    rows = Counter(map(tuple, judged.join(labels, "doc_id").select("quality", "kept").collect()))
    assert rows[(1, True)] >= 0.99 * (rows[(1, True)] + rows[(1, False)])
    assert rows[(0, False)] >= 0.9 * (rows[(0, True)] + rows[(0, False)])
