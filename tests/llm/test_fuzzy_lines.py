"""Repeated lines against all pairs of lines compared by hand."""

import numpy as np
import pytest

from ringledger.llm import fuzzy_lines
from ringledger.llm.fuzzy_lines import drop_repeated_lines, repeated_lines


def alike(a, b):
    x, y = ({s[i:i + 8] for i in range(len(s) - 7)} for s in (a, b))
    return 100 * len(x & y) >= 80 * len(x | y)


@pytest.mark.parametrize("shortest", [1, 8])
def test_one_line_of_each_group_stays(spark, shortest):
    """Made-up lines: exact and near copies, short lines, NULL, empty and repeated rows."""
    rng = np.random.default_rng(3)
    words = [f"{w:x}" for w in rng.integers(16**3, 16**6, 500)]
    lines = [" ".join(rng.choice(words, 20)) for _ in range(60)]
    near = [line.replace("a", "ä", 1)[:-1] for line in lines[:20]]
    rows = [(i, "\n".join([lines[i], lines[(i * 7) % 60], "short", near[i % 20]]), "x") for i in range(60)]
    rows += [(None, lines[5], "x"), (90, None, "x"), (91, "", "x"), (92, "\n\n", "x"), (93, lines[50], "x"), (93, lines[50], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept, want = [], {}
    for i, text, _ in sorted(set(rows), key=lambda r: -1 if r[0] is None else r[0]):
        stay = []
        for line in (text or "").split("\n"):
            if len(line.strip()) < shortest or line not in kept and not (len(line.strip()) >= 8 and any(alike(line, k) for k in kept if len(k) >= 8)):
                stay.append(line)
            kept.append(line)
        want[i] = None if text is None else "\n".join(stay)
    got = drop_repeated_lines(docs, shortest=shortest)
    assert got.columns == docs.columns and got.count() == len(rows)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert repeated_lines(docs.limit(0)).count() == 0


def test_pairs_within_a_family_of_template_lines_are_found(spark):
    """Made-up lines from one template: only the two of a pair are alike."""
    rng = np.random.default_rng(9)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    template = "".join(rng.choice(letters, 150))
    lines = []
    for _ in range(300):
        own = "".join(rng.choice(letters, 25))
        lines += [template + own + "".join(rng.choice(letters, 16)) for _ in range(2)]
    assert alike(lines[0], lines[1]) and not alike(lines[0], lines[2])
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {(r["doc_id"], r["first_doc_id"]) for r in repeated_lines(docs).collect()}
    assert got <= {(i + 1, i) for i in range(0, 600, 2)} and len(got) >= 297


def test_lines_of_each_hub_are_connected_as_by_hand(monkeypatch):
    """Made-up lines: units of one to 40 lines in which copies drift apart, counted a few shingles at a time."""
    monkeypatch.setattr(fuzzy_lines, "COLUMNS", 50)
    rng, lines, sizes, want = np.random.default_rng(5), [], [], []
    for size in (1, 2, 3, 40, 1, 12):
        line, unit = "".join(rng.choice(list("abcdef"), 90)), []
        for _ in range(size):
            at = rng.integers(0, 80)
            line = line[:at] + "x" * rng.integers(1, 4) + line[at + 2:]
            unit.append(line)
        group = list(range(size))
        for i in range(size):
            for j in range(i):
                if alike(unit[i], unit[j]):
                    group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
        want += [len(lines) + g for g in group]
        lines += unit
        sizes.append(size)
    got = np.arange(len(lines))
    nodes, roots = fuzzy_lines.alike_in_units([line.encode() for line in lines], sizes, 80)
    got[nodes] = roots
    assert got.tolist() == want


def test_different_families_are_not_gathered_by_lines_between_them(spark, monkeypatch):
    """Made-up lines: each has half of the line before it, so that bands connect all of them, but no two are alike."""
    monkeypatch.setattr(fuzzy_lines, "connected_texts", lambda *_: pytest.fail("few lines share a band"))
    monkeypatch.setattr(fuzzy_lines, "HUB_LINES", 100)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    text = "".join(np.random.default_rng(8).choice(letters, 40 * 1001))
    lines = [(i, text[40 * i:40 * i + 160]) for i in range(1000)]
    assert repeated_lines(spark.createDataFrame(lines, "doc_id long, text string")).count() == 0
