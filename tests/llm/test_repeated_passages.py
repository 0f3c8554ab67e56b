"""Repeated passages against a dictionary of every string."""

import hashlib
import re
import tracemalloc

import numpy as np

from ringledger.llm import repeated_passages
from ringledger.llm.repeated_passages import LENGTH, cut_pieces, drop_repeated_passages, match_shares
from ringledger.llm.suffix_order import HashedText, equal_strings, merge_sort


def by_hand(rows):
    first = {}
    key = lambda i: 2**63 if i is None else i
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(key(i), first.get(text[at:at + 50], 2**64))
    for i, text in data:
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < key(i):
                gone[at:at + 50] = b"x" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield i, len(text), sum(map(bool, gone)), len(re.findall(b"x+", gone)), hashlib.sha256(kept).hexdigest()


def test_removed_bytes_equal_plain_search(spark):
    """Made-up texts: overlaps, passages at the length limit, NULL, empty and repeated rows."""
    rng = np.random.default_rng(6)
    text = lambda n: "".join(rng.choice(list("abcdé \n"), n))
    passages = [text(n) for n in (30, 48, 49, 50, 51, 80, 300)]
    rows = [(i, text(60) + passages[i % 7] + text(i) + passages[(i * 3) % 7]) for i in range(40)]
    rows += [(50, None), (51, ""), (52, rows[0][1]), (0, rows[0][1]), (None, rows[5][1]), (None, text(90)), (53, "a" * 400), (54, "a" * 120)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    got = [tuple(r) for r in drop_repeated_passages(docs).drop("kept").collect()]
    assert sorted(got, key=str) == sorted(by_hand(rows), key=str)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_memory_for_matching_does_not_grow_with_the_pieces(monkeypatch):
    """A made-up text and a copy with edits, matched in shares and all at once."""
    first = np.random.default_rng(8).integers(97, 123, 1_500_000).astype(np.uint8)
    second = first.copy()
    second[::300] = 65
    text, pieces, at, anchors = cut_pieces([(1, 1, 0, first.tobytes()), (2, 2, 0, second.tobytes())])
    length = pieces["count"].astype(np.int64) + LENGTH - 1
    body = np.concatenate([text.data[a:a + n] for a, n in zip(at, length)])

    def match():
        repeated_passages.HashedText(body)  # its tables are kept, so they are made before
        tracemalloc.start()
        row, place, count = match_shares(pieces, body, anchors)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert set(row) == {2}
        return peak, {int(p) + i for p, n in zip(place, count) for i in range(n)}

    peak, found = match()
    monkeypatch.setattr(repeated_passages, "SHARE_BYTES", 10**12)
    whole_peak, whole = match()
    assert found == whole == {i for i in range(len(first) - LENGTH + 1) if -i % 300 >= LENGTH}
    assert peak < whole_peak / 2


def test_strings_with_one_hash_are_told_apart():
    """Made-up strings that any polynomial hash modulo 2**64 confuses."""
    bits = np.array([bin(i).count("1") % 2 for i in range(2048)], np.uint8)
    text = HashedText(np.concatenate([bits, 1 - bits, bits]))
    at, group = np.array([0, 2048, 4096]), np.zeros(3, np.int64)
    assert len(set(text.hashes(at, 2048))) == 1
    order, number = equal_strings(text, at, group, 2048)
    assert dict(zip(order.tolist(), number.tolist())) == {0: 0, 1: 1, 2: 0}


def test_merge_sort_orders_within_groups():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    at, group = rng.integers(0, 2900, 700), np.sort(rng.integers(0, 9, 700))
    order = merge_sort(HashedText(data), at, group, 13)
    key = lambda i: (group[i], data[at[i]:at[i] + 13].tobytes())
    assert [key(i) for i in order] == sorted(map(key, range(700)))
