"""Packing: every token in one place, gapless sequences and little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringledger.llm.cutting_stock import cutting_plan
from ringledger.llm.packing import pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts: NULL, empty, special strings, odd white space, marks and a long one.
TEXTS = [None, "", "Hello  World's\x0bend", "x<|endoftext|>y", "É é\x1cü  z　w", "12 345 !!\x85??", "It's ABC's, Don't!! A.B, c.. <|EndOfText|> Q",
         "it's ABC's, x'll. ÀÉ!! ###", "word " * 5000,
         "one two " * 1023 + "x", "a " * 2047, "a " * 2048] + ["some short text " * k for k in range(1, 60)]


def test_every_token_has_one_place(spark):
    library = Tokenizer.from_file(FILE)
    rows = [*enumerate(TEXTS), (None, "x y"), (2, TEXTS[2])]
    packed = pack(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int"), FILE).collect()
    want = defaultdict(int)
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 2048):
            part = np.array(ids[at:at + 2048], "<u4")
            want[doc_id, at, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    sequences = defaultdict(list)
    for r in packed:
        want[tuple(r)[:5]] -= 1
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert not any(want.values())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_meets_demand_with_few_bars(seed):
    rng = np.random.default_rng(seed)
    demand = (rng.random(64) ** 4 * 10_000 / np.arange(1, 65)).astype(int)
    plan, sizes = cutting_plan(demand, 64), np.arange(1, 65)
    assert (sum(pattern * bars for pattern, bars in plan) == demand).all()
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    least = max(demand @ sizes / 64, demand[32:].sum())
    assert sum(bars for _, bars in plan) <= 1.1 * least + 64
