"""Token counts against the tokenizer library itself."""

import os

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringledger.llm.token_counts import PIECES, PieceCounts, count_tokens, read_merges

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)
RANKS = read_merges(FILE)[0]
# Made-up texts: odd white space, special strings, runs, marks and emoji.
TEXTS = [None, "", " ", "a", "the cat's  hats\n\n  are\tred ", "x<|endoftext|>y<|endoftext|>", "a" * 5000,
         "\x1c \x85 　 x\xa0 y", "naïve café ÅÅ 東京 ٣٤ ½ ²", "🙂👩‍👩‍👧 é \u0000 ﻿", "1234 5,678.90 -- !!! 'ſ's"]


def test_counts_equal_the_library(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)] + [(None, "a b", 5), (1, "", 5)],
                                 "doc_id long, text string, n_tokens int")
    want = [(i, len(t.encode()), len(LIBRARY.encode(t, add_special_tokens=False).ids))
            for i, t in [*enumerate(t or "" for t in TEXTS), (None, "a b"), (1, "")]]
    got = [tuple(r) for r in count_tokens(docs, FILE, limit=3).collect()]
    assert sorted(got, key=str) == sorted([(*w, w[2] > 3) for w in want], key=str)
    assert count_tokens(docs.limit(0), FILE).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs", "Z", "C"]), min_size=1, max_size=40))
def test_merges_equal_the_library_model(piece):
    counts = PieceCounts(RANKS)
    assert sum(counts[p] for p in regex.findall(PIECES, piece)) == len(LIBRARY.encode(piece).ids)
