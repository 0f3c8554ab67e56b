"""Token counts under a byte-level byte-pair vocabulary, without encoding the text.

A text is cut into pieces as the vocabulary's own library does it.  Within a
piece, a heap yields the adjacent pair of lowest rank and a linked list joins
it; the piece's count is its bytes less the merges made.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in merge rules: printable
    Latin-1 characters stand for themselves, others for 256 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_merges(tokenizer_file: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Merge ranks and the special strings of a tokenizer file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    before = spec.get("pre_tokenizer") or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level vocabulary")
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
    return {pair: rank for rank, pair in enumerate(pairs)}, [t["content"] for t in spec["added_tokens"]]


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left once every possible merge is made, lowest rank first and
    leftmost among equals.  Takes n log n steps; ``symbols`` is used up."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap: list[tuple[int, int, str, str]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < n and (rank := ranks.get((symbols[i], symbols[j]))) is not None:
            heapq.heappush(heap, (rank, i, symbols[i], symbols[j]))

    for i in range(n - 1):
        offer(i, i + 1)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = left + right, ""
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        merges += 1
        offer(before[i], i)
        offer(i, after[i])
    return n - merges


class PieceCounts(dict):
    """Token count of each piece met so far, emptied when it holds ``most``."""

    def __init__(self, ranks: dict[tuple[str, str], int], most: int = 300_000) -> None:
        super().__init__()
        self.ranks, self.most, self.alphabet = ranks, most, byte_alphabet()

    def __missing__(self, piece: str) -> int:
        n = merged_length([self.alphabet[b] for b in piece.encode("utf-8", "replace")], self.ranks)
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = n
        return n


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its ID, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Whole texts are counted; a special string inside a text is one token.  A
    NULL or empty text has no bytes and no tokens.  Repeated rows and NULL IDs
    each keep their row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_merges(tokenizer_file))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ranks, special = shared.value
        counts, find = PieceCounts(ranks), regex.compile(PIECES).findall
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)").split

        def count(text: str | None) -> int:
            if not text:
                return 0
            parts = cut(text) if any(s in text for s in special) else [text]
            return len(parts) - 1 + sum(sum(map(counts.__getitem__, find(part))) for part in parts)

        for texts in batches:
            yield texts.map(count).astype("int64")

    counted = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
