"""Texts as arrays of word hashes, made a chunk at a time."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from ringledger.llm.count_filter import mix

END = b" "  # closes every text and opens the next; no word equals it


class Numbering(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class WordReader:
    """Turns texts into word numbers a chunk at a time.

    ``keys`` holds the hash of each numbered word and ``facts`` whatever
    ``describe`` tells of those hashes, so each word is looked up once.
    """

    def __init__(self, describe: Callable[[np.ndarray], np.ndarray] | None = None, most_words: int = 200_000) -> None:
        self.describe, self.most_words = describe or (lambda keys: keys), most_words
        self._reset()

    def _reset(self) -> None:
        self.numbers = Numbering({END: 0})
        self.keys = np.array([xxhash.xxh64_intdigest(END)], np.uint64)
        self.facts = self.describe(self.keys)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, each closed by ``END``, and where each text starts."""
        if len(self.numbers) > self.most_words:
            self._reset()
        words: list[bytes] = []
        for text in texts:
            words += text.lower().split()  # of bytes: only A-Z change, only ASCII white space splits
            words.append(END)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = np.fromiter(map(xxhash.xxh64_intdigest, itertools.islice(self.numbers, len(self.keys), None)), np.uint64)
        if len(new):
            self.keys = np.concatenate([self.keys, new])
            self.facts = np.concatenate([self.facts, self.describe(new)])
        return numbers, np.concatenate([[0], np.flatnonzero(numbers == 0)[:-1] + 1])


def chunks(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches whose texts have about so many words."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        size, start = 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size > 6 * words or i == len(texts):
                yield batch.slice(start, i - start), texts[start:i]
                size, start = 0, i


def shingle_hashes(keys: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text in a chunk of word keys."""
    ends = np.append(starts[1:], len(keys)) - 1  # the last key only closes the text
    rolled = mix(keys)
    for i in range(1, size):
        rolled = mix(rolled + np.roll(keys, -i))
    for start, end in zip(starts, ends):
        if end - start >= size:
            yield np.unique(rolled[start:end - size + 1].view(np.int64))
        elif end > start:
            whole = np.uint64(end - start)
            for key in keys[start:end]:
                whole = mix(np.array([whole]) ^ key)[0]
            yield np.array([whole]).view(np.int64)
        else:
            yield keys[:0].view(np.int64)
