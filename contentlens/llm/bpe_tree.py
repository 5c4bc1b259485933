"""Byte-level BPE by a tree reduction: the encodings of two halves are joined into that of the whole.

Encodings form a monoid. Two neighbouring tokens are stable when their own
bytes encode to just these two. A row of tokens whose neighbours are all stable
is the encoding of its bytes: a merge across a border would have to come first
in some pair, and would come in that pair alone as well. A join therefore
encodes a window around the border again, widens it until the tokens at its
edges are stable, and leaves all tokens outside as they are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.llm.words import CACHED_WORDS, Recent, WordSplitter, by_length, newer_characters

LEAF_TOKENS = 1 << 12  # decoded in one go


class TreeTokenizer:
    """Encoder and decoder for a vocabulary given as the rank of every token's bytes."""

    def __init__(self, ranks: dict[bytes, int], newer: str = ""):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = WordSplitter(newer)
        self._pairs = Recent(lambda pair: self._merge(self._bytes[pair[0]] + self._bytes[pair[1]]), most=2 * CACHED_WORDS)
        self._halves = Recent(self._encode_halves)
        self._words = Recent(lambda word: np.array(self.encode_word(word.encode()), "<u4").tobytes())

    def _merge(self, window: bytes) -> tuple[int, ...]:
        """Tokens of a short window: the neighbours that make the token of lowest rank merge first."""
        ranks, none = self._ranks, len(self._ranks)
        parts = [window[i:i + 1] for i in range(len(window))]
        made = [ranks.get(window[i:i + 2], none) for i in range(len(window) - 1)]
        while made and (lowest := min(made)) < none:
            place = made.index(lowest)
            parts[place:place + 2] = [parts[place] + parts[place + 1]]
            del made[place]
            if place < len(made):
                made[place] = ranks.get(parts[place] + parts[place + 1], none)
            if place:
                made[place - 1] = ranks.get(parts[place - 1] + parts[place], none)
        return tuple([ranks[part] for part in parts])

    def _stable(self, left: int, right: int) -> bool:
        pair = left, right
        return self._pairs[pair] == pair

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring pieces of text from their own encodings."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        joined = list(left)
        for place, token in enumerate(right):
            if self._stable(joined[-1], token):
                return *joined, *right[place:]
            start, step = len(joined) - 1, 1
            window = self._pairs[joined[-1], token]
            while start and not self._stable(joined[start - 1], window[0]):
                start, step = max(start - step, 0), 2 * step
                window = self._merge(b"".join(map(self._bytes.__getitem__, (*joined[start:], token))))
            joined[start:] = window
        return tuple(joined)

    def _encode_halves(self, piece: bytes) -> tuple[int, ...]:
        if len(piece) < 2:
            return tuple(self._ranks[piece[i:i + 1]] for i in range(len(piece)))
        # Cut at a power of two, so that words with a common start share their halves.
        half = 1 << (len(piece) - 1).bit_length() - 1
        return self.join(self._halves[piece[:half]], self._halves[piece[half:]])

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one word."""
        known = self._ranks.get(word)
        return self._halves[word] if known is None else (known,)

    def encode(self, text: str | None) -> bytes:
        """Token ids of the whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._words.__getitem__, self._split(text or "")))

    def decode(self, packed: bytes | memoryview) -> bytes:
        """The bytes of packed token ids, those of the two halves in a row."""
        ids = memoryview(packed).cast("B").cast("I")
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self._bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def load_ranks(path: str, newer: str = "") -> TreeTokenizer:
    """The tokenizer of a file with a base64 token and its rank per line, loaded once per process."""
    with open(path, "rb") as file:
        return TreeTokenizer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}, newer)


def encode_by_tree(docs: DataFrame, ranks_path: str, column: str = "coded") -> DataFrame:
    """``docs`` with a struct in ``column``: the packed ``ids`` of the whole ``text`` and the ``bytes`` they decode to.

    ``numpy.frombuffer(ids, '<u4')`` gives the ids. The file must be readable at
    ``ranks_path`` on every machine. Null and empty texts have no ids.
    """
    newer = newer_characters()

    @F.pandas_udf("ids binary, bytes binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = load_ranks(ranks_path, newer)
        for texts in by_length(batches):
            ids = [tokenizer.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "bytes": [tokenizer.decode(i) for i in ids]})

    # Declared so that Spark does not encode again for each use of the column.
    return docs.withColumn(column, coded.asNondeterministic()("text"))
