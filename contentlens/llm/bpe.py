"""Byte-level BPE encoding and decoding of whole texts.

A word's bytes form a doubly linked list of symbols. A priority queue holds
the merge rank of each pair of neighbours; popping an entry whose symbols have
changed since is a no-op, so nothing has to be removed from the queue.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.llm.words import Recent, WordSplitter, by_length, newer_characters

PLACE = (1 << 32) - 1  # the part of a queue entry that tells where the pair starts; the rank is above it


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairTokenizer:
    """Encoder and decoder of a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, path: str, newer: str = ""):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, added = content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
        characters = byte_characters()
        byte_of = {c: bytes([b]) for b, c in enumerate(characters)}
        self._byte_ids = [vocabulary[c] for c in characters]
        merges = content["model"]["merges"]
        self._ranks = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(merges)}
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._strings = {i: b"".join(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self._strings |= {i: token.encode() for token, i in added.items()}
        self._added = added
        self._added_pattern = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self._split = WordSplitter(newer)
        self._words = Recent(lambda word: np.array(self.merge(word.encode()), "<u4").tobytes())

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair with the lowest rank, leftmost first, merges until none is left."""
        symbols = [self._byte_ids[b] for b in word]
        end = len(symbols)
        following = list(range(1, end + 1))
        previous = list(range(-1, end - 1))
        ranks, merged = self._ranks, self._merged
        queue = [ranks[pair] << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & PLACE
            after = following[i]
            if after == end or ranks.get((symbols[i], symbols[after])) != rank:
                continue  # stale: one of the two has merged with another neighbour
            symbol = symbols[i] = merged[rank]
            symbols[after] = -1
            after = following[i] = following[after]
            if after < end:
                previous[after] = i
                rank = ranks.get((symbol, symbols[after]))
                if rank is not None:
                    heappush(queue, rank << 32 | i)
            before = previous[i]
            if before >= 0:
                rank = ranks.get((symbols[before], symbol))
                if rank is not None:
                    heappush(queue, rank << 32 | before)
        return [s for s in symbols if s >= 0]

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, self._split(text)))

    def encode(self, text: str | None) -> bytes:
        """Token ids of the whole text as little-endian unsigned 32-bit integers; added tokens are recognised."""
        text = text or ""
        if self._added_pattern is None or not self._added_pattern.search(text):
            return self._encode_plain(text)
        packed, start = [], 0
        for match in self._added_pattern.finditer(text):
            packed += [self._encode_plain(text[start:match.start()]), self._added[match[0]].to_bytes(4, "little")]
            start = match.end()
        return b"".join(packed) + self._encode_plain(text[start:])

    def decode(self, packed: bytes | None) -> str:
        """The text of packed token ids: their vocabulary strings in a row. Broken UTF-8 gives U+FFFD."""
        return b"".join(map(self._strings.__getitem__, memoryview(packed or b"").cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_tokenizer(path: str, newer: str = "") -> BytePairTokenizer:
    """The tokenizer of a vocabulary file, loaded once per process."""
    return BytePairTokenizer(path, newer)


def encode_texts(docs: DataFrame, tokenizer_path: str, column: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of the whole ``text`` in ``column`` (``numpy.frombuffer(ids, '<u4')``).

    The vocabulary file must be readable at ``tokenizer_path`` on every
    machine. Null and empty texts have no tokens.
    """
    newer = newer_characters()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in by_length(batches):
            yield texts.map(load_tokenizer(tokenizer_path, newer).encode)

    # Declared so that Spark does not encode again for each use of the column.
    return docs.withColumn(column, encode.asNondeterministic()("text"))


def decode_tokens(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the text of the packed token ids in ``ids``; null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(load_tokenizer(tokenizer_path).decode)

    return docs.withColumn(column, decode(ids))


def encode_and_decode(docs: DataFrame, tokenizer_path: str, column: str = "coded") -> DataFrame:
    """``docs`` with a struct in ``column``: the packed ``ids`` of the whole ``text`` and the ``text`` they decode to.

    One Python step does both, with one vocabulary and one set of caches.
    """
    newer = newer_characters()

    @F.pandas_udf("ids binary, text string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path, newer)
        for texts in by_length(batches):
            ids = [tokenizer.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "text": [tokenizer.decode(i) for i in ids]})

    return docs.withColumn(column, coded.asNondeterministic()("text"))
