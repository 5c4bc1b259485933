"""What the byte-level tokenizers share: splitting into words, bounded caches and batches of texts."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from tokenizers import pre_tokenizers

CACHED_WORDS = 150_000   # of each kind, twice, in a Python worker
CACHED_LENGTH = 64       # longer words hardly come again
BATCH_CHARACTERS = 1 << 21


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Letters and digits that ``regex`` knows and the tokenizer libraries do not yet, as ranges of a character set.

    The libraries' Unicode tables are older. Asking them about the characters
    that are new to Python's own tables too takes a fraction of a second.
    """
    together = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    assigned = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    ranges: list[list[int]] = []
    for code in (ord(c) for c in assigned if unicodedata.category(c) == "Cn" and len(together("!" + c)) == 1):
        if ranges and ranges[-1][1] == code - 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in ranges)


class WordSplitter:
    """Cuts texts into the words that are encoded separately: contractions, letters, digits, signs and white space.

    ``newer`` are characters that count as signs although they are letters or digits.
    """

    def __init__(self, newer: str):
        contractions, spaces = "'s|'t|'re|'ve|'m|'ll|'d", r"\s+(?!\S)|\s+"
        self._usual = regex.compile(rf"{contractions}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|{spaces}")
        self._careful = regex.compile(rf"(?V1){contractions}| ?[\p{{L}}--[{newer}]]+| ?[\p{{N}}--[{newer}]]+"
                                      rf"| ?(?:[^\s\p{{L}}\p{{N}}]|[{newer}])+|{spaces}") if newer else self._usual
        first = regex.match(r"\\U(.{8})", newer)
        self._rare = re.compile(rf"[\U{first[1]}-\U0010ffff]".encode().decode("unicode_escape")) if first else re.compile(r"(?!)")

    def __call__(self, text: str) -> list[str]:
        return (self._careful if self._rare.search(text) else self._usual).findall(text)


class Recent(dict):
    """Results of ``compute`` for the keys used lately; bounded, since rare words never end."""

    def __init__(self, compute: Callable, most: int = CACHED_WORDS):
        super().__init__()
        self._compute, self._most, self._older = compute, most, {}

    def __missing__(self, key):
        found = self._older.get(key)
        if found is None:
            found = self._compute(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= self._most:
                self._older = dict(self)
                self.clear()
            self[key] = found
        return found


def by_length(batches: Iterator[pd.Series], most: int = BATCH_CHARACTERS) -> Iterator[pd.Series]:
    """The same rows in batches of at most ``most`` characters, or of one longer text."""
    for texts in batches:
        ends = texts.str.len().fillna(0).cumsum()
        start = 0
        while start < len(texts):
            before = ends.iloc[start - 1] if start else 0
            end = max(int(ends.searchsorted(before + most, side="right")), start + 1)
            yield texts.iloc[start:end]
            start = end
