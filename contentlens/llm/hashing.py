"""64-bit hashes of the words of a text, computed on whole byte arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=16)
def numbers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random odd numbers, the same on every machine; all callers share the array."""
    found = mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)
    found.flags.writeable = False
    return found


def byte_codes(separators: bytes) -> np.ndarray:
    """A random value for each byte, one for both cases of A-Z, and 0 for separators."""
    codes = numbers(256, seed=1).copy()
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        steps = np.full(count + 1, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def word_hashes(text: str, codes: np.ndarray) -> np.ndarray:
    """One hash per word of ``text``, in order; words are runs of bytes with a code.

    Works through pieces of about a megabyte, cut between words, so memory
    follows the number of words and not the length of the text.
    """
    data = text.encode("utf-8", "surrogatepass")
    found, start, step = [], 0, PIECE_BYTES
    while start < len(data):
        values = codes[np.frombuffer(data, np.uint8, min(step, len(data) - start), start)]
        inside = values != 0
        if start + len(values) < len(data):
            gaps = np.flatnonzero(~inside)
            if not len(gaps):  # one word fills the piece
                step *= 2
                continue
            values, inside = values[:gaps[-1] + 1], inside[:gaps[-1] + 1]
        start += len(values)
        forward, backward = _powers(max(step, PIECE_BYTES))
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        first = np.flatnonzero(starts)
        if len(first):  # separators count nothing, so a word's sum may run on to the next word
            found.append(np.add.reduceat(values * forward[:len(values)], first) * backward[first])
        step = PIECE_BYTES
    return mix(np.concatenate(found)) if found else np.empty(0, dtype=np.uint64)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words."""
    total = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for place, factor in enumerate(numbers(width, seed=2)):
        total += words[place:place + len(total)] * factor
    return mix(total)
