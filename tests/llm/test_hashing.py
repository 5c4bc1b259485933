"""Word hashes of odd texts, and the constants that all texts share."""

from __future__ import annotations

import numpy as np
import pytest

from contentlens.llm.hashing import PIECE_BYTES, byte_codes, numbers, word_hashes

CODES = byte_codes(b" \t\n")


@pytest.mark.parametrize("text", ["", " ", "\n\t ", "one", " one", "one ", "\n one  two\tone ", "Ünï \ud800 x", "long " * (PIECE_BYTES // 4),
                                  "w" * (PIECE_BYTES + 5) + " end", " " * (PIECE_BYTES + 5) + "end"])
def test_a_word_has_the_same_hash_wherever_it_stands(text):
    words = text.split()
    alone = {word: word_hashes(word, CODES)[0] for word in set(words)}
    assert word_hashes(text, CODES).tolist() == [alone[word] for word in words]


def test_constants_are_computed_once_and_cannot_be_changed():
    assert numbers(5, seed=2) is numbers(5, seed=2)
    with pytest.raises(ValueError):
        numbers(5, seed=2)[0] = np.uint64(0)
