"""BPE encoding by halves against the tiktoken library."""

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from contentlens.llm.bpe_tree import encode_by_tree, load_ranks
from contentlens.llm.words import newer_characters


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.join(os.path.dirname(path), "README.md"), encoding="utf-8") as file:
        pattern = re.search(r'PATTERN = r"""(.*?)"""', file.read())[1]
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_equals_library(path, library):
    rng = random.Random(4)
    alphabets = ["ab", "aeinrst ", " \t\n a", "étñ漢字🙂́ a", "0123456789½", ".,-=_!'", "'srevdlt ", "\U00010940\U00033000꟒ a1!"]
    own = load_ranks(path, newer_characters())
    texts = ["", " ", "<|endoftext|>"] + ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(90))) for _ in range(5000)]
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert own.decode(ids).decode() == text


@pytest.mark.parametrize("word", ["a" * 100_001, "ab" * 50_000 + "a", "=" * 99_999, "".join(random.Random(2).choices("etaoin", k=60_000))])
def test_very_long_words(path, library, word):
    own = load_ranks(path, newer_characters())
    ids = own.encode(word)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(word)
    assert own.decode(ids).decode() == word


def test_joins_in_any_way(path):
    own = load_ranks(path, newer_characters())
    word = "internationalisationnnn".encode()
    for cut in range(len(word) + 1):
        assert own.join(own.encode_word(word[:cut]), own.encode_word(word[cut:])) == own.encode_word(word)


def test_documents(documents, texts, path, no_documents):
    coded = encode_by_tree(documents, path)
    assert coded.columns == [*documents.columns, "coded"]
    assert {r.doc_id: bytes(r.coded.bytes).decode() for r in coded.collect()} == {i: t or "" for i, t in texts.items()}
    assert encode_by_tree(no_documents, path).collect() == []
