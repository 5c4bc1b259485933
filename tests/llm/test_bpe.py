"""BPE encoding and decoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from contentlens.llm.bpe import decode_tokens, encode_texts, load_tokenizer


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_library(path):
    rng = random.Random(1)
    pieces = ["  ", " ", "\n", "\t", "ab", "word", "É", "12", "½", ".", "'s", "'", " ", "\x1d", "\x85", "漢字", "́", "🙂",
              "<|endoftext|>", "<|", "x" * 200]
    texts = ["", " ", "<|endoftext|>"] + ["".join(rng.choices(pieces, k=rng.randint(1, 15))) for _ in range(3000)]
    library, own = Tokenizer.from_file(path), load_tokenizer(path)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids, text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_broken_characters_are_replaced(path):
    own = load_tokenizer(path)
    ids = own.encode("é")[:4] if len(own.encode("é")) > 4 else own.encode("漢")[:4]
    assert "�" in own.decode(ids)


def test_documents(documents, texts, path, no_documents):
    coded = decode_tokens(encode_texts(documents, path), path)
    assert coded.columns == [*documents.columns, "token_ids", "decoded"]
    assert {r.doc_id: r.decoded for r in coded.collect()} == {i: t or "" for i, t in texts.items()}
    assert encode_texts(no_documents, path).collect() == []
