"""Secret scans against the same patterns in Python. All secrets here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from contentlens.llm.secret_scan import find_secrets, listed

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_fixed_patterns(spark):
    rng = random.Random(3)
    pieces = ["password", "secret=", "API_KEY", "apikey: ", "token", "=", ":", " ", "'", '"', "AKIA", "é", "\n", "🙂", "word ",
              "AKIA" + "X7" * 8, "0a1b2c3d" * 4, "deadbeef", "hunter22", "Zz9+/", "."]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(600)] + [None, "", "AKIAAKIA" * 3]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = find_secrets(rows).select("doc_id", listed(F.filter("secrets", lambda s: s["kind"] < 3)).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_random_tokens_and_words(spark):
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(rng.choices(letters, k=36)) for _ in range(50)]
    words = ["Donaudampfschifffahrtsgesellschaft", "internationalization-of-software", "pneumonoultramicroscopicsilicovolcanoconiosis",
             "SomeVeryLongClassNameWithManyWords", "path/to/some/folder/with-names/file_2024", "--------------------------", "z" * 40,
             "=" * 30, "aaaaaaaaaaaaaaaaaaaaaaaaaaaa1"]
    rows = spark.createDataFrame([(t, f"see {t} there") for t in tokens + words], "token string, text string")
    flagged = {r.token for r in find_secrets(rows).where(F.size("secrets") > 0).collect()}
    assert not flagged & set(words)
    assert len(flagged & set(tokens)) >= 47


def test_odd_rows(no_documents):
    found = find_secrets(no_documents)
    assert found.columns == [*no_documents.columns, "secrets"] and found.collect() == []


def test_long_texts(spark):
    """One token of a million characters, and many tokens."""
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    many = ["".join(rng.choices(letters, k=30)) for _ in range(20_000)]
    rows = spark.createDataFrame([(1, "".join(rng.choices(letters, k=1_000_000))), (2, " ".join(many)), (3, "Ab" * 500_000)], "doc_id long, text string")
    found = {r.doc_id: r.secrets for r in find_secrets(rows).select("doc_id", "secrets").collect()}
    assert [(s.start, s.end) for s in found[1]] == [(0, 1_000_000)]
    assert found[3] == []
    assert len(found[2]) > 19_000 and all(s.token == many[s.start // 31] for s in found[2])


def test_own_columns_stay(spark):
    rows = spark.createDataFrame([("a", "b", "c", "d", "text")], "base string, tokens string, row string, secrets string, text string")
    found = find_secrets(rows)
    assert found.columns == ["base", "tokens", "row", "text", "secrets"] and found.first()[:3] == ("a", "b", "c")
