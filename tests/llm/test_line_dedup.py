"""Line removal against a plain loop over all documents."""

import string
from collections import defaultdict

from contentlens.llm.line_dedup import drop_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    result = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        result[i] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return result


def test_equals_plain_loop(documents, texts):
    found = drop_repeated_lines(documents)
    assert found.columns == [*documents.columns, "n_lines", "n_dropped"]
    result = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()}
    assert result == plain(texts)
    assert sum(r[2] for r in result.values()) > 20


def test_long_documents_and_frequent_lines(spark):
    texts = {i: "\n".join(f"line number {n:04d}" for n in range(i % 3, 300, 1 + i % 5)) for i in range(60)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(rows).collect()} == plain(texts)


def test_odd_rows(spark, no_documents):
    assert drop_repeated_lines(no_documents).collect() == []
    rows = spark.createDataFrame([(None, "a line of text", 1), (2, "A line of text ", 2), (2, "A line of text ", 2), (3, "a line of text\nb", 3),
                                  (4, None, 4)], "doc_id long, text string, keep int")
    found = sorted((str(r.doc_id), r.text, r.keep, r.n_dropped) for r in drop_repeated_lines(rows).collect())
    assert found == [("2", "A line of text ", 2, 0), ("2", "A line of text ", 2, 0), ("3", "b", 3, 1), ("4", "", 4, 0),
                     ("None", "a line of text", 1, 0)]
