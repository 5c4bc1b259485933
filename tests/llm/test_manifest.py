"""The dataset manifest against a tree built level by level in one process."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from contentlens.llm.manifest import FIELDS, dataset_manifest, folded


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def expected(rows, received):
    """``(doc_id, leaf, subroot, root, siblings in a row, received leaf)`` of every row, in order."""
    def leaf(row, text):
        values = [row[name] for name in FIELDS[:-1]] + [text]
        return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    entries = [{"row": r, "leaf": leaf(r, r.text), "received": leaf(r, received(r.text)), "proof": ""} for r in rows]

    def reduce(nodes):
        while len(nodes) > 1:
            above = []
            for start in range(0, len(nodes), 8):
                group = nodes[start:start + 8]
                for i, (_, members) in enumerate(group):
                    for entry in members:
                        entry["proof"] += "".join(held for j, (held, _) in enumerate(group) if j != i)
                above.append((hashed(*(held for held, _ in group)), [e for _, members in group for e in members]))
            nodes = above
        return nodes[0]

    tops = []
    for lang in sorted({r.lang for r in rows}, key=lambda name: (name is not None, (name or "").encode())):
        own = sorted((e for e in entries if e["row"].lang == lang),
                     key=lambda e: (e["row"].doc_id is not None, e["row"].doc_id or 0, e["leaf"]))
        top, members = reduce([(e["leaf"], [e]) for e in own])
        for entry in members:
            entry["subroot"] = top
        tops.append((top, members))
    root, _ = reduce(tops)
    return sorted((str(e["row"].doc_id), e["leaf"], e["subroot"], root, e["proof"], e["received"]) for e in entries)


@pytest.mark.parametrize("run_levels", [1, 4])
def test_equals_tree_built_by_levels(documents, spark, run_levels):
    odd = spark.createDataFrame([(None, "no id", "en", None, 5), (None, "no id", "en", None, 5), (6, "", "", "", 0), (6, "b", "", "", 0),
                                 (2**60 + 1, "only one of its language", "zz", "s", None)], documents.schema)
    docs = documents.union(odd).withColumn("place", F.lit("own")).withColumn("digest", F.lit("own"))
    received = F.upper("text")
    found = dataset_manifest(docs, received, run_levels)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    rows = found.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", siblings, "received_leaf").collect()
    assert sorted(map(tuple, rows)) == expected(docs.collect(), lambda text: None if text is None else text.upper())


def test_only_changed_texts_fail(documents):
    found = dataset_manifest(documents, F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    wrong = found.where(folded(F.col("received_leaf"), F.col("proof")) != F.col("root")).select("doc_id")
    assert sorted(wrong.collect()) == sorted(documents.where("doc_id % 2 = 0 and text is not null").select("doc_id").collect())


def test_one_and_no_document(documents, no_documents):
    only = dataset_manifest(documents.limit(1)).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert dataset_manifest(no_documents).collect() == []
