"""Source mixtures: targets against repeated sharing, blocks disjoint and within their limits."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contentlens.llm.mixing import draw_documents, plan_mixture, taken_words


def shared_out(sizes, weights=(5, 2, 1), share=1.5, limit=2.0):
    """Targets by handing out what is above the limits again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while rest > 1e-9:
        open_to = [s for s in names if target[s] < limit * sizes[s] - 1e-9]
        total, given = sum(weight[s] for s in open_to), rest
        for s in open_to:
            more = min(given * weight[s] / total, limit * sizes[s] - target[s])
            target[s] += more
            rest -= more
    return target


def test_plan(documents, texts):
    plan = plan_mixture(documents, shards=6, blocks_per_shard=8).collect()
    words = {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in plan} == words
    sizes = Counter()
    for r in plan:
        sizes[r.source] += r.size
    targets, taken = shared_out(sizes), Counter()
    spans = defaultdict(list)
    for r in plan:
        assert (r.source_size, pytest.approx(r.target)) == (sizes[r.source], targets[r.source])
        taken[r.source] += sum(p.n_words for p in r.pieces)
        for p in r.pieces:
            assert p.n_words > 0 and p.first_word + p.n_words <= r.size
            spans[r.doc_id, p.copy].append((p.first_word, p.first_word + p.n_words))
    for pieces in spans.values():
        pieces.sort()
        assert all(a[1] == b[0] for a, b in zip(pieces, pieces[1:]))
    assert {s: round(t) for s, t in targets.items() if t} == {s: n for s, n in taken.items() if n}
    blocks = {(p.shard, p.place, r.source) for r in plan for p in r.pieces}
    assert len({b[:2] for b in blocks}) == len(blocks)
    held = Counter(b[0] for b in blocks)
    assert set(held) == set(range(6)) and max(held.values()) - min(held.values()) <= 2
    again = plan_mixture(documents.repartition(7), shards=6, blocks_per_shard=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))


def test_drawn_documents(documents):
    plan = plan_mixture(documents)
    drawn = draw_documents(documents, plan)
    assert drawn.columns == documents.columns
    copies = {r.doc_id: r["count"] for r in drawn.groupBy("doc_id").count().collect()}
    expected = {r.doc_id: round(r.taken / r.size) for r in plan.where("size > 0").select("doc_id", "size", taken_words().alias("taken")).collect()}
    assert copies == {i: n for i, n in expected.items() if n}


def test_documents_without_id_are_drawn(spark):
    rows = spark.createDataFrame([(None, None, "a b c"), (None, "s", "d e"), (None, "s", "f g"), (1, "s", "h i")],
                                 "doc_id long, source string, text string")
    drawn = draw_documents(rows, plan_mixture(rows, share=2.0))
    assert sorted(r.text for r in drawn.collect()) == ["a b c"] * 2 + ["d e"] * 2 + ["f g"] * 2 + ["h i"] * 2


def test_odd_rows(spark, no_documents):
    assert plan_mixture(no_documents).collect() == []
    rows = spark.createDataFrame([(1, None, None), (2, "a", ""), (3, "b", "x y"), (3, "b", "x y")], "doc_id long, source string, text string")
    taken = plan_mixture(rows).select("doc_id", taken_words().alias("taken")).agg(F.sum("taken")).first()[0]
    assert taken == 6
