"""Near-duplicates against a comparison of all pairs."""

import re
import string

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from contentlens.llm import near_duplicates
from contentlens.llm.hashing import mix
from contentlens.llm.near_duplicates import find_near_duplicates, link_members

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain_components(sets):
    """Smallest id that is reachable over links, by comparing all pairs."""
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                one, two = component[a], component[b]
                component = {i: min(one, two) if c in (one, two) else c for i, c in component.items()}
    return component


def check(found, texts):
    sets = {i: plain_shingles(t) for i, t in texts.items()}
    components = plain_components(sets)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
        i: (len(sets[i]), c, c == i) for i, c in components.items()}
    return components


def test_equals_all_pairs(documents, texts):
    components = check(find_near_duplicates(documents), texts)
    assert len(set(components.values())) < len(components) - 10


def test_large_nodes_are_branched_and_dealt_to_blocks(documents, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_MEMBERS", 3)
    near_copies = {1000 + i: "common words of a long text that all copies have " * 3 + f"but one w{i}" for i in range(300)}
    rows = documents.sparkSession.createDataFrame([(i, t) for i, t in near_copies.items()], "doc_id long, text string")
    found = find_near_duplicates(documents.select("doc_id", "text").union(rows))
    check(found, texts | near_copies)


def test_pairs_in_a_large_template_family(spark, monkeypatch):
    """Members share 80 of 100 shingles, too few for a link; each has one partner with most of the rest."""
    monkeypatch.setattr(near_duplicates, "NODE_MEMBERS", 40)
    template = " ".join(f"t{i}" for i in range(84))
    texts = {}
    for pair in range(500):
        for one in range(2):
            own = [f"p{pair}x{i}" for i in range(12)] + [f"p{pair}y{one}z{i}" for i in range(8)]
            texts[2 * pair + one] = f"{template} {' '.join(own)}"
    found = find_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in texts}


def test_pairs_that_the_trees_miss(spark, monkeypatch):
    """One tree parts a quarter of these pairs, whose members share 75 % of their shingles or a little more."""
    monkeypatch.setattr(near_duplicates, "TREES", 1)
    monkeypatch.setattr(near_duplicates, "NODE_MEMBERS", 6)
    texts = {}
    for pair in range(60):
        common = " ".join(f"p{pair}x{i}" for i in range(64))
        for one in range(2):
            texts[2 * pair + one] = f"{common} {' '.join(f'p{pair}y{one}z{i}' for i in range(10))} "
    usual = " ".join(f"u{i}" for i in range(10))
    texts |= {200 + i: f"{usual} w{i % 9}" for i in range(30)}
    check(find_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), texts)


def test_only_texts_that_may_be_linked_are_moved(spark, monkeypatch):
    """Each text shares half of its shingles with all others, so they meet in the trees, but only two are alike."""
    moved = []

    def counted(rows, compare, schema, in_leaves=near_duplicates._in_leaves):
        if "text" in rows.columns or "shingles" in rows.columns:
            moved.extend(r.class_id for r in rows.select("class_id").collect())
        return in_leaves(rows, compare, schema)

    monkeypatch.setattr(near_duplicates, "_in_leaves", counted)
    usual = " ".join(f"u{i}" for i in range(60))
    texts = {i: f"{usual} {' '.join(f'w{i}x{j}' for j in range(60))}" for i in range(30)}
    texts[30] = f"{texts[7]} end"
    check(find_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), texts)
    assert sorted(moved) == [7, 30]


def test_odd_rows(spark, no_documents):
    assert find_near_duplicates(no_documents).collect() == []
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "A B C D E F"), (5, None)],
                                 "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in find_near_duplicates(rows).collect()), key=str)
    assert found == [(3, 3, True), (3, 3, True), (4, 3, False), (5, 5, True), (None, None, True)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1, max_size=9), min_size=2, max_size=12))
def test_links_within_a_node(sets):
    root = link_members([np.array(sorted(s), dtype=np.uint64) for s in sets])
    expected = plain_components(dict(enumerate(sets)))
    assert [expected[i] for i in range(len(sets))] == root.tolist()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 200), min_size=1, max_size=150), min_size=2, max_size=6), st.integers(0, 9))
def test_linked_sets_meet_and_are_not_ruled_out(sets, changed):
    sets = [*sets, *(set(sorted(s)[changed:]) | {999} for s in sets if len(s) > changed)]
    hashed = [np.sort(mix(np.array(sorted(s), dtype=np.uint64))) for s in sets]
    levels = np.arange(1 << near_duplicates.COUNT_BITS).astype(np.uint8)
    first = [near_duplicates.first_shingles(s, levels) for s in hashed]
    rows = pd.DataFrame({"leaf": 7, "class_id": range(len(sets)), "component": range(len(sets)), "n_shingles": [len(s) for s in sets],
                         "parities": [near_duplicates.parities(s).tobytes() for s in hashed]})
    possible = near_duplicates.possible_links(rows).set_index("class_id")["leaf"]
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                small, large = sorted((a, b), key=lambda i: len(sets[i]))
                nodes, core = first[small]
                assert set(nodes[:core]) & set(first[large][0])
                assert possible[a] == possible[b]


def test_shingle_counts_cover_every_text(documents, texts):
    counts = near_duplicates._shingle_counts(documents.repartition(3))
    assert counts.sum() == sum(len(plain_shingles(text)) for text in texts.values())
