"""A Merkle tree over a dataset: one root for all documents, and a proof for each.

Documents are leaves, by language and id. Every eight neighbours become the
digest of their digests until one is left per language, and the languages'
digests, in order, likewise give the root.

The tree is computed by time-forward processing. Nodes are worked through in
the order of their labels, and a priority queue carries each digest forward to
the parent that needs it. The same nodes in reverse order carry the proofs
from the root down to the leaves. Spark's shuffles are the outer part of the
queue: they deliver digests to runs of a bounded number of nodes, and a task's
heap delivers within a run.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens.session import stored

FANOUT = 8
RUN_LEVELS = 4  # levels of the tree that one run climbs, with 8 nodes to the power of it
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Siblings = tuple[str, str]  # the digests before and after a node in its group, each in a row


def _digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in a row, each as its number of UTF-8 bytes, a colon and itself, or ``-`` if null."""
    def sized(value: Column) -> Column:
        shown = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(shown).cast("string"), F.lit(":"), shown), F.lit("-"))

    return F.sha2(F.concat(*map(sized, values)), 256)


def climb(digests: list[str], levels: int) -> tuple[str, list[list[Siblings]]]:
    """The digest ``levels`` above neighbouring nodes, and for each of them its siblings on the way there.

    A node's label is its level and place. The heap yields all children of the
    lowest open label together; their digest is sent on to their parent's label.
    """
    heap = [(1, place // FANOUT, place, held) for place, held in enumerate(digests)] if levels else []
    groups = []  # (level, place of the parent, children) in the order of the labels
    top = digests[0]
    while heap:
        level, parent = heap[0][:2]
        children = []
        while heap and heap[0][:2] == (level, parent):
            children.append(heappop(heap)[3])
        top = _digest("".join(children))
        groups.append((level, parent, children))
        if level < levels:
            heappush(heap, (level + 1, parent // FANOUT, parent, top))
    proofs: dict[tuple[int, int], list[Siblings]] = {(levels, 0): []}
    for level, parent, children in reversed(groups):
        above = proofs.pop((level, parent))
        for i in range(len(children)):
            around = "".join(children[:i]), "".join(children[i + 1:])
            proofs[level - 1, parent * FANOUT + i] = [around, *above]
    return top, [proofs[0, place] for place in range(len(digests))]


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof give."""
    return F.aggregate(proof, leaf, lambda held, step: F.sha2(F.concat(step["before"], held, step["after"]), 256))


def _levels(nodes: int) -> int:
    """Levels from ``nodes`` neighbours up to one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def numbered(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """``rows``, stored, with ``place`` from 0 within each ``group`` in the given order, and the group's ``nodes``.

    Rows are range-partitioned by group and order, and each partition is
    numbered after those before it; no task sorts a whole group.
    """
    ranged = stored(rows.repartitionByRange(F.asc_nulls_first(group), *order).withColumn("part", F.spark_partition_id()), name)
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "part").count()
              .select(F.col(group).alias("of"), F.col("part").alias("in_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
                      F.sum("count").over(Window.partitionBy(group)).alias("nodes")))
    inside = F.row_number().over(Window.partitionBy("part", group).orderBy(*order)) - 1
    return (ranged.withColumn("inside", inside)
            .join(starts, F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
            .withColumn("place", F.col("start") + F.col("inside")).drop("of", "part", "in_part", "start", "inside"))


def _runs(nodes: DataFrame, run_levels: int) -> DataFrame:
    return nodes.withColumn("run", F.floor(F.col("place") / FANOUT ** run_levels))


def _climbed(run: pa.Table, run_levels: int) -> tuple[str, list[list[Siblings]]]:
    return climb(run["digest"].to_pylist(), min(run_levels, _levels(run["nodes"][0].as_py())))


def _sweep_up(nodes: DataFrame, run_levels: int) -> list[DataFrame]:
    """``nodes`` (``tree``, ``place``, ``nodes``, ``digest``), the tops of their runs, the tops of those, up to one per tree."""
    def top(run: pa.Table) -> pa.Table:
        held, _ = _climbed(run.sort_by("place"), run_levels)
        return pa.table({"tree": run["tree"][:1], "place": run["run"][:1],
                         "nodes": [-(-run["nodes"][0].as_py() // FANOUT ** run_levels)], "digest": [held]})

    layers = [nodes]
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        runs = _runs(layers[-1].select("tree", "place", "nodes", "digest"), run_levels)
        layers.append(stored(runs.groupBy("tree", "run").applyInArrow(top, "tree long, place long, nodes long, digest string"),
                             "manifest-nodes"))
        most = -(-most // FANOUT ** run_levels)
    return layers


def _sweep_down(layers: list[DataFrame], tops: DataFrame, run_levels: int) -> DataFrame:
    """The lowest of ``layers`` with the ``proof`` of each node up to the root.

    ``tops`` (``tree``, ``place``, ``roots``, ``proof``) has the proofs of the highest layer; ``roots`` is passed on.
    """
    def proofs(run: pa.Table, above: pa.Table) -> pa.Table:
        run = run.sort_by("place").drop_columns("run")
        _, found = _climbed(run, run_levels)
        upper = [(step["before"], step["after"]) for step in above["proof"][0].as_py()]
        steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return (run.append_column("roots", pa.array([above["roots"][0].as_py()] * len(run), pa.list_(pa.string())))
                .append_column("proof", pa.array([own + upper for own in found], steps)))

    reached = layers[-1].join(tops.select("tree", "place", "roots", "proof"), ["tree", "place"])
    for layer in reversed(layers[:-1]):
        runs = _runs(layer, run_levels).groupBy("tree", "run")
        above = reached.select("tree", F.col("place").alias("run"), "roots", "proof").groupBy("tree", "run")
        fields = ", ".join(f"{name} {kind}" for name, kind in layer.dtypes)
        reached = runs.cogroup(above).applyInArrow(
            proofs, f"{fields}, roots array<string>, proof array<struct<before:string,after:string>>")
    return reached


def dataset_manifest(docs: DataFrame, received: Column | None = None, run_levels: int = RUN_LEVELS) -> DataFrame:
    """The leaf, the roots and the proof of every row of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``).

    Returns ``doc_id``, ``lang``, ``leaf``, ``subroot`` (of the language),
    ``root``, ``proof`` (the siblings' digests ``before`` and ``after`` the way
    to the root, from the leaf up) and ``received_leaf``: the leaf if the text
    were ``received``. A document is as listed when :func:`folded` gives the
    root for its received leaf and its proof.

    Null fields count as such and differ from empty ones. Null ids and the null
    language come first. Rows that repeat an id are leaves of their own, in the
    order of their digests. Without rows the result is empty.
    """
    fields = [F.col(name) for name in FIELDS]
    own = leaf_digest(*fields)
    leaves = docs.select("doc_id", "lang", own.alias("digest"),
                         (own if received is None else leaf_digest(*fields[:-1], received)).alias("received_leaf"))
    leaves = numbered(leaves, "lang", [F.asc_nulls_first("doc_id"), F.asc("digest")], "manifest-leaves")
    languages = (numbered(leaves.select("lang").distinct().withColumn("every", F.lit(0).cast("long")), "every",
                          [F.asc_nulls_first("lang")], "manifest-languages")
                 .select(F.col("lang").alias("of"), F.col("place").alias("tree"), F.col("nodes").alias("trees")))
    languages = stored(languages, "manifest-trees")
    leaves = stored(leaves.join(languages, F.col("lang").eqNullSafe(F.col("of"))).drop("of", "trees"), "manifest-places")
    layers = _sweep_up(leaves, run_levels)
    subroots = stored(layers[-1].select("tree", "digest").join(languages, "tree")
                      .select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("nodes"), "digest"),
                      "manifest-subroots")
    upper = _sweep_up(subroots, run_levels)
    root = upper[-1].select("tree", "place", F.array("digest").alias("roots"),
                            F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    tops = _sweep_down(upper, root, run_levels).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"),
                                           F.array(F.col("roots")[0], "digest").alias("roots"), "proof")
    return _sweep_down(layers, tops, run_levels).select("doc_id", "lang", F.col("digest").alias("leaf"), F.col("roots")[1].alias("subroot"),
                                            F.col("roots")[0].alias("root"), "proof", "received_leaf")
