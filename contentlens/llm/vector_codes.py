"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by rounds of assignment and averaging. To assign parts,
metric trees are built over them by the anchors hierarchy: from the middle
out, points gather around anchors, which are merged upwards into larger balls
and divided downwards into smaller ones. A ball caches the sum and count of its
points. Going down a tree, a ball inherits the entries that may be nearest to
any point of its parent and drops those that another entry beats everywhere
inside it. When one entry is left it owns the ball, whose points need no look.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.session import stored

SCALE = 256             # components are rounded down to multiples of 1/256
LARGEST = 1 << 28       # in size; larger components count as this, so that distances stay exact
BLOCK_VECTORS = 8192    # whose parts share trees
LEAF_POINTS = 128
TREES = pa.list_(pa.struct([(name, pa.binary()) for name in ("nodes", "points", "order")]))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is there and has only finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad)


def _node_type(width: int) -> np.dtype:
    return np.dtype([("center", "f8", width), ("radius", "f8"), ("sums", "i8", width), ("count", "i8"),
                     ("start", "i4"), ("end", "i4"), ("children", "i4", 2)])


@dataclass(frozen=True)
class BallTree:
    """Balls over points. A ball covers the points from ``start`` to ``end``; a leaf has no children (-1); the last is the root."""

    nodes: np.ndarray
    points: np.ndarray  # integers, in the order of the leaves
    order: np.ndarray   # the original position of each point


def anchor_groups(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Positions of the points around each of at most ``count`` anchors.

    The next anchor is the point furthest from its own one. It takes over the
    points that are closer to it; those within half the way between the two
    anchors cannot be and are not looked at.
    """
    anchors = [points[0]]
    owner = np.zeros(len(points), dtype=np.int64)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(anchors) < count and distance[furthest := int(distance.argmax())] > 0:
        new = points[furthest]
        half = np.linalg.norm(np.array(anchors) - new, axis=1) / 2
        reached = np.flatnonzero(distance > half[owner] * (1 - 1e-9))
        closer = np.linalg.norm(points[reached] - new, axis=1)
        taken = closer < distance[reached]
        owner[reached[taken]], distance[reached[taken]] = len(anchors), closer[taken]
        anchors.append(new)
    by_owner = np.argsort(owner, kind="stable")
    return np.split(by_owner, np.searchsorted(owner[by_owner], np.arange(1, len(anchors))))


def build_tree(points: np.ndarray) -> BallTree:
    """The anchors hierarchy of integer ``points``."""
    nodes, order = [], []

    def leaf(places: np.ndarray) -> int:
        held = points[places]
        sums = held.sum(axis=0)
        center = sums / len(held)
        radius = np.sqrt(((held - center) ** 2).sum(axis=1).max())
        nodes.append((center, radius, sums, len(held), places, (-1, -1)))
        return len(nodes) - 1

    def parent(a: int, b: int) -> int:
        sums, count = nodes[a][2] + nodes[b][2], nodes[a][3] + nodes[b][3]
        center = sums / count
        radius = max(np.linalg.norm(center - nodes[i][0]) + nodes[i][1] for i in (a, b))
        nodes.append((center, radius, sums, count, None, (a, b)))
        return len(nodes) - 1

    def grow(places: np.ndarray) -> int:
        groups = anchor_groups(points[places].astype(float), int(len(places) ** 0.5)) if len(places) > LEAF_POINTS else [places]
        if len(groups) == 1:
            return leaf(places)
        balls = [grow(places[group]) for group in groups]
        # The two balls that fit into the smallest common one merge, until one is left.
        centers, radii = np.array([nodes[b][0] for b in balls]), np.array([nodes[b][1] for b in balls])
        common = np.linalg.norm(centers[:, None] - centers, axis=2) + radii[:, None] + radii
        np.fill_diagonal(common, np.inf)
        for _ in range(len(balls) - 1):
            a, b = divmod(int(common.argmin()), len(balls))
            balls[a] = parent(balls[a], balls[b])
            centers[a], radii[a] = nodes[balls[a]][:2]
            common[b], common[:, b], radii[b] = np.inf, np.inf, np.inf
            common[a] = np.linalg.norm(centers - centers[a], axis=1) + radii + radii[a]
            common[a, a] = np.inf
            common[:, a] = common[a]
        return balls[a]

    root = grow(np.arange(len(points)))
    packed = np.zeros(len(nodes), _node_type(points.shape[1]))
    covered = 0
    stack = [root]
    while stack:  # leaves from left to right
        i = stack.pop()
        places, children = nodes[i][4:]
        packed["start"][i], packed["end"][i] = covered, covered + nodes[i][3]
        if places is None:
            stack += [children[1], children[0]]
        else:
            order.append(places)
            covered += len(places)
    for name, column in zip(("center", "radius", "sums", "count"), range(4)):
        packed[name] = [node[column] for node in nodes]
    packed["children"] = [node[5] for node in nodes]
    order = np.concatenate(order)
    return BallTree(packed, points[order], order.astype(np.int32))


def find_owners(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls that one of ``entries`` owns, with the entry, and the points outside them, with their nearest entry.

    Ties go to the first entry. All open balls of a level are looked at together.
    """
    size = (entries ** 2).sum(axis=1)
    apart = np.linalg.norm((entries[:, None] - entries).astype(float), axis=2)
    balls, possible = np.array([len(tree.nodes) - 1]), np.ones((1, len(entries)), dtype=bool)
    owned, owners, places, nearest = [], [], [], []
    while len(balls):
        nodes = tree.nodes[balls]
        squares = ((nodes["center"][:, None] - entries) ** 2).sum(axis=2)
        best = np.where(possible, squares, np.inf).argmin(axis=1)
        lead = squares[np.arange(len(balls)), best][:, None]
        # Over the ball, an entry's squared distance exceeds the best one's by at least this much.
        excess = squares - lead - 2 * nodes["radius"][:, None] * apart[best]
        possible &= excess <= 1e-9 * (squares + lead) + 1e-6
        possible[np.arange(len(balls)), best] = True
        whole = possible.sum(axis=1) == 1
        owned.append(balls[whole])
        owners.append(best[whole])
        leaves = ~whole & (nodes["children"][:, 0] < 0)
        if leaves.any():
            held = np.concatenate([np.arange(s, e) for s, e in zip(nodes["start"][leaves], nodes["end"][leaves])])
            candidates = np.repeat(possible[leaves], nodes["count"][leaves], axis=0)
            # The points' own squares are the same for all entries.
            relative = size - 2 * (tree.points[held] @ entries.T)
            places.append(held)
            nearest.append(np.where(candidates, relative, np.iinfo(np.int64).max).argmin(axis=1))
        further = ~whole & ~leaves
        balls, possible = nodes["children"][further].ravel(), np.repeat(possible[further], 2, axis=0)
    none = [np.empty(0, dtype=np.int64)]
    return tuple(np.concatenate(found + none) for found in (owned, owners, places, nearest))


def entry_totals(tree: BallTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the points nearest to each entry; owned balls add their cached ones."""
    counts, sums = np.zeros(len(entries), np.int64), np.zeros_like(entries)
    owned, owners, places, nearest = find_owners(tree, entries)
    np.add.at(counts, owners, tree.nodes["count"][owned])
    np.add.at(sums, owners, tree.nodes["sums"][owned])
    np.add.at(counts, nearest, 1)
    np.add.at(sums, nearest, tree.points[places])
    return counts, sums


def nearest_entries(tree: BallTree, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every point, in the points' original order."""
    owned, owners, places, nearest = find_owners(tree, entries)
    found = np.empty(len(tree.points), dtype=np.int64)
    for node, owner in zip(tree.nodes[owned], owners):
        found[node["start"]:node["end"]] = owner
    found[places] = nearest
    original = np.empty_like(found)
    original[tree.order] = found
    return original


def _integers(embeddings: pa.Array, width: int) -> np.ndarray:
    """Rounded components, one row per vector; shorter vectors end in zeros."""
    lengths = np.diff(embeddings.offsets.to_numpy())
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = embeddings.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(rows * SCALE), -LARGEST, LARGEST).astype(np.int64)


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and component, as integers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in a row, as decimals with commas between."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """The other columns of ``vectors`` with ``code`` and ``error``, and the codebooks.

    ``embedding`` is cut into ``parts`` equal parts. ``code`` (binary) has one
    byte per part, the number of the nearest of at most 256 ``entries``;
    ``error`` is the squared distance from them, in units of 1/256. A part's
    codebook starts with that part of the vectors with the smallest ``vec_id``
    and is fitted to all vectors in ``rounds``.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors are filled up with zeros to the longest one's length, itself
    filled up to a multiple of ``parts``. Rows that repeat an id are coded one by
    one; rows without an id start a codebook only if others run out.
    """
    usable = usable_vectors(vectors)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    part_width = max(-(-longest // parts), 1)
    width = part_width * parts
    first = usable.select("embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    start = _integers(first["embedding"].combine_chunks(), width) if len(first) else np.zeros((0, width), np.int64)
    books = start.reshape(len(start), parts, part_width).transpose(1, 0, 2)

    others = [name for name in usable.columns if name != "embedding"]
    carried = usable.select(others).schema
    rows_type = f"array<{carried.simpleString()}>"
    trees_type = "array<struct<nodes:binary,points:binary,order:binary>>"

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(at, BLOCK_VECTORS)
                points = _integers(block.column("embedding"), width)
                grown = [build_tree(points[:, i:i + part_width]) for i in range(0, width, part_width)]
                rows = pa.StructArray.from_arrays([block.column(name) for name in others], names=others)
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), rows),
                    "trees": pa.array([[(t.nodes.tobytes(), t.points.tobytes(), t.order.tobytes()) for t in grown]], TREES)})

    blocks = stored(usable.mapInArrow(grow, f"rows {rows_type}, trees {trees_type}"), "vector-trees")

    def read_trees(batch: pa.RecordBatch) -> Iterator[list[BallTree]]:
        for grown in batch.column("trees"):
            yield [BallTree(np.frombuffer(t["nodes"].as_buffer(), _node_type(part_width)),
                            np.frombuffer(t["points"].as_buffer(), np.int64).reshape(-1, part_width),
                            np.frombuffer(t["order"].as_buffer(), np.int32)) for t in grown]

    for _ in range(rounds if len(start) else 0):
        def totals(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
            for batch in batches:
                for grown in read_trees(batch):
                    for part, tree in enumerate(grown):
                        more = entry_totals(tree, books[part])
                        counts[part] += more[0]
                        sums[part] += more[1]
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "held": counts[part, entry], "sums": list(sums[part, entry])})

        every = blocks.select("trees").mapInArrow(totals, "part long, entry long, held long, sums array<long>")
        # One row per part and entry comes back, whatever the number of vectors.
        found = (every.groupBy("part", "entry").agg(F.sum("held").alias("held"), *(F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(part_width)))
                 .toPandas().to_numpy(np.int64))
        books = books.copy()
        books[found[:, 0], found[:, 1]] = found[:, 3:] // found[:, 2:3]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grown in zip(batch.column("rows"), read_trees(batch)):
                codes, errors = np.empty((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for part, tree in enumerate(grown):
                    codes[:, part] = nearest = nearest_entries(tree, books[part])
                    errors[tree.order] += ((tree.points - books[part][nearest[tree.order]]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), pa.array(map(bytes, codes), pa.binary()), pa.array(errors)],
                                                 names=[*others, "code", "error"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in carried)
    return blocks.mapInArrow(encode, f"{fields}, code binary, error long"), Codebooks(books)
