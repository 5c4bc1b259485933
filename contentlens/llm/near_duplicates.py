"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. Independent trees branch the
documents: at each node a document follows the smallest of its shingles under
that node's hash function, so two documents part with a probability of one
minus their similarity. Small nodes are compared exhaustively; several trees
find nearly all links. Sets that are still apart are then compared wherever
they share one of their rarest shingles, which all linked sets do, so no link
is left out.

Sizes and short bit patterns rule out most pairs. Only the texts of the others
are moved, to be compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens.llm.components import connected_components
from contentlens.llm.hashing import byte_codes, mix, numbers, sequence_hashes, word_hashes
from contentlens.llm.ids import rows_of
from contentlens.session import stored

WORD_CODES = byte_codes(b" \t\n\x0b\x0c\r")
SHINGLE_WORDS = 5
PERCENT = 75
TREES = 8          # a pair at 75 % similarity misses one tree's first node with 1/4, all of them with 1/65536
COORDINATES = 32   # hash functions that the trees' levels share
NODE_MEMBERS = 4_000
NODE_SHINGLES = 2_000_000
DENSE = 0.6        # a child with this share of its parent's members does not get smaller by branching
LEADERS = 16
COUNT_BITS = 20    # ranges of hashes in which shingles are counted
PARITY_BITS = 1 << 16
NAME_BITS = 40     # of a set's digest; sets that share them by chance are told apart later


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, one without words is empty."""
    words = word_hashes(text or "", WORD_CODES)
    shingles = np.sort(sequence_hashes(words, min(width, len(words)))) if len(words) else words
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    return shingles[fresh]


def minwise_tokens(shingles: np.ndarray, count: int = COORDINATES) -> np.ndarray:
    """The smallest value of the set under each of ``count`` hash functions."""
    factors, smallest = numbers(count, seed=3), np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(smallest, (factors[:, None] * shingles[start:start + 4096]).min(axis=1), out=smallest)
    return smallest


def parities(shingles: np.ndarray) -> np.ndarray:
    """One bit for each range of hashes, set where the set has an odd number of shingles.

    Sets differ in at least as many shingles as their bits do. There are one or
    two bits for each shingle, from 64 up to ``PARITY_BITS``.
    """
    width = min(max(64, 1 << len(shingles).bit_length()), PARITY_BITS)
    places = (shingles & np.uint64(width - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=width) & 1).astype(bool)).view(np.uint64)


def digests(shingles: np.ndarray) -> tuple[np.int64, np.int64]:
    """Two numbers that equal sets have in common."""
    return (np.add.reduce(shingles, dtype=np.uint64).view(np.int64),
            np.bitwise_xor.reduce(shingles * (shingles | np.uint64(1)), dtype=np.uint64).view(np.int64))


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_set(text)
            rows.append((len(shingles), *digests(shingles),
                         minwise_tokens(shingles).view(np.int64) if len(shingles) else None, parities(shingles).tobytes()))
        yield pd.DataFrame(rows, columns=["n_shingles", "low", "high", "tokens", "parities"]).assign(doc_id=batch["doc_id"].array)


def link_members(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the smallest position of a set that it is connected with by links.

    Sets are linked when ``100 * intersection >= percent * union``. The largest
    star around a few sets is connected already, so only the sets outside it
    are compared with all; a group of near copies costs little more than a pass.
    """
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    values, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(inverse, kind="stable")]
    ends = np.cumsum(np.bincount(inverse, minlength=len(values)))
    counts = np.diff(ends, prepend=0)

    def partners(i: int) -> np.ndarray:
        own = inverse[offsets[i]:offsets[i + 1]]
        lengths = counts[own]
        places = np.arange(lengths.sum()) + np.repeat(ends[own] - np.cumsum(lengths), lengths)
        shared = np.bincount(holders[places], minlength=len(sets))
        return np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared))

    star = max((partners(i) for i in range(0, len(sets), -(-len(sets) // 4))), key=len)
    root = np.arange(len(sets))
    root[star] = star[0]
    outside = np.ones(len(sets), dtype=bool)
    outside[star] = False
    for i in np.flatnonzero(outside):
        joined = np.unique(root[partners(i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def possible_links(rows: pd.DataFrame, percent: int = PERCENT) -> pd.DataFrame:
    """The sets that may be linked with one of another ``component``, by sizes and parities.

    Those that such pairs connect have the same ``leaf``; there is one row for
    each set, however many pairs it is in.
    """
    rows = rows.sort_values("n_shingles", kind="stable")
    ids, sizes, components = (rows[name].to_numpy() for name in ("class_id", "n_shingles", "component"))
    bits = [np.frombuffer(p, np.uint64) for p in rows["parities"]]
    widths = np.array([len(b) for b in bits])
    group, paired = np.arange(len(rows)), np.zeros(len(rows), dtype=bool)
    for width in np.unique(widths):
        # Linked sets differ so little in size that the larger one has at most twice the bits; its halves are folded.
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        folded = np.array([bits[i] if len(bits[i]) == width else bits[i][:width] ^ bits[i][width:] for i in near])
        for place in range(np.count_nonzero(widths == width)):
            i = near[place]
            later = near[place + 1:place + 1 + np.searchsorted(percent * sizes[near[place + 1:]], 100 * sizes[i], side="right")]
            odd = np.bitwise_count(folded[place + 1:place + 1 + len(later)] ^ folded[place]).sum(axis=1, dtype=np.int64)
            later = later[((100 + percent) * odd <= (100 - percent) * (sizes[later] + sizes[i])) & (components[later] != components[i])]
            if len(later):
                paired[i] = paired[later] = True
                joined = np.unique(group[np.append(later, i)])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
    leaf = mix(rows["leaf"].to_numpy().view(np.uint64) + group.astype(np.uint64)).view(np.int64)
    return pd.DataFrame({"leaf": leaf[paired], "class_id": ids[paired]})


def _confirmed_links(rows: pd.DataFrame) -> pd.DataFrame:
    sets = [shingle_set(text) for text in rows["text"]]
    filled = [i for i, shingles in enumerate(sets) if len(shingles)]  # an id may come again with a blank text
    ids = rows["class_id"].to_numpy()[filled]
    root = link_members([sets[i] for i in filled]) if filled else []
    found = pd.DataFrame({"node": ids, "other": ids[root]})
    return found[found["node"] != found["other"]]


def _in_leaves(rows: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare`` applied to the rows of each leaf; they follow each other, perhaps over several batches."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            last = batch["leaf"].to_numpy() == batch["leaf"].iloc[-1]
            rest, whole = batch[last], batch[~last]
            found = [compare(rows) for _, rows in whole.groupby("leaf", sort=False)]
            if found:
                yield pd.concat(found)
        if rest is not None:
            yield compare(rest)

    return rows.repartition("leaf").sortWithinPartitions("leaf", "class_id").mapInPandas(compared, schema)


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of all ``texts`` fall in each of ``2 ** COUNT_BITS`` equal ranges of hashes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, (shingle_set(text) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        parts = counts.reshape(-1, 1024)
        yield pd.DataFrame({"part": np.arange(len(parts)), "counts": [part.tobytes() for part in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"part": list(totals), "counts": [total.tobytes() for total in totals.values()]})

    schema = "part long, counts binary"
    found = texts.select("text").mapInPandas(count, schema).repartition("part").mapInPandas(add, schema).toPandas()
    if found.empty:
        return np.zeros(1 << COUNT_BITS, dtype=np.int64)
    return np.frombuffer(b"".join(found.sort_values("part")["counts"]), np.int64)


def first_shingles(shingles: np.ndarray, levels: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int]:
    """The rarest shingles of a set in an order that all sets share, and how many of them are its core.

    ``levels`` says how usual the shingles of each range of hashes are. The
    first shingle that two linked sets have in common is among these of both,
    and in the core of the smaller set: what comes before it is missing in the
    other set, and a link leaves room for only so many.
    """
    usual = levels[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
    ordered = np.sort(usual.astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8))
    missing, core = (len(shingles) - -(-part * len(shingles) // whole) for part, whole in ((percent, 100), (2 * percent, 100 + percent)))
    return ordered[:missing + 1], core + 1


def _open_leaves(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``(leaf, class_id)``: classes of different ``component`` meet in a leaf wherever they may be linked.

    Linked sets share one of their first shingles, so each such shingle is a
    node. Nodes whose members are connected already have nothing to add. Large
    ones are cut into blocks, and each two blocks make a node.
    """
    levels = np.minimum(8 * np.log2(1 + _shingle_counts(texts)), 255).astype(np.uint8)

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            found = []
            for text in batch["text"]:
                shingles = shingle_set(text)
                digest = digests(shingles)
                if len(shingles) and digest not in seen:
                    seen.add(digest)
                    found.append((digest[0] & ((1 << NAME_BITS) - 1), *first_shingles(shingles, levels)))
            if found:
                yield pd.DataFrame({"node": np.concatenate([nodes for _, nodes, _ in found]).view(np.int64),
                                    "name": np.repeat([name for name, _, _ in found], [len(nodes) for _, nodes, _ in found]),
                                    "core": np.concatenate([np.arange(len(nodes)) < core for _, nodes, core in found])})

    node = Window.partitionBy("node")
    # Most nodes have one member. They go before anything else is known of the members, so that little is moved.
    shared = (texts.select("text").mapInPandas(first, "node long, name long, core boolean")
              .withColumns({"apart": F.min("name").over(node) < F.max("name").over(node), "cores": F.max("core").over(node)})
              .where(F.col("apart") & F.col("cores")).select("node", "name").distinct())
    named = classes.select(F.col("low").bitwiseAND(F.lit((1 << NAME_BITS) - 1)).alias("name"), "class_id", "component", "n_shingles")
    members = (shared.join(named, "name")
               .withColumns({"apart": F.min("component").over(node) < F.max("component").over(node),
                             "members": F.count("*").over(node), "weight": F.sum("n_shingles").over(node)})
               .where("apart"))
    load = F.greatest(F.col("members") / NODE_MEMBERS, F.col("weight") / NODE_SHINGLES)
    blocks = F.when(load <= 1, 1).otherwise(F.ceil(2 * load)).cast("long")
    return (members.select("node", "class_id", blocks.alias("blocks"), F.pmod(F.xxhash64("class_id"), blocks).alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
            .where((F.col("blocks") == 1) | (F.col("block") != F.col("other")))
            .select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("leaf"), "class_id"))


def _leaves(classes: DataFrame) -> DataFrame:
    """``(leaf, class_id)``: the small nodes in which the trees put each class of equal sets.

    Nodes over the limits branch again. Dense ones, whose members share most
    shingles, would not get smaller: their members are dealt to blocks, and a
    few leaders of the node go to every block, which connects the blocks where
    the members are linked by what all share.
    """
    members = (classes.select("class_id", "n_shingles", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
               .select("class_id", "n_shingles", "tree", F.xxhash64("tree", F.col("tokens")[F.col("tree")]).alias("node"),
                       F.lit(None).cast("long").alias("parent")))
    leaves = None
    for level in range(1, COORDINATES + 1):
        sizes = (members.groupBy("node").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("weight"))
                 .where(F.col("members") > 1))
        sized = stored(members.join(sizes, "node"), "path-nodes")
        large = (F.col("members") > NODE_MEMBERS) | (F.col("weight") > NODE_SHINGLES)
        dense = F.coalesce(F.col("members") >= DENSE * F.col("parent"), F.lit(False)) | F.lit(level == COORDINATES)
        done = sized.where(~large | dense)
        leaves = done if leaves is None else leaves.unionByName(done)
        branching = sized.where(large & ~dense)
        if branching.isEmpty():
            break
        place = (F.col("tree") + TREES * level + level // (COORDINATES // TREES)) % COORDINATES
        members = (branching.drop("parent").join(classes.select("class_id", "tokens"), "class_id")
                   .select("class_id", "n_shingles", "tree", F.xxhash64("node", F.col("tokens")[place]).alias("node"),
                           F.col("members").alias("parent")))
    blocks = F.greatest(F.lit(1), F.least(F.ceil(F.greatest(F.col("members") / NODE_MEMBERS, F.col("weight") / NODE_SHINGLES)),
                                          F.floor(F.col("members") / 64))).cast("long")
    leads = F.pmod(F.xxhash64("class_id", "node"), F.greatest(F.lit(1), F.floor(F.col("members") / LEADERS)).cast("long")) == 0
    block = F.pmod(F.xxhash64("node", "class_id"), blocks)
    every_block = F.sequence(F.lit(0).cast("long"), blocks - 1)
    dealt = leaves.select("class_id", "node", F.explode(F.when(leads, every_block).otherwise(F.array(block))).alias("block"))
    return dealt.select("class_id", F.xxhash64("node", "block").alias("leaf"))


def _distinct_leaves(leaves: DataFrame) -> DataFrame:
    """``leaves`` without those of a single member and those that repeat another's members."""
    leaves = stored(leaves.distinct(), "leaves")
    same = [F.count("*").alias("members"), F.bit_xor(F.xxhash64("class_id")).alias("one"),
            F.bit_xor(F.xxhash64("class_id", F.lit(1))).alias("two")]
    chosen = (leaves.groupBy("leaf").agg(*same).where(F.col("members") > 1)
              .groupBy("members", "one", "two").agg(F.min("leaf").alias("leaf")))
    return leaves.join(chosen.select("leaf"), "leaf", "left_semi")


def _possible_leaves(leaves: DataFrame, classes: DataFrame) -> DataFrame:
    """``leaves`` cut down to the classes of different ``component`` that sizes and parities allow to be linked."""
    met = _distinct_leaves(leaves).join(classes.select("class_id", "component", "n_shingles", "parities"), "class_id")
    return _distinct_leaves(_in_leaves(met, possible_links, "leaf long, class_id long"))


def _links(leaves: DataFrame, texts: DataFrame) -> DataFrame:
    """``(node, other)``: links on the full sets that connect all classes which are connected within a leaf."""
    leaves = stored(leaves, "possible-leaves")
    return _in_leaves(rows_of(texts, "class_id", leaves).join(leaves, "class_id"), _confirmed_links, "node long, other long")


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the group of near-duplicates that it belongs to.

    Reads ``doc_id`` and ``text``. Words are runs without white space, A-Z count
    as a-z, and documents are linked at 75 % or more common five-word shingles.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that links lead to, itself included) and ``kept`` (whether that is its own).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat a ``doc_id`` count as one document. A null ``doc_id`` is
    never linked: its component is null and it is kept.
    """
    sketched = stored(docs.select("doc_id", "text").mapInPandas(
        _sketches, "n_shingles long, low long, high long, tokens array<long>, parities binary, doc_id long"), "shingle-sketches")
    usable = sketched.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    classes = stored(usable.groupBy("low", "high").agg(F.min(F.struct("doc_id", "n_shingles", "tokens", "parities")).alias("first"))
                     .select("low", "high", F.col("first.doc_id").alias("class_id"), "first.n_shingles", "first.tokens", "first.parities"),
                     "shingle-classes")
    texts = docs.select(F.col("doc_id").alias("class_id"), "text").where(F.col("text").isNotNull())
    links = stored(_links(_possible_leaves(_leaves(classes), classes.withColumn("component", F.col("class_id"))), texts), "path-links")
    components = connected_components(links).withColumnRenamed("node", "class_id")
    placed = stored(classes.drop("tokens").join(components, "class_id", "left")
                    .withColumn("component", F.coalesce("component", "class_id")), "path-components")
    links = stored(links.union(_links(_possible_leaves(_open_leaves(placed, texts), placed), texts)), "links")
    repeated = (usable.join(classes.select("low", "high", "class_id"), ["low", "high"])
                .where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("node"), F.col("class_id").alias("other")))
    components = connected_components(links.union(repeated))
    return (sketched.join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce(F.col("component").isNull(), F.lit(True)).alias("kept")))
