"""Mixtures of sources by target weights, dealt to output shards in blocks of words.

Every source is laid out as one long run of words, its documents in a random
order that a seed fixes, and repeated as often as the mixture may. The part up
to the source's target is cut into blocks. A tree then splits the blocks among
the shards: each node draws half of its blocks without replacement, which
makes the sources' counts multivariate hypergeometric, until one shard is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens.session import stored

WORD = r"[^\x20\x09-\x0D]+"
LAYOUT_PARTS = 256  # in which a source's words are summed, so that no task sorts a whole source


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Words to take per source: ``source``, ``source_size``, ``target``.

    The sources, in code point order with null last, weigh ``weights``, repeated
    as often as needed, and share ``share`` times all words. No target exceeds
    ``limit`` times its source; what is cut off is shared by the others.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_fill = Window.orderBy("fill", F.asc_nulls_last("source"))
    every = Window.partitionBy()
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[(F.row_number().over(by_name) - 1) % len(weights)])
               .withColumn("most", limit * F.col("source_size")).withColumn("fill", F.col("most") / F.col("weight")))
    # Filled in the order in which they reach their limits: the level that the sources still open would share.
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levelled = sources.withColumn("level", level)
    final = F.max(F.when(F.col("fill") > F.col("level"), F.col("level"))).over(every)
    return levelled.select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * final, "most")).alias("target"))


def split_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """``blocks`` (``source``, ``block``) with the ``shard`` that gets each and its ``place`` there."""
    tree = blocks.withColumn("shard", F.lit(0)).withColumn("width", F.lit(shards))
    for depth in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard")
        draw = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(depth), "source", "block"), "source", "block"))
        left = F.floor(F.col("width") / 2).cast("int")
        goes_left = F.col("draw") * F.col("width") <= F.col("held") * left
        tree = (tree.withColumn("draw", draw).withColumn("held", F.count("*").over(node))
                .select("source", "block", F.when(goes_left, F.col("shard")).otherwise(F.col("shard") + left).alias("shard"),
                        F.when(goes_left, left).otherwise(F.col("width") - left).alias("width")))
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), F.lit("place"), "source", "block"), "source", "block")
    return tree.select("source", "block", "shard", F.row_number().over(shuffled).alias("place"))


def plan_mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
                 shards: int = 16, blocks_per_shard: int = 256, seed: int = 0) -> DataFrame:
    """Which words of every document (``doc_id``, ``source``, ``text``) go where in the mixture.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size`` (words), ``source_size``, ``target``
    and ``pieces``: an array of ``copy``, ``shard``, ``place`` (of the block in its shard),
    ``first_word`` and ``n_words``. The same rows and seed give the same plan.

    Null and empty texts have no words and no pieces. A null source is a source
    of its own. Rows that repeat an id, or have none, take part one by one.
    """
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "mixture-sizes")
    targets = stored(source_targets(sized, weights, share, limit), "mixture-targets")
    total = F.sum("target").over(Window.partitionBy())
    quotas = (targets.withColumn("words", F.round("target").cast("long"))
              .withColumn("block_words", F.greatest(F.lit(1), F.ceil(total / (shards * blocks_per_shard))).cast("long")))
    blocks = (quotas.where(F.col("words") > 0)
              .select("source", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("words") - 1) / F.col("block_words")).cast("long"))).alias("block")))
    dealt = (split_blocks(blocks, shards, seed).groupBy("source")
             .agg(F.array_sort(F.collect_list(F.struct("block", "shard", "place"))).alias("blocks")))
    named = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    sources = quotas.withColumn("key", named).join(dealt.select(named.alias("key"), "blocks"), "key", "left").drop("source")

    mixed = F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_hash"))
    laid = sized.withColumn("key", named).withColumn("mixed", mixed).withColumn("part", F.pmod("mixed", F.lit(LAYOUT_PARTS)))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (laid.groupBy("key", "part").agg(F.sum("size").alias("held"))
             .select("key", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("part_start"))
             .join(sources, "key"))
    inside = Window.partitionBy("key", "part").orderBy("mixed", "doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    spread = (laid.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["key", "part"])
              .withColumn("start", F.col("part_start") + F.col("inside")))

    def pieces_of(copy: int):
        first = F.col("start") + copy * F.col("source_size")
        last = F.least(first + F.col("size"), "words")  # exclusive

        def piece(block):
            dealt_to = F.col("blocks")[block.cast("int")]
            begin = F.greatest(first, block * F.col("block_words"))
            end = F.least(last, (block + 1) * F.col("block_words"))
            return F.struct(F.lit(copy).alias("copy"), dealt_to["shard"].alias("shard"), dealt_to["place"].alias("place"),
                            (begin - first).alias("first_word"), (end - begin).alias("n_words"))

        touched = F.sequence(F.floor(first / F.col("block_words")).cast("long"), F.floor((last - 1) / F.col("block_words")).cast("long"))
        return F.when(last > first, F.transform(touched, piece)).otherwise(F.array().cast(
            "array<struct<copy:int,shard:int,place:int,first_word:bigint,n_words:bigint>>"))

    copies = [pieces_of(copy) for copy in range(-int(-limit // 1))]
    return spread.select("doc_id", "source", "text_hash", "size", "source_size", "target", F.concat(*copies).alias("pieces"))


def taken_words(pieces="pieces"):
    """Words of a document that the mixture takes, repeats counted."""
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda total, piece: total + piece["n_words"])


def draw_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Whole documents in the proportions of ``plan``, in the order of its shards and, within them, of its places.

    A copy of a document comes where its first word was dealt to, if the mixture
    takes at least half of its words. A row is found in the plan by its id,
    source and text, null or not; rows equal in all three come equally often.
    """
    drawn = F.filter("pieces", lambda piece: (piece["first_word"] == 0)
                     & (2 * (taken_words() - piece["copy"] * F.col("size")) >= F.col("size")))
    # Of equal rows, all come as often and to the same places as the one that is taken most.
    places = (plan.where(F.col("size") > 0).select("doc_id", "source", "text_hash", taken_words().alias("taken"), drawn.alias("places"))
              .groupBy("doc_id", "source", "text_hash").agg(F.max_by("places", F.struct("taken", "places")).alias("places")))
    # The rows stay whole in a column of their own, so no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("hashed"))
    same = (F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
            & (F.col("hashed") == F.col("text_hash")))
    return (rows.join(places, same).select("row", "text_hash", F.explode("places").alias("at"))
            .select("row", "text_hash", "at.shard", "at.place")
            .repartitionByRange("shard", "place", "text_hash").sortWithinPartitions("shard", "place", "text_hash").select("row.*"))
