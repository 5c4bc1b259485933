"""The operators applied to the standard tables, each as a function of a session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.llm.bpe import encode_and_decode
from contentlens.llm.bpe_tree import encode_by_tree
from contentlens.llm.fingerprints import likeness, with_fingerprint, with_following
from contentlens.llm.line_dedup import drop_repeated_lines, lower_ascii
from contentlens.llm.manifest import dataset_manifest, folded
from contentlens.llm.mixing import plan_mixture, taken_words
from contentlens.llm.near_duplicates import find_near_duplicates
from contentlens.llm.nearest_vectors import nearest_vectors
from contentlens.llm.quality import score_quality, train_quality_model
from contentlens.llm.secret_scan import find_secrets, listed
from contentlens.llm.sharding import shard_documents
from contentlens.llm.toxicity import score_toxicity, train_toxicity_model
from contentlens.llm.vector_codes import compress_vectors
from contentlens.session import stored

ACCEPTED = 0.3  # scores from here on count as label 1


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int):
    """A stable part number from 0 for each document, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _judged(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document; documents of fold 0 of 5 are held out from learning."""
    docs, held_out = read(spark, tables_dir, "documents"), _fold(5) == 0
    model = train_quality_model(docs, read(spark, tables_dir, "labels").where(~held_out))
    return _judged(score_quality(docs.select("doc_id", "text"), model, "score"), held_out)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document; documents of fold 2 of 4 are held out from learning."""
    docs, held_out = read(spark, tables_dir, "documents"), _fold(4) == 2
    model = train_toxicity_model(docs, read(spark, tables_dir, "labels").where(~held_out))
    return _judged(score_toxicity(docs.select("doc_id", "text"), model, "score"), held_out)


def _coded(rows: DataFrame, decoded: str) -> DataFrame:
    return rows.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2(f"coded.{decoded}", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text encoded and decoded again."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return _coded(encode_and_decode(docs, tokenizer_file()), "text")


def document_rank_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text encoded by a file of ranks, through a tree, and decoded again."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return _coded(encode_by_tree(docs, tokenizer_file("byte_bpe_50k.tiktoken")), "bytes")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the text as received is the listed one.

    A third of the documents, by their ids, are received in lower case.
    """
    lowered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    received = F.when(lowered, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    listed_docs = dataset_manifest(read(spark, tables_dir, "documents"), received)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return (listed_docs.withColumn("folded_root", folded(F.col("received_leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return find_near_duplicates(read(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among 40 shards and its shard among 41."""
    return shard_documents(read(spark, tables_dir, "documents"), shards=40).withColumn("law", F.lit("key"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mixture of sources, and to which shards and places."""
    plan = plan_mixture(read(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, limit=2.0)
    return plan.select("doc_id", "size", "source_size", "target", taken_words().alias("taken"), "pieces")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half comes from the next document."""
    rows = with_following(read(spark, tables_dir, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    following = F.coalesce("next_text", F.lit(""))
    edited = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                                F.substring(following, F.lit(1), half)))
    compared = with_fingerprint(edited, "edited", "edited_fingerprint")
    return compared.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint",
                           likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                           F.coalesce(likeness(F.col("fingerprint"), F.col("next_fingerprint")), F.lit(0.0)).alias("near_next"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of every text without lines that earlier documents hold."""
    kept = drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every text."""
    found = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector, with its error and that of all vectors with the same label."""
    coded, books = compress_vectors(read(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
