"""A training corpus from raw documents, in stages that each keep their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens.llm import queries
from contentlens.llm.bpe import encode_texts
from contentlens.llm.line_dedup import drop_repeated_lines
from contentlens.llm.mixing import draw_documents, plan_mixture
from contentlens.llm.near_duplicates import find_near_duplicates
from contentlens.session import stored
from contentlens.llm.toxicity import score_toxicity, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not reject.

    Without labels to learn from the model has no weights and cannot tell texts
    apart; then all documents stay.
    """
    model = train_toxicity_model(docs, queries.read(spark, tables_dir, "labels"))
    if not len(model.features):
        return docs
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")  # so that no name of theirs can clash
    return score_toxicity(rows, model, "score").where(F.col("score") < queries.ACCEPTED).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that earlier documents hold; ``n_chars`` follows the text."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return drop_repeated_lines(rows).select(*((changed[name] if name in changed else F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    others = find_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions and the order of the source mixture; a document may come twice."""
    return draw_documents(docs, plan_mixture(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    coded = encode_texts(docs, queries.tokenizer_file())
    return coded.select("doc_id", "source", "lang", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on ``documents``; each one's result is stored and read again by the next."""
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
