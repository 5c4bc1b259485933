"""The corpus pipeline: every stage on odd rows, and all of them from files."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contentlens.llm.bpe import load_tokenizer
from contentlens.llm.queries import tokenizer_file

NAMES = ["toxicity", "score", "row", "n_lines", "n_dropped", "place", "shard", "size"]  # columns that the stages' own might clash with


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labelled documents; some hold a made-up insult, and one line is in all of them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    words = [f"word{i}" for i in range(50)]
    rows = []
    for i in range(400):
        text = " ".join(words[(i * j * 7 + j + i) % 50] + ("x" * (i % 13)) for j in range(1, 40))
        rows.append((i, text + (" vlorp you vlorp" if i % 5 == 0 else "") + "\nthe same closing line", "en", f"s{i % 2}", 0))
    rows += [(1000 + i, rows[1][1], "en", "s0", 0) for i in range(3)] + [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    (documents.where("doc_id < 400").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
     .write.parquet(f"{folder}/labels.parquet"))
    return folder


def test_whole_run(spark, tables):
    coded = corpus_pipeline.run(spark, tables).collect()
    decode = load_tokenizer(tokenizer_file()).decode
    texts = [decode(bytes(r.token_ids)) for r in coded]
    assert all(r.n_tokens == len(np.frombuffer(r.token_ids, "<u4")) for r in coded)
    assert not any("vlorp" in text for text in texts)
    ids = {r.doc_id for r in coded}
    assert not ids & {1000, 1001, 1002, 2000, 2001} and len(ids) > 250
    assert {i for i, text in zip((r.doc_id for r in coded), texts) if "the same closing line" in text} <= {1}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns(spark, tables, documents, no_documents, name, stage):
    odd = documents.union(documents.limit(5)).union(spark.createDataFrame([(None, "no id", None, None, None)], documents.schema))
    odd = odd.select("*", *(F.lit(f"own {n}").alias(n) for n in NAMES))
    result = stage(spark, odd, tables)
    assert result.columns == odd.columns
    rows = result.collect()
    assert rows and all(r[n] == f"own {n}" for r in rows for n in NAMES)
    assert stage(spark, no_documents, tables).collect() == []


def test_without_labels_all_stay(spark, tmp_path, documents):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, documents, str(tmp_path)).count() == documents.count()


def test_lines_of_earlier_documents_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.drop_lines(spark, docs, tables).collect()}
    assert kept[0].text.endswith("closing line") and not any("closing" in (r.text or "") for i, r in kept.items() if i)
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_mixture_order(spark, documents):
    drawn = corpus_pipeline.mix_sources(spark, documents, "").collect()
    words = sum(len(re.findall(r"\S+", r.text)) for r in drawn)
    total = sum(len(re.findall(r"\S+", r.text or "")) for r in documents.collect())
    assert words == pytest.approx(1.5 * total, rel=0.1)
    sources = [r.source for r in drawn]
    assert sources != sorted(sources, key=str)  # shuffled, not source by source
