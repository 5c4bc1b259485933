"""Quality and toxicity models: held-out accuracy on made-up texts, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from contentlens.llm import toxicity
from contentlens.llm.quality import score_quality, train_quality_model
from contentlens.llm.toxicity import score_toxicity, train_toxicity_model

RUDE = ["vlorp", "gnassel", "trubbit"]  # made-up insults


def sentences(rng, count=60):
    return " ".join("".join(rng.choices(["ta", "mi", "ro", "ne", "su"], k=rng.randint(1, 4))) for _ in range(count))


def made_up(kind):
    rng = random.Random(9)
    rows = []
    for i in range(1200):
        text, label = sentences(rng), int(rng.random() < 0.4)
        if kind == "toxic" and label:
            words = text.split()
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(RUDE).capitalize() + rng.choice(["", ",", "!"])
            text = " ".join(words)
        if kind == "quality" and not label:
            text = " ".join(w + rng.choice(["###", "$$$"]) for w in text.split())
        rows.append((i, text, label))
    return rows


@pytest.mark.parametrize("kind, train, score", [("quality", train_quality_model, score_quality),
                                                ("toxic", train_toxicity_model, score_toxicity)])
def test_held_out_accuracy(spark, kind, train, score):
    rows = spark.createDataFrame(made_up(kind), f"doc_id long, text string, {kind} int")
    docs, labels = rows.select("doc_id", "text"), rows.select("doc_id", kind)
    odd = spark.createDataFrame([(None, 1), (5000, None), (6000, 1)], f"doc_id long, {kind} int")
    model = train(docs, labels.where("doc_id % 4 != 0").union(odd))
    held_out = score(rows.where("doc_id % 4 = 0"), model, "score").collect()
    assert sum((r.score >= 0.5) == (r[kind] == 1) for r in held_out) >= 0.97 * len(held_out)
    empty = score(spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string"), model, "score").collect()
    assert all(0 <= r.score <= 1 for r in empty) and empty[0].score == empty[1].score


@pytest.mark.parametrize("kind, train, score", [("quality", train_quality_model, score_quality),
                                                ("toxic", train_toxicity_model, score_toxicity)])
def test_without_labels(documents, no_documents, kind, train, score):
    model = train(documents, documents.select("doc_id", F.lit(None).cast("int").alias(kind)))
    scored = score(documents, model, "score")
    assert scored.columns == [*documents.columns, "score"]
    assert {r.score for r in scored.collect()} == {0.5}
    assert score(no_documents, model).collect() == []


def test_toxicity_is_learned_from_every_labelled_document(spark, monkeypatch):
    """Each part is fitted on its own; together they have all documents, and the mean still tells the texts apart."""
    monkeypatch.setattr(toxicity, "PART_DOCUMENTS", 300)
    learned = spark.sparkContext.accumulator(0)

    def counted(examples, labels, fit=toxicity.fit_ftrl):
        learned.add(len(examples))
        return fit(examples, labels)

    monkeypatch.setattr(toxicity, "fit_ftrl", counted)
    rows = spark.createDataFrame(made_up("toxic"), "doc_id long, text string, toxic int")
    model = train_toxicity_model(rows.select("doc_id", "text"), rows.where("doc_id % 4 != 0").select("doc_id", "toxic"))
    assert learned.value == 900
    held_out = score_toxicity(rows.where("doc_id % 4 = 0"), model, "score").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in held_out) >= 0.97 * len(held_out)
