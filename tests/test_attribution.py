"""Assistant attribution when one session holds most hits."""

from __future__ import annotations

from pyspark.sql import functions as F

from contentlens import rules
from contentlens.operators.attribution import (
    SESSION_MONTH_COLUMNS,
    ai_region_monthly,
    ai_source_monthly,
    attribute_ai_sessions,
    huge_sessions,
    session_months,
)

COLUMNS = {"event_date": "date'2026-02-01'", "month": "date'2026-02-01'", "region": "'USA'", "category": "'Blog'", "path": "'/a'"}


def hits(spark):
    """20,000 repeats of one hit in one session, of which a single one has an assistant, and 500 small sessions."""
    one = spark.range(20_000, numPartitions=8).selectExpr("'big' AS session", "if(id = 77, 'Claude', null) AS assistant")
    others = spark.range(1000).selectExpr("concat('s', id % 500) AS session", "if(id % 4 = 0, 'Gemini', null) AS assistant")
    return one.unionByName(others).selectExpr("'b' AS brand", "'page_view' AS event_name", "session", "assistant",
                                              *(f"{value} AS {name}" for name, value in COLUMNS.items()))


def test_only_huge_sessions_are_found(spark):
    assert [tuple(r) for r in huge_sessions(hits(spark)).collect()] == [("b", "big")]


def test_repeats_of_one_hit_are_spread(spark):
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = attribute_ai_sessions(hits(spark))
        tasks = found.where("session = 'big'").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 20_000 and len(tasks) >= 4 and max(r["count"] for r in tasks) < 10_000
        labels = {tuple(r) for r in found.select("session", "assistant").distinct().collect()}
        assert labels == {("big", "Claude")} | {(f"s{i}", "Gemini") for i in range(0, 500, 4)}
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_months_are_filled_from_the_counts(spark):
    rows = [("b", "s1", "USA", "2026-01-01", "Claude", "form_submit"), ("b", None, "MENA", "2026-01-01", "Gemini", "form_submit"),
            ("b", "s1", "USA", "2026-01-01", "Claude", "form_submit"), (None, None, "USA", "2026-02-01", "Claude", "form_submit"),
            ("b", "s2", None, "2026-03-01", "Claude", "page_view"), ("b", "s3", "USA", None, "Claude", "form_submit")]
    hits = spark.createDataFrame(rows, "brand string, session string, region string, month string, assistant string, event_name string")
    hits = hits.withColumn("month", F.col("month").cast("date"))
    found = {(r["brand"], r["region"], str(r["month"])): (r["sessions"], r["conversions"]) for r in ai_region_monthly(hits).collect()}
    # A month has a row for every region; hits without a brand or month only show that there were some.
    months = [("b", "2026-01-01"), (None, "2026-02-01"), ("b", "2026-03-01"), ("b", "None")]
    assert found == ({(brand, region, month): (0, 0) for brand, month in months for region in rules.REGIONS}
                     | {("b", "USA", "2026-01-01"): (1, 2), ("b", "MENA", "2026-01-01"): (0, 1)})
    sources = ai_source_monthly(hits)
    assert sources.count() == len(months) * len(rules.SCOPES) * len(rules.ASSISTANTS)
    assert sorted((r["scope"], str(r["month"]), r["assistant"], r["sessions"]) for r in sources.where("sessions > 0").collect()) == [
        ("All", "2026-01-01", "Claude", 1), ("USA", "2026-01-01", "Claude", 1)]


def test_hits_without_a_session_or_brand_keep_their_own_label(spark):
    rows = [(None, None, "Claude"), (None, "s1", "Claude"), ("b", None, "Gemini"), ("b", None, None), ("b", "s1", None), ("b", "s1", "Other")]
    found = attribute_ai_sessions(spark.createDataFrame(rows, "brand string, session string, assistant string")
                                  .selectExpr("*", "'page_view' AS event_name", *(f"{value} AS {name}" for name, value in COLUMNS.items())))
    assert {(r["brand"], r["session"], r["assistant"]) for r in found.collect()} == {(None, None, "Claude"), ("b", None, "Gemini")}


def test_session_months_give_the_same_counts_as_hits(spark):
    rows = [("b", "s1", "USA", "2026-01-01", "Claude", "form_submit"), ("b", "s1", "USA", "2026-01-01", "Claude", "form_submit"),
            ("b", "s1", "MENA", "2026-02-01", None, "form_submit"), ("b", "s1", "USA", "2026-01-01", "Gemini", "page_view"),
            ("b", "s2", "USA", "2026-01-01", None, "form_submit"), ("b", None, "USA", "2026-01-01", "Claude", "form_submit"),
            ("b", None, "USA", "2026-01-01", "Claude", "form_submit"), ("b", None, "USA", "2026-01-01", None, "form_submit"),
            (None, "s3", "USA", "2026-01-01", "Claude", "form_submit"), (None, None, "USA", "2026-03-01", "Claude", None),
            ("b", "s4", None, "2026-04-01", "Claude", None), ("b", "s4", "USA", None, "Claude", "form_submit"), ("c", "s5", "USA", "2026-01-01", "Other", "form_submit")]
    hits = spark.createDataFrame(rows, "brand string, session string, region string, month string, assistant string, event_name string")
    hits = hits.selectExpr("* EXCEPT (month)", "CAST(month AS date) AS month", *(f"{COLUMNS[c]} AS {c}" for c in ("event_date", "category", "path")))
    expected = ai_region_monthly(attribute_ai_sessions(hits)).collect()
    found = ai_region_monthly(attribute_ai_sessions(session_months(hits), columns=SESSION_MONTH_COLUMNS)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    counts = {(r["brand"], r["region"], str(r["month"])): (r["sessions"], r["conversions"]) for r in found if r["conversions"]}
    assert counts == {("b", "USA", "2026-01-01"): (1, 4), ("b", "MENA", "2026-02-01"): (1, 1)}
