"""Assistant-referred traffic (v2 dashboard).

A session's label is the alphabetically greatest assistant seen on any of its
hits. It comes from the few hits that have an assistant and is joined to all
hits. The few sessions that hold a large share of a brand's hits are found by a
frequent-items sketch, and only they are spread over several tasks. Hits without a session never share a label: each keeps its
own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.operators.metrics import add_all_scope, with_regions, zero_fill

ASSISTANT_COLUMNS = tuple(a.lower() for a in rules.ASSISTANTS)
HUGE_SESSIONS = 16      # at most so many per brand can hold a large share of its hits
HUGE_SHARE = 1 / HUGE_SESSIONS
SESSION_SALTS = 16      # tasks that share a huge session
ATTRIBUTED_COLUMNS = ("brand", "session", "event_date", "month", "region", "category", "path",
                      "event_name", "assistant")
SESSION_MONTH_COLUMNS = ("brand", "session", "month", "region", "assistant", "conversions")


def huge_sessions(event_fact: DataFrame) -> DataFrame:
    """``brand`` and ``session`` of the few sessions with a large share of their brand's hits."""
    per_brand = (event_fact.where(F.col("session").isNotNull()).groupBy("brand")
                 .agg(F.expr(f"approx_top_k(session, {HUGE_SESSIONS}, 4096)").alias("top"), F.count(F.lit(1)).alias("hits")))
    return (per_brand.select("brand", "hits", F.explode("top").alias("top"))
            .where(F.col("top.count") >= F.col("hits") * HUGE_SHARE).select("brand", F.col("top.item").alias("session")))


def session_months(event_fact: DataFrame) -> DataFrame:
    """Hits counted per session, region, month and own assistant: all that monthly reports need, in far fewer rows."""
    return event_fact.groupBy("brand", "session", "month", "region", "assistant").agg(
        F.count_if(F.col("event_name").isin(*rules.V2_CONVERSION_EVENTS)).alias("conversions"))


def attribute_ai_sessions(event_fact: DataFrame, labels: Sequence[str] = rules.ASSISTANTS,
                          columns: Sequence[str] = ATTRIBUTED_COLUMNS) -> DataFrame:
    """Every hit of an assistant-referred session, labelled with that session's assistant.

    ``labels`` lists every label the ``assistant`` column can hold. With
    :data:`SESSION_MONTH_COLUMNS` as ``columns`` it labels :func:`session_months` instead of hits.
    """
    # Labels are ranked alphabetically as integers so the per-session maximum is a
    # hash aggregate (a string maximum would force a sort-based aggregate over all hits).
    ordered = sorted(labels)
    rank_of = F.create_map(*[F.lit(x) for i, label in enumerate(ordered) for x in (label, i + 1)])
    session_labels = (event_fact.where(F.col("session").isNotNull() & F.col("assistant").isNotNull())
                      .groupBy("brand", "session")
                      .agg(F.max(F.try_element_at(rank_of, F.col("assistant"))).alias("label_rank"))
                      .where(F.col("label_rank").isNotNull())
                      .select("brand", "session",
                              F.element_at(F.array(*[F.lit(x) for x in ordered]), F.col("label_rank")).alias("label")))
    # At most HUGE_SESSIONS rows per brand, so every task can have them.
    huge = F.broadcast(huge_sessions(event_fact).withColumn("huge", F.lit(True)))
    every_salt = F.sequence(F.lit(0).cast("bigint"), F.lit(SESSION_SALTS - 1).cast("bigint"))
    session_labels = (session_labels.join(huge, ["brand", "session"], "left")
                      .withColumn("salt", F.explode(F.when(F.col("huge"), every_salt).otherwise(F.array(F.lit(0).cast("bigint")))))
                      .drop("huge"))
    # Hits are dealt by their place in the input: a client may repeat one and the same hit. Those without
    # a session have no label to meet and go anywhere.
    place = F.monotonically_increasing_id()
    salt = (F.when(F.col("session").isNull(), place).when(F.col("huge"), F.pmod(place, F.lit(SESSION_SALTS)))
            .otherwise(F.lit(0)).cast("bigint"))
    own_label = F.when(F.col("session").isNull(), F.col("assistant"))
    hits = (event_fact.where(F.col("session").isNotNull() | F.col("assistant").isNotNull())
            .withColumn("assistant", own_label).join(huge, ["brand", "session"], "left").withColumn("salt", salt).drop("huge")
            # Few sessions have a label: a hash of them spares sorting all hits.
            .join(session_labels.hint("shuffle_hash"), ["brand", "session", "salt"], "left")
            .withColumn("assistant", F.coalesce("label", "assistant")))
    return hits.where(F.col("assistant").isNotNull()).select(*columns)


def _sessions_by_assistant(attributed: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-null sessions per keys and assistant, one column per assistant plus total."""
    per = (attributed.where(F.col("session").isNotNull())
           .groupBy(*keys, "assistant").agg(F.count_distinct("session").alias("sessions")))
    wide = per.groupBy(*keys).pivot("assistant", list(rules.ASSISTANTS)).agg(F.sum("sessions"))
    wide = wide.select(*keys, *[F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias(a.lower())
                               for a in rules.ASSISTANTS])
    # A labelled session carries exactly one assistant, so the total is the column sum.
    total = sum((F.col(c) for c in ASSISTANT_COLUMNS[1:]), F.col(ASSISTANT_COLUMNS[0]))
    return wide.withColumn("total", total.cast("bigint"))


def ai_daily(attributed: DataFrame, daily: DataFrame) -> DataFrame:
    """Assistant sessions per brand, scope and day on the daily traffic dates, zero-filled."""
    days = daily.where(F.col("scope") == rules.ALL_SCOPE).select("brand", "date")
    counts = _sessions_by_assistant(attributed.withColumnRenamed("event_date", "date"),
                                    ["brand", "region", "date"])
    regional = with_regions(days).join(counts, ["brand", "region", "date"], "left")
    regional = zero_fill(regional, ASSISTANT_COLUMNS + ("total",))
    out = add_all_scope(regional, ["brand", "date"], ASSISTANT_COLUMNS + ("total",))
    return out.select("brand", "scope", "date", *ASSISTANT_COLUMNS, "total")


def ai_months(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per brand, months with at least one attributed hit, with their ``counts`` as a map from the ``keys``.

    The months come from the counts, so the hits are not read again for them.
    Counts without a brand or month are not shown.
    """
    measures = [c for c in counts.columns if c not in ("brand", "month", *keys)]
    entry = F.when(F.col("brand").isNotNull() & F.col("month").isNotNull(),
                   F.struct(F.struct(*keys).alias("key"), F.struct(*measures).alias("value")))
    return counts.groupBy("brand", "month").agg(F.map_from_entries(F.collect_list(entry)).alias("counts"))


def ai_source_monthly(attributed: DataFrame) -> DataFrame:
    """Sessions per brand, scope, month and assistant, zero-filled over the AI months."""
    counts = attributed.groupBy("brand", "region", "month", "assistant").agg(F.count_distinct("session").alias("sessions"))
    spine = with_regions(ai_months(counts, ["region", "assistant"]))
    spine = with_regions(spine, name="assistant", regions=rules.ASSISTANTS)
    found = F.try_element_at("counts", F.struct("region", "assistant"))
    regional = zero_fill(spine.select("brand", "region", "month", "assistant", found["sessions"].alias("sessions")), ["sessions"])
    out = add_all_scope(regional, ["brand", "month", "assistant"], ["sessions"])
    return out.select("brand", "scope", "month", "assistant", F.col("sessions").cast("bigint"))


def ai_region_monthly(attributed: DataFrame) -> DataFrame:
    """Assistant sessions and their form submissions per brand, region and AI month, from hits or :func:`session_months`."""
    counted = "conversions" in attributed.columns
    counts = attributed.groupBy("brand", "region", "month").agg(
        F.count_distinct("session").alias("sessions"),
        (F.sum("conversions") if counted else F.count_if(F.col("event_name").isin(*rules.V2_CONVERSION_EVENTS))).alias("conversions"))
    found = F.try_element_at("counts", F.struct("region"))
    spine = with_regions(ai_months(counts, ["region"]))
    out = zero_fill(spine.select("brand", "region", "month", found["sessions"].alias("sessions"),
                                 found["conversions"].alias("conversions")), ["sessions", "conversions"])
    return out.select("brand", "region", "month", F.col("sessions").cast("bigint"),
                      F.col("conversions").cast("bigint"))


def ai_sources_by_region(source_monthly: DataFrame) -> DataFrame:
    """Assistants ranked per brand and region by summed sessions.

    Zero rows are dropped unless the region has no AI sessions at all.
    """
    summed = (source_monthly.where(F.col("scope") != rules.ALL_SCOPE)
              .groupBy("brand", F.col("scope").alias("region"), "assistant")
              .agg(F.sum("sessions").alias("sessions")))
    region_total = F.sum("sessions").over(Window.partitionBy("brand", "region"))
    kept = summed.withColumn("region_total", region_total).where(
        (F.col("sessions") > 0) | (F.col("region_total") == 0))
    w = Window.partitionBy("brand", "region").orderBy(F.desc("sessions"), F.asc("assistant"))
    return kept.select("brand", "region", F.row_number().over(w).alias("rank"), "assistant",
                       F.col("sessions").cast("bigint"))


def ai_category_monthly(attributed: DataFrame) -> DataFrame:
    """Assistant sessions and conversions per brand, region, category and month (groups with hits)."""
    return attributed.groupBy("brand", "region", "category", "month").agg(
        F.count_distinct("session").alias("sessions"),
        F.count_if(F.col("event_name").isin(*rules.V2_CONVERSION_EVENTS)).alias("conversions"))


def ai_top_pages(attributed: DataFrame, k: int = rules.AI_TOP_PAGES_K) -> DataFrame:
    """The ``k`` paths with most assistant sessions per brand, with conversions and main assistant.

    The main assistant has the most hits on the path, the least name on ties.
    Null and empty paths rank as separate groups and are shown as '/'.
    """
    # A labelled session carries one assistant, so per-assistant distinct sessions
    # add up to the path's distinct sessions: one aggregate serves both measures.
    per_label = attributed.groupBy("brand", "path", "assistant").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("session").alias("sessions"),
        F.count_if(F.col("event_name").isin(*rules.V2_CONVERSION_EVENTS)).alias("conversions"))
    per_path = per_label.groupBy("brand", "path").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("conversions").alias("conversions"),
        F.min_by("assistant", F.struct((-F.col("hits")).alias("neg_hits"), F.col("assistant"))).alias("assistant"))
    w = Window.partitionBy("brand").orderBy(F.desc("sessions"), F.asc_nulls_first("path"))
    top = per_path.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    shown = F.when(F.col("path").isNull() | (F.col("path") == ""), F.lit("/")).otherwise(F.col("path"))
    return top.select("brand", "rank", shown.alias("path"), F.col("sessions").cast("bigint"),
                      F.col("conversions").cast("bigint"), "assistant")


def ai_funnel(region_monthly: DataFrame, top_pages: DataFrame, brands_with_events: DataFrame) -> DataFrame:
    """Per brand: AI sessions, conversions, contact-page lead signal and their rates."""
    totals = region_monthly.groupBy("brand").agg(F.sum("sessions").alias("sessions"),
                                                 F.sum("conversions").alias("conversions"))
    signal = (top_pages.where(F.col("path").contains("contact"))
              .groupBy("brand").agg(F.min_by("conversions", "rank").alias("lead_signal")))
    out = brands_with_events.join(totals, "brand", "left").join(signal, "brand", "left")
    out = zero_fill(out, ["sessions", "conversions", "lead_signal"])
    return out.select(
        "brand", F.col("sessions").cast("bigint"), F.col("conversions").cast("bigint"),
        F.col("lead_signal").cast("bigint"),
        F.try_divide(F.col("conversions").cast("double"), F.col("sessions").cast("double")).alias("conversion_rate"),
        F.try_divide(F.col("lead_signal").cast("double"), F.col("sessions").cast("double")).alias("lead_rate"),
    )
