"""A table of visits kept up to date from newly arrived analytics hits.

Hits are read as a file stream. Each micro-batch is reduced to one row per
session and page and written beside the earlier ones; nothing stored is read
or rewritten for it. All columns are sums, extremes or flags, so the batches'
rows add up to the same visits in whatever order hits and files arrive, and a
late hit corrects its session however late it is. The checkpoint records the
files that were read, and a batch that is repeated after a stop takes the place
of its first attempt.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens import rules, schemas
from contentlens.operators.events import flatten_events
from contentlens.sources.sinks import VersionedTable
from contentlens.streaming.lead_ingest import stream_location

CONVERSION = "form_submit"
_SUMS = ("hits", "views", "conversions")


def visited_pages(hits: DataFrame) -> DataFrame:
    """One row per brand, session and page path (null for hits without one) of flattened hits with ``event_timestamp``."""
    at = F.timestamp_micros("event_timestamp")
    viewed = F.when((F.col("event_name") == "page_view") & F.col("path").isNotNull(), at)
    return (hits.where(F.col("session").isNotNull()).groupBy("brand", "session", "path").agg(
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("event_name") == "page_view").alias("views"),
        F.count_if(F.col("event_name") == CONVERSION).alias("conversions"),
        F.bool_or(F.coalesce("engaged", F.lit(False))).alias("engaged"),
        F.min(viewed).alias("first_viewed"), F.max(viewed).alias("last_viewed"),
        *(F.bool_or(F.coalesce(F.col("assistant") == name, F.lit(False))).alias(f"from_{name}") for name in rules.ASSISTANTS)))


def visits(pages: DataFrame) -> DataFrame:
    """One row per brand and session from the rows of :func:`visited_pages`, of any number of batches."""
    flags = [f"from_{name}" for name in rules.ASSISTANTS]
    merged = pages.groupBy("brand", "session", "path").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *(F.sum(c).alias(c) for c in _SUMS),
        F.bool_or("engaged").alias("engaged"), F.min("first_viewed").alias("first_viewed"), F.max("last_viewed").alias("last_viewed"),
        *(F.bool_or(c).alias(c) for c in flags))

    def page(time: Column) -> Column:
        return F.min(F.when(F.col("first_viewed").isNotNull(), F.struct(time, "path")))["path"]

    assistant = F.coalesce(*(F.when(F.bool_or(f"from_{name}"), F.lit(name)) for name in sorted(rules.ASSISTANTS, reverse=True)))
    return merged.groupBy("brand", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("hits").alias("hits"), F.sum("views").alias("views"),
        F.count("first_viewed").alias("pages"), page(F.col("first_viewed")).alias("landing_path"),
        page(-F.unix_micros("last_viewed")).alias("exit_path"), F.bool_or("engaged").alias("engaged"),
        F.sum("conversions").alias("conversions"), assistant.alias("assistant"))


def ingest_sessions(spark: SparkSession, source: str, root: str, since: date = rules.WINDOW_START,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every export file that is new under ``source``, then return the visits of all hits so far.

    A single export file that is replaced under the same name starts a table of its own.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS["web_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern, state = stream_location(spark, source)
    reader = reader.option("pathGlobFilter", pattern) if pattern else reader.option("recursiveFileLookup", "true")
    table = VersionedTable(spark, f"{root}/{state}/pages")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(visited_pages(flatten_events(batch, keep=["event_timestamp"])), version=batch_id)

    query = (reader.parquet(folder).where(F.col("event_date") >= since.strftime("%Y%m%d")).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{root}/{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    stored_pages = table.read_every()
    if stored_pages is None:
        stored_pages = visited_pages(flatten_events(spark.createDataFrame([], schemas.TABLE_SCHEMAS["web_events"]), keep=["event_timestamp"]))
    return visits(stored_pages)
