"""Loader freshness from an append-only run log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens import rules


def feed_freshness(load_log: DataFrame, as_of: datetime = rules.AS_OF,
                   hours: int = rules.STALE_AFTER_HOURS) -> DataFrame:
    """Per feed: latest run's status, rows and message, last success, and staleness.

    A feed is stale when it never succeeded or its last success is more than
    ``hours`` before ``as_of`` (exactly ``hours`` is still fresh). File order
    does not matter: the latest run is the greatest timestamp.
    """
    latest = F.max(F.struct("ts", "status", "rows_written", "message"))
    per_feed = load_log.groupBy("feed").agg(
        latest.alias("last"),
        F.max(F.when(F.col("status") == "ok", F.col("ts"))).alias("last_ok_at"))
    limit = F.lit(as_of - timedelta(hours=hours)).cast("timestamp")
    stale = F.col("last_ok_at").isNull() | (F.col("last_ok_at") < limit)
    return per_feed.select("feed", F.col("last.ts").alias("last_run_at"), F.col("last.status").alias("status"),
                           F.col("last.rows_written").alias("rows_written"), F.col("last.message").alias("message"),
                           "last_ok_at", stale.alias("stale"))
