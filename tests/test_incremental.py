"""Tables that are kept up to date: visits from a stream of hits, and traffic from daily bitmaps."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contentlens.operators.events import flatten_events
from contentlens.operators.metrics import session_metrics
from contentlens.plans import jobs
from contentlens.sources.sinks import VersionedTable
from contentlens.sources.tables import scan_web_events
from contentlens.streaming.session_ingest import ingest_sessions
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def hits(spark, tables_root, request):
    return scan_web_events(spark, os.path.join(tables_root, request.param)).cache()


def expected_visits(hits) -> list[tuple]:
    sessions = defaultdict(list)
    for r in flatten_events(hits, keep=["event_timestamp"]).withColumn("at", F.timestamp_micros("event_timestamp")).collect():
        if r.session is not None:
            sessions[r.brand, r.session].append(r)
    found = []
    for (brand, session), rows in sessions.items():
        viewed = [(r["at"], r.path) for r in rows if r.event_name == "page_view" and r.path is not None]
        last = max((at for at, _ in viewed), default=None)
        found.append((brand, session, min(r["at"] for r in rows), max(r["at"] for r in rows), len(rows),
                      sum(r.event_name == "page_view" for r in rows), len({path for _, path in viewed}),
                      min(viewed)[1] if viewed else None, min((p for at, p in viewed if at == last), default=None),
                      any(r.engaged for r in rows), sum(r.event_name == "form_submit" for r in rows),
                      max((r.assistant for r in rows if r.assistant), default=None)))
    return rows_of(found)


def test_visits_in_any_order(spark, hits, tmp_path):
    source, root = str(tmp_path / "hits"), str(tmp_path / "visits")
    parts = hits.randomSplit([1.0, 1.0, 1.0], seed=3)
    parts[2].coalesce(1).write.parquet(f"{source}/first")
    parts[0].repartition(3).write.parquet(f"{source}/second")
    ingest_sessions(spark, source, root, max_files_per_trigger=2)
    parts[1].coalesce(1).write.parquet(f"{source}/late")
    visits = ingest_sessions(spark, source, root)
    assert rows_of(visits.collect()) == expected_visits(hits)
    [table] = [os.path.join(root, state, "pages") for state in os.listdir(root)]
    files = sorted(os.listdir(table))
    assert rows_of(ingest_sessions(spark, source, root).collect()) == rows_of(visits.collect())
    assert sorted(os.listdir(table)) == files  # nothing was read again


def test_repeated_batch_counts_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version, value in ((0, 1), (1, 2), (1, 3)):
        table.write(spark.range(value, value + 1), version=version)
    assert sorted(r.id for r in table.read_every().collect())[0] == 1 and table.read_every().count() == 2


def test_only_changed_days_are_refreshed(spark, hits, tmp_path):
    source, target = str(tmp_path / "tables"), str(tmp_path / "target")
    every_day = sorted(r.event_date for r in hits.select("event_date").distinct().collect())
    late = every_day[3]  # a day that more hits arrive for
    early = hits.where((F.col("event_date") <= every_day[-4]) & ((F.col("event_date") != late) | (F.col("event_timestamp") % 2 == 0)))

    def check(rows):
        found = jobs.traffic_rollup(spark, source, target)
        whole = session_metrics(flatten_events(rows), ["brand", "region", "month"]).select(*found.columns)
        assert rows_of(found.collect()) == rows_of(whole.collect())

    early.write.parquet(f"{source}/web_events.parquet")
    check(early)
    hits.exceptAll(early).write.mode("append").parquet(f"{source}/web_events.parquet")
    check(hits)
    runs = VersionedTable(spark, f"{target}/bitmaps/bitmaps")
    days = {r.event_date.strftime("%Y%m%d") for r in spark.read.parquet(runs.current_path()).select("event_date").distinct().collect()}
    assert runs.versions() == [0, 1] and days == {late, *every_day[-3:]}
    check(hits)
    assert runs.versions() == [0, 1]  # nothing to do
