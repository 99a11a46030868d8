"""Continuous jobs: restarts neither lose nor double count, and landing is exactly once."""

from __future__ import annotations

import os

from opsvital.config import RunConfig
from opsvital.operators import bronze as B
from opsvital.operators import diagnostics as D
from opsvital.streaming import jobs as SJ
from tests.frames import PERIOD_CLOSE, rows_of


def _rows(df):
    return sorted(rows_of(df.toPandas()), key=repr)


def _land_parts(spark, source_dir, name, target_root, parts, first):
    """Copy feed ``name`` into ``parts`` part files; land only the first ``first`` of them now."""
    staged = os.path.join(target_root, "_staged")
    spark.read.parquet(os.path.join(source_dir, f"{name}.parquet")).repartition(parts).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    landing = os.path.join(target_root, "landing", f"{name}.parquet")
    os.makedirs(landing)
    for f in files[:first]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    return staged, landing, files[first:]


def test_monitor_stream_restart(spark, mid_dir, scratch_dir):
    staged, landing, rest = _land_parts(spark, mid_dir, "diagnostics", scratch_dir, parts=4, first=2)
    places = SJ.StreamPlaces(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    root = os.path.dirname(landing)
    SJ.run_complete(SJ.monitor_clusters_stream(SJ.read_feed_stream(spark, root, "diagnostics", 1)), places)
    partial = SJ.read_published(spark, places, D.monitor_clusters(spark.read.parquet(landing)).schema)
    assert sum(r.startup_attempts for r in partial.collect()) > 0
    for f in rest:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    # Restart with the same checkpoint: only the new files are processed.
    SJ.run_complete(SJ.monitor_clusters_stream(SJ.read_feed_stream(spark, root, "diagnostics", 1)), places)
    final = SJ.read_published(spark, places, partial.schema)
    expected = D.monitor_clusters(spark.read.parquet(os.path.join(mid_dir, "diagnostics.parquet")))
    assert _rows(final) == _rows(expected)


def test_query_performance_stream_matches_batch(spark, mid_dir, scratch_dir):
    cfg = RunConfig(PERIOD_CLOSE)
    places = SJ.StreamPlaces(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    stream = SJ.query_performance_stream(SJ.read_feed_stream(spark, mid_dir, "query_log"), cfg)
    SJ.run_complete(stream, places)
    (row,) = SJ.read_published(spark, places, stream.schema).collect()
    batch = spark.read.parquet(os.path.join(mid_dir, "query_log.parquet"))
    assert row.query_count == batch.count()
    assert row.slow_query_count == batch.where("duration_ms > 30000").count()


def test_landing_is_exactly_once_across_restarts(spark, mid_dir, scratch_dir):
    staged, landing, rest = _land_parts(spark, mid_dir, "diagnostics", scratch_dir, parts=3, first=1)
    root = os.path.dirname(landing)
    places = SJ.StreamPlaces(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "landed"))
    SJ.land(SJ.read_feed_stream(spark, root, "diagnostics", 1), places)
    SJ.land(SJ.read_feed_stream(spark, root, "diagnostics", 1), places)
    for f in rest:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    SJ.land(SJ.read_feed_stream(spark, root, "diagnostics", 1), places)
    landed = spark.read.parquet(places.table)
    source = spark.read.parquet(os.path.join(mid_dir, "diagnostics.parquet"))
    assert landed.count() == source.count()
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0


def test_hourly_stream_counts_late_rows(spark, mid_dir, scratch_dir):
    places = SJ.StreamPlaces(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    stream = SJ.hourly_cluster_startup_stream(SJ.read_feed_stream(spark, mid_dir, "diagnostics"))
    SJ.run_complete(stream, places)
    got = SJ.read_published(spark, places, stream.schema)
    everything = spark.read.parquet(os.path.join(mid_dir, "diagnostics.parquet"))
    cfg = RunConfig(as_of="2100-01-01T00:00:00Z", lookback_days=365 * 200)
    assert _rows(got) == _rows(D.hourly_cluster_startup(B.diagnostics_scan(everything, cfg)))


def test_running_query_updates_its_table_as_files_arrive(spark, mid_dir, scratch_dir):
    staged, landing, rest = _land_parts(spark, mid_dir, "query_log", scratch_dir, parts=3, first=1)
    root = os.path.dirname(landing)
    places = SJ.StreamPlaces(os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out"))
    result = SJ.query_performance_stream(SJ.read_feed_stream(spark, root, "query_log"), RunConfig(PERIOD_CLOSE))
    query = SJ.run_complete(result, places, until_done=False)
    try:
        query.processAllAvailable()
        first = SJ.read_published(spark, places, result.schema).first().query_count
        for f in rest:
            os.rename(os.path.join(staged, f), os.path.join(landing, f))
        query.processAllAvailable()
        second = SJ.read_published(spark, places, result.schema).first().query_count
    finally:
        query.stop()
    total = spark.read.parquet(os.path.join(mid_dir, "query_log.parquet")).count()
    assert 0 < first < second == total
