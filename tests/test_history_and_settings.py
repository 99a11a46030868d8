"""The stored history, refreshes with the caller's settings, and what dashboards read."""

from __future__ import annotations

import json
import os
import shutil
from datetime import date, timedelta

import pytest

from opsvital.config import AS_OF_SETTING, AS_OF_VARIABLE, RunConfig, current_time, render_sql
from opsvital.functions.expressions import json_is_valid
from opsvital.operators import gold as G
from opsvital.operators import silver as S
from opsvital.plans import reports as R
from opsvital.sources.store import TableStore
from tests.builders import AS_OF, feed
from tests.frames import PERIOD_CLOSE, assert_same_rows, duck_connection


def _land(spark, folder, days):
    """Feeds with one statement and one failed run for each of ``days`` before AS_OF."""
    times = [AS_OF - timedelta(days=d, hours=1) for d in days]
    rows = {
        "query_log": [{"query_id": "q", "query_text": "", "start_time": t, "duration_ms": 40_000} for t in times],
        "run_feed": [{"run_id": 1, "start_time": int(t.timestamp() * 1000), "state": {"result_state": "FAILED"}} for t in times],
        "diagnostics": [{"TimeGenerated": t, "Category": "Workspace", "Status_s": "Unavailable"} for t in times[:1]],
    }
    for name, found in rows.items():
        feed(spark, name, found).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _stored(report):
    return {r.health_date: (r.job_runs, r.failed_runs, r.slow_statements, r.downtime_events) for r in report.collect()}


def test_days_stay_when_the_feeds_drop_them(spark, scratch_dir):
    first, second, third = (date(2024, 2, 4) - timedelta(days=d) for d in (0, 1, 2))
    _land(spark, scratch_dir, [0, 1, 2])
    assert _stored(R.platform_health_history(spark, scratch_dir)) == {
        first: (1, 1, 1, 1), second: (1, 1, 1, 0), third: (1, 1, 1, 0)
    }
    _land(spark, scratch_dir, [0, 0, 1, 1])
    assert _stored(R.platform_health_history(spark, scratch_dir, days=[second])) == {
        first: (1, 1, 1, 1), second: (2, 2, 2, 0), third: (1, 1, 1, 0)
    }
    # A chosen day that the feeds no longer hold stays as it was.
    assert _stored(R.platform_health_history(spark, scratch_dir, days=[third]))[third] == (1, 1, 1, 0)
    with pytest.raises(ValueError):
        R.platform_health_history(spark, scratch_dir, days=[])


def test_refresh_with_own_settings(spark, mid_dir, monkeypatch):
    custom = RunConfig(PERIOD_CLOSE, lookback_days=7, slow_ms=10_000, stale_days=30)
    found = R.refresh_custom_settings(spark, mid_dir)
    assert_same_rows(found, duck_connection(mid_dir), render_sql(G.HEADLINE_FIGURES_SQL, custom))
    store = TableStore(spark, f"{R.store_for(spark, mid_dir).namespace}_custom")
    health = store.read("silver", "infra_health")
    assert_same_rows(health, duck_connection(mid_dir), render_sql(S.SILVER_INFRA_HEALTH_PER_CLUSTER_SQL, custom))
    stored = [row.tableName for layer in ("bronze", "silver", "gold") for row in spark.sql(f"SHOW TABLES IN {store.database(layer)}").collect()]
    assert len(stored) == 22

    # Without a reporting instant the clock is read once for all tables.
    previous = spark.conf.get(AS_OF_SETTING)
    monkeypatch.delenv(AS_OF_VARIABLE, raising=False)
    spark.conf.unset(AS_OF_SETTING)
    try:
        before = current_time()
        R.refresh_custom_settings(spark, mid_dir)
    finally:
        spark.conf.set(AS_OF_SETTING, previous)
    tables = ("clusters", "job_runs", "table_metadata")
    stamps = {t for name in tables for t, in TableStore(spark, store.namespace).read("bronze", name).selectExpr("unix_micros(ingestion_ts)").distinct().collect()}
    assert len(stamps) == 1 and before.timestamp() * 1e6 <= stamps.pop() <= current_time().timestamp() * 1e6


def test_clusters_without_a_diagnostic_log(spark, small_dir, scratch_dir):
    shutil.copy(f"{small_dir}/cluster_feed.parquet", scratch_dir)
    for report in (R.silver_infra_health, R.silver_infra_health_per_cluster):
        health = report(spark, scratch_dir)
        assert health.count() == spark.read.parquet(f"{small_dir}/cluster_feed.parquet").count()
        assert health.where("monitor_startup_attempts IS NOT NULL").isEmpty()
    assert R.gold_infra_metrics(spark, scratch_dir).first().cluster_startup_success_rate is None


def test_dashboards_serve_what_is_stored(spark, small_dir, scratch_dir):
    """The first view stores its table; later ones read it, and another instant is refreshed on its own."""
    folder = shutil.copytree(small_dir, f"{scratch_dir}/feeds")
    os.chmod(folder, 0o755)  # the copy is read-only if the tables are
    first = R.dashboard_jobs(spark, folder).collect()
    os.remove(f"{folder}/run_feed.parquet")
    feed(spark, "run_feed", []).write.parquet(f"{folder}/run_feed.parquet")
    assert R.dashboard_jobs(spark, folder).collect() == first
    assert sum(r.total_runs for r in R.dashboard_jobs(spark, folder, "2026-12-31").collect()) == 0
    assert R.dashboard_jobs(spark, folder).collect() == first


def test_numbers_that_json_does_not_know(spark):
    texts = [json.dumps({"x": float("nan")}), '{"x":Infinity}', "[-Infinity]", '{"x":1e3}', '{"x":"NaN"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_is_valid("t").alias("valid")).collect()
    assert [r.valid for r in rows] == [False, False, False, True, True]
