"""Every report over empty feeds, and the deliberate fixes to the original pipeline."""

from __future__ import annotations

import inspect
import os

import pytest

from opsvital.config import RunConfig
from opsvital.operators import bronze as B
from opsvital.operators import silver as S
from opsvital.plans import refresh as RF
from opsvital.plans import reports as R
from opsvital.sources.feeds import FeedSource
from opsvital.sources.schemas import FEED_SCHEMAS
from opsvital.sources.store import TableStore
from tests.builders import feed
from tests.frames import PERIOD_CLOSE

REPORTS = [
    fn
    for name, fn in inspect.getmembers(R, inspect.isfunction)
    if fn.__module__ == R.__name__ and not name.startswith("_") and name != "store_for"
]


@pytest.fixture(scope="module")
def empty_landing(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-landing"))
    for name, schema in FEED_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("report", REPORTS, ids=[f.__name__ for f in REPORTS])
def test_every_report_accepts_empty_feeds(spark, empty_landing, report):
    rows = report(spark, empty_landing).collect()
    name = report.__name__
    if name in ("gold_infra_metrics", "gold_infra_metrics_per_cluster", "dashboard_infra"):
        assert len(rows) == 1 and all(v is None for v in rows[0])
    elif name in ("gold_query_performance_metrics", "dashboard_query_performance", "stream_query_performance"):
        assert len(rows) == 1 and rows[0].query_count == 0
    elif name == "refresh_gold":
        written = {r.table_name: r.rows_written for r in rows}
        assert written["infra_metrics"] == 1 and written["query_performance_metrics"] == 1
        assert written["pipeline_metrics"] == 0
    elif name.startswith("refresh_") or name in ("sink_skip_empty", "publish_views", "feed_quality_report"):
        assert len(rows) > 0
    elif name == "warehouse_load_forecast":
        assert rows == []
    else:
        assert rows == [], name


def test_silver_tables_have_no_duplicate_columns(spark, small_dir, tmp_path):
    store = TableStore(spark, namespace="dups", root=str(tmp_path))
    RF.refresh_bronze(store, RF.default_sources(FeedSource(spark, small_dir)), RunConfig(PERIOD_CLOSE))
    for name, df in RF.silver_frames(store, RunConfig(PERIOD_CLOSE)).items():
        assert len(df.columns) == len({c.lower() for c in df.columns}), name
    health = RF.silver_frames(store, RunConfig(PERIOD_CLOSE))["pipeline_health"]
    assert health.columns.count("ingestion_ts") == 1 and len(health.columns) == 20


def test_one_database_per_layer(spark, tmp_path):
    store = TableStore(spark, namespace="layers", root=str(tmp_path))
    store.ensure_layers()
    names = {d.name for d in spark.catalog.listDatabases()}
    assert {"layers_bronze", "layers_silver", "layers_gold"} <= names


def test_ingestion_time_is_the_reporting_instant(spark, small_dir):
    cfg = RunConfig(as_of="2026-12-20T12:00:00Z")
    for report in (R.bronze_clusters, R.bronze_job_runs, R.bronze_sql_query_history, R.bronze_table_metadata):
        stamps = {r.ingestion_ts for r in report(spark, small_dir, cfg.as_of).select("ingestion_ts").distinct().collect()}
        assert len(stamps) == 1
        (stamp,) = stamps
        assert stamp.replace(tzinfo=None) == cfg.as_of.replace(tzinfo=None)


def test_job_runs_are_not_cut_at_the_lookback(spark, small_dir):
    runs = R.bronze_job_runs(spark, small_dir)
    assert runs.count() == spark.read.parquet(os.path.join(small_dir, "run_feed.parquet")).count()
    assert R.lookback_filter(spark, small_dir).count() <= runs.count()


def test_active_states_are_a_setting(spark):
    pipelines = B.dlt_pipelines(
        feed(spark, "pipeline_feed", [{"pipeline_id": "p1", "state": "RUNNING"}, {"pipeline_id": "p2", "state": "ACTIVE"}]),
        RunConfig(PERIOD_CLOSE),
    )
    default = {r.pipeline_id: r.is_active for r in S.dlt_health(pipelines, RunConfig(PERIOD_CLOSE)).collect()}
    wider = {r.pipeline_id: r.is_active for r in S.dlt_health(pipelines, RunConfig(active_states=("ACTIVE", "RUNNING"))).collect()}
    assert default == {"p1": 0, "p2": 1} and wider == {"p1": 1, "p2": 1}
