"""Refresh jobs and the table store: stored tables equal lazy results, reruns and restarts."""

from __future__ import annotations

import os
import shutil

import pytest

from opsvital.config import RunConfig
from opsvital.plans import refresh as R
from opsvital.plans import reports as REP
from opsvital.sources.feeds import FeedSource
from opsvital.sources.store import TableStore
from tests.frames import PERIOD_CLOSE, rows_of


def _rows(df):
    return sorted(rows_of(df.toPandas()), key=repr)


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, namespace="t" + os.path.basename(scratch_dir).replace("-", "_"), root=scratch_dir)


def test_refresh_all_writes_every_table_once(spark, small_dir, store):
    cfg = RunConfig(PERIOD_CLOSE)
    results = R.refresh_all(store, R.default_sources(FeedSource(spark, small_dir)), cfg)
    written = [(r.layer, r.table_name) for r in results]
    assert len(written) == 22 == len(set(written))
    for r in results:
        assert r.rows_written == store.read(r.layer, r.table_name).count()
    infra = [r for r in results if r.table_name in ("infra_metrics", "query_performance_metrics")]
    assert all(r.rows_written == 1 for r in infra)


def test_stored_tables_equal_lazy_reports(spark, small_dir, store):
    cfg = RunConfig(PERIOD_CLOSE)
    R.refresh_all(store, R.default_sources(FeedSource(spark, small_dir)), cfg)
    pairs = {
        ("bronze", "clusters"): REP.bronze_clusters,
        ("bronze", "monitor_clusters"): REP.monitor_clusters,
        ("silver", "infra_health"): REP.silver_infra_health,
        ("silver", "pipeline_health"): REP.silver_job_health,
        ("gold", "pipeline_metrics"): REP.gold_job_metrics,
        ("gold", "infra_metrics"): REP.gold_infra_metrics,
        ("gold", "data_product_metrics"): REP.gold_data_product_metrics,
    }
    for (layer, table), report in pairs.items():
        assert _rows(store.read(layer, table)) == _rows(report(spark, small_dir)), f"{layer}.{table}"


def test_rerun_is_idempotent_and_restart_reproduces(spark, small_dir, store):
    cfg = RunConfig(PERIOD_CLOSE)
    sources = R.default_sources(FeedSource(spark, small_dir))
    # A run stopped after bronze, then restarted from the beginning.
    R.refresh_bronze(store, sources, cfg)
    R.refresh_all(store, sources, cfg)
    first = {t: _rows(store.read("gold", t)) for t in R.gold_frames(store, cfg)}
    R.refresh_all(store, sources, cfg)
    second = {t: _rows(store.read("gold", t)) for t in R.gold_frames(store, cfg)}
    assert first == second


def test_stored_tables_survive_a_new_catalog(spark, small_dir, store):
    """Tables stored under the root are found again when the session catalog does not know them."""
    cfg = RunConfig(PERIOD_CLOSE)
    R.refresh_bronze(store, [R.api_listings(FeedSource(spark, small_dir))], cfg)
    spark.sql(f"DROP TABLE {store.qualified('bronze', 'clusters')}")
    assert store.exists("bronze", "clusters")
    assert store.read("bronze", "clusters").count() == REP.bronze_clusters(spark, small_dir).count()


def test_refresh_without_diagnostics(spark, small_dir, scratch_dir, store):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for name in os.listdir(small_dir):
        if name != "diagnostics.parquet":
            shutil.copy(os.path.join(small_dir, name), landing)
    results = R.refresh_all(store, R.default_sources(FeedSource(spark, landing)), RunConfig(PERIOD_CLOSE))
    assert len(results) == 19
    infra = store.read("silver", "infra_health")
    assert infra.where("monitor_startup_attempts IS NOT NULL").count() == 0
    assert infra.count() == REP.bronze_clusters(spark, small_dir).count()


def test_skip_empty_keeps_the_stored_table(spark, small_dir, store):
    cfg = RunConfig(PERIOD_CLOSE)
    clusters = REP.bronze_clusters(spark, small_dir)
    store.write("bronze", "clusters", clusters)
    before = store.read("bronze", "clusters").count()
    result = store.write("bronze", "clusters", clusters.limit(0), skip_empty=True)
    assert result.skipped
    assert store.read("bronze", "clusters").count() == before
    result = store.write("bronze", "clusters", clusters.limit(0))
    assert result.rows_written == 0
    assert store.read("bronze", "clusters").count() == 0
    assert cfg.as_of is not None


def test_published_views_read_stored_tables(spark, small_dir, store):
    cfg = RunConfig(PERIOD_CLOSE)
    R.refresh_all(store, R.default_sources(FeedSource(spark, small_dir)), cfg)
    counts = R.publish_views(store, cfg)
    assert counts == R.publish_views(store, cfg)
    assert counts["infra_health_view"] == store.read("silver", "infra_health").count()
    assert counts["pipeline_health_view"] == store.read("silver", "pipeline_health").count()
    view = store.read("silver", "data_product_health_view")
    gold = {r.catalog_name: r.stale_table_count for r in store.read("gold", "data_product_metrics").collect()}
    stale = {r.catalog_name: r.n for r in view.where("access_status = 'stale'").groupBy("catalog_name").count().withColumnRenamed("count", "n").collect()}
    assert {k: v for k, v in gold.items() if v} == stale


def test_views_can_follow_the_clock(spark, small_dir, store):
    cfg = RunConfig(PERIOD_CLOSE)
    R.refresh_all(store, R.default_sources(FeedSource(spark, small_dir)), cfg)
    R.publish_views(store, cfg, live_clock=True)
    view = store.read("silver", "data_product_health_view")
    # The clock is later than the pinned reporting instant, so no fewer tables are stale.
    pinned = R.publish_views(store, cfg) and store.read("silver", "data_product_health_view")
    assert view.count() == pinned.count()
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW clock_check AS "
        f"SELECT * FROM {store.qualified('silver', 'table_accessibility')}"
    )
    live = R.V.view_sql(R.V.DATA_PRODUCT_HEALTH_VIEW, "clock_check", cfg, live_clock=True)
    assert "current_timestamp()" in live
    assert spark.sql(live).where("access_status = 'stale'").count() >= pinned.where("access_status = 'stale'").count()


def test_command_line_lists_and_runs_reports(spark, small_dir, scratch_dir, capsys):
    from opsvital.__main__ import main, report_names

    assert "gold_job_metrics" in report_names() and "store_for" not in report_names()
    out = os.path.join(scratch_dir, "jobs.parquet")
    assert main(["report", "gold_job_metrics", "--feeds", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == REP.gold_job_metrics(spark, small_dir).count()


def test_resume_skips_what_an_interrupted_run_finished(spark, small_dir, store):
    cfg = RunConfig(PERIOD_CLOSE)
    sources = R.default_sources(FeedSource(spark, small_dir))
    # An earlier run with the same as_of got through silver, then stopped.
    state = R.Resume(store, cfg)
    R.refresh_bronze(store, sources, cfg, resume=state)
    R.refresh_silver(store, cfg, resume=state)
    results = R.refresh_all(store, sources, cfg, resume=True)
    reused = {(r.layer, r.table_name) for r in results if r.reused}
    assert {layer for layer, _ in reused} == {"bronze", "silver"} and len(reused) == 17
    assert all(not r.reused for r in results if r.layer == "gold")
    resumed = {t: _rows(store.read("gold", t)) for t in R.gold_frames(store, cfg)}
    R.refresh_all(store, sources, cfg)
    assert resumed == {t: _rows(store.read("gold", t)) for t in R.gold_frames(store, cfg)}


def test_resume_rewrites_dependants_of_a_rewritten_table(spark, small_dir, store):
    cfg = RunConfig(PERIOD_CLOSE)
    sources = R.default_sources(FeedSource(spark, small_dir))
    state = R.Resume(store, cfg)
    R.refresh_bronze(store, sources, cfg, resume=state, tables=["job_runs", "pipelines", "dlt_pipelines"])
    R.refresh_silver(store, cfg, resume=state, tables=["dlt_health"])
    # The stop lost bronze clusters etc.; pipeline_health was never written.
    results = {(r.layer, r.table_name): r for r in R.refresh_all(store, sources, cfg, resume=True)}
    assert results[("bronze", "job_runs")].reused and results[("silver", "dlt_health")].reused
    assert not results[("bronze", "clusters")].reused
    assert not results[("silver", "infra_health")].reused and not results[("silver", "pipeline_health")].reused


def test_resume_ignores_other_reporting_instants(spark, small_dir, store):
    sources = R.default_sources(FeedSource(spark, small_dir))
    R.refresh_all(store, sources, RunConfig(PERIOD_CLOSE), resume=True)
    later = RunConfig(as_of="2027-01-02T00:00:00Z")
    assert not any(r.reused for r in R.refresh_all(store, sources, later, resume=True))


def test_custom_bronze_source_is_written_with_the_others(spark, small_dir, store):
    from pyspark.sql import functions as F

    cfg = RunConfig(PERIOD_CLOSE)

    def recent_statements(run: RunConfig):
        log = spark.read.parquet(os.path.join(small_dir, "query_log.parquet"))
        return {"recent_statements": log.where(F.col("start_time") >= F.lit(run.lookback_cutoff)).select("query_id")}

    sources = [R.api_listings(FeedSource(spark, small_dir)), recent_statements]
    results = {r.table_name: r.rows_written for r in R.refresh_bronze(store, sources, cfg)}
    assert set(results) == {"clusters", "job_runs", "pipelines", "dlt_pipelines", "sql_warehouses", "recent_statements"}
    assert results["recent_statements"] == REP.bronze_sql_query_history(spark, small_dir).count()
