"""Laws that hold whatever the data: partition independence, bounded counts, agreeing views."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from opsvital.plans import reports as R
from tests.frames import rows_of


@contextmanager
def partitions(spark, n: int):
    keys = {"spark.sql.shuffle.partitions": str(n), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def _exact_rows(df):
    pdf = df.toPandas()
    return sorted(rows_of(pdf), key=repr)


@pytest.mark.parametrize(
    "report",
    [
        R.gold_job_metrics,
        R.gold_infra_metrics,
        R.gold_query_performance_metrics,
        R.daily_job_run_summary,
        R.job_health_view,
        R.slow_queries_by_warehouse,
        R.job_recovery_time,
        R.cluster_runtime_summary,
    ],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, mid_dir, report):
    with partitions(spark, 1):
        one = _exact_rows(report(spark, mid_dir))
    with partitions(spark, 24):
        many = _exact_rows(report(spark, mid_dir))
    assert one == many


def test_success_and_failure_never_exceed_totals(spark, odd_dir):
    jobs = R.gold_job_metrics(spark, odd_dir)
    assert jobs.where("successful_runs + failed_runs > total_runs").count() == 0
    monitor = R.monitor_clusters(spark, odd_dir)
    assert monitor.where("startup_success + startup_failures > startup_attempts").count() == 0
    pivot = R.diagnostics_status_pivot(spark, odd_dir)
    assert pivot.where("succeeded + failed + unavailable + other <> total").count() == 0


def test_job_view_agrees_with_gold(spark, mid_dir):
    view = (
        R.job_health_view(spark, mid_dir)
        .groupBy("job_id")
        .agg(F.first("total_runs").alias("t"), F.first("failed_runs").alias("f"), F.countDistinct("job_name").alias("names"))
    )
    gold = R.gold_job_metrics(spark, mid_dir).groupBy("job_id").agg(
        F.sum("total_runs").alias("gt"), F.sum("failed_runs").alias("gf"), F.count(F.lit(1)).alias("rows")
    )
    joined = view.join(gold, on=view.job_id.eqNullSafe(gold.job_id)).where("rows = 1")
    assert joined.count() > 0
    assert joined.where("t <> gt OR f <> gf").count() == 0


def test_staleness_view_agrees_with_gold(spark, mid_dir):
    view = R.data_product_health_view(spark, mid_dir).where("access_status = 'stale'").groupBy("catalog_name").count()
    gold = {r.catalog_name: r.stale_table_count for r in R.gold_data_product_metrics(spark, mid_dir).collect()}
    assert {r.catalog_name: r["count"] for r in view.collect()} == {k: v for k, v in gold.items() if v}


def test_job_health_keeps_run_count_with_unique_definitions(spark, mid_dir):
    runs = R.bronze_job_runs(spark, mid_dir).count()
    definitions = R.bronze_job_definitions(spark, mid_dir)
    if definitions.count() == definitions.select("job_id").distinct().count():
        assert R.silver_job_health(spark, mid_dir).count() == runs
    else:
        assert R.silver_job_health(spark, mid_dir).count() >= runs


def test_second_refresh_changes_nothing(spark, small_dir):
    first = {(r.layer, r.table_name): r.rows_written for r in R.refresh_all(spark, small_dir).collect()}
    store = R.store_for(spark, small_dir)
    before = _exact_rows(store.read("gold", "pipeline_metrics"))
    second = {(r.layer, r.table_name): r.rows_written for r in R.refresh_all(spark, small_dir).collect()}
    assert first == second
    assert _exact_rows(store.read("gold", "pipeline_metrics")) == before
