"""Physical plans: pushed filters, pruned columns, no per-row Python, one exchange per window."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from opsvital.plans import reports as R
from tests.frames import PERIOD_CLOSE


def plan_of(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_lookback_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(R.monitor_clusters.plan(spark, small_dir))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(TimeGenerated" in plan
    assert "EqualTo(Category,Clusters)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(R.gold_query_performance_metrics.plan(spark, small_dir))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("query_text" not in line for line in read_schema)


def test_no_python_in_the_reports(spark, small_dir):
    lazy = [
        R.silver_infra_health, R.silver_job_health, R.gold_job_metrics, R.job_health_view,
        R.feed_quality_report, R.job_failure_streaks, R.job_recovery_time, R.job_concurrency_peak,
        R.user_query_sessions, R.slow_queries_by_warehouse, R.largest_stale_tables, R.monitor_storage,
    ]
    for report in lazy:
        # Stored reports are judged by the plan that fills their table.
        plan = plan_of(getattr(report, "plan", report)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, report.__name__


def test_job_view_aggregates_instead_of_windowing(spark, small_dir):
    plan = plan_of(R.job_health_view(spark, small_dir))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_category_partitions_are_pruned(spark, small_dir, scratch_dir):
    """A diagnostic log landed partitioned by Category gives the same summary and prunes folders."""
    import os

    from opsvital.config import RunConfig
    from opsvital.operators import bronze as B
    from opsvital.operators import diagnostics as D
    from opsvital.sources.feeds import FeedSource
    from tests.frames import rows_of

    landing = os.path.join(scratch_dir, "landing")
    source = spark.read.parquet(os.path.join(small_dir, "diagnostics.parquet"))
    source.write.partitionBy("Category").parquet(os.path.join(landing, "diagnostics.parquet"))
    cfg = RunConfig(PERIOD_CLOSE)
    partitioned = D.monitor_clusters(B.diagnostics_scan(FeedSource(spark, landing).read("diagnostics"), cfg))
    flat = D.monitor_clusters(B.diagnostics_scan(source, cfg))
    assert sorted(rows_of(partitioned.toPandas()), key=repr) == sorted(rows_of(flat.toPandas()), key=repr)
    plan = plan_of(partitioned)
    assert "PartitionFilters" in plan and "Clusters" in plan.split("PartitionFilters")[1].splitlines()[0]
