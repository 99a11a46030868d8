"""Approximate reports against exact brute force, forecasts against held-out outcomes."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from opsvital.plans import reports as R


def test_latency_percentiles_within_rank_bound(spark, mid_dir):
    got = R.approx_query_latency_percentiles(spark, mid_dir).toPandas()
    exact = R.silver_query_history(spark, mid_dir).where("execution_time_ms IS NOT NULL").select(
        "warehouse_id", "execution_time_ms"
    ).toPandas()
    for _, row in got.iterrows():
        group = exact[exact.warehouse_id.isna()] if pd.isna(row.warehouse_id) else exact[exact.warehouse_id == row.warehouse_id]
        values = sorted(group.execution_time_ms.tolist())
        n = len(values)
        assert row.query_count == n
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_users_within_five_percent(spark, mid_dir):
    got = R.approx_distinct_users_per_warehouse(spark, mid_dir)
    exact = (
        R.bronze_sql_query_history(spark, mid_dir)
        .groupBy("warehouse_id", F.to_date("start_time").alias("day"))
        .agg(F.count_distinct("user_email").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    joined = got.join(exact, on=[got.warehouse_id.eqNullSafe(exact.warehouse_id), got.day == exact.day]).collect()
    assert len(joined) == got.count()
    for r in joined:
        assert r.query_count == r.n
        assert abs(r.approx_users - r.exact) <= 0.05 * r.exact


def test_top_failing_clusters_are_exact(spark, mid_dir):
    got = R.approx_top_failing_clusters(spark, mid_dir).collect()
    counts = (
        R.diagnostics_scan(spark, mid_dir)
        .where("Category = 'Clusters' AND Status_s = 'Failed'")
        .select(F.get_json_object("properties_s", "$.ClusterId").alias("c"))
        .where("c IS NOT NULL")
        .groupBy("c")
        .count()
        .toPandas()
    )
    truth = dict(zip(counts.c, counts["count"]))
    assert len(got) == min(20, len(truth))
    kept = {r.ClusterId for r in got}
    floor = min(truth[c] for c in kept)
    assert all(truth[c] <= floor for c in truth if c not in kept)
    assert all(r.failures_est == truth[r.ClusterId] for r in got)


def test_load_forecast_equals_brute_force(spark, small_dir):
    got = R.warehouse_load_forecast(spark, small_dir).toPandas()
    log = spark.read.parquet(f"{small_dir}/query_log.parquet").select("warehouse_id", "start_time").toPandas()
    log["start_time"] = pd.to_datetime(log.start_time, utc=True)
    day0 = pd.Timestamp("2027-01-01", tz="UTC")
    hist = log[(log.start_time < day0) & log.warehouse_id.notna()].copy()
    hist["age"] = (day0 - hist.start_time.dt.floor("D")).dt.days
    hist["weight"] = 0.5 ** (hist.age / 14)
    ages = range(1, hist.age.max() + 1)
    total, weekdays = (sum(0.5 ** (k / 14) for k in ages if k % step == 0) for step in (1, 7))
    for wh in hist.warehouse_id.unique():
        mine = got[got.warehouse_id == wh]
        assert len(mine) == 24
        own = hist[hist.warehouse_id == wh]
        same = own[own.start_time.dt.dayofweek == day0.dayofweek]
        factor = (same.weight.sum() / weekdays) / (own.weight.sum() / total)
        for hour in (0, 9, 13, 22):
            expected = own[own.start_time.dt.hour == hour].weight.sum() / total * factor
            row = mine[pd.to_datetime(mine.forecast_hour).dt.hour == hour].iloc[0]
            assert math.isclose(row.expected_queries, expected, rel_tol=1e-9, abs_tol=1e-12)


def test_load_forecast_beats_baselines_on_held_out_days(spark, data_root_dir):
    """Forecast days the history has not seen; squared error against the actual hourly counts."""
    from opsvital.functions import utc_hour

    feeds = f"{data_root_dir}/sf0.1"
    log = spark.read.parquet(f"{feeds}/query_log.parquet").where("warehouse_id IS NOT NULL")
    for day in ("2026-12-10", "2026-12-24"):
        day0 = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
        forecast = R.warehouse_load_forecast(spark, feeds, day0)
        actual = (
            log.where((F.col("start_time") >= F.lit(day0)) & (F.col("start_time") < F.lit(day0 + dt.timedelta(days=1))))
            .groupBy("warehouse_id", utc_hour("start_time").alias("forecast_hour"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        scored = forecast.join(actual, ["warehouse_id", "forecast_hour"], "left").fillna(0, ["n"])
        flat = F.avg("hourly_mean").over(Window.partitionBy("warehouse_id"))
        errors = scored.withColumn("flat", flat).agg(
            F.avg(F.pow(F.col("expected_queries") - F.col("n"), 2)).alias("model"),
            F.avg(F.pow(F.col("n"), 2)).alias("zero"),
            F.avg(F.pow(F.col("flat") - F.col("n"), 2)).alias("flat"),
        ).first()
        assert errors.model < errors.zero and errors.model < errors.flat


def test_job_duration_percentiles_within_rank_bound(spark, mid_dir):
    got = R.approx_job_duration_percentiles(spark, mid_dir).toPandas()
    runs = (
        R.bronze_job_runs(spark, mid_dir)
        .where("job_id IS NOT NULL AND duration_ms >= 0")
        .select("job_id", "run_id", "duration_ms")
        .distinct()
        .toPandas()
    )
    assert len(got) == runs.job_id.nunique()
    for _, row in got.iterrows():
        values = sorted(runs[runs.job_id == row.job_id].duration_ms.tolist())
        n = len(values)
        assert row.runs == n
        for q, col in [(0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.99, "p99_minutes")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v / 60000.0, row[col], rel_tol=1e-12)]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
