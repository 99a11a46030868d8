"""Gold layer: metric tables aggregated from silver.

Means are computed from exact integer milliseconds (summed as decimals,
divided once), so they do not depend on row order or partitioning.  One-row
summaries use ``sum`` of 0/1 flags, which stays NULL on empty input, while
``count`` gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.functions import flag, safe_ratio, timestamp_ms_diff
from opsvital.functions.expressions import MS_PER_HOUR, MS_PER_MINUTE
from opsvital.operators import silver as S


def exact_mean(ms: Column, unit_ms: int = 1) -> Column:
    """Mean of non-NULL integer milliseconds, in units of ``unit_ms``; NULL if none."""
    total = F.sum(ms.cast("decimal(38,0)")).cast("double")
    return F.try_divide(total, F.count(ms).cast("double") * F.lit(float(unit_ms)))


def infra_metrics(infra_health: DataFrame) -> DataFrame:
    """One row: startup success rate (ratio of totals), failures, mean age, clusters in error."""
    age_ms = timestamp_ms_diff("terminate_time", "start_time")
    return infra_health.agg(
        safe_ratio(F.sum("monitor_startup_success"), F.sum("monitor_startup_attempts")).alias(
            "cluster_startup_success_rate"
        ),
        F.sum("monitor_startup_failures").alias("cluster_startup_failure_count"),
        exact_mean(age_ms, MS_PER_HOUR).alias("avg_cluster_age_hours"),
        F.sum(flag(F.col("state") == "ERROR")).cast("bigint").alias("cluster_error_count"),
    )


def job_metrics(job_health: DataFrame) -> DataFrame:
    """Per (job_id, name): runs, successes, failures and mean duration (gold ``pipeline_metrics``)."""
    return job_health.groupBy("job_id", "name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("result_state") == "SUCCESS").alias("successful_runs"),
        F.count_if(F.col("result_state") == "FAILED").alias("failed_runs"),
        exact_mean(F.col("duration_ms"), MS_PER_MINUTE).alias("avg_duration_minutes"),
    )


def dlt_metrics(dlt_health: DataFrame) -> DataFrame:
    """Per (pipeline_id, name): listed pipelines and active ones."""
    return dlt_health.groupBy("pipeline_id", "name").agg(
        F.count(F.lit(1)).alias("dlt_pipeline_count"),
        F.sum("is_active").cast("bigint").alias("active_dlt_pipelines"),
    )


def is_stale(cfg: RunConfig) -> Column:
    """Last read strictly before as_of minus ``stale_days``; never read is not stale."""
    return F.col("last_access_time") < F.lit(cfg.stale_cutoff)


def data_product_metrics(table_accessibility: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per catalog: base tables and stale base tables."""
    return table_accessibility.groupBy("catalog_name").agg(
        F.count(F.lit(1)).alias("table_count"),
        F.count_if(is_stale(cfg)).alias("stale_table_count"),
    )


def query_performance_metrics(query_history: DataFrame, cfg: RunConfig) -> DataFrame:
    """One row: mean execution time, slow statements, statements."""
    ms = F.col("execution_time_ms")
    return query_history.agg(
        exact_mean(ms).alias("avg_query_ms"),
        F.sum(flag(ms > cfg.slow_ms)).cast("bigint").alias("slow_query_count"),
        F.count(F.lit(1)).alias("query_count"),
    )


def headline_figures(
    infra_metrics: DataFrame, job_metrics: DataFrame, data_product_metrics: DataFrame, query_performance: DataFrame
) -> DataFrame:
    """One row from the gold tables: infrastructure, runs, tables and statements of the whole platform."""

    def total(metrics: DataFrame, column: str) -> Column:
        return metrics.agg(F.coalesce(F.sum(column), F.lit(0))).scalar().alias(column)

    return infra_metrics.select(
        "*",
        total(job_metrics, "total_runs"),
        total(job_metrics, "failed_runs"),
        total(data_product_metrics, "table_count"),
        total(data_product_metrics, "stale_table_count"),
        *[query_performance.select(c).scalar().alias(c) for c in query_performance.columns],
    )


# Reference SQL (DuckDB) over the raw feeds.

_INFRA_METRICS = """
SELECT CAST(sum(monitor_startup_success) AS DOUBLE) / NULLIF(sum(monitor_startup_attempts), 0) AS cluster_startup_success_rate,
       CAST(sum(monitor_startup_failures) AS BIGINT) AS cluster_startup_failure_count,
       avg(cluster_age_hours) AS avg_cluster_age_hours,
       CAST(sum(CASE WHEN state = 'ERROR' THEN 1 ELSE 0 END) AS BIGINT) AS cluster_error_count
FROM ({source})
"""

GOLD_INFRA_METRICS_SQL = _INFRA_METRICS.format(source=S.SILVER_INFRA_HEALTH_SQL)
GOLD_INFRA_METRICS_PER_CLUSTER_SQL = _INFRA_METRICS.format(source=S.SILVER_INFRA_HEALTH_PER_CLUSTER_SQL)

GOLD_JOB_METRICS_SQL = f"""
SELECT job_id, name, count(*) AS total_runs,
       count(*) FILTER (WHERE result_state = 'SUCCESS') AS successful_runs,
       count(*) FILTER (WHERE result_state = 'FAILED') AS failed_runs,
       avg(duration_minutes) AS avg_duration_minutes
FROM ({S.SILVER_JOB_HEALTH_SQL})
GROUP BY ALL
"""

GOLD_DLT_METRICS_SQL = f"""
SELECT pipeline_id, name, count(*) AS dlt_pipeline_count, CAST(sum(is_active) AS BIGINT) AS active_dlt_pipelines
FROM ({S.SILVER_DLT_HEALTH_SQL})
GROUP BY ALL
"""

GOLD_DATA_PRODUCT_METRICS_SQL = f"""
SELECT catalog_name, count(*) AS table_count,
       count(*) FILTER (WHERE last_access_time < $stale_cutoff) AS stale_table_count
FROM ({S.SILVER_TABLE_ACCESSIBILITY_SQL})
GROUP BY ALL
"""

GOLD_QUERY_PERFORMANCE_METRICS_SQL = f"""
SELECT avg(execution_time_ms) AS avg_query_ms,
       CAST(sum(CASE WHEN execution_time_ms > $slow_ms THEN 1 ELSE 0 END) AS BIGINT) AS slow_query_count,
       count(*) AS query_count
FROM ({S.SILVER_QUERY_HISTORY_SQL})
"""

HEADLINE_FIGURES_SQL = f"""
WITH jobs AS ({GOLD_JOB_METRICS_SQL}), products AS ({GOLD_DATA_PRODUCT_METRICS_SQL})
SELECT i.*, (SELECT coalesce(sum(total_runs), 0) FROM jobs) AS total_runs,
       (SELECT coalesce(sum(failed_runs), 0) FROM jobs) AS failed_runs,
       (SELECT coalesce(sum(table_count), 0) FROM products) AS table_count,
       (SELECT coalesce(sum(stale_table_count), 0) FROM products) AS stale_table_count, q.*
FROM ({GOLD_INFRA_METRICS_PER_CLUSTER_SQL}) i, ({GOLD_QUERY_PERFORMANCE_METRICS_SQL}) q
"""

# The one-row summary over every statement, as the continuous job keeps it (no lookback).
QUERY_PERFORMANCE_ALL_SQL = """
SELECT avg(duration_ms) AS avg_query_ms,
       count(*) FILTER (WHERE duration_ms > $slow_ms) AS slow_query_count,
       count(*) AS query_count
FROM query_log
"""
