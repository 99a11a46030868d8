"""Published views over silver tables, and the dashboard queries over gold.

Each view is one SQL text with a ``{source}`` placeholder.  The same text
defines the catalog view (``source`` = the stored silver table) and the
DataFrame function (``source`` = any DataFrame, bound through
``spark.sql(..., source=df)``), so both always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.operators import gold as G
from opsvital.operators import silver as S

INFRA_HEALTH_VIEW = """
SELECT cluster_id, cluster_name, state, monitor_startup_attempts, monitor_startup_success,
       try_divide(CAST(monitor_startup_success AS DOUBLE), CAST(monitor_startup_attempts AS DOUBLE))
         AS monitor_startup_success_rate,
       cluster_age_hours
FROM {source}
"""

# Per-job totals are aggregated once (partial aggregation, no skewed window
# partition) and joined back to every run with a NULL-safe key, so runs
# without a job id form one group.
JOB_HEALTH_VIEW = """
SELECT r.job_id, r.name AS job_name, r.state AS pipeline_state, r.result_state,
       j.total_runs, j.failed_runs, j.avg_duration_minutes
FROM {source} r
JOIN (
  SELECT job_id, count(1) AS total_runs, CAST(sum(is_failed) AS BIGINT) AS failed_runs,
         try_divide(CAST(sum(CAST(duration_ms AS DECIMAL(38, 0))) AS DOUBLE),
                    CAST(count(duration_ms) AS DOUBLE) * 60000.0) AS avg_duration_minutes
  FROM {source}
  GROUP BY job_id
) j ON r.job_id <=> j.job_id
"""

DATA_PRODUCT_HEALTH_VIEW = """
SELECT catalog_name, schema_name, table_name, row_count, last_access_time,
       CASE WHEN last_access_time < {stale_cutoff} THEN 'stale' ELSE 'active' END AS access_status
FROM {source}
"""


def spark_ts_literal(value) -> str:
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}+00:00'"


def view_sql(template: str, source: str, cfg: RunConfig | None = None, live_clock: bool = False) -> str:
    """Body of a view over table (or bound DataFrame) ``source``.

    The staleness cutoff is pinned to the run's ``as_of``; with ``live_clock``
    a stored view instead compares against the clock each time it is read.
    """
    if live_clock:
        days = cfg.stale_days if cfg is not None else 7
        cutoff = f"current_timestamp() - make_dt_interval({int(days)})"
    elif cfg is not None:
        cutoff = spark_ts_literal(cfg.stale_cutoff)
    else:
        cutoff = None
    return template.format(source=source, **({"stale_cutoff": cutoff} if cutoff else {}))


def infra_health_view(infra_health: DataFrame) -> DataFrame:
    """Per-cluster-row monitor attempts, successes, success rate and age."""
    spark = infra_health.sparkSession
    return spark.sql(view_sql(INFRA_HEALTH_VIEW, "{src}"), src=infra_health)


def job_health_view(job_health: DataFrame) -> DataFrame:
    """Per-run rows carrying their job's total runs, failed runs and mean duration."""
    spark = job_health.sparkSession
    return spark.sql(view_sql(JOB_HEALTH_VIEW, "{src}"), src=job_health)


def data_product_health_view(table_accessibility: DataFrame, cfg: RunConfig) -> DataFrame:
    """Base tables labelled 'stale' or 'active' by last access."""
    spark = table_accessibility.sparkSession
    return spark.sql(view_sql(DATA_PRODUCT_HEALTH_VIEW, "{src}", cfg), src=table_accessibility)


def dashboard_jobs(job_metrics: DataFrame) -> DataFrame:
    """Per-job metrics, most failures first; ties by job id then name (NULLs first)."""
    return job_metrics.orderBy(
        F.col("failed_runs").desc(), F.col("job_id").asc_nulls_first(), F.col("name").asc_nulls_first()
    )


def dashboard_data_product(data_product_metrics: DataFrame) -> DataFrame:
    return data_product_metrics.select("catalog_name", "table_count", "stale_table_count")


def dashboard_query_performance(query_performance_metrics: DataFrame) -> DataFrame:
    return query_performance_metrics.select("avg_query_ms", "slow_query_count", "query_count")


# Reference SQL (DuckDB) over the raw feeds.

INFRA_HEALTH_VIEW_SQL = f"""
SELECT cluster_id, cluster_name, state, monitor_startup_attempts, monitor_startup_success,
       CAST(monitor_startup_success AS DOUBLE) / NULLIF(monitor_startup_attempts, 0) AS monitor_startup_success_rate,
       cluster_age_hours
FROM ({S.SILVER_INFRA_HEALTH_SQL})
"""

JOB_HEALTH_VIEW_SQL = f"""
SELECT job_id, name AS job_name, state AS pipeline_state, result_state,
       count(*) OVER (PARTITION BY job_id) AS total_runs,
       CAST(sum(is_failed) OVER (PARTITION BY job_id) AS BIGINT) AS failed_runs,
       avg(duration_minutes) OVER (PARTITION BY job_id) AS avg_duration_minutes
FROM ({S.SILVER_JOB_HEALTH_SQL})
"""

DATA_PRODUCT_HEALTH_VIEW_SQL = f"""
SELECT *, CASE WHEN last_access_time < $stale_cutoff THEN 'stale' ELSE 'active' END AS access_status
FROM ({S.SILVER_TABLE_ACCESSIBILITY_SQL})
"""

DASHBOARD_JOBS_SQL = f"""
SELECT * FROM ({G.GOLD_JOB_METRICS_SQL}) ORDER BY failed_runs DESC, job_id ASC NULLS FIRST, name ASC NULLS FIRST
"""
