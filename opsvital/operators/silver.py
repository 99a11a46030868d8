"""Silver layer: bronze tables enriched with flags, durations and joined context.

Joins never force a strategy: the dimension sides (monitor counters per
cluster, job definitions) grow with the platform, so Catalyst and adaptive
execution pick broadcast or sort-merge from their measured size at run time,
and adaptive skew handling splits the partition of a hot job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.functions import flag, ms_to, timestamp_ms_diff
from opsvital.functions.expressions import MS_PER_HOUR, MS_PER_MINUTE
from opsvital.operators import bronze as B
from opsvital.operators import diagnostics as D

MONITOR_COUNTERS = ("startup_attempts", "startup_success", "startup_failures")


def cluster_flags(clusters: DataFrame) -> DataFrame:
    """Add 0/1 ``startup_success`` (state RUNNING) and ``startup_failure`` (state ERROR)."""
    return clusters.withColumns(
        {
            "startup_success": flag(F.col("state") == "RUNNING"),
            "startup_failure": flag(F.col("state") == "ERROR"),
        }
    )


def cluster_age_ms() -> Column:
    """Whole milliseconds from a cluster's start to its termination (NULL if either is unknown)."""
    return timestamp_ms_diff("terminate_time", "start_time")


def cluster_age(clusters: DataFrame) -> DataFrame:
    """Add ``cluster_age_hours``: lifetime from start to termination, NULL while either is unknown."""
    return clusters.withColumn("cluster_age_hours", ms_to(cluster_age_ms(), MS_PER_HOUR))


def monitor_counters(monitor: DataFrame) -> DataFrame:
    """Monitor summary keyed by ``cluster_id`` with counters prefixed ``monitor_``."""
    renamed = {"ClusterId": "cluster_id"} | {c: f"monitor_{c}" for c in MONITOR_COUNTERS}
    return monitor.withColumnsRenamed(renamed)


def monitor_counters_per_cluster(monitor: DataFrame) -> DataFrame:
    """Monitor counters summed per cluster across resources (NULL cluster ids dropped)."""
    return (
        monitor.where(F.col("ClusterId").isNotNull())
        .groupBy(F.col("ClusterId").alias("cluster_id"))
        .agg(
            *[F.sum(c).alias(f"monitor_{c}") for c in MONITOR_COUNTERS],
            F.max("last_attempt").alias("last_attempt"),
        )
    )


def _clusters_with_counters(clusters: DataFrame, counters: DataFrame) -> DataFrame:
    enriched = cluster_age(cluster_flags(clusters))
    joined = enriched.join(counters, on="cluster_id", how="left")
    extra = [c for c in counters.columns if c != "cluster_id"]
    return joined.select(*enriched.columns, *extra)


def infra_health(clusters: DataFrame, monitor: DataFrame) -> DataFrame:
    """Clusters (with flags and age) left-joined to their monitor counters per resource.

    A cluster seen under several resources repeats once per resource; monitor
    rows of unknown or NULL clusters drop out.
    """
    return _clusters_with_counters(clusters, monitor_counters(monitor))


def infra_health_per_cluster(clusters: DataFrame, monitor: DataFrame) -> DataFrame:
    """Variant of ``infra_health`` with counters first summed per cluster: one row per cluster row."""
    return _clusters_with_counters(clusters, monitor_counters_per_cluster(monitor))


def job_runs_enriched(job_runs: DataFrame) -> DataFrame:
    """Add ``duration_minutes`` and the 0/1 ``is_failed`` (result_state exactly 'FAILED')."""
    return job_runs.withColumns(
        {
            "duration_minutes": ms_to("duration_ms", MS_PER_MINUTE),
            "is_failed": flag(F.col("result_state") == "FAILED"),
        }
    )


DEFINITION_COLUMNS = ("name", "state", "schedule", "max_concurrent_runs", "timeout_seconds")


def job_health(job_runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Enriched runs left-joined to job definitions on ``job_id`` (silver ``pipeline_health``).

    The definitions' ``ingestion_ts`` is dropped so the stored table has no
    duplicate column; a job listed twice doubles its runs.
    """
    runs = job_runs_enriched(job_runs)
    defs = definitions.select("job_id", *DEFINITION_COLUMNS)
    joined = runs.join(defs, on="job_id", how="left")
    return joined.select(*runs.columns, *DEFINITION_COLUMNS)


def dlt_health(dlt_pipelines: DataFrame, cfg: RunConfig) -> DataFrame:
    """Add the 0/1 ``is_active`` for managed pipelines in an active state."""
    return dlt_pipelines.withColumn("is_active", flag(F.col("state").isin(*cfg.active_states)))


def query_history(sql_query_history: DataFrame, cfg: RunConfig) -> DataFrame:
    """Add ``execution_time_ms`` and the 0/1 ``is_slow_query`` (strictly above ``slow_ms``)."""
    return sql_query_history.withColumns(
        {
            "execution_time_ms": F.col("duration_ms"),
            "is_slow_query": flag(F.col("duration_ms") > cfg.slow_ms),
        }
    )


def table_accessibility(table_metadata: DataFrame) -> DataFrame:
    """Base tables projected to names, row count and last access."""
    return table_metadata.select("catalog_name", "schema_name", "table_name", "row_count", "last_access_time")


# Reference SQL (DuckDB) over the raw feeds.

_BRONZE_CLUSTERS = f"({B.BRONZE_CLUSTERS_SQL})"

CLUSTER_FLAGS_SQL = f"""
SELECT *, CASE WHEN state = 'RUNNING' THEN 1 ELSE 0 END AS startup_success,
          CASE WHEN state = 'ERROR' THEN 1 ELSE 0 END AS startup_failure
FROM {_BRONZE_CLUSTERS}
"""

_AGE_MS = "(epoch_ms(terminate_time) - epoch_ms(start_time))"

CLUSTER_AGE_SQL = f"""
SELECT *, CAST({_AGE_MS} AS DOUBLE) / 3600000.0 AS cluster_age_hours FROM {_BRONZE_CLUSTERS}
"""

_MONITOR = f"({D.MONITOR_CLUSTERS_SQL})"

SILVER_INFRA_HEALTH_SQL = f"""
SELECT c.*, m._ResourceId, m.startup_attempts AS monitor_startup_attempts,
       m.startup_success AS monitor_startup_success, m.startup_failures AS monitor_startup_failures,
       m.last_attempt
FROM (SELECT f.*, CAST((epoch_ms(f.terminate_time) - epoch_ms(f.start_time)) AS DOUBLE) / 3600000.0 AS cluster_age_hours
      FROM ({CLUSTER_FLAGS_SQL}) f) c
LEFT JOIN {_MONITOR} m ON c.cluster_id = m.ClusterId
"""

SILVER_INFRA_HEALTH_PER_CLUSTER_SQL = f"""
SELECT c.*, m.monitor_startup_attempts, m.monitor_startup_success, m.monitor_startup_failures, m.last_attempt
FROM (SELECT f.*, CAST((epoch_ms(f.terminate_time) - epoch_ms(f.start_time)) AS DOUBLE) / 3600000.0 AS cluster_age_hours
      FROM ({CLUSTER_FLAGS_SQL}) f) c
LEFT JOIN (SELECT ClusterId, CAST(sum(startup_attempts) AS BIGINT) AS monitor_startup_attempts,
                  CAST(sum(startup_success) AS BIGINT) AS monitor_startup_success,
                  CAST(sum(startup_failures) AS BIGINT) AS monitor_startup_failures,
                  max(last_attempt) AS last_attempt
           FROM {_MONITOR} WHERE ClusterId IS NOT NULL GROUP BY ClusterId) m
  ON c.cluster_id = m.ClusterId
"""

JOB_RUNS_ENRICHED_SQL = f"""
SELECT *, CAST(duration_ms AS DOUBLE) / 60000.0 AS duration_minutes,
       CASE WHEN result_state = 'FAILED' THEN 1 ELSE 0 END AS is_failed
FROM ({B.BRONZE_JOB_RUNS_SQL})
"""

SILVER_JOB_HEALTH_SQL = f"""
SELECT r.*, d.name, d.state, d.schedule, d.max_concurrent_runs, d.timeout_seconds
FROM ({JOB_RUNS_ENRICHED_SQL}) r
LEFT JOIN ({B.BRONZE_JOB_DEFINITIONS_SQL}) d ON r.job_id = d.job_id
"""

SILVER_DLT_HEALTH_SQL = """
SELECT pipeline_id, name, state, cluster_id, creator_user_name,
       CASE WHEN len(latest_updates) > 0 THEN regexp_replace(regexp_replace(regexp_replace(CAST(to_json(latest_updates) AS VARCHAR), '"[A-Za-z_]+":null,', '', 'g'), ',"[A-Za-z_]+":null', '', 'g'), '[{]"[A-Za-z_]+":null[}]', '{}', 'g') END AS latest_updates,
       channel, continuous, development, $as_of AS ingestion_ts,
       CASE WHEN state = 'ACTIVE' THEN 1 ELSE 0 END AS is_active
FROM pipeline_feed
"""

SILVER_QUERY_HISTORY_SQL = f"""
SELECT *, duration_ms AS execution_time_ms,
       CASE WHEN duration_ms > $slow_ms THEN 1 ELSE 0 END AS is_slow_query
FROM ({B.BRONZE_SQL_QUERY_HISTORY_SQL})
"""

SILVER_TABLE_ACCESSIBILITY_SQL = """
SELECT catalog_name, schema_name, table_name, row_count, last_access_time
FROM table_inventory WHERE table_type = 'BASE TABLE'
"""
