"""Bronze layer: landed feeds normalised into typed tables.

Each function maps one raw feed to its bronze table.  Nothing is
deduplicated or trimmed here: bronze keeps what the source listed, typed, and
stamps every row with the run's ``ingestion_ts``.  Event feeds are cut at the
lookback cutoff (inclusive, no upper bound); the comparison is against a
literal, so Spark pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.functions import epoch_ms_to_timestamp, ms_between


# Nested values become JSON text holding only their non-NULL fields, whatever
# the session's JSON generator default.
JSON_OPTIONS = {"ignoreNullFields": "true"}


def ingestion_ts(cfg: RunConfig) -> Column:
    return F.lit(cfg.as_of).alias("ingestion_ts")


def lookback_filter(df: DataFrame, time_col: str, cfg: RunConfig) -> DataFrame:
    """Rows whose ``time_col`` is at or after as_of minus the lookback; NULL times drop."""
    return df.where(F.col(time_col) >= F.lit(cfg.lookback_cutoff))


def clusters(cluster_feed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Cluster listing -> bronze ``clusters`` (17 columns)."""
    return cluster_feed.select(
        "cluster_id",
        "cluster_name",
        "state",
        "state_message",
        epoch_ms_to_timestamp("start_time").alias("start_time"),
        epoch_ms_to_timestamp("terminated_time").alias("terminate_time"),
        "cluster_source",
        "node_type_id",
        "driver_node_type_id",
        "spark_version",
        "num_workers",
        "autotermination_minutes",
        "enable_elastic_disk",
        "policy_id",
        "single_user_name",
        "creator_user_name",
        ingestion_ts(cfg),
    )


def job_runs(run_feed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Job-run listing -> bronze ``job_runs``: state flattened, duration derived, no time filter."""
    return run_feed.select(
        "run_id",
        "job_id",
        "run_name",
        F.col("state.result_state").alias("result_state"),
        F.col("state.life_cycle_state").alias("life_cycle_state"),
        F.col("state.state_message").alias("state_message"),
        epoch_ms_to_timestamp("start_time").alias("start_time"),
        epoch_ms_to_timestamp("end_time").alias("end_time"),
        ms_between("end_time", "start_time").alias("duration_ms"),
        F.col("trigger").alias("trigger_type"),
        "run_type",
        "attempt_number",
        ingestion_ts(cfg),
    )


def job_definitions(job_feed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Job definitions -> bronze ``pipelines``; the schedule is kept as JSON text."""
    return job_feed.select(
        "job_id",
        F.col("settings.name").alias("name"),
        F.lit("ACTIVE").alias("state"),
        F.to_json(F.col("settings.schedule"), JSON_OPTIONS).alias("schedule"),
        F.col("settings.max_concurrent_runs").alias("max_concurrent_runs"),
        F.col("settings.timeout_seconds").alias("timeout_seconds"),
        ingestion_ts(cfg),
    )


def dlt_pipelines(pipeline_feed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Managed-pipeline listing -> bronze ``dlt_pipelines``; updates as JSON text, NULL if none."""
    updates = F.col("latest_updates")
    return pipeline_feed.select(
        "pipeline_id",
        "name",
        "state",
        "cluster_id",
        "creator_user_name",
        F.when(F.size(updates) > 0, F.to_json(updates, JSON_OPTIONS)).alias("latest_updates"),
        "channel",
        "continuous",
        "development",
        ingestion_ts(cfg),
    )


def sql_warehouses(warehouse_feed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Warehouse listing -> bronze ``sql_warehouses`` (``id`` becomes ``warehouse_id``)."""
    return warehouse_feed.select(
        F.col("id").alias("warehouse_id"),
        *[c for c in warehouse_feed.columns if c != "id"],
        ingestion_ts(cfg),
    )


def sql_query_history(query_log: DataFrame, cfg: RunConfig) -> DataFrame:
    """Statement log inside the lookback -> bronze ``sql_query_history``."""
    return lookback_filter(query_log, "start_time", cfg).select(*query_log.columns, ingestion_ts(cfg))


def job_history(job_log: DataFrame, cfg: RunConfig) -> DataFrame:
    """System job log inside the lookback -> bronze ``job_history``."""
    return lookback_filter(job_log, "start_time", cfg).select(*job_log.columns, ingestion_ts(cfg))


def cluster_metadata(cluster_inventory: DataFrame, cfg: RunConfig) -> DataFrame:
    """System cluster inventory, unfiltered -> bronze ``cluster_metadata``."""
    return cluster_inventory.select(*cluster_inventory.columns, ingestion_ts(cfg))


def table_metadata(table_inventory: DataFrame, cfg: RunConfig) -> DataFrame:
    """Base tables of the catalogue -> bronze ``table_metadata`` (exact 'BASE TABLE' match)."""
    return table_inventory.where(F.col("table_type") == "BASE TABLE").select(
        *table_inventory.columns, ingestion_ts(cfg)
    )


def diagnostics_scan(diagnostics: DataFrame, cfg: RunConfig) -> DataFrame:
    """Diagnostic log records inside the lookback, five columns as exported."""
    return lookback_filter(diagnostics, "TimeGenerated", cfg).select(
        "TimeGenerated", "Category", "Status_s", "_ResourceId", "properties_s"
    )


# Reference SQL (DuckDB) of the bronze tables, over the raw feeds.


def _duck_epoch(col: str) -> str:
    return (
        f"CASE WHEN {col} <> 0 AND {col} BETWEEN -9223372036854 AND 9223372036854 "
        f"THEN timezone('UTC', epoch_ms({col})) END"
    )


BRONZE_CLUSTERS_SQL = f"""
SELECT cluster_id, cluster_name, state, state_message,
       {_duck_epoch('start_time')} AS start_time,
       {_duck_epoch('terminated_time')} AS terminate_time,
       cluster_source, node_type_id, driver_node_type_id, spark_version, num_workers,
       autotermination_minutes, enable_elastic_disk, policy_id, single_user_name, creator_user_name,
       $as_of AS ingestion_ts
FROM cluster_feed
"""

BRONZE_JOB_RUNS_SQL = f"""
SELECT run_id, job_id, run_name,
       state.result_state AS result_state, state.life_cycle_state AS life_cycle_state,
       state.state_message AS state_message,
       {_duck_epoch('start_time')} AS start_time,
       {_duck_epoch('end_time')} AS end_time,
       CASE WHEN start_time <> 0 AND end_time <> 0 THEN end_time - start_time END AS duration_ms,
       "trigger" AS trigger_type, run_type, attempt_number,
       $as_of AS ingestion_ts
FROM run_feed
"""

BRONZE_JOB_DEFINITIONS_SQL = """
SELECT job_id, settings.name AS name, 'ACTIVE' AS state,
       CASE WHEN settings.schedule IS NOT NULL THEN CAST(to_json(settings.schedule) AS VARCHAR) END AS schedule,
       settings.max_concurrent_runs AS max_concurrent_runs, settings.timeout_seconds AS timeout_seconds,
       $as_of AS ingestion_ts
FROM job_feed
"""

BRONZE_SQL_WAREHOUSES_SQL = """
SELECT id AS warehouse_id, name, state, cluster_size, min_num_clusters, max_num_clusters, auto_stop_mins,
       spot_instance_policy, enable_photon, warehouse_type, num_active_sessions, num_clusters,
       $as_of AS ingestion_ts
FROM warehouse_feed
"""

BRONZE_SQL_QUERY_HISTORY_SQL = """
SELECT *, $as_of AS ingestion_ts FROM query_log WHERE start_time >= $lookback_cutoff
"""

BRONZE_JOB_HISTORY_SQL = """
SELECT *, $as_of AS ingestion_ts FROM job_log WHERE start_time >= $lookback_cutoff
"""

BRONZE_CLUSTER_METADATA_SQL = """
SELECT *, $as_of AS ingestion_ts FROM cluster_inventory
"""

BRONZE_TABLE_METADATA_SQL = """
SELECT *, $as_of AS ingestion_ts FROM table_inventory WHERE table_type = 'BASE TABLE'
"""

DIAGNOSTICS_SCAN_SQL = """
SELECT TimeGenerated, Category, Status_s, _ResourceId, properties_s
FROM diagnostics WHERE TimeGenerated >= $lookback_cutoff
"""

LOOKBACK_FILTER_SQL = f"""
SELECT * FROM ({BRONZE_JOB_RUNS_SQL}) WHERE start_time >= $lookback_cutoff
"""

BRONZE_DLT_LISTING_SQL = """
SELECT pipeline_id, name, state, cluster_id, creator_user_name,
       CASE WHEN len(latest_updates) > 0 THEN regexp_replace(regexp_replace(regexp_replace(CAST(to_json(latest_updates) AS VARCHAR), '"[A-Za-z_]+":null,', '', 'g'), ',"[A-Za-z_]+":null', '', 'g'), '[{]"[A-Za-z_]+":null[}]', '{}', 'g') END AS latest_updates,
       channel, continuous, development, $as_of AS ingestion_ts
FROM pipeline_feed
"""
