"""Declared schemas of the landed feeds.

Feeds are never read with inferred types: a missing integer must stay a real
NULL, and an all-NULL column must keep its type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(spec: str) -> StructType:
    """Build a flat schema from ``"name type, ..."`` (types: string, long, boolean, timestamp)."""
    kinds = {"string": StringType(), "long": LongType(), "boolean": BooleanType(), "timestamp": TimestampType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


CLUSTER_FEED = _fields(
    "cluster_id string, cluster_name string, state string, state_message string, start_time long, "
    "terminated_time long, cluster_source string, node_type_id string, driver_node_type_id string, "
    "spark_version string, num_workers long, autotermination_minutes long, enable_elastic_disk boolean, "
    "policy_id string, single_user_name string, creator_user_name string"
)

RUN_STATE = _fields("result_state string, life_cycle_state string, state_message string")

RUN_FEED = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job_id", LongType()),
        StructField("run_name", StringType()),
        StructField("state", RUN_STATE),
        StructField("start_time", LongType()),
        StructField("end_time", LongType()),
        StructField("trigger", StringType()),
        StructField("run_type", StringType()),
        StructField("attempt_number", LongType()),
    ]
)

JOB_SCHEDULE = _fields("quartz_cron_expression string, timezone_id string, pause_status string")

JOB_SETTINGS = StructType(
    [
        StructField("name", StringType()),
        StructField("schedule", JOB_SCHEDULE),
        StructField("max_concurrent_runs", LongType()),
        StructField("timeout_seconds", LongType()),
    ]
)

JOB_FEED = StructType([StructField("job_id", LongType()), StructField("settings", JOB_SETTINGS)])

PIPELINE_UPDATE = _fields("update_id string, state string, creation_time string")

PIPELINE_FEED = StructType(
    [
        StructField("pipeline_id", StringType()),
        StructField("name", StringType()),
        StructField("state", StringType()),
        StructField("cluster_id", StringType()),
        StructField("creator_user_name", StringType()),
        StructField("latest_updates", ArrayType(PIPELINE_UPDATE)),
        StructField("channel", StringType()),
        StructField("continuous", BooleanType()),
        StructField("development", BooleanType()),
    ]
)

WAREHOUSE_FEED = _fields(
    "id string, name string, state string, cluster_size string, min_num_clusters long, "
    "max_num_clusters long, auto_stop_mins long, spot_instance_policy string, enable_photon boolean, "
    "warehouse_type string, num_active_sessions long, num_clusters long"
)

QUERY_LOG = _fields(
    "query_id string, query_text string, statement_type string, duration_ms long, user_email string, "
    "session_id string, warehouse_id string, catalog_name string, schema_name string, "
    "start_time timestamp, end_time timestamp, error_message string, rows_produced long, "
    "data_scanned_bytes long"
)

JOB_LOG = _fields(
    "job_id long, run_id long, job_name string, start_time timestamp, end_time timestamp, "
    "duration_ms long, trigger_type string, result_state string, error_message string, run_type string"
)

CLUSTER_INVENTORY = _fields(
    "cluster_id string, cluster_name string, state string, node_type_id string, "
    "driver_node_type_id string, spark_version string, autotermination_minutes long, "
    "enable_elastic_disk boolean, cluster_source string, creator_user_name string, "
    "first_start_time timestamp, last_start_time timestamp, last_activity_time timestamp, "
    "current_num_workers long, target_num_workers long"
)

TABLE_INVENTORY = _fields(
    "catalog_name string, schema_name string, table_name string, table_type string, "
    "data_source_format string, row_count long, table_size_bytes long, created_at timestamp, "
    "last_altered_at timestamp, last_access_time timestamp"
)

DIAGNOSTICS = _fields(
    "TimeGenerated timestamp, Category string, Status_s string, _ResourceId string, properties_s string"
)

CLUSTER_EVENT_LOG = _fields(
    "cluster_id string, event_time timestamp, event_type string, num_workers long, reason string"
)

TASK_FEED = StructType(
    [
        StructField("run_id", LongType()),
        StructField("task_key", StringType()),
        StructField("attempt_number", LongType()),
        StructField("depends_on", ArrayType(StringType())),
        StructField("cluster_id", StringType()),
        StructField("state", RUN_STATE),
        StructField("start_time", TimestampType()),
        StructField("end_time", TimestampType()),
    ]
)

# Feed name -> declared schema.
FEED_SCHEMAS: dict[str, StructType] = {
    "cluster_feed": CLUSTER_FEED,
    "run_feed": RUN_FEED,
    "job_feed": JOB_FEED,
    "pipeline_feed": PIPELINE_FEED,
    "warehouse_feed": WAREHOUSE_FEED,
    "query_log": QUERY_LOG,
    "job_log": JOB_LOG,
    "cluster_inventory": CLUSTER_INVENTORY,
    "table_inventory": TABLE_INVENTORY,
    "diagnostics": DIAGNOSTICS,
    "cluster_event_log": CLUSTER_EVENT_LOG,
    "task_feed": TASK_FEED,
}

# Feeds of each source group.
API_FEEDS = ("cluster_feed", "run_feed", "job_feed", "pipeline_feed", "warehouse_feed")
SYSTEM_FEEDS = ("query_log", "job_log", "cluster_inventory", "table_inventory")
LOG_FEEDS = ("diagnostics",)
