"""Summaries of the exported diagnostic log.

The log is large and skewed (one workspace resource holds a large share of
records, one shared cluster a large share of cluster events), so every summary
is a hash aggregate: Spark combines map-side before the shuffle and only one
row per group and task crosses the network.  Category and lookback filters
compare against literals and reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsvital.functions import json_is_valid, json_key, safe_ratio, utc_date, utc_hour

CLUSTER_KEY = "ClusterId"
STORAGE_KEY = "storage_account_name"


def _category(scan: DataFrame, category: str) -> DataFrame:
    return scan.where(F.col("Category") == category)


def cluster_events(scan: DataFrame) -> DataFrame:
    """'Clusters' records of a scan with ``ClusterId`` taken from the JSON properties."""
    return _category(scan, "Clusters").withColumn("ClusterId", json_key("properties_s", CLUSTER_KEY))


def monitor_clusters(scan: DataFrame) -> DataFrame:
    """Cluster start events per (ClusterId, _ResourceId): attempts, successes, failures, last."""
    return (
        cluster_events(scan)
        .groupBy("ClusterId", "_ResourceId")
        .agg(
            F.count(F.lit(1)).alias("startup_attempts"),
            F.count_if(F.col("Status_s") == "Succeeded").alias("startup_success"),
            F.count_if(F.col("Status_s") == "Failed").alias("startup_failures"),
            F.max("TimeGenerated").alias("last_attempt"),
        )
    )


def monitor_storage(scan: DataFrame) -> DataFrame:
    """Storage connectivity checks per (StorageAccount, _ResourceId)."""
    return (
        _category(scan, "Storage")
        .withColumn("StorageAccount", json_key("properties_s", STORAGE_KEY))
        .groupBy("StorageAccount", "_ResourceId")
        .agg(
            F.count(F.lit(1)).alias("connectivity_attempts"),
            F.count_if(F.col("Status_s") == "Failed").alias("connectivity_errors"),
            F.max("TimeGenerated").alias("last_check"),
        )
    )


def monitor_workspace(scan: DataFrame) -> DataFrame:
    """Workspace availability checks per _ResourceId; only 'Unavailable' is downtime."""
    return (
        _category(scan, "Workspace")
        .groupBy("_ResourceId")
        .agg(
            F.count(F.lit(1)).alias("uptime_checks"),
            F.count_if(F.col("Status_s") == "Unavailable").alias("downtime_events"),
            F.max("TimeGenerated").alias("last_check"),
        )
    )


def storage_connectivity_rate(storage: DataFrame) -> DataFrame:
    """Storage summary rolled up per account across resources, with the error rate."""
    return (
        storage.groupBy("StorageAccount")
        .agg(
            F.sum("connectivity_attempts").alias("connectivity_attempts"),
            F.sum("connectivity_errors").alias("connectivity_errors"),
            F.max("last_check").alias("last_check"),
        )
        .select(
            "StorageAccount",
            "connectivity_attempts",
            "connectivity_errors",
            safe_ratio("connectivity_errors", "connectivity_attempts").alias("error_rate"),
            "last_check",
        )
    )


def workspace_availability(workspace: DataFrame) -> DataFrame:
    """Share of workspace checks that were not downtime, per resource."""
    return workspace.select(
        "_ResourceId",
        "uptime_checks",
        "downtime_events",
        (F.lit(1.0) - safe_ratio("downtime_events", "uptime_checks")).alias("availability"),
        "last_check",
    )


def hourly_cluster_startup(scan: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of cluster start events per resource."""
    return (
        _category(scan, "Clusters")
        .groupBy(utc_hour("TimeGenerated").alias("window_start"), "_ResourceId")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("Status_s") == "Succeeded").alias("successes"),
            F.count_if(F.col("Status_s") == "Failed").alias("failures"),
        )
    )


def status_pivot(scan: DataFrame) -> DataFrame:
    """Daily records per category, pivoted into fixed status columns."""
    status = F.col("Status_s")
    known = status.isin("Succeeded", "Failed", "Unavailable")
    return scan.groupBy(utc_date("TimeGenerated").alias("day"), "Category").agg(
        F.count_if(status == "Succeeded").alias("succeeded"),
        F.count_if(status == "Failed").alias("failed"),
        F.count_if(status == "Unavailable").alias("unavailable"),
        F.count_if(known.isNull() | ~known).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: why a record cannot be summarised, NULL for a clean record.

    The first applicable reason wins: no category, unparseable properties, or
    the category's identifying key missing (or JSON null).
    """
    category = F.col("Category")
    reason = (
        F.when(category.isNull(), F.lit("no_category"))
        .when(~json_is_valid("properties_s"), F.lit("bad_json"))
        .when(
            ((category == "Clusters") & json_key("properties_s", CLUSTER_KEY).isNull())
            | ((category == "Storage") & json_key("properties_s", STORAGE_KEY).isNull()),
            F.lit("missing_key"),
        )
    )
    return df.withColumn("reason", reason)


def split_quarantine(diagnostics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with their reason); together they are the input."""
    marked = quarantine_reason(diagnostics)
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    quarantined = marked.where(F.col("reason").isNotNull())
    return clean, quarantined


def top_failing_clusters(scan: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` clusters with the most failed start events.

    Counts are exact: a per-cluster hash aggregate is partial-combined on the
    map side, so its shuffle holds one row per cluster and task, and the
    top-k is a bounded take-ordered.  Ties are broken by cluster id.
    """
    return (
        cluster_events(scan)
        .where((F.col("Status_s") == "Failed") & F.col("ClusterId").isNotNull())
        .groupBy("ClusterId")
        .agg(F.count(F.lit(1)).alias("failures_est"))
        .orderBy(F.desc("failures_est"), F.asc("ClusterId"))
        .limit(k)
    )


# Reference SQL (DuckDB) over the raw diagnostics feed.

_SCAN = "(SELECT * FROM diagnostics WHERE TimeGenerated >= $lookback_cutoff)"


def _duck_key(key: str) -> str:
    return f"CASE WHEN json_valid(properties_s) THEN json_extract_string(properties_s, '$$.{key}') END"


MONITOR_CLUSTERS_SQL = f"""
SELECT {_duck_key('ClusterId')} AS ClusterId, _ResourceId,
       count(*) AS startup_attempts,
       count(*) FILTER (WHERE Status_s = 'Succeeded') AS startup_success,
       count(*) FILTER (WHERE Status_s = 'Failed') AS startup_failures,
       max(TimeGenerated) AS last_attempt
FROM {_SCAN} WHERE Category = 'Clusters'
GROUP BY ALL
"""

MONITOR_STORAGE_SQL = f"""
SELECT {_duck_key('storage_account_name')} AS StorageAccount, _ResourceId,
       count(*) AS connectivity_attempts,
       count(*) FILTER (WHERE Status_s = 'Failed') AS connectivity_errors,
       max(TimeGenerated) AS last_check
FROM {_SCAN} WHERE Category = 'Storage'
GROUP BY ALL
"""

MONITOR_WORKSPACE_SQL = f"""
SELECT _ResourceId,
       count(*) AS uptime_checks,
       count(*) FILTER (WHERE Status_s = 'Unavailable') AS downtime_events,
       max(TimeGenerated) AS last_check
FROM {_SCAN} WHERE Category = 'Workspace'
GROUP BY ALL
"""

STORAGE_CONNECTIVITY_RATE_SQL = f"""
SELECT StorageAccount, CAST(sum(connectivity_attempts) AS BIGINT) AS connectivity_attempts,
       CAST(sum(connectivity_errors) AS BIGINT) AS connectivity_errors,
       CAST(sum(connectivity_errors) AS DOUBLE) / sum(connectivity_attempts) AS error_rate,
       max(last_check) AS last_check
FROM ({MONITOR_STORAGE_SQL}) GROUP BY StorageAccount
"""

WORKSPACE_AVAILABILITY_SQL = f"""
SELECT _ResourceId, uptime_checks, downtime_events,
       1.0 - CAST(downtime_events AS DOUBLE) / uptime_checks AS availability, last_check
FROM ({MONITOR_WORKSPACE_SQL})
"""

HOURLY_CLUSTER_STARTUP_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', TimeGenerated))) AS window_start, _ResourceId,
       count(*) AS attempts,
       count(*) FILTER (WHERE Status_s = 'Succeeded') AS successes,
       count(*) FILTER (WHERE Status_s = 'Failed') AS failures
FROM {_SCAN} WHERE Category = 'Clusters'
GROUP BY ALL
"""

DIAGNOSTICS_STATUS_PIVOT_SQL = f"""
SELECT CAST(timezone('UTC', TimeGenerated) AS DATE) AS day, Category,
       count(*) FILTER (WHERE Status_s = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE Status_s = 'Failed') AS failed,
       count(*) FILTER (WHERE Status_s = 'Unavailable') AS unavailable,
       count(*) FILTER (WHERE Status_s IS NULL OR Status_s NOT IN ('Succeeded', 'Failed', 'Unavailable')) AS other,
       count(*) AS total
FROM {_SCAN}
GROUP BY ALL
"""

QUARANTINE_DIAGNOSTICS_SQL = f"""
SELECT * FROM (
  SELECT TimeGenerated, Category, Status_s, _ResourceId, properties_s,
         CASE WHEN Category IS NULL THEN 'no_category'
              WHEN properties_s IS NULL OR NOT json_valid(properties_s) THEN 'bad_json'
              WHEN (Category = 'Clusters' AND {_duck_key('ClusterId')} IS NULL)
                OR (Category = 'Storage' AND {_duck_key('storage_account_name')} IS NULL) THEN 'missing_key'
         END AS reason
  FROM diagnostics)
WHERE reason IS NOT NULL
"""

# The same summaries over every record, as the continuous jobs keep them (no lookback).
MONITOR_CLUSTERS_ALL_SQL = MONITOR_CLUSTERS_SQL.replace(_SCAN, "diagnostics")
HOURLY_CLUSTER_STARTUP_ALL_SQL = HOURLY_CLUSTER_STARTUP_SQL.replace(_SCAN, "diagnostics")
DIAGNOSTICS_LANDED_SQL = "SELECT TimeGenerated, Category, Status_s, _ResourceId, properties_s FROM diagnostics"
