"""Analyses of the cluster fleet: runtime versions and listing/inventory reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsvital.functions.expressions import MS_PER_HOUR
from opsvital.operators import silver as S
from opsvital.operators.gold import exact_mean
from opsvital.operators.runs import reconcile_counts


def runtime_summary(clusters: DataFrame) -> DataFrame:
    """Per runtime version: listed cluster rows, running, in error, and mean lifetime in hours."""
    state = F.col("state")
    return clusters.groupBy("spark_version").agg(
        F.count(F.lit(1)).alias("cluster_rows"),
        F.count_if(state == "RUNNING").alias("running"),
        F.count_if(state == "ERROR").alias("in_error"),
        exact_mean(S.cluster_age_ms(), MS_PER_HOUR).alias("avg_cluster_age_hours"),
    )


def cluster_reconciliation(cluster_feed: DataFrame, cluster_inventory: DataFrame) -> DataFrame:
    """Per cluster id in either source: its rows in the listing and in the inventory."""
    listing = (
        cluster_feed.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("listing_rows"))
    )
    inventory = (
        cluster_inventory.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("inventory_rows"))
    )
    return reconcile_counts(listing, inventory, "cluster_id", "listing_rows", "inventory_rows", "inventory_only")



def autotermination_audit(clusters: DataFrame, idle_limit_minutes: int = 120) -> DataFrame:
    """Per creator: running clusters that never stop when idle, or only after a long idle time.

    A running cluster with auto-termination 0 or unset never stops by itself;
    one whose limit exceeds ``idle_limit_minutes`` may idle long before it
    does.  Clusters listed twice count once.
    """
    limit = F.col("autotermination_minutes")
    never = limit.isNull() | (limit == 0)
    running = clusters.where(F.col("state") == "RUNNING").select(
        "cluster_id", "creator_user_name", "autotermination_minutes"
    ).distinct()
    return (
        running.groupBy("creator_user_name")
        .agg(
            F.count_distinct("cluster_id").alias("running_clusters"),
            F.count_distinct(F.when(never, F.col("cluster_id"))).alias("never_terminating"),
            F.count_distinct(F.when(limit > idle_limit_minutes, F.col("cluster_id"))).alias("long_idle_limit"),
            F.max("autotermination_minutes").alias("max_autotermination_minutes"),
        )
        .where((F.col("never_terminating") > 0) | (F.col("long_idle_limit") > 0))
    )


# Configuration fields held by both the cluster listing and the system inventory.
CONFIG_FIELDS = (
    "cluster_name",
    "node_type_id",
    "driver_node_type_id",
    "spark_version",
    "autotermination_minutes",
    "enable_elastic_disk",
    "cluster_source",
    "creator_user_name",
)


def _field_values(df: DataFrame, source: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in CONFIG_FIELDS])
    return df.where(F.col("cluster_id").isNotNull()).select("cluster_id", F.lit(source).alias("source"), F.inline(pairs))


def config_drift(cluster_feed: DataFrame, cluster_inventory: DataFrame) -> DataFrame:
    """Clusters in both the listing and the inventory whose configuration disagrees.

    A field drifts when the values the listing holds for the cluster (NULL
    counted as a value, repeated rows included) are not the values the
    inventory holds.  Everything is aggregated per (cluster, field, value), so
    no cluster's rows are gathered anywhere; the only list built is the
    sorted names of the drifted fields (at most one per configuration field),
    returned comma-separated.
    """
    values = _field_values(cluster_feed, "listing").unionByName(_field_values(cluster_inventory, "inventory"))
    per_value = values.groupBy("cluster_id", "field", "value").agg(
        F.max(F.col("source") == "listing").alias("in_listing"),
        F.max(F.col("source") == "inventory").alias("in_inventory"),
    )
    per_field = per_value.groupBy("cluster_id", "field").agg(
        F.min(F.col("in_listing") & F.col("in_inventory")).alias("agrees"),
        F.max("in_listing").alias("listed"),
        F.max("in_inventory").alias("inventoried"),
    )
    drifted = (
        per_field.groupBy("cluster_id")
        .agg(
            F.min(F.col("listed") & F.col("inventoried")).alias("in_both"),
            F.sort_array(F.collect_list(F.when(~F.col("agrees"), F.col("field")))).alias("drifted_fields"),
        )
        .where(F.col("in_both") & (F.size("drifted_fields") > 0))
    )
    counts = reconcile_counts(
        cluster_feed.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("listing_rows")),
        cluster_inventory.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("inventory_rows")),
        "cluster_id",
        "listing_rows",
        "inventory_rows",
        "inventory_only",
    )
    return drifted.join(counts, on="cluster_id").select(
        "cluster_id",
        "listing_rows",
        "inventory_rows",
        F.array_join("drifted_fields", ",").alias("drifted_fields"),
        F.size("drifted_fields").alias("drift_count"),
    )


# Reference SQL (DuckDB) over the raw feeds.

CLUSTER_RUNTIME_SUMMARY_SQL = f"""
SELECT spark_version, count(*) AS cluster_rows, count(*) FILTER (WHERE state = 'RUNNING') AS running,
       count(*) FILTER (WHERE state = 'ERROR') AS in_error, avg(cluster_age_hours) AS avg_cluster_age_hours
FROM ({S.CLUSTER_AGE_SQL})
GROUP BY ALL
"""

CLUSTER_SOURCE_RECONCILIATION_SQL = """
WITH l AS (SELECT cluster_id, count(*) AS c FROM cluster_feed WHERE cluster_id IS NOT NULL GROUP BY cluster_id),
i AS (SELECT cluster_id, count(*) AS c FROM cluster_inventory WHERE cluster_id IS NOT NULL GROUP BY cluster_id)
SELECT coalesce(l.cluster_id, i.cluster_id) AS cluster_id, coalesce(l.c, 0) AS listing_rows,
       coalesce(i.c, 0) AS inventory_rows,
       CASE WHEN l.c IS NOT NULL AND i.c IS NOT NULL THEN 'both' WHEN l.c IS NOT NULL THEN 'listing_only'
            ELSE 'inventory_only' END AS presence
FROM l FULL JOIN i ON l.cluster_id = i.cluster_id
"""

_PAIRS = " UNION ALL ".join(
    f"SELECT cluster_id, '{f}' AS field, CAST({f} AS VARCHAR) AS value, '{src}' AS src FROM {table} WHERE cluster_id IS NOT NULL"
    for table, src in (("cluster_feed", "l"), ("cluster_inventory", "i"))
    for f in CONFIG_FIELDS
)

CLUSTER_CONFIG_DRIFT_SQL = f"""
WITH pairs AS ({_PAIRS}),
pv AS (SELECT cluster_id, field, value, bool_or(src = 'l') AS in_l, bool_or(src = 'i') AS in_i
       FROM pairs GROUP BY cluster_id, field, value),
pf AS (SELECT cluster_id, field, bool_and(in_l AND in_i) AS agrees FROM pv GROUP BY cluster_id, field),
both_sources AS (SELECT cluster_id FROM cluster_feed INTERSECT SELECT cluster_id FROM cluster_inventory),
d AS (SELECT pf.cluster_id, list_sort(list(field) FILTER (WHERE NOT agrees)) AS drifted_fields,
             count(*) FILTER (WHERE NOT agrees) AS n
      FROM pf JOIN both_sources USING (cluster_id) GROUP BY pf.cluster_id)
SELECT d.cluster_id,
       (SELECT count(*) FROM cluster_feed c WHERE c.cluster_id = d.cluster_id) AS listing_rows,
       (SELECT count(*) FROM cluster_inventory c WHERE c.cluster_id = d.cluster_id) AS inventory_rows,
       array_to_string(d.drifted_fields, ',') AS drifted_fields, CAST(d.n AS INTEGER) AS drift_count
FROM d WHERE d.n > 0
"""

CLUSTER_AUTOTERMINATION_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT cluster_id, creator_user_name, autotermination_minutes FROM cluster_feed WHERE state = 'RUNNING')
SELECT creator_user_name, count(DISTINCT cluster_id) AS running_clusters,
       count(DISTINCT CASE WHEN autotermination_minutes IS NULL OR autotermination_minutes = 0 THEN cluster_id END) AS never_terminating,
       count(DISTINCT CASE WHEN autotermination_minutes > 120 THEN cluster_id END) AS long_idle_limit,
       max(autotermination_minutes) AS max_autotermination_minutes
FROM r GROUP BY creator_user_name
HAVING never_terminating > 0 OR long_idle_limit > 0
"""
