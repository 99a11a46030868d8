"""Runnable reports: each function takes a session and a landing folder.

Every function reads the feeds it needs from ``feed_dir`` with their declared
schemas, applies the operators and returns a lazy DataFrame; nothing is
collected.  ``as_of`` defaults to the session setting ``opsvital.as_of`` (see
``opsvital.config``).  Reports that serve stored tables run the refreshes they
depend on into a table store kept under the session's warehouse folder, in a
namespace derived from the landing folder, so reruns replace the same tables.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from opsvital.config import RunConfig, resolve_config
from opsvital.operators import bronze as B
from opsvital.operators import cluster_usage as CU
from opsvital.operators import clusters as CL
from opsvital.operators import diagnostics as D
from opsvital.operators import forecast as FC
from opsvital.operators import gold as G
from opsvital.operators import history as HI
from opsvital.operators import quality as Q
from opsvital.operators import runs as RU
from opsvital.operators import schedules as SC
from opsvital.operators import silver as S
from opsvital.operators import statements as ST
from opsvital.operators import tables as TB
from opsvital.operators import task_failures as TF
from opsvital.operators import texts as TX
from opsvital.operators import views as V
from opsvital.plans import refresh as R
from opsvital.sources import feeds as feed_io
from opsvital.sources.daily import DailyTable
from opsvital.sources.feeds import FeedSource
from opsvital.sources.store import TableStore, results_frame
from opsvital.streaming import jobs as SJ

AsOf = datetime | str | None


def _setup(spark: SparkSession, feed_dir: str, as_of: AsOf) -> tuple[RunConfig, FeedSource]:
    return resolve_config(spark, as_of), FeedSource(spark, feed_dir)


def store_for(spark: SparkSession, feed_dir: str) -> TableStore:
    """The table store of one landing folder (a stable namespace per folder)."""
    digest = hashlib.sha1(feed_dir.rstrip("/").encode()).hexdigest()[:10]
    return TableStore(spark, namespace=f"opsvital_{digest}")


Report = Callable[..., DataFrame]


def _stored(layer: str, table: str) -> Callable[[Report], Report]:
    """A report that replaces its stored table and returns what is stored.

    Its ``plan`` is the same report as a lazy DataFrame, for others to build on.
    """

    def decorate(report: Report) -> Report:
        @wraps(report)
        def write(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
            store, as_of = store_for(spark, feed_dir), resolve_config(spark, as_of).as_of
            store.write(layer, table, report(spark, feed_dir, as_of), as_of=as_of)
            return store.read(layer, table)

        write.plan = report
        return write

    return decorate


def _published(spark: SparkSession, feed_dir: str, as_of: AsOf, view: str, source: Report) -> DataFrame:
    """Store the silver table behind a view, publish the view over it and return the view's rows."""
    cfg = resolve_config(spark, as_of)
    source(spark, feed_dir, cfg.as_of)
    store = store_for(spark, feed_dir)
    R.publish_views(store, cfg, views=[view])
    return store.read("silver", view)


# -- bronze ------------------------------------------------------------------


@_stored("bronze", "clusters")
def bronze_clusters(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cluster listing as the bronze clusters table (typed times, ingestion time)."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.clusters(feeds.read("cluster_feed"), cfg)


@_stored("bronze", "job_runs")
def bronze_job_runs(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Job-run listing flattened into the bronze job_runs table, with run duration."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.job_runs(feeds.read("run_feed"), cfg)


@_stored("bronze", "pipelines")
def bronze_job_definitions(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Job definitions flattened into the bronze pipelines table, schedule as JSON text."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.job_definitions(feeds.read("job_feed"), cfg)


@_stored("bronze", "dlt_pipelines")
def bronze_dlt_listing(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Managed-pipeline listing as the bronze dlt_pipelines table, updates as JSON text."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.dlt_pipelines(feeds.read("pipeline_feed"), cfg)


@_stored("bronze", "sql_warehouses")
def bronze_sql_warehouses(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Warehouse listing as the bronze sql_warehouses table."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.sql_warehouses(feeds.read("warehouse_feed"), cfg)


@_stored("bronze", "sql_query_history")
def bronze_sql_query_history(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Statements inside the lookback as the bronze sql_query_history table."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.sql_query_history(feeds.read("query_log"), cfg)


@_stored("bronze", "job_history")
def bronze_job_history(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """System job-log runs inside the lookback as the bronze job_history table."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.job_history(feeds.read("job_log"), cfg)


@_stored("bronze", "cluster_metadata")
def bronze_cluster_metadata(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """System cluster inventory, unfiltered, as the bronze cluster_metadata table."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.cluster_metadata(feeds.read("cluster_inventory"), cfg)


@_stored("bronze", "table_metadata")
def bronze_table_metadata(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Base tables of the table catalogue as the bronze table_metadata table."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.table_metadata(feeds.read("table_inventory"), cfg)


def diagnostics_scan(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Diagnostic records inside the lookback, as exported."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.diagnostics_scan(feeds.read("diagnostics"), cfg)


def lookback_filter(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Bronze job runs restricted to the lookback window."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.lookback_filter(B.job_runs(feeds.read("run_feed"), cfg), "start_time", cfg)


# Reference SQL (DuckDB): the union restores every record, each batch lacking one column.
UNION_BATCHES_SQL = """
SELECT TimeGenerated, Category, Status_s, NULL AS _ResourceId, properties_s
FROM diagnostics WHERE Category IN ('Clusters', 'Storage')
UNION ALL
SELECT TimeGenerated, Category, Status_s, _ResourceId, NULL AS properties_s
FROM diagnostics WHERE Category IS NULL OR Category NOT IN ('Clusters', 'Storage')
"""


def union_batches(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Two diagnostic batches with different columns united by name.

    Batch one holds the cluster and storage records without their resource;
    batch two the other records without their properties.  The union restores
    every record, with NULL where its batch had no such column.
    """
    cfg, feeds = _setup(spark, feed_dir, as_of)
    log = feeds.read("diagnostics")
    in_first = log["Category"].isin("Clusters", "Storage")
    first = log.where(in_first).select("TimeGenerated", "Category", "Status_s", "properties_s")
    second = log.where(~in_first | log["Category"].isNull()).select(
        "_ResourceId", "Status_s", "Category", "TimeGenerated"
    )
    return feed_io.union_batches([first, second]).select(
        "TimeGenerated", "Category", "Status_s", "_ResourceId", "properties_s"
    )


# -- diagnostics -------------------------------------------------------------


def _scan(spark: SparkSession, feed_dir: str, as_of: AsOf) -> DataFrame:
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return B.diagnostics_scan(feeds.read("diagnostics"), cfg)


@_stored("bronze", "monitor_clusters")
def monitor_clusters(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cluster start attempts, successes, failures and last attempt per cluster and resource."""
    return D.monitor_clusters(_scan(spark, feed_dir, as_of))


@_stored("bronze", "monitor_storage")
def monitor_storage(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Storage connectivity checks, errors and last check per account and resource."""
    return D.monitor_storage(_scan(spark, feed_dir, as_of))


@_stored("bronze", "monitor_workspace")
def monitor_workspace(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Workspace uptime checks, downtime events and last check per resource."""
    return D.monitor_workspace(_scan(spark, feed_dir, as_of))


def storage_connectivity_rate(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Storage checks, errors and error rate per account across resources."""
    return D.storage_connectivity_rate(D.monitor_storage(_scan(spark, feed_dir, as_of)))


def workspace_availability(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Share of workspace checks that were not downtime, per resource."""
    return D.workspace_availability(D.monitor_workspace(_scan(spark, feed_dir, as_of)))


def hourly_cluster_startup(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cluster start attempts, successes and failures per UTC hour and resource."""
    return D.hourly_cluster_startup(_scan(spark, feed_dir, as_of))


def diagnostics_status_pivot(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Diagnostic records per UTC day and category, counted by status."""
    return D.status_pivot(_scan(spark, feed_dir, as_of))


def approx_top_failing_clusters(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """The twenty clusters with the most failed start events."""
    return D.top_failing_clusters(_scan(spark, feed_dir, as_of))


def quarantine_diagnostics(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Write the clean and quarantined diagnostic records; return the quarantined ones."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    clean, quarantined = D.split_quarantine(feeds.read("diagnostics"))
    store = store_for(spark, feed_dir)
    store.write("bronze", "diagnostics_clean", clean)
    store.write("bronze", "diagnostics_quarantine", quarantined)
    return store.read("bronze", "diagnostics_quarantine")


# -- silver ------------------------------------------------------------------


def cluster_flags(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Bronze clusters with 0/1 running and error flags."""
    return S.cluster_flags(bronze_clusters.plan(spark, feed_dir, as_of))


def cluster_age(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Bronze clusters with their lifetime in hours."""
    return S.cluster_age(bronze_clusters.plan(spark, feed_dir, as_of))


def _clusters_and_counters(spark: SparkSession, feed_dir: str, as_of: AsOf) -> tuple[DataFrame, DataFrame]:
    """Bronze clusters and their start counters; no counters where no diagnostic log is landed."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    log = feeds.read_optional("diagnostics")
    log = feed_io.empty_feed(spark, "diagnostics") if log is None else log
    return B.clusters(feeds.read("cluster_feed"), cfg), D.monitor_clusters(B.diagnostics_scan(log, cfg))


@_stored("silver", "infra_health")
def silver_infra_health(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clusters joined to their monitor counters per resource (silver infra_health)."""
    return S.infra_health(*_clusters_and_counters(spark, feed_dir, as_of))


def silver_infra_health_per_cluster(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clusters joined to monitor counters summed per cluster."""
    return S.infra_health_per_cluster(*_clusters_and_counters(spark, feed_dir, as_of))


def job_runs_enriched(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Bronze job runs with duration in minutes and a failure flag."""
    return S.job_runs_enriched(bronze_job_runs.plan(spark, feed_dir, as_of))


@_stored("silver", "pipeline_health")
def silver_job_health(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Enriched runs joined to job definitions (silver pipeline_health)."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return S.job_health(B.job_runs(feeds.read("run_feed"), cfg), B.job_definitions(feeds.read("job_feed"), cfg))


@_stored("silver", "dlt_health")
def silver_dlt_health(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Managed pipelines with an active flag (silver dlt_health)."""
    cfg = resolve_config(spark, as_of)
    return S.dlt_health(bronze_dlt_listing.plan(spark, feed_dir, cfg.as_of), cfg)


@_stored("silver", "query_history")
def silver_query_history(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Statements with execution time and a slow flag (silver query_history)."""
    cfg = resolve_config(spark, as_of)
    return S.query_history(bronze_sql_query_history.plan(spark, feed_dir, cfg.as_of), cfg)


@_stored("silver", "table_accessibility")
def silver_table_accessibility(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Base tables with row count and last access (silver table_accessibility)."""
    return S.table_accessibility(bronze_table_metadata.plan(spark, feed_dir, as_of))


# -- views and gold ----------------------------------------------------------


def infra_health_view(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per cluster row: monitor attempts, successes, success rate and age."""
    return _published(spark, feed_dir, as_of, "infra_health_view", silver_infra_health)


def job_health_view(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per run row: the job's total runs, failed runs and mean duration."""
    return _published(spark, feed_dir, as_of, "pipeline_health_view", silver_job_health)


def data_product_health_view(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Base tables labelled stale or active by last access."""
    return _published(spark, feed_dir, as_of, "data_product_health_view", silver_table_accessibility)


@_stored("gold", "infra_metrics")
def gold_infra_metrics(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """One row: start success rate, start failures, mean cluster age, clusters in error."""
    return G.infra_metrics(silver_infra_health.plan(spark, feed_dir, as_of))


def gold_infra_metrics_per_cluster(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """The infrastructure summary over counters summed per cluster."""
    return G.infra_metrics(silver_infra_health_per_cluster(spark, feed_dir, as_of))


@_stored("gold", "pipeline_metrics")
def gold_job_metrics(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job and name: runs, successes, failures and mean duration (gold pipeline_metrics)."""
    return G.job_metrics(silver_job_health.plan(spark, feed_dir, as_of))


@_stored("gold", "dlt_metrics")
def gold_dlt_metrics(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per managed pipeline: listed count and active count (gold dlt_metrics)."""
    return G.dlt_metrics(silver_dlt_health.plan(spark, feed_dir, as_of))


@_stored("gold", "data_product_metrics")
def gold_data_product_metrics(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per catalog: base tables and stale base tables (gold data_product_metrics)."""
    cfg = resolve_config(spark, as_of)
    return G.data_product_metrics(silver_table_accessibility.plan(spark, feed_dir, cfg.as_of), cfg)


@_stored("gold", "query_performance_metrics")
def gold_query_performance_metrics(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """One row: mean execution time, slow statements, statements."""
    cfg = resolve_config(spark, as_of)
    return G.query_performance_metrics(silver_query_history.plan(spark, feed_dir, cfg.as_of), cfg)


# -- jobs and served tables ----------------------------------------------------


def _refresh(
    spark: SparkSession, feed_dir: str, as_of: AsOf, groups, tables=None
) -> tuple[TableStore, RunConfig, list]:
    cfg, feeds = _setup(spark, feed_dir, as_of)
    store = store_for(spark, feed_dir)
    results = R.refresh_bronze(store, R.default_sources(feeds, groups), cfg, tables=tables)
    return store, cfg, results


# Bronze tables the silver layer is built from.
SILVER_SOURCES = sorted({t for inputs in R.SILVER_INPUTS.values() for t in inputs})


def refresh_bronze(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Refresh all bronze tables (nine, or twelve with a diagnostic log); rows written per table."""
    _, _, results = _refresh(spark, feed_dir, as_of, ("api", "system", "diagnostics"))
    return results_frame(spark, results)


def refresh_bronze_api(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Refresh the five bronze tables of the platform listings; rows written per table."""
    _, _, results = _refresh(spark, feed_dir, as_of, ("api",))
    return results_frame(spark, results)


def refresh_bronze_system(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Refresh the four bronze tables of system history and inventories; rows written per table."""
    _, _, results = _refresh(spark, feed_dir, as_of, ("system",))
    return results_frame(spark, results)


def refresh_bronze_diagnostics(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Refresh the three bronze summaries of the diagnostic log; rows written per table."""
    _, _, results = _refresh(spark, feed_dir, as_of, ("diagnostics",))
    return results_frame(spark, results)


def refresh_silver(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Refresh the bronze tables silver reads, then rebuild silver; rows written per silver table."""
    store, cfg, bronze = _refresh(spark, feed_dir, as_of, ("api", "system", "diagnostics"), SILVER_SOURCES)
    return results_frame(spark, R.refresh_silver(store, cfg, monitored=R.has_monitoring(bronze)))


def refresh_gold(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Refresh the bronze and silver tables gold is built from, then gold; rows written per gold table."""
    store, cfg, bronze = _refresh(spark, feed_dir, as_of, ("api", "system", "diagnostics"), SILVER_SOURCES)
    R.refresh_silver(store, cfg, monitored=R.has_monitoring(bronze))
    return results_frame(spark, R.refresh_gold(store, cfg))


def refresh_all(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Bronze, silver and gold in order with one as_of; rows written per layer and table."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    store = store_for(spark, feed_dir)
    results = R.refresh_all(store, R.default_sources(feeds), cfg)
    return results_frame(spark, results, with_layer=True)


def refresh_custom_settings(
    spark: SparkSession,
    feed_dir: str,
    as_of: AsOf = None,
    lookback_days: int = 7,
    slow_ms: int = 10_000,
    stale_days: int = 30,
    per_cluster: bool = True,
) -> DataFrame:
    """A whole refresh with the caller's settings, in tables of its own; one row of the figures it stored."""
    cfg = resolve_config(
        spark, as_of, lookback_days=lookback_days, slow_ms=slow_ms, stale_days=stale_days, per_cluster=per_cluster
    )
    store = TableStore(spark, f"{store_for(spark, feed_dir).namespace}_custom")
    R.refresh_all(store, R.default_sources(FeedSource(spark, feed_dir)), cfg)
    tables = ("infra_metrics", "pipeline_metrics", "data_product_metrics", "query_performance_metrics")
    return G.headline_figures(*[store.read("gold", table) for table in tables])


def platform_health_history(
    spark: SparkSession, feed_dir: str, as_of: AsOf = None, days: Collection[date] | None = None
) -> DataFrame:
    """Compute the health of each day in the feeds, or of ``days`` only, and return the whole stored history."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    store = store_for(spark, feed_dir)
    history = DailyTable(spark, f"{store.location('gold')}/platform_health_history", "health_date")
    history.write(
        HI.daily_health(
            B.job_runs(feeds.read("run_feed"), cfg), feeds.read("query_log"), feeds.read("diagnostics"), cfg, days
        )
    )
    return history.read()


def _served(spark: SparkSession, feed_dir: str, as_of: AsOf, table: str) -> DataFrame:
    """Gold ``table`` as stored for ``as_of``; where no run has stored it yet, it is refreshed first."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    store = store_for(spark, feed_dir)
    stored = store.read_as_of("gold", table, cfg.as_of)
    if stored is not None:
        return stored
    R.refresh_all(store, R.default_sources(feeds), cfg, gold_tables=[table])
    return store.read("gold", table)


def dashboard_infra(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Infrastructure tab: the stored gold infra_metrics row."""
    return _served(spark, feed_dir, as_of, "infra_metrics")


def dashboard_jobs(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Job tab: stored per-job metrics, most failures first."""
    return V.dashboard_jobs(_served(spark, feed_dir, as_of, "pipeline_metrics"))


def dashboard_data_product(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Data product tab: stored table and stale-table counts per catalog."""
    return V.dashboard_data_product(_served(spark, feed_dir, as_of, "data_product_metrics"))


def dashboard_query_performance(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Query performance tab: the stored one-row statement summary."""
    return V.dashboard_query_performance(_served(spark, feed_dir, as_of, "query_performance_metrics"))


def publish_views(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Refresh the silver tables (and the bronze they read), publish the three views; rows per view."""
    store, cfg, bronze = _refresh(spark, feed_dir, as_of, ("api", "system", "diagnostics"), SILVER_SOURCES)
    R.refresh_silver(store, cfg, monitored=R.has_monitoring(bronze))
    counts = R.publish_views(store, cfg)
    return spark.createDataFrame(list(counts.items()), "view_name string, row_count bigint")


# -- analyses ------------------------------------------------------------------


def feed_quality_report(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Rule violations per raw feed and rule, zero counts included."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return Q.feed_quality_report(
        feeds.read("cluster_feed"),
        feeds.read("run_feed"),
        feeds.read("job_feed"),
        feeds.read("query_log"),
        feeds.read("diagnostics"),
    )


def dedupe_job_runs(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each run's latest known listing state."""
    return RU.latest_run_state(bronze_job_runs.plan(spark, feed_dir, as_of))


def run_source_reconciliation(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per run id: rows in the run listing and in the job log, and where it appears."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return RU.run_reconciliation(feeds.read("run_feed"), feeds.read("job_log"))


def cluster_source_reconciliation(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per cluster id: rows in the cluster listing and in the inventory, and where it appears."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return CL.cluster_reconciliation(feeds.read("cluster_feed"), feeds.read("cluster_inventory"))


def orphan_job_runs(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Runs of job ids missing from the job definitions, per job id."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return RU.orphan_runs(bronze_job_runs.plan(spark, feed_dir, as_of), feeds.read("job_feed"))


def daily_job_run_summary(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job and UTC day: runs, successes, failures and mean duration."""
    return RU.daily_run_summary(job_runs_enriched(spark, feed_dir, as_of))


def job_failure_streaks(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job: longest and current streak of consecutive failed runs."""
    return RU.failure_streaks(bronze_job_runs.plan(spark, feed_dir, as_of))


def job_recovery_time(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job: failures followed by a success, and the mean and longest wait."""
    return RU.recovery_times(bronze_job_runs.plan(spark, feed_dir, as_of))


def job_concurrency_peak(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job: the most runs running at once and when that first happened."""
    cfg = resolve_config(spark, as_of)
    return RU.concurrency_peak(bronze_job_runs.plan(spark, feed_dir, cfg.as_of), cfg)


def duration_outlier_runs(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Runs more than three standard deviations slower than their job's mean."""
    return RU.duration_outliers(bronze_job_runs.plan(spark, feed_dir, as_of))


def approx_job_duration_percentiles(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job: approximate p50, p90 and p99 run duration in minutes."""
    return RU.duration_percentiles(bronze_job_runs.plan(spark, feed_dir, as_of))


def job_definition_latest(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """One row per job id with listings, setting variants and a conflict flag."""
    return RU.latest_definitions(bronze_job_definitions.plan(spark, feed_dir, as_of))


def cluster_config_drift(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Clusters whose configuration in the listing disagrees with the system inventory."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return CL.config_drift(feeds.read("cluster_feed"), feeds.read("cluster_inventory"))


def cluster_autotermination_audit(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per creator: running clusters without auto-termination or with an idle limit over two hours."""
    return CL.autotermination_audit(bronze_clusters.plan(spark, feed_dir, as_of))


def run_state_crosswalk(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Runs in both the listing and the job log, per pair of listing state and log state."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return RU.state_crosswalk(feeds.read("run_feed"), feeds.read("job_log"))


def cluster_runtime_summary(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per runtime version: clusters, running, in error and mean age."""
    return CL.runtime_summary(bronze_clusters.plan(spark, feed_dir, as_of))


def cluster_idle_time(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per cluster: hours up, and how many of them, in hours and worker hours, no task used."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return CU.idle_time(feeds.read("cluster_event_log"), feeds.read("task_feed"), cfg)


def task_failure_causes(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job and task: runs, failures, and failed runs that the task caused."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return TF.failure_causes(feeds.read("run_feed"), feeds.read("task_feed"))


def failures_from_cluster_loss(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job: failed task attempts, and those that ended because their cluster went away."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return TF.failures_from_cluster_loss(feeds.read("run_feed"), feeds.read("task_feed"), feeds.read("cluster_event_log"))


def job_schedule_drift(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per job and UTC day: scheduled starts, late ones, and their delay against the cron schedule."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return SC.schedule_drift(B.job_runs(feeds.read("run_feed"), cfg), feeds.read("job_feed"))


def failure_reasons(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Error messages of jobs and statements grouped into recurring reasons."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return TX.failure_reasons(feeds.read("job_log"), feeds.read("query_log"))


def query_shape_cost(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Statements that differ only in values, comments, case or spacing, with their summed duration."""
    cfg = resolve_config(spark, as_of)
    return TX.query_shape_cost(bronze_sql_query_history.plan(spark, feed_dir, cfg.as_of), cfg)


def slow_queries_by_warehouse(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per warehouse: statements, slow statements, mean and longest time, and its name."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return ST.slow_queries_by_warehouse(
        silver_query_history.plan(spark, feed_dir, cfg.as_of), feeds.read("warehouse_feed"), cfg
    )


def top_slow_query_users(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """The ten users with the most slow statements."""
    cfg = resolve_config(spark, as_of)
    return ST.top_slow_users(silver_query_history.plan(spark, feed_dir, cfg.as_of), cfg)


def query_errors_by_statement_type(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per statement type: statements, failed statements and failure share."""
    return ST.errors_by_statement_type(silver_query_history.plan(spark, feed_dir, as_of))


def user_query_sessions(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sessions per user, split by more than thirty idle minutes."""
    _, feeds = _setup(spark, feed_dir, as_of)
    return ST.user_sessions(feeds.read("query_log"))


def warehouse_concurrency_peak(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per warehouse and UTC day: peak running statements, when, and the warehouse's cluster limit."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return ST.warehouse_concurrency_peak(
        bronze_sql_query_history.plan(spark, feed_dir, cfg.as_of), feeds.read("warehouse_feed")
    )


def warehouse_hourly_load(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per warehouse and UTC hour: statements, summed duration, slow statements."""
    cfg = resolve_config(spark, as_of)
    return ST.warehouse_hourly_load(bronze_sql_query_history.plan(spark, feed_dir, cfg.as_of), cfg)


def approx_query_latency_percentiles(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per warehouse: approximate p50, p90 and p99 execution time."""
    return ST.latency_percentiles(silver_query_history.plan(spark, feed_dir, as_of))


def approx_distinct_users_per_warehouse(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per warehouse and UTC day: statements and approximate distinct users."""
    return ST.distinct_users_per_warehouse(bronze_sql_query_history.plan(spark, feed_dir, as_of))


def stale_tables_by_schema(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per catalog and schema: base tables, stale ones and bytes held by stale ones."""
    cfg = resolve_config(spark, as_of)
    return TB.stale_by_schema(bronze_table_metadata.plan(spark, feed_dir, cfg.as_of), cfg)


def largest_stale_tables(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """The hundred largest stale base tables with whole days idle."""
    cfg = resolve_config(spark, as_of)
    return TB.largest_stale(bronze_table_metadata.plan(spark, feed_dir, cfg.as_of), cfg)


# -- continuous jobs -------------------------------------------------------------


def _one_off_places(spark: SparkSession, feed_dir: str, job: str, own_table: bool = False):
    token = uuid.uuid4().hex
    places = SJ.stream_places(spark, store_for(spark, feed_dir).namespace, job, run_token=token)
    if own_table:
        places = SJ.StreamPlaces(places.checkpoint, f"{places.table}/runs/{token}")
    return places


def _run_stream(spark: SparkSession, feed_dir: str, job: str, result: DataFrame) -> DataFrame:
    """Run a continuous summary once over everything landed, with a checkpoint of its own."""
    places = _one_off_places(spark, feed_dir, job)
    SJ.run_complete(result, places)
    SJ.remove_checkpoint(spark, places)
    return SJ.read_published(spark, places, result.schema)


def stream_monitor_clusters(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Process the landed diagnostic records as a stream; return the published cluster summary."""
    stream = SJ.read_feed_stream(spark, feed_dir, "diagnostics")
    return _run_stream(spark, feed_dir, "monitor_clusters", SJ.monitor_clusters_stream(stream))


def stream_hourly_cluster_startup(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Process the landed diagnostic records as a stream; return the hourly start counts."""
    stream = SJ.read_feed_stream(spark, feed_dir, "diagnostics")
    return _run_stream(spark, feed_dir, "hourly_cluster_startup", SJ.hourly_cluster_startup_stream(stream))


def stream_query_performance(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Process the landed statements as a stream; return the running one-row summary."""
    cfg = resolve_config(spark, as_of)
    stream = SJ.read_feed_stream(spark, feed_dir, "query_log")
    return _run_stream(spark, feed_dir, "query_performance", SJ.query_performance_stream(stream, cfg))


def stream_job_metrics(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Process the landed run listing as a stream; return the per-job metrics."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    stream = SJ.read_feed_stream(spark, feed_dir, "run_feed")
    result = SJ.job_metrics_stream(stream, feeds.read("job_feed"), cfg)
    return _run_stream(spark, feed_dir, "job_metrics", result)


def stream_diagnostics_landing(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Land the diagnostic records into a bronze table exactly once; return the landed table."""
    places = _one_off_places(spark, feed_dir, "diagnostics_landing", own_table=True)
    stream = SJ.read_feed_stream(spark, feed_dir, "diagnostics")
    SJ.land(stream, places)
    SJ.remove_checkpoint(spark, places)
    return SJ.read_published(spark, places, stream.schema)


# -- forecasts and write options ---------------------------------------------------


def run_failure_forecast(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Failure probability of the runs of the last week, learned from the runs before it."""
    cfg = resolve_config(spark, as_of)
    return FC.failure_forecast(
        bronze_job_runs.plan(spark, feed_dir, cfg.as_of), bronze_job_definitions.plan(spark, feed_dir, cfg.as_of), cfg
    )


def warehouse_load_forecast(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Expected statements per warehouse for each hour of the day after as_of's history."""
    cfg, feeds = _setup(spark, feed_dir, as_of)
    return FC.hourly_load_forecast(feeds.read("query_log"), feeds.read("warehouse_feed"), cfg)


def sink_skip_empty(spark: SparkSession, feed_dir: str, as_of: AsOf = None) -> DataFrame:
    """Refresh the listing tables with the skip-empty option; report what was written or kept.

    A listing that returns no rows leaves its stored table as it was instead of
    replacing it with an empty one.
    """
    cfg, feeds = _setup(spark, feed_dir, as_of)
    store = store_for(spark, feed_dir)
    results = R.refresh_bronze(store, [R.api_listings(feeds)], cfg, skip_empty=True)
    return spark.createDataFrame(
        [(r.table_name, r.rows_written, "kept" if r.skipped else "written") for r in results],
        "table_name string, rows_written bigint, action string",
    )
