"""End-to-end refresh jobs: bronze from feeds, silver from bronze, gold from silver.

The layers share only stored tables.  Every table is replaced whole, every
cutoff and ``ingestion_ts`` comes from one ``RunConfig``, and each job builds
and analyses all of its outputs before the first write, so a job either fails
before writing or writes a complete, consistent set.  Rerunning with the same
``as_of`` rewrites identical tables, which makes a stopped refresh restartable
by simply running it again.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Union

from pyspark.sql import DataFrame

from opsvital.config import RunConfig
from opsvital.operators import bronze as B
from opsvital.operators import diagnostics as D
from opsvital.operators import gold as G
from opsvital.operators import silver as S
from opsvital.operators import views as V
from opsvital.sources.feeds import FeedSource, empty_feed
from opsvital.sources.store import RunLedger, TableStore, WriteResult

# A bronze source: given the run settings, the bronze tables it provides.
BronzeSource = Callable[[RunConfig], dict[str, DataFrame]]


def api_listings(feeds: FeedSource) -> BronzeSource:
    """The five bronze tables that come from the platform listings."""

    def tables(cfg: RunConfig) -> dict[str, DataFrame]:
        return {
            "clusters": B.clusters(feeds.read("cluster_feed"), cfg),
            "job_runs": B.job_runs(feeds.read("run_feed"), cfg),
            "pipelines": B.job_definitions(feeds.read("job_feed"), cfg),
            "dlt_pipelines": B.dlt_pipelines(feeds.read("pipeline_feed"), cfg),
            "sql_warehouses": B.sql_warehouses(feeds.read("warehouse_feed"), cfg),
        }

    return tables


def system_tables(feeds: FeedSource) -> BronzeSource:
    """The four bronze tables that come from system history and inventories."""

    def tables(cfg: RunConfig) -> dict[str, DataFrame]:
        return {
            "sql_query_history": B.sql_query_history(feeds.read("query_log"), cfg),
            "job_history": B.job_history(feeds.read("job_log"), cfg),
            "cluster_metadata": B.cluster_metadata(feeds.read("cluster_inventory"), cfg),
            "table_metadata": B.table_metadata(feeds.read("table_inventory"), cfg),
        }

    return tables


def diagnostic_summaries(feeds: FeedSource) -> BronzeSource:
    """The three bronze summaries of the diagnostic log; none when the log is not landed.

    Each summary scans the log for its own category with the lookback applied,
    so both filters are pushed into the scan.
    """

    def tables(cfg: RunConfig) -> dict[str, DataFrame]:
        log = feeds.read_optional("diagnostics")
        if log is None:
            return {}
        scan = B.diagnostics_scan(log, cfg)
        return {
            "monitor_clusters": D.monitor_clusters(scan),
            "monitor_storage": D.monitor_storage(scan),
            "monitor_workspace": D.monitor_workspace(scan),
        }

    return tables


SourceGroups = Union[FeedSource, Iterable[BronzeSource]]


def default_sources(feeds: FeedSource, groups: Iterable[str] = ("api", "system", "diagnostics")) -> list[BronzeSource]:
    makers = {"api": api_listings, "system": system_tables, "diagnostics": diagnostic_summaries}
    return [makers[g](feeds) for g in groups]


# Stored inputs of each silver and gold table.
SILVER_INPUTS: dict[str, tuple[str, ...]] = {
    "infra_health": ("clusters", "monitor_clusters"),
    "pipeline_health": ("job_runs", "pipelines"),
    "dlt_health": ("dlt_pipelines",),
    "query_history": ("sql_query_history",),
    "table_accessibility": ("table_metadata",),
}
GOLD_INPUTS: dict[str, tuple[str, ...]] = {
    "infra_metrics": ("infra_health",),
    "pipeline_metrics": ("pipeline_health",),
    "dlt_metrics": ("dlt_health",),
    "data_product_metrics": ("table_accessibility",),
    "query_performance_metrics": ("query_history",),
}

# Independent tables of one layer are written as concurrent Spark jobs, so
# small tables do not leave the cluster idle while they run one by one.
DEFAULT_PARALLEL_WRITES = 4


def _resolve_all(frames: dict[str, DataFrame]) -> None:
    """Analyse every output before anything is written; refuse duplicate column names."""
    for name, df in frames.items():
        columns = [f.name.lower() for f in df.schema.fields]
        if len(columns) != len(set(columns)):
            raise ValueError(f"table {name} has duplicate column names: {df.columns}")


def _write_all(
    store: TableStore,
    layer: str,
    frames: dict[str, DataFrame],
    skip_empty: bool,
    parallel: int,
    resume: "Resume | None",
    cfg: RunConfig,
) -> list[WriteResult]:
    _resolve_all(frames)
    store.ensure_layers([layer])

    def write(name: str, df: DataFrame) -> WriteResult:
        if resume is not None and resume.can_reuse(layer, name):
            return resume.reused(layer, name)
        result = store.write(layer, name, df, skip_empty=skip_empty, as_of=cfg.as_of)
        if resume is not None:
            resume.done(result)
        return result

    if parallel <= 1 or len(frames) <= 1:
        return [write(name, df) for name, df in frames.items()]
    with ThreadPoolExecutor(max_workers=min(parallel, len(frames))) as pool:
        futures = {name: pool.submit(write, name, df) for name, df in frames.items()}
        return [futures[name].result() for name in frames]


class Resume:
    """Resumption state of one refresh: what an earlier run with the same as_of finished.

    A table is reused only if the ledger has it, it is still stored, and none
    of the tables it is built from was rewritten in this run.
    """

    def __init__(self, store: TableStore, cfg: RunConfig):
        self.store = store
        self.cfg = cfg
        self.ledger = RunLedger(store)
        self.previous = self.ledger.finished(cfg.as_of)
        self.rewritten: set[tuple[str, str]] = set()
        self._lock = threading.Lock()

    def _inputs(self, layer: str, table: str) -> set[tuple[str, str]]:
        if layer == "silver":
            return {("bronze", t) for t in SILVER_INPUTS.get(table, ())}
        if layer == "gold":
            return {("silver", t) for t in GOLD_INPUTS.get(table, ())}
        return set()

    def can_reuse(self, layer: str, table: str) -> bool:
        with self._lock:
            stale_inputs = self._inputs(layer, table) & self.rewritten
        return (layer, table) in self.previous and not stale_inputs and self.store.exists(layer, table)

    def reused(self, layer: str, table: str) -> WriteResult:
        return WriteResult(layer, table, self.previous[(layer, table)], reused=True)

    def done(self, result: WriteResult) -> None:
        if result.skipped:
            return
        with self._lock:
            self.rewritten.add((result.layer, result.table_name))
        self.ledger.record(self.cfg.as_of, result)


def _select(frames: dict[str, DataFrame], tables: Iterable[str] | None) -> dict[str, DataFrame]:
    if tables is None:
        return frames
    wanted = set(tables)
    return {name: df for name, df in frames.items() if name in wanted}


def refresh_bronze(
    store: TableStore,
    sources: Iterable[BronzeSource],
    cfg: RunConfig,
    skip_empty: bool = False,
    tables: Iterable[str] | None = None,
    parallel: int = DEFAULT_PARALLEL_WRITES,
    resume: Resume | None = None,
) -> list[WriteResult]:
    """Write the bronze tables of every source (or only ``tables``); other bronze tables are untouched."""
    frames: dict[str, DataFrame] = {}
    for source in sources:
        frames.update(source(cfg))
    return _write_all(store, "bronze", _select(frames, tables), skip_empty, parallel, resume, cfg)


def _silver_builders(store: TableStore, cfg: RunConfig, monitored: bool) -> dict[str, Callable[[], DataFrame]]:
    def read(table: str) -> DataFrame:
        return store.read("bronze", table)

    def monitor() -> DataFrame:
        if monitored and store.exists("bronze", "monitor_clusters"):
            return read("monitor_clusters")
        return D.monitor_clusters(empty_feed(store.spark, "diagnostics"))

    infra_health = S.infra_health_per_cluster if cfg.per_cluster else S.infra_health
    return {
        "infra_health": lambda: infra_health(read("clusters"), monitor()),
        "pipeline_health": lambda: S.job_health(read("job_runs"), read("pipelines")),
        "dlt_health": lambda: S.dlt_health(read("dlt_pipelines"), cfg),
        "query_history": lambda: S.query_history(read("sql_query_history"), cfg),
        "table_accessibility": lambda: S.table_accessibility(read("table_metadata")),
    }


def silver_frames(
    store: TableStore, cfg: RunConfig, tables: Iterable[str] | None = None, monitored: bool = True
) -> dict[str, DataFrame]:
    """Silver tables as lazy plans over the stored bronze tables (all five, or ``tables``).

    A missing bronze ``monitor_clusters`` (no diagnostic log) reads as empty,
    which gives NULL counters; so does a stored one unless ``monitored``.
    """
    builders = _silver_builders(store, cfg, monitored)
    names = list(builders) if tables is None else [t for t in builders if t in set(tables)]
    return {name: builders[name]() for name in names}


def refresh_silver(
    store: TableStore,
    cfg: RunConfig,
    tables: Iterable[str] | None = None,
    parallel: int = DEFAULT_PARALLEL_WRITES,
    resume: Resume | None = None,
    monitored: bool = True,
) -> list[WriteResult]:
    """Rebuild the silver tables from stored bronze tables (``monitored``: with a diagnostic log)."""
    return _write_all(store, "silver", silver_frames(store, cfg, tables, monitored), False, parallel, resume, cfg)


def gold_frames(store: TableStore, cfg: RunConfig, tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Gold tables as lazy plans over the stored silver tables (all five, or ``tables``)."""

    def read(table: str) -> DataFrame:
        return store.read("silver", table)

    builders = {
        "infra_metrics": lambda: G.infra_metrics(read("infra_health")),
        "pipeline_metrics": lambda: G.job_metrics(read("pipeline_health")),
        "dlt_metrics": lambda: G.dlt_metrics(read("dlt_health")),
        "data_product_metrics": lambda: G.data_product_metrics(read("table_accessibility"), cfg),
        "query_performance_metrics": lambda: G.query_performance_metrics(read("query_history"), cfg),
    }
    names = list(builders) if tables is None else [t for t in builders if t in set(tables)]
    return {name: builders[name]() for name in names}


def refresh_gold(
    store: TableStore,
    cfg: RunConfig,
    tables: Iterable[str] | None = None,
    parallel: int = DEFAULT_PARALLEL_WRITES,
    resume: Resume | None = None,
) -> list[WriteResult]:
    """Rebuild the gold metric tables from stored silver tables."""
    return _write_all(store, "gold", gold_frames(store, cfg, tables), False, parallel, resume, cfg)


def has_monitoring(results: Iterable[WriteResult]) -> bool:
    """Whether a bronze refresh had a diagnostic log to summarise."""
    return any(r.table_name == "monitor_clusters" for r in results)


def refresh_all(
    store: TableStore,
    sources: Iterable[BronzeSource],
    cfg: RunConfig,
    gold_tables: Iterable[str] | None = None,
    parallel: int = DEFAULT_PARALLEL_WRITES,
    resume: bool = False,
) -> list[WriteResult]:
    """Bronze, silver and gold in order with one ``as_of``.

    With ``gold_tables`` only those gold tables and the silver and bronze
    tables they are built from are refreshed.  Rerunning after a stop
    rewrites every table and reproduces an uninterrupted run.  With
    ``resume`` the run also keeps a ledger and skips tables that an earlier,
    interrupted run with the same ``as_of`` already finished (and whose
    inputs were not rewritten since); use it only when the landed feeds have
    not changed in between.
    """
    store.ensure_layers()
    sources = list(sources)
    state = Resume(store, cfg) if resume else None
    if gold_tables is None:
        gold, silver, bronze = None, None, None
    else:
        gold = list(gold_tables)
        silver = sorted({t for g in gold for t in GOLD_INPUTS[g]})
        bronze = sorted({t for s in silver for t in SILVER_INPUTS[s]})
    results = refresh_bronze(store, sources, cfg, tables=bronze, parallel=parallel, resume=state)
    # Without a diagnostic log in this run, summaries of an earlier one do not count.
    results += refresh_silver(
        store, cfg, tables=silver, parallel=parallel, resume=state, monitored=has_monitoring(results)
    )
    return results + refresh_gold(store, cfg, tables=gold, parallel=parallel, resume=state)


# Published views: name -> (template, silver source table).
VIEWS = {
    "infra_health_view": (V.INFRA_HEALTH_VIEW, "infra_health"),
    "pipeline_health_view": (V.JOB_HEALTH_VIEW, "pipeline_health"),
    "data_product_health_view": (V.DATA_PRODUCT_HEALTH_VIEW, "table_accessibility"),
}


def publish_views(
    store: TableStore, cfg: RunConfig, live_clock: bool = False, views: Iterable[str] = tuple(VIEWS)
) -> dict[str, int]:
    """Create or replace the three silver views over the stored silver tables; rows per view.

    Staleness is judged at the run's ``as_of``, or with ``live_clock`` at the
    time each query reads the view.
    """
    counts = {}
    for view in views:
        template, table = VIEWS[view]
        body = V.view_sql(template, store.qualified("silver", table), cfg, live_clock=live_clock)
        store.publish_view("silver", view, body)
        counts[view] = store.read("silver", view).count()
    return counts
