"""Hand-sized golden case: NULLs, window boundaries, orphans and fan-out, checked by hand."""

from __future__ import annotations

import pytest

from opsvital.config import RunConfig
from opsvital.operators import bronze as B
from opsvital.operators import diagnostics as D
from opsvital.operators import gold as G
from opsvital.operators import silver as S
from tests.builders import AS_OF, CUT, HOUR_BEFORE, MS, STALE, T0_MS, feed, run_state

CFG = RunConfig(as_of=AS_OF)
HOUR_MS = 3_600_000


@pytest.fixture(scope="module")
def clusters(spark):
    rows = [
        {"cluster_id": "a", "state": "ERROR", "start_time": T0_MS, "terminated_time": T0_MS + 2 * HOUR_MS},
        {"cluster_id": "b", "state": "TERMINATED", "start_time": T0_MS, "terminated_time": T0_MS + 5 * HOUR_MS},
        {"cluster_id": "c", "state": "RUNNING", "start_time": T0_MS, "terminated_time": None},
        {"cluster_id": "d", "state": "PENDING", "start_time": T0_MS, "terminated_time": 0},
    ]
    return B.clusters(feed(spark, "cluster_feed", rows), CFG)


@pytest.fixture(scope="module")
def scan(spark):
    def rec(category, status, resource, props, at=HOUR_BEFORE):
        return {"TimeGenerated": at, "Category": category, "Status_s": status, "_ResourceId": resource, "properties_s": props}

    rows = [
        rec("Clusters", "Succeeded", "r1", '{"ClusterId": "a"}'),
        rec("Clusters", "Failed", "r1", '{"ClusterId": "a"}'),
        rec("Clusters", "Failed", "r2", '{"ClusterId": "a"}'),
        rec("Clusters", "Succeeded", "r1", '{"ClusterId": "b"}', CUT),
        rec("Clusters", "InProgress", "r1", '{"ClusterId": "b"}'),
        rec("Clusters", "Failed", "r1", '{"ClusterId": "b"}', CUT - MS),
        rec("Clusters", "Failed", "r1", '{"ClusterId": "zz"}'),
        # Deliberately truncated JSON, made up for this test.
        rec("Clusters", "Failed", "r1", '{"ClusterId": "a'),
        rec("Storage", "Failed", "r1", '{"storage_account_name": "sa"}'),
        rec("Storage", "Succeeded", "r1", '{"storage_account_name": "sa"}'),
        rec("Workspace", "Unavailable", "r1", "{}"),
        rec("Workspace", "Failed", "r1", "{}"),
    ]
    return B.diagnostics_scan(feed(spark, "diagnostics", rows), CFG)


def test_monitor_clusters(scan):
    rows = D.monitor_clusters(scan).collect()
    assert len(rows) == 5
    assert sum(r.ClusterId is None for r in rows) == 1
    assert sum(r.startup_attempts for r in rows) == 7
    assert sum(r.startup_success for r in rows) == 2
    assert sum(r.startup_failures for r in rows) == 4


def test_storage_and_workspace(scan):
    (storage,) = D.monitor_storage(scan).collect()
    assert (storage.StorageAccount, storage.connectivity_attempts, storage.connectivity_errors) == ("sa", 2, 1)
    (ws,) = D.monitor_workspace(scan).collect()
    assert (ws.uptime_checks, ws.downtime_events) == (2, 1)


def test_infra_health_and_metrics(clusters, scan):
    health = S.infra_health(clusters, D.monitor_clusters(scan))
    assert health.count() == 5
    (m,) = G.infra_metrics(health).collect()
    assert m.cluster_startup_success_rate == pytest.approx(0.4)
    assert m.cluster_startup_failure_count == 2
    assert m.avg_cluster_age_hours == pytest.approx(3.0)
    assert m.cluster_error_count == 2


def test_infra_metrics_per_cluster(clusters, scan):
    health = S.infra_health_per_cluster(clusters, D.monitor_clusters(scan))
    assert health.count() == 4
    (m,) = G.infra_metrics(health).collect()
    assert m.cluster_startup_success_rate == pytest.approx(0.4)
    assert m.cluster_startup_failure_count == 2
    assert m.avg_cluster_age_hours == pytest.approx(3.5)
    assert m.cluster_error_count == 1


def test_job_metrics(spark):
    minute = 60_000
    runs = [
        {"run_id": 1, "job_id": 1, "state": run_state("SUCCESS"), "start_time": T0_MS, "end_time": T0_MS + 1 * minute},
        {"run_id": 2, "job_id": 1, "state": run_state("FAILED"), "start_time": T0_MS, "end_time": T0_MS + 3 * minute},
        {"run_id": 3, "job_id": 1, "state": run_state("CANCELED"), "start_time": T0_MS, "end_time": T0_MS + 5 * minute},
        {"run_id": 4, "job_id": 1, "state": run_state(None, "RUNNING"), "start_time": T0_MS, "end_time": 0},
        {"run_id": 5, "job_id": 2, "state": run_state("FAILED"), "start_time": T0_MS, "end_time": T0_MS + 90_000},
    ]
    jobs = [{"job_id": 1, "settings": {"name": "load"}}, {"job_id": 3, "settings": {"name": "idle"}}]
    health = S.job_health(B.job_runs(feed(spark, "run_feed", runs), CFG), B.job_definitions(feed(spark, "job_feed", jobs), CFG))
    got = {tuple(r) for r in G.job_metrics(health).collect()}
    assert got == {(1, "load", 4, 1, 1, 3.0), (2, None, 1, 0, 1, 1.5)}


def test_dlt_metrics(spark):
    rows = [{"pipeline_id": "p1", "state": "ACTIVE"}, {"pipeline_id": "p2", "state": "IDLE"}, {"pipeline_id": "p3"}]
    metrics = G.dlt_metrics(S.dlt_health(B.dlt_pipelines(feed(spark, "pipeline_feed", rows), CFG), CFG)).collect()
    assert len(metrics) == 3
    assert sum(r.active_dlt_pipelines for r in metrics) == 1


def test_data_product_metrics(spark):
    rows = [
        {"catalog_name": "m", "schema_name": "s", "table_name": "t1", "table_type": "BASE TABLE", "last_access_time": STALE},
        {"catalog_name": "m", "schema_name": "s", "table_name": "t2", "table_type": "BASE TABLE", "last_access_time": STALE - MS},
        {"catalog_name": "m", "schema_name": "s", "table_name": "t3", "table_type": "BASE TABLE"},
        {"catalog_name": "m", "schema_name": "s", "table_name": "v1", "table_type": "VIEW"},
    ]
    tables = S.table_accessibility(B.table_metadata(feed(spark, "table_inventory", rows), CFG))
    assert [tuple(r) for r in G.data_product_metrics(tables, CFG).collect()] == [("m", 3, 1)]


def test_query_performance(spark):
    def q(i, ms, at=HOUR_BEFORE):
        return {"query_id": str(i), "query_text": "select 1", "user_email": "u", "start_time": at, "duration_ms": ms}

    rows = [q(1, 30000, CUT), q(2, 30001), q(3, 2), q(4, None), q(5, 99999, CUT - MS)]
    history = S.query_history(B.sql_query_history(feed(spark, "query_log", rows), CFG), CFG)
    (m,) = G.query_performance_metrics(history, CFG).collect()
    assert (m.avg_query_ms, m.slow_query_count, m.query_count) == (20001.0, 1, 4)
