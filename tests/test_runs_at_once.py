"""Runs over one landing folder at the same time, and stored results of the reports."""

from __future__ import annotations

import shutil
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from opsvital.config import RunConfig
from opsvital.plans import refresh as R
from opsvital.plans import reports
from opsvital.sources import FeedSource, TableStore
from tests.frames import PERIOD_CLOSE

TOGETHER = ("refresh_all", "dashboard_jobs", "publish_views", "quarantine_diagnostics", "stream_query_performance")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_reports_at_once_equal_reports_alone(spark, small_dir):
    alone = {name: _rows(getattr(reports, name)(spark, small_dir)) for name in TOGETHER}
    with ThreadPoolExecutor(len(TOGETHER)) as pool:
        for _ in range(2):
            runs = {n: pool.submit(lambda n=n: _rows(getattr(reports, n)(spark.newSession(), small_dir))) for n in TOGETHER}
            assert {n: run.result() for n, run in runs.items()} == alone


PROCESS = """
import sys
from pyspark.sql import SparkSession
from opsvital.plans import reports
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", sys.argv[2]).getOrCreate())
for _ in range(2):
    print("ROWS", reports.refresh_all(spark, sys.argv[1]).count(), reports.dashboard_jobs(spark, sys.argv[1]).count())
"""


def test_two_processes_at_once(small_dir, scratch_dir):
    command = [sys.executable, "-c", PROCESS, small_dir, f"{scratch_dir}/warehouse"]
    runs = [subprocess.Popen(command, stdout=subprocess.PIPE, text=True) for _ in range(2)]
    said = [[line for line in run.communicate(timeout=300)[0].splitlines() if line.startswith("ROWS")] for run in runs]
    assert said[0] == said[1] and len(set(said[0])) == 1 and len(said[0]) == 2


@pytest.mark.parametrize(
    "report, layer, table",
    [
        ("bronze_clusters", "bronze", "clusters"),
        ("monitor_storage", "bronze", "monitor_storage"),
        ("silver_job_health", "silver", "pipeline_health"),
        ("gold_data_product_metrics", "gold", "data_product_metrics"),
        ("job_health_view", "silver", "pipeline_health_view"),
    ],
)
def test_report_is_stored(spark, small_dir, report, layer, table):
    result = getattr(reports, report)(spark, small_dir)
    store = reports.store_for(spark, small_dir)
    assert _rows(spark.table(store.qualified(layer, table))) == _rows(result)


def test_counters_of_an_earlier_run_do_not_count(spark, small_dir, scratch_dir):
    feeds = f"{scratch_dir}/feeds"
    shutil.copytree(small_dir, feeds)
    store, cfg = TableStore(spark, "unmonitored", scratch_dir), RunConfig(PERIOD_CLOSE)
    R.refresh_all(store, R.default_sources(FeedSource(spark, feeds)), cfg)
    assert store.read("silver", "infra_health").where("monitor_startup_attempts IS NOT NULL").count()
    listings = R.default_sources(FeedSource(spark, feeds), ("api", "system"))
    R.refresh_all(store, listings, cfg)
    assert not store.read("silver", "infra_health").where("monitor_startup_attempts IS NOT NULL").count()
