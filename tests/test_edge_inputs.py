"""Empty feeds, NULL structs, duplicate keys and malformed landed records."""

from __future__ import annotations

import json
import os

import pytest

from opsvital.config import RunConfig
from opsvital.operators import bronze as B
from opsvital.operators import gold as G
from opsvital.operators import silver as S
from opsvital.sources.feeds import FeedMissing, FeedSource, empty_feed, union_batches
from tests.builders import T0_MS, feed, run_state
from tests.frames import PERIOD_CLOSE

CFG = RunConfig(PERIOD_CLOSE)


def test_null_state_and_job_id(spark):
    rows = [
        {"run_id": 1, "job_id": None, "state": None, "start_time": T0_MS, "end_time": T0_MS - 5},
        {"run_id": 2, "job_id": 7, "state": run_state("FAILED", "TERMINATED"), "start_time": 0, "end_time": T0_MS},
    ]
    runs = B.job_runs(feed(spark, "run_feed", rows), CFG).orderBy("run_id").collect()
    assert runs[0].result_state is None and runs[0].duration_ms == -5
    assert runs[1].start_time is None and runs[1].duration_ms is None
    metrics = {r.job_id: r for r in G.job_metrics(S.job_health(B.job_runs(feed(spark, "run_feed", rows), CFG), B.job_definitions(empty_feed(spark, "job_feed"), CFG))).collect()}
    assert metrics[None].total_runs == 1 and metrics[7].failed_runs == 1


def test_empty_update_list_is_null(spark):
    rows = [
        {"pipeline_id": "p1", "latest_updates": []},
        {"pipeline_id": "p2", "latest_updates": None},
        {"pipeline_id": "p3", "latest_updates": [{"update_id": "u", "state": None, "creation_time": "t"}]},
    ]
    got = {r.pipeline_id: r.latest_updates for r in B.dlt_pipelines(feed(spark, "pipeline_feed", rows), CFG).collect()}
    assert got["p1"] is None and got["p2"] is None
    assert json.loads(got["p3"]) == [{"update_id": "u", "creation_time": "t"}]


def test_malformed_landed_json_is_rejected(spark, scratch_dir):
    # Landed lines made up for the test; the second one is cut short on purpose.
    with open(os.path.join(scratch_dir, "cluster_feed.jsonl"), "w") as out:
        out.write('{"cluster_id": "c1", "state": "RUNNING", "start_time": 1704067200000}\n')
        out.write('{"cluster_id": "c2", "state": \n')
    source = FeedSource(spark, scratch_dir, fmt="json")
    with pytest.raises(Exception):
        source.read("cluster_feed").count()


def test_landed_json_reads_with_declared_types(spark, scratch_dir):
    # A landed run listing made up for the test.
    with open(os.path.join(scratch_dir, "run_feed.jsonl"), "w") as out:
        out.write('{"run_id": 1, "job_id": 2, "state": {"result_state": "FAILED"}, "start_time": 1704067200000, "end_time": 1704067260000}\n')
    (run,) = B.job_runs(FeedSource(spark, scratch_dir, fmt="json").read("run_feed"), CFG).collect()
    assert run.result_state == "FAILED" and run.duration_ms == 60000


def test_missing_feed(spark, scratch_dir):
    source = FeedSource(spark, scratch_dir)
    assert source.read_optional("diagnostics") is None
    with pytest.raises(FeedMissing):
        source.read("diagnostics")


def test_union_of_batches_with_different_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k long, a string")
    b = spark.createDataFrame([("y", 2), ("z", 3)], "b string, k long")
    rows = sorted((r.k, r.a, r.b) for r in union_batches([a, b, a]).collect())
    assert rows == [(1, "x", None), (1, "x", None), (2, None, "y"), (3, None, "z")]


def test_landed_batches_with_different_columns_read_as_one_feed(spark, small_dir, scratch_dir):
    """Batches landed with different column subsets read through the declared schema, missing columns NULL."""
    log = spark.read.parquet(os.path.join(small_dir, "diagnostics.parquet"))
    target = os.path.join(scratch_dir, "diagnostics.parquet")
    clusters = log.where("Category = 'Clusters'")
    clusters.select("TimeGenerated", "Category", "Status_s", "properties_s").write.parquet(os.path.join(target, "batch=1"))
    rest = log.where("Category IS NULL OR Category <> 'Clusters'")
    rest.select("_ResourceId", "Status_s", "Category", "TimeGenerated").write.parquet(os.path.join(target, "batch=2"))
    landed = FeedSource(spark, scratch_dir).read("diagnostics")
    assert landed.columns == ["TimeGenerated", "Category", "Status_s", "_ResourceId", "properties_s"]
    assert landed.count() == log.count()
    assert landed.where("Category = 'Clusters' AND _ResourceId IS NOT NULL").count() == 0
    assert landed.where("(Category IS NULL OR Category <> 'Clusters') AND properties_s IS NOT NULL").count() == 0


def test_json_text_ignores_the_session_default(spark):
    rows = [{"job_id": 1, "settings": {"name": "x", "schedule": {"quartz_cron_expression": "0 0 * * * ?"}}}]
    previous = spark.conf.get("spark.sql.jsonGenerator.ignoreNullFields")
    spark.conf.set("spark.sql.jsonGenerator.ignoreNullFields", "false")
    try:
        (row,) = B.job_definitions(feed(spark, "job_feed", rows), CFG).collect()
    finally:
        spark.conf.set("spark.sql.jsonGenerator.ignoreNullFields", previous)
    assert json.loads(row.schedule) == {"quartz_cron_expression": "0 0 * * * ?"}


def test_repeat_count_survives_hash_collisions(spark):
    from pyspark.sql import functions as F

    from opsvital.operators.quality import _rule_counts

    # NULLs are skipped by Spark's row hashes, so these two different rows collide.
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(F.xxhash64("x", "y")).distinct().count() == 2
    got = {r.rule: r.violations for r in _rule_counts("t", df, {"has_null": F.col("x").isNull()}, True).collect()}
    assert got == {"has_null": 1, "repeated_rows": 2}
