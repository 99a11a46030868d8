"""Positions, running sums and previous-row values in a total order, against pandas."""

from __future__ import annotations

import random
from contextlib import contextmanager

import pandas as pd
import pytest
from pyspark.sql import functions as F
from opsvital.plans import reports as R


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds a third of the rows; a few keys are NULL.
        key = 0 if i % 3 == 0 else (None if i % 97 == 0 else rng.randint(1, 40))
        rows.append((key, rng.randint(0, 50), i, rng.choice([-1, 1]), rng.random() < 0.3))
    return rows


@contextmanager
def many_partitions(spark, n: int = 16):
    """Keep ``n`` range partitions (small test data would otherwise be coalesced into one)."""
    keys = {"spark.sql.shuffle.partitions": str(n), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_hot_key_is_spread_over_partitions(spark):
    rows = [(0 if i % 3 == 0 else i, i, 0, False) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, delta int, hit boolean")
    with many_partitions(spark):
        ranged = df.repartitionByRange("k", "t").withColumn("p", F.spark_partition_id())
        hot_parts = ranged.where("k = 0").select("p").distinct().count()
    assert hot_parts > 1


def test_range_exchange_is_computed_once(spark, mid_dir):
    """Totals and rows must share one range exchange (one sampling of boundaries)."""
    df = R.job_failure_streaks(spark, mid_dir)
    df.collect()
    executed = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    ranged = [line for line in executed.splitlines() if "Exchange rangepartitioning" in line]
    own = [line for line in ranged if "ReusedExchange" not in line]
    assert len(own) == 1 and len(ranged) > len(own)


def _instants(spark, rows, names):
    """Rows whose last two columns are given in epoch seconds and become timestamps."""
    df = spark.createDataFrame(rows, names)
    return df.withColumns({c: F.timestamp_seconds(c) for c in df.columns[-2:]})
