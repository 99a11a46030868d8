"""Connected components against a plain search, and how many tasks they take."""

from __future__ import annotations

import random

import pytest

from opsvital.llm.components import connected_components

RANDOM = random.Random(5)
LONG_PATH = RANDOM.sample(range(-900, 900), 1200)
GRAPHS = {
    "none": [],
    "loop": [(1, 1)],
    "path": list(zip(LONG_PATH, LONG_PATH[1:])),
    "scattered": [(RANDOM.randrange(2000), RANDOM.randrange(2000)) for _ in range(1200)],
    "hubs": [(9999, i) for i in range(700)] + [(i, i + 5000) for i in range(0, 1400, 2)],
}


def searched(links: list[tuple[int, int]]) -> dict[int, int]:
    beside: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(beside):
        ahead = [start]
        while ahead:
            if (node := ahead.pop()) not in found:
                found[node] = start
                ahead.extend(beside[node])
    return found


@pytest.mark.parametrize("name", GRAPHS)
def test_components(spark, name):
    links = spark.createDataFrame(GRAPHS[name], "a long, b long").repartition(7)
    rows = connected_components(links).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["component"] for r in rows} == searched(GRAPHS[name])


def test_few_tasks(spark):
    """Each task leaves files and log entries, which outweigh the rows of a small graph in many partitions."""
    context, coalesce = spark.sparkContext, "spark.sql.adaptive.coalescePartitions.enabled"
    links = spark.createDataFrame([(i + 1000 * k, i) for i in range(50) for k in (1, 2)], "a long, b long")
    before = {name: spark.conf.get(name) for name in (coalesce, "spark.sql.shuffle.partitions")}
    spark.conf.set(coalesce, "false")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    context.setJobGroup("few-tasks", "components")
    try:
        connected_components(links.repartition(20)).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few-tasks") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks <= 20 * 15
