"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsvital.llm.common import settle


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the links ``a`` - ``b`` that is not the smallest of its component, and that smallest one."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    while True:
        ends_a, ends_b = root[ends[: len(a)]], root[ends[len(a) :]]
        apart = ends_a != ends_b
        if not apart.any():
            above = np.flatnonzero(root != np.arange(len(nodes)))
            return nodes[above], nodes[root[above]]
        np.minimum.at(root, np.maximum(ends_a, ends_b)[apart], np.minimum(ends_a, ends_b)[apart])
        while (root[root] != root).any():
            root = root[root]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [[c.to_numpy() for c in batch.columns] for batch in batches if len(batch)]
    if held:
        node, low = forest(*map(np.concatenate, zip(*held)))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(low)], ["node", "low"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links`` (columns ``a``, ``b``).

    Each task first joins what its own links connect, which leaves one link at
    most from a node to a smaller one.  Then alternating star steps: a node's larger
    neighbours are linked to the smallest one, then its smaller ones, until only stars
    are left.  The number of rounds grows with the logarithm of the graph, and a
    node gathers one neighbour from each task at most.

    Links are stored first.  If Python finds them, finding and joining them in one task would take two Python
    processes, which stay and hold memory in all later stages.
    """
    links = settle(links.where(F.col("a") != F.col("b")).select(F.col("a").cast("long"), F.col("b").cast("long")))
    stars = links.mapInArrow(_forests, "node long, low long")
    while True:
        ends = F.array(F.struct("node", "low"), F.struct(F.col("low").alias("node"), F.lit(None).cast("long").alias("low")))
        nodes = stars.select(F.inline(ends)).groupBy("node")
        nodes = settle(nodes.agg(F.min("low").alias("low"), F.max("low").alias("high"), F.bool_or(F.isnull("low")).alias("root")))
        # In a star, the centre has no smaller neighbour and the others have one.
        if not nodes.where((F.col("low") < F.col("high")) | (F.col("low").isNotNull() & F.col("root"))).take(1):
            return nodes.select("node", F.coalesce("low", "node").alias("component"))
        lower = nodes.where("root AND low IS NOT NULL").select(F.col("node").alias("low"), F.col("low").alias("lowest"))
        large = stars.join(lower, "low", "left").select("node", F.coalesce("lowest", "low").alias("low"))
        small = large.groupBy("node").agg(F.collect_set("low").alias("lows"))
        small = small.select(F.explode(F.concat("lows", F.array("node"))).alias("node"), F.array_min("lows").alias("low"))
        stars = settle(small.where(F.col("node") != F.col("low")).mapInArrow(_forests, "node long, low long"))
