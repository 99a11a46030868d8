"""Learned operators: held-out accuracy of the classifiers, recall of the vector search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsvital.llm import decision_list, site_quality, vector_search
from opsvital.llm.common import settle
from opsvital.llm.statistics import COUNTS, measured


def _stats(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return measured(docs).select("row.doc_id", F.col("row.source").alias("site"), F.col("row.lang").alias("section"), *COUNTS)


@pytest.mark.parametrize("size", ["sf0.01", "odd", "sf0.1"])
def test_rules_reject_bad_documents(spark, data_root_dir, size):
    """Learned from two thirds of the labels, the rules find most of the other bad documents above the fixed floor."""
    folder = f"{data_root_dir}/{size}"
    stats = settle(_stats(spark, folder).dropDuplicates(["doc_id"]))
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"])
    rules = decision_list.learn_from_labels(stats, labels.where("doc_id % 3 > 0"))
    rest = stats.where(~decision_list.base_failed()).join(labels.where("doc_id % 3 = 0"), "doc_id")
    rejected = rest.withColumn("rejected", decision_list.first_rule(rules).isNotNull().cast("int"))
    shares = dict(rejected.where("quality IS NOT NULL").groupBy("quality").agg(F.avg("rejected")).collect())
    assert shares[0] >= 0.8 and shares[1] <= 0.02, [list(map(str, rule)) for rule in rules]


def test_classifiers_hold_out(spark, mid_dir):
    """Trained on two thirds of the labels, tested on the rest."""
    stats = settle(_stats(spark, mid_dir))
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    known, rest = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    judged = site_quality.judged(stats, site_quality.document_evidence(stats, known)).drop("quality")
    right = judged.join(rest, "doc_id").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    rules = decision_list.learn_from_labels(stats, known)
    rejected = stats.where(decision_list.first_rule(rules).isNotNull()).join(rest, "doc_id")
    assert rejected.where("quality = 1").count() <= 0.02 * rest.count()


def test_no_labels_no_rules(spark, small_dir):
    stats, labels = _stats(spark, small_dir), spark.createDataFrame([], "doc_id long, quality int")
    assert decision_list.learn_from_labels(stats, labels) == []
    assert site_quality.judged(stats, site_quality.document_evidence(stats, labels)).count() == stats.count()


def test_nearest_vectors(spark):
    draw = np.random.default_rng(5).normal(size=(1500, 32)).astype("f4")
    draw[700:1200] = draw[0]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(draw)]
    rows += [(2000, None), (2001, [0.0] * 32), (2002, [None] * 32), (2003, [float("nan")] * 32), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((draw.astype(float) - draw[query].astype(float)) ** 2).sum(1))
        wanted = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert np.allclose([m[2] for m in mine], distance[[m[1] for m in mine]], rtol=1e-12)
        hits += len({m[1] for m in mine} & set(wanted))
    assert hits >= 0.9 * 150 and len(found) == 150
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
