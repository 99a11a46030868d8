"""Exact copies, target sampling and hard negatives against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from opsvital.llm import exact_copies, hard_negatives, target_sampling
from tests.frames import assert_same_rows

TEXTS = ["one  two", "one two", "one\n\ttwo", " one two", None, "", "ONE two", " ", "long " * 40_000, "one two"]


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, row int")


def test_copies_of_each_text(spark):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS * 30)] + [(None, "one two", "y", 2), (None, "lone", "y", 2)]
    rows += [(5_000, "again", "z", 3)] * 3  # repeated rows
    docs = _documents(spark, rows).repartition(40)  # several rounds of merging
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns
    first = {}
    for doc_id, text, *_ in rows:
        key = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        first[key] = min(first.get(key, math.inf), math.inf if doc_id is None else doc_id)
    found = {re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""): r.doc_id for r in kept.collect()}
    assert kept.count() == len(first)
    assert found == {k: None if v == math.inf else v for k, v in first.items()}
    assert exact_copies.without_copies(docs.limit(0)).count() == 0


def test_copies_report_equals_sql(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        assert_same_rows(exact_copies.copies_report(spark, folder), con, exact_copies.EXACT_COPIES_SQL)


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def _plain_draw(docs, target, longest, share):
    """The draw worked out text by text."""

    def features(text):
        words = _words(text)
        runs = [words[i : i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(" ".join(run).encode()) % 10_000 for run in runs]

    corpus, wanted = (Counter(b for text in texts for b in features(text)) for texts in (docs.values(), target))
    all_corpus, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    found = {}
    for doc_id, text in docs.items():
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted))) for b in features(text)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        found[doc_id] = [doc_id, len(gains), weight, weight + noise, None]
    able = sorted((f for i, f in found.items() if len(_words(docs[i])) >= 20), key=lambda f: (-f[3], f[0]))
    for rank, row in enumerate(able[: share * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, found.values()))


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents(spark, longest):
    draw = np.random.default_rng(3)
    vocabulary = ["Äpfel", "data", "DATA", "x1", "λ", "1,5", "naïve", "a-b", "the", "çok"] + [f"w{i}" for i in range(300)]
    docs = {i: " ".join(draw.choice(vocabulary, draw.integers(0, 60))) for i in range(300)}
    docs |= {300: None, 301: "", 302: "!?", 303: "the " * 30_000}
    target = ["data the λ naïve " * 5, None, "w1 w2 w3"]
    found = target_sampling.resampled(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(7),
        spark.createDataFrame([(t,) for t in target], "text string"),
        longest=longest,
        share=30,
    )
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == _plain_draw(docs, target, longest, 30)


def test_draw_from_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.resampled(none, none).count() == 0
    one = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert [r["rank"] for r in target_sampling.resampled(one, none).collect()] == [None]


def _plain_negatives(rows, anchors):
    whole = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows}
    found = []
    for anchor in anchors:
        label, vector = whole[anchor]
        scored = sorted((-int(v @ vector), i) for i, (_, v) in whole.items() if i != anchor)
        for score, positive in [s for s in scored if whole[s[1]][0] == label][:5]:
            reach = [s for s in scored if whole[s[1]][0] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(reach, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_near_the_positives(spark, monkeypatch, spread):
    """Tight groups make the value ranges narrow, wide ones leave them open; both keep every result."""
    monkeypatch.setattr(hard_negatives, "BUCKET", 64)
    monkeypatch.setattr(hard_negatives, "CELL", (100, 300))
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(6, 16))
    vectors = (centres[draw.integers(0, 6, 900)] + spread * draw.normal(size=(900, 16))) * draw.uniform(0.2, 2, (900, 1))
    vectors[400:600] = vectors[0]  # a large group of equal vectors
    vectors[700] = 0.0
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, draw.integers(0, 4, 900)))]
    odd = [(2000, None, 1), (2100, [float("nan")] * 16, 1), (2200, [None] * 16, 1), (2300, [1.0] * 16, None), (2400, [1.0], 1)]
    odd += [(None, [1.0] * 16, 1), (2500, [1e30] * 16, 1), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == _plain_negatives(rows, range(0, 900, 50))
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
