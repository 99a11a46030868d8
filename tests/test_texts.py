"""Statement shapes against a reader that goes character by character, and failure reasons."""

from __future__ import annotations

import random
import re
import string
from datetime import timedelta

from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.operators.texts import failure_reasons, query_shape, query_shape_cost
from tests.builders import AS_OF, feed

WORD = set(string.ascii_letters + string.digits + "_.")


def _shape(text: str) -> str:
    found, at = "", 0
    while at < len(text):
        end = at + 1
        if text.startswith("--", at):
            end, put = (text.find("\n", at) + 1) or len(text), " "
        elif text.startswith("/*", at):
            close = text.find("*/", at + 2)
            end, put = len(text) if close < 0 else close + 2, " "
        elif text[at] == "'":
            while end < len(text) and (text[end] != "'" or text.startswith("''", end)):
                end += 2 if text[end] == "'" else 1
            end, put = end + 1, "?"
        elif text[at] in WORD:
            while end < len(text) and text[end] in WORD:
                end += 1
            put = "?" if text[at] in string.digits else text[at:end]
        else:
            put = text[at]
        found, at = found + put, end
    found = re.sub(r"\?(?:[ \t\n\x0b\f\r]*,[ \t\n\x0b\f\r]*\?)+", "?", found)
    found = "".join(c.lower() if c in string.ascii_uppercase else c for c in found)
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", found).strip(" ")


def test_shapes_equal_a_plain_reader(spark):
    draw = random.Random(4)
    parts = ["'", "''", "--", "/*", "*/", "/", "*", "-", "\n", " ", ",", "?", "1", "9.5", "a1", "x", "É", "_", "$1", "\\", "(", ")", "IN "]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(4000)]
    texts += ["select 'it''s -- no comment' /* 'x' */, 1, 2 ,'3'", "/*/ open", "'open -- ''", "a--b", "f(1,/* c */ 2)", ""]
    texts += ["in (" + "1, " * 50_000 + "2)", "'" + "''" * 50_000 + "'", "/*" + "*" * 100_000, "x " * 50_000]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", query_shape(F.col("t")).alias("shape")).collect()
    assert [r.shape for r in rows if r.shape != _shape(r.t)] == []
    assert _shape("SELECT * FROM T WHERE a IN (1, '2' , 3) -- x") == "select * from t where a in (?)"


def test_cost_of_shapes(spark):
    def statement(text, ms, days=1):
        return {"query_text": text, "duration_ms": ms, "start_time": AS_OF - timedelta(days=days)}

    rows = [statement("SELECT 1", 10), statement("select  'a,''b'", 30_001), statement("select 2 -- x", None), statement("b", None)]
    found = query_shape_cost(feed(spark, "query_log", rows), RunConfig(AS_OF)).collect()
    assert {tuple(r) for r in found} == {("select ?", 3, 30_011, 1), ("b", 1, None, 0)}


def test_failure_reasons(spark):
    first, last = AS_OF - timedelta(days=90), AS_OF
    jobs = [
        {"run_id": 1, "job_id": 7, "error_message": " \t\r\n  Task 12 of 345 failed \rmore", "start_time": first},
        {"run_id": 1, "job_id": 7, "error_message": " \t\r\n  Task 12 of 345 failed \rmore", "start_time": first},
        {"run_id": 2, "job_id": None, "error_message": "Task 1 of 2 failed", "start_time": last},
        {"run_id": 3, "job_id": 7, "error_message": "task 1 of 2 failed", "start_time": last},
        {"run_id": 4, "job_id": 7, "error_message": " \x0b\x0c\r\n", "start_time": last},
        {"run_id": 5, "job_id": 7, "error_message": None, "start_time": last},
    ]
    statements = [
        {"query_id": q, "user_email": user, "error_message": "Task 9 of 9 failed", "start_time": last}
        for q, user in [("a", " Jo@x.org"), ("b", "jo@X.org\n"), ("b", "al@x.org")]
    ]
    found = failure_reasons(feed(spark, "job_log", jobs), feed(spark, "query_log", statements)).collect()
    assert {tuple(r[:4]) for r in found} == {
        ("job", "Task # of # failed", 2, 1),
        ("job", "task # of # failed", 1, 1),
        ("query", "Task # of # failed", 2, 2),
    }
    seen = next(r for r in found if tuple(r[:2]) == ("job", "Task # of # failed"))
    assert seen.last_seen - seen.first_seen == last - first
