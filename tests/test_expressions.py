"""Column expressions on edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opsvital.functions import (
    epoch_ms_to_timestamp,
    json_is_valid,
    json_key,
    ms_between,
    safe_ratio,
    utc_date,
    utc_hour,
)


def test_epoch_conversion(spark):
    values = [(None,), (0,), (1704067200000,), (1704067200000000,), (-1000,), (9223372036854,), (9223372036855,)]
    df = spark.createDataFrame(values, "ms long").select(epoch_ms_to_timestamp("ms").alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[0] is None and got[1] is None and got[3] is None and got[6] is None
    assert got[2].replace(tzinfo=None) == dt.datetime(2024, 1, 1)
    assert got[4] is not None and got[5] is not None


def test_duration_from_raw_epochs(spark):
    rows = [(None, 5), (0, 5), (10, 0), (10, 25), (30, 10), (1704067200000000, 1704067200000)]
    df = spark.createDataFrame(rows, "s long, e long").select(ms_between("e", "s").alias("d"))
    assert [r.d for r in df.collect()] == [None, None, None, 15, -20, 1704067200000 - 1704067200000000]


def test_json_text_must_be_one_document(spark):
    """Made-up texts: each is exactly one JSON document or not valid at all."""
    texts = {
        '{"k":"a"}': ("a", True),
        ' {"k":"a"}\n': ("a", True),
        '{"k":"a","k":"b"}': ("a", True),
        '{"k":"a"} trailing': (None, False),
        '{"k":"a"}{"k":"b"}': (None, False),
        '{"k":"a"},{"k":"b"}': (None, False),
        '{"k":"a"}]': (None, False),
        '{"k":"a"}}': (None, False),
        "{'k':'a'}": (None, False),
        '{"k":"a"': (None, False),
        "": (None, False),
        "null": (None, True),
        "[1]": (None, True),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "p string").select("p", json_key("p", "k"), json_is_valid("p"))
    assert {p: (k, v) for p, k, v in rows.collect()} == texts


def test_json_key_rules(spark):
    # Properties made up for the test, including a deliberately truncated one.
    texts = ['{"ClusterId": "a"}', '{"ClusterId": "a', '{"clusterId": "a"}', '{"ClusterId": null}', None, "props", '{"ClusterId": 7}']
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = df.select(json_key("p", "ClusterId").alias("k"), json_is_valid("p").alias("v")).collect()
    assert [r.k for r in got] == ["a", None, None, None, None, None, "7"]
    assert [r.v for r in got] == [True, False, True, True, False, False, True]


def test_ratio_and_calendar_ignore_session_zone(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (1, 4)], "n long, d long")
    assert [r.x for r in df.select(safe_ratio("n", "d").alias("x")).collect()] == [None, None, 0.25]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = spark.createDataFrame([(dt.datetime(2026, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        row = ts.select(utc_date("t").alias("d"), F.unix_seconds(utc_hour("t")).alias("h")).first()
        assert row.d == dt.date(2026, 12, 31)
        assert row.h == int(dt.datetime(2026, 12, 31, 23, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_hour_of_day_is_utc(spark):
    from opsvital.functions import utc_hour_of_day

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ts = spark.createDataFrame([(dt.datetime(2026, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert ts.select(utc_hour_of_day("t").alias("h")).first().h == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_reporting_instant(spark, monkeypatch):
    from opsvital.config import AS_OF_SETTING, AS_OF_VARIABLE, current_time, resolve_config

    previous = spark.conf.get(AS_OF_SETTING)
    spark.conf.set(AS_OF_SETTING, "2026-12-15T06:30:00Z")
    try:
        cfg = resolve_config(spark)
        assert cfg.as_of == dt.datetime(2026, 12, 15, 6, 30, tzinfo=dt.timezone.utc)
        assert cfg.lookback_cutoff == dt.datetime(2026, 11, 15, 6, 30, tzinfo=dt.timezone.utc)
        assert resolve_config(spark, "2027-01-01").as_of == dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
        spark.conf.unset(AS_OF_SETTING)
        monkeypatch.delenv(AS_OF_VARIABLE, raising=False)
        before = current_time()
        assert before <= resolve_config(spark).as_of <= current_time()
        monkeypatch.setenv(AS_OF_VARIABLE, "2026-12-15T06:30:00Z")
        assert resolve_config(spark) == cfg
    finally:
        spark.conf.set(AS_OF_SETTING, previous)
