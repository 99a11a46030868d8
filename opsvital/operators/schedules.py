"""How late scheduled jobs start, against their cron schedules."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsvital.functions import utc_date
from opsvital.functions.cron import last_due
from opsvital.functions.expressions import MS_PER_MINUTE


def _due_times(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        due = map(last_due, rows.pop("cron"), rows.pop("zone"), rows.pop("second"))
        yield rows.assign(due=pd.array(list(due), "Int64"))


def schedule_drift(job_runs: DataFrame, job_feed: DataFrame) -> DataFrame:
    """Per job and UTC day with a late start: scheduled starts, late ones, mean and longest delay in minutes.

    A start is due at the latest instant, not after it, that any of its job's
    schedules names.  Invalid schedules do not count, and starts that were never
    due are left out.
    """
    keys = ["job_id", "run_id", "start_time"]
    starts = job_runs.where(F.col("trigger_type") == "PERIODIC").select(*keys).dropna().distinct()
    schedule = F.col("settings.schedule")
    schedules = job_feed.select(
        "job_id", schedule["quartz_cron_expression"].alias("cron"), schedule["timezone_id"].alias("zone")
    )
    start_ms = F.unix_millis("start_time").alias("start_ms")
    pairs = starts.join(schedules.dropna().distinct(), "job_id")
    pairs = pairs.select("job_id", "run_id", start_ms, "cron", "zone", F.unix_seconds("start_time").alias("second"))
    due = pairs.mapInPandas(_due_times, "job_id long, run_id long, start_ms long, due long")
    # A job may have several schedules: the latest due time counts.
    latest = due.groupBy("job_id", "run_id", "start_ms").agg(F.max("due").alias("due")).where(F.col("due").isNotNull())
    delay = F.col("start_ms") - F.col("due") * 1000
    run_date = utc_date(F.timestamp_millis("start_ms")).alias("run_date")
    days = latest.withColumn("delay", delay).groupBy("job_id", run_date)
    return days.agg(
        F.count(F.lit(1)).alias("scheduled_starts"),
        F.count_if(F.col("delay") > 0).alias("late_starts"),
        (F.sum("delay") / F.count(F.lit(1)) / MS_PER_MINUTE).alias("avg_delay_minutes"),
        (F.max("delay") / MS_PER_MINUTE).alias("max_delay_minutes"),
    ).where(F.col("late_starts") > 0)
