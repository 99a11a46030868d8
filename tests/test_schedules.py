"""Cron schedules against a plain calendar, and late starts of jobs with several schedules."""

from __future__ import annotations
from datetime import datetime, timedelta, timezone

import pytest

from opsvital.config import RunConfig
from opsvital.operators import bronze as B
from opsvital.operators.schedules import schedule_drift
from tests.builders import feed


def _instant(text: str) -> int:
    return int(datetime.fromisoformat(text + "+00:00").timestamp())


def _job(job_id, cron, zone="UTC"):
    schedule = {"quartz_cron_expression": cron, "timezone_id": zone, "pause_status": "PAUSED"}
    return {"job_id": job_id, "settings": {"name": "job", "schedule": schedule}}


def test_late_starts(spark):
    def run(job_id, run_id, at, trigger="PERIODIC"):
        return {"job_id": job_id, "run_id": run_id, "start_time": _instant(at) * 1000 if at else 0, "trigger": trigger}

    jobs = [_job(1, "0 0 6 * * ?"), _job(1, "0 0 9 ? * MON-FRI"), _job(1, "0 0 9 ? * MON-FRI"), _job(1, "no schedule")]
    jobs += [_job(2, "0 0 6 * * ?", None), _job(3, "0 0 0 1 1 ? 2030"), {"job_id": 4, "settings": None}]
    runs = [
        run(1, 1, "2026-12-01T06:30:00"),  # 30 minutes after the first schedule
        run(1, 1, "2026-12-01T06:30:00"),
        run(1, 2, "2026-12-01T09:10:00"),  # 10 minutes after the second
        run(1, 3, "2026-12-02T09:00:00"),  # on time
        run(1, 4, "2026-12-05T09:00:00"),  # a Saturday: three hours after the first
        run(1, 5, "2026-12-01T10:00:00", "ONE_TIME"),
        run(1, 6, None),
        *(run(job, 10, "2026-12-01T07:00:00") for job in (2, 3, 4, 5, None)),
    ]
    job_runs = B.job_runs(feed(spark, "run_feed", runs), RunConfig(as_of="2027-01-01"))
    found = schedule_drift(job_runs, feed(spark, "job_feed", jobs)).orderBy("run_date").collect()
    assert [(r.job_id, str(r.run_date), *r[2:]) for r in found] == [
        (1, "2026-12-01", 2, 2, 20.0, 30.0),
        (1, "2026-12-05", 1, 1, 180.0, 180.0),
    ]
