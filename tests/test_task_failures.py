"""Causes of failed runs, lost attempts and idle clusters on small made-up feeds."""

from __future__ import annotations

from datetime import timedelta

from opsvital.config import RunConfig
from opsvital.operators.cluster_usage import idle_time
from opsvital.operators.task_failures import failure_causes, failures_from_cluster_loss
from tests.builders import AS_OF, feed, run_state


def _run(run_id, job_id=1, state="FAILED"):
    return {"run_id": run_id, "job_id": job_id, "state": run_state(state)}


def _task(run_id, key, state, *upstream, attempt=0, **columns):
    state = run_state(state) if state else None
    return {
        "run_id": run_id, "task_key": key, "attempt_number": attempt, "depends_on": list(upstream), "state": state, **columns
    }


def _causes(spark, runs, tasks):
    found = failure_causes(feed(spark, "run_feed", runs), feed(spark, "task_feed", tasks)).collect()
    return {(r.job_id, r.task_key): tuple(r[2:]) for r in found}


def test_only_the_first_failure_of_a_long_chain_is_a_cause(spark):
    chain = [_task(1, "t0", "FAILED")]
    chain += [_task(1, f"t{i}", "UPSTREAM_FAILED", f"t{i - 1}") for i in range(1, 60)]
    chain += [_task(1, "end", "FAILED", "t59"), _task(1, "aside", "FAILED", None)]
    found = _causes(spark, [_run(1)], chain * 2)
    assert found[1, "t0"] == found[1, "aside"] == (1, 1, 1)
    assert found[1, "end"] == (1, 1, 0)
    assert found[1, "t30"] == (1, 0, 0)


def test_cycles_forks_and_retries(spark):
    runs = [_run(1), _run(2), _run(2, None), _run(3), _run(4, 2), _run(5, 2, "SUCCESS"), _run(6, 3), _run(7, 4)]
    tasks = [
        # Both fail in each other's wake, so none caused the failure.
        _task(1, "a", "FAILED", "b"), _task(1, "b", "FAILED", "a"),
        # A cycle through its own successor has no other failure.
        _task(2, "a", "FAILED", "b"), _task(2, "b", "SUCCESS", "a"), _task(2, "c", "SUCCESS"),
        # A retry that succeeded is no failure; an earlier attempt's dependency counts.
        _task(3, "a", "FAILED"), _task(3, "a", "SUCCESS", attempt=1), _task(3, "b", "FAILED", "a"),
        # Two ways up through tasks that did not fail, one of them unlisted.
        _task(4, "top", "FAILED"), _task(4, "l", None, "top"), _task(4, "r", "SUCCESS", "gone"),
        _task(4, "mid", "SUCCESS", "l", "r"), _task(4, "end", "FAILED", "mid", "r"),
        _task(5, "top", "FAILED"),
        _task(99, "top", "FAILED"),
        # Failures behind a long cycle of tasks that did not fail.
        _task(7, "x", "FAILED", "c0"), *(_task(7, f"c{i}", "SUCCESS", f"c{(i + 1) % 9}") for i in range(9)),
        _task(7, "c5", "SUCCESS", "y"), _task(7, "y", "FAILED"),
    ]
    found = _causes(spark, runs, tasks)
    assert found[1, "a"] == (3, 2, 1) and found[1, "b"] == (3, 2, 1)
    assert found[1, None] == (0, 0, 1) and found[3, None] == (0, 0, 1)
    assert found[None, "a"] == (1, 1, 1)
    assert found[2, "top"] == (2, 2, 1) and found[2, "end"] == (1, 1, 0)
    assert found[4, "x"] == (1, 1, 0) and found[4, "y"] == (1, 1, 1)
    assert _causes(spark, [], []) == {}


def _at(minutes):
    return AS_OF - timedelta(days=1) + timedelta(minutes=minutes)


def _event(cluster, minutes, kind, workers=None):
    return {"cluster_id": cluster, "event_time": _at(minutes), "event_type": kind, "num_workers": workers}


def test_attempts_lost_with_their_cluster(spark):
    def attempt(run_id, start, end, cluster="c", state="FAILED", number=0):
        times = {"start_time": None if start is None else _at(start), "end_time": None if end is None else _at(end)}
        return _task(run_id, "t", state, attempt=number, cluster_id=cluster, **times)

    tasks = [
        attempt(1, 10, 20), attempt(1, 10, 20), attempt(1, 20, 25, number=1), attempt(1, 21, 29, number=2),
        attempt(1, 30, 30, number=3), attempt(1, 40, 5, number=4), attempt(1, 0, None, number=5), attempt(1, 0, 50, None, number=6),
        attempt(2, 0, 50, "other"), attempt(3, 0, 50, state="SUCCESS"), attempt(9, 0, 50),
    ]
    events = [_event("c", m, "TERMINATED") for m in (20, 20, 30)] + [_event("c", 22, "RESTARTED"), _event("d", 24, "TERMINATED")]
    events += [_event("c", 1_000 + i, "TERMINATED") for i in range(500)]
    runs = [_run(1), _run(1), _run(1, None), _run(2, 2), _run(3, 3)]
    feeds = feed(spark, "run_feed", runs), feed(spark, "task_feed", tasks), feed(spark, "cluster_event_log", events)
    found = {r.job_id: tuple(r[1:]) for r in failures_from_cluster_loss(*feeds).collect()}
    assert found == {1: (7, 3, 15.0), None: (7, 3, 15.0), 2: (1, 0, 0.0)}


def test_idle_time_of_a_resized_cluster(spark):
    def task(start, end, cluster="c"):
        return _task(1, f"{start}", "SUCCESS", cluster_id=cluster, start_time=_at(start), end_time=None if end is None else _at(end))

    events = [
        _event("c", 0, "STARTED", 2), _event("c", 0, "STARTED", 2), _event("c", 0, "TERMINATED"),  # at equal times the start wins
        _event("c", 60, "RESIZED", 5), _event("c", 60, "RESIZED", 4), _event("c", 120, "TERMINATED"),
        _event("c", 180, "STARTED"), _event("c", 240, "TERMINATED"), _event("c", 300, "RESIZED", 9),
        _event("open", 1380, "STARTED", 1), _event("open", 2000, "TERMINATED"),
        _event("never", 0, "TERMINATED"), _event("later", 2000, "STARTED", 3),
    ]
    tasks = [
        task(30, 75), task(45, 90), task(45, 90),  # overlap
        task(105, 195),  # across a restart
        task(230, 230), task(235, 200), task(1410, None, "open"), task(0, 50, "never"),
    ]
    found = idle_time(feed(spark, "cluster_event_log", events), feed(spark, "task_feed", tasks), RunConfig(AS_OF))
    hours = {r.cluster_id: tuple(round(v, 9) for v in r[1:]) for r in found.collect()}
    # c: up 0-120 and 180-240, busy 30-90, 105-120 and 180-195; idle 30 minutes with 2 workers, 60 with 5.
    assert hours == {"c": (3.0, 1.5, 1.5, 6.0), "open": (1.0, 0.5, 0.5, 0.5)}
