"""Which tasks make job runs fail, and which attempts end because their cluster went away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsvital.operators.ordered import global_order
from opsvital.sources.checkpoints import settled

TASK_FAILURE_CAUSES_SQL = """
WITH RECURSIVE tasks AS (
  SELECT run_id, task_key, coalesce(bool_or(state.result_state = 'FAILED'), false) AS failed
  FROM (SELECT *, rank() OVER (PARTITION BY run_id, task_key ORDER BY attempt_number DESC) AS back FROM task_feed)
  WHERE back = 1 GROUP BY ALL
),
links AS (SELECT DISTINCT run_id, task_key, unnest(depends_on) AS up FROM task_feed),
reach(run_id, task_key, up) AS (
  SELECT l.* FROM links l JOIN tasks t USING (run_id, task_key) WHERE t.failed AND l.up IS NOT NULL
  UNION
  SELECT r.run_id, r.task_key, l.up FROM reach r JOIN links l ON l.run_id = r.run_id AND l.task_key = r.up
  WHERE l.up IS NOT NULL
),
listed AS (SELECT DISTINCT run_id, job_id FROM run_feed),
broken AS (SELECT DISTINCT run_id FROM run_feed WHERE state.result_state = 'FAILED'),
causes AS (
  SELECT t.run_id, t.task_key FROM tasks t SEMI JOIN broken USING (run_id) WHERE t.failed AND NOT EXISTS (
    SELECT 1 FROM reach r JOIN tasks f ON f.run_id = r.run_id AND f.task_key = r.up AND f.failed
    WHERE r.run_id = t.run_id AND r.task_key = t.task_key AND r.up <> t.task_key)
)
SELECT job_id, t.task_key, count(*) AS task_runs, count(*) FILTER (t.failed) AS task_failures, count(c.run_id) AS caused_failures
FROM tasks t JOIN listed USING (run_id) LEFT JOIN causes c ON c.run_id = t.run_id AND c.task_key = t.task_key
GROUP BY job_id, t.task_key
UNION ALL
SELECT job_id, NULL, 0, 0, count(*) FROM listed SEMI JOIN broken USING (run_id) ANTI JOIN causes USING (run_id) GROUP BY job_id
"""

FAILURES_FROM_CLUSTER_LOSS_SQL = """
WITH attempts AS (
  SELECT DISTINCT run_id, task_key, attempt_number, cluster_id, start_time, end_time
  FROM task_feed WHERE state.result_state = 'FAILED'
),
judged AS (
  SELECT *, EXISTS (
    SELECT 1 FROM cluster_event_log e
    WHERE e.event_type = 'TERMINATED' AND e.cluster_id = a.cluster_id AND e.event_time BETWEEN a.start_time AND a.end_time
  ) AS lost FROM attempts a
)
SELECT job_id, count(*) AS failed_attempts, count(*) FILTER (lost) AS lost_attempts,
       coalesce(sum(epoch_us(end_time) - epoch_us(start_time)) FILTER (lost), 0) / 6e7 AS lost_minutes
FROM judged JOIN (SELECT DISTINCT run_id, job_id FROM run_feed) USING (run_id) GROUP BY job_id
"""

TASK = ["run_id", "task_key"]


def _failed() -> Column:
    return F.coalesce(F.col("state.result_state") == "FAILED", F.lit(False))


def _behind_other_failures(links: DataFrame, failed: DataFrame) -> DataFrame:
    """The ``failed`` tasks with another failed task upstream, directly or through others.

    ``links`` has ``run_id``, ``task_key`` and ``up``, a task it depends on.  Each
    task learns the first and the last name among the failed tasks upstream:
    one of the two is another task, if there is any.  In each round tasks learn
    from those they depend on.  A task that depends on only one other is then
    skipped over, so chains take a number of rounds that grows with the
    logarithm of their length.
    """
    known = links.join(failed.select("run_id", F.col("task_key").alias("up"), F.lit(True).alias("failed")), ["run_id", "up"], "left")
    known = settled(known)
    names = [F.min("first").alias("first"), F.max("last").alias("last")]
    direct = known.where("failed").select(*TASK, F.col("up").alias("first"), F.col("up").alias("last"))
    learnt = settled(direct.groupBy(*TASK).agg(*names))
    links = known.where("failed IS NULL").select(*TASK, "up")
    while not links.isEmpty():
        passed = links.join(learnt.withColumnRenamed("task_key", "up"), ["run_id", "up"]).select(*TASK, "first", "last")
        following = settled(learnt.unionByName(passed).groupBy(*TASK).agg(*names))
        if following.exceptAll(learnt).isEmpty():
            break
        learnt = following
        onwards = links.groupBy("run_id", F.col("task_key").alias("up")).agg(
            F.count(F.lit(1)).alias("count"), F.min("up").alias("next")
        )
        # Where nothing lies further up, all has been learnt.
        links = links.join(onwards, ["run_id", "up"]).select(
            *TASK, F.when(F.col("count") == 1, F.col("next")).otherwise(F.col("up")).alias("up")
        )
        links = settled(links.where(F.col("up") != F.col("task_key")).distinct())
    others = (F.col("first") != F.col("task_key")) | (F.col("last") != F.col("task_key"))
    return learnt.where(others).select(*TASK).join(failed, TASK, "left_semi")


def failure_causes(run_feed: DataFrame, task_feed: DataFrame) -> DataFrame:
    """Per job and task: runs, failures, and failed runs that it caused.

    A failed task caused its run's failure unless another failed task is
    upstream of it.  Failed runs without such a task count in a row without a task.
    """
    last = F.max(F.struct("attempt_number", _failed().alias("failed")))
    tasks = settled(task_feed.groupBy(*TASK).agg(last.alias("last")).select(*TASK, "last.failed"))
    listed = run_feed.select("run_id", "job_id").distinct()
    broken = run_feed.where(_failed()).select("run_id").distinct()
    failed = tasks.where("failed").join(broken, "run_id", "left_semi").select(*TASK)
    # Only where several tasks failed can one have failed in the wake of another.
    several = failed.groupBy("run_id").count().where("count > 1").select("run_id")
    links = task_feed.join(several, "run_id", "left_semi").select(*TASK, F.explode("depends_on").alias("up"))
    links = links.where(F.col("up") != F.col("task_key")).distinct()
    followers = _behind_other_failures(links, failed.join(several, "run_id", "left_semi"))
    causes = settled(failed.join(followers, TASK, "left_anti"))

    judged = tasks.join(causes.withColumn("cause", F.lit(True)), TASK, "left").join(listed, "run_id")
    counts = judged.groupBy("job_id", "task_key").agg(
        F.count(F.lit(1)).alias("task_runs"),
        F.count_if("failed").alias("task_failures"),
        F.count("cause").alias("caused_failures"),
    )
    unexplained = listed.join(broken, "run_id", "left_semi").join(causes, "run_id", "left_anti").groupBy("job_id")
    none = F.lit(0).cast("long")
    return counts.unionByName(
        unexplained.agg(F.count(F.lit(1)).alias("caused_failures")).select(
            "job_id", F.lit(None).cast("string").alias("task_key"), none.alias("task_runs"), none.alias("task_failures"), "caused_failures"
        )
    )


def failures_from_cluster_loss(run_feed: DataFrame, task_feed: DataFrame, events: DataFrame) -> DataFrame:
    """Per job: failed attempts, those during which their cluster was terminated, and the minutes these had run.

    Attempts and terminations are put in one order by cluster and time.  An
    attempt is lost if the count of terminations grows between its start and
    its end, so a cluster with very many events needs no join with each of them.
    """
    attempt = ["run_id", "task_key", "attempt_number", "cluster_id", "start_time", "end_time"]
    attempts = task_feed.where(_failed()).select(*attempt).distinct()
    whole = F.col("cluster_id").isNotNull() & (F.col("start_time") <= F.col("end_time"))
    # At equal times an attempt starts before, and ends after, a termination.
    marks = F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(0).alias("turn")), F.struct(F.col("end_time").alias("at"), F.lit(2).alias("turn"))
    )
    terminations = events.where((F.col("event_type") == "TERMINATED") & F.col("cluster_id").isNotNull())
    points = (
        attempts.where(whole)
        .select(*attempt, F.inline(marks))
        .unionByName(
            terminations.select("cluster_id", F.col("event_time").alias("at"), F.lit(1).alias("turn")).distinct(),
            allowMissingColumns=True,
        )
    )
    placed = global_order(points, ("cluster_id", "at", "turn"), {"ended": F.col("turn") == 1}).where("turn != 1")
    ended = F.sum(F.when(F.col("turn") == 2, F.col("run_ended")).otherwise(-F.col("run_ended")))
    judged = placed.groupBy(*attempt).agg((ended > 0).alias("lost"))
    judged = judged.unionByName(attempts.where(~F.coalesce(whole, F.lit(False))).withColumn("lost", F.lit(False)))
    ran = F.when(F.col("lost"), F.unix_micros("end_time") - F.unix_micros("start_time")).otherwise(0)
    return judged.join(run_feed.select("run_id", "job_id").distinct(), "run_id").groupBy("job_id").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.count_if("lost").alias("lost_attempts"),
        (F.sum(ran) / 60_000_000.0).alias("lost_minutes"),
    )
