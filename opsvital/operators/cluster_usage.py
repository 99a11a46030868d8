"""How long clusters were up, and how much of that time no task used.

A cluster's timeline is a set of periods in which something held: it was up, it
had a size, a task covered it.  Their ends become points in one order over all
clusters, and running sums tell what held between two points.  No window is
partitioned by cluster, so a shared cluster with a large part of all tasks is
spread over many tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.operators.ordered import global_order

MICROS_PER_HOUR = 3_600_000_000.0

CLUSTER_IDLE_TIME_SQL = """
WITH events AS (SELECT DISTINCT * FROM cluster_event_log WHERE event_time < $as_of),
tasks AS (
  SELECT DISTINCT cluster_id, start_time AS s, least(coalesce(end_time, $as_of), $as_of) AS e FROM task_feed
  WHERE cluster_id IS NOT NULL AND start_time < $as_of AND (end_time IS NULL OR end_time > start_time)
),
marks AS (
  SELECT cluster_id, event_time AS t FROM events UNION SELECT cluster_id, s FROM tasks UNION SELECT cluster_id, e FROM tasks
),
segments AS (SELECT cluster_id, t, lead(t, 1, $as_of) OVER (PARTITION BY cluster_id ORDER BY t) AS until FROM marks),
power AS (
  SELECT cluster_id, event_time AS t, max((event_type = 'STARTED')::INT) AS up
  FROM events WHERE event_type IN ('STARTED', 'TERMINATED') GROUP BY ALL
),
sizes AS (
  SELECT cluster_id, event_time AS t, max(num_workers) AS size FROM events WHERE num_workers IS NOT NULL GROUP BY ALL
),
states AS (
  SELECT s.cluster_id, (epoch_us(s.until) - epoch_us(s.t)) / 3.6e9 AS hours, coalesce(z.size, 0) AS size,
         EXISTS (SELECT 1 FROM tasks k WHERE k.cluster_id = s.cluster_id AND k.s <= s.t AND k.e > s.t) AS busy
  FROM segments s
  ASOF JOIN power p ON s.cluster_id = p.cluster_id AND s.t >= p.t
  ASOF LEFT JOIN sizes z ON s.cluster_id = z.cluster_id AND s.t >= z.t
  WHERE p.up = 1
)
SELECT cluster_id, sum(hours) AS up_hours, coalesce(sum(hours) FILTER (busy), 0) AS busy_hours,
       coalesce(sum(hours) FILTER (NOT busy), 0) AS idle_hours,
       coalesce(sum(hours * size) FILTER (NOT busy), 0) AS idle_worker_hours
FROM states GROUP BY cluster_id
"""


def _held_periods(events: DataFrame, cfg: RunConfig) -> DataFrame:
    """Periods in which a cluster was up (``kind`` up) or had ``value`` workers (``kind`` size), up to ``as_of``.

    A start wins over a stop at the same time, and the larger of two sizes.
    """
    before = events.where(F.col("event_time") < F.lit(cfg.as_of)).withColumn("begins", F.unix_micros("event_time"))
    started = F.when(F.col("event_type").isin("STARTED", "TERMINATED"), (F.col("event_type") == "STARTED").cast("long"))
    kinds = F.array(
        F.struct(F.lit("up").alias("kind"), started.alias("value")),
        F.struct(F.lit("size").alias("kind"), F.col("num_workers").alias("value")),
    )
    changes = before.select("cluster_id", "begins", F.inline(kinds)).where(F.col("value").isNotNull())
    changes = changes.groupBy("cluster_id", "kind", "begins").agg(F.max("value").alias("value"))
    # Newest first: the row before a change is the change that ends its period.
    backwards = changes.withColumn("back", -F.col("begins"))
    placed = global_order(backwards, ("cluster_id", "kind", "back"), previous=("cluster_id", "kind", "begins"))
    followed = (F.col("prev_cluster_id") == F.col("cluster_id")) & (F.col("prev_kind") == F.col("kind"))
    ends = F.when(followed, F.col("prev_begins")).otherwise(F.unix_micros(F.lit(cfg.as_of)))
    return placed.select("cluster_id", "kind", "begins", ends.alias("ends"), "value").where(F.col("value") != 0)


def _busy_periods(tasks: DataFrame, cfg: RunConfig) -> DataFrame:
    """Periods covered by a task; a running task covers all time up to ``as_of``."""
    covering = tasks.where(
        F.col("cluster_id").isNotNull()
        & (F.col("start_time") < F.lit(cfg.as_of))
        & (F.col("end_time").isNull() | (F.col("end_time") > F.col("start_time")))
    )
    return covering.select(
        "cluster_id",
        F.lit("busy").alias("kind"),
        F.unix_micros("start_time").alias("begins"),
        F.unix_micros(F.least("end_time", F.lit(cfg.as_of))).alias("ends"),
        F.lit(1).cast("long").alias("value"),
    )


def idle_time(events: DataFrame, tasks: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per cluster that was ever started: hours up, hours with and without a task, and idle worker hours."""
    periods = _held_periods(events, cfg).unionByName(_busy_periods(tasks, cfg))
    value = F.col("value")
    both_ends = F.array(
        F.struct(F.col("begins").alias("at"), value.alias("change")), F.struct(F.col("ends").alias("at"), (-value).alias("change"))
    )
    points = periods.select("cluster_id", "kind", F.inline(both_ends)).groupBy("cluster_id", "at")
    kinds = ("up", "busy", "size")
    points = points.agg(*[F.sum(F.when(F.col("kind") == k, F.col("change")).otherwise(0)).alias(k) for k in kinds])
    # All periods of a cluster end, so each sum is back at 0 where the next cluster begins.
    placed = global_order(points, ("cluster_id", "at"), {k: F.col(k) for k in kinds}, previous=("cluster_id", "at"))
    length = F.when(F.col("prev_cluster_id") == F.col("cluster_id"), F.col("at") - F.col("prev_at")).otherwise(0)
    up, busy, size = (F.col(f"run_{k}") - F.col(k) for k in kinds)
    spans = placed.select("cluster_id", length.alias("length"), (busy > 0).alias("busy"), size.alias("size")).where(up > 0)
    idle = F.when(~F.col("busy"), F.col("length")).otherwise(0)

    def hours(amount):
        return F.sum(amount) / MICROS_PER_HOUR

    return spans.groupBy("cluster_id").agg(
        hours(F.col("length")).alias("up_hours"),
        hours(F.col("length") - idle).alias("busy_hours"),
        hours(idle).alias("idle_hours"),
        hours(idle * F.col("size")).alias("idle_worker_hours"),
    )
