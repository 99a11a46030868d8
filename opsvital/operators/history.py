"""Platform health by day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.functions import utc_date

PLATFORM_HEALTH_HISTORY_SQL = """
WITH counts AS (
  SELECT make_timestamp(start_time * 1000) AS t, 'run' AS kind, state.result_state AS status, NULL AS ms FROM run_feed
  WHERE start_time <> 0 AND abs(start_time) <= 9223372036854
  UNION ALL SELECT start_time AT TIME ZONE 'UTC', 'statement', NULL, duration_ms FROM query_log
  UNION ALL SELECT TimeGenerated AT TIME ZONE 'UTC', Category, Status_s, NULL FROM diagnostics
  WHERE Category IN ('Clusters', 'Workspace')
)
SELECT t::DATE AS health_date,
       count(*) FILTER (kind = 'run') AS job_runs,
       count(*) FILTER (kind = 'run' AND status = 'FAILED') AS failed_runs,
       count(*) FILTER (kind = 'statement') AS statements,
       count(*) FILTER (kind = 'statement' AND ms > $slow_ms) AS slow_statements,
       count(*) FILTER (kind = 'Clusters') AS startup_attempts,
       count(*) FILTER (kind = 'Clusters' AND status = 'Succeeded') AS startup_success,
       count(*) FILTER (kind = 'Clusters' AND status = 'Failed') AS startup_failures,
       count(*) FILTER (kind = 'Workspace') AS uptime_checks,
       count(*) FILTER (kind = 'Workspace' AND status = 'Unavailable') AS downtime_events
FROM counts WHERE t IS NOT NULL GROUP BY ALL
"""


def _on(days: Collection[date] | None, rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with a time, on ``days`` if given; the range of the days is pushed down to the scan."""
    rows = rows.where(F.col(column).isNotNull())
    if days is None:
        return rows
    first, last = (datetime.combine(d, time(), timezone.utc) for d in (min(days), max(days) + timedelta(1)))
    within = (F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(last))
    return rows.where(within & utc_date(column).isin(*days))


def daily_health(
    job_runs: DataFrame, query_log: DataFrame, diagnostics: DataFrame, cfg: RunConfig, days: Collection[date] | None = None
) -> DataFrame:
    """Per UTC date with any record: runs, statements, cluster starts and uptime checks, and the bad ones of each.

    With ``days`` only these dates are computed.
    """
    if days is not None and not days:
        raise ValueError("no days to compute")
    status, category = F.col("Status_s"), F.col("Category")
    feeds = [
        (job_runs, "start_time", {"job_runs": F.lit(True), "failed_runs": F.col("result_state") == "FAILED"}),
        (query_log, "start_time", {"statements": F.lit(True), "slow_statements": F.col("duration_ms") > cfg.slow_ms}),
        (
            diagnostics.where(category.isin("Clusters", "Workspace")),
            "TimeGenerated",
            {
                "startup_attempts": category == "Clusters",
                "startup_success": (category == "Clusters") & (status == "Succeeded"),
                "startup_failures": (category == "Clusters") & (status == "Failed"),
                "uptime_checks": category == "Workspace",
                "downtime_events": (category == "Workspace") & (status == "Unavailable"),
            },
        ),
    ]
    counts, names = None, []
    for rows, column, conditions in feeds:
        per_day = _on(days, rows, column).groupBy(utc_date(column).alias("health_date"))
        per_day = per_day.agg(*[F.count_if(condition).alias(name) for name, condition in conditions.items()])
        counts = counts.unionByName(per_day, allowMissingColumns=True) if counts else per_day
        names += conditions
    return counts.groupBy("health_date").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])
