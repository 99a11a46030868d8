"""Data-quality report over the raw feeds: rule violations counted before refresh.

Each feed is read once.  Exact repeats are counted by grouping on every
column (NULL equal to NULL), which collapses copies map-side; per-row rules
are functions of the row, so identical rows share them and are counted with
their multiplicity from the same pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsvital.functions import EPOCH_MS_LIMIT, json_is_valid


def bad_epoch(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & (x != 0) & ~x.between(-EPOCH_MS_LIMIT, EPOCH_MS_LIMIT)


def _rule_counts(table: str, df: DataFrame, rules: dict[str, Column], repeats: bool) -> DataFrame:
    """One row per rule (and ``repeated_rows`` when asked) for one feed.

    Repeats are found without shuffling whole rows: rows are first grouped on
    two independent 64-bit hashes of all columns.  A hash group of one row is
    a distinct row; only rows of larger hash groups (true repeats, or the rare
    collision) are compared column by column.
    """
    cols = df.columns
    hashed = df.withColumns({"_h1": F.xxhash64(*cols), "_h2": F.hash(*cols)})
    flags = {f"_r_{n}": F.when(cond, 1).otherwise(0) for n, cond in rules.items()}
    by_hash = (
        hashed.select("_h1", "_h2", *[v.alias(k) for k, v in flags.items()])
        .groupBy("_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(k).alias(k) for k in flags])
    )
    parts = [
        by_hash.select(
            F.col("_n").alias("_rows"),
            F.when(F.col("_n") == 1, 1).otherwise(0).alias("_distinct"),
            *[F.col(k) for k in flags],
        )
    ]
    if repeats:
        shared = by_hash.where(F.col("_n") > 1).select("_h1", "_h2")
        candidates = hashed.join(shared, on=["_h1", "_h2"], how="left_semi").select(*cols)
        parts.append(
            candidates.groupBy(*cols)
            .agg(F.lit(0).alias("_rows"))
            .select(
                F.lit(0).cast("bigint").alias("_rows"),
                F.lit(1).alias("_distinct"),
                *[F.lit(0).cast("bigint").alias(k) for k in flags],
            )
        )
    unioned = reduce(DataFrame.unionByName, parts)
    totals = unioned.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).alias("_distinct"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in flags],
    )
    entries = [F.struct(F.lit(n).alias("rule"), F.col(f"_r_{n}").cast("bigint").alias("violations")) for n in rules]
    if repeats:
        entries.append(
            F.struct(
                F.lit("repeated_rows").alias("rule"),
                (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("violations"),
            )
        )
    return totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries)))


def feed_quality_report(
    cluster_feed: DataFrame,
    run_feed: DataFrame,
    job_feed: DataFrame,
    query_log: DataFrame,
    diagnostics: DataFrame,
) -> DataFrame:
    """Violations per (table_name, rule); every rule is listed, zero counts included."""
    parts = [
        _rule_counts(
            "cluster_feed", cluster_feed, {"bad_epoch": bad_epoch("start_time") | bad_epoch("terminated_time")}, True
        ),
        _rule_counts(
            "run_feed",
            run_feed,
            {
                "bad_epoch": bad_epoch("start_time") | bad_epoch("end_time"),
                "end_before_start": F.col("start_time").isNotNull()
                & F.col("end_time").isNotNull()
                & (F.col("start_time") != 0)
                & (F.col("end_time") != 0)
                & (F.col("end_time") < F.col("start_time")),
                "null_state": F.col("state").isNull(),
            },
            True,
        ),
        job_feed.agg(
            (
                F.count(F.lit(1))
                - F.count_distinct("job_id")
                - F.coalesce(F.max(F.when(F.col("job_id").isNull(), 1).otherwise(0)), F.lit(0))
            )
            .cast("bigint")
            .alias("violations")
        ).select(F.lit("job_feed").alias("table_name"), F.lit("repeated_job_id").alias("rule"), "violations"),
        _rule_counts("query_log", query_log, {"null_duration": F.col("duration_ms").isNull()}, True),
        _rule_counts(
            "diagnostics",
            diagnostics,
            {"malformed_json": F.col("properties_s").isNotNull() & ~json_is_valid("properties_s")},
            True,
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) over the raw feeds.

_BAD = "({c} IS NOT NULL AND {c} <> 0 AND {c} NOT BETWEEN -9223372036854 AND 9223372036854)"


def _repeats(table: str) -> str:
    return f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"


FEED_QUALITY_REPORT_SQL = f"""
SELECT 'cluster_feed' AS table_name, 'bad_epoch' AS rule,
       (SELECT count(*) FROM cluster_feed WHERE {_BAD.format(c='start_time')} OR {_BAD.format(c='terminated_time')}) AS violations
UNION ALL SELECT 'cluster_feed', 'repeated_rows', {_repeats('cluster_feed')}
UNION ALL SELECT 'run_feed', 'bad_epoch',
       (SELECT count(*) FROM run_feed WHERE {_BAD.format(c='start_time')} OR {_BAD.format(c='end_time')})
UNION ALL SELECT 'run_feed', 'end_before_start',
       (SELECT count(*) FROM run_feed WHERE start_time <> 0 AND end_time <> 0 AND end_time < start_time)
UNION ALL SELECT 'run_feed', 'null_state', (SELECT count(*) FROM run_feed WHERE state IS NULL)
UNION ALL SELECT 'run_feed', 'repeated_rows', {_repeats('run_feed')}
UNION ALL SELECT 'job_feed', 'repeated_job_id',
       (SELECT count(*) FROM job_feed) - (SELECT count(*) FROM (SELECT DISTINCT job_id FROM job_feed))
UNION ALL SELECT 'query_log', 'null_duration', (SELECT count(*) FROM query_log WHERE duration_ms IS NULL)
UNION ALL SELECT 'query_log', 'repeated_rows', {_repeats('query_log')}
UNION ALL SELECT 'diagnostics', 'malformed_json',
       (SELECT count(*) FROM diagnostics WHERE properties_s IS NOT NULL AND NOT json_valid(properties_s))
UNION ALL SELECT 'diagnostics', 'repeated_rows', {_repeats('diagnostics')}
"""
