"""Analyses of the table catalogue: staleness per schema and the largest stale tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.operators.gold import is_stale

MICROS_PER_DAY = 86_400_000_000


def stale_by_schema(table_metadata: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per catalog and schema: base tables, stale ones, and bytes held by the stale ones."""
    stale = is_stale(cfg)
    return table_metadata.groupBy("catalog_name", "schema_name").agg(
        F.count(F.lit(1)).alias("table_count"),
        F.count_if(stale).alias("stale_table_count"),
        F.sum(F.when(stale, F.col("table_size_bytes"))).alias("stale_bytes"),
    )


def largest_stale(table_metadata: DataFrame, cfg: RunConfig, k: int = 100) -> DataFrame:
    """The ``k`` largest stale base tables with their whole days idle, ranked 1..n."""
    order = [
        F.col("table_size_bytes").desc(),
        F.col("catalog_name").asc(),
        F.col("schema_name").asc(),
        F.col("table_name").asc(),
    ]
    top = (
        table_metadata.where(is_stale(cfg) & F.col("table_size_bytes").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    idle_micros = F.unix_micros(F.lit(cfg.as_of)) - F.unix_micros("last_access_time")
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "catalog_name",
        "schema_name",
        "table_name",
        "table_size_bytes",
        "last_access_time",
        F.floor(idle_micros / F.lit(MICROS_PER_DAY)).cast("bigint").alias("days_idle"),
    )


# Reference SQL (DuckDB) over the raw feeds.

STALE_TABLES_BY_SCHEMA_SQL = """
SELECT catalog_name, schema_name, count(*) AS table_count,
       count(*) FILTER (WHERE last_access_time < $stale_cutoff) AS stale_table_count,
       CAST(sum(table_size_bytes) FILTER (WHERE last_access_time < $stale_cutoff) AS BIGINT) AS stale_bytes
FROM table_inventory WHERE table_type = 'BASE TABLE'
GROUP BY ALL
"""

LARGEST_STALE_TABLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY table_size_bytes DESC, catalog_name, schema_name, table_name) AS INTEGER) AS rank,
       catalog_name, schema_name, table_name, table_size_bytes, last_access_time,
       CAST(floor((epoch_us($as_of) - epoch_us(last_access_time)) / 86400000000) AS BIGINT) AS days_idle
FROM table_inventory
WHERE table_type = 'BASE TABLE' AND last_access_time < $stale_cutoff AND table_size_bytes IS NOT NULL
ORDER BY rank LIMIT 100
"""
