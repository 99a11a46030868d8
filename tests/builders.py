"""Build small feed DataFrames from partial rows, with the declared feed schemas."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from opsvital.sources.schemas import FEED_SCHEMAS

T0_MS = 1704067200000  # 2024-01-01T00:00:00Z in epoch milliseconds
AS_OF = datetime(2024, 2, 5, tzinfo=timezone.utc)
CUT = AS_OF - timedelta(days=30)
STALE = AS_OF - timedelta(days=7)
HOUR_BEFORE = AS_OF - timedelta(hours=1)
MS = timedelta(milliseconds=1)


def feed(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A feed with the given rows; columns a row leaves out are NULL."""
    schema = FEED_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.names)
    if unknown:
        raise KeyError(f"{name} has no columns {sorted(unknown)}")
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def run_state(result_state=None, life_cycle_state=None, state_message=None) -> dict:
    return {"result_state": result_state, "life_cycle_state": life_cycle_state, "state_message": state_message}
