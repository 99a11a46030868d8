"""Run settings shared by every layer.

A run has one reporting instant, ``as_of``, captured once and used for every
cutoff and every ``ingestion_ts``, so that all tables of one refresh agree and
a rerun with the same instant reproduces the same tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

# Session setting, and environment variable, that pin the reporting instant (ISO 8601, UTC if no zone).
AS_OF_SETTING = "opsvital.as_of"
AS_OF_VARIABLE = "OPSVITAL_AS_OF"


def current_time() -> datetime:
    return datetime.now(timezone.utc)


def as_utc(value: datetime | str) -> datetime:
    """Return ``value`` as an aware UTC datetime; naive values are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


@dataclass(frozen=True)
class RunConfig:
    """Settings of one refresh.

    as_of          the run's single reporting instant (aware, UTC); by default the time at which the settings are made
    lookback_days  history window of the event feeds, inclusive at the cutoff
    slow_ms        a statement is slow when strictly above this duration
    stale_days     a table is stale when last read strictly before as_of minus this
    active_states  managed-pipeline states that count as active
    per_cluster    store infra_health with its counters summed per cluster, not per cluster and resource
    """

    as_of: datetime = field(default_factory=current_time)
    lookback_days: int = 30
    slow_ms: int = 30_000
    stale_days: int = 7
    active_states: tuple[str, ...] = ("ACTIVE",)
    per_cluster: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_utc(self.as_of))

    @property
    def lookback_cutoff(self) -> datetime:
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def stale_cutoff(self) -> datetime:
        return self.as_of - timedelta(days=self.stale_days)

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)


def resolve_config(spark: SparkSession, as_of: datetime | str | None = None, **settings) -> RunConfig:
    """Build the run settings: explicit ``as_of``, else the session's, the environment's or the current time."""
    as_of = as_of or spark.conf.get(AS_OF_SETTING, None) or os.environ.get(AS_OF_VARIABLE) or current_time()
    return RunConfig(as_of=as_of, **settings)


def _duck_ts(value: datetime) -> str:
    return f"TIMESTAMPTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


def render_sql(template: str, cfg: RunConfig) -> str:
    """Fill the run settings into a reference SQL text (DuckDB dialect).

    Placeholders: ``$as_of``, ``$lookback_cutoff``, ``$stale_cutoff`` (UTC
    timestamp literals) and ``$slow_ms``.
    """
    from string import Template

    return Template(template).substitute(
        as_of=_duck_ts(cfg.as_of),
        lookback_cutoff=_duck_ts(cfg.lookback_cutoff),
        stale_cutoff=_duck_ts(cfg.stale_cutoff),
        slow_ms=str(int(cfg.slow_ms)),
    )
