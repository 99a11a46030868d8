"""Command line: run a refresh or a report over one landing folder.

    python -m opsvital refresh --feeds /landing/2027-01-01 [--as-of 2027-01-01T00:00:00Z] [--namespace health]
    python -m opsvital report gold_job_metrics --feeds /landing/2027-01-01 [--out /reports/jobs.parquet]
    python -m opsvital list

A refresh writes bronze, silver and gold into the namespace's databases and
prints the rows written per table.  A report is written as Parquet to
``--out`` or, without it, its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from opsvital.config import RunConfig, resolve_config
from opsvital.plans import refresh
from opsvital.plans import reports
from opsvital.sources import FeedSource, TableStore, results_frame


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_") and name != "store_for"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="opsvital", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="refresh bronze, silver and gold")
    run.add_argument("--feeds", required=True)
    run.add_argument("--as-of", help="reporting instant, by default the session's or the current time")
    run.add_argument("--lookback-days", type=int, default=RunConfig.lookback_days)
    run.add_argument("--slow-ms", type=int, default=RunConfig.slow_ms)
    run.add_argument("--stale-days", type=int, default=RunConfig.stale_days)
    run.add_argument("--per-cluster", action="store_true", help="sum start counters per cluster in infra_health")
    run.add_argument("--namespace", default="opsvital")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument("--views", action="store_true", help="also publish the silver views")
    run.add_argument(
        "--resume", action="store_true", help="skip tables an interrupted run with the same --as-of already wrote"
    )
    one = sub.add_parser("report", help="run one report")
    one.add_argument("name", choices=report_names())
    one.add_argument("--feeds", required=True)
    one.add_argument("--as-of", help="reporting instant, by default the session's or the current time")
    one.add_argument("--out")
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"opsvital-{args.command}").getOrCreate()
    if args.command == "refresh":
        cfg = resolve_config(
            spark,
            args.as_of,
            lookback_days=args.lookback_days,
            slow_ms=args.slow_ms,
            stale_days=args.stale_days,
            per_cluster=args.per_cluster,
        )
        store = TableStore(spark, namespace=args.namespace)
        sources = refresh.default_sources(FeedSource(spark, args.feeds, args.format))
        results = refresh.refresh_all(store, sources, cfg, resume=args.resume)
        if args.views:
            refresh.publish_views(store, cfg)
        results_frame(spark, results, with_layer=True).show(100, truncate=False)
        return 0
    df = getattr(reports, args.name)(spark, args.feeds, args.as_of)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
