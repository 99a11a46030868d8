"""opsvital: platform-health telemetry marts on Apache Spark.

Raw telemetry of a data platform (cluster and job listings, query and job
logs, table and cluster inventories, a diagnostic log) is normalised into
bronze tables, enriched and joined into silver tables, and aggregated into
gold metric tables and dashboard queries.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.
"""

from opsvital.config import RunConfig, resolve_config
from opsvital.sources import FeedSource, TableStore

__all__ = ["FeedSource", "RunConfig", "TableStore", "resolve_config"]
