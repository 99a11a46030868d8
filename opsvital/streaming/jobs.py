"""Continuous summaries over landed feeds read as streams.

Each job reads a feed folder as a file stream (files in arrival order) with
the feed's declared schema, keeps its aggregation state in a checkpoint, and
publishes the complete current result to a Parquet table after every
micro-batch.  Publishing the whole result as a new version makes the sink
idempotent: if a batch is replayed after a failure, the same content is
published again, so a restart neither loses nor double
counts rows.  No watermark is set because no record may be dropped for
being late; the state therefore holds one row per group (per cluster and
resource, per hour and resource, per job), which grows with the fleet and
with time, not with the number of records.

The landing job is the exception: it appends raw records through Spark's
file sink, whose commit log makes every file land exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.config import RunConfig
from opsvital.functions.expressions import MS_PER_MINUTE
from opsvital.operators import bronze as B
from opsvital.operators import diagnostics as D
from opsvital.operators import gold as G
from opsvital.sources.checkpoints import checkpoint_root
from opsvital.sources.schemas import FEED_SCHEMAS
from opsvital.sources.versions import VersionedFolder


def read_feed_stream(spark: SparkSession, feed_root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed ``name`` under ``feed_root`` as a file stream with its declared schema.

    The path is given as a one-alternative glob so that it may be a single
    landed file or a folder that receives new part files.
    """
    schema = FEED_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(f"{feed_root.rstrip('/')}/{{{name}.parquet}}")
    return stream.select(*schema.fieldNames())


@dataclass(frozen=True)
class StreamPlaces:
    """Where a continuous job keeps its checkpoint and publishes its table."""

    checkpoint: str
    table: str


def stream_places(
    spark: SparkSession, namespace: str, job: str, table_root: str | None = None, run_token: str | None = None
) -> StreamPlaces:
    """Stable places of a continuous job: restarting with the same places resumes it.

    ``run_token`` gives a one-off run its own checkpoint (and, for landing,
    its own table) instead.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    table_root = (table_root or f"{warehouse}/{namespace}_streams.db").rstrip("/")
    suffix = f"/runs/{run_token}" if run_token else ""
    return StreamPlaces(f"{checkpoint_root(spark)}/{namespace}/{job}{suffix}", f"{table_root}/{job}")


def remove_checkpoint(spark: SparkSession, places: StreamPlaces) -> None:
    """Delete the checkpoint of a finished one-off run (only ever called on a run's own checkpoint).

    Needs the classic (JVM-backed) session; elsewhere the checkpoint is left in place.
    """
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return
    path = jvm.org.apache.hadoop.fs.Path(places.checkpoint)
    path.getFileSystem(conf).delete(path, True)


def run_complete(result: DataFrame, places: StreamPlaces, until_done: bool = True):
    """Start ``result`` (a streaming aggregate) publishing its full result after every batch.

    With ``until_done`` the query processes what has landed and stops
    (available-now trigger); otherwise it keeps running and the caller owns it.
    """

    spark = result.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        VersionedFolder(spark, places.table).write(batch)

    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", places.checkpoint)
    )
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_published(spark: SparkSession, places: StreamPlaces, schema) -> DataFrame:
    """The table a continuous job publishes (empty with ``schema`` before its first batch)."""
    try:
        newest = VersionedFolder(spark, places.table).newest()
        return spark.read.schema(schema).parquet(newest or places.table)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def land(stream: DataFrame, places: StreamPlaces, until_done: bool = True):
    """Append raw records to a Parquet table exactly once (file sink with a commit log)."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", places.table)
        .option("checkpointLocation", places.checkpoint)
    )
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# -- the continuous summaries (streaming DataFrames) ---------------------------


def monitor_clusters_stream(diagnostics: DataFrame) -> DataFrame:
    """Cluster start events per (ClusterId, _ResourceId) over every record received (no lookback)."""
    return D.monitor_clusters(diagnostics)


def hourly_cluster_startup_stream(diagnostics: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of cluster start events per resource.

    Windows are epoch-aligned, so they are UTC hours; a late record still
    updates its own hour because no watermark closes it.
    """
    events = diagnostics.where(F.col("Category") == "Clusters")
    return (
        events.groupBy(F.window("TimeGenerated", "1 hour").alias("w"), "_ResourceId")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("Status_s") == "Succeeded").alias("successes"),
            F.count_if(F.col("Status_s") == "Failed").alias("failures"),
        )
        .select(F.col("w.start").alias("window_start"), "_ResourceId", "attempts", "successes", "failures")
    )


def query_performance_stream(query_log: DataFrame, cfg: RunConfig) -> DataFrame:
    """One running row: mean duration, slow statements and statements over every record received."""
    ms = F.col("duration_ms")
    return query_log.agg(
        G.exact_mean(ms).alias("avg_query_ms"),
        F.count_if(ms > cfg.slow_ms).alias("slow_query_count"),
        F.count(F.lit(1)).alias("query_count"),
    )


def job_metrics_stream(run_feed: DataFrame, job_feed: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per (job_id, name) run metrics from streamed runs joined to static job definitions."""
    runs = B.job_runs(run_feed, cfg)
    definitions = B.job_definitions(job_feed, cfg).select("job_id", "name")
    joined = runs.join(definitions, on="job_id", how="left")
    return joined.groupBy("job_id", "name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("result_state") == "SUCCESS").alias("successful_runs"),
        F.count_if(F.col("result_state") == "FAILED").alias("failed_runs"),
        G.exact_mean(F.col("duration_ms"), MS_PER_MINUTE).alias("avg_duration_minutes"),
    )


__all__ = [
    "StreamPlaces",
    "hourly_cluster_startup_stream",
    "job_metrics_stream",
    "land",
    "monitor_clusters_stream",
    "query_performance_stream",
    "read_feed_stream",
    "read_published",
    "run_complete",
    "stream_places",
]
