"""Tables kept by day, of which any days can be computed anew.

Every write adds its days to the table's folder, marked with the time of the
write, and a reader takes the newest entry of each day.  Other days stay as
they are, also when their source rows are gone, and writes at the same time
don't disturb each other.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DailyTable:
    """One row for each value of ``day``."""

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.spark, self.path, self.day = spark, path.rstrip("/"), day

    def write(self, rows: DataFrame) -> None:
        """Replace the days that ``rows`` holds."""
        rows.withColumn("written", F.lit(time.time_ns())).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame | None:
        """The newest row of each day, None if nothing is stored."""
        try:
            entries = self.spark.read.parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            return None
        columns = [c for c in entries.columns if c != "written"]
        newest = entries.groupBy(self.day).agg(F.max_by(F.struct(*columns), "written").alias("row"))
        return newest.select("row.*")
