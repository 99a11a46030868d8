"""Tables kept in whole versions, safe for readers and writers at the same time.

Every write makes a new folder below the table's folder.  Spark marks it as
complete at the end, and only complete versions are read, the newest first.
Nothing is changed in place, so a reader keeps its version while others write,
and a write that stops halfway leaves the table as it was.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DONE = "_SUCCESS"


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, df: DataFrame, tag: str = "") -> str:
        """Store ``df`` as the newest version and return its path; ``tag`` says what the version belongs to."""
        version = f"{self.path}/version-{time.time_ns():020d}-{tag}-{uuid.uuid4().hex}"
        df.write.parquet(version)
        return version

    def newest(self, tag: str | None = None) -> str | None:
        """The path of the newest complete version, or of the newest with this ``tag``; None if there is none."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        files = hadoop.Path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = files.globStatus(hadoop.Path(f"{self.path}/version-{'*' if tag is None else f'*-{tag}-*'}/{DONE}")) or []
        names = [f.getPath().getParent().getName() for f in found]
        return f"{self.path}/{max(names)}" if names else None
