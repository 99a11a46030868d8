"""Scans of landed feeds.

A feed lives under a root folder as ``<name>.parquet`` (a file or a folder of
part files), or as JSON Lines in ``<name>.json`` / ``<name>.jsonl``.  Every
scan uses the declared schema of ``schemas.FEED_SCHEMAS``; JSON is read in
FAILFAST mode so that a malformed landed line stops the refresh instead of
turning into an all-NULL row that would inflate counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsvital.sources.schemas import FEED_SCHEMAS

_SUFFIXES = {"parquet": (".parquet", ""), "json": (".jsonl", ".json")}


class FeedMissing(LookupError):
    """Raised when a feed is not landed under the root folder."""


class FeedSource:
    """Reads the named feeds of one landing folder with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in _SUFFIXES:
            raise ValueError(f"unsupported feed format {fmt!r}; use one of {sorted(_SUFFIXES)}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def schema(self, name: str) -> StructType:
        return FEED_SCHEMAS[name]

    def _candidates(self, name: str) -> list[str]:
        return [f"{self.root}/{name}{suffix}" for suffix in _SUFFIXES[self.fmt]]

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        """Scan with the declared schema and keep exactly its columns.

        Folder partitions outside the schema (``batch=``, ``day=`` landing
        folders) are not carried into the tables; partitions named like a
        declared column (``Category=``) are used for pruning.
        """
        reader = self.spark.read.schema(schema)
        if self.fmt == "json":
            df = reader.option("mode", "FAILFAST").json(path)
        else:
            df = reader.parquet(path)
        return df.select(*schema.fieldNames())

    def read(self, name: str) -> DataFrame:
        """Lazily scan feed ``name``; raises FeedMissing when it is not landed."""
        schema = self.schema(name)
        for path in self._candidates(name):
            try:
                return self._scan(path, schema)
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                    raise
        raise FeedMissing(f"feed {name!r} not found under {self.root}")

    def read_optional(self, name: str) -> DataFrame | None:
        """Scan feed ``name`` or return None when it is not landed (optional sources)."""
        try:
            return self.read(name)
        except FeedMissing:
            return None

    def locate(self, name: str) -> str:
        """Path of the landed feed ``name`` (the first candidate Spark can resolve)."""
        schema = self.schema(name)
        for path in self._candidates(name):
            try:
                self._scan(path, schema)
                return path
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                    raise
        raise FeedMissing(f"feed {name!r} not found under {self.root}")


def empty_feed(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of feed ``name``."""
    return spark.createDataFrame([], FEED_SCHEMAS[name])


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Union batches whose columns differ, matching columns by name.

    Columns a batch lacks become NULL; duplicates stay (UNION ALL).  Column
    order follows the first batch, then columns first seen in later ones.
    """
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
