"""Layered table store: one Spark database per layer, tables replaced whole.

Each layer ``bronze``, ``silver`` and ``gold`` of a namespace is the database
``<namespace>_<layer>``.  A write stores the whole table as a new version and
then points the catalog to it.  Runs at the same time do not disturb each
other: a run reads the versions that it wrote itself, and else the newest
complete one.  Refreshes are idempotent and restartable.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsvital.sources.versions import VersionedFolder

LAYERS = ("bronze", "silver", "gold")


def _run_key(as_of: datetime) -> str:
    """A run's reporting instant in whole microseconds, as part of a folder's name."""
    return str((as_of - datetime.fromtimestamp(0, timezone.utc)) // timedelta(microseconds=1))


# Stores of one process share its catalog.
_catalog = threading.RLock()


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one table write (``reused``: kept from an earlier, interrupted run)."""

    layer: str
    table_name: str
    rows_written: int | None
    skipped: bool = False
    reused: bool = False


class TableStore:
    """Reads and replaces the tables of one namespace.

    root       folder that holds the layer databases; defaults to the session's
               ``spark.sql.warehouse.dir`` (shared storage on a cluster)
    namespace  prefix of the layer databases
    """

    def __init__(self, spark: SparkSession, namespace: str = "opsvital", root: str | None = None):
        if not namespace.replace("_", "").isalnum():
            raise ValueError(f"namespace must be alphanumeric with underscores: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self._ensured: set[str] = set()
        self._own: dict[tuple[str, str], str] = {}

    # -- names and places -------------------------------------------------
    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.namespace}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def location(self, layer: str, table: str | None = None) -> str:
        base = f"{self.root}/{self.database(layer)}.db"
        return base if table is None else f"{base}/{table}"

    def ensure_layers(self, layers=LAYERS) -> None:
        """Create the layer databases if absent (safe to call from concurrent writers)."""
        with _catalog:
            for layer in layers:
                if layer in self._ensured:
                    continue
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.location(layer)}'"
                )
                self._ensured.add(layer)

    # -- reads --------------------------------------------------------------
    def _version(self, layer: str, table: str) -> str | None:
        own = self._own.get((layer, table))
        return own or VersionedFolder(self.spark, self.location(layer, table)).newest()

    def exists(self, layer: str, table: str) -> bool:
        """True when the table or view is stored, by this or an earlier session."""
        if self._version(layer, table):
            return True
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def read_as_of(self, layer: str, table: str, as_of: datetime) -> DataFrame | None:
        """The newest version that a run with this reporting instant stored, None if there is none."""
        version = VersionedFolder(self.spark, self.location(layer, table)).newest(_run_key(as_of))
        return self.spark.read.parquet(version) if version else None

    def read(self, layer: str, table: str) -> DataFrame:
        """The stored table: the version this store wrote, else the newest one."""
        version = self._version(layer, table)
        if version:
            return self.spark.read.parquet(version)
        if not self.exists(layer, table):
            raise LookupError(f"table {self.database(layer)}.{table} is not stored")
        return self.spark.table(self.qualified(layer, table))

    # -- writes -------------------------------------------------------------
    def write(
        self, layer: str, table: str, df: DataFrame, skip_empty: bool = False, as_of: datetime | None = None
    ) -> WriteResult:
        """Replace ``layer.table`` with ``df``, of the run at ``as_of``, and report the rows written.

        With ``skip_empty`` an empty ``df`` leaves an existing table (or its
        absence) untouched.  The row count is read back from the stored
        Parquet files, whose footers hold it, so the data is not scanned again.
        """
        self.ensure_layers([layer])
        if skip_empty and df.isEmpty():
            return WriteResult(layer, table, None, skipped=True)
        tag = _run_key(as_of) if as_of else ""
        version = VersionedFolder(self.spark, self.location(layer, table)).write(df, tag)
        self._own[layer, table] = version
        self._register(layer, table, version, df.schema)
        return WriteResult(layer, table, self.spark.read.schema(df.schema).parquet(version).count())

    def _register(self, layer: str, table: str, version: str, schema: StructType) -> None:
        """Point the catalog's table to a version, so that SQL and views find it."""
        name = self.qualified(layer, table)
        with _catalog:
            if self.spark.catalog.tableExists(f"{self.database(layer)}.{table}"):
                if self.spark.table(name).schema.simpleString() == schema.simpleString():
                    self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
                    return
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")

    def publish_view(self, layer: str, view: str, select_sql: str) -> None:
        """Create or replace a catalog view whose body is ``select_sql``."""
        self.ensure_layers([layer])
        with _catalog:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, view)} AS {select_sql}")


def results_frame(spark: SparkSession, results: list[WriteResult], with_layer: bool = False) -> DataFrame:
    """Report of the tables written (skipped tables are left out)."""
    written = [r for r in results if not r.skipped]
    if with_layer:
        return spark.createDataFrame(
            [(r.layer, r.table_name, r.rows_written) for r in written],
            "layer string, table_name string, rows_written bigint",
        )
    return spark.createDataFrame(
        [(r.table_name, r.rows_written) for r in written], "table_name string, rows_written bigint"
    )


class RunLedger:
    """Which tables a refresh has finished, per reporting instant.

    Each finished table adds a small Parquet folder of its own under the store
    root.  A resumed refresh reads back the entries of its own ``as_of`` (at most
    one per table) and skips what is already done, so a stop late in a long
    refresh does not redo its early layers.
    """

    SCHEMA = "run long, layer string, table_name string, rows_written long"

    def __init__(self, store: TableStore):
        self.store = store
        self.path = f"{store.root}/{store.namespace}_runs"

    @staticmethod
    def _run_key(as_of) -> int:
        return int(as_of.timestamp())

    def record(self, as_of, result: WriteResult) -> None:
        spark = self.store.spark
        row = [(self._run_key(as_of), result.layer, result.table_name, result.rows_written)]
        spark.createDataFrame(row, self.SCHEMA).write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def finished(self, as_of) -> dict[tuple[str, str], int | None]:
        spark = self.store.spark
        try:
            entries = spark.read.schema(self.SCHEMA).option("recursiveFileLookup", True).parquet(self.path)
        except AnalysisException:
            return {}
        mine = entries.where(entries["run"] == self._run_key(as_of)).select("layer", "table_name", "rows_written")
        return {(r.layer, r.table_name): r.rows_written for r in mine.collect()}
