"""Exact copies of documents, by a tree of merged digest runs.

Texts are equal when they match after each run of white space becomes one
space.  Every partition sums up its rows in a run: for each SHA-256 digest, the
smallest document and the number of rows.  The runs of ``FAN`` partitions are
then merged into one, those runs again by ``FAN``, and so on until a single
run, spread over all tasks by digest, is left.  A merge keeps the smallest
document of each digest, so a text that makes up a third of all rows adds at
most ``FAN`` entries to any merge.

NULL text counts as empty.  A row without an id loses to any row with one.  Of
rows that share id and text, one stays, so repeated rows are copies too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsvital.llm.common import SPACE_RUN, settle, table, text_or_empty

# Runs merged into one.
FAN = 16
# Groups of copies whose kept document is sent to every task: those with more than this share of all rows.
LARGE = 1 / 2000

# Reference SQL (DuckDB) for ids that never repeat.
EXACT_COPIES_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""


def merged_runs(rows: DataFrame) -> DataFrame:
    """For each ``digest`` of ``rows`` (with ``doc_id`` and ``row``), its smallest document ``first`` and ``size``."""
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    runs = rows.select(F.spark_partition_id().alias("run"), "digest", document.alias("first"), F.lit(1).alias("size"))
    last = runs.agg(F.max("run")).first()[0] or 0
    while True:
        merged = F.floor(F.col("run") / FAN).alias("run")
        runs = runs.groupBy(merged, "digest").agg(F.min("first").alias("first"), F.sum("size").alias("size"))
        last //= FAN
        if last == 0:
            return runs.drop("run")


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``, ``row``: a unique number), the document that stays for it.

    Returns ``doc_id``, ``row``, ``digest``, ``keep_id``, ``size`` (rows with this text) and ``kept``.
    """
    digest = F.unhex(F.sha2(F.regexp_replace(text_or_empty(), SPACE_RUN, " "), 256))
    rows = settle(docs.select("doc_id", "row", digest.alias("digest")))
    groups = settle(merged_runs(rows).where("size > 1"))
    # There are at most 1 / LARGE large groups, so they fit in every task; no other text weighs on its task.
    large = F.col("size") > LARGE * rows.count()
    in_large = rows.join(F.broadcast(groups.where(large)), "digest")
    others = rows.join(F.broadcast(groups.where(large).select("digest")), "digest", "left_anti")
    found = in_large.unionByName(others.join(groups.where(~large), "digest", "left"), allowMissingColumns=True)
    alone = F.col("size").isNull()
    return found.select(
        "doc_id",
        "row",
        "digest",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("size"),
        (alone | (F.col("first.row") == F.col("row"))).alias("kept"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text; all columns stay as they are."""
    stored = settle(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    groups = copy_groups(stored.select("doc.doc_id", "doc.text", "row"))
    return stored.join(groups.where(~F.col("kept")).select("row"), "row", "left_anti").select("doc.*")


def copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal document that stays and how many rows hold its text."""
    docs = table(spark, folder, "documents")
    groups = copy_groups(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
    return groups.select(
        "doc_id", "keep_id", F.col("size").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
