"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  Its result is
stored before the next stage reads it, so a lost executor never sets the work
back by more than a stage:

1. quality rules learned from the labels reject poor documents;
2. of near-duplicate documents one stays;
3. personal data is masked;
4. sources are repeated or thinned out to their target weights;
5. texts become SentencePiece ids.

NULL texts fail the first stage.  Extra columns pass through all stages but the last.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opsvital.llm.common import table
from opsvital.llm.decision_list import keep_good_documents
from opsvital.llm.minhash import drop_near_duplicates
from opsvital.llm.mixing import repeated_documents
from opsvital.llm.pieces import encode_documents
from opsvital.llm.pii import mask_personal_data
from opsvital.streaming.jobs import checkpoint_root

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return repeated_documents(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return encode_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is kept below the shared checkpoint folder."""
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
