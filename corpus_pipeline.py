"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on what the stage before it kept.
All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.compression_rules import judge_quality
from tidemark.llm.near_duplicates import near_duplicate_classes
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import fitted_quality_classifier
from tidemark.llm.scratch import saved
from tidemark.llm.subwords import read_pipeline

#: Documents go if the classifier gives them less than this probability of being good.
LEAST_QUALITY = 0.2


def _whole(docs: DataFrame) -> DataFrame:
    """Texts beside their whole rows, so that no column of the documents meets one of a result."""
    return docs.select(F.struct("*").alias("document"), "text")


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that resemble the good labelled ones."""
    scored = fitted_quality_classifier(spark, tables).score(_whole(docs))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("document.*")


def prose_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(_whole(docs)).where("kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates; of repeated rows, one."""
    dropped = near_duplicate_classes(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' ids in sequences of at most 2,048."""
    return pack_documents(docs, read_pipeline(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_documents),
    ("quality rules", prose_documents),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents, each saved before the next one reads it."""
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
