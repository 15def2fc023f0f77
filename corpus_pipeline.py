"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it left, and is written as
Parquet before the next one starts, so a lost executor costs a re-read at most.

Documents need no id: rows without one, or with a repeated one, are kept apart.  A
document without words fails the quality rules; an empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dropcast.llm.mixing import mixed_documents
from dropcast.llm.ngram_join import distinct_documents
from dropcast.llm.packing import pack_documents
from dropcast.llm.quality_rules import keep_good
from dropcast.llm.staging import stage, table
from dropcast.llm.suffix_dedup import trimmed_documents
from dropcast.llm.tokens import default_vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return distinct_documents(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that occur earlier in the corpus."""
    return trimmed_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences: one row per piece."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; return the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name)
    return docs
