"""Turns raw documents into packed training sequences, one stored stage at a time.

Each stage reads all that the one before it kept.  Stages are stored as Parquet, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from millstream.llm import packing, quality_model, quality_rules, simhash
from millstream.llm.tables import documents, labels
from millstream.session import run_folder


def follow_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or read unlike trusted ones."""
    return quality_rules.keep_good(docs, quality_rules.trusted_documents(labels(spark, tables)))


def classify_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones."""
    return quality_model.keep_good(docs, quality_model.train(docs, labels(spark, tables)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", classify_quality),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; stores each under the shared folder."""
    folder, docs = run_folder(spark, "corpus_pipeline"), documents(spark, tables)
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
