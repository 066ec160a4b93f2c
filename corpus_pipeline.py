"""Clean the ``documents`` table for training: five stages, each stored before the next one reads it.

Toxic and low-quality documents go first, then all but one document of each group of near
duplicates, then documents that hold a benchmark item. What is left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.bpe import encode_texts
from martkit.llm.common import read_table, staged
from martkit.llm.decontamination import remove_contaminated
from martkit.llm.line_quality import quality_score
from martkit.llm.near_duplicates import drop_near_duplicates
from martkit.llm.toxicity import toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of all labelled texts does not call toxic."""
    return docs.where(toxicity_score(docs, read_table(spark, sf_dir, "labels"), F.lit(False)) < 0.3)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of all labelled texts calls good."""
    return docs.where(quality_score(docs, read_table(spark, sf_dir, "labels"), F.lit(False)) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the documents that are left."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
