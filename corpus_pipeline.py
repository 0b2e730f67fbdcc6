"""Turn raw documents into token files for training, in five stages.

Each stage takes the documents that the one before left. Its result is
written as Parquet to the shared working folder and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.leaks import without_leaks
from farebox.llm.mixing import mix_documents
from farebox.llm.near_texts import one_of_each_group
from farebox.llm.quality import keep_good_documents
from farebox.llm.tables import Steps, read_table
from farebox.llm.tokens import tokenized


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good_documents(spark, docs, sf_dir)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return one_of_each_group(docs)


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each source its share of all words; documents may then occur up to three times."""
    return mix_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and list the documents in them."""
    return tokenized(docs)


STAGES = [
    ("good_quality", good_quality),
    ("no_near_copies", no_near_copies),
    ("no_benchmark_leaks", no_benchmark_leaks),
    ("mixed_sources", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    steps = Steps(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = steps.save(stage(spark, docs, sf_dir), name)
    return docs
