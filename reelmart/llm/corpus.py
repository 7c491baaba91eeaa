"""Readers for corpus tables stored as NAME.parquet in one directory, and shared settings for the built-in jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.toxicity import ToxicityModel, train_toxicity

TOKENIZER_NAME = "word_bpe_49k.json"
SMALL_FILE_BYTES = 128 * 2**20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `pages`, `benchmark`, `labels`, `embeddings` or `conversations`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file so it doesn't run as one task."""
    df = read_table(spark, corpus_dir, name)
    file_sizes = (
        df.select("_metadata.file_size").take(1) if len(df.inputFiles()) == 1 else []
    )
    is_small = any(size <= SMALL_FILE_BYTES for (size,) in file_sizes)
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small else df


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the standard tokenizer's path. The directory defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    return os.path.join(tokenizer_dir, TOKENIZER_NAME)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus documents and labels, excluding holdout labels."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, corpus_dir, "documents"), train_labels)
