"""Queries that run each operator on a full corpus table and return a compact summary per input row."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.arrays import sizes_to_offsets
from reelmart.llm.corpus import (
    is_held_out,
    read_repartitioned,
    read_table,
    get_tokenizer_path,
    train_toxicity_model,
)
from reelmart.llm.decontamination import is_contaminated, with_benchmark_overlap
from reelmart.llm.embedding_dedup import find_near_duplicate_vectors
from reelmart.llm.html_extraction import main_text
from reelmart.llm.line_dedup import with_lines_deduplicated
from reelmart.llm.packing import pack_documents
from reelmart.llm.sharding import read_shards, write_shards
from reelmart.llm.simhash import find_near_duplicate_groups
from reelmart.llm.token_files import read_token_files, write_token_files
from reelmart.llm.toxicity import THRESHOLD
from reelmart.scratch import scratch_folder

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
END_ID = 1


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages = read_repartitioned(spark, sf_dir, "pages")
    extracted = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    documents = read_repartitioned(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return with_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("overlap")).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_repartitioned(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    deduplicated = with_lines_deduplicated(read_table(spark, sf_dir, "documents"))
    text_digest = F.sha2("deduplicated.text", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "deduplicated.n_lines", "deduplicated.n_dropped", text_digest
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_documents(
        read_repartitioned(spark, sf_dir, "documents"), get_tokenizer_path()
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to shards balanced by row count, then read back each document's shard and slot."""
    location = scratch_folder(spark, "shards")
    write_shards(
        read_table(spark, sf_dir, "documents"), location, SHARD_DIMENSIONS, SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return read_shards(spark, location).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and offending sentences."""
    verdict = (
        train_toxicity_model(spark, sf_dir).verdict(F.col("text")).alias("verdict")
    )
    scored = read_repartitioned(spark, sf_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), verdict
    )
    predicted = (F.col("verdict.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "verdict.score", predicted, "verdict.offending"
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept as the group's representative."""
    groups = find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset, length and checksum."""
    location = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"), location, get_tokenizer_path(), END_ID
    )
    checksum = F.arrow_udf(_crc32_of_ids, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", checksum
    )


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy().astype("<i4", copy=False)
    offsets = sizes_to_offsets(lists.value_lengths())
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
