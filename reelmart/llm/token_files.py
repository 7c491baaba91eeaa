"""Store a tokenized corpus as ORC files sorted by document id.

Each file holds a range of ids, in stripes that tasks read in parallel. Token ids and list lengths are stored as
run-length encoded integers. A row index with a Bloom filter on `doc_id` lets a lookup skip all but one row group,
and a manifest with one row per file enables file pruning.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.texts import iter_batch_slices
from reelmart.llm.tokens import broadcast_encoder
from reelmart.operators.lookups import join_narrow_lookup
from reelmart.sources.commits import current_folder, publish_folder

ORC_OPTIONS = {
    "compression": "zstd",
    # Format 0.12 uses RLE v2, and the COMPRESSION strategy bit-packs its runs to the exact width.
    "orc.write.format": "0.12",
    "orc.encoding.strategy": "COMPRESSION",
    "orc.stripe.size": 16 * 2**20,
    "orc.rows.between.memory.checks": 1000,
    "orc.create.index": True,
    "orc.row.index.stride": 1000,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
}

_STORED_SCHEMA = (
    "doc_id long, start_in_part long, n_tokens long, ids array<int>, part int"
)
_MANIFEST_SCHEMA = "part int, file string, first_id long, last_id long, documents long, tokens long, part_start long"


def write_token_files(
    documents: DataFrame, location: str, tokenizer_path: str, end_id: int
) -> str:
    """Tokenize each `text`, append `end_id`, atomically publish the files at `location` and return their folder.

    Texts are shuffled once to sort them by `doc_id`. A null or empty text encodes to just `end_id`, and long texts are
    not truncated. Rows with duplicate ids are all stored, with the text hash as a tiebreaker, and null ids sort first.
    Other columns are ignored. Empty input produces an empty corpus.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            token_lists = get_encoder().encode(rows["text"])
            ids = np.insert(
                token_lists.values.to_numpy(),
                token_lists.offsets.to_numpy()[1:],
                end_id,
            )
            offsets = token_lists.offsets.to_numpy() + np.arange(len(token_lists) + 1)
            spans = {
                "start_in_part": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    **spans,
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)

    def write_corpus(folder: str) -> None:
        text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
        keyed = documents.select(
            F.col("doc_id").cast("long"), text, F.xxhash64("text").alias("tie")
        )
        ordered = (
            keyed.repartitionByRange("doc_id", "tie")
            .sortWithinPartitions("doc_id", "tie")
            .drop("tie")
        )
        encoded = ordered.mapInArrow(
            encode_partition, _STORED_SCHEMA.removesuffix(", part int")
        )
        encoded.withColumn("part", F.spark_partition_id()).write.options(
            **ORC_OPTIONS
        ).orc(f"{folder}/tokens")
        _build_manifest(
            spark.read.schema(_STORED_SCHEMA).orc(f"{folder}/tokens")
        ).write.parquet(f"{folder}/manifest")

    return publish_folder(spark, location, write_corpus)


def read_token_files(
    spark: SparkSession, location: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (global token offset), `n_tokens` and `ids`, optionally filtered to `doc_ids`."""
    folder = current_folder(spark, location)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    documents = spark.read.schema(_STORED_SCHEMA).orc(f"{folder}/tokens")
    if doc_ids is not None:
        requested_ids = F.lit(list(doc_ids)).cast("array<long>")
        matching_files = manifest.filter(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")),
            )
        )
        file_names = [name for (name,) in matching_files.select("file").collect()]
        documents = documents.filter(
            F.col("_metadata.file_name").isin(file_names)
            & F.col("doc_id").isin(list(doc_ids))
        )
    joined = join_narrow_lookup(
        documents, manifest.select("part", "part_start"), "part", row_id="doc_id"
    )
    return joined.select(
        "doc_id",
        (F.col("part_start") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "ids",
    )


def _build_manifest(documents: DataFrame) -> DataFrame:
    """Build the manifest without reading token ids. The global window covers only one row per shuffle partition."""
    file_stats = documents.groupBy(
        "part", F.col("_metadata.file_name").alias("file")
    ).agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    return file_stats.withColumn(
        "part_start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    )
