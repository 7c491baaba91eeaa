"""Tests for Hilbert curve indexing and Hilbert-ordered sharding."""

import zlib
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.hilbert import fit_grid, hilbert_index
from reelmart.llm.sharding import (
    BITS_PER_DIMENSION,
    assign_shards,
    read_shards,
    write_shards,
)
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)


def validate_and_get_shard_sizes(rows, num_shards):
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(num_shards)]


def check_sharding(spark, corpus_dir):
    rows = queries.hilbert_shards(spark, corpus_dir).collect()
    encoded_texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(corpus_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded_texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = validate_and_get_shard_sizes(rows, queries.SHARDS)
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([2**bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(list(cells), bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert set(np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0)) == {1}


def test_sample_documents_are_sharded_evenly(spark, sample_dir):
    check_sharding(spark, sample_dir)


@pytest.mark.parametrize("count", [0, 7, 500])
def test_edge_case_and_skewed_rows_are_sharded_evenly(
    foreign_spark, dice, tmp_path, count
):
    texts = ["long " * 500_000, *EDGE_CASE_TEXTS]
    metadata = [("en", "hot", 5), ("en", "hot", 5), (None, None, None), ("", "é", -1)]
    rows = [
        (i, texts[i] if i < len(texts) else "same", *dice.choice(metadata))
        for i in range(count)
    ]
    check_sharding(
        foreign_spark,
        write_corpus(
            tmp_path,
            documents=with_conflicting_columns(
                table(foreign_spark, rows, DOCUMENTS_SCHEMA)
            ),
        ),
    )


def test_duplicate_and_null_keys_get_unique_slots(spark):
    docs_df = make_documents(
        spark, ["same"] * 20, [None, None, None, 1, 1, 1, 1, *range(2, 15)]
    )
    assert (
        sum(
            validate_and_get_shard_sizes(
                assign_shards(docs_df, ["lang"], 6).collect(), 6
            )
        )
        == 20
    )


def test_balances_shards_by_byte_size(spark):
    docs_df = make_documents(spark, ["x" * size for size in range(400)])
    sizes_df = (
        assign_shards(docs_df, ["n_chars"], 5, by_bytes=True)
        .groupBy("shard")
        .agg(F.sum(F.col("n_chars") + 8))
    )
    assert [size for _, size in collect_sorted(sizes_df)] == pytest.approx(
        [(399 / 2 + 8) * 400 / 5] * 5, abs=408
    )


def test_shards_are_hilbert_ordered_and_allow_file_skipping_on_any_dimension(
    spark, dice, tmp_path
):
    spark = spark.newSession()
    start_date = date(2026, 1, 1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "94k")
    rows = [
        (
            i,
            dice.expovariate(1),
            f"site{dice.randrange(100):02}",
            start_date + timedelta(i % 300),
        )
        for i in range(6016)
    ]
    input_df = table(
        spark, rows, "doc_id long, x double, site string, day date"
    ).withColumn("text", F.lit("x" * 1016))
    dimensions = ["x", "site", "day"]
    output_dir = write_shards(input_df, str(tmp_path), dimensions, 8)

    stored_df = read_shards(spark, str(tmp_path)).orderBy("shard", "slot")
    assert validate_and_get_shard_sizes(stored_df.collect(), 8) == [752] * 8
    values = [
        column.combine_chunks()
        for column in stored_df.select(dimensions).toArrow().columns
    ]
    assert (
        np.diff(fit_grid(input_df, dimensions, BITS_PER_DIMENSION).curve(values)) >= 0
    ).all()

    manifest = spark.read.parquet(f"{output_dir}/manifest").collect()
    assert len(manifest) == len(stored_df.inputFiles()) == 64
    for name, (low, high) in {
        "x": (0.0, 0.1),
        "site": ("site60", "site69"),
        "day": (start_date, start_date),
    }.items():
        assert (
            sum(
                entry.low[name] <= high and entry.high[name] >= low
                for entry in manifest
            )
            < 28
        )
        filtered_df = read_shards(spark, str(tmp_path), {name: (low, high)})
        assert collect_sorted(filtered_df, *input_df.columns) == collect_sorted(
            input_df.filter(F.col(name).between(low, high))
        )
