"""Tests for the FM-index and benchmark contamination detection."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.expected_sql import load_expected_sql
from reelmart.llm import decontamination, queries, texts
from reelmart.llm.arrays import concat_ranges
from reelmart.llm.corpus import read_table
from reelmart.llm.decontamination import (
    drop_contaminated,
    with_benchmark_overlap,
    remove_contaminated_spans,
)
from reelmart.llm.fm_index import FmIndex, build_suffix_array
from tests.comparing import assert_same_table, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    run_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)

ITEM_SCHEMA = "item_id long, text string"


def check_decontamination(spark, corpus_dir):
    tables = {
        name: read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    }
    expected = run_sql(load_expected_sql("benchmark_contamination"), **tables)
    assert_same_table(queries.benchmark_contamination(spark, corpus_dir), expected)
    assert set(expected["contaminated"].to_pylist()) == {True, False}


@pytest.mark.parametrize("alphabet", [1, 2, 40])
def test_fm_index_matches_linear_scan(dice, alphabet):
    text = [*dice.choices(range(alphabet), k=700), alphabet + 1]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FmIndex(np.array(text), alphabet + 2)
    for pattern in [
        text[:5],
        text[-9:-1],
        [alphabet],
        *(dice.choices(range(alphabet + 1), k=k) for k in (1, 2, 3, 9)),
    ]:
        length = np.array([len(pattern)])
        positions = index.locate(
            concat_ranges(*index.search(np.array(pattern), length, length))
        )
        assert sorted(positions) == [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]


def test_sample_documents_match_reference_sql(spark, sample_dir):
    check_decontamination(spark, sample_dir)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 400])
def test_edge_cases_match_reference_sql_across_shards_and_blocks(
    foreign_spark, dice, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(texts, "SLICE_BYTES", 2000)
    items = [
        random_text(dice, size, vocabulary=3)
        for size in (3, 4, 5, 12, 13, 14, 30, 60, 90)
    ]
    benchmark_rows = [
        *enumerate([*items, items[6], "ÇÖDÉ", "çödé 😀", None, "?!"], 5),
        (5, items[0]),
        (None, "one"),
    ]
    overlapping_texts = [
        f"{random_text(dice, dice.randrange(500))}, {item.upper()}! {random_text(dice, 3)}"
        for item in items * 3
    ]
    item_fragments = [items[4][:20], items[4][20:]]
    corpus = [
        *EDGE_CASE_TEXTS,
        *item_fragments,
        *overlapping_texts,
        *(random_text(dice, size, vocabulary=3) for size in (1, 40, 40, 20_000)),
    ]
    tables = {
        "documents": make_documents(foreign_spark, corpus),
        "benchmark": table(foreign_spark, benchmark_rows, ITEM_SCHEMA),
    }
    check_decontamination(
        foreign_spark,
        write_corpus(
            tmp_path,
            **{name: with_conflicting_columns(df) for name, df in tables.items()},
        ),
    )


def test_overlapping_and_adjacent_matches_are_removed_as_one_span(spark):
    benchmark_df = table(spark, [(1, "a b c"), (2, "b c d"), (3, "é")], ITEM_SCHEMA)
    overlap_df = with_benchmark_overlap(
        make_documents(spark, ["😀 A b, c-d é! Stay. a b c", None, "clean"]),
        benchmark_df,
    )
    rows = overlap_df.select(
        remove_contaminated_spans(F.col("text"), F.col("overlap")), "overlap.spans"
    ).collect()
    assert [text for text, _ in rows] == ["😀 ! Stay. ", None, "clean"]
    assert list(map(tuple, rows[0].spans)) == [(1, 6, 2, 12), (7, 10, 20, 25)]


def test_drops_documents_with_at_least_five_percent_word_overlap(spark):
    corpus = ["hit" + " x" * 19, "hit" + " x" * 20, "hit" + " x" * 20, None, "hit"]
    input_df = with_conflicting_columns(
        make_documents(spark, corpus, [0, 1, 1, 2, None])
    )
    clean_df = drop_contaminated(input_df, table(spark, [(1, "hit")], ITEM_SCHEMA))
    assert clean_df.columns == input_df.columns
    assert collect_sorted(clean_df) == collect_sorted(input_df.filter("doc_id > 0"))


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), table(spark, [], ITEM_SCHEMA)
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        drop_contaminated(
            make_documents(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
