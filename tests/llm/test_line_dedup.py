"""Tests for the minimal perfect hash function and line-level deduplication."""

import numpy as np
import pytest

from reelmart.expected_sql import load_expected_sql
from reelmart.llm import line_dedup, queries
from reelmart.llm.corpus import read_table
from reelmart.llm.perfect_hash import PerfectHash
from tests.comparing import assert_same_table, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    run_sql,
    with_conflicting_columns,
    write_corpus,
)

BOILERPLATE_LINE = "This made-up notice is on many of the pages."


def check_line_dedup(spark, corpus_dir):
    expected = run_sql(
        load_expected_sql("repeated_lines"),
        documents=read_table(spark, corpus_dir, "documents"),
    )
    assert_same_table(queries.repeated_lines(spark, corpus_dir), expected)
    assert sum(expected["n_dropped"].to_pylist()) > 0


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, (count, 2))
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.words.nbytes * 8 <= 3.5 * count + 64


def test_sample_documents_match_reference_sql(spark, sample_dir):
    check_line_dedup(spark, sample_dir)


@pytest.mark.parametrize("resident_keys", [line_dedup.RESIDENT_KEYS, 20, 1])
def test_edge_cases_match_reference_sql_for_any_resident_key_limit(
    foreign_spark, dice, tmp_path, monkeypatch, resident_keys
):
    monkeypatch.setattr(line_dedup, "RESIDENT_KEYS", resident_keys)
    monkeypatch.setattr(line_dedup, "SHARD_SIZE", 15)
    shared_lines = [
        *(random_text(dice, 10) for _ in range(90)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        *[BOILERPLATE_LINE, f"\t{BOILERPLATE_LINE} \r"] * 15,
    ]
    corpus = [
        "\n".join([*dice.choices(shared_lines, k=6), random_text(dice, 12)])
        for _ in range(100)
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        BOILERPLATE_LINE.upper(),
        "\n".join([BOILERPLATE_LINE, random_text(dice, 9)] * 20_000),
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n",
    ]
    check_line_dedup(
        foreign_spark,
        write_corpus(
            tmp_path,
            documents=with_conflicting_columns(make_documents(foreign_spark, corpus)),
        ),
    )


def test_line_repeated_in_five_documents_is_kept_only_for_max_doc_id(spark):
    corpus = [
        f"a\n{BOILERPLATE_LINE}\nb",
        BOILERPLATE_LINE,
        BOILERPLATE_LINE,
        BOILERPLATE_LINE,
        BOILERPLATE_LINE,
        None,
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, corpus, [1, None, 2, 9, 9, 3])
    )
    deduplicated_df = line_dedup.drop_repeated_lines(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    max_id_row = (9, BOILERPLATE_LINE, len(BOILERPLATE_LINE), "mine")
    cleaned_rows = [
        (None, "", 0, "mine"),
        (1, "a\nb", 3, "mine"),
        (2, "", 0, "mine"),
        (3, None, 0, "mine"),
    ]
    assert collect_sorted(
        deduplicated_df, "doc_id", "text", "n_chars", "deduplicated"
    ) == [*cleaned_rows, max_id_row, max_id_row]
    below_threshold_df = input_df.filter("doc_id is not null")
    assert collect_sorted(
        line_dedup.drop_repeated_lines(below_threshold_df)
    ) == collect_sorted(below_threshold_df)


def test_avoids_shuffling_text_and_handles_empty_table(spark, sample_dir, capsys):
    queries.repeated_lines(spark, sample_dir).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert line_dedup.drop_repeated_lines(make_documents(spark, [])).collect() == []
