"""Tests for best-fit bin packing with source and cluster conflict constraints."""

from collections import defaultdict

from tokenizers import Tokenizer

from reelmart.llm import packing, queries
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_rows,
    table,
    with_conflicting_columns,
)

DOC_LENGTH_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def validate_and_get_bins(plan, capacity):
    """Return chunks grouped by bin, asserting that they fit, are contiguous and share no source or cluster."""
    bins = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: (chunk.bin_offset, chunk.n_tokens)):
        assert chunk.bin_offset == sum(
            previous.n_tokens for previous in bins[chunk.bin_id]
        )
        assert chunk.bin_offset + chunk.n_tokens <= capacity
        for column in ("source", "cluster"):
            assert chunk[column] is None or chunk[column] not in [
                previous[column] for previous in bins[chunk.bin_id]
            ]
        bins[chunk.bin_id].append(chunk)
    return bins


def assert_plan_covers_documents(plan, lengths, capacity):
    expected = [
        (i, start, min(capacity, n - start))
        for i, n in lengths.items()
        for start in range(0, max(n, 1), capacity)
    ]
    assert sorted(
        (chunk.doc_id, chunk.token_start, chunk.n_tokens) for chunk in plan
    ) == sorted(expected)


def test_assigns_each_chunk_to_fullest_compatible_bin(dice):
    chunks = [
        (dice.randint(1, 50), 1 << dice.randrange(6), 1 << dice.randrange(40))
        for _ in range(500)
    ]
    bins = []
    for (size, source, cluster), placement in zip(
        chunks, packing.pack_best_fit(*zip(*chunks), capacity=50)
    ):
        loads = [
            (sum(chunk[0] for chunk in bin_chunks), -bin_id)
            for bin_id, bin_chunks in enumerate(bins)
        ]
        compatible = [
            all(chunk[1] != source and chunk[2] != cluster for chunk in bin_chunks)
            for bin_chunks in bins
        ]
        load, neg_bin_id = max(
            (
                candidate
                for candidate, ok in zip(loads, compatible)
                if ok and candidate[0] + size <= 50
            ),
            default=(0, -len(bins)),
        )
        assert placement == (-neg_bin_id, load)
        bins += [[]] if load == 0 else []
        bins[-neg_bin_id].append((size, source, cluster))


def test_packs_skewed_source_and_cluster_with_little_padding(spark, dice, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 500)
    lengths = {doc_id: int(dice.expovariate(1 / 70)) for doc_id in range(3000)}
    rows = [
        (i, n, f"s{i % 3 and i % 20}", dice.choice([0, i, i]))
        for i, n in lengths.items()
    ]
    plan = packing.pack_lengths(
        table(spark, rows, DOC_LENGTH_SCHEMA), capacity=100
    ).collect()
    assert_plan_covers_documents(plan, lengths, 100)
    assert sum(lengths.values()) / (100 * len(validate_and_get_bins(plan, 100))) > 0.95
    assert collect_sorted(
        packing.pack_lengths(
            table(spark, rows[::-1], DOC_LENGTH_SCHEMA).repartition(5), 100
        )
    ) == sorted(plan)


def test_handles_nulls_duplicates_and_empty_tables(spark):
    rows = [
        (1, 4, None, None),
        (1, 4, None, None),
        (None, 3, None, None),
        (2, None, "a", 1),
        (3, 2, "b", 1),
    ]
    plan_df = packing.pack_lengths(table(spark, rows, DOC_LENGTH_SCHEMA), capacity=10)
    expected = [(None, 3, 0, 4), (1, 4, 0, 0), (2, 0, 1, 0), (3, 2, 0, 7)]
    assert (
        collect_sorted(plan_df, "doc_id", "n_tokens", "bin_id", "bin_offset")
        == expected
    )
    assert packing.pack_lengths(table(spark, [], DOC_LENGTH_SCHEMA)).collect() == []


def test_packs_edge_case_texts_without_losing_tokens(spark, tokenizer_path):
    corpus = [*EDGE_CASE_TEXTS, "one", "word " * 50_000]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    plan = packing.pack_documents(
        with_conflicting_columns(make_documents(spark, corpus)), tokenizer_path, 64
    ).collect()
    assert validate_and_get_bins(plan, 64)
    assert_plan_covers_documents(
        plan,
        {i: len(tokenizer.encode(text or "")) + 1 for i, text in enumerate(corpus)},
        64,
    )


def test_packs_sample_documents_with_little_padding(spark, sample_dir, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    capacity = packing.SEQUENCE_TOKENS
    lengths = {
        row["doc_id"]: len(tokenizer.encode(row["text"])) + 1
        for row in read_rows(sample_dir, "documents")
    }
    plan = queries.packed_sequences(spark, sample_dir).collect()
    assert_plan_covers_documents(plan, lengths, capacity)
    assert (
        sum(lengths.values()) / (capacity * len(validate_and_get_bins(plan, capacity)))
        > 0.99
    )


def test_assembled_sequences_match_packing_plan(spark):
    plan_df = packing.pack_lengths(
        table(spark, [(1, 6, "a", 1), (2, 1, "b", 2)], DOC_LENGTH_SCHEMA), capacity=4
    )
    tokens_df = table(
        spark, [(1, [10, 11, 12, 13, 14, 15]), (2, [20])], "doc_id long, ids array<int>"
    )
    expected = [(0, [10, 11, 12, 13], [1], [0]), (1, [14, 15, 20], [1, 2], [0, 2])]
    assert collect_sorted(packing.assemble_sequences(plan_df, tokens_df)) == expected
