"""Tests for SimHash fingerprints and multi-index hashing search against a brute-force pairwise reference."""

import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from reelmart.llm import hamming, queries, simhash
from reelmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from reelmart.operators import components
from reelmart.scratch import materialize
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_rows,
    compute_connected_components,
    table,
    with_conflicting_columns,
    write_corpus,
)


def compute_reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return compute_connected_components(fingerprints, edges)


def check_simhash(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"])
        for row in read_rows(corpus_dir, "documents")
    }
    groups = compute_reference_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted(queries.simhash_groups(spark, corpus_dir)) == expected
    return len(set(fingerprints.values())) - len(set(groups.values()))


def test_sample_documents_match_reference_groups(spark, test_data):
    check_simhash(spark, str(test_data / "sf0.001"))


@pytest.mark.usefixtures("small_blocks")
def test_groups_edge_case_texts_and_exact_and_near_duplicates(
    foreign_spark, dice, tmp_path
):
    base_text = random_text(dice, 400)
    near_duplicates = [
        f"{base_text} {random_text(dice, dice.randrange(1, 9))}" for _ in range(60)
    ]
    corpus = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "a b c d",
        *near_duplicates,
        *[base_text] * 30,
        random_text(dice, 30_000),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=with_conflicting_columns(make_documents(foreign_spark, corpus)),
    )
    assert check_simhash(foreign_spark, corpus_dir) > 5


@pytest.mark.parametrize(
    ("distance", "bucket_size"),
    [(3, hamming.BUCKET_SIZE), (3, 3), (4, 12), (1, 12), (0, 256)],
)
def test_spanning_edges_preserve_components_with_skewed_buckets(
    spark, dice, monkeypatch, distance, bucket_size
):
    monkeypatch.setattr(hamming, "BUCKET_SIZE", bucket_size)

    def flip_random_bits(fingerprint, num_flips, bits=range(64)):
        return fingerprint ^ sum(1 << bit for bit in dice.sample(bits, num_flips))

    centers = [0, 2**64 - 1, *(dice.getrandbits(64) for _ in range(150))]
    skewed_values = [
        flip_random_bits(centers[2], 6, bits)
        for bits in (range(32), range(32, 64), range(44, 64))
        for _ in range(60)
    ]
    values = {
        *centers,
        *skewed_values,
        *(
            flip_random_bits(value, dice.randint(1, 5))
            for value in [*centers, *skewed_values]
        ),
    }
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (i, value - (value >> 63 << 64)) for i, value in fingerprints.items()
    ]
    fingerprints_df = table(spark, signed_rows, "id long, fingerprint long")
    edges = hamming.find_spanning_edges(fingerprints_df, distance).collect()
    assert compute_connected_components(
        fingerprints, edges
    ) == compute_reference_groups(fingerprints, distance)


def test_probes_and_components_are_not_broadcast(
    spark, dice, tmp_path, fingerprint_joins
):
    base_text = random_text(dice, 400)
    near_duplicates = [f"{base_text} {random_text(dice, 2)}" for _ in range(20)]
    assert (
        check_simhash(
            spark,
            write_corpus(tmp_path, documents=make_documents(spark, near_duplicates)),
        )
        > 0
    )
    assert fingerprint_joins == {("SortMergeJoin", "bucket"), ("SortMergeJoin", "id")}


@pytest.mark.usefixtures("small_blocks")
def test_groups_large_fingerprint_graph_without_broadcast_joins(
    spark, dice, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in (simhash, components):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    monkeypatch.setattr(components, "EDGES_IN_LAST_PASS", 5)
    near_duplicates = [
        f"{base_text} {random_text(dice, 2)}"
        for base_text in (random_text(dice, 400), random_text(dice, 400))
        for _ in range(20)
    ]
    assert (
        check_simhash(
            spark,
            write_corpus(tmp_path, documents=make_documents(spark, near_duplicates)),
        )
        > 5
    )
    joins = set(re.findall(r"(\w+Join) \[(\w+)#", capsys.readouterr().out))
    assert joins == {
        ("SortMergeJoin", key) for key in ("bucket", "a", "b", "leader", "id")
    }


def test_keeps_one_row_per_duplicate_group(spark, dice):
    text_a = random_text(dice, 50)
    text_b = random_text(dice, 50)
    doc_ids = [4, 2, 7, 7, 8, None, 5, 6]
    input_df = with_conflicting_columns(
        make_documents(
            spark,
            [text_a, text_a.upper(), text_b, text_b, text_b, text_a, None, ""],
            doc_ids,
        )
    )
    groups = collect_sorted(
        find_near_duplicate_groups(input_df), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (2, 2),
        (4, 2),
        (5, 5),
        (6, 5),
        (7, 7),
        (7, 7),
        (8, 7),
    ]
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, text_a),
        (2, text_a.upper()),
        (5, None),
        (7, text_b),
    ]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
