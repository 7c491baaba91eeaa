"""Tests for spherical-cap filters and near-duplicate grouping against a brute-force pairwise reference."""

import math
from itertools import product

import numpy as np
import pytest

from reelmart.llm import queries, tiles
from reelmart.llm.cap_filters import CapFilters
from reelmart.llm.embedding_dedup import find_near_duplicate_vectors
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    read_rows,
    compute_connected_components,
    table,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture
def random():
    return np.random.default_rng(3)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vector_with_similarity(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the unit vector `vector`."""
    noise = rng.standard_normal(len(vector))
    return cosine * vector + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - vector * (noise @ vector)
    )


def compute_reference_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = l2_normalize(vectors.astype(np.float32).astype(float))
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    groups = compute_connected_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (vec_id, degree, groups[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_list_decoding_returns_exactly_the_directions_meeting_threshold(random):
    filters = CapFilters.design(64, vectors=5, min_cosine=0.98, miss_rate=0.3)
    vectors = l2_normalize(random.standard_normal((30, 64)))
    expected = set()
    directions = np.array(
        [
            np.concatenate(codewords)
            for codewords in product(*filters.codewords.swapaxes(1, 2))
        ]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    for code_idx, permutation in enumerate(filters.orders):
        matches = np.argwhere(
            (vectors @ filters.rotation)[:, permutation] @ directions.T
            >= filters.height
        )
        expected |= {
            (row, code_idx * len(directions) + direction_idx)
            for row, direction_idx in matches
        }
    assert set(zip(*filters.decode(vectors))) == expected != set()


@pytest.mark.parametrize(
    ("dimensions", "count"), [(3, 1000), (64, 10**5), (200, 10**10)]
)
def test_pairs_at_similarity_threshold_share_a_filter_at_any_scale(
    random, dimensions, count
):
    filters = CapFilters.design(dimensions, count, min_cosine=0.98, miss_rate=1e-4)
    vectors = l2_normalize(random.standard_normal((2000, dimensions)))
    neighbors = np.array(
        [make_vector_with_similarity(random, vector, 0.98) for vector in vectors]
    )
    collisions = set(zip(*filters.decode(vectors))) & set(
        zip(*filters.decode(neighbors))
    )
    assert len({row for row, _ in collisions}) >= 1996


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("block_vectors", [tiles.BLOCK_VECTORS, 15])
def test_groups_transitive_matches_exact_duplicates_and_dense_clusters(
    foreign_spark, random, monkeypatch, block_vectors
):
    monkeypatch.setattr(tiles, "BLOCK_VECTORS", block_vectors)
    vectors = list(l2_normalize(random.standard_normal((100, 64))))
    vectors += [
        make_vector_with_similarity(random, vector, random.uniform(0.975, 0.99))
        for vector in vectors[:60]
    ]
    vectors += [
        make_vector_with_similarity(random, vectors[0], random.uniform(0.985, 1))
        for _ in range(120)
    ]
    vectors += (
        [make_vector_with_similarity(random, vectors[1], 0.9999) for _ in range(80)]
        + [vectors[2]] * 50
        + vectors[170:180]
    )
    for _ in range(30):
        vectors.append(make_vector_with_similarity(random, vectors[-1], 0.985))
    ids = random.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(random.random() < 0.15))
        for vec_id, vector in zip(ids, vectors)
    ]
    assert collect_sorted(
        find_near_duplicate_vectors(table(foreign_spark, rows, EMBEDDING_SCHEMA))
    ) == compute_reference_groups(rows)


def test_sample_embeddings_match_reference_groups(spark, sample_dir):
    expected = compute_reference_groups(
        [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    )
    assert collect_sorted(queries.embedding_groups(spark, sample_dir)) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_invalid_and_unmatched_rows_form_singleton_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singleton_rows = [
        *((i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    singleton_rows += [(22, [1.0, 2.0, 0.0], 1), (23, [-1.0, -2.0], 1)]
    duplicate_rows = [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e37, 2e37], 1),
        (32, [1e-30, 2.01e-30], 1),
    ]
    input_df = with_conflicting_columns(
        table(
            spark,
            [(None, [1.0, 2.0], 1), *singleton_rows, *duplicate_rows],
            EMBEDDING_SCHEMA,
        )
    )
    expected = [
        (None, 0, None),
        *((row[0], 0, row[0]) for row in singleton_rows),
        *((i, 3, 30) for i in (30, 31, 31, 32)),
    ]
    assert collect_sorted(find_near_duplicate_vectors(input_df)) == expected
    assert find_near_duplicate_vectors(input_df.limit(0)).collect() == []
