import math

import numpy as np

from basketcover.llm import queries
from basketcover.llm.embedding_dedup import Hashing, mark_similar_vectors
from basketcover.runtime import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    connected_components,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def create_vectors_df(spark, vectors, labels):
    return create_local_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )


def generate_pairs_with_cosine(cosine, count, seed):
    """Return ``count`` random unit vectors, then one for each at the given cosine similarity."""
    bases = np.linalg.qr(np.random.default_rng(seed).standard_normal((count, 64, 2))).Q
    return np.vstack([bases[..., 0], bases @ [cosine, math.sqrt(1 - cosine**2)]])


def test_similarity_graph_matches_brute_force_with_one_large_cluster(spark, any_sizing):
    rng = np.random.default_rng(0)
    centers = rng.standard_normal((30, 16))[np.r_[rng.integers(30, size=100), [0] * 60]]
    vectors = (centers + 0.25 * rng.standard_normal(centers.shape)) * rng.uniform(
        0.1, 9, (160, 1)
    )
    vectors[::8], labels = vectors[-1], rng.integers(2, size=160)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    component_ids = connected_components(range(160), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(160)
    ]
    hashing = Hashing(projections=4, miss_chance=1e-7)
    marked = mark_similar_vectors(
        create_vectors_df(spark, vectors, labels), hashing=hashing
    )
    assert collect_sorted_rows(marked, *RESULT_COLUMNS) == expected


def test_query_finds_pairs_just_above_the_threshold_and_none_below(spark, tmp_path):
    vectors = np.vstack(
        [
            generate_pairs_with_cosine(0.9301, 300, seed=1),
            generate_pairs_with_cosine(0.9299, 100, seed=2),
        ]
    )
    create_vectors_df(spark, vectors, np.zeros(800, int)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.embedding_duplicates(spark, str(tmp_path))
    assert result.columns == RESULT_COLUMNS
    n_links = [row[1] for row in collect_sorted_rows(result)]
    assert np.mean(n_links[:600]) >= 0.99
    assert (max(n_links), max(n_links[600:])) == (1, 0)


def test_handles_invalid_vectors_and_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0], 2)]
    rows += [(33, [1.0, 1.0, 0.0], 1), (34, [1.0] * 5000, 1)]
    expected_singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [(None, [1e-300] * 2, 1), *[(1, [1.0, 1.0], 1)] * 2, (2, [1e300] * 2, 1)]
    vectors = with_conflicting_columns(
        create_local_df(spark, rows, VECTOR_SCHEMA), "n_links"
    )
    marked = mark_similar_vectors(vectors)
    assert_extra_columns_preserved(marked.collect())
    expected_duplicates = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    assert (
        collect_sorted_rows(marked, *RESULT_COLUMNS)
        == expected_duplicates + expected_singletons
    )


def test_empty_table(spark):
    assert (
        mark_similar_vectors(create_local_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )
