"""Tests for the subspace similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.building import multiset, make_df, collect_row_counts
from tests.llm.texts import brute_force_components, with_colliding_columns
from wardlight.llm.embeddings import SubspaceConfig, group_similar_vectors
from wardlight.llm.queries import embedding_groups, load

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_groups(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9).tolist()
    component_ids = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a][b]
    )
    return multiset(
        *(
            (n, sum(adjacency[n]) - 1, component_ids[n], component_ids[n] == n)
            for n in range(len(vectors))
        )
    )


@pytest.mark.parametrize(("size", "threshold"), [(5, "10m"), (30, "-1")])
def test_borderline_and_skewed_groups_match_brute_force_across_tiles(
    spark, configure, size, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rng = np.random.default_rng(size)
    centroids = rng.standard_normal((120, size))
    borderline = centroids.repeat(5, axis=0) + rng.standard_normal((600, size)) / 3
    dense_cluster = centroids[0] + rng.standard_normal((200, size)) / 1000
    vectors = rng.permutation(
        np.concatenate(
            [borderline, dense_cluster, centroids[[1] * 100], 3 * centroids[:9]]
        )
    )
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    groups_df = group_similar_vectors(
        vectors_df, layout=SubspaceConfig(tile_rows=64, sample_rows=400)
    )
    assert collect_row_counts(groups_df) == brute_force_groups(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0, 0.0, 0.0]),
        (21, [9.0, 3.0, 3.0, 1.0]),
        (22, [1.0, 0.0, 0.0]),
        *[(30, [1e300, 1e300])] * 2,
        (31, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (40, [-1.0, 0.0]),
        (41, [-1.0, -0.0]),
    ]
    assert collect_row_counts(
        group_similar_vectors(
            with_colliding_columns(make_df(spark, rows, VECTOR_SCHEMA))
        )
    ) == multiset(
        *((vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22)),
        *[(20, 1, 20, True), (21, 1, 20, False), (40, 1, 40, True), (41, 1, 40, False)],
        *[
            (30, 3, 30, True),
            (30, 3, 30, True),
            (31, 3, 30, False),
            (None, 3, 30, False),
        ],
    )


def test_handles_empty_input(spark):
    assert group_similar_vectors(make_df(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, medium_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(load(spark, medium_dir, "embeddings").collect())
        ]
    )
    assert collect_row_counts(
        embedding_groups(spark, medium_dir)
    ) == brute_force_groups(vectors)
