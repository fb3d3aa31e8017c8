import math
from collections import Counter
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexloom.llm.clustering import assign_clusters, fit_centroids, with_inertia
from hexloom.llm.jobs import embedding_clusters
from hexloom.llm.threshold_search import ExactSearch, SortedLists
from tests.llm.support import row_counts, get_executed_plan, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
MAX_INT64 = 2**63 - 1


def nearest(vector: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(
    rows: list[tuple], dimensions: int, clusters: int
) -> tuple[list[list[int]], Counter]:
    """Run three k-means iterations and return the centroids and the cluster assignments with inertia."""
    valid_rows = [row for row in rows if len(row[1] or ()) == dimensions]
    valid_rows = [
        row
        for row in valid_rows
        if all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(
        key=lambda row: (
            row[0] is None,
            sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )
    )
    vectors = [
        [math.floor(64 * Fraction(x)) for x in vector] for _, vector in valid_rows
    ]
    centroids = vectors[:clusters]
    for _ in range(3):
        labels = [nearest(vector, centroids)[0] for vector in vectors]
        for cluster in set(labels):
            members = [
                vector for vector, label in zip(vectors, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [nearest(vector, centroids) for vector in vectors]
    inertia = Counter()
    for cluster, distance in assignments:
        inertia[cluster] += distance
    return centroids, Counter(
        (
            vec_id,
            cluster,
            *(
                min(total, MAX_INT64)
                for total in (distance, inertia[cluster], inertia.total())
            ),
        )
        for (vec_id, _), (cluster, distance) in zip(valid_rows, assignments)
    )


POINTS = st.lists(
    st.lists(
        st.integers(-3, 3)
        | st.integers(-(2**31), 2**31)
        | st.integers(-(10**40), 10**40),
        min_size=3,
        max_size=3,
    ),
    min_size=1,
    max_size=12,
)


@given(POINTS, POINTS)
def test_exact_search_finds_nearest_centroid_for_arbitrarily_large_integers(
    vectors, centroids
):
    result = ExactSearch(centroids).nearest(np.array(vectors, dtype=object))
    assert list(zip(result.numbers, result.distances)) == [
        nearest(vector, centroids) for vector in vectors
    ]


@pytest.mark.parametrize("dimensions", [1, 2, 5])
def test_ties_resolve_to_lowest_centroid_index_regardless_of_visit_order(dimensions):
    rng = np.random.default_rng(dimensions)
    centroids = 2 * rng.integers(-2, 3, (30, dimensions))
    vectors = rng.integers(-5, 6, (500, dimensions))
    result = SortedLists(centroids, 5).nearest(vectors)
    assert list(zip(result.numbers, result.distances)) == [
        nearest(vector, centroids) for vector in vectors
    ]


def test_threshold_search_prunes_most_centroids():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-10_000, 10_000, (1000, 8))
    result = SortedLists(centroids, 11_000).nearest(
        centroids + rng.integers(-50, 50, centroids.shape)
    )
    assert result.numbers.tolist() == list(range(1000)) and result.measured.mean() < 50


@pytest.mark.parametrize(
    "large", [[], [[1e30, 0.0, 0.0], [-1.7e308, 1.7e308, 0.5], [2.0**24, 1.0, 1.0]]]
)
def test_clustering_matches_reference_k_means_on_edge_cases(spark, large):
    vectors = (
        np.random.default_rng(4).normal(size=(150, 3)).tolist()
        + [[0.25, -0.001, 0.0]] * 80
        + large
    )
    vectors += [
        None,
        [],
        [1.0, 2.0],
        [0.0] * 5000,
        [1.0, None, 0.0],
        [math.nan, 1.0, 1.0],
        [-math.inf, 1.0, 1.0],
    ]
    rows = [
        *enumerate(vectors),
        (0, vectors[0]),
        (1, vectors[2]),
        (None, vectors[3]),
        (999, [1.0, math.inf, 1.0]),
    ]
    embeddings, (centroids, expected) = table(
        spark, rows, EMBEDDING_SCHEMA
    ), reference_k_means(rows, 3, 12)
    assert fit_centroids(embeddings, 3, clusters=12) == centroids
    assigned = assign_clusters(embeddings, centroids)
    assert row_counts(
        with_inertia(assigned)
    ) == expected and "Exchange" not in get_executed_plan(assigned)


def test_centroid_count_is_capped_by_input_size_and_empty_clusters_are_retained(spark):
    duplicates = table(spark, [(1, [-0.01]), (2, [-0.01])], EMBEDDING_SCHEMA)
    assert fit_centroids(duplicates, 1) == [[-1], [-1]]
    assert row_counts(assign_clusters(duplicates, [[-1], [-1]])) == Counter(
        [(1, 0, 0), (2, 0, 0)]
    )
    assert (
        fit_centroids(table(spark, [], EMBEDDING_SCHEMA), 3)
        == with_inertia(assign_clusters(duplicates, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="components"):
        fit_centroids(duplicates, 1024, clusters=5000)


def test_job_matches_reference_k_means(spark, data_dir, sample_rows):
    centroids, rows = reference_k_means(
        [(row["vec_id"], row["embedding"]) for row in sample_rows("embeddings")], 64, 16
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert row_counts(embedding_clusters(spark, data_dir)) == Counter(
        (*row, digests[row[1]]) for row in rows.elements()
    )
