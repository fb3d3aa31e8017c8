import math
import random
from collections import Counter

import numpy as np
import pytest

from hexloom.llm.jobs import near_duplicate_embeddings, nearest_embeddings
from hexloom.llm.range_join import build_cell_members, cosine_join
from hexloom.llm.top_k import quantize_embeddings, top_inner_products
from tests.llm.support import components, row_counts, get_executed_plan, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"
SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"
INVALID_VECTORS = [None, [1.0, None, 0.0], [math.nan, 1.0, 1.0], [-math.inf, 1.0, 1.0]]


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    )


def cosine(left: list | None, right: list | None) -> float:
    if not (is_valid_vector(left) and is_valid_vector(right)) or len(left) != len(
        right
    ):
        return math.nan
    return math.sumprod(
        *([x / math.hypot(*vector) for x in vector] for vector in (left, right))
    )


@pytest.mark.parametrize(("min_cosine", "cell_rows"), [(0.95, 8), (0.995, 4096)])
def test_cosine_join_matches_brute_force(spark, min_cosine, cell_rows):
    rng = np.random.default_rng(6)
    vectors = (
        rng.normal(size=(120, 3)).tolist()
        + (1 + rng.normal(size=(100, 3)) / 9).tolist()
    )
    vectors += [[1.0, 1.0, 1.0]] * 40
    # Pairs just above and below the threshold, which are indistinguishable in single precision.
    angles = 0, math.acos(min_cosine + 1e-12), -math.acos(min_cosine - 1e-12)
    vectors += [[math.cos(angle), math.sin(angle)] for angle in angles]
    vectors += [
        [1e200, 1e200, 1e200],
        [1e-200, 1e-200, 1e-200],
        *([*INVALID_VECTORS, [], [0.0, -0.0, 0.0]] * 2),
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[0], (None, vectors[1]), (None, [5.0])]
    ids, vectors = zip(*rows)
    assignments = components(
        ids, lambda i, j: cosine(vectors[i], vectors[j]) >= min_cosine
    )
    expected = Counter(
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (min_id, n_links) in zip(ids, assignments)
    )
    assert (
        row_counts(
            cosine_join(table(spark, rows, EMBEDDING_SCHEMA), min_cosine, cell_rows)
        )
        == expected
    )


def test_vectors_are_replicated_only_to_nearby_cells(spark):
    circle_rows = [
        (node, 1, [math.cos(node), math.sin(node)], 2) for node in range(2000)
    ]
    nodes_df = spark.createDataFrame(
        circle_rows, "node long, copies long, vector array<double>, dimensions int"
    )
    members = build_cell_members(nodes_df, min_cosine=0.9999, cell_rows=100).collect()
    assert sorted(member.node for member in members if not member.guest) == list(
        range(2000)
    )
    assert len({member.cell for member in members}) == 20
    assert len(members) < 1.3 * len(circle_rows)


def create_nodes_df(spark, vectors: np.ndarray):
    rows = [
        (node, 1, vector, len(vector)) for node, vector in enumerate(vectors.tolist())
    ]
    return spark.createDataFrame(
        rows, "node long, copies long, vector array<double>, dimensions int"
    )


def test_high_dimensional_clusters_have_low_replication_and_full_recall(spark):
    rng = np.random.default_rng(9)
    vectors = (
        np.repeat(rng.normal(size=(64, 64)), 40, axis=0)
        + rng.normal(size=(2560, 64)) / 4
    )
    for cell_rows, max_replication in ((80, 1.3), (40, 1.05), (20, 1.8)):
        members = build_cell_members(
            create_nodes_df(spark, vectors), 0.95, cell_rows
        ).collect()
        assert (
            len({member.cell for member in members}) == 2560 // cell_rows
            and len(members) < max_replication * 2560
        )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    result_df = cosine_join(
        table(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA), cell_rows=20
    ).orderBy("vec_id")
    assert [row.n_links + 1 for row in result_df.collect()] == (
        unit_vectors @ unit_vectors.T >= 0.95
    ).sum(axis=1).tolist()


def test_unclustered_vectors_are_partitioned_into_few_large_cells(spark):
    members = build_cell_members(
        create_nodes_df(spark, np.random.default_rng(1).normal(size=(2000, 64))),
        0.95,
        20,
    ).collect()
    assert len({member.cell for member in members}) == 4 and len(members) < 3 * 2000


@pytest.mark.parametrize(
    ("k", "skip_own", "shard_postings"), [(5, True, 300), (500, False, 10**6)]
)
def test_top_k_matches_brute_force(spark, k, skip_own, shard_postings):
    rng = random.Random(7)
    vectors = [
        {0: 1} | {rng.randrange(40) << 33: rng.randint(-2, 2) for _ in range(3)}
        for _ in range(150)
    ]
    vectors.append({})
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in enumerate(vectors)
    ]
    invalid_rows = [
        (None, [0], [9]),
        (900, None, None),
        (901, [0, 0], [9, 9]),
        (902, [0], [None]),
        (903, [0, 1], [9]),
    ]
    candidates, queries = [*rows, rows[5]], rows[::3]
    expected = Counter()
    for query_id, terms, weights in queries:
        candidate_ids = [
            vec_id for vec_id, *_ in candidates if not (skip_own and vec_id == query_id)
        ]
        scores = sorted(
            (
                -sum(w * vectors[vec_id].get(t, 0) for t, w in zip(terms, weights)),
                vec_id,
            )
            for vec_id in candidate_ids
        )
        expected.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )
    input_dfs = (
        table(spark, valid_rows + invalid_rows, SPARSE_VECTOR_SCHEMA)
        for valid_rows in ([*queries, queries[0]], candidates)
    )
    result_df = top_inner_products(*input_dfs, k, skip_own, shard_postings)
    assert row_counts(result_df) == expected
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Broadcast" not in get_executed_plan(result_df)


def test_quantization_rounds_down_and_drops_invalid_vectors(spark):
    rows = list(
        enumerate([[0.5, 0.001, -0.001], [0.0, 0.0], [], [1e30], *INVALID_VECTORS])
    )
    actual = quantize_embeddings(table(spark, rows, EMBEDDING_SCHEMA), 256).collect()
    assert sorted(map(tuple, actual)) == [
        (0, [0, 2], [128, -1]),
        (1, [], []),
        (2, [], []),
        (3, [0], [2**63 - 1]),
    ]


def test_large_magnitude_vectors_are_scored_without_overflow(spark):
    vectors = [
        [1.0, 1.0],
        [2.0**40, 1.0],
        [2.0**54, 2 - 2.0**54],
        [1e30, 0.0],
        [-1e30, 0.0],
        [1.0, 0.0],
    ]
    quantized_df = quantize_embeddings(
        table(spark, list(enumerate(vectors)), EMBEDDING_SCHEMA), 256
    )
    result_df = (
        top_inner_products(
            quantized_df.filter("id = 0"), quantized_df, 5, skip_own=True
        )
        .orderBy("rank")
        .select("id", "score")
    )
    assert result_df.collect() == [
        (3, 2**63 - 1),
        (1, 2**56 + 2**16),
        (2, 2**17),
        (5, 2**16),
        (4, -(2**63)),
    ]


@pytest.mark.parametrize(("kind", "unusable"), [("byte", None), ("float", math.nan)])
def test_narrow_weight_types_are_upcast(spark, kind, unusable):
    schema = f"id long, terms array<int>, weights array<{kind}>"
    df = table(
        spark, [(1, [0, 1], [100, 100]), (2, [0], [-127]), (3, [0], [unusable])], schema
    )
    assert row_counts(top_inner_products(df.filter("id = 1"), df, 5)) == Counter(
        [(1, 1, 1, 20000), (1, 2, 2, -12700)]
    )


def test_empty_tables_and_empty_vectors(spark):
    empty_df = table(spark, [], SPARSE_VECTOR_SCHEMA)
    empty_vectors_df = table(spark, [(1, [], []), (2, [], [])], SPARSE_VECTOR_SCHEMA)
    assert (
        top_inner_products(empty_vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, empty_vectors_df, 3).collect()
        == []
    )
    assert row_counts(
        top_inner_products(empty_vectors_df, empty_vectors_df, 3, skip_own=True)
    ) == Counter([(1, 1, 2, 0), (2, 1, 1, 0)])
    assert cosine_join(table(spark, [], EMBEDDING_SCHEMA)).collect() == []


@pytest.mark.parametrize("job", [nearest_embeddings, near_duplicate_embeddings])
def test_job_matches_reference_definition(spark, data_dir, defined, job):
    assert sorted(map(tuple, job(spark, data_dir).collect())) == defined(
        job.__name__, data_dir, "embeddings"
    )
