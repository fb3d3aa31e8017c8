"""Lloyd's k-means on embeddings, using integer arithmetic so that results are identical on any Spark cluster.

Nearest centroids are found with the threshold algorithm in :mod:`hexloom.llm.threshold_search`. Vectors are
never shuffled: each iteration is a single scan in which every task computes partial sums per centroid.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from hexloom.functions.sql import named
from hexloom.llm.arrays import run_offsets
from hexloom.llm.tasks import Batches, Columns, flatten_lists, map_batches
from hexloom.llm.threshold_search import ExactSearch, NearestCentroids
from hexloom.sources.scratch import Staged

CLUSTERS, ROUNDS, SCALE = 16, 3, 64

# Limit on the total number of components across all centroids, since they are collected and broadcast.
MAX_CENTROID_COMPONENTS = 1 << 22

_MAX_LONG = 2**63 - 1
_BATCH_ELEMENTS = 1 << 19
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"

Centroids = Sequence[Sequence[int]]


def _filter_valid_embeddings(embeddings_df: DataFrame, dimensions: int) -> DataFrame:
    # If a component is null, the NaN check evaluates to null, which also drops the row.
    is_numeric = f"size(embedding) = {dimensions} AND NOT array_contains(embedding, float('nan'))"
    is_finite = (
        "array_min(embedding) > float('-inf') AND array_max(embedding) < float('inf')"
    )
    return embeddings_df.filter(f"{is_numeric} AND {is_finite}").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


def _quantize_scalar(component: float, scale: int) -> int:
    return (
        math.floor(component * scale)
        if math.isfinite(component * scale)
        else int(component) * scale
    )


def _quantize_array(
    components: np.ndarray, scale: int, max_magnitude: int
) -> np.ndarray:
    """Quantize doubles to ``floor(scale * x)``: int64 if all are within ``max_magnitude``, otherwise Python ints."""
    if np.abs(components).max() <= max_magnitude / scale:
        return np.floor(components * scale).astype(np.int64)
    return np.array(
        [
            [_quantize_scalar(x, scale) for x in vector]
            for vector in components.tolist()
        ],
        dtype=object,
    )


def _find_nearest_centroids(
    batches: Batches, centroids: Centroids, scale: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    search = ExactSearch(centroids)
    num_centroids = len(centroids)
    dimensions = len(centroids[0])
    chunk_size = max(
        1,
        _BATCH_ELEMENTS
        // max(num_centroids, dimensions * min(num_centroids, dimensions)),
    )
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, batch.num_rows, chunk_size)
    ):
        components = (
            flatten_lists(chunk["embedding"])[0]
            .astype(np.float64)
            .reshape(-1, dimensions)
        )
        vectors = _quantize_array(components, scale, search.reach)
        yield chunk, vectors, search.nearest(vectors)


def _serialize_totals(totals: dict[int, np.ndarray]) -> Columns:
    """Serialize per-cluster totals as decimal strings, since no Spark numeric type is wide enough."""
    clusters = iter(totals)
    while cluster_batch := list(islice(clusters, 256)):
        yield cluster_batch, [
            list(map(str, totals[cluster])) for cluster in cluster_batch
        ]


def _sum_members(batches: Batches, centroids: Broadcast, scale: int) -> Columns:
    totals = {}
    for _, vectors, nearest in _find_nearest_centroids(batches, centroids.value, scale):
        order = np.argsort(nearest.numbers)
        offsets = run_offsets(nearest.numbers[order])[:-1]
        sums = np.add.reduceat(np.insert(vectors[order], 0, 1, axis=1), offsets).astype(
            object
        )
        for cluster, count_and_sums in zip(
            nearest.numbers[order][offsets].tolist(), sums
        ):
            totals[cluster] = totals.get(cluster, 0) + count_and_sums
    yield from _serialize_totals(totals)


def _add_sums(batches: Batches) -> Columns:
    totals = {}
    for row in (row for batch in batches for row in batch.to_pylist()):
        totals[row["cluster"]] = totals.get(row["cluster"], 0) + np.array(
            list(map(int, row["totals"])), dtype=object
        )
    yield from _serialize_totals(totals)


def _assign(batches: Batches, centroids: Broadcast, scale: int) -> Columns:
    for chunk, _, nearest in _find_nearest_centroids(batches, centroids.value, scale):
        yield chunk["vec_id"], nearest.numbers, np.minimum(
            nearest.distances, _MAX_LONG
        ).astype(np.int64)


def _check_centroid_size(clusters: int, dimensions: int) -> None:
    if min(clusters, dimensions) < 1 or clusters * dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"The centroids together must have between 1 and {MAX_CENTROID_COMPONENTS} components"
        )


def fit_centroids(
    embeddings_df: DataFrame,
    dimensions: int,
    clusters: int = CLUSTERS,
    iterations: int = ROUNDS,
    scale: int = SCALE,
    seed: int = 1,
) -> list[list[int]]:
    """Fit k-means centroids to the vectors (``vec_id``, ``embedding``), quantized as ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order.
    Each iteration updates a centroid to the floored mean of its assigned vectors. Empty clusters keep their centroid.

    Only vectors with exactly ``dimensions`` finite, non-null components are used, regardless of magnitude.
    Duplicate rows are each counted. During initialization, ties on id are broken by vector and null ids sort
    last. Too few vectors yield fewer centroids, and empty input yields none. Other columns are ignored.
    """
    _check_centroid_size(clusters, dimensions)
    valid_df = _filter_valid_embeddings(embeddings_df, dimensions)
    schema = "cluster int, totals array<string>"
    hash_order = expr(f"sha2(concat('{seed:d}:', vec_id), 256)").asc_nulls_last()
    initial_rows = valid_df.orderBy(hash_order, "embedding").limit(clusters).collect()
    centroids = [
        [_quantize_scalar(float(x), scale) for x in row.embedding]
        for row in initial_rows
    ]
    for _ in range(iterations if centroids else 0):
        broadcast_centroids = embeddings_df.sparkSession.sparkContext.broadcast(
            centroids
        )
        partial_sums_df = map_batches(
            valid_df.select("embedding"),
            _sum_members,
            schema,
            broadcast_centroids,
            scale,
        )
        for cluster, (count, *sums) in map_batches(
            partial_sums_df.repartition("cluster"), _add_sums, schema
        ).collect():
            centroids[cluster] = [int(total) // int(count) for total in sums]
        broadcast_centroids.unpersist()
    return centroids


def assign_clusters(
    embeddings_df: DataFrame, centroids: Centroids, scale: int = SCALE
) -> DataFrame:
    """Return each vector's ``vec_id``, nearest centroid index (``cluster``) and squared ``distance`` to it.

    Ties go to the lowest index. Assignment is exact for components of any magnitude, but reported distances
    are capped at the maximum long. Vectors that :func:`fit_centroids` excludes are dropped, and the result is
    empty if there are no centroids. Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    spark = embeddings_df.sparkSession
    if not centroids:
        return spark.createDataFrame([], _ASSIGNMENT_SCHEMA)
    _check_centroid_size(len(centroids), len(centroids[0]))
    broadcast_centroids = spark.sparkContext.broadcast(centroids)
    return map_batches(
        _filter_valid_embeddings(embeddings_df, len(centroids[0])),
        _assign,
        _ASSIGNMENT_SCHEMA,
        broadcast_centroids,
        scale,
    )


def with_inertia(assignments_df: DataFrame) -> DataFrame:
    """Add the per-cluster and overall sums of ``distance``, each capped at the maximum long."""
    inertia_expr = f"bigint(least(coalesce(sum(CAST(distance AS DECIMAL(28, 0))), 0), {_MAX_LONG}))"
    staged = Staged(assignments_df, inertia=inertia_expr)
    # Safe to broadcast: there is one row per centroid, and the number of centroids is bounded.
    cluster_inertia_df = broadcast(
        staged.rows.groupBy("cluster").agg(*named(cluster_inertia=inertia_expr))
    )
    inertia = lit(staged.metrics["inertia"]).cast("long").alias("inertia")
    return staged.rows.join(cluster_inertia_df, "cluster").select(
        *assignments_df.columns, "cluster_inertia", inertia
    )
