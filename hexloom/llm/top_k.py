"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Candidates are partitioned into shards and queries into blocks, both of bounded size, and every block is
scored against every shard. Each shard gets an inverted index with one posting list per term. A query accumulates
its terms' weighted posting lists into a dense score array, and ``np.partition`` selects the shard's top k. A
window function then merges the per-shard results. Nothing is broadcast, so both sides may be of any size.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from hexloom.llm.arrays import run_offsets
from hexloom.llm.tasks import (
    Batches,
    Columns,
    flatten_lists,
    map_batches,
    numbers,
    rebatch_by_group,
)
from hexloom.operators.joins import union_all
from hexloom.operators.ordered import top_per_key
from hexloom.sources.scratch import Staged

POSTINGS_PER_SHARD = 1 << 19

# No partial sum of an inner product exceeds the product of the two L2 norms, so below this limit all fit in int64.
_MAX_SAFE_PRODUCT = 9e18
_LONG = np.iinfo(np.int64)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize dense vectors (``vec_id``, ``embedding``) to sparse integer rows (``id``, ``terms``, ``weights``).

    Each component ``x`` becomes ``floor(scale * x)``, clamped to the int64 range, with its index as the
    term. Vectors that are null or have a null or non-finite component are dropped.
    """
    dense = embeddings.filter(
        "forall(embedding, x -> abs(x) < double('inf'))"
    ).selectExpr(
        "vec_id AS id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS dense",
    )
    return dense.selectExpr(
        "id",
        "filter(transform(dense, (weight, place) -> IF(weight != 0, place, -1L)), term -> term >= 0) AS terms",
        "filter(dense, weight -> weight != 0) AS weights",
    )


def _build_posting_lists(
    shard: pa.RecordBatch,
) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """Map each term to its row indices and weights. Long posting lists are stored as dense arrays over all rows."""
    (terms, offsets), (weights, _) = flatten_lists(shard["terms"]), flatten_lists(
        shard["weights"]
    )
    rows = np.repeat(np.arange(shard.num_rows), np.diff(offsets))
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    rows = rows[order]
    weights = weights[order]
    postings = {}
    for start, stop in pairwise(run_offsets(terms).tolist()):
        term_rows = rows[start:stop]
        term_weights = weights[start:stop]
        if 4 * len(term_rows) >= shard.num_rows:
            dense = np.zeros(shard.num_rows, dtype=weights.dtype)
            dense[term_rows] = term_weights
            term_rows, term_weights = slice(None), dense
        postings[int(terms[start])] = term_rows, term_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores. Ties go to the lowest index."""
    if k >= len(scores):
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]


def _l2_norms(batch: pa.RecordBatch) -> np.ndarray:
    weights, offsets = flatten_lists(batch["weights"])
    row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    return np.sqrt(
        np.bincount(row_indices, np.square(weights, dtype=np.float64), batch.num_rows)
    )


def _saturated_inner_products(
    query: Mapping[int, int], batch: pa.RecordBatch
) -> list[int]:
    """Compute inner products with arbitrary precision, then clamp them to the int64 range."""
    sparse_rows = map(zip, batch["terms"].to_pylist(), batch["weights"].to_pylist())
    scores = (
        sum(query.get(term, 0) * weight for term, weight in row) for row in sparse_rows
    )
    return [min(max(score, _LONG.min), _LONG.max) for score in scores]


def _search_shard(
    shard: pa.RecordBatch, queries: pa.RecordBatch, k: int, skip_own: bool
) -> list[np.ndarray]:
    """Return each query's top-scoring candidates in a shard. The shard must be sorted by id."""
    postings, (ids,) = _build_posting_lists(shard), numbers(shard, "id")
    (terms, offsets), (weights, _) = flatten_lists(queries["terms"]), flatten_lists(
        queries["weights"]
    )
    norms, results = _l2_norms(shard), []
    max_norm = norms.max() if np.issubdtype(weights.dtype, np.integer) else 0
    for query_id, query_norm, (start, stop) in zip(
        queries["id"].to_pylist(), _l2_norms(queries), pairwise(offsets)
    ):
        query_weights = dict(
            zip(terms[start:stop].tolist(), weights[start:stop].tolist())
        )
        scores = np.zeros(len(ids), dtype=weights.dtype)
        for term, weight in query_weights.items():
            if term in postings:
                term_rows, term_weights = postings[term]
                scores[term_rows] += weight * term_weights
        if query_norm * max_norm >= _MAX_SAFE_PRODUCT:
            may_overflow = np.flatnonzero(query_norm * norms >= _MAX_SAFE_PRODUCT)
            scores[may_overflow] = _saturated_inner_products(
                query_weights, shard.take(may_overflow)
            )
        is_excluded = (ids == query_id) & skip_own
        top_indices = _top_k_indices(scores, k + np.count_nonzero(is_excluded))
        top_indices = top_indices[~is_excluded[top_indices]]
        results.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )
    return [np.concatenate(column) for column in zip(*results)]


def _search(batches: Batches, k: int, skip_own: bool) -> Columns:
    for batch, offsets in rebatch_by_group(batches, "shard", "block"):
        (is_query,) = numbers(batch, "asks")
        for start, stop in pairwise(offsets):
            query_start = stop - np.count_nonzero(is_query[start:stop])
            if start < query_start < stop:
                yield _search_shard(
                    batch[start:query_start], batch[query_start:stop], k, skip_own
                )


def _assign_partitions(
    df: DataFrame, postings_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with a partition id column (``part``), and the number of partitions."""
    is_well_formed = "size(array_distinct(array_compact(terms))) = size(terms) AND size(weights) = size(terms)"
    weight_type = (
        "long"
        if isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        else "double"
    )
    is_finite = "forall(weights, weight -> abs(double(weight)) < double('inf'))"
    valid_df = df.filter(
        f"id IS NOT NULL AND {is_well_formed} AND {is_finite}"
    ).selectExpr(
        "bigint(id) AS id",
        "CAST(terms AS array<long>) AS terms",
        f"CAST(weights AS array<{weight_type}>) AS weights",
        "monotonically_increasing_id() AS number",
    )
    staged = Staged(valid_df, postings="coalesce(sum(size(terms) + 8), 1)")
    num_partitions = math.ceil(staged.metrics["postings"] / postings_per_partition)
    return (
        staged.rows.selectExpr(
            "id", "terms", "weights", f"pmod(hash(number), {num_partitions}) AS part"
        ),
        num_partitions,
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    shard_postings: int = POSTINGS_PER_SHARD,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs are sparse rows (``id``, ``terms``, ``weights``); weights are widened to long or double.
    Returns ``query_id``, ``rank`` (1-based), ``id`` and ``score``; ties go to the smaller id. A candidate
    with no term in common scores 0. With ``skip_own``, candidates with the query's id are excluded.
    Integer scores are exact, except that values outside the range of a long are clamped to it.

    Rows with any null, a non-finite weight, a duplicate term or mismatched array lengths are dropped.
    Identical queries are deduplicated, and different queries with the same id share one ranking. Duplicate
    candidates are ranked separately. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, num_blocks = _assign_partitions(
        queries.select("id", "terms", "weights").distinct(), shard_postings
    )
    candidate_df, num_shards = _assign_partitions(candidates, shard_postings)
    explode_blocks, explode_shards = (
        f"explode(sequence(0, {count - 1}))" for count in (num_blocks, num_shards)
    )
    replicated = [
        candidate_df.selectExpr(
            "* EXCEPT (part)",
            "false AS asks",
            "part AS shard",
            f"{explode_blocks} AS block",
        ),
        query_df.selectExpr(
            "* EXCEPT (part)",
            "true AS asks",
            f"{explode_shards} AS shard",
            "part AS block",
        ),
    ]
    grid = (
        union_all(replicated)
        .repartition("shard", "block")
        .sortWithinPartitions("shard", "block", "asks", "id")
    )
    schema = f"query_id long, id long, score {grid.schema['weights'].dataType.elementType.simpleString()}"
    merged = top_per_key(
        map_batches(grid, _search, schema, k, skip_own),
        ["query_id"],
        "score DESC, id",
        k,
    )
    return merged.select("query_id", "rank", "id", "score")
