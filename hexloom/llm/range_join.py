"""Exact cosine similarity self-join of embeddings, implemented as a metric-space range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance ``r``. Each vector is assigned
to the cell of its nearest pivot. It is also replicated (flagged ``guest``) to cells where the triangle inequality
cannot rule out a match (see :mod:`hexloom.llm.pivots`), and all cells are joined independently.

Pruning depends on the data. Clustered vectors are replicated to few cells. Uniformly distributed high-dimensional
vectors are replicated to about half of them, and the join degrades to an all-pairs comparison. For such data the
cells are made as large as a task can hold, to minimize replication.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from hexloom.functions.sql import named
from hexloom.llm.arrays import concat_ranges
from hexloom.llm.pivots import Pivots, fit_pivots
from hexloom.llm.tasks import (
    Batches,
    Columns,
    flatten_lists,
    map_batches,
    numbers,
    rebatch_by_group,
)
from hexloom.llm.tiles import (
    BLOCKS,
    LINK_SUMMARY,
    LinkSummary,
    label_components,
    tiled,
    with_components,
)
from hexloom.operators.joins import union_all, with_group_totals
from hexloom.sources.scratch import Staged

MIN_COSINE = 0.95
CELL_ROWS = 4096

# Limits on the number of broadcast pivots and on the vector components in the sample used to fit them (32 MiB).
_MAX_PIVOTS = 1 << 14
_MAX_SAMPLE_COMPONENTS = 1 << 22
_SAMPLE_PER_PIVOT, _MIN_LARGE_CELLS = 32, 4
_BLOCK_COMPONENTS = 1 << 21
_PRODUCTS_PER_CHUNK = 1 << 20


def _to_scaled_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each row by a power of two so no square overflows."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), width))
    matrix.ravel()[concat_ranges(np.arange(len(vectors)) * width, lengths)] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_normalized_batches(
    batches: Batches, pivots: Pivots
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    step = max(1, _PRODUCTS_PER_CHUNK // max(pivots.directions.shape))
    width = pivots.directions.shape[1]
    for chunk in (
        batch[start : start + step]
        for batch in batches
        for start in range(0, batch.num_rows, step)
    ):
        yield chunk, _normalize_rows(_to_scaled_matrix(chunk["vector"], width))


def _measure_cells(batches: Batches, pivots: Broadcast) -> Columns:
    radii = np.full(len(pivots.value.radii), -np.inf)
    for _, unit_vectors in _iter_normalized_batches(batches, pivots.value):
        np.maximum.at(radii, *pivots.value.possible_homes(unit_vectors))
    yield np.flatnonzero(radii >= 0), radii[radii >= 0]


def _assign_cells(batches: Batches, pivots: Broadcast, reach: float) -> Columns:
    for chunk, unit_vectors in _iter_normalized_batches(batches, pivots.value):
        rows, cells, is_replica = pivots.value.seats(unit_vectors, reach)
        nodes, dimensions = numbers(chunk, "node", "dimensions")
        yield nodes[rows], dimensions[rows], cells, is_replica


def _join_tile(tile: pa.RecordBatch, min_cosine: float) -> LinkSummary:
    """Find a tile's candidate pairs in float32, with a margin for rounding error, and verify them in float64."""
    nodes, copies, on_right, left_block, right_block = numbers(
        tile, "node", "copies", "on_right", *BLOCKS
    )
    vectors = _to_scaled_matrix(tile["vector"], tile["dimensions"][0].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    unit_f32 = _normalize_rows(vectors).astype(np.float32)
    margin = (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
    links = LinkSummary(nodes, copies)
    num_left = np.count_nonzero(~on_right)
    step = max(1, _PRODUCTS_PER_CHUNK // len(nodes))
    for start in range(0, num_left, step):
        right_start = start + 1 if left_block[0] == right_block[0] else num_left
        mask = (
            unit_f32[start : min(start + step, num_left)] @ unit_f32[right_start:].T
            >= min_cosine - margin
        )
        mask = np.triu(mask) if left_block[0] == right_block[0] else mask
        left = start + np.flatnonzero(mask.any(axis=1))
        right = right_start + np.flatnonzero(mask.any(axis=0))
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero((cosines >= min_cosine) & (left[:, None] < right))
        links.add(left[rows], right[columns])
    return links


def _join_tiles(batches: Batches, min_cosine: float) -> Columns:
    for batch, offsets in rebatch_by_group(batches, "cell", "dimensions", *BLOCKS):
        for start, stop in pairwise(offsets):
            yield _join_tile(batch[start:stop], min_cosine).columns()


def build_cell_members(
    nodes: DataFrame, min_cosine: float, cell_rows: int
) -> DataFrame:
    """Assign distinct vectors to cells, returning ``node``, ``dimensions``, ``cell``, ``guest`` and block ``share``.

    The pivots are fitted on a bounded hash-based sample, which affects only the replication factor. The
    radii are computed over all vectors because exactness depends on them.
    """
    size, width = nodes.agg(
        *named(size="count(*)", width="coalesce(max(dimensions), 1)")
    ).first()
    max_distance = math.sqrt(2 - 2 * min_cosine)
    max_rows = max(1, _MAX_SAMPLE_COMPONENTS // width)
    num_cells = max(1, min(math.ceil(size / cell_rows), _MAX_PIVOTS, max_rows))
    sample_df = (
        nodes.orderBy(xxhash64("vector"))
        .limit(min(_SAMPLE_PER_PIVOT * num_cells, max_rows))
        .select("vector")
    )
    sample = (
        _normalize_rows(
            _to_scaled_matrix(sample_df.toArrow()["vector"].combine_chunks(), width)
        )
        if size
        else np.ones((1, 1))
    )

    pivots = fit_pivots(sample, num_cells)
    min_cells = max(
        _MIN_LARGE_CELLS, math.ceil(1.25 * size * width / _BLOCK_COMPONENTS)
    )
    # Even without pruning, a vector is replicated to only half of the other cells.
    if (
        min_cells < num_cells
        and pivots.mean_seats(sample, max_distance) > (min_cells + 1) / 2
    ):
        pivots = fit_pivots(sample, min_cells)
        cell_rows = math.ceil(size / min_cells)

    sc = nodes.sparkSession.sparkContext
    radii = np.full(len(pivots.radii), -np.inf)
    radii_df = map_batches(
        nodes.select("vector"),
        _measure_cells,
        "cell int, radius double",
        sc.broadcast(pivots),
    )
    for cell, radius in radii_df.groupBy("cell").max("radius").collect():
        radii[cell] = radius
    schema = "node long, dimensions int, cell int, guest boolean"
    members = map_batches(
        nodes,
        _assign_cells,
        schema,
        sc.broadcast(pivots._replace(radii=radii)),
        max_distance,
    )
    return members.selectExpr(
        "*", f"greatest(dimensions / {_BLOCK_COMPONENTS}, 1 / {2 * cell_rows}) AS share"
    )


def cosine_join(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Link all vectors (``vec_id``, ``embedding``) whose float64 cosine similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is its own).
    ``cell_rows`` is the target number of vectors per cell; much larger cells are split into tiles.

    Null, empty and zero vectors, and those with a null or non-finite element, match nothing. Vectors of
    different dimensions never match. Duplicate rows are linked like any identical vectors. A row with a null id
    is joined but never supplies a component id. Empty input returns no rows, and other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = expr(f"coalesce({all_finite} AND exists(embedding, x -> x != 0), false)")
    vectors = embeddings.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding AS vector",
        "monotonically_increasing_id() AS number",
    )
    with Staged(vectors) as numbered:
        aggregates = {"node": ("min", "number"), "copies": ("sum", "1")}
        grouped = Staged(
            with_group_totals(numbered.rows, ["vector"], "number", **aggregates)
        ).rows
    nodes = grouped.filter("number = node").selectExpr(
        "node", "copies", "vector", "size(vector) AS dimensions"
    )

    with Staged(build_cell_members(nodes, min_cosine, cell_rows)) as members:
        tiles = tiled(members.rows, ["cell", "dimensions"], nodes.drop("dimensions"))
        components = label_components(
            map_batches(tiles, _join_tiles, LINK_SUMMARY, min_cosine)
        )

    linked = with_components(
        grouped.select("vec_id", "node", "copies"), "vec_id", components
    )
    invalid = embeddings.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return union_all([linked, invalid]).selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )
