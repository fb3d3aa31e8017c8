"""Pairwise comparison of cell members in bounded-size tiles, aggregating links without materializing them.

A similarity join assigns each item (``node``) to cells, either as a home member or as a ``guest``. Within a
cell, home members are compared with each other and with guests; guest pairs can be skipped. A cell of any size
is split into blocks, and each pair of blocks to compare forms a tile, which any task can process.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hexloom.functions.sql import named
from hexloom.llm.arrays import portions, concat_ranges
from hexloom.llm.tasks import numbers
from hexloom.operators.graphs import connected_components
from hexloom.operators.joins import (
    MeasuredFrame,
    broadcast_if_small,
    lookup_join,
    with_group_totals,
)
from hexloom.sources.scratch import Staged, stage

BLOCKS = ("left_block", "right_block")
LINK_SUMMARY = "node long, root long, n_links long"

_LARGE_CELL_BLOCKS = 6


def tiled(members: DataFrame, cell: Sequence[str], payloads: DataFrame) -> DataFrame:
    """Return one row per tile and member, joined to ``payloads``. A tile's rows are contiguous, left block first.

    ``members`` has the ``cell`` columns, ``node``, ``guest`` and ``share``, the fraction of a block that
    the member occupies. It is scanned twice. Tiles are keyed by ``cell`` and :data:`BLOCKS`.
    """
    with_sizes = with_group_totals(
        members,
        cell,
        "node",
        having="at_home > 0 AND members > 1",
        at_home=("sum", "IF(guest, 0, ceil(1e6 * least(share, 1)))"),
        visiting=("sum", "IF(guest, ceil(1e6 * least(share, 1)), 0)"),
        members=("sum", "1"),
    ).selectExpr(
        "*", "int(ceil(at_home / 1e6)) AS homes", "int(ceil(visiting / 1e6)) AS guests"
    )
    with_blocks = with_sizes.selectExpr(
        "*",
        "IF(guest, homes + pmod(hash(node), guests), pmod(hash(node), homes)) AS block",
    )
    block_pairs = with_blocks.selectExpr(
        "*", "explode(sequence(0, homes + IF(guest, 0, guests) - 1)) AS other"
    )
    tile_members = block_pairs.selectExpr(
        *cell,
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
        "block > other AS on_right",
        "node",
    )
    with_payloads = lookup_join(tile_members, payloads, ["node"])
    return with_payloads.repartition(*cell, *BLOCKS).sortWithinPartitions(
        *cell, *BLOCKS, "on_right", "node"
    )


def iter_tile_pairs(
    tiles: pa.RecordBatch, offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate row pairs from a batch of complete tiles, about ``chunk_size`` at a time, ordered by left row."""
    left_block, right_block, on_right = numbers(tiles, *BLOCKS, "on_right")
    rows = np.arange(tiles.num_rows)
    sizes = np.diff(offsets)
    stop = np.repeat(offsets[1:], sizes)
    right_counts = np.repeat(
        np.add.reduceat(on_right.astype(np.int64), offsets[:-1]), sizes
    )
    pair_counts = np.select(
        [left_block == right_block, on_right], [stop - rows - 1, 0], right_counts
    )
    for chunk in portions(pair_counts, chunk_size):
        yield np.repeat(rows[chunk], pair_counts[chunk]), concat_ranges(
            stop[chunk] - pair_counts[chunk], pair_counts[chunk]
        )


class LinkSummary:
    """Summarizes links between rows as per-row link counts and a union-find forest."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._counts = np.zeros(len(nodes), dtype=np.int64)
        self._roots = np.arange(len(nodes))

    def apart(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs whose rows are still in different components."""
        is_disconnected = self._roots[left] != self._roots[right]
        return left[is_disconnected], right[is_disconnected]

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between rows. A row represents all its duplicates, so its neighbor gains one link per copy."""
        np.add.at(self._counts, left, self._copies[right])
        np.add.at(self._counts, right, self._copies[left])
        left, right = self.apart(left, right)
        while len(left):
            root_pairs = self._roots[left], self._roots[right]
            np.minimum.at(self._roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left, right = self.apart(left, right)

    def columns(self) -> list[np.ndarray]:
        """Return the linked rows as columns matching the :data:`LINK_SUMMARY` schema."""
        linked = np.flatnonzero(self._counts)
        return [
            self._nodes[linked],
            self._nodes[self._roots[linked]],
            self._counts[linked],
        ]


def label_components(summaries: DataFrame) -> DataFrame:
    """Return each linked ``node`` with ``n_links`` across all tiles and its component's representative as ``label``."""
    with Staged(summaries, size="count(*)") as staged:
        if not staged.metrics["size"]:
            return summaries.sparkSession.range(0).selectExpr(
                "id AS node", "id AS n_links", "id AS label"
            )
        labels = connected_components(
            staged.rows.selectExpr("node AS source", "root AS target")
        )
        return stage(
            lookup_join(
                staged.rows.groupBy("node").agg(*named(n_links="sum(n_links)")),
                labels,
                ["node"],
            )
        )


def find_connecting_links(
    members: DataFrame, cell: Sequence[str], compare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return link summaries with the same connectivity as ``compare(members)``. Link counts are not meaningful.

    A cell's tile count grows quadratically with its size. In a large cell, one block is therefore compared
    with all other members first, which connects most of a near-duplicate cluster. The cell's largest component
    then becomes its guest set, if it outnumbers the current guests: its members are still compared with every
    other member, but no longer with each other.
    """
    cell_sizes = members.groupBy(*cell).agg(
        *named(
            blocks="ceil(sum(least(share, 1)))",
            home_share="sum(IF(guest, 0, share))",
            visitors="count_if(guest)",
        )
    )
    with MeasuredFrame(
        cell_sizes.filter(f"blocks > {_LARGE_CELL_BLOCKS} AND home_share > 1")
    ) as large_cells:
        if not large_cells.metrics["size"]:
            return compare(members)
        large_cell_members = lookup_join(
            members, broadcast_if_small(large_cells.rows), cell
        )
        probe_labels = label_components(
            compare(
                large_cell_members.withColumn(
                    "guest", expr("pmod(xxhash64(node), blocks) != 0")
                )
            )
        )
        probe_links = probe_labels.selectExpr("node", "label AS root", "n_links")
        component_sizes = (
            lookup_join(large_cell_members, probe_links, ["node"])
            .groupBy(*cell, "visitors", "root")
            .count()
            .filter("count > visitors")
        )
        with MeasuredFrame(
            component_sizes.groupBy(*cell).agg(*named(largest="max_by(root, count)"))
        ) as largest_components:
            joined = lookup_join(
                lookup_join(
                    members, broadcast_if_small(largest_components.rows), cell, "left"
                ),
                probe_links,
                ["node"],
                "left",
            )
            reassigned = stage(
                joined.withColumn(
                    "guest", expr("IF(largest IS NULL, guest, root <=> largest)")
                )
            )
    return compare(reassigned.select(*members.columns)).unionByName(probe_links)


def with_components(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Add ``n_links``, the component ``label`` and ``component_id``, the minimum id in the connected component.

    Each row must have its representative ``node`` and that node's number of ``copies``, which all link to each other.
    """
    component_exprs = (
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(label, node) AS label",
    )
    labelled = stage(
        lookup_join(df, components, ["node"], "left").selectExpr(
            *df.columns, *component_exprs
        )
    )
    return with_group_totals(
        labelled, ["label"], f"{id_column}, node", component_id=("min", id_column)
    )
