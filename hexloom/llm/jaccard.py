"""Exact Jaccard self-join of documents on word shingles, using size-banded tiles and bitmap signatures.

Shingle sets are compared in tiles within a size band. The Hamming distance between two signatures gives an
upper bound on their overlap, and pairs that pass this filter are intersected as sorted arrays. Tiling the
whole corpus would be quadratic, so tiles are built only where a link is possible:

1. Documents with identical shingle sets are deduplicated into one node.
2. Prefix filtering: similar sets share one of their rarest shingles, so nodes that share one are assigned to
   the same candidate cell. That shingle must be early in the smaller set's prefix, so pairs where it is late
   in both are skipped. This avoids comparing pages that share a template but little else.
3. The cells are tiled using signatures only. The candidate pairs connect the nodes into candidate components.
4. Each candidate component is tiled using the full sets. Each pair is compared exactly once, so links can be
   counted.

No step produces false negatives or emits pairs: each tile outputs link counts and a spanning forest.
When only the connected components are needed, already connected pairs are skipped, which keeps the cost
close to linear even for a large cluster of near-duplicates.
"""

from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hexloom.functions.sql import named
from hexloom.llm.arrays import concat_ranges, run_offsets
from hexloom.llm.identity import with_document_key
from hexloom.llm.shared_keys import KeyTracker, filter_duplicate_keys
from hexloom.llm.shingles import (
    JaccardThreshold,
    build_bitmap,
    fold_bitmap,
    intersection_sizes,
    build_shingle_sets,
)
from hexloom.llm.tasks import (
    Batches,
    Columns,
    flatten_bytes,
    map_batches,
    numbers,
    slice_by_text_size,
    rebatch_by_group,
)
from hexloom.llm.tiles import (
    BLOCKS,
    LINK_SUMMARY,
    LinkSummary,
    find_connecting_links,
    label_components,
    iter_tile_pairs,
    tiled,
    with_components,
)
from hexloom.operators.joins import with_group_totals
from hexloom.sources.scratch import Staged, stage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BLOCK_ROWS = 512

_SHINGLES_PER_ROW = 2048
_BATCH_WORDS = 1 << 15
_BATCH_TEXT_BYTES = 1 << 18
_SLOT_BITS, _PAGES = 22, 1024
_CELL_KEY = ["band", "label"]


def _shingle_batch(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    chunks = slice_by_text_size(batch, "text", _BATCH_TEXT_BYTES)
    return [
        shingles
        for chunk in chunks
        for shingles in build_shingle_sets(chunk["text"], width)
    ]


def _unpack_shingles(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype=np.uint64) for value in column.to_pylist()]


def _hash_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _SLOT_BITS)).astype(np.int64)


def _serialize_used_pages(
    counts: np.ndarray, dtype: type
) -> tuple[np.ndarray, list[bytes]]:
    used_pages = np.flatnonzero(counts.any(axis=1))
    return used_pages, [
        np.minimum(counts[page], np.iinfo(dtype).max).astype(dtype).tobytes()
        for page in used_pages
    ]


def _count_slots(batches: Batches, width: int) -> Columns:
    counts = np.zeros(1 << _SLOT_BITS, dtype=np.uint32)
    for batch in batches:
        np.add.at(
            counts,
            _hash_slots(np.concatenate(_shingle_batch(batch, width))),
            np.uint32(1),
        )
    yield _serialize_used_pages(counts.reshape(_PAGES, -1), np.uint8)


def _add_pages(batches: Batches) -> Columns:
    counts = np.zeros(1 << _SLOT_BITS, dtype=np.uint32).reshape(_PAGES, -1)
    for batch in batches:
        for page, partial in zip(
            *numbers(batch, "page"),
            flatten_bytes(batch["counts"])[0].reshape(batch.num_rows, -1),
        ):
            counts[page] += partial
    yield _serialize_used_pages(counts, np.uint32)


def _estimate_shingle_frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """Estimate corpus-wide shingle frequencies as an 8 MiB lookup table indexed by hash.

    The table is only used to order shingles. Any order gives the same links; rarest first gives the smallest cells.
    """
    schema = "page int, counts binary"
    partial_counts = map_batches(documents.select("text"), _count_slots, schema, width)
    counts = np.zeros(1 << _SLOT_BITS, dtype=np.uint32).reshape(_PAGES, -1)
    for page, total in map_batches(
        partial_counts.repartition("page"), _add_pages, schema
    ).collect():
        counts[page] = np.frombuffer(total, dtype=np.uint32)
    return (
        np.minimum(counts - counts.min(), np.iinfo(np.uint16).max)
        .astype(np.uint16)
        .ravel()
    )


def _sign(
    batches: Batches, width: int, threshold: JaccardThreshold, commonness: Broadcast
) -> Columns:
    def build_signature_row(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        band = threshold.band(len(shingles))
        prefix_idx = np.argsort(commonness.value[_hash_slots(shingles)], kind="stable")[
            : threshold.prefix_length(size)
        ]
        signature = build_bitmap(shingles, threshold.bitmap_words(band))
        return (
            size,
            sha256(shingles).digest()[:16],
            band,
            shingles[prefix_idx].tobytes(),
            signature.tobytes(),
        )

    for batch in batches:
        yield batch["key"], batch["doc_id"], *zip(
            *map(build_signature_row, _shingle_batch(batch, width))
        )


def _post_prefixes(batches: Batches, threshold: JaccardThreshold) -> Columns:
    key_tracker = KeyTracker()
    for batch in batches:
        data, offsets = flatten_bytes(batch["prefix"])
        shingles, lengths, (nodes, sizes) = (
            data.view(np.int64),
            np.diff(offsets) // 8,
            numbers(batch, "node", "size"),
        )
        is_early = concat_ranges(0, lengths) < np.repeat(
            threshold.early_length(sizes), lengths
        )
        yield shingles, np.repeat(nodes, lengths), is_early, key_tracker.of(shingles)


def _list_shingles(batches: Batches, width: int) -> Columns:
    for batch in batches:
        yield *batch.drop_columns(["text"]).columns, [
            shingles.tobytes() for shingles in _shingle_batch(batch, width)
        ]


def _compare_band(
    tiles: pa.RecordBatch, threshold: JaccardThreshold, count_links: bool
) -> LinkSummary:
    """Compare pairs within complete tiles of one band. Without ``shingles``, link all pairs that pass the bound."""
    has_shingles = "shingles" in tiles.schema.names
    n_words = threshold.bitmap_words(tiles["band"][0].as_py())
    signatures = np.stack(
        [
            fold_bitmap(signature, n_words)
            for signature in _unpack_shingles(tiles["signature"])
        ]
    )
    sets = _unpack_shingles(tiles["shingles"]) if has_shingles else None
    nodes, copies, sizes = numbers(tiles, "node", "copies", "n_shingles")
    links = LinkSummary(nodes, copies)
    for left, right in iter_tile_pairs(
        tiles, run_offsets(*numbers(tiles, "label", *BLOCKS)), _BATCH_WORDS // n_words
    ):
        if not count_links:
            left, right = links.apart(left, right)
        size_sums = sizes[left] + sizes[right]
        hamming = np.bitwise_count(signatures[left] ^ signatures[right]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = threshold.is_met(
            np.minimum(
                (size_sums - hamming) // 2, np.minimum(sizes[left], sizes[right])
            ),
            size_sums,
        )
        left, right = left[is_candidate], right[is_candidate]
        if has_shingles and len(left):
            runs = pairwise(run_offsets(left))
            overlaps = [
                intersection_sizes(
                    sets[left[start]], [sets[row] for row in right[start:stop]]
                )
                for start, stop in runs
            ]
            is_match = threshold.is_met(
                np.concatenate(overlaps), size_sums[is_candidate]
            )
            left, right = left[is_match], right[is_match]
        links.add(left, right)
    return links


def _compare_tiles(
    batches: Batches, threshold: JaccardThreshold, count_links: bool
) -> Columns:
    for batch, _ in rebatch_by_group(batches, *_CELL_KEY, *BLOCKS):
        for start, stop in pairwise(run_offsets(*numbers(batch, "band"))):
            yield _compare_band(batch[start:stop], threshold, count_links).columns()


def _build_candidate_cells(
    nodes: DataFrame, prefixes: DataFrame, threshold: JaccardThreshold
) -> Staged:
    """Assign nodes to cells (``label``) so that every similar pair shares a cell where at most one is ``visiting``.

    Nodes that share a prefix shingle join the cell of the lowest-hash node that has it early in its prefix. Nodes
    that only have it late are marked ``visiting``. Near-duplicates share hundreds of shingles, but most of these
    map to the same lowest-hash node, so each node is assigned to only a few cells.
    """
    node_prefixes = prefixes.join(nodes, "node", "left_semi").sortWithinPartitions(
        "node"
    )
    postings = map_batches(
        node_prefixes,
        _post_prefixes,
        "shingle long, node long, early boolean, sighting byte",
        threshold,
    )
    with Staged(filter_duplicate_keys(postings, "shingle", "node")) as shared:
        label_agg = "min", "IF(early, xxhash64(node), NULL)"
        labelled = with_group_totals(
            shared.rows,
            ["shingle"],
            "node",
            having="label IS NOT NULL",
            label=label_agg,
        )
        cell_aggs = named(
            labels="collect_set(label)", homes="collect_set(IF(early, label, NULL))"
        )
        cells = (
            labelled.groupBy("node")
            .agg(*cell_aggs)
            .join(nodes, "node")
            .selectExpr("*", "explode(labels) AS label")
        )
        visiting_expr = "NOT array_contains(homes, label) AS visiting"
        return Staged(
            cells.selectExpr("label", "node", "n_shingles", "band", visiting_expr)
        )


def _join_cells(
    cells: DataFrame,
    payloads: DataFrame,
    threshold: JaccardThreshold,
    block_rows: int,
    count_links: bool = False,
) -> DataFrame:
    """Compare the nodes within each cell and return the connected components.

    Each node is replicated to the size band below as a ``guest``. In its own band it is a ``guest`` only if ``visiting``.
    """
    members = cells.selectExpr(
        "label",
        "node",
        f"greatest(1, n_shingles / {_SHINGLES_PER_ROW}) / {block_rows} AS share",
        "stack(2, band, visiting, band - 1, true) AS (band, guest)",
    )

    def compare_members(cell_members: DataFrame) -> DataFrame:
        return map_batches(
            tiled(cell_members, _CELL_KEY, payloads),
            _compare_tiles,
            LINK_SUMMARY,
            threshold,
            count_links,
        )

    return label_components(
        compare_members(members)
        if count_links
        else find_connecting_links(members, _CELL_KEY, compare_members)
    )


def _link_similar_documents(
    documents: DataFrame,
    width: int,
    min_similarity: float,
    count_links: bool,
    block_rows: int,
) -> DataFrame:
    """Compute the :func:`jaccard_join` result for keyed documents, including ``key`` and the component ``label``."""
    if width < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be above 0 and at most 1"
        )
    threshold = JaccardThreshold(Fraction(min_similarity).limit_denominator())
    frequencies = documents.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(documents, width)
    )
    texts = documents.selectExpr("key", "bigint(doc_id) AS doc_id", "text")
    schema = "key binary, doc_id long, n_shingles long, digest binary, band int, prefix binary, signature binary"
    signatures = map_batches(texts, _sign, schema, width, threshold, frequencies)

    payload_cols = ["node", "copies", "n_shingles", "signature"]
    with Staged(
        signatures.selectExpr("*", "monotonically_increasing_id() AS number")
    ) as numbered:
        frequencies.unpersist()
        dedup_key_expr = "IF(n_shingles = 0, binary(string(number)), digest) AS digest"
        projected = numbered.rows.selectExpr(
            "* EXCEPT (prefix, digest)", dedup_key_expr
        )
        aggs = {"node": ("min", "number"), "copies": ("count", "1")}
        doc_nodes = stage(
            with_group_totals(projected, ["digest"], "number", **aggs).drop("digest")
        )
        nodes = doc_nodes.filter("number = node AND n_shingles > 0")
        prefixes = numbered.rows.selectExpr(
            "number AS node", "n_shingles AS size", "prefix"
        )
        cells = _build_candidate_cells(nodes, prefixes, threshold)
    with cells:
        candidate_components = _join_cells(
            cells.rows, nodes.select(*payload_cols), threshold, block_rows
        )

    with Staged(
        nodes.join(candidate_components.select("node", "label"), "node")
    ) as candidates:
        candidate_texts = (
            texts.join(candidates.rows, "key")
            .dropDuplicates(["key"])
            .select(*payload_cols, "text")
        )
        schema = (
            "node long, copies long, n_shingles long, signature binary, shingles binary"
        )
        shingle_sets = map_batches(candidate_texts, _list_shingles, schema, width)
        components = _join_cells(
            candidates.rows.selectExpr("*", "false AS visiting"),
            shingle_sets,
            threshold,
            block_rows,
            count_links,
        )
    return with_components(
        doc_nodes.select("key", "doc_id", "n_shingles", "node", "copies"),
        "doc_id",
        components,
    )


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    count_links: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link all documents (``doc_id``, ``text``) whose shingle sets have at least the given Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the row's
    connected component) and, with ``count_links``, ``n_links`` (the number of other rows directly linked to it).
    Counting requires intersecting every linked pair of distinct sets. Shingles are compared by 64-bit hashes.
    A tile holds about twice ``block_rows`` sets, or fewer if the sets are large.

    Null or blank text has no shingles and no links. Duplicate rows are linked like any other exact duplicates.
    A row with a null id is compared but never supplies the component id. Very long texts are shingled without
    truncation, empty input returns no rows, and other columns are ignored.
    """
    linked = _link_similar_documents(
        with_document_key(documents),
        shingle_words,
        min_similarity,
        count_links,
        block_rows,
    )
    return linked.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep exactly one row per :func:`jaccard_join` component: the one with the smallest id, with all its columns.

    Rows with the same id and text are deduplicated, even if the text is blank.
    """
    documents = with_document_key(documents)
    linked = _link_similar_documents(
        documents,
        shingle_words,
        min_similarity,
        count_links=False,
        block_rows=BLOCK_ROWS,
    )
    canonical_keys = (
        linked.filter("doc_id <=> component_id")
        .groupBy("label")
        .agg(*named(key="min(key)"))
    )
    return (
        documents.join(canonical_keys, "key", "left_semi")
        .select("key", "row")
        .dropDuplicates(["key"])
        .select("row.*")
    )
