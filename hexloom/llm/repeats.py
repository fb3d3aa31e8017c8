"""Exact substring deduplication: find and remove long byte strings that repeat in a corpus (Lee et al., 2022).

Equal substrings are adjacent in a suffix array. A single array over the whole corpus would be too large,
so suffixes are partitioned into buckets that keep equal ones together, and each bucket is sorted by
:mod:`hexloom.llm.suffix_sort`:

1. A suffix's bucket key is its *anchor* (minimizer), the smallest hash of a shorter substring within its first
   bytes. Dozens of consecutive suffixes share an anchor, so they are shuffled together as one excerpt.
2. A bucket with a single excerpt contains no repeat, so bytes are fetched only for duplicate anchors.
3. Identical excerpts are deduplicated before sorting.
4. A bucket with too many distinct excerpts is repartitioned by a longer anchor. The longest anchor is the
   whole substring, which leaves a single excerpt per bucket.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from hexloom.functions.sql import let, named, record
from hexloom.llm.arrays import GOLDEN_RATIO, portions, concat_ranges, run_offsets
from hexloom.llm.identity import with_document_key
from hexloom.llm.shared_keys import FIRST, KeyTracker, filter_duplicate_keys
from hexloom.llm.suffix_sort import suffix_array
from hexloom.llm.tasks import (
    Batches,
    Columns,
    flatten_bytes,
    map_batches,
    numbers,
    rebatch_by_group,
)
from hexloom.operators.joins import (
    MeasuredFrame,
    broadcast_if_small,
    lookup_join,
    union_all,
    with_group_totals,
)
from hexloom.sources.scratch import Staged, stage

MIN_BYTES = 200
BUCKET_EXCERPTS = 4096

_POSITION_BITS = 20
_SUFFIXES_PER_CHUNK = 1 << 15
_EXCERPT_SUFFIXES = 256
_SORT_BYTES_PER_CHUNK = 1 << 17
_DEDUP_AGGREGATES = {"copies": "count(*)", "at": "min(struct(key, start))"}


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(int(GOLDEN_RATIO), -1, 2**64)
    powers, inverse_powers = (
        np.cumprod(np.full(count, base, dtype=np.uint64))
        for base in (GOLDEN_RATIO, inverse)
    )
    return powers * GOLDEN_RATIO, inverse_powers


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, the positions at which the anchor's location changes, and the new anchors' hashes."""
    powers, inverse_powers = _powers(_SUFFIXES_PER_CHUNK + min_bytes)
    window_size = min_bytes - anchor_bytes + 1
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    for start in range(0, len(data) - min_bytes + 1, _SUFFIXES_PER_CHUNK):
        block = data[start : start + _SUFFIXES_PER_CHUNK + min_bytes]
        prefix_sums = np.cumulative_sum(
            block * powers[: len(block)], include_initial=True
        )
        hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
        hashes *= inverse_powers[: len(hashes)]
        minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, window_size - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        # Blocks overlap by one position, which only the earlier block emits.
        changes = run_offsets(minima)[bool(start) : -1]
        yield start + changes, hashes[minima[changes] & position_mask].view(np.int64)


def _anchor_runs(batches: Batches, min_bytes: int, anchor_bytes: int) -> Columns:
    """Split each text into overlapping excerpts within which all substrings of ``min_bytes`` share an anchor."""
    tracker = KeyTracker()
    for batch in batches:
        data, offsets = flatten_bytes(batch["data"])
        changes, hashes = map(
            np.concatenate, zip(*_find_anchor_changes(data, min_bytes, anchor_bytes))
        )
        starts = np.union1d(changes, offsets[:-1])
        rows = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)) + min_bytes - 1, offsets[rows + 1]
        )
        starts, ends, rows = (
            column[ends - starts >= min_bytes] for column in (starts, ends, rows)
        )
        anchors = hashes[np.searchsorted(changes, starts, side="right") - 1]
        starts, ends = starts - offsets[rows], ends - offsets[rows]

        # In periodic text the same anchor recurs every few bytes. Merge such runs and flag them as known duplicates.
        merged_offsets = run_offsets(rows, anchors, starts // _EXCERPT_SUFFIXES)
        first = merged_offsets[:-1]
        last = merged_offsets[1:] - 1
        duplicate_flags = np.maximum(
            tracker.of(anchors[first]), np.int8(FIRST) * (last > first)
        )
        yield anchors[first], batch["key"].take(rows[first]), starts[first], ends[
            last
        ], duplicate_flags


def _find_candidate_excerpts(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> Staged:
    """Stage the excerpts (``anchor``, ``key``, ``start``, ``end``, ``data``, ``digest``) with a duplicate anchor."""
    schema = "anchor long, key binary, start int, end int, sighting byte"
    runs = filter_duplicate_keys(
        map_batches(texts, _anchor_runs, schema, min_bytes, anchor_bytes),
        "anchor",
        "key, start",
    )
    struct_sql = "struct(run.anchor, run.start, run.end, substring(whole, run.start + 1, run.end - run.start) AS data)"
    excerpts_sql = let("whole", "data", f"transform(runs, run -> {struct_sql})")
    # Sort by position so that adjacent excerpts overlap and compress well.
    with Staged(
        runs.groupBy("key").agg(
            *named(runs="sort_array(collect_set(struct(start, end, anchor)))")
        )
    ) as ranges:
        excerpts = texts.join(ranges.rows, "key").selectExpr(
            "key", f"inline({excerpts_sql})"
        )
        return Staged(
            excerpts.selectExpr("*", "unhex(left(sha2(data, 256), 32)) AS digest")
        )


def _sort_buckets(batches: Batches, min_bytes: int) -> Columns:
    """Suffix-sort each bucket and yield the repeated ranges (``key``, ``start``, ``end``) of single-copy excerpts."""
    for batch, bucket_offsets in rebatch_by_group(batches, "anchor"):
        sizes = np.diff(bucket_offsets)
        batch = batch.filter(
            np.repeat(sizes > 1, sizes) | (numbers(batch, "copies")[0] == 1)
        )
        bucket_offsets = run_offsets(*numbers(batch, "anchor"))
        for chunk in portions(
            np.diff(flatten_bytes(batch["data"])[1][bucket_offsets]),
            _SORT_BYTES_PER_CHUNK,
        ):
            bounds = bucket_offsets[chunk.start : chunk.stop + 1]
            excerpts = batch[bounds[0] : bounds[-1]]
            data, offsets = flatten_bytes(excerpts["data"])
            suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
            ordered, ties = suffix_array(
                data,
                suffixes,
                suffixes.searchsorted(offsets[bounds - bounds[0]]),
                min_bytes,
            )

            is_repeated = np.zeros(len(data), dtype=bool)
            is_repeated[ordered[ties]] = is_repeated[ordered[ties + 1]] = True
            starts, copies = numbers(excerpts, "start", "copies")
            positions = np.flatnonzero(
                is_repeated & np.repeat(copies == 1, np.diff(offsets))
            )
            rows = np.searchsorted(offsets, positions, side="right") - 1
            runs = run_offsets(rows, positions - np.arange(len(positions)))
            positions += starts[rows] - offsets[rows]
            yield excerpts["key"].take(rows[runs[:-1]]), positions[
                runs[:-1]
            ], positions[runs[1:] - 1] + min_bytes


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, anchor_sizes: Sequence[int], max_excerpts: int
) -> Staged:
    """Find ranges (``key``, ``start``, ``end``) of ``data`` whose substrings of ``min_bytes`` all occur elsewhere."""
    anchor_bytes, *larger_anchor_sizes = anchor_sizes
    with _find_candidate_excerpts(texts, min_bytes, anchor_bytes) as staged:
        excerpts = staged.rows
        duplicates = with_group_totals(
            excerpts.drop("data"),
            ["digest"],
            "key, start",
            "copies > 1",
            copies=("sum", "1"),
        )
        range_dfs = [duplicates.select("key", "start", "end")]
        deduplicated = excerpts.groupBy("anchor", "data").agg(
            *named(**_DEDUP_AGGREGATES)
        )

        bucket_sizes = excerpts.groupBy("anchor").agg(
            *named(size="count(DISTINCT digest)")
        )
        with MeasuredFrame(
            bucket_sizes.filter(f"size > {max_excerpts}").select("anchor")
        ) as skewed:
            if larger_anchor_sizes and skewed.metrics["size"]:
                deduplicated = lookup_join(
                    deduplicated,
                    broadcast_if_small(skewed.rows),
                    ["anchor"],
                    "left_anti",
                )
                skewed_excerpts = lookup_join(
                    excerpts, broadcast_if_small(skewed.rows), ["anchor"], "left_semi"
                )
                skewed_texts = stage(
                    skewed_excerpts.groupBy("digest", "data").agg(
                        *named(**_DEDUP_AGGREGATES)
                    )
                )
                rekeyed = skewed_texts.selectExpr("digest AS key", "data")
                subranges = _find_repeated_ranges(
                    rekeyed, min_bytes, larger_anchor_sizes, max_excerpts
                )
                singletons = skewed_texts.filter("copies = 1").select("digest", "at.*")
                joined = singletons.join(
                    subranges.rows.toDF("digest", "since", "until"), "digest"
                )
                range_dfs.append(
                    joined.selectExpr(
                        "key", "start + since AS start", "start + until AS end"
                    )
                )

            buckets = deduplicated.selectExpr(
                "anchor", "data", "copies", "at.*"
            ).repartition("anchor")
            schema = "key binary, start int, end int"
            range_dfs.append(
                map_batches(
                    buckets.sortWithinPartitions("anchor"),
                    _sort_buckets,
                    schema,
                    min_bytes,
                )
            )
            return Staged(union_all(range_dfs))


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent ranges of each ``key`` into a sorted array of ``spans``."""
    changes = ranges.distinct().selectExpr(
        "key", "stack(2, start, 1, end, -1) AS (place, change)"
    )
    depths = changes.selectExpr(
        "*",
        "sum(change) OVER (PARTITION BY key ORDER BY place, change DESC ROWS UNBOUNDED PRECEDING) AS depth",
    )
    outermost = depths.filter("depth = IF(change > 0, 1, 0)")
    bounds = outermost.groupBy("key").agg(*named(at="sort_array(collect_list(place))"))
    span_sql = record(start="at[i]", end="at[i + 1]")
    return bounds.selectExpr(
        "key", f"transform(sequence(0, size(at) - 2, 2), i -> {span_sql}) AS spans"
    )


def _with_repeated_spans(
    documents: DataFrame, min_bytes: int, max_excerpts: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``row``, binary text (``data``) and repeated ``spans``."""
    if not 0 < min_bytes <= (1 << _POSITION_BITS) - _SUFFIXES_PER_CHUNK:
        raise ValueError(f"Cannot look for repeats of {min_bytes} bytes")
    anchor_sizes = sorted(
        {max(1, min_bytes * percent // 100) for percent in (40, 90, 100)}
    )
    texts = with_document_key(documents).withColumn(
        "data", expr("binary(coalesce(text, ''))")
    )
    candidates = texts.filter(f"octet_length(text) >= {min_bytes}").select(
        "key", "data"
    )
    spans = _merge_ranges(
        _find_repeated_ranges(candidates, min_bytes, anchor_sizes, max_excerpts).rows
    )
    return texts.join(spans, "key", "left").selectExpr(
        "doc_id", "row", "data", "coalesce(spans, array()) AS spans"
    )


def _remove_spans_sql(spans: str) -> str:
    """Build SQL that removes sorted spans from the bytes of ``whole``. The resulting string may be invalid UTF-8."""
    start = "coalesce(get(cuts, i - 1).end, 0)"
    end = "coalesce(get(cuts, i).start, length(whole))"
    gaps_sql = f"transform(sequence(0, size(cuts)), i -> string(substring(whole, {start} + 1, {end} - {start})))"
    return let("cuts", spans, f"array_join({gaps_sql}, '')")


def _snap_to_char_boundary(offset: str, direction: str) -> str:
    """Build SQL for the nearest UTF-8 character boundary in ``whole``, searching in direction ``+`` or ``-``."""
    candidates = ", ".join(f"{offset} {direction} {distance}" for distance in range(4))
    return f"filter(array({candidates}), place -> substring(whole, place + 1, 1) NOT BETWEEN X'80' AND X'BF')[0]"


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_excerpts: int = BUCKET_EXCERPTS,
) -> DataFrame:
    """Find all bytes in documents (``doc_id``, ``text``) covered by a repeated substring of ``min_bytes`` bytes.

    Texts are compared as UTF-8. A match may be in the same document and may overlap itself, but never crosses
    documents. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal repeated ``spans``
    (``start`` and exclusive ``end``, in bytes) and the remaining bytes, ``kept``. Every occurrence is
    reported, including the first.

    Null text is treated as empty. Duplicate rows match each other. Ids may be null, and other columns
    are ignored. Long texts are not truncated, and empty input returns no rows. No task sorts a
    bucket of more than ``max_excerpts`` excerpts.
    """
    cleaned_sql = let("whole", "data", _remove_spans_sql("spans"))
    with_spans = _with_repeated_spans(documents, min_bytes, max_excerpts)
    return with_spans.selectExpr(
        "doc_id",
        "bigint(length(data)) AS n_bytes",
        "spans",
        f"binary({cleaned_sql}) AS kept",
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, length_column: str | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``, preserving all columns.

    Partially covered characters are removed entirely. Documents reduced to nothing but whitespace are dropped.
    Rows without repeats are unchanged, even if their text is null or blank. In the other rows, ``length_column``
    (if present) is updated to the new character count.
    """
    span_sql = record(
        start=_snap_to_char_boundary("span.start", "-"),
        end=_snap_to_char_boundary("span.end", "+"),
    )
    cleaned_sql = let(
        "whole",
        "binary(row.text)",
        _remove_spans_sql(f"transform(spans, span -> {span_sql})"),
    )
    texts_sql = rf"IF(size(spans) = 0, array(row.text), filter(array({cleaned_sql}), rest -> rest RLIKE '\\S'))"
    cleaned = _with_repeated_spans(documents, min_bytes, BUCKET_EXCERPTS).withColumn(
        "rest", explode(expr(texts_sql))
    )
    row = col("row").withField("text", col("rest"))
    if length_column in documents.columns:
        row = row.withField(
            length_column,
            expr(f"IF(size(spans) = 0, row.`{length_column}`, length(rest))"),
        )
    return cleaned.select(row.alias("row")).select("row.*")
