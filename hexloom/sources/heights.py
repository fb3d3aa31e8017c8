"""Partitioning and partition pruning of stored tables by block height.

Each bucket's folder name encodes its range, as in ``heights=250000-499999``. The bucket size can therefore
change at any time: existing files keep the range they were written with.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import SparkSession

from hexloom.sources.tables import Version

BUCKET_SIZE_SETTING = "spark.hexloom.heightsPerBucket"
DEFAULT_BUCKET_SIZE = 250_000

_PARTITION_COLUMN = "heights"

# Group heights into fixed-size ranges to keep the collected list small, and cap the number of ranges per scan.
_HEIGHT_RANGE_SIZE = 1000
_MAX_RANGES = 32

HeightRanges = Iterable[tuple[int, int]]


def height_partitioning(spark: SparkSession) -> dict[str, str]:
    """Return the partition column and its SQL expression for a table with a ``block_number`` column."""
    bucket_size = int(spark.conf.get(BUCKET_SIZE_SETTING, str(DEFAULT_BUCKET_SIZE)))
    bucket_start = f"bigint(block_number) div {bucket_size} * {bucket_size}"
    return {
        _PARTITION_COLUMN: f"concat({bucket_start}, '-', {bucket_start} + {bucket_size - 1})"
    }


def collect_height_ranges(low: str = "block_number", high: str = "block_number") -> str:
    """Build a SQL aggregate of the range indexes covering each row's heights, for :func:`prune_to_height_ranges`."""
    return f"collect_set(array(bigint({low}) div {_HEIGHT_RANGE_SIZE}, bigint({high}) div {_HEIGHT_RANGE_SIZE}))"


def _parse_bucket_bounds(bucket: str) -> list[int]:
    return [int(height) for height in bucket.split("-")]


def _merge_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int
) -> list[tuple[int, int]]:
    merged = []
    for low, high in sorted(ranges):
        if merged and low - merged[-1][1] <= max_gap:
            merged[-1] = merged[-1][0], max(high, merged[-1][1])
        else:
            merged.append((low, high))
    return merged


def prune_to_height_ranges(version: Version, indexes: HeightRanges) -> Version:
    """Prune to buckets overlapping the :func:`collect_height_ranges` result, and add a filter to skip row groups."""
    ranges = _merge_ranges(
        (
            (low * _HEIGHT_RANGE_SIZE, (high + 1) * _HEIGHT_RANGE_SIZE - 1)
            for low, high in indexes
        ),
        max_gap=1,
    )

    def overlaps_ranges(bucket: str) -> bool:
        bucket_start, bucket_end = _parse_bucket_bounds(bucket)
        return any(low <= bucket_end and bucket_start <= high for low, high in ranges)

    scan_ranges, max_gap = ranges, _HEIGHT_RANGE_SIZE
    while len(scan_ranges) > _MAX_RANGES:
        scan_ranges, max_gap = _merge_ranges(scan_ranges, max_gap), 2 * max_gap
    condition = (
        " OR ".join(
            f"block_number BETWEEN {low} AND {high}" for low, high in scan_ranges
        )
        or "false"
    )
    return replace(
        version.having(_PARTITION_COLUMN, overlaps_ranges), condition=condition
    )


def above(version: Version, height: int) -> Version:
    """Restrict a table version to rows strictly above a block height."""
    pruned = version.having(
        _PARTITION_COLUMN, lambda bucket: _parse_bucket_bounds(bucket)[1] > height
    )
    return replace(pruned, condition=f"block_number > {height}")


def prune_to_latest_bucket(version: Version) -> Version:
    """Prune a table version to the buckets that may contain its highest block."""
    max_start = max(
        (
            _parse_bucket_bounds(bucket)[0]
            for bucket in version.partition_values(_PARTITION_COLUMN)
        ),
        default=0,
    )
    return version.having(
        _PARTITION_COLUMN, lambda bucket: _parse_bucket_bounds(bucket)[1] >= max_start
    )
