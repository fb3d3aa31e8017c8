"""Deduplication of hot keys whose duplicate rows would otherwise overload a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexloom.functions.sql import named, quoted
from hexloom.operators.joins import shuffle_partitions

MIN_HOT_KEY_ROWS = 10_000

# A frequent-items sketch has an error of up to 3.5 * row count / entries; Spark allows at most a million entries.
_ENTRIES_PER_CROWD = 16
_MIN_ENTRIES = 1024
_MAX_ENTRIES = 1_000_000

# Number of intermediate groups for merging per-task sketches, so that no single task receives them all.
_MERGE_GROUPS = 256


def deduplicate_hot_keys(
    df: DataFrame, key_columns: Sequence[str], smallest: int = MIN_HOT_KEY_ROWS
) -> DataFrame:
    """Remove exact duplicate rows for hot keys, leaving all other rows unchanged.

    A key (``key_columns``, compared null-safely) is hot if it has at least ``smallest`` rows and would fill an
    average shuffle partition, so there are no more hot keys than partitions. A sketch detects them in one pass
    over ``key_columns``. Only their rows are shuffled, after map-side deduplication. Sketch error can leave
    a hot key's duplicates in place, but never drops a distinct row.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    sketch_size = min(
        max(_ENTRIES_PER_CROWD * num_partitions, _MIN_ENTRIES), _MAX_ENTRIES
    )
    key_hash = f"xxhash64({', '.join(map(quoted, key_columns))})"
    keys = df.selectExpr(
        f"{key_hash} AS key", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    )
    sketches = keys.groupBy("merge_group").agg(
        *named(sketch=f"approx_top_k_accumulate(key, {sketch_size})", n="count(*)")
    )
    merged = sketches.groupBy(*named(everything="true")).agg(
        *named(sketch=f"approx_top_k_combine(sketch, {sketch_size})", total="sum(n)")
    )
    top_keys = merged.selectExpr(
        "total",
        f"inline(approx_top_k_estimate(sketch, {min(num_partitions, sketch_size)}))",
    )
    hot_keys = top_keys.filter(
        f"count >= greatest({smallest}, total / {num_partitions})"
    ).collect()
    if not hot_keys:
        return df
    is_hot_key = (
        f"{key_hash} IN ({', '.join(f'{hot_key.item}L' for hot_key in hot_keys)})"
    )
    return df.filter(f"NOT {is_hot_key}").union(df.filter(is_hot_key).distinct())
