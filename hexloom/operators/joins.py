"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hexloom.functions.sql import named, quoted, estimate_total_bytes
from hexloom.sources.scratch import Staged, compression_options

BROADCAST_LIMIT_SETTING = "spark.hexloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_MIN_CATALOGUE_COPIES = 32
_SMALL_GROUP = 64

# Size of a row holding a 64-bit bitmap word and its index, as counted by ``estimate_total_bytes``.
_BITMAP_ROW_BYTES = 48

# Uncompressed size in bytes, keyed by the set of file paths and their total size on disk.
_size_cache: dict[tuple[frozenset[str], int], int] = {}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a DataFrame that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before small ones are coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files without running a Spark job."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


class MeasuredFrame(Staged):
    """A staged DataFrame with row count (``size``) and uncompressed ``bytes`` metrics, for :func:`is_small`."""

    def __init__(
        self, df: DataFrame, read_with: SparkSession | None = None, **metrics: str
    ):
        super().__init__(
            df,
            read_with,
            size="count(*)",
            bytes=estimate_total_bytes(df.schema),
            **metrics,
        )
        self._files = frozenset(self.rows.inputFiles()), scanned_bytes(self.rows)
        _size_cache[self._files] = self.metrics["bytes"]

    def discard(self) -> None:
        _size_cache.pop(self._files, None)
        super().discard()


class CompressedFrame(MeasuredFrame):
    """A :class:`MeasuredFrame` for a table's wide values, written with the same compression as the table."""

    def _write_options(self, spark: SparkSession) -> dict[str, str]:
        return compression_options(spark)


def is_small(df: DataFrame) -> bool:
    """Check whether the uncompressed size of a DataFrame's input files is within the broadcast limit.

    A small on-disk size is not enough, since repetitive text can compress a thousandfold. Small files
    are therefore scanned once to measure them, unless their size was cached when they were written.
    """
    spark = df.sparkSession
    disk_bytes = scanned_bytes(df)
    if disk_bytes > broadcast_limit(spark):
        return False
    files = frozenset(df.inputFiles())
    if not files or not all(file.endswith(".parquet") for file in files):
        return df.selectExpr(estimate_total_bytes(df.schema)).first()[
            0
        ] <= broadcast_limit(spark)
    if (files, disk_bytes) not in _size_cache:
        source_df = spark.read.options(
            mergeSchema="true", recursiveFileLookup="true"
        ).parquet(*map(unquote, files))
        _size_cache[files, disk_bytes] = source_df.selectExpr(
            estimate_total_bytes(source_df.schema)
        ).first()[0]
    return _size_cache[files, disk_bytes] <= broadcast_limit(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, else a sort-merge join, as Spark would rely on the compressed size."""
    return broadcast(df) if is_small(df) else df.hint("merge")


def _catalogue_copies(rows: DataFrame, catalogue: DataFrame) -> int:
    """Return the catalogue's replication factor, which is at least ``_MIN_CATALOGUE_COPIES``.

    Aims for one copy per shuffle partition, as long as all copies together are no larger than ``rows``.
    """
    max_copies = scanned_bytes(rows) // max(scanned_bytes(catalogue), 1)
    return max(
        min(shuffle_partitions(rows.sparkSession), max_copies), _MIN_CATALOGUE_COPIES
    )


def join_catalogue(
    rows: DataFrame, catalogue: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame with skewed keys to a much smaller catalogue table.

    If the catalogue is too large to broadcast, the rows are salted and the catalogue is replicated
    to each salt bucket. The number of buckets scales with the cluster.
    """
    if is_small(catalogue):
        return rows.join(broadcast(catalogue), on, how)
    num_buckets = _catalogue_copies(rows, catalogue)
    salted = rows.withColumn("_copy", pmod(xxhash64(*rows.columns), lit(num_buckets)))
    replicated = catalogue.selectExpr(
        "*", f"explode(sequence(0L, {num_buckets - 1}L)) AS _copy"
    )
    condition = (
        [on, "_copy"]
        if isinstance(on, str)
        else on & (salted["_copy"] == replicated["_copy"])
    )
    return salted.join(replicated.hint("merge"), condition, how).drop("_copy")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality; ``lookup_df`` should have few rows per key.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Null-safe equality guarantees both, since its shuffle
    key differs from that of any aggregation on the same columns.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_possible_match(
    rows: DataFrame, key_exprs: Sequence[str], lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``lookup_keys`` and definite non-matches, without shuffling them.

    ``key_exprs`` has one expression over the rows per column of ``lookup_keys``, of the same type; matching is
    null-safe. Only a bitmap of hashes is broadcast, which stays within the limit for any number of lookup keys.
    The false positive rate grows with that number, so an exact comparison must follow.
    """
    num_words = broadcast_limit(rows.sparkSession) // _BITMAP_ROW_BYTES
    if not num_words:
        return rows, rows.limit(0)

    def get_bit_position(exprs: Iterable[str]) -> tuple[str, str]:
        key_hash = f"xxhash64({', '.join(exprs)})"
        return f"pmod(shiftright({key_hash}, 6), {num_words}L)", f"int({key_hash} & 63)"

    word, bit = get_bit_position(map(quoted, lookup_keys.columns))
    bitmap = broadcast(
        lookup_keys.groupBy(*named(_word=word)).agg(
            *named(_bits=f"bit_or(shiftleft(1L, {bit}))")
        )
    )
    word, bit = get_bit_position(key_exprs)
    is_set = F.expr(f"{word} = _word AND getbit(_bits, {bit}) = 1")
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    key_counts: DataFrame,
    rows_per_part: int,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left :func:`lookup_join` that salts hot keys, without relying on adaptive query execution.

    ``key_counts`` has two columns: each distinct key and its approximate row count. The largest keys are salted
    into buckets of about ``rows_per_part`` rows, and their ``lookup_df`` rows are replicated to each bucket.
    No more keys are salted than there are shuffle partitions, so their list can be broadcast, and no other key
    exceeds an average partition. Inaccurate counts affect only partition balance.
    """
    large_keys = (
        key_counts.toDF(key, "_rows")
        .filter(f"_rows > {rows_per_part}")
        .orderBy(desc("_rows"), key)
    )
    hot_keys = large_keys.limit(shuffle_partitions(rows.sparkSession))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup_join(df, broadcast(hot_keys), [key], "left")
            .withColumn("_part", salt)
            .drop("_rows")
        )

    num_buckets = F.expr(f"coalesce(_rows, 0) div {rows_per_part} + 1")
    salted = add_salt(rows, pmod(xxhash64(*rows.columns), num_buckets))
    replicated = add_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
    return lookup_join(salted, replicated, [key, "_part"], how).drop("_part")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add per-group aggregates to each row, and keep the groups that satisfy ``having``.

    Each aggregate is a (function, argument) pair. A window alone would put a whole group into one task,
    so the largest groups are aggregated separately and their totals broadcast, while their rows are salted
    by ``spread_by``, an expression that varies within groups. Up to one such group per shuffle partition is
    selected, so no other group exceeds an average partition. ``rows`` is read twice, so it must be
    deterministic and should be cheap to compute.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    agg_exprs = {name: f"{func}({arg})" for name, (func, arg) in aggregates.items()}
    group_aggs = named(
        _rows="count(*)", **{f"_whole_{name}": expr for name, expr in agg_exprs.items()}
    )
    large_groups = (
        rows.groupBy(*keys)
        .agg(*group_aggs)
        .filter(f"_rows > {_SMALL_GROUP}")
        .orderBy(desc("_rows"))
    )
    joined = lookup_join(
        rows, broadcast(large_groups.limit(num_partitions)), keys, "left"
    )
    window = f"OVER (PARTITION BY {', '.join(keys)}, IF(_rows IS NULL, NULL, xxhash64({spread_by})))"
    total_exprs = (
        f"IF(_rows IS NULL, {expr} {window}, _whole_{name}) AS {name}"
        for name, expr in agg_exprs.items()
    )
    return joined.selectExpr(
        *(f"`{name}`" for name in rows.columns), *total_exprs
    ).filter(having)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
