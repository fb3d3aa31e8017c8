"""Approximate distinct counts, quantiles and frequent items using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import payloads
from hexloom.functions.quantities import is_blank, to_double
from hexloom.functions.sql import named
from hexloom.operators.joins import lookup_join
from hexloom.operators.versions import get_block_times
from hexloom.sources.lake import Lake
from hexloom.sources.tables import materialize

# 2^14 registers: at most 16 KB per sketch and a standard error below 1%.
SENDER_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# The count error for any item is at most 3.5 / MAX_TRACKED_ITEMS of the total row count.
MAX_TRACKED_ITEMS = 12_288
SKETCH_MERGE_GROUPS = 64


def estimate_rolling_senders(
    daily_sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct senders per day and over a trailing window, using only the daily sketches."""
    return (
        daily_sketches.selectExpr(
            "chain",
            "senders",
            "day AS seen_on",
            f"explode(sequence(day, day + {window_days - 1})) AS day",
        )
        .groupBy("chain", "day")
        .agg(
            *named(
                daily_senders="max(hll_sketch_estimate(senders)) FILTER (WHERE day = seen_on)",
                weekly_senders="hll_sketch_estimate(hll_union_agg(senders))",
            )
        )
        .filter("daily_senders IS NOT NULL")
    )


def approx_active_senders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and seven-day active senders from one materialized HyperLogLog sketch per chain and day."""
    lake = Lake.of(spark, data_dir)
    block_key = ["chain", "block_hash"]
    sketch_expr = f"hll_sketch_agg(from_address, {SENDER_SKETCH_BITS})"
    block_sketches = (
        lake.across_chains("transactions")
        .groupBy(*block_key)
        .agg(*named(senders=sketch_expr))
    )
    daily_sketches = (
        block_sketches.join(
            get_block_times(lake.across_chains("blocks"), block_key), block_key
        )
        .groupBy("chain", *named(day="date(block_time)"))
        .agg(*named(senders="hll_union_agg(senders)"))
    )
    return estimate_rolling_senders(
        materialize(daily_sketches, "daily_sender_summaries", out_dir)
    )


def approx_gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily 10th, 50th, 90th and 99th percentiles of the effective gas price."""
    lake = Lake.of(spark, data_dir)
    percentiles = (10, 50, 90, 99)
    prices = (
        lake.table("raw_transactions")
        .filter(f"NOT {is_blank('effective_gas_price')}")
        .selectExpr(
            "transaction_hash",
            "block_hash",
            f"{to_double('effective_gas_price')} AS price",
        )
        .distinct()
    )
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        lookup_join(prices, get_block_times(lake.table("raw_blocks")), ["block_hash"])
        .groupBy(*named(day="date(block_time)"))
        .agg(
            *named(
                transactions="count(*)",
                quantiles=f"approx_percentile(price, array({fractions_sql}), {QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "day",
            "transactions",
            *(
                f"quantiles[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_heavy_calls(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the (contract, method) pairs with at least ``min_share`` of all ingested calls, in a single pass.

    Frequent-item sketches are merged in two stages so that no task receives a sketch from every input split.
    The threshold is 10% below ``min_share``, a margin that exceeds the sketch's error bound with the defaults.
    """
    calls = (
        Lake.of(spark, data_dir)
        .table("raw_traces")
        .selectExpr(
            f"concat({payloads.complete_selector()}, to_address) AS pair",
            f"pmod(hash(_metadata.file_path, _metadata.file_block_start), {SKETCH_MERGE_GROUPS}) AS merge_group",
        )
    )
    partial_sketches = (
        calls.filter("pair IS NOT NULL")
        .groupBy("merge_group")
        .agg(
            *named(
                sketch=f"approx_top_k_accumulate(pair, {MAX_TRACKED_ITEMS})",
                calls="count(*)",
            )
        )
    )
    merged_sketch = partial_sketches.groupBy(*named(everything="true")).agg(
        *named(
            sketch=f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})",
            all_calls="sum(calls)",
        )
    )
    return (
        merged_sketch.selectExpr(
            "all_calls",
            f"inline(approx_top_k_estimate(sketch, {min(int(2 / min_share), MAX_TRACKED_ITEMS)}))",
        )
        .filter(f"count >= {0.9 * min_share}D * all_calls")
        .selectExpr(
            f"substr(item, {payloads.SELECTOR_LENGTH + 1}) AS to_address",
            f"{payloads.selector('item')} AS selector",
            "count AS calls",
        )
    )
