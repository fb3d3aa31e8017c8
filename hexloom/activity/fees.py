"""Fee breakdowns: burned fees and tips on the main chain, execution and L1 data fees on layer two."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import payloads, wide
from hexloom.functions.quantities import (
    decimal_text_to_double,
    is_blank,
    to_digits,
    to_double,
    to_long,
)
from hexloom.functions.sql import named
from hexloom.operators.joins import lookup_join
from hexloom.operators.ordered import running
from hexloom.operators.versions import BLOCK_NUMBER_EXPR, get_latest_versions
from hexloom.sources.lake import Lake

LAYER_TWO_CHAINS = ("rollup", "testnet")
POSTING_FEE_TOLERANCE = 0.01


def block_fee_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the burned base fee, total miner tips and exact median tip for each block.

    A tip is the effective gas price minus the base fee, floored at 0. Blocks without a base fee are
    excluded.
    """
    lake = Lake.of(spark, data_dir)
    blocks = (
        lake.table("raw_blocks")
        .filter(f"NOT {is_blank('base_fee_per_gas')}")
        .selectExpr("block_hash", BLOCK_NUMBER_EXPR, "miner", "base_fee_per_gas")
        .distinct()
    )
    transactions = (
        lake.table("raw_transactions")
        .filter(f"NOT {is_blank('gas_used')} AND NOT {is_blank('effective_gas_price')}")
        .selectExpr(
            "transaction_hash",
            "block_hash",
            "effective_gas_price",
            f"{to_long('gas_used')} AS gas",
        )
        .distinct()
    )
    # Both prices can be far above 2^53 yet nearly equal, so subtract them exactly before converting to double.
    tip_counts = (
        lookup_join(
            transactions,
            blocks.select("block_hash", "base_fee_per_gas"),
            ["block_hash"],
        )
        .selectExpr(
            "*",
            f"{to_digits('effective_gas_price')} AS price",
            f"{to_digits('base_fee_per_gas')} AS base",
        )
        .selectExpr(
            "block_hash",
            "gas",
            f"greatest({wide.difference_as_double('price', 'base')}, 0D) AS tip",
        )
        .groupBy("block_hash", "tip")
        .agg(*named(transactions="count(*)", gas="sum(gas)"))
    )
    cumulative_counts = running(
        tip_counts,
        ["block_hash"],
        ["tip"],
        before={"lower": ("sum", "transactions")},
        after={"higher": ("sum", "transactions")},
    )
    # A tip contributes to the median if at most half of the transactions tip less and at most half tip more.
    block_stats = cumulative_counts.groupBy("block_hash").agg(
        *named(
            transactions="sum(transactions)",
            gas="sum(gas)",
            tips="sum(tip * gas)",
            median_tip="avg(tip) FILTER (WHERE abs(lower - higher) <= transactions)",
        )
    )
    return blocks.join(block_stats, "block_hash", "left").selectExpr(
        "block_hash",
        "block_number",
        "miner",
        "coalesce(transactions, 0) AS transactions",
        f"{to_double('base_fee_per_gas')} * coalesce(gas, 0) AS burned",
        "coalesce(tips, 0) AS tips",
        "median_tip",
    )


def rollup_fee_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate execution fees, L1 data fees and L1 fee mismatches per layer-two chain and method.

    The expected L1 fee is L1 gas used * L1 gas price * fee scalar. A fee that deviates from it by more than
    1% is a mismatch.
    """
    expected_fee_expr = f"{to_double('l1_gas_used')} * {to_double('l1_gas_price')} * {decimal_text_to_double('l1_fee_scalar')}"
    transactions = get_latest_versions(
        Lake.of(spark, data_dir).across_chains("transactions", LAYER_TWO_CHAINS),
        ["chain", "transaction_hash"],
        f"coalesce({payloads.complete_selector()}, '') AS selector",
        f"{to_double('gas_used')} * {to_double('gas_price')} AS execution",
        f"{to_double('l1_fee')} AS posting",
        f"{expected_fee_expr} AS expected",
    )
    return (
        transactions.filter("execution IS NOT NULL AND posting IS NOT NULL")
        .groupBy("chain", "selector")
        .agg(
            *named(
                transactions="count(*)",
                execution_fees="sum(execution)",
                l1_fees="sum(posting)",
                l1_share="try_divide(sum(posting), sum(execution) + sum(posting))",
                mismatches=f"count_if(abs(posting - expected) > {POSTING_FEE_TOLERANCE}D * expected)",
            )
        )
    )
