"""Audits for missing, incomplete and forked blocks."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions.quantities import to_long
from hexloom.functions.sql import named
from hexloom.operators.forests import find_longest_descendant_paths
from hexloom.operators.joins import lookup_join
from hexloom.operators.ordered import SEGMENT_ROWS, running
from hexloom.operators.versions import BLOCK_NUMBER_EXPR
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage


def block_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing block heights on each chain and the duration of each gap.

    ``gap_seconds`` runs from the latest timestamp at the height before the gap to the earliest at the height after it.
    """
    blocks = (
        Lake.of(spark, data_dir)
        .across_chains("blocks")
        .selectExpr("chain", BLOCK_NUMBER_EXPR, f"{to_long('`timestamp`')} AS seconds")
    )
    heights = blocks.groupBy("chain", "block_number").agg(
        *named(earliest="min(seconds)", latest="max(seconds)")
    )
    with_previous = running(
        heights,
        ["chain"],
        ["block_number"],
        before={"below": ("max", "struct(block_number, latest)")},
        segment=f"block_number div {SEGMENT_ROWS}",
    )
    return with_previous.filter("block_number > below.block_number + 1").selectExpr(
        "chain",
        "below.block_number + 1 AS first_missing",
        "block_number - 1 AS last_missing",
        "block_number - below.block_number - 1 AS missing_count",
        "earliest - below.latest AS gap_seconds",
    )


def block_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile main-chain block headers with their transactions and traces to detect partially loaded blocks.

    A block is complete if its transactions' gas sums to the header's, the transaction indexes have no gaps,
    and every transaction has a root call in the traces.
    """
    lake = Lake.of(spark, data_dir)
    transaction_key = ["transaction_hash", "block_hash"]
    transactions = (
        lake.table("raw_transactions")
        .groupBy(*transaction_key)
        .agg(
            *named(
                place=f"max({to_long('transaction_index')})",
                gas=f"max({to_long('gas_used')})",
            )
        )
    )
    root_call_counts = (
        lake.table("raw_traces")
        .filter("parent_hash IS NULL")
        .groupBy(*transaction_key)
        .agg(*named(top_calls="count(*)"))
    )
    block_stats = (
        transactions.join(root_call_counts, transaction_key, "left")
        .groupBy("block_hash")
        .agg(
            *named(
                transaction_count="count(*)",
                transaction_gas="sum(gas)",
                missing_indexes="max(place) + 1 - count(DISTINCT place)",
                untraced="count_if(top_calls IS NULL)",
            )
        )
    )
    headers = (
        lake.table("raw_blocks")
        .groupBy("block_hash")
        .agg(
            *named(
                block_number=f"max({to_long('block_number')})",
                header_gas=f"max({to_long('gas_used')})",
            )
        )
    )
    return (
        headers.join(block_stats, "block_hash", "left")
        .fillna(0, block_stats.columns[1:])
        .selectExpr(
            "block_hash",
            "block_number",
            "transaction_count",
            "header_gas",
            "transaction_gas",
            "missing_indexes",
            "untraced",
            "header_gas <=> transaction_gas AND missing_indexes = 0 AND untraced = 0 AS is_complete",
        )
    )


def fork_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each block's longest descendant chain and flag the canonical block at each height.

    ``confirmations`` is the distance to the farthest descendant, ``tip_hash``. The block with the most
    confirmations is canonical, with ties broken by latest arrival and then by greatest hash.
    """
    raw_blocks = Lake.of(spark, data_dir).across_chains("blocks")
    blocks = raw_blocks.selectExpr(
        "chain",
        "block_hash AS id",
        "parent_hash AS parent",
        BLOCK_NUMBER_EXPR,
        "arrived_at",
    ).distinct()
    longest_paths = stage(
        find_longest_descendant_paths(blocks, ["chain"], "block_number")
    )
    canonical_blocks = longest_paths.groupBy("chain", "block_number").agg(
        *named(winner="max(struct(steps, arrived_at, id)).id")
    )
    return lookup_join(
        longest_paths, canonical_blocks, ["chain", "block_number"]
    ).selectExpr(
        "chain",
        "id AS block_hash",
        "block_number",
        "steps AS confirmations",
        "tip AS tip_hash",
        "id = winner AS is_winner",
    )
