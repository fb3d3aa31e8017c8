"""Detect sandwich attacks: trades that another trader both front-ran and back-ran."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.markets.swaps import read_swaps
from hexloom.operators.intervals import max_covering_interval
from hexloom.operators.joins import lookup_join
from hexloom.operators.ordered import SEGMENT_ROWS, running
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage


def find_sandwiched_trades(trades: DataFrame) -> DataFrame:
    """Find sandwich victims among trades (``block_hash``, ``pool``, ``log_index``, ``trader``, ``pays_in``).

    Between a trader's consecutive trades, their nearest front-run and back-run candidates are constant.
    Each such gap therefore becomes one interval per direction, containing none of that trader's own
    trades. A victim is any trade covered by an interval with the same direction.
    """
    partition_keys = ["block_hash", "pool"]
    pay_in_index = "IF(pays_in, log_index, NULL)"
    pay_out_index = "IF(pays_in, NULL, log_index)"
    neighbours = running(
        trades,
        [*partition_keys, "trader"],
        ["log_index"],
        before={"last_in": ("max", pay_in_index), "last_out": ("max", pay_out_index)},
        after={"next_in": ("min", pay_in_index), "next_out": ("min", pay_out_index)},
        segment=f"log_index div {SEGMENT_ROWS}",
    )
    gaps = neighbours.selectExpr(
        *partition_keys,
        "trader AS attacker",
        "log_index + 1 AS low",
        "least(next_in, next_out) - 1 AS high",
        f"""stack(2, true, coalesce({pay_in_index}, last_in), next_out,
                     false, coalesce({pay_out_index}, last_out), next_in) AS (pays_in, front_index, back_index)""",
    )
    attack_intervals = gaps.filter(
        "front_index < back_index AND low <= high"
    ).selectExpr(
        *partition_keys,
        "pays_in",
        "low",
        "high",
        "struct(front_index, back_index, attacker) AS value",
    )
    return max_covering_interval(
        trades, stage(attack_intervals), [*partition_keys, "pays_in"], "log_index"
    ).selectExpr(
        "block_hash",
        "log_index",
        "pool",
        "trader AS victim",
        "cover.attacker",
        "cover.front_index",
        "cover.back_index",
    )


def sandwich_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sandwiched swap, with the attacker whose front-run most closely preceded it.

    Within one block and pool, the attacker traded in the victim's direction before the swap and in the opposite
    direction after it. A swap's trader is the sender of its transaction.
    """
    lake = Lake.of(spark, data_dir)
    join_keys = ["transaction_hash", "block_hash"]
    senders = (
        lake.table("raw_transactions")
        .selectExpr(*join_keys, "from_address AS trader")
        .distinct()
    )
    trades = lookup_join(
        read_swaps(lake, "transaction_hash", "pool", "amount0").filter("amount0 != 0"),
        senders,
        join_keys,
    )
    with_direction = trades.selectExpr(
        "block_hash", "pool", "log_index", "trader", "amount0 > 0 AS pays_in"
    )
    return find_sandwiched_trades(stage(with_direction))
