"""Deduplication of feeds that contain duplicate rows, re-mined transactions and retracted logs.

Each operation is a single aggregation, so partial aggregation removes duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexloom.functions import quantities
from hexloom.functions.sql import named

# ``selectExpr`` expression that converts a raw block number to a long.
BLOCK_NUMBER_EXPR = f"{quantities.to_long('block_number')} AS block_number"


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, breaking ties by the remaining columns."""
    fields = ", ".join(
        f"`{name}`"
        for name in dict.fromkeys([*order_by, *df.columns])
        if name not in keys
    )
    return (
        df.groupBy(*keys)
        .agg(*named(winner=f"max(struct({fields}))"))
        .selectExpr(*keys, "winner.*")
    )


def get_latest_versions(
    raw_df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return the latest version of each raw transaction or trace, by block number, arrival time and block hash.

    The result contains the keys, a numeric ``block_number``, ``arrived_at``, ``block_hash`` and the SQL
    expressions in ``columns``, which are evaluated first so that only their results are shuffled.
    """
    versions = raw_df.selectExpr(
        *keys, BLOCK_NUMBER_EXPR, "arrived_at", "block_hash", *columns
    )
    return greatest_per_key(
        versions, keys, ["block_number", "arrived_at", "block_hash"]
    )


def get_unretracted_logs(raw_logs: DataFrame, *columns: str) -> DataFrame:
    """Return ``block_hash``, a numeric ``log_index`` and the ``columns`` expressions for each log never marked removed."""
    versions = raw_logs.selectExpr(
        "block_hash",
        f"{quantities.to_long('log_index')} AS log_index",
        "removed",
        *columns,
    )
    return (
        greatest_per_key(versions, ["block_hash", "log_index"], ["removed"])
        .filter("NOT removed")
        .drop("removed")
    )


def get_block_times(
    raw_blocks: DataFrame, keys: Sequence[str] = ("block_hash",)
) -> DataFrame:
    """Return the distinct blocks with their ``block_time`` in UTC."""
    return raw_blocks.selectExpr(
        *keys, f"{quantities.seconds_to_timestamp('`timestamp`')} AS block_time"
    ).distinct()
