"""Swaps, hourly candles, and transfers valued at the last traded price."""

from pyspark.sql import DataFrame, SparkSession

from hexloom import known
from hexloom.functions import payloads
from hexloom.functions.sql import literal, named
from hexloom.functions.times import truncate_to_hour
from hexloom.operators.events import get_unretracted_events, topic_address
from hexloom.operators.joins import lookup_join, union_all
from hexloom.operators.ordered import running
from hexloom.operators.versions import get_block_times
from hexloom.sources.lake import Lake
from hexloom.sources.tables import materialize
from hexloom.tokens.transfers import transfers

# Amounts are signed from the pool's perspective: positive values are inflows.
SWAP_FIELDS = {
    "transaction_hash": "transaction_hash",
    "pool": "address",
    "amount0": payloads.signed_double(payloads.data_word(0)),
    "amount1": payloads.signed_double(payloads.data_word(1)),
}

_LOG_ORDER = ("block_number", "log_index", "block_hash")
_LOG_ORDER_SQL = ", ".join(_LOG_ORDER)


def read_swaps(lake: Lake, *fields: str) -> DataFrame:
    """Read unretracted swap events with the requested ``SWAP_FIELDS`` (all by default)."""
    selected_fields = {name: SWAP_FIELDS[name] for name in fields or SWAP_FIELDS}
    return get_unretracted_events(
        lake.table("raw_logs"),
        lake.fragments("event"),
        known.SWAP_EVENT,
        topics=3,
        words=2,
        **selected_fields,
    )


def _read_two_sided_swaps(lake: Lake) -> DataFrame:
    return read_swaps(lake, "pool", "amount0", "amount1").filter(
        "amount0 != 0 AND amount1 != 0"
    )


def read_pool_tokens(lake: Lake) -> DataFrame:
    """Read each pool's token pair from its earliest creation event."""
    creation_events = get_unretracted_events(
        lake.table("raw_logs"),
        lake.fragments("event"),
        known.POOL_CREATED_EVENT,
        topics=3,
        words=1,
        pool=payloads.word_address("data"),
        token0=topic_address(1),
        token1=topic_address(2),
    )
    earliest = creation_events.groupBy("pool").agg(
        *named(first=f"min(struct({_LOG_ORDER_SQL}, token0, token1))")
    )
    return earliest.select("pool", "first.token0", "first.token1")


def pool_swaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize a table of all swaps with their tokens, signed amounts and block times."""
    lake = Lake.of(spark, data_dir)
    with_tokens = lookup_join(
        read_swaps(lake), read_pool_tokens(lake), ["pool"], "left"
    )
    swaps = lookup_join(
        with_tokens, get_block_times(lake.table("raw_blocks")), ["block_hash"], "left"
    ).select(
        "block_hash",
        "log_index",
        "block_number",
        "block_time",
        "transaction_hash",
        "pool",
        "token0",
        "token1",
        "amount0",
        "amount1",
    )
    return materialize(swaps, "pool_swaps", out_dir)


def pool_swap_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLCV candles per pool, pricing token0 in token1. Hours without trades are omitted."""
    lake = Lake.of(spark, data_dir)
    with_times = lookup_join(
        _read_two_sided_swaps(lake),
        get_block_times(lake.table("raw_blocks")),
        ["block_hash"],
    )
    return (
        with_times.selectExpr("*", "abs(amount1 / amount0) AS price")
        .groupBy("pool", *named(hour=truncate_to_hour("block_time")))
        .agg(
            *named(
                open=f"min(struct({_LOG_ORDER_SQL}, price)).price",
                high="max(price)",
                low="min(price)",
                close=f"max(struct({_LOG_ORDER_SQL}, price)).price",
                volume0="sum(abs(amount0))",
                volume1="sum(abs(amount1))",
                swaps="count(*)",
            )
        )
    )


def transfers_priced_asof(
    spark: SparkSession, data_dir: str, quote_token: str = known.QUOTE_TOKEN
) -> DataFrame:
    """Value each token transfer in the quote token, using the latest preceding trade price from any pool.

    The as-of join unions transfers and prices into one ordered sequence per token and forward-fills the price.
    """
    lake = Lake.of(spark, data_dir)
    quote = literal(quote_token)
    quoted_pools = read_pool_tokens(lake).filter(
        f"(token0 = {quote}) != (token1 = {quote})"
    )
    prices = lookup_join(
        _read_two_sided_swaps(lake), quoted_pools, ["pool"]
    ).selectExpr(
        *_LOG_ORDER,
        f"IF(token0 = {quote}, token1, token0) AS token",
        f"abs(IF(token0 = {quote}, amount0 / amount1, amount1 / amount0)) AS traded_at",
    )
    amounts = transfers(lake, "token", "amount_digits").selectExpr(
        *_LOG_ORDER, "token", f"{payloads.unsigned_double('amount_digits')} AS amount"
    )
    last_trade = (
        "max",
        f"IF(traded_at IS NULL, NULL, struct({_LOG_ORDER_SQL}, traded_at))",
    )
    with_last_trade = running(
        union_all([amounts, prices]),
        ["token"],
        _LOG_ORDER,
        before={"last_trade": last_trade},
    )
    price = f"IF(token = {quote}, 1D, last_trade.traded_at)"
    return with_last_trade.filter("traded_at IS NULL").selectExpr(
        "block_hash",
        "log_index",
        "token",
        f"{price} AS price",
        "last_trade.block_number AS price_block",
        f"amount * {price} AS quote_value",
    )
