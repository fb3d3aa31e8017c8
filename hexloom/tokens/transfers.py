"""Token transfers, and mismatches between transfer calls and their emitted events."""

from pyspark.sql import DataFrame, SparkSession

from hexloom import known
from hexloom.functions import payloads, wide
from hexloom.functions.payloads import SELECTOR_LENGTH, WORD
from hexloom.functions.sql import literal, named, record
from hexloom.operators.events import get_unretracted_events, topic_address
from hexloom.operators.joins import lookup_join
from hexloom.operators.versions import get_block_times, get_latest_versions
from hexloom.sources.lake import Lake
from hexloom.sources.tables import materialize

# A fungible token transfer has three topics and its amount in the data field; an NFT transfer has a fourth topic instead.
TRANSFER_SHAPE = {"signature": known.TRANSFER_EVENT, "topics": 3, "words": 1}
TRANSFER_FIELDS = {
    "transaction_hash": "transaction_hash",
    "token": "address",
    "sender": topic_address(1),
    "receiver": topic_address(2),
    "amount_digits": payloads.data_word(0),
}


def transfers(lake: Lake, *fields: str) -> DataFrame:
    """Return unretracted token transfers with the requested ``TRANSFER_FIELDS`` (all by default)."""
    selected_fields = {
        name: TRANSFER_FIELDS[name] for name in fields or TRANSFER_FIELDS
    }
    return get_unretracted_events(
        lake.table("raw_logs"),
        lake.fragments("event"),
        **TRANSFER_SHAPE,
        **selected_fields,
    )


def token_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize and return all token transfers, with exact amounts and block times."""
    lake = Lake.of(spark, data_dir)
    transfers_df = lookup_join(
        transfers(lake),
        get_block_times(lake.table("raw_blocks")),
        ["block_hash"],
        "left",
    ).selectExpr(
        "block_hash",
        "log_index",
        "block_number",
        "block_time",
        "transaction_hash",
        "token",
        "sender",
        "receiver",
        f"{wide.hex_to_text('amount_digits')} AS amount",
    )
    return materialize(transfers_df, "token_transfers", out_dir)


def transfer_call_event_mismatch(
    spark: SparkSession, data_dir: str, transfer_selector: str = known.TRANSFER_SELECTOR
) -> DataFrame:
    """Count, per token, the successful transfer calls that emit the requested amount, a different amount, or no event.

    Fee-on-transfer tokens show up as ``differing``, and tokens that omit the event as ``silent``.
    """
    lake = Lake.of(spark, data_dir)
    min_input_length = SELECTOR_LENGTH + 2 * WORD
    is_transfer_call = f"""status = '0x1' AND to_address IS NOT NULL
                  AND startswith(input, {literal(transfer_selector)}) AND octet_length(input) >= {min_input_length}"""
    arguments_expr = record(
        token="to_address",
        sender="from_address",
        receiver=payloads.word_address(
            payloads.ascii_substr("input", SELECTOR_LENGTH + 1, WORD)
        ),
        digits=payloads.ascii_substr("input", SELECTOR_LENGTH + WORD + 1, WORD),
    )
    call_expr = f"IF({is_transfer_call}, {arguments_expr}, NULL) AS call"
    calls = get_latest_versions(
        lake.table("raw_transactions"), ["transaction_hash"], call_expr
    ).filter("call IS NOT NULL")
    calls = calls.selectExpr(
        "transaction_hash",
        "block_hash",
        "call.*",
        f"{wide.from_hex('call.digits')} AS named",
    )

    join_keys = ["transaction_hash", "block_hash", "token", "sender", "receiver"]
    events = transfers(lake).selectExpr(
        *join_keys, f"{wide.from_hex('amount_digits')} AS amount"
    )
    emitted_totals = events.groupBy(*join_keys).agg(
        *named(emitted=wide.total("amount"))
    )
    comparison = (
        calls.join(emitted_totals, join_keys, "left")
        .selectExpr(
            "token",
            "emitted IS NULL AS is_silent",
            f"{wide.subtract('named', 'emitted')} AS shortfall",
        )
        .selectExpr(
            "token",
            f"IF(is_silent, NULL, {wide.to_text('shortfall')} = '0') AS matches",
        )
    )
    return comparison.groupBy("token").agg(
        *named(
            calls="count(*)",
            matching="count_if(matches)",
            differing="count_if(NOT matches)",
            silent="count_if(matches IS NULL)",
        )
    )
