"""Collectible (NFT) ownership and decoded batch transfers."""

from pyspark.sql import DataFrame, SparkSession

from hexloom import known
from hexloom.functions import abi_values, payloads, wide
from hexloom.functions.payloads import WORD, ZERO_ADDRESS
from hexloom.functions.sql import let, named, record
from hexloom.operators.events import get_unretracted_events, topic_address
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage
from hexloom.sources.tables import materialize


def collectible_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collectible's current owner, transfer count and number of distinct owners."""
    lake = Lake.of(spark, data_dir)
    transfers = get_unretracted_events(
        lake.table("raw_logs"),
        lake.fragments("event"),
        known.TRANSFER_EVENT,
        topics=4,
        words=None,
        collection="address",
        receiver=topic_address(2),
        id_digits=f"substr({payloads.topic(3)}, 3)",
    )
    collectibles = transfers.groupBy("collection", "id_digits").agg(
        *named(
            last="max(struct(block_number, log_index, block_hash, receiver))",
            transfers="count(*)",
            owners_ever=f"count(DISTINCT nullif(receiver, '{ZERO_ADDRESS}'))",
        )
    )
    return collectibles.selectExpr(
        "collection",
        f"{wide.hex_to_text('id_digits')} AS token_id",
        "last.receiver AS owner",
        "last.block_number AS last_block",
        f"last.receiver = '{ZERO_ADDRESS}' AS is_burned",
        "transfers",
        "owners_ever",
    )


def _complete_array_words(payload: str, head_position: int) -> str:
    """Build SQL for the words of the ``uint256[]`` at ``head_position``; null if decoding fails or a required word is truncated."""

    def is_complete_word(start: str) -> str:
        return f"{start} + {WORD - 1} <= length({payload})"

    def read_word(start: str, origin: str) -> str:
        return f"IF({is_complete_word(start)}, {abi_values.digits_at(payload, start)}, NULL)"

    length_position = abi_values.resolve_offset(payload, str(head_position), "1")
    return f"IF({is_complete_word(str(head_position))} AND {is_complete_word(length_position)}, {abi_values.decode_dynamic_array(payload, str(head_position), read_word)}, NULL)"


def batch_transfer_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode batch transfers into one row per token id. Malformed batches are written to the ``malformed_batches`` table."""
    lake = Lake.of(spark, data_dir)
    batches = get_unretracted_events(
        lake.table("raw_logs"),
        lake.fragments("event"),
        known.TRANSFER_BATCH_EVENT,
        topics=4,
        words=None,
        collection="address",
        sender=topic_address(2),
        receiver=topic_address(3),
        data="data",
    )
    arrays_expr = let(
        "packed",
        payloads.data_digits(),
        record(
            ids=_complete_array_words("packed", 1),
            amounts=_complete_array_words("packed", 1 + WORD),
        ),
    )
    error_expr = """CASE WHEN data IS NULL THEN 'no_data'
                      WHEN lists.ids IS NULL OR lists.amounts IS NULL THEN 'unreadable_array'
                      WHEN size(lists.ids) != size(lists.amounts) THEN 'lengths_differ' END"""
    parsed = stage(
        batches.selectExpr("*", f"{arrays_expr} AS lists")
        .selectExpr("*", f"{error_expr} AS problem")
        .selectExpr("* EXCEPT (data)", "IF(problem IS NULL, NULL, data) AS data")
    )
    materialize(
        parsed.filter("problem IS NOT NULL").drop("lists"), "malformed_batches", out_dir
    )
    entries = parsed.filter("problem IS NULL").selectExpr(
        "*", "posexplode(arrays_zip(lists.ids, lists.amounts)) AS (earlier, moved)"
    )
    return entries.selectExpr(
        "block_hash",
        "log_index",
        "earlier + 1 AS entry",
        "collection",
        "sender",
        "receiver",
        f"{wide.hex_to_text('moved.ids')} AS token_id",
        f"{wide.hex_to_text('moved.amounts')} AS amount",
    )
