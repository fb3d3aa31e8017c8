"""Reconciliation of bridge deposits on the main chain with their credits on the testnet."""

from pyspark.sql import DataFrame, SparkSession

from hexloom import known
from hexloom.functions import payloads, quantities, wide
from hexloom.functions.sql import named
from hexloom.operators.events import get_unretracted_events, topic_address
from hexloom.operators.ordered import running
from hexloom.operators.versions import get_latest_versions
from hexloom.sources.lake import Lake

_MATCH_KEYS = ("sender", "receiver", "amount", "main_block")


def _read_deposits(lake: Lake) -> DataFrame:
    logs = get_unretracted_events(
        lake.table("raw_logs"),
        lake.fragments("event"),
        known.DEPOSIT_EVENT,
        topics=3,
        words=1,
        sender=topic_address(1),
        receiver=topic_address(2),
        digits=payloads.data_word(0),
        transaction_hash="transaction_hash",
    )
    return logs.selectExpr(
        "* EXCEPT (log_index, block_hash)",
        "block_number AS main_block",
        "log_index AS place",
        "block_hash AS tie_break",
        "true AS is_deposit",
    )


def _read_credits(lake: Lake) -> DataFrame:
    transactions = get_latest_versions(
        lake.table("testnet_transactions"),
        ["transaction_hash"],
        "status",
        "from_address AS sender",
        "to_address AS receiver",
        f"{quantities.to_digits('mint')} AS digits",
        f"{quantities.to_long('l1_block_number')} AS main_block",
        f"{quantities.to_long('transaction_index')} AS place",
    )
    return transactions.filter("status = '0x1' AND digits IS NOT NULL").selectExpr(
        "* EXCEPT (status, arrived_at, block_hash)",
        "transaction_hash AS tie_break",
        "false AS is_deposit",
    )


def bridge_deposit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the nth deposit to the nth credit with the same key; unmatched rows are ``pending`` or ``unbacked``.

    The match key is sender, receiver, amount and main-chain height. A pending deposit has no credit yet; an
    unbacked credit has no deposit.
    """
    lake = Lake.of(spark, data_dir)
    deposits_and_credits = (
        _read_deposits(lake)
        .unionByName(_read_credits(lake))
        .selectExpr("* EXCEPT (digits)", f"{wide.hex_to_text('digits')} AS amount")
        .selectExpr("*", f"to_json(struct({', '.join(_MATCH_KEYS)})) AS terms")
    )
    numbered = running(
        deposits_and_credits,
        ["terms", "is_deposit"],
        ["block_number", "place", "tie_break"],
        before={"nth": ("sum", "1")},
    )
    pairs = numbered.groupBy(*_MATCH_KEYS, "nth").agg(
        *named(
            deposit_hash="max(transaction_hash) FILTER (WHERE is_deposit)",
            credit_hash="max(transaction_hash) FILTER (WHERE NOT is_deposit)",
        )
    )
    state_expr = "CASE WHEN credit_hash IS NULL THEN 'pending' WHEN deposit_hash IS NULL THEN 'unbacked' ELSE 'matched' END"
    return pairs.selectExpr(
        f"{state_expr} AS state", *_MATCH_KEYS, "deposit_hash", "credit_hash"
    )
