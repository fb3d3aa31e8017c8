"""Tests for jobs on a small synthetic lake of edge cases: forks, cycles, nulls, removed logs and extreme values."""

import random

import pytest

from hexloom import known
from hexloom.calls.contracts import revert_reason_report
from hexloom.definitions import load_definition
from hexloom.parameters.calls import multicall_inner_calls
from hexloom.sources.tables import Table
from hexloom.tokens.collectibles import batch_transfer_entries
from tests.support import made_up
from tests.support.compare import assert_matches_sql
from tests.support.defined_jobs import DEFINED_JOBS
from tests.support.made_up import (
    LATE,
    address,
    block,
    digest,
    event,
    log,
    trace,
    transaction,
    transfer,
)
from tests.support.plain_abi import encode, word

MAX_UINT256 = 2**256 - 1
QUOTE = int(known.QUOTE_TOKEN, 16)
EXCHANGE = int(known.EXCHANGE_WALLET, 16)


def _blocks() -> list[dict]:
    canonical_blocks = [
        block(height, base_fee_per_gas=hex(2**200), gas_used="0x0")
        for height in range(1, 300)
        if height != 290
    ]
    fork_blocks = [
        block(5, fork=1, arrived_at=LATE),
        block(6, fork=1, parent_fork=1),
        block(289, fork=1, base_fee_per_gas="0x"),
    ]
    return canonical_blocks + fork_blocks * 2


def _transactions() -> list[dict]:
    trades = [
        transaction(
            n,
            height=3,
            sender=n % 5,
            gas_used=hex(n),
            effective_gas_price=hex(2**200 + n % 7 - 2),
        )
        for n in range(80)
    ]
    multi_hop_transfers = [
        transaction(100 + n, height=10 + n, sender=1000 + n, to=1001 + n, value="0x01")
        for n in range(9)
    ]
    exchange_withdrawals = [
        transaction(200 + n, height=9, sender=EXCHANGE, to=1000 + 20 * n, value="0xA")
        for n in range(51)
    ]
    reorg_transactions = [
        transaction(300, height=5, fork=1, value="0x1"),
        transaction(300, height=200, status="0x0"),
        transaction(301, height=290, status=None),
    ]
    transfer_calls = [
        transaction(
            400 + n,
            height=2,
            to=9,
            input=known.TRANSFER_SELECTOR + word(2) + word(MAX_UINT256)[: 64 - n // 3],
        )
        for n in range(4)
    ]
    return (
        trades
        + multi_hop_transfers
        + exchange_withdrawals
        + transfer_calls
        + reorg_transactions * 2
    )


def _logs() -> list[dict]:
    rng = random.Random(1)
    swaps = [
        event(
            known.SWAP_EVENT,
            n,
            (1, 2),
            (rng.choice([-(2**255), -3, 0, 5, 2**90]), n - 9),
            height=3,
            contract=50 + n % 2,
        )
        for n in range(80)
    ]
    pools = [
        event(known.POOL_CREATED_EVENT, n, tokens, (pool,))
        for n, (tokens, pool) in enumerate(
            [((9, QUOTE), 50), ((8, QUOTE), 50), ((QUOTE, QUOTE), 51)]
        )
    ]
    split_transfers = [
        transfer(
            n, 1, 2, 2**255 - n % 2, height=2, transaction_hash=digest(400 + n // 2)
        )
        for n in range(3)
    ]
    supply_transfers = [
        transfer(0, *transfer_args, height=height)
        for height, *transfer_args in [
            (4, 0, 1, MAX_UINT256),
            (30, 0, 1, MAX_UINT256),
            (99, 0, 0, 1),
            (150, 3, 0, 9),
            (290, 0, 1, 1),
            (7, 4, 4, 3),
        ]
    ]
    removed_logs = [
        transfer(1, 1, 2, 5, height=5, fork=1),
        log(1, height=5, fork=1, removed=True, topics=None, data=None),
        transfer(2, 1, 2, 5, height=5, removed=True),
    ]
    malformed_logs = [
        transfer(3, 1, 2, 5, height=5, data=None),
        event(known.TRANSFER_EVENT, 4, (1, 2), (5, 5), height=5),
    ]
    nft_transfers = [
        event(known.TRANSFER_EVENT, n, (1, receiver, MAX_UINT256), height=8, data=None)
        for n, receiver in enumerate([2, 3, 2, 0])
    ]
    approvals = [
        event(known.APPROVAL_EVENT, n, (1, n // 2), (amount,), height=9)
        for n, amount in enumerate([5, 0, 0, MAX_UINT256])
    ]
    deposits = [
        event(known.DEPOSIT_EVENT, n, (1, 2), (MAX_UINT256,), height=10)
        for n in range(3)
    ]
    return (
        swaps
        + pools
        + split_transfers
        + supply_transfers * 2
        + removed_logs
        + malformed_logs
        + nft_transfers
        + approvals
        + deposits
    )


def _traces() -> list[dict]:
    nested_calls = [
        trace(
            n,
            parent=n - 1 if n else None,
            sender=n % 3,
            to=n % 4,
            value=hex(MAX_UINT256),
            gas_used=hex(900 - n),
            error="out of gas" if n == 140 else None,
        )
        for n in range(420)
        if n != 400
    ]
    reorg_traces = [
        trace(
            n,
            parent=0 if n else None,
            of=2,
            height=5,
            fork=fork,
            value="0x5",
            error="failed" if fork > n else None,
        )
        for n in (0, 1)
        for fork in (0, 1)
    ]
    deployment_edges = [
        (20, 21),
        (21, 22),
        (22, 23),
        (30, 31),
        (31, 30),
        (31, 32),
        (40, 40),
        (23, 24),
        (20, 24),
    ]
    creations = [
        trace(0, of=10 + n, height=n + 1, sender=deployer, to=contract, type="CREATE2")
        for n, (deployer, contract) in enumerate(deployment_edges)
    ]
    proxy_calls = [
        row
        for n, (height, target) in enumerate(
            [(1, 61), (2, 61), (2, 62), (3, 61), (3, 61), (4, 60)]
        )
        for row in (
            trace(0, of=30 + n, height=height, to=60, input="0x0000000a"),
            trace(
                1,
                0,
                30 + n,
                height,
                sender=60,
                to=target,
                type="DELEGATECALL",
                input="0x0000000a",
            ),
        )
    ]
    return nested_calls + reorg_traces + creations + proxy_calls * 2


@pytest.fixture(scope="module")
def odd_lake(tmp_path_factory) -> str:
    deposit_fields = {"mint": "0x00" + "F" * 64, "l1_block_number": "0xa"}
    deposits = [transaction(n, **deposit_fields) for n in (1, 2)] + [
        transaction(n, **deposit_fields, to_address=None) for n in (3, 4)
    ]
    zero_fee_transaction = transaction(
        1,
        gas_used="0x0",
        gas_price="0x0",
        l1_fee="0x0",
        l1_fee_scalar="n/a",
        input=None,
    )
    return made_up.write_lake(
        tmp_path_factory.mktemp("odd"),
        raw_blocks=_blocks(),
        other_blocks=[
            block(1, chain="rollup", base_fee_per_gas="0x1"),
            block(3, chain="rollup"),
            block(2, chain="side"),
        ],
        raw_transactions=_transactions(),
        rollup_transactions=[zero_fee_transaction],
        testnet_transactions=deposits,
        raw_logs=_logs(),
        raw_traces=_traces(),
        event_fragments=made_up.KNOWN_EVENTS,
    )


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(spark, odd_lake, run_sql, name):
    assert_matches_sql(
        DEFINED_JOBS[name](spark, odd_lake), run_sql(load_definition(name), odd_lake)
    )


def test_quarantines_malformed_batch_transfers(spark, tmp_path):
    def encode_batch(ids: list[int], amounts: list[int]) -> str:
        return "0x" + encode(["uint256[]", "uint256[]"], [ids, amounts])

    # All but the first two payloads are deliberately malformed.
    payloads = [
        encode_batch([7, 7], [MAX_UINT256, 0]),
        encode_batch([], []),
        None,
        encode_batch([1], []),
        encode_batch([1], [2])[:-1],
        encode_batch([], [])[:-1],
        "0x",
        "0x" + word(2**99) * 2,
    ]
    logs = [
        event(known.TRANSFER_BATCH_EVENT, n, (1, 2, 3), data=data)
        for n, data in enumerate(payloads)
    ]
    lake = made_up.write_lake(
        tmp_path, raw_logs=logs * 2, event_fragments=made_up.KNOWN_EVENTS
    )
    entries = sorted(
        row[1:] for row in batch_transfer_entries(spark, lake, str(tmp_path)).collect()
    )
    assert entries == [
        (0, entry, address(9), address(2), address(3), "7", str(amount))
        for entry, amount in [(1, MAX_UINT256), (2, 0)]
    ]
    quarantined = dict(
        Table(spark, f"{tmp_path}/malformed_batches")
        .read()
        .select("log_index", "problem")
        .collect()
    )
    assert quarantined == {2: "no_data", 3: "lengths_differ"} | dict.fromkeys(
        [4, 5, 6, 7], "unreadable_array"
    )


def test_revert_reasons_are_decoded_and_attributed_to_originating_call(spark, tmp_path):
    revert_fields = {
        "error": "reverted",
        "output": known.ERROR_SELECTOR + encode(["string"], ["trop cher é"]),
    }
    traces = [
        trace(0, **revert_fields),
        trace(1, parent=0, **revert_fields),
        trace(1, parent=0, fork=1, **revert_fields),
        trace(2, parent=1, to_address=None, **revert_fields),
        trace(0, of=2, revert_reason=" Given ", **revert_fields),
        trace(
            0,
            of=3,
            error="reverted",
            output=known.ERROR_SELECTOR + word(32) + word(1) + "ff",
        ),
        trace(0, of=4, error="reverted", output=None),
        trace(1, parent=0, of=4),
    ]
    actual = revert_reason_report(
        spark, made_up.write_lake(tmp_path, raw_traces=traces * 2)
    ).collect()
    assert sorted(row[2:] for row in actual) == [
        ("", 2, 2, 2),
        (" Given ", 1, 1, 1),
        ("trop cher é", 3, 1, 1),
    ]


def test_flattens_nested_multicalls_up_to_depth_limit(spark, tmp_path):
    calldata = known.MULTICALL_SELECTOR
    for _ in range(35):
        calldata = known.MULTICALL_SELECTOR + encode(
            ["bytes[]"], [[b"\x01", bytes.fromhex(calldata[2:])]]
        )
    lake = made_up.write_lake(
        tmp_path,
        raw_transactions=[
            transaction(1, input=calldata),
            transaction(2, input=known.MULTICALL_SELECTOR),
        ],
    )
    actual = {
        (row.path, row.depth, row.selector)
        for row in multicall_inner_calls(spark, lake).collect()
    }
    selector_by_position = {"1": None, "2": known.MULTICALL_SELECTOR}
    assert actual == {
        ("2." * parent_depth + position, parent_depth + 1, selector)
        for parent_depth in range(32)
        for position, selector in selector_by_position.items()
    }
