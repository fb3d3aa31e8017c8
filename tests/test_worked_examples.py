"""Test jobs on small synthetic datasets against manually calculated results."""

from datetime import date, datetime

import pytest

from hexloom import known
from hexloom.activity.fees import block_fee_split, rollup_fee_breakdown
from hexloom.activity.usage import (
    chain_activity_daily,
    sender_retention,
    transaction_summary,
)
from hexloom.audits.blocks import block_completeness, fork_choice
from hexloom.audits.decoding import (
    merge_key_audit,
    selector_collisions,
    unknown_selector_ranking,
)
from hexloom.audits.sources import exact_trace_values, raw_source_checks
from hexloom.calls import trees
from hexloom.calls.contracts import (
    proxy_implementation_history,
    top_gas_contracts_weekly,
)
from hexloom.markets.sandwiches import sandwich_swaps
from hexloom.markets.swaps import pool_swap_candles, pool_swaps, transfers_priced_asof
from hexloom.networks.payments import fund_tracing, payment_components
from hexloom.parameters.events import topic_address_index
from hexloom.plans.builds import (
    build_tables,
    daily_method_usage,
    decoded_blocks_build,
    other_chain_blocks_build,
    sql_log_numbers,
)
from hexloom.plans.repairs import reorg_rollback, replay_blocks
from hexloom.plans.replays import decoded_blocks_incremental
from hexloom.plans.targets import running_contract_totals
from hexloom.sources.lake import Lake
from hexloom.tokens.balances import (
    open_allowances,
    token_supply_daily,
    token_top_holders,
)
from hexloom.tokens.bridge import bridge_deposit_matching
from hexloom.tokens.collectibles import collectible_owners
from hexloom.tokens.transfers import token_transfers, transfer_call_event_mismatch
from tests.support.made_up import (
    KNOWN_EVENTS,
    LATE,
    abi,
    address,
    block,
    digest,
    event,
    log,
    method_fragment,
    trace,
    transaction,
    transfer,
    write_lake,
)
from tests.support.plain_abi import word

QUOTE_TOKEN_INT = int(known.QUOTE_TOKEN, 16)


@pytest.fixture
def result(spark, tmp_path):
    """Provide a runner that duplicates every input row, runs a job and returns sorted rows of the selected columns."""

    def run_job(job, columns: str, **tables: list[dict]) -> list[tuple]:
        lake = write_lake(
            tmp_path,
            event_fragments=KNOWN_EVENTS,
            **{name: rows * 2 for name, rows in tables.items()},
        )
        return list(
            map(
                tuple,
                job(spark, lake)
                .select(*columns.split())
                .orderBy(*columns.split())
                .collect(),
            )
        )

    return run_job


def test_sandwich_matches_nearest_front_run_then_nearest_back_run(result):
    # Traders 7 and 8 both buy before trader 1 and sell afterwards. Trader 2 sells, and trader 3 uses another pool.
    trades = [
        (7, 5, 50),
        (8, 5, 50),
        (1, 5, 50),
        (2, -5, 50),
        (3, 5, 51),
        (8, -5, 50),
        (8, -5, 50),
        (7, -5, 50),
    ]
    actual = result(
        sandwich_swaps,
        "log_index victim attacker front_index back_index",
        raw_transactions=[
            transaction(n, sender=trader) for n, (trader, _, _) in enumerate(trades)
        ],
        raw_logs=[
            event(known.SWAP_EVENT, n, (0, 0), (qty, 1), contract=pool)
            for n, (_, qty, pool) in enumerate(trades)
        ],
    )
    assert actual == [
        (1, address(8), address(7), 0, 7),
        (2, address(1), address(8), 1, 5),
    ]


def test_transfer_is_priced_as_of_latest_preceding_swap(result):
    logs = [
        event(known.POOL_CREATED_EVENT, 0, (9, QUOTE_TOKEN_INT), (50,)),
        event(known.POOL_CREATED_EVENT, 1, (QUOTE_TOKEN_INT, 9), (51,)),
        transfer(2, 1, 2, 10, height=2),
        event(known.SWAP_EVENT, 3, (0, 0), (4, -10), height=2, contract=50),
        transfer(4, 1, 2, 10, height=2),
        event(known.SWAP_EVENT, 5, (0, 0), (1, -4), height=3, contract=51),
        event(known.SWAP_EVENT, 6, (0, 0), (0, -4), height=4, contract=51),
        transfer(7, 1, 2, 100, height=900),
        transfer(8, 1, 2, 7, height=900, contract=QUOTE_TOKEN_INT),
    ]
    actual = result(
        transfers_priced_asof, "log_index price price_block quote_value", raw_logs=logs
    )
    assert actual == [
        (2, None, None, None),
        (4, 2.5, 2, 25),
        (7, 0.25, 3, 25),
        (8, 1, None, 7),
    ]


def test_equal_deposits_are_matched_to_credits_in_order(result):
    credit = {"mint": "0x64", "l1_block_number": "0x1"}
    actual = result(
        bridge_deposit_matching,
        "state amount deposit_hash credit_hash",
        raw_logs=[event(known.DEPOSIT_EVENT, n, (1, 2), (100,)) for n in range(3)],
        testnet_transactions=[
            transaction(11, height=6, **credit),
            transaction(12, height=5, **credit),
            transaction(13, height=4, status="0x0", **credit),
            transaction(14, **credit | {"mint": "0x65"}),
        ],
    )
    assert actual == [
        ("matched", "100", digest(0), digest(12)),
        ("matched", "100", digest(1), digest(11)),
        ("pending", "100", digest(2), None),
        ("unbacked", "101", None, digest(14)),
    ]


def test_fees_split_into_burned_and_tips(result):
    costs = [(100, 15), (10, 8), (1, 12), (1, 30)]
    actual = result(
        block_fee_split,
        "block_number transactions burned tips median_tip",
        raw_blocks=[
            block(height, base_fee_per_gas=fee)
            for height, fee in [(1, "0xa"), (2, "0xa"), (3, "0x")]
        ],
        raw_transactions=[
            *(
                transaction(n, gas_used=hex(gas), effective_gas_price=hex(price))
                for n, (gas, price) in enumerate(costs)
            ),
            transaction(9, gas_used="0x5", effective_gas_price=""),
        ],
    )
    assert actual == [(1, 4, 1120, 500 + 0 + 2 + 20, 3.5), (2, 0, 0, 0, None)]


def test_proxy_rollback_to_previous_implementation_starts_new_version(result):
    proxy_calls = [
        (1, 61, "0xaa"),
        (2, 61, "0xaa"),
        (4, 62, "0xaa"),
        (5, 63, "0xbb"),
        (7, 61, "0xaa"),
    ]
    traces = [
        trace(0, of=n, height=height, to=60, input="0xaa")
        for n, (height, _, _) in enumerate(proxy_calls)
    ]
    traces += [
        trace(
            1, 0, n, height, sender=60, to=target, type="DELEGATECALL", input=calldata
        )
        for n, (height, target, calldata) in enumerate(proxy_calls)
    ]
    columns = "version implementation from_block until_block calls"
    actual = result(proxy_implementation_history, columns, raw_traces=traces)
    assert actual == [
        (1, address(61), 1, 4, 2),
        (2, address(62), 4, 7, 1),
        (3, address(61), 7, None, 1),
    ]


def test_top_holders_are_ranked_numerically_not_lexicographically(result):
    logs = [transfer(0, 0, 1, 109), transfer(1, 1, 2, 9), transfer(2, 4, 3, 16)]
    actual = result(
        token_top_holders, "rank holder balance holders share", raw_logs=logs
    )
    assert actual == [
        (1, address(1), "100", 3, 0.8),
        (2, address(3), "16", 3, 0.128),
        (3, address(2), "9", 3, 0.072),
    ]


def test_supply_is_forward_filled_on_inactive_days(result):
    actual = result(
        token_supply_daily,
        "day minted burned supply",
        raw_blocks=[block(1), block(50), block(80)],
        raw_logs=[
            transfer(0, 0, 1, 10),
            transfer(0, 1, 0, 4, height=50),
            transfer(1, 1, 2, 3, height=50),
        ],
    )
    amounts = [("10", "0", "10"), ("0", "0", "10"), ("0", "4", "6"), ("0", "0", "6")]
    assert actual == [
        (date(2024, 1, day), *row) for day, row in enumerate(amounts, start=1)
    ]


def test_allowance_uses_latest_approval(result):
    approvals = [(2, 5), (2, 0), (3, 0), (3, 2**256 - 1), (4, 7)]
    logs = [
        event(known.APPROVAL_EVENT, n, (1, spender), (amount,))
        for n, (spender, amount) in enumerate(approvals)
    ]
    actual = result(
        open_allowances, "spender amount is_unlimited approvals", raw_logs=logs
    )
    assert actual == [
        (address(3), str(2**256 - 1), True, 2),
        (address(4), "7", False, 1),
    ]


def test_remined_transaction_is_counted_once(result):
    actual = result(
        daily_method_usage,
        "day calls senders",
        raw_blocks=[block(23), block(24)],
        raw_transactions=[
            transaction(n, height, input="0x0000000a")
            for n, height in [(1, 23), (1, 24), (2, 24)]
        ],
    )
    assert actual == [(date(2024, 1, 2), 2, 1)]


def test_decodes_log_numbers_of_arbitrary_width(result):
    logs = [
        log(0, topics=(5, 0, 2**256 - 1), data=f"0x{word(1)}{word(2)}F"),
        log(1, topics=None, data=None),
        log(2, topics=(5,), data="0x" + "0" * 300 + "a"),
        log(3, data="0x"),
        log(4, data="0x1"),
        log(4, removed=True),
    ]
    assert result(
        sql_log_numbers,
        "log_index topic_numbers word_numbers data_number",
        raw_logs=logs,
    ) == [
        (0, ["0", str(2**256 - 1)], ["1", "2", "15"], str(2**260 + 2 * 16 + 15)),
        (1, [], [], None),
        (2, [], ["0", "0", "0", "0", "10"], "10"),
        (3, [], [], None),
    ]


def test_call_tree_handles_1000_levels(result):
    chain = [
        trace(n, parent=n - 1 if n else None, error="failed" if n == 600 else None)
        for n in range(1000)
    ]
    actual = result(
        trees.trace_call_tree,
        "depth descendants is_reverted",
        raw_traces=[*chain, trace(1000, parent=299)],
    )
    assert actual == sorted(
        [(300, 0, False), *((n, 999 - n + (n < 300), n >= 600) for n in range(1000))]
    )


def test_call_trees_are_folded_only_for_transactions_with_errors(result, monkeypatch):
    folded_hashes = []
    original_fold_calls = trees.fold_calls

    def spy_fold_calls(traces_df, *args):
        folded_hashes.extend(row.transaction_hash for row in traces_df.collect())
        return original_fold_calls(traces_df, *args)

    monkeypatch.setattr(trees, "fold_calls", spy_fold_calls)
    traces = [
        trace(0, error="failed"),
        trace(1, parent=0, value="0x9"),
        trace(0, of=2),
        trace(1, 0, of=2, value="0x5"),
    ]
    actual = result(trees.native_balance_changes, "address net", raw_traces=traces)
    assert (actual, set(folded_hashes)) == (
        [(address(1), "-5"), (address(2), "5")],
        {digest(1)},
    )


def test_replay_overwrites_all_columns_of_blocks_in_time_range(spark, tmp_path):
    outdated = Lake(
        spark,
        write_lake(
            tmp_path / "old", raw_blocks=[block(n, miner=address(1)) for n in (1, 2, 2)]
        ),
    )
    corrected = Lake(
        spark,
        write_lake(
            tmp_path / "new",
            raw_blocks=[block(n, miner=address(2)) for n in (1, 2, 3, 3)],
        ),
    )
    replayed = replay_blocks(
        corrected,
        build_tables(outdated, ["main"], ["blocks"]),
        "main",
        datetime(2024, 1, 1, 2),
    )
    actual = sorted(map(tuple, replayed.select("block_number", "miner").collect()))
    assert actual == [(1, address(1)), (2, address(2)), (3, address(2))]


def test_fork_choice_selects_longest_chain_without_crossing_gaps(result):
    # Block 2 on fork 1 arrived last but has the shorter branch. Forks 0 and 1 tie at height 4, and height 5 is missing.
    blocks = [
        block(1),
        block(2),
        block(2, 1, arrived_at=LATE),
        block(3),
        block(3, 1, 1),
        block(4),
        block(4, 1),
        block(6),
    ]
    actual = result(
        fork_choice, "block_hash confirmations tip_hash is_winner", raw_blocks=blocks
    )
    expected = [
        (16, 3, 64, True),
        (32, 2, 64, True),
        (33, 1, 49, False),
        (48, 1, 64, True),
        (49, 0, 49, False),
    ]
    expected += [(64, 0, 64, False), (65, 0, 65, True), (96, 0, 96, True)]
    assert actual == [
        (digest(block_id), depth, digest(tip), is_winner)
        for block_id, depth, tip, is_winner in expected
    ]


def test_fund_tracing_is_chronological_and_longer_path_can_arrive_first(result):
    source = int(known.EXCHANGE_WALLET, 16)
    # Wallet 1 pays 4 before it receives funds, and wallet 2 is reached via 1 before it is paid directly.
    payments = [
        (1, 1, 4),
        (2, source, 1),
        (3, 1, 2),
        (4, 2, 3),
        (9, source, 2),
        (10, 3, source),
    ]
    rows = [
        transaction(height, height, sender=sender, to=to, value="0x1")
        for height, sender, to in payments
    ]
    rows += [
        transaction(20, 20, sender=3, to=5, value="0x0"),
        transaction(21, 21, sender=3, to=6, value="0x1", status="0x0"),
    ]
    actual = result(fund_tracing, "address hops first_block", raw_transactions=rows)
    assert actual == [(address(1), 1, 2), (address(2), 1, 3), (address(3), 3, 4)]


def test_lineage_skips_reverted_creations_and_returns_null_for_cycles(result):
    creations = [(1, 10), (10, 11), (11, 12), (30, 31), (31, 30)]
    traces = [
        trace(0, of=n, type="CREATE", sender=sender, to=to)
        for n, (sender, to) in enumerate(creations, start=1)
    ]
    traces += [
        trace(0, of=9, height=5, error="Reverted"),
        trace(1, 0, of=9, height=5, type="CREATE2", sender=2, to=11),
    ]
    assert result(
        trees.deployer_lineage,
        "contract deployer generation family_size",
        raw_traces=traces,
    ) == [
        *((address(10 + depth), address(1), depth + 1, 3) for depth in range(3)),
        (address(30), None, None, None),
        (address(31), None, None, None),
    ]


def test_rollback_counts_duplicates_and_fan_out_and_keeps_rows_without_block(result):
    actual = result(
        reorg_rollback,
        "model block_hash replaced_by deleted_rows",
        raw_blocks=[block(1, fork=2), block(1, arrived_at=LATE), block(2)],
        raw_transactions=[
            transaction(1, fork=2, input="0x0000000a"),
            transaction(1),
            transaction(2, fork=5),
        ],
        raw_logs=[log(0, fork=2), log(0, fork=2, removed=True), log(0, height=2)],
        method_fragments=[
            method_fragment("0x0000000a", name, abi()) for name in ("a()", "b()", "c()")
        ],
    )
    deleted_counts = [("blocks", 2), ("logs", 2), ("transactions", 3)]
    assert actual == [
        (model, digest(18), digest(16), row_count)
        for model, row_count in deleted_counts
    ]


def test_candle_orders_swaps_numerically_and_skips_invalid_swaps(result):
    def make_swap(index: int, amount0: int, amount1: int, **columns) -> dict:
        return event(known.SWAP_EVENT, index, (1, 2), (amount0, amount1), **columns)

    logs = [
        make_swap(2, 10, -20),
        make_swap(3, -2, 10),
        make_swap(9, 8, -4),
        make_swap(16, 1, -3),
        make_swap(17, 0, 9),
        make_swap(0, 1, 1, height=7),
    ]
    logs += [make_swap(18, 1, 99), make_swap(18, 1, 99, removed=True)]
    columns = "hour open high low close volume0 volume1 swaps"
    actual = result(pool_swap_candles, columns, raw_logs=logs, raw_blocks=[block(1)])
    assert actual == [(datetime(2024, 1, 1, 1), 2.0, 5.0, 0.5, 3.0, 21.0, 37.0, 4)]


def test_merge_key_audit_distinguishes_forks_from_fan_out(result):
    actual = result(
        merge_key_audit,
        "model row_count key_count repeated_keys forked_keys ambiguous_keys null_keys max_rows_per_key",
        raw_blocks=[block(1), block(2)],
        raw_transactions=[
            transaction(1, input="0x0000000a"),
            transaction(2),
            transaction(2, fork=1),
            transaction(3),
        ],
        raw_traces=[
            trace(0, input="0x0000000a"),
            trace(0, fork=1, input="0x0000000a"),
            trace(1, parent=0),
        ],
        method_fragments=[
            method_fragment("0x0000000a", name, abi()) for name in ("a()", "b()")
        ],
    )
    assert actual == [
        ("blocks", 4, 2, 2, 0, 0, 0, 2),
        ("logs", 0, 0, 0, 0, 0, 0, 0),
        ("traces", 5, 2, 1, 1, 1, 1, 4),
        ("transactions", 5, 3, 2, 1, 1, 0, 2),
    ]


def test_decoded_blocks_keep_duplicates_and_parse_empty_values_as_null(result):
    raw = block(
        26, gas_used="0x00FF", gas_limit="0x", size="", total_difficulty=hex(2**80 + 1)
    )
    actual = result(
        decoded_blocks_build,
        "timestamp gas_used gas_limit size total_difficulty",
        raw_blocks=[raw],
    )
    assert actual == [(datetime(2024, 1, 2, 2), 255.0, None, None, 2.0**80)] * 2


def test_incremental_run_loads_only_blocks_above_high_watermark(result):
    late_blocks = [block(height, fork=1, arrived_at=LATE) for height in (9, 16, 17)]
    actual = result(
        decoded_blocks_incremental, "block_number", raw_blocks=[block(16), *late_blocks]
    )
    assert actual == [(16,), (16,), (17,), (17,)]


def test_rollup_base_fee_is_null(result):
    blocks = [
        block(1, chain=chain, base_fee_per_gas="0x7")
        for chain in ("rollup", "side", "testnet")
    ]
    actual = result(
        other_chain_blocks_build, "chain base_fee_per_gas", other_blocks=blocks
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [("rollup", None), ("side", 7.0), ("testnet", 7.0)]
    )


def test_running_totals_add_new_blocks_and_skip_late_or_duplicate_calls(result):
    batch1 = [
        trace(0, height=5, input="0xbbbbbbbb", gas_used="0x3"),
        trace(1, height=5, input="0xaa", error="Reverted"),
    ]
    batch2 = [
        trace(0, height=6, input="0xbbbbbbbb"),
        trace(0, of=2, height=4),
        *(
            trace(index, of=3, height=7, input="0xcccccccc", gas_used="0x5")
            for index in (0, 1)
        ),
        trace(0, of=4, height=6, to=8, type="CREATE"),
        trace(0, of=5, height=7, to=8),
    ]
    actual = result(
        running_contract_totals,
        "run contract methods calls failed_calls gas_used first_block last_block top_selector created_in",
        raw_traces=batch1 + [row | {"arrived_at": LATE} for row in batch2],
    )
    assert actual == [
        (1, address(2), 1, 2, 1, 3, 5, 5, "0xbbbbbbbb", None),
        (2, address(2), 2, 4, 1, 13, 5, 7, "0xcccccccc", None),
        (2, address(8), 0, 1, 0, None, 7, 7, None, 6),
    ]


def test_block_completeness_requires_matching_gas_all_indexes_and_root_calls(result):
    actual = result(
        block_completeness,
        "block_number transaction_count header_gas transaction_gas missing_indexes untraced is_complete",
        raw_blocks=[
            block(1, gas_used="0x5"),
            block(1, 1, gas_used="0x0"),
            block(2, gas_used="0x9"),
            block(3),
        ],
        raw_transactions=[
            transaction(0, gas_used="0x2"),
            transaction(1, gas_used="0x3", status="0x0"),
            transaction(3, height=2, gas_used="0x9"),
        ],
        raw_traces=[trace(0, of=0), trace(0, of=1), trace(1, parent=0, of=3, height=2)],
    )
    assert actual == [
        (1, 0, 0, 0, 0, 0, True),
        (1, 2, 5, 5, 0, 0, True),
        (2, 1, 9, 9, 3, 1, False),
        (3, 0, None, 0, 0, 0, False),
    ]


def test_daily_activity_counts_transaction_on_day_of_latest_block(result):
    actual = result(
        chain_activity_daily,
        "chain day transactions failed senders new_senders gas_used fees",
        raw_blocks=[block(1), block(24)],
        raw_transactions=[
            transaction(1, gas_used="0x2", gas_price="0x9", effective_gas_price="0x3"),
            transaction(2, sender=5),
            transaction(
                2, height=24, sender=5, status="0x0", gas_used="0x4", gas_price="0x5"
            ),
            transaction(3, height=24),
            transaction(4, height=99),
        ],
        other_blocks=[block(1, chain="rollup")],
        rollup_transactions=[
            transaction(1, gas_used="0x1", gas_price="0x2", l1_fee="0x7")
        ],
    )
    assert actual == [
        ("main", date(2024, 1, 1), 1, 0, 1, 1, 2, 6.0),
        ("main", date(2024, 1, 2), 2, 1, 2, 1, 4, 20.0),
        ("rollup", date(2024, 1, 1), 1, 0, 1, 1, 1, 9.0),
    ]


def test_nft_owner_is_receiver_of_latest_non_removed_transfer(result):
    transfers = {
        9: (0, 1, 2**200),
        16: (1, 2, 2**200),
        17: (2, 3, 2**200),
        1: (0, 1, 7),
        2: (1, 0, 7),
    }
    logs = [
        event(known.TRANSFER_EVENT, index, topics)
        for index, topics in transfers.items()
    ]
    actual = result(
        collectible_owners,
        "token_id owner is_burned transfers owners_ever",
        raw_logs=[*logs, logs[2] | {"removed": True}, transfer(3, 1, 2, 7)],
    )
    assert actual == [
        (str(2**200), address(2), False, 2, 2),
        ("7", address(0), True, 2, 1),
    ]


def test_precision_loss_depends_on_significant_bits_not_magnitude(result):
    values = ["0x", "0x000", "0x00FF", hex(2**53 + 1), hex(2**255)]
    traces = [trace(index, value=value) for index, value in enumerate(values)]
    assert result(
        exact_trace_values,
        "value_double value_text value_decimal is_lossy",
        raw_traces=traces,
    ) == [
        (None, None, None, None),
        (0.0, "0", 0, False),
        (255.0, "255", 255, False),
        (2.0**53, "9007199254740993", 9007199254740993, True),
        (2.0**255, str(2**255), None, False),
    ]


def test_payment_components_exclude_hubs_with_more_than_50_neighbours(result):
    edges = [
        (1, 2),
        (3, 2),
        *((100, dst) for dst in range(1, 52)),
        *((200, dst) for dst in range(201, 251)),
    ]
    payments = [
        transaction(n, sender=src, to=dst, value="0x1")
        for n, (src, dst) in enumerate(edges)
    ]
    ignored = [
        transaction(998, sender=4, to=5, value="0x1", status="0x0"),
        transaction(999, sender=6, value="0x00"),
    ]
    expected = [*((n, 1, 3) for n in (1, 2, 3)), *((n, n, 1) for n in range(4, 52))]
    expected += [(n, 200, 51) for n in range(200, 251)]
    actual = result(
        payment_components,
        "address component component_size",
        raw_transactions=payments + ignored,
    )
    assert actual == [
        (address(wallet), address(component_id), size)
        for wallet, component_id, size in expected
    ]


def test_swaps_have_signed_amounts_and_use_tokens_from_first_pool_creation(result):
    creations = [
        event(known.POOL_CREATED_EVENT, n, tokens, (50,))
        for n, tokens in enumerate([(1, 2), (3, 4)])
    ]
    swaps = [
        event(known.SWAP_EVENT, 2, (0, 0), (5, -7), contract=50),
        event(known.SWAP_EVENT, 3, (0, 0), (-(2**255), 0), contract=51, height=2),
        event(known.SWAP_EVENT, 4, (0, 0), (1,), contract=50),
    ]
    columns = "log_index block_time token0 token1 amount0 amount1"
    assert result(
        pool_swaps, columns, raw_blocks=[block(1)], raw_logs=creations + swaps
    ) == [
        (2, datetime(2024, 1, 1, 1), address(1), address(2), 5.0, -7.0),
        (3, None, None, None, -(2.0**255), 0.0),
    ]


def test_cohort_is_week_of_first_successful_transaction(result):
    # Block 167 is the last block of the first week.
    txs = [
        (1, 1, "0x1"),
        (1, 336, "0x1"),
        (2, 167, "0x1"),
        (3, 1, "0x0"),
        (3, 168, "0x1"),
        (4, 2, "0x1"),
    ]
    actual = result(
        sender_retention,
        "cohort_week weeks_later active cohort_size retention",
        raw_blocks=list(map(block, (1, 167, 168, 336))),
        raw_transactions=[
            transaction(n, height, sender=sender, status=status)
            for n, (sender, height, status) in enumerate(txs)
        ],
    )
    first_week = date(2024, 1, 1)
    second_week = date(2024, 1, 8)
    assert actual == [
        (first_week, 0, 2, 2, 1.0),
        (first_week, 2, 1, 2, 0.5),
        (second_week, 0, 1, 1, 1.0),
    ]


def test_transfers_preserve_precision_and_exclude_nfts_and_removed_logs(result):
    logs = [
        transfer(0, 1, 2, 2**256 - 1),
        transfer(1, 3, 3, 0, height=2),
        transfer(2, 1, 2, 5),
    ]
    logs += [
        logs[2] | {"removed": True},
        event(known.TRANSFER_EVENT, 3, (1, 2, 7), (5,)),
    ]
    assert result(
        token_transfers,
        "sender receiver amount block_time",
        raw_blocks=[block(1)],
        raw_logs=logs,
    ) == [
        (address(1), address(2), str(2**256 - 1), datetime(2024, 1, 1, 1)),
        (address(3), address(3), "0", None),
    ]


def test_own_gas_excludes_subcalls_and_is_never_negative(result):
    calls = [(None, 2, 100), (0, 3, 60), (1, 4, 70)]
    traces = [
        trace(index, parent, to=to, gas_used=hex(gas))
        for index, (parent, to, gas) in enumerate(calls)
    ]
    actual = result(
        top_gas_contracts_weekly,
        "rank contract own_gas calls share",
        raw_blocks=[block(1)],
        raw_traces=[*traces, trace(3, 0, to_address=None, gas_used="0xa")],
    )
    assert actual == [
        (1, address(4), 70, 1, 0.7),
        (2, address(2), 30, 1, 0.3),
        (3, address(3), 0, 1, 0.0),
    ]


def test_topic_is_indexed_only_within_address_range(result):
    min_address = 2**128
    logs = [
        log(0, topics=(7, min_address - 1, min_address, 2**160)),
        log(1, height=16, topics=(7, 0, min_address), contract=8),
        log(2, topics=(min_address,)),
        log(3, topics=None),
    ]
    actual = result(
        topic_address_index,
        "mentioned topic_position logs contracts first_block last_block",
        raw_logs=logs,
    )
    assert actual == [(address(min_address), 2, 2, 2, 1, 16)]


def test_transaction_summary_uses_logs_and_traces_from_latest_block_only(result):
    logs = [
        transfer(0, 1, 2, 3),
        transfer(0, 1, 2, 3, height=2),
        log(1, height=2),
        log(2, height=2, removed=True),
    ]
    actual = result(
        transaction_summary,
        "block_number succeeded log_count trace_count failed_calls addresses_called events",
        raw_transactions=[
            transaction(1),
            transaction(1, height=2),
            transaction(2, status="0x01"),
        ],
        raw_logs=[row | {"transaction_hash": digest(1)} for row in logs],
        raw_traces=[
            trace(0, to=7),
            trace(0, height=2),
            trace(1, 0, height=2, error="Reverted"),
        ],
    )
    assert actual == [
        (1, False, 0, 0, 0, 0, []),
        (2, True, 2, 2, 1, 1, [known.TRANSFER_EVENT]),
    ]


def test_selector_without_parseable_abi_is_unknown(result):
    inputs = [
        "0xcccccccc",
        "0xcccccccc00",
        "0xbbbbbbbb",
        "0xaaaaaaaa",
        "0xdddddddd",
        "0xcccc",
    ]
    traces = [
        trace(index, to=index, input=calldata) for index, calldata in enumerate(inputs)
    ]
    actual = result(
        unknown_selector_ranking,
        "rank selector calls contracts is_listed cumulative_share",
        raw_traces=[*traces, trace(9, input="0xeeeeeeee", type="CREATE")],
        method_fragments=[
            method_fragment("0xbbbbbbbb", "b()", "{"),
            method_fragment("0xdddddddd", "d()", abi()),
        ],
    )
    assert actual == [
        (1, "0xcccccccc", 2, 2, False, 0.5),
        (2, "0xaaaaaaaa", 1, 1, False, 0.75),
        (3, "0xbbbbbbbb", 1, 1, True, 1.0),
    ]


def test_selector_collision_is_classified_by_most_severe_conflict(result):
    conflicting_abis = [
        abi("uint8 b"),
        abi("bool b unflagged"),
        abi("bool b"),
        abi("bool a") + " ",
        "{",
    ]
    fragments = [
        method_fragment(f"0x{selector:08x}", "f()", abi_json)
        for selector, conflicting_abi in enumerate(conflicting_abis)
        for abi_json in (abi("bool a"), conflicting_abi)
    ]
    actual = result(
        selector_collisions,
        "fragment_id conflict affected_rows",
        method_fragments=fragments,
        raw_traces=[trace(0, input="0x00000002ff")],
    )
    assert [row[1:] for row in actual] == [
        ("types", 0),
        ("indexed", 0),
        ("names", 1),
        ("cosmetic", 0),
    ]


def test_transfer_event_amounts_must_sum_exactly_to_call_amount(result):
    amount = 2**200
    call = known.TRANSFER_SELECTOR + word(2) + word(amount)
    events = [(0, 2, amount - 1), (0, 2, 1), (1, 2, amount - 1), (2, 3, amount)]
    actual = result(
        transfer_call_event_mismatch,
        "token calls matching differing silent",
        raw_transactions=[
            *(transaction(n, to=9, input=call) for n in range(4)),
            transaction(4, to=9, input=call[:-1]),
        ],
        raw_logs=[
            transfer(n, 1, to, value, transaction_hash=digest(tx))
            for n, (tx, to, value) in enumerate(events)
        ],
    )
    assert actual == [(address(9), 4, 1, 1, 2)]


def test_l1_fee_check_allows_one_percent_tolerance(result):
    prices = {
        "gas_used": hex(100),
        "gas_price": "0x3",
        "l1_gas_used": hex(100),
        "l1_gas_price": "0x2",
    }
    fees = [(hex(302), "1.5"), (hex(304), "15e-1"), (hex(294), "n/a"), ("0x", "1.5")]
    txs = [
        transaction(n, l1_fee=fee, l1_fee_scalar=scalar, **prices)
        for n, (fee, scalar) in enumerate(fees)
    ]
    columns = "chain selector transactions execution_fees l1_fees l1_share mismatches"
    assert result(rollup_fee_breakdown, columns, rollup_transactions=txs) == [
        ("rollup", "", 3, 900.0, 900.0, 0.5, 1)
    ]


def test_row_is_late_only_when_delay_exceeds_one_hour(result):
    # All rows arrive exactly an hour after block 95. Two payloads are intentionally malformed.
    actual = result(
        raw_source_checks,
        "row_count repeated_rows without_block late_rows bad_payloads",
        raw_blocks=[block(94), block(95)],
        raw_logs=[
            log(0, height=95),
            log(1, height=94, data="0x1"),
            log(2, height=7, data=None),
        ],
    )
    assert actual == [(0, 0, 0, 0, 0)] * 14 + [(4, 2, 1, 1, 0), (6, 3, 1, 1, 2)]
