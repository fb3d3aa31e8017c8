"""Tests for the ML models: accuracy on held-out data and behavior on small synthetic datasets."""

import math
import statistics
from collections import Counter

import numpy
import pandas
import pytest

from hexloom import known
from hexloom.learning.outliers import suspicious_contract_scores
from hexloom.learning.selectors import unknown_selector_types
from hexloom.learning.transactions import failure_risk_model, gas_used_model
from hexloom.learning.wallets import wallet_segments
from tests.support import made_up, plain_abi
from tests.support.brute_force import (
    PREVIOUS_RUN,
    fragment_id,
    group_rows,
    latest_transaction_versions,
)
from tests.support.made_up import LATE, abi, address, digest, trace, transaction
from tests.support.plain_abi import word


def _split_by_arrival(plain, predicate) -> tuple[list[dict], list[dict]]:
    rows = [
        row
        for row in latest_transaction_versions(plain.table("raw_transactions"))
        if predicate(row)
    ]
    return (
        [row for row in rows if row["arrived_at"] < PREVIOUS_RUN],
        [row for row in rows if row["arrived_at"] >= PREVIOUS_RUN],
    )


def test_gas_model_outperforms_median_baseline(spark, data_dir, plain):
    train_rows, test_rows = _split_by_arrival(
        plain,
        lambda row: row["status"] == "0x1" and (row["gas_used"] or "").strip("0x"),
    )
    predictions = gas_used_model(spark, data_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (row["transaction_hash"], int(row["gas_used"], 16)) for row in test_rows
    )
    median = statistics.median(int(row["gas_used"], 16) for row in train_rows)
    error = statistics.mean(
        abs(math.log(row.predicted_gas / row.gas_used)) for row in predictions
    )
    assert error <= 0.6 * statistics.mean(
        abs(math.log(median / row.gas_used)) for row in predictions
    )


def test_failure_risk_is_calibrated_and_ranks_failures_higher(spark, data_dir, plain):
    train_rows, test_rows = _split_by_arrival(
        plain, lambda row: row["status"] in ("0x0", "0x1")
    )
    predictions = failure_risk_model(spark, data_dir).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (row["transaction_hash"], row["status"] == "0x0") for row in test_rows
    )
    risks = pandas.Series([row.risk for row in predictions])
    failed = numpy.array([row.failed for row in predictions])
    assert risks.between(0, 1).all()
    assert (
        0.5
        <= risks.mean() / statistics.mean(row["status"] == "0x0" for row in train_rows)
        <= 2
    )
    roc_auc = (risks.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert roc_auc >= 0.65


def test_gas_and_risk_models_handle_null_fields_without_training_data(spark, tmp_path):
    lake = made_up.write_lake(
        tmp_path,
        raw_transactions=[
            transaction(1, input=None, to_address=None, gas_used="0x5", arrived_at=LATE)
        ],
    )
    assert tuple(gas_used_model(spark, lake).first()) == (
        digest(1),
        5,
        pytest.approx(21_000),
    )
    assert tuple(failure_risk_model(spark, lake).first()) == (
        digest(1),
        False,
        pytest.approx(0.5),
    )


def test_wallet_segments_explain_most_of_the_variance(spark, data_dir, plain):
    expected = {}
    for (wallet,), rows in group_rows(
        latest_transaction_versions(plain.table("raw_transactions")), "from_address"
    ).items():
        type_flags = [
            (
                row["input"] == "0x",
                fragment_id(row) == known.TRANSFER_SELECTOR,
                row["to_address"] == known.ROUTER,
            )
            for row in rows
        ]
        if len(rows) >= 3:
            expected[wallet] = (
                len(rows),
                *(sum(flags) / len(rows) for flags in zip(*type_flags, strict=True)),
            )
    actual = wallet_segments(spark, data_dir).collect()
    assert {row.wallet: row[1:5] for row in actual} == expected
    assert len({row[2:] for row in actual}) == len({row[2:5] for row in actual})
    features = numpy.array([row[2:5] for row in actual])
    segments = numpy.array([row.segment for row in actual])
    assert set(segments) <= set(range(5))
    within_cluster_sse = sum(
        features[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in set(segments)
    )
    assert within_cluster_sse <= 0.45 * features.var(axis=0).sum() * len(actual)


def test_predicts_most_parameter_types_of_held_out_abis(spark, plain, tmp_path):
    call_counts = Counter(map(fragment_id, plain.table("raw_traces")))
    abi_by_selector = {
        selector: abis.pop()
        for selector, abis in sorted(plain.readable_abis("method").items())
        if len(abis) == 1 and call_counts[selector]
    }
    held_out = {
        selector: [entry["type"] for entry in plain_abi.inputs_of(abi_json)]
        for selector, abi_json in list(abi_by_selector.items())[::3]
    }
    fragments = [
        row
        for row in plain.table("method_fragments")
        if row["method_id"] not in held_out
    ]
    lake = made_up.write_lake(
        tmp_path, raw_traces=plain.table("raw_traces"), method_fragments=fragments
    )
    predictions = {
        row.selector: row.proposed_types
        for row in unknown_selector_types(spark, lake).collect()
    }
    assert set(predictions) & set(abi_by_selector) == set(held_out)

    correct_count = sum(
        predicted == label
        for selector in held_out
        for predicted, label in zip(
            predictions[selector], held_out[selector], strict=False
        )
    )
    label_counts = Counter(label for types in held_out.values() for label in types)
    assert correct_count >= 0.65 * label_counts.total() and correct_count >= 1.5 * max(
        label_counts.values()
    )


def test_synthetic_exploit_gets_highest_score(spark, tmp_path):
    call = {"input": "0x0000000a"}
    normal_traces = [trace(0, of=10 + n, to=100 + n % 40, **call) for n in range(200)]
    # Synthetic reentrancy attack: contract 7 is re-entered repeatedly and pays out each time.
    attack_traces = [
        (
            trace(n, parent=n - 1 if n else None, sender=7, to=8, value="0x64")
            if n % 2
            else trace(n, parent=n - 1 if n else None, sender=8, to=7, **call)
        )
        for n in range(12)
    ]
    fragments = [made_up.method_fragment(call["input"], "f()", abi())]
    lake = made_up.write_lake(
        tmp_path,
        raw_traces=[
            *normal_traces,
            *attack_traces,
            *attack_traces,
            trace(0, of=2, to_address=None),
        ],
        method_fragments=fragments,
    )
    top_row, *other_rows = sorted(
        suspicious_contract_scores(spark, lake).collect(), key=lambda row: -row.score
    )
    assert (top_row.contract, top_row.calls, top_row.reentry_share) == (
        address(7),
        6,
        5 / 11,
    )
    assert top_row.reasons == ["drained_share", "mean_depth", "reentry_share"]
    assert (other_rows[0].contract, other_rows[0].calls) == (address(8), 0)
    assert top_row.score > other_rows[0].score and {
        row.score for row in other_rows[1:]
    } == {0}


def test_scores_every_contract_without_flagging_forks_or_reverted_calls(
    spark, tmp_path
):
    transfer_call = {"to": 9, "input": known.TRANSFER_SELECTOR}
    # Token 9 is benign; nine of its ten transfers in an orphaned block are re-mined.
    traces = [
        trace(0, of=n, fork=fork, **transfer_call)
        for fork in (0, 1)
        for n in range(9 + fork)
    ]
    logs = [
        made_up.transfer(n, 1, 2, 5, fork=fork)
        for fork in (0, 1)
        for n in range(9 + fork)
    ]
    logs += [made_up.transfer(n, 1, 2, 5, fork=1, removed=True) for n in range(10)]
    # Contract 20 sends value and tokens inside a failed call. Contract 30 is created, is funded and self-destructs.
    traces += [
        trace(0, of=20, to=20, input="0xaa", error="failed"),
        trace(1, 0, of=20, sender=20, value="0x64"),
    ]
    traces += [
        trace(2, 0, of=20, sender=20, **transfer_call),
        trace(0, of=30, to=30, type="CREATE", input=None),
    ]
    traces += [
        trace(0, of=31, to=30, value="0x1"),
        trace(1, 0, of=31, sender=30, type="SELFDESTRUCT", value="0x4"),
    ]
    lake = made_up.write_lake(
        tmp_path, raw_traces=traces, raw_logs=logs, event_fragments=made_up.KNOWN_EVENTS
    )
    columns = (
        "contract",
        "calls",
        "silent_transfer_share",
        "drained_share",
        "self_destructs",
    )
    actual = sorted(
        map(tuple, suspicious_contract_scores(spark, lake).select(*columns).collect())
    )
    assert actual == [
        (address(9), 10, 0, 0, 0),
        (address(20), 0, 0, 0, 0),
        (address(30), 0, 0, 0.75, 1),
    ]


def test_predicts_rare_types_and_counts_payloads_of_all_widths(spark, tmp_path):
    labeled_payloads = [
        (f"uint8[{size}][]", word(32) + word(0))
        for size in range(1, 121)
        for _ in range(9)
    ]
    labeled_payloads += [("int256", word(-5))] * 8 + [
        ("(bool[2],bool)[2]", word(1) * 6)
    ]
    calls = [f"0x{n:08x}{payload}" for n, (_, payload) in enumerate(labeled_payloads)]
    calls += [
        f"0xffffffff{word(-5 - n)}{word(1) * bool_count}"
        for n, bool_count in enumerate([0, 1, 1, 2])
    ]
    lake = made_up.write_lake(
        tmp_path,
        method_fragments=[
            made_up.method_fragment(f"0x{n:08x}", "f", abi(abi_type))
            for n, (abi_type, _) in enumerate(labeled_payloads)
        ],
        raw_traces=[
            trace(0, of=n, input=call) for n, call in enumerate([*calls, "0xeeeeeeee"])
        ],
    )
    result_df = unknown_selector_types(spark, lake).select(
        "selector", "payloads", "width_share", "proposed_types"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("0xeeeeeeee", 1, 1, []),
        ("0xffffffff", 4, 0.5, ["int256", "bool"]),
    ]
