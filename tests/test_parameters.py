"""Test parameter rows and decoding reports against brute-force results on the sample tables."""

import json
import re
from datetime import UTC, datetime

import pytest

from hexloom.audits import decoding
from hexloom.parameters import calls, catalogue, events, typed_tables
from hexloom.sources.tables import Table
from tests.support import plain_abi
from tests.support.brute_force import (
    distinct,
    fragment_id,
    group_rows,
    latest_transaction_versions,
    nulls_last,
    select_columns,
    sha256,
    unretracted_logs,
)
from tests.support.compare import assert_same_rows


def _value_columns(value) -> dict:
    return {
        "text_value": value if isinstance(value, str) else None,
        "number_value": value if isinstance(value, float) else None,
    }


def _call_parameters(reference_lake, kinds: set[str], side: str = "inputs"):
    """Yield (metadata columns, value) for each parameter of the given kinds, per trace and parseable ABI."""
    abis = reference_lake.readable_abis("method")
    for trace in distinct(reference_lake.table("raw_traces")):
        if side == "outputs" and (
            trace["error"] is not None or not (trace["output"] or "").startswith("0x")
        ):
            continue
        for abi in abis.get(fragment_id(trace), ()):
            entries = json.loads(abi).get(side) or []
            values = plain_abi.decode_parameters(
                entries,
                trace["input"][10:] if side == "inputs" else trace["output"][2:],
            )
            for position, (entry, value) in enumerate(
                zip(entries, values, strict=True), start=1
            ):
                if plain_abi.parse_type(entry["type"]).kind in kinds:
                    metadata = {
                        "abi_hash": sha256(abi),
                        "position": position,
                        **select_columns(entry, "name", "type"),
                    }
                    yield select_columns(
                        trace, "trace_hash", "block_hash"
                    ) | metadata | {"ok": value is not None}, value


@pytest.mark.parametrize(
    ("job", "kinds", "side", "left_out"),
    [
        (calls.abi_word_params, {"word"}, "inputs", None),
        (calls.abi_text_params, {"text"}, "inputs", "number_value"),
        (calls.trace_return_values, {"word", "text"}, "outputs", "name"),
    ],
)
def test_scalar_parameters(spark, data_dir, plain, job, kinds, side, left_out):
    expected = [
        row | _value_columns(value)
        for row, value in _call_parameters(plain, kinds, side)
    ]
    assert_same_rows(
        job(spark, data_dir),
        [select_columns(row, *(row.keys() - {left_out})) for row in expected],
    )


@pytest.mark.parametrize(
    ("job", "kind", "place"),
    [
        (calls.abi_array_params, "array", "element"),
        (calls.abi_tuple_params, "tuple", "member"),
        (calls.abi_nested_params, "nested", "path"),
    ],
)
def test_leaves_of_composite_parameters(spark, data_dir, plain, job, kind, place):
    expected = [
        row
        | _value_columns(leaf)
        | {place: path if kind == "nested" else int(path or 0)}
        for row, value in _call_parameters(plain, {kind})
        for path, leaf in list(plain_abi.leaves(value)) or [("", None)]
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_fragment_layout(spark, data_dir, plain):
    expected = []
    for name in ("method", "event"):
        for key, abis in plain.readable_abis(name).items():
            for abi in abis:
                offset = 0
                for position, entry in enumerate(plain_abi.inputs_of(abi), start=1):
                    parsed = plain_abi.parse_type(entry["type"])
                    layout = {
                        "position": position,
                        "kind": parsed.kind,
                        "head_start": offset,
                        "head_words": parsed.words,
                    }
                    metadata = {
                        field: entry.get(field) for field in ("name", "type", "indexed")
                    }
                    expected.append(
                        {
                            "catalogue": name,
                            "fragment_id": key,
                            "abi_hash": sha256(abi),
                            **metadata,
                            **layout,
                        }
                    )
                    offset += parsed.words
    assert_same_rows(catalogue.abi_fragment_layout(spark, data_dir), expected)


def test_event_parameters(spark, data_dir, plain):
    abis, expected = plain.readable_abis("event"), []
    for log in distinct(plain.table("raw_logs")):
        log_key = select_columns(log, "block_hash", "removed") | {
            "log_index": int(log["log_index"], 16)
        }
        for abi in abis.get(fragment_id(log), ()):
            entries = plain_abi.inputs_of(abi)
            values = plain_abi.decode_event_parameters(
                entries, log["data"], json.loads(log["topics"])
            )
            for position, (entry, (source, value)) in enumerate(
                zip(entries, values, strict=True), start=1
            ):
                metadata = {
                    "abi_hash": sha256(abi),
                    "position": position,
                    "source": source,
                    **select_columns(entry, "name", "type"),
                }
                expected.append(
                    log_key
                    | metadata
                    | _value_columns(value)
                    | {"ok": value is not None}
                )
    assert_same_rows(events.abi_event_params(spark, data_dir), expected)


def test_multicall_inner_calls(spark, data_dir, plain):
    fragments = plain.fragments("method")

    def flatten_calls(transaction_hash: str, calldata: str, path: tuple[int, ...]):
        if not calldata.startswith("0x20f5e7fb") or len(path) == 32:
            return
        for position, inner_calldata in enumerate(
            plain_abi.read(calldata[10:], "bytes[]") or [], start=1
        ):
            selector = inner_calldata[:10] if len(inner_calldata) >= 10 else None
            signature = min(
                (row["hashable_signature"] for row in fragments.get(selector, [])),
                key=nulls_last,
                default=None,
            )
            call_location = {
                "transaction_hash": transaction_hash,
                "path": ".".join(map(str, (*path, position))),
                "depth": len(path) + 1,
            }
            yield call_location | {
                "selector": selector,
                "hashable_signature": signature,
                "input": inner_calldata,
            }
            yield from flatten_calls(
                transaction_hash, inner_calldata, (*path, position)
            )

    successful_txs = [
        row
        for row in latest_transaction_versions(plain.table("raw_transactions"))
        if row["status"] == "0x1"
    ]
    expected = [
        call
        for row in successful_txs
        for call in flatten_calls(row["transaction_hash"], row["input"] or "", ())
    ]
    assert_same_rows(calls.multicall_inner_calls(spark, data_dir), expected)


def test_best_fragment_per_log(spark, data_dir, plain):
    def matches_topic_count(row: dict) -> bool:
        indexed_count = sum(
            entry.get("indexed") is True
            for entry in plain_abi.inputs_of(row["fragment"]["abi"])
        )
        return indexed_count == len(json.loads(row["topics"])) - 1

    def rank_key(row: dict) -> tuple:
        return (
            not matches_topic_count(row),
            row["fragment"]["arrived_at"],
            row["fragment"]["abi"],
            nulls_last(row["hashable_signature"]),
        )

    expected = []
    for rows in group_rows(
        plain.decode("logs", unretracted_logs(plain.table("raw_logs"))),
        "block_hash",
        "log_index",
    ).values():
        candidates = [row for row in rows if row["is_decoded"]]
        fragment_columns = dict.fromkeys(
            ["hashable_signature", "decoded_result", "abi_hash", "flags_fit"]
        )
        if candidates:
            best = min(candidates, key=rank_key)
            fragment_columns = select_columns(
                best, "hashable_signature", "decoded_result"
            ) | {
                "abi_hash": sha256(best["fragment"]["abi"]),
                "flags_fit": matches_topic_count(best),
            }
        log = select_columns(rows[0], "block_hash", "transaction_hash") | {
            "log_index": int(rows[0]["log_index"], 16)
        }
        expected.append(log | fragment_columns | {"candidates": len(candidates)})
    assert_same_rows(events.best_fragment_per_log(spark, data_dir), expected)


def test_typed_event_tables(spark, data_dir, plain, tmp_path):
    decoded = [
        row | {"event_id": fragment_id(row), "abi": row["fragment"]["abi"]}
        for row in plain.decode("logs", unretracted_logs(plain.table("raw_logs")))
        if row["is_decoded"]
    ]
    logs = distinct(
        select_columns(
            row,
            "event_id",
            "abi",
            "block_hash",
            "log_index",
            "address",
            "topics",
            "data",
        )
        for row in decoded
    )
    top_events = sorted(
        group_rows(logs, "event_id", "abi").items(),
        key=lambda item: (-len(item[1]), item[0][0], sha256(item[0][1])),
    )[:10]
    summary_df = typed_tables.typed_event_tables(spark, data_dir, str(tmp_path))
    expected = []
    for (event_id, abi), rows in top_events:
        entries = plain_abi.inputs_of(abi)
        columns = [
            f"p{i}_{re.sub('[^A-Za-z0-9]', '', entry['name']).lower()}"
            for i, entry in enumerate(entries, start=1)
        ]
        counts = {
            "row_count": len(rows),
            "contracts": len({row["address"] for row in rows}),
        }
        expected.append(
            {
                "event_id": event_id,
                "abi_hash": sha256(abi),
                "parameter_columns": columns,
                **counts,
            }
        )

        stored_rows = (
            Table(spark, f"{tmp_path}/events/{event_id}_{sha256(abi)}").read().collect()
        )
        by_log = {(row.block_hash, hex(row.log_index)): row for row in stored_rows}
        for row in rows:
            values = plain_abi.decode_event_parameters(
                entries, row["data"], json.loads(row["topics"])
            )
            for column, entry, (_, value) in zip(columns, entries, values, strict=True):
                actual = by_log[row["block_hash"], row["log_index"]][column]
                if isinstance(value, list):
                    assert json.loads(actual) == value
                else:
                    assert actual == (
                        float(value)
                        if "int" in entry["type"]
                        else value == "True" if entry["type"] == "bool" else value
                    )
    assert_same_rows(summary_df, expected)


def test_decode_failure_report(spark, data_dir, plain):
    def classify_outcome(row: dict) -> str:
        fragment = row["fragment"]
        if row["is_decoded"]:
            return "decoded"
        if fragment["abi"] is None:
            return "null_abi" if "arrived_at" in fragment else "no_fragment"
        return (
            "bad_abi"
            if plain_abi.inputs_of(fragment["abi"]) is None
            else "bad_parameter"
        )

    classified = [
        {
            "model": model,
            "signature": row["hashable_signature"] or "",
            "outcome": classify_outcome(row),
            "block": int(row["block_number"]),
        }
        for model in ("transactions", "logs", "traces")
        for row in plain.build("main", model)
    ]
    expected = [
        select_columns(rows[0], "model", "signature", "outcome")
        | {
            "row_count": len(rows),
            "first_block": min(row["block"] for row in rows),
            "last_block": max(row["block"] for row in rows),
        }
        for rows in group_rows(classified, "model", "signature", "outcome").values()
    ]
    assert_same_rows(decoding.decode_failure_report(spark, data_dir), expected)


def test_decode_coverage_daily(spark, data_dir, plain):
    day_by_block = {
        row["block_hash"]: datetime.fromtimestamp(int(row["timestamp"], 16), UTC).date()
        for row in plain.table("raw_blocks")
    }
    keys_by_model = {
        "transactions": ["transaction_hash"],
        "logs": ["log_index", "removed"],
        "traces": ["trace_hash"],
    }
    items = [
        {
            "model": model,
            "day": day_by_block[key[0]],
            "with_abi": any(row["fragment"]["abi"] is not None for row in rows),
            "decoded": any(row["is_decoded"] for row in rows),
        }
        for model, key_columns in keys_by_model.items()
        for key, rows in group_rows(
            plain.build("main", model), "block_hash", *key_columns
        ).items()
        if key[0] in day_by_block and rows[0].get("input", "") not in (None, "0x")
    ]
    expected = []
    for (model, day), rows in group_rows(items, "model", "day").items():
        counts = {
            name: sum(row[name] for row in rows) for name in ("with_abi", "decoded")
        }
        expected.append(
            {
                "model": model,
                "day": day,
                "items": len(rows),
                "coverage": counts["decoded"] / len(rows),
                **counts,
            }
        )
    assert_same_rows(decoding.decode_coverage_daily(spark, data_dir), expected)
