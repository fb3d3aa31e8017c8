"""Compare builds, incremental runs, backfills and repairs on the sample tables with a brute-force reference."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from hexloom.plans import builds, repairs, replays, targets
from tests.support.brute_force import (
    SECONDARY_CHAINS,
    MERGE_KEYS,
    PREVIOUS_RUN,
    group_rows,
    select_columns,
    unretracted_logs,
    drop_fragment_columns,
)
from tests.support.compare import assert_same_rows

DECODED_ENTITIES = ("transactions", "logs", "traces")


@pytest.mark.parametrize(
    ("job", "chain", "entity"),
    [
        (builds.decoded_transactions_build, "main", "transactions"),
        (builds.decoded_logs_build, "main", "logs"),
        (builds.decoded_traces_build, "main", "traces"),
        (builds.side_transactions_build, "side", "transactions"),
        (builds.rollup_transactions_build, "rollup", "transactions"),
        (builds.testnet_transactions_build, "testnet", "transactions"),
    ],
)
def test_full_build(spark, data_dir, plain, job, chain, entity):
    assert_same_rows(
        job(spark, data_dir), drop_fragment_columns(plain.build(chain, entity))
    )


@pytest.mark.parametrize(
    ("job", "entity"),
    [
        (builds.other_chain_logs_build, "logs"),
        (builds.other_chain_traces_build, "traces"),
    ],
)
def test_secondary_chains_full_build(spark, data_dir, plain, job, entity):
    expected = [
        {"chain": chain, **row}
        for chain in SECONDARY_CHAINS
        for row in drop_fragment_columns(plain.build(chain, entity))
    ]
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize("entity", DECODED_ENTITIES)
def test_incremental_run(spark, data_dir, plain, entity):
    expected = plain.extend(
        "main", entity, plain.build_as_of("main", entity, PREVIOUS_RUN)
    )
    assert_same_rows(
        getattr(replays, f"decoded_{entity}_incremental")(spark, data_dir),
        drop_fragment_columns(expected),
    )


@pytest.mark.parametrize("entity", DECODED_ENTITIES)
def test_backfill(spark, data_dir, plain, entity):
    expected = plain.backfill(
        entity, plain.build("main", entity, fragments_before=PREVIOUS_RUN)
    )
    assert_same_rows(
        getattr(replays, f"decoded_{entity}_backfill")(spark, data_dir),
        drop_fragment_columns(expected),
    )


def test_late_rows_repair_inserts_rows_missed_by_incremental_run(
    spark, data_dir, plain
):
    key_columns = ("block_hash", "log_index", "removed")
    existing = group_rows(
        plain.extend("main", "logs", plain.build_as_of("main", "logs", PREVIOUS_RUN)),
        *key_columns,
    )
    missing = [
        row
        for key, rows in group_rows(plain.build("main", "logs"), *key_columns).items()
        if key not in existing
        for row in rows
    ]
    assert_same_rows(
        repairs.late_rows_repair(spark, data_dir), drop_fragment_columns(missing)
    )


def _router_multicalls(plain) -> list[dict]:
    multicall_key = ("0xdf00cf3f6c1dd9bf78f63acd135ccba3934a26dc", "multicall(bytes[])")
    calls = group_rows(
        plain.build("main", "transactions"), "to_address", "hashable_signature"
    ).get(multicall_key, [])
    recent_calls = [row for row in calls if row["block_number"] > 16_000_000]
    return sorted(
        recent_calls, key=lambda row: (row["transaction_hash"], row["block_hash"])
    )[:100]


def test_contract_calls_model(spark, data_dir, plain):
    columns = (
        "block_number",
        "block_hash",
        "transaction_hash",
        "from_address",
        "to_address",
        "value",
        "decoded_input",
    )
    assert_same_rows(
        builds.contract_calls_model(spark, data_dir),
        [select_columns(row, *columns) for row in _router_multicalls(plain)],
    )


def test_daily_method_usage_sql_model(spark, data_dir, plain):
    block_dates = {
        row["block_hash"]: row["timestamp"].date()
        for row in plain.build("main", "blocks")
    }
    calls = [
        row | {"day": block_dates[row["block_hash"]], "selector": row["input"][:10]}
        for versions in group_rows(
            plain.build("main", "transactions"), "transaction_hash"
        ).values()
        for row in max(group_rows(versions, "block_number", "block_hash").items())[1]
        if row["block_hash"] in block_dates
        and row["to_address"]
        and len(row["input"] or "") >= 10
    ]
    expected = []
    for (day, selector), rows in group_rows(calls, "day", "selector").items():
        decoded = [row for row in rows if row["is_decoded"]]
        expected.append(
            {
                "day": day,
                "selector": selector,
                "signature": min(
                    {row["hashable_signature"] for row in decoded} - {None},
                    default=None,
                ),
                "calls": len(group_rows(rows, "transaction_hash")),
                "decoded": len(group_rows(decoded, "transaction_hash")),
                "senders": len(group_rows(rows, "from_address")),
            }
        )
    assert_same_rows(builds.daily_method_usage(spark, data_dir), expected)


def test_log_numbers(spark, data_dir, plain):
    def hex_to_decimal(digits: str) -> str | None:
        return format(Decimal(int(digits, 16)), "f") if digits else None

    expected = [
        select_columns(row, "block_hash", "address")
        | {
            "log_index": int(row["log_index"], 16),
            "topic_numbers": [
                hex_to_decimal(topic) for topic in json.loads(row["topics"] or "[]")[1:]
            ],
            "word_numbers": [
                hex_to_decimal(digits[start : start + 64])
                for start in range(0, len(digits), 64)
            ],
            "data_number": hex_to_decimal(digits),
        }
        for row in unretracted_logs(plain.table("raw_logs"))
        for digits in [(row["data"] or "")[2:]]
    ]
    assert_same_rows(builds.sql_log_numbers(spark, data_dir), expected)


def test_full_refresh_drift(spark, data_dir, plain):
    templates = {
        "blocks": "{block_hash}",
        "transactions": "{transaction_hash}",
        "traces": "{trace_hash}",
    }
    expected = []
    for entity in MERGE_KEYS:
        incremental, template = plain.extend(
            "main", entity, plain.build_as_of("main", entity, PREVIOUS_RUN)
        ), templates.get(entity)
        keyed_tables = (
            [
                row
                | {
                    "item": (template or "{log_index:.0f}/{removed}")
                    .format(**row)
                    .lower()
                }
                for row in drop_fragment_columns(rows)
            ]
            for rows in (incremental, plain.build("main", entity))
        )
        production, development = (
            group_rows(rows, "block_hash", "item") for rows in keyed_tables
        )
        for key in production.keys() | development.keys():
            old, new = production.get(key, []), development.get(key, [])
            if any(old.count(row) != new.count(row) for row in old + new):
                change = "changed" if old and new else "added" if new else "dropped"
                row = {
                    "model": entity,
                    "block_hash": key[0],
                    "item": key[1],
                    "change": change,
                }
                for target, rows in (("production", old), ("development", new)):
                    row[f"{target}_rows"] = len(rows)
                    row[f"{target}_decoded"] = sum(
                        record.get("is_decoded", False) for record in rows
                    )
                expected.append(row)
    assert_same_rows(targets.full_refresh_drift(spark, data_dir), expected)


def test_all_chain_transactions_aligns_schemas(spark, data_dir, plain):
    actual_df = builds.all_chain_transactions(spark, data_dir)
    expected = []
    for chain in ("main", *SECONDARY_CHAINS):
        for row in drop_fragment_columns(plain.build(chain, "transactions")):
            row.setdefault(
                "max_priority_fee_per_gas", row.pop("max_priority_fee", None)
            )
            expected.append(
                dict.fromkeys(actual_df.columns)
                | row
                | {
                    "chain": chain,
                    "transaction_index": Decimal(row["transaction_index"]),
                }
            )
    assert_same_rows(actual_df, expected)
    assert all("/chain=" in file for file in actual_df.inputFiles())


def _table_stats(chain: str, model: str, rows: list[dict]) -> dict:
    max_block_number = max((int(row["block_number"]) for row in rows), default=None)
    return {
        "chain": chain,
        "model": model,
        "row_count": len(rows),
        "max_block_number": max_block_number,
    }


def _decoded_count(rows: list[dict]) -> int:
    return sum(row["is_decoded"] for row in rows)


def test_run_all_models_reports_seventeen_tables(spark, data_dir, plain):
    tables = {
        (chain, entity): plain.build(chain, entity)
        for chain in ("main", *SECONDARY_CHAINS)
        for entity in MERGE_KEYS
    }
    tables["main", "contract_calls"] = _router_multicalls(plain)
    expected = [
        _table_stats(chain, model, rows)
        | {"decoded_count": None if model == "blocks" else _decoded_count(rows)}
        for (chain, model), rows in tables.items()
    ]
    assert_same_rows(builds.run_all_models(spark, data_dir), expected)


def test_secondary_chains_backfill(spark, data_dir, plain):
    expected = []
    for chain in SECONDARY_CHAINS:
        for entity in DECODED_ENTITIES:
            before = plain.build(chain, entity, fragments_before=PREVIOUS_RUN)
            after = plain.backfill(entity, before)
            signatures = {
                row["hashable_signature"] for row in after if row["is_decoded"]
            } - {None}
            stats = {
                "decoded_before": _decoded_count(before),
                "decoded_after": _decoded_count(after),
            }
            expected.append(
                {
                    "chain": chain,
                    "model": entity,
                    "row_count": len(after),
                    "signatures_after": len(signatures),
                    **stats,
                }
            )
    assert_same_rows(replays.other_chains_backfill(spark, data_dir), expected)


def test_restarted_schedule_matches_uninterrupted_schedule(spark, data_dir, plain):
    expected = []
    for chain in SECONDARY_CHAINS:
        for entity in MERGE_KEYS:
            snapshots = [[], plain.build_as_of(chain, entity, datetime(2024, 1, 22))]
            for cutoff in (PREVIOUS_RUN, None):
                snapshots.append(plain.extend(chain, entity, snapshots[-1], cutoff))
            for run in (1, 2, 3):
                expected.append(
                    _table_stats(chain, entity, snapshots[run])
                    | {
                        "run": run,
                        "rows_added": len(snapshots[run]) - len(snapshots[run - 1]),
                    }
                )
    assert_same_rows(replays.scheduled_runs_with_restart(spark, data_dir), expected)
