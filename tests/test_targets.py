"""Tests for configurable table names, catalog publishing, and drift between development and production targets."""

from pathlib import Path

import pytest

from hexloom import cli
from hexloom.plans import targets
from hexloom.plans.builds import build_tables
from hexloom.plans.models import Warehouse
from hexloom.plans.replays import table_backlog
from hexloom.plans.targets import (
    canonical_json,
    full_refresh_drift,
    replay_published_runs,
)
from hexloom.sources.lake import Lake
from hexloom.sources.registry import ENTITIES, find_model
from hexloom.sources.settings import Settings, SettingsError
from hexloom.sources.tables import Table
from tests.support.made_up import (
    KNOWN_EVENTS,
    LATE,
    abi,
    block,
    append_raw_file,
    digest,
    log,
    method_fragment,
    trace,
    transaction,
    transfer,
    write_lake,
)

CALL = "0x0000000a"
NAME_OVERRIDES_TOML = """
[fragments]
database = "abis"
tables = { method = "functions" }

[chains.side]
raw_database = "node"
raw_tables = { traces = "calls" }
decoded_database = "mart"
decoded_tables = { traces = "named_calls" }
"""


def _write_settings_file(directory: Path, text: str) -> str:
    (directory / "names.toml").write_text(text)
    return str(directory / "names.toml")


def _read_version_files(root: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root.rglob("*.json")}


@pytest.mark.parametrize(
    "text",
    [
        "[chains.moon]",
        "[chains.side]\nobjects = 'xml'",
        "[chains.side]\nbuckets = { logs = 8 }",
        "[chains.side]\ndecoded_database = 'a'\nbuckets = { logs = 0 }",
        "[chains.side]\nraw_databse = 'a'",
        "[chains.side]\nraw_tables = { receipts = 'a' }",
        "[fragments]\ndatabase = 'a; DROP'",
        "[chains.side]\ndecoded_database = 'a'\n[chains.main]\ndecoded_database = 'a'",
    ],
)
def test_invalid_settings_are_rejected(tmp_path, text):
    with pytest.raises(SettingsError):
        Settings.load(_write_settings_file(tmp_path, text))


def test_run_uses_table_name_overrides_and_publishes_to_other_sessions(spark, tmp_path):
    def append_to_table(table_name: str, source: str, rows: list[dict]) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table_name.partition('.')[0]}")
        batch_dir = tmp_path / f"delivery {len(list(tmp_path.iterdir()))}"
        Lake(spark, write_lake(batch_dir, **{source: rows})).table(
            source
        ).write.saveAsTable(table_name, mode="append")

    catalog_args = [
        "--catalog",
        "--data",
        "default",
        "--settings",
        _write_settings_file(tmp_path, NAME_OVERRIDES_TOML),
    ]
    run_args = [
        "run",
        *catalog_args,
        "--out",
        str(tmp_path / "a b,c"),
        "--chains",
        "side",
        "--models",
        "traces",
    ]
    reader = spark.newSession()

    def read_published_rows() -> list[tuple]:
        return sorted(
            map(
                tuple,
                reader.sql(
                    "SELECT block_number, decoded_input FROM mart.named_calls"
                ).collect(),
            )
        )

    append_to_table("abis.functions", "method_fragments", [])
    append_to_table("node.calls", "raw_traces", [])
    assert (cli.main(run_args), read_published_rows()) == (0, [])
    empty_table_dtypes = reader.table("mart.named_calls").dtypes

    append_to_table(
        "node.calls",
        "raw_traces",
        [trace(0, input=CALL), trace(0, of=2, height=999_999)],
    )
    assert (cli.main([*run_args, "--load-if-empty"]), read_published_rows()) == (
        0,
        [(1, None), (999_999, None)],
    )
    assert reader.table("mart.named_calls").dtypes == empty_table_dtypes

    append_to_table(
        "abis.functions", "method_fragments", [method_fragment(CALL, "f()", abi())]
    )
    assert (cli.main([*run_args, "--backfill"]), read_published_rows()) == (
        0,
        [(1, "{}"), (999_999, None)],
    )

    # The hex value is deliberately malformed so that the full refresh fails.
    append_to_table("node.calls", "raw_traces", [trace(0, of=3, value="0xoops")])
    assert (cli.main([*run_args, "--full-refresh"]), read_published_rows()) == (
        1,
        [(1, "{}"), (999_999, None)],
    )


def test_second_session_sees_full_incremental_and_backfill_runs(spark, tmp_path):
    traces = [
        trace(0, input=CALL, chain="side"),
        trace(0, of=2, height=4, input=CALL, chain="side", arrived_at=LATE),
    ]
    lake_path = write_lake(
        tmp_path,
        other_traces=traces,
        method_fragments=[method_fragment(CALL, "f()", abi(), LATE)],
    )
    warehouse = Warehouse(
        spark, settings=Settings.for_chain("side", decoded_database="replayed")
    )
    runs_df = (
        replay_published_runs(Lake(spark, lake_path), warehouse)
        .filter("row_count > 0")
        .drop("chain", "model")
    )
    assert runs_df.orderBy("decoded_count").collect() == [
        ("full", "replayed.decoded_traces", 1, 0, 1),
        ("incremental", "replayed.decoded_traces", 2, 1, 4),
        ("backfill", "replayed.decoded_traces", 2, 2, 4),
    ]


def test_streams_and_jobs_support_any_chain_and_catalog_sources(spark, tmp_path):
    logs = [transfer(0, 0, 1, 5, chain="side"), transfer(0, 0, 1, 7, chain="rollup")]
    logs.append(log(0, chain="rollup", removed=True))
    lake = Lake(
        spark, write_lake(tmp_path, other_logs=logs, event_fragments=KNOWN_EVENTS)
    )
    spark.sql("CREATE DATABASE feeds")
    for table_name in ("other_logs", "event_fragments"):
        lake.table(table_name).write.saveAsTable(f"feeds.{table_name}")
    toml = "[chains.side]\ndecoded_database = 'live_side'\n[chains.rollup]\ndecoded_database = 'live_rollup'"
    args = [
        "--catalog",
        "--data",
        "feeds",
        "--out",
        str(tmp_path),
        "--settings",
        _write_settings_file(tmp_path, toml),
    ]

    assert cli.main(["stream", "logs", *args, "--chains", "side", "rollup"]) == 0
    assert [
        spark.table(f"live_{chain}.decoded_logs").count()
        for chain in ("side", "rollup")
    ] == [1, 0]
    assert cli.main(["job", "token_balances", *args, "--chain", "side"]) == 0
    assert (
        Table(spark, f"{tmp_path}/jobs/token_balances-side/result")
        .read()
        .first()
        .balance
        == "5"
    )


def test_canonical_json_ignores_formatting_differences(spark):
    json_strings = [
        '{"a":[7.0,1.0E22],"b":"1"}',
        '{ "b": "\\u0031", "a": [7, 10000000000000000000000] }',
    ]
    json_strings += [
        '{"a":[7.0,1.0E22],"b":1}',
        '{"a":[7.0,1.0E22],"b":"1.0"}',
        '{"a":[1.0E22,7.0],"b":"1"}',
    ]
    normalized = (
        spark.createDataFrame(zip(json_strings), "text string")
        .selectExpr(canonical_json("text"))
        .collect()
    )
    assert normalized[0] == normalized[1] and len(set(normalized)) == 4


def test_drift_and_backlog_do_not_modify_production(spark, tmp_path):
    raw_tables = {
        "raw_blocks": [block(1), block(2)],
        "raw_transactions": [transaction(1, input=CALL, arrived_at=LATE)],
    }
    old_lake_path = write_lake(tmp_path / "old", raw_logs=[log(12)], **raw_tables)
    prod_dir = tmp_path / "production"
    build_tables(Lake(spark, old_lake_path), ["main"], list(ENTITIES), str(prod_dir))
    fragments = [method_fragment(CALL, "f()", abi())]
    new_lake_path = write_lake(
        tmp_path / "new",
        raw_traces=[trace(0)],
        method_fragments=fragments,
        **raw_tables,
    )
    append_raw_file(tmp_path / "new", "raw_blocks", [block(2)])
    versions_before = _read_version_files(prod_dir)

    drift_df = full_refresh_drift(
        spark, new_lake_path, str(prod_dir), str(tmp_path / "development")
    ).drop("block_hash")
    assert sorted(map(tuple, drift_df.collect())) == [
        ("blocks", digest(32), "changed", 1, 2, 0, 0),
        ("logs", "12/false", "dropped", 1, 0, 0, 0),
        ("traces", digest(10**6), "added", 0, 1, 0, 0),
        ("transactions", digest(1), "changed", 1, 1, 0, 1),
    ]
    assert (
        table_backlog(spark, new_lake_path, str(prod_dir))
        .filter("late_rows > 0")
        .first()
        .model
        == "traces"
    )
    with pytest.raises(ValueError, match="apart from production"):
        full_refresh_drift(spark, new_lake_path, str(prod_dir), f"file://{prod_dir}/")
    assert _read_version_files(prod_dir) == versions_before
    assert (
        Warehouse(spark, str(prod_dir)).table(find_model("main", "logs")).read().count()
        == 1
    )


def test_drift_computes_digests_only_for_items_whose_stored_rows_differ(
    spark, monkeypatch
):
    schema = "trace_hash string, error string, output string, decoded_input string"
    unchanged = [(str(i), None, "0x", '{"a":1.0}') for i in range(200)]
    duplicate = ("repeated", None, None, None)
    rows_per_warehouse = [
        [
            *unchanged,
            duplicate,
            duplicate,
            ("respelled", None, None, '{"a":1.0,"b":2.0}'),
            ("moved", "0x", None, None),
        ],
        [
            *unchanged,
            duplicate,
            ("respelled", None, None, '{"b": 2, "a": 1}'),
            ("moved", None, "0x", None),
            (None,) * 4,
        ],
    ]
    key_schema = (
        "block_hash string, transaction_hash string, log_index double, removed boolean"
    )
    empty_df = spark.createDataFrame(
        [], f"{key_schema}, decoded_input string, decoded_result string"
    )
    warehouses = [Warehouse(spark), Warehouse(spark)]
    for warehouse, rows in zip(warehouses, rows_per_warehouse, strict=True):
        traces_df = spark.createDataFrame(rows, schema).selectExpr(
            "*", "'0x1' AS block_hash"
        )
        for entity_name in ENTITIES:
            table = Table(spark, warehouse.table(find_model("main", entity_name)).path)
            table.replace(traces_df if entity_name == "traces" else empty_df.limit(0))

    digests, row_counts = targets._digests, []
    monkeypatch.setattr(
        targets,
        "_digests",
        lambda *args: row_counts.append(args[0].count()) or digests(*args),
    )
    assert targets.drift(*warehouses).orderBy("item").drop(
        "model", "block_hash"
    ).collect() == [
        (None, "added", 0, 1, 0, 0),
        ("moved", "changed", 1, 1, 0, 0),
        ("repeated", "changed", 2, 1, 0, 0),
    ]
    assert sum(row_counts) == 8
