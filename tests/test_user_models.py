"""Tests for user-defined SQL models: dependency ordering, data tests and catalog publishing."""

from itertools import count
from pathlib import Path

import pytest

from hexloom import cli
from hexloom.plans.dependencies import group_by_dependency_level, select_models
from hexloom.plans.model_tests import ModelTestError, parse_tests, run_tests
from hexloom.plans.models import Warehouse
from hexloom.plans.runner import run_models
from hexloom.plans.targets import published_user_models
from hexloom.plans.user_models import load_sql_models, sql_model
from hexloom.sources.lake import Lake
from hexloom.sources.settings import Settings
from tests.support.brute_force import (
    PREVIOUS_RUN,
    distinct,
    group_rows,
    select_columns,
    unretracted_logs,
)
from tests.support.compare import assert_same_rows
from tests.support.made_up import block, append_raw_file, write_lake

# Named so that alphabetical file order differs from dependency order.
MODELS = {
    "z_heights": "-- test: unique(height)\nSELECT bigint(block_number) AS height FROM {blocks}",
    "b_top": "SELECT max(height) AS height FROM {z_heights}",
    "a_report": "SELECT height FROM {b_top} UNION ALL SELECT raw_rows FROM {c_count}",
    "c_count": "SELECT count(*) AS raw_rows FROM {raw_blocks}",
}


def _folder(root: Path, models: dict[str, str], chain: str = "main") -> str:
    (root / "models" / chain).mkdir(parents=True, exist_ok=True)
    for name, query in models.items():
        (root / "models" / chain / f"{name}.sql").write_text(query)
    return str(root / "models")


def test_models_run_in_dependency_order_and_failure_skips_only_downstream_models(
    spark, tmp_path
):
    lake = Lake(spark, write_lake(tmp_path, raw_blocks=[block(7)]))
    reader = spark.newSession()
    warehouse = Warehouse(
        spark, settings=Settings.for_chain("main", models_database="marts")
    )

    def run(*selection: str, **options) -> dict[str, str]:
        models = load_sql_models(tmp_path / "models")
        outcomes = run_models(
            lake, warehouse, ["main"], selection, user_models=models, **options
        )
        return {
            outcome.model: str(outcome.error or outcome.status) for outcome in outcomes
        }

    def read_published_values() -> list[list[int]]:
        return [
            sorted(row[0] for row in reader.table(f"marts.{name}").collect())
            for name in sorted(MODELS)
        ]

    _folder(tmp_path, MODELS)
    assert run("+a_report") == dict.fromkeys(["blocks", *MODELS], "built")
    assert read_published_values() == [[1, 7], [7], [1], [7]]

    append_raw_file(tmp_path, "raw_blocks", [block(9), block(9, fork=1)])
    assert run("+a_report") == {
        "blocks": "extended",
        "z_heights": "unique(height) fails for 2 rows",
        "c_count": "built",
        "b_top": "skipped",
        "a_report": "skipped",
    }
    assert read_published_values() == [[1, 7], [7], [3], [7]]
    assert not warehouse.derived_table("main", "z_heights").obsolete_partitions()

    _folder(
        tmp_path,
        {"z_heights": MODELS["z_heights"].replace("SELECT", "SELECT DISTINCT")},
    )
    call_counter = count(1)
    assert (
        run("z_heights+", should_stop=lambda: next(call_counter) > 2)["a_report"]
        == "skipped"
    )
    assert read_published_values() == [[1, 7], [9], [3], [7, 9]]
    assert (run("a_report"), read_published_values()[0]) == (
        {"a_report": "built"},
        [3, 9],
    )


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        ({"z_heights": "SELECT * FROM {a_report}"}, "cycle"),
        ({"own": "SELECT * FROM {own}"}, "cycle"),
        ({"typo": "SELECT * FROM {blokcs}"}, "unknown tables"),
        ({"logs": "SELECT * FROM {blocks}"}, "is taken"),
        ({"decoded_logs": "SELECT * FROM {blocks}"}, "is taken"),
        ({"B_TOP": "SELECT * FROM {blocks}"}, "is taken"),
        ({"a b": "SELECT * FROM {blocks}"}, "only letters"),
        ({"tested": "-- test: uniq(a)\nSELECT * FROM {blocks}"}, "Unknown test"),
    ],
)
def test_invalid_models_are_rejected_before_any_write(
    spark, tmp_path, mistake, message
):
    args = [
        "--data",
        write_lake(tmp_path),
        "--out",
        str(tmp_path / "out"),
        "--models",
        "blocks",
    ]
    with pytest.raises(ValueError, match=message):
        cli.main(["run", *args, "--sql-models", _folder(tmp_path, MODELS | mistake)])
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("selection", "tables", "waves"),
    [
        (["a_report", "z_heights"], [], [{"a_report", "z_heights"}]),
        (["+b_top"], ["blocks"], [{"z_heights"}, {"b_top"}]),
        (
            ["blocks+", "logs"],
            ["blocks", "logs"],
            [{"z_heights"}, {"b_top"}, {"a_report"}],
        ),
    ],
)
def test_selection_can_include_upstream_or_downstream_models(selection, tables, waves):
    decoded_models, derived_models = select_models(
        ["main"],
        selection,
        [sql_model(name, "main", sql) for name, sql in MODELS.items()],
    )
    assert [model.name for model in decoded_models] == tables
    assert [
        {model.name for model in level}
        for level in group_by_dependency_level(derived_models)
    ] == waves


def test_every_failed_test_is_reported(spark):
    df = spark.sql("VALUES (1, 1), (1, 2), (NULL, 3), (NULL, 3) AS rows(a, b)")
    data_tests = [
        "unique(a, b)",
        "not_null(b)",
        "not_null(a, b)",
        "holds(a IN (1, 2) AND b > 1)",
        "holds(b > 0)",
    ]
    with pytest.raises(ModelTestError) as exc_info:
        run_tests(parse_tests("".join(f"-- test: {test}\n" for test in data_tests)), df)
    expected = [
        f"{data_tests[index]} fails for {row_count} rows"
        for index, row_count in [(0, 2), (2, 2), (3, 3)]
    ]
    assert str(exc_info.value).split("; ") == expected


def test_cli_passes_parameters_to_models(spark, tmp_path):
    lake_path = write_lake(
        tmp_path, other_blocks=[block(height, chain="side") for height in (1, 2, 3)]
    )
    query = "SELECT count(*) FROM {raw_blocks} WHERE hex_to_long(block_number) > :floor"
    args = [
        "--sql-models",
        _folder(tmp_path, {"above": query}, "side"),
        "--parameter",
        "floor",
        "1",
    ]
    assert (
        cli.main(
            ["run", "--data", lake_path, "--out", lake_path, "--models", "above", *args]
        )
        == 0
    )
    assert Warehouse(spark, lake_path).derived_table(
        "side", "above"
    ).read().collect() == [(2,)]


def test_address_usage_is_published_after_each_run(spark, data_dir, plain):
    initial = {
        entity: plain.build_as_of("main", entity, PREVIOUS_RUN)
        for entity in ("transactions", "logs")
    }
    updated = {
        entity: plain.extend("main", entity, rows) for entity, rows in initial.items()
    }
    expected = []
    for run, tables in enumerate([initial, updated], start=1):
        columns = (
            "transaction_hash",
            "block_hash",
            "block_number",
            "from_address",
            "to_address",
        )
        calls = group_rows(
            distinct(select_columns(row, *columns) for row in tables["transactions"]),
            "to_address",
        )
        logs = group_rows(unretracted_logs(tables["logs"]), "address")
        for key in (calls.keys() | logs.keys()) - {(None,)}:
            address_calls, address_logs = calls.get(key, []), logs.get(key, [])
            counts = {
                "call_count": len(address_calls),
                "callers": len(group_rows(address_calls, "from_address")),
            }
            last_block = int(
                max(row["block_number"] for row in address_calls + address_logs)
            )
            expected.append(
                {
                    "run": run,
                    "address": key[0],
                    **counts,
                    "event_count": len(address_logs),
                    "last_block": last_block,
                }
            )
    assert_same_rows(published_user_models(spark, data_dir), expected)
    assert spark.newSession().table("usage_data.decoded_logs").count() == len(
        updated["logs"]
    )
