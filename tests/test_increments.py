"""Tests for incremental user models: file pruning, merge rules, and conditions that trigger a rebuild."""

from pathlib import Path

import pytest

from hexloom import cli
from hexloom.operators.joins import BROADCAST_LIMIT_SETTING
from hexloom.plans.dependencies import validate_models
from hexloom.plans.increments import IncrementalConfig
from hexloom.plans.model_tests import ModelTestError, parse_tests
from hexloom.plans.models import Warehouse
from hexloom.plans.runner import run_models
from hexloom.plans.user_models import UserModel, sql_model
from hexloom.sources.heights import BUCKET_SIZE_SETTING
from hexloom.sources.lake import Lake
from hexloom.sources.settings import Settings
from hexloom.sources.tables import LayoutChangedError, Table
from tests.support.made_up import (
    abi,
    block,
    append_raw_file,
    event_fragment,
    log,
    write_lake,
)

MINER_TOTALS = """
    -- store: incremental(raw_blocks)
    -- store: key(miner)
    -- store: mark(last_block)
    -- store: sum(blocks, gas)
    -- store: update(last_note)
    SELECT miner, count(*) AS blocks, sum(hex_to_long(gas_used)) AS gas, min(extra_data) AS first_note,
           min(extra_data) AS last_note, max(hex_to_long(block_number)) AS last_block
    FROM {raw_blocks} GROUP BY miner
"""


def _run_model(
    warehouse: Warehouse, lake_dir: Path, model: UserModel, **options
) -> str:
    lake = Lake(warehouse.spark, str(lake_dir))
    *_, outcome = run_models(
        lake, warehouse, ["main"], [f"+{model.name}"], user_models=[model], **options
    )
    return str(outcome.error or outcome.status)


@pytest.mark.parametrize(
    ("buckets", "broadcast_limit"), [(0, "1000000"), (0, "0"), (2, "0")]
)
def test_incremental_aggregates_count_each_new_block_once(
    spark, tmp_path, settings, buckets, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    warehouse = Warehouse(
        spark, settings=Settings.for_chain("main", models_database="running")
    )
    model = sql_model("miners", "main", f"-- store: buckets({buckets})\n{MINER_TOTALS}")
    reader_session = spark.newSession()

    def run(**options) -> tuple[str, list]:
        return (
            _run_model(warehouse, tmp_path, model, **options),
            reader_session.table("running.miners").orderBy("miner").collect(),
        )

    initial_blocks = [
        block(1, miner="a", gas_used="0x5", extra_data="x"),
        block(2),
        block(3, miner="b", gas_used="0x1"),
    ]
    write_lake(tmp_path, raw_blocks=initial_blocks)
    unchanged_row = ("b", 1, 1, None, None, 3)
    assert run() == (
        "built",
        [(None, 1, None, None, None, 2), ("a", 1, 5, "x", "x", 1), unchanged_row],
    )

    late_block = block(3, fork=1, miner="b")
    new_blocks = [
        block(4, miner="a", gas_used="0x2"),
        block(5, gas_used="0x9", extra_data="y"),
        block(6, miner="c"),
    ]
    append_raw_file(tmp_path, "raw_blocks", [late_block, *new_blocks])
    merged_rows = [
        (None, 2, 9, None, "y", 5),
        ("a", 2, 7, "x", None, 4),
        unchanged_row,
        ("c", 1, None, None, None, 6),
    ]
    assert run() == run() == ("extended", merged_rows)
    assert warehouse.derived_table("main", "miners").current().number == 2

    status, rows = run(full_refresh=True)
    assert (status, rows[2]) == ("built", ("b", 2, 1, None, None, 3))


def test_incremental_run_prunes_decoded_files_below_watermark_bucket(
    spark, tmp_path, settings
):
    settings({BUCKET_SIZE_SETTING: "10"})
    warehouse, scanned_buckets = Warehouse(spark), []

    def select_block_numbers(blocks):
        scanned_buckets.append(
            {
                file.partition("heights=")[2].partition("/")[0]
                for file in blocks.inputFiles()
            }
        )
        return blocks.filter("block_number > 1").select("block_number")

    model = UserModel(
        "seen",
        "main",
        ("blocks",),
        select_block_numbers,
        increment=IncrementalConfig("blocks"),
    )
    write_lake(tmp_path)
    for heights, status in [
        ((1,), "built"),
        ((2, 15, 21), "built"),
        ((22, 30), "extended"),
    ]:
        append_raw_file(tmp_path, "raw_blocks", list(map(block, heights)))
        assert _run_model(warehouse, tmp_path, model) == status
    assert scanned_buckets[-1] == {"20-29", "30-39"}
    assert sorted(
        row[0] for row in warehouse.derived_table("main", "seen").read().collect()
    ) == [2, 15, 21, 22, 30]


def test_source_backfill_rebuilds_model(spark, tmp_path):
    warehouse = Warehouse(spark)
    model = sql_model(
        "flags",
        "main",
        "-- store: incremental(logs)\nSELECT block_number, is_decoded FROM {logs}",
    )
    write_lake(tmp_path, raw_logs=[log(0, topics=(7,))])
    assert _run_model(warehouse, tmp_path, model) == "built"
    append_raw_file(tmp_path, "event_fragments", [event_fragment(7, "Ping()", abi())])
    assert _run_model(warehouse, tmp_path, model, backfill=True) == "built"
    assert warehouse.derived_table("main", "flags").read().collect() == [(1, True)]


def test_incremental_run_resumes_after_cli_compaction(spark, tmp_path):
    (tmp_path / "models" / "main").mkdir(parents=True)
    query = "-- store: incremental(raw_blocks)\nSELECT hex_to_long(block_number) AS block_number FROM {raw_blocks}"
    (tmp_path / "models" / "main" / "seen.sql").write_text(query)
    lake_dir = write_lake(tmp_path)
    options = [
        "--data",
        lake_dir,
        "--out",
        lake_dir,
        "--sql-models",
        str(tmp_path / "models"),
    ]
    table = Warehouse(spark, lake_dir).derived_table("main", "seen")

    def append_and_run(*heights: int) -> None:
        append_raw_file(tmp_path, "raw_blocks", list(map(block, heights)))
        assert cli.main(["run", "--models", "seen", *options]) == 0

    append_and_run(1, 1)
    append_and_run(2)
    assert len(table.current().partitions) == 2
    assert (cli.main(["compact", *options]), len(table.current().partitions)) == (0, 1)
    append_and_run(3)
    assert sorted(row[0] for row in table.read().collect()) == [1, 1, 2, 3]


def test_merge_rewrites_only_affected_partitions_and_requires_passing_tests(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sum_config, upsert_config = (
        IncrementalConfig("blocks", key=("id",), rules=rules)
        for rules in ({"amount": "sum"}, {})
    )
    table = Table(spark, str(tmp_path), **sum_config.layout)
    initial_df = spark.range(80).selectExpr("id", "id AS amount", "1 AS block_number")
    snapshot = table.replace(table.spread(initial_df)).current()
    tests = parse_tests(
        "-- test: unique(amount)\n-- test: holds(amount < 100)\n-- test: unique(id)"
    )

    def make_updates(values: str):
        return spark.sql(f"VALUES {values} AS rows(id, amount, block_number)")

    failure_cases = {
        "(5L, 95L, 2)": "holds",
        "(5L, 1L, 2)": r"unique\(amount",
        "(5L, 80L, 2), (5L, 1L, 2)": r"unique\(id",
    }
    for values, error_pattern in failure_cases.items():
        with pytest.raises(ModelTestError, match=error_pattern):
            sum_config.extend(snapshot, make_updates(values), tests)
    with pytest.raises(LayoutChangedError, match="full refresh"):
        sum_config.extend(snapshot, make_updates("(5L, 'text', 2)"))
    assert table.current() == snapshot

    sum_config.extend(snapshot, make_updates("(5L, 79L, 2)"), tests)
    assert (
        len(snapshot.partitions.keys() - table.current().partitions.keys())
        == 1
        < len(snapshot.partitions)
    )
    upsert_config.extend(table.current(), make_updates("(6L, 5L, 3)"), tests)
    assert table.read().filter("block_number > 1").orderBy("id").collect() == [
        (5, 84, 2),
        (6, 5, 3),
    ]
    assert table.read().count() == 80


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["incremental(logs)"], "must be a decoded or raw table that it reads"),
        (
            ["incremental(event_fragments)"],
            "must be a decoded or raw table that it reads",
        ),
        (["incremental(blocks, logs)"], "Cannot store"),
        (["incremental(blocks)", "keys(miner)"], "Cannot store"),
        (["incremental(blocks)", "key(miner)", "key(size)"], "Cannot store"),
        (["key(miner)"], "Only an incremental model"),
        (["incremental(blocks)", "sum(size)"], "Rules need a key"),
        (["incremental(blocks)", "key(miner)", "sum(block_number)"], "nor to the mark"),
        (
            ["incremental(blocks)", "key(miner)", "sum(size)", "max(size)"],
            "only one rule",
        ),
        (
            ["incremental(blocks)", "key(miner)", "buckets(4)"],
            "needs a key and a database",
        ),
    ],
)
def test_rejects_invalid_store_directives(options, message):
    query = (
        "".join(f"-- store: {option}\n" for option in options)
        + "SELECT * FROM {blocks}, {event_fragments}"
    )
    with pytest.raises(ValueError, match=message):
        validate_models([sql_model("mistaken", "main", query)], Settings())


def test_rejects_missing_and_reserved_columns(spark):
    with pytest.raises(
        ValueError, match=r"lacks the declared columns \['block_number'\]"
    ):
        IncrementalConfig("blocks").check_columns(spark.range(1))
    with pytest.raises(ValueError, match="cannot have"):
        IncrementalConfig("blocks", "id", ("id",)).check_columns(
            spark.range(1).selectExpr("id", "1 AS Task")
        )
