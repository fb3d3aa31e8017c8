"""Tests that model runs and micro-batches read and rewrite only the relevant files.

To verify that a file is pruned from a scan, these tests overwrite it with bytes that are not valid Parquet.
"""

import re
from pathlib import Path

import pytest

from hexloom.plans import models
from hexloom.plans.models import Warehouse, high_water_mark
from hexloom.plans.runner import raise_failures, run_models
from hexloom.sources.heights import BUCKET_SIZE_SETTING, prune_to_height_ranges
from hexloom.sources.lake import Lake, filter_above_height
from hexloom.sources.landing import LandedLake
from hexloom.sources.registry import find_model
from hexloom.sources.tables import Table, Version
from hexloom.streaming.decoded import DecodedLogs, DecodedTraces, DecodedTransactions
from hexloom.streaming.feeds import LiveLake
from hexloom.streaming.summaries import HourlyContractEvents, TokenBalances
from tests.support import made_up
from tests.support.made_up import (
    abi,
    block,
    append_raw_file,
    log,
    method_fragment,
    trace,
    transaction,
    transfer,
    write_lake,
)

HEIGHTS = (500, 1500, 2500, 3500)
MIDDLE_PARTITIONS = ("heights=1000-1999", "heights=2000-2999")


@pytest.fixture(autouse=True)
def small_buckets(settings):
    settings({BUCKET_SIZE_SETTING: "1000"})


def _corrupt_files(table: Table, *dir_names: str) -> dict[Path, bytes]:
    """Zero out the table's Parquet files in the given directories and return their original contents."""
    matched = [
        part
        for part in table.current().partitions
        if set(part.split("/")) & set(dir_names)
    ]
    backup = {
        path: path.read_bytes()
        for part in matched
        for path in Path(table.path, "data", part).glob("*.parquet")
    }
    assert len(backup) >= len(dir_names)
    _write({path: bytes(len(content)) for path, content in backup.items()})
    return backup


def _write(contents: dict[Path, bytes]) -> None:
    for path, content in contents.items():
        path.write_bytes(content)


def _run_traces_model(lake: Lake, warehouse: Warehouse, **options) -> Table:
    raise_failures(run_models(lake, warehouse, ["main"], ["traces"], **options))
    return warehouse.table(find_model("main", "traces"))


def test_high_water_mark_reads_only_highest_bucket_and_new_rows_are_cast_once(
    spark, tmp_path, monkeypatch, settings
):
    lake = Lake(
        spark,
        write_lake(tmp_path, raw_traces=[trace(0, of=n, height=n) for n in HEIGHTS]),
    )
    table = _run_traces_model(lake, warehouse := Warehouse(spark))
    backup = _corrupt_files(table, "heights=0-999", *MIDDLE_PARTITIONS)
    assert high_water_mark(table.current()) == 3500
    _write(backup)

    input_files = []
    original_merge_columns = models.merge.merge_columns

    def merge_columns_spy(target_version, source_df, *args, **kwargs):
        input_files.extend(source_df.inputFiles())
        original_merge_columns(target_version, source_df, *args, **kwargs)

    monkeypatch.setattr(models.merge, "merge_columns", merge_columns_spy)
    settings({BUCKET_SIZE_SETTING: "700"})
    append_raw_file(
        tmp_path,
        "raw_traces",
        [trace(0, of=500, height=3600), trace(0, of=1, height=3700)],
    )
    table = _run_traces_model(lake, warehouse)
    assert input_files and not any("raw_traces" in file for file in input_files)
    assert sorted(row.block_number for row in table.read().collect()) == [
        *HEIGHTS,
        3700,
    ]
    assert high_water_mark(table.current()) == 3700


def test_height_filter_pushes_down_separate_range_per_hex_length(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    raw_df = Lake(
        spark, write_lake(tmp_path, raw_blocks=list(map(block, (0x50, 0xFF, 0x100))))
    ).table("raw_blocks")
    plan = (
        filter_above_height(raw_df, 0xFE)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "LessThanOrEqual(block_number,0x100)" in plan
        and "GreaterThanOrEqual(block_number,0xff)" in plan
    )


def test_backfill_of_rare_selector_rewrites_one_file(spark, tmp_path):
    common = "0x0000000a"
    unknown = "0x0000000b"
    rare = "0x0000000c"
    traces = [
        trace(i, of=h, height=h, input=selector)
        for h in HEIGHTS
        for i, selector in enumerate((common, unknown))
    ]
    traces.append(trace(0, height=1500, input=rare))
    fragments = [method_fragment(common, "a()", abi())]
    lake = Lake(
        spark, write_lake(tmp_path, raw_traces=traces, method_fragments=fragments)
    )
    before = _run_traces_model(lake, warehouse := Warehouse(spark)).current()
    append_raw_file(tmp_path, "method_fragments", [method_fragment(rare, "c()", abi())])
    after = _run_traces_model(lake, warehouse, backfill=True).current()
    (rewritten,) = before.partitions.keys() - after.partitions.keys()
    assert len(before.partitions) == 8 and rewritten.endswith(
        "/heights=1000-1999/pending=true"
    )
    assert len(before.only([rewritten]).read().inputFiles()) == 1
    assert after.read().filter("decoded_input IS NOT NULL").count() == 5


@pytest.mark.parametrize(
    ("job_class", "row"),
    [
        (DecodedTraces, lambda i, height: trace(i, of=height, height=height)),
        (DecodedLogs, lambda i, height: log(i, height)),
        (DecodedTransactions, lambda i, height: transaction(height + i, height)),
    ],
)
def test_batch_with_late_data_reads_only_affected_buckets_after_compaction(
    spark, tmp_path, job_class, row
):
    job = job_class(Lake(spark, write_lake(tmp_path)))
    source_table = f"raw_{job_class.entity.name}"
    job.batches_per_compaction = 2
    for i in range(2):
        append_raw_file(tmp_path, source_table, [row(i, height) for height in HEIGHTS])
        job.catch_up(LiveLake(spark, str(tmp_path)))
    assert len(job.decoded.current().partitions) == len(HEIGHTS)

    backup = _corrupt_files(job.decoded, *MIDDLE_PARTITIONS)
    append_raw_file(
        tmp_path, source_table, [row(0, 500), row(2, 500), row(1, 3500), row(2, 3500)]
    )
    job.catch_up(LiveLake(spark, str(tmp_path)))
    _write(backup)
    assert job.read().count() == 10


def test_hourly_counts_do_not_scan_unaffected_partitions(spark, tmp_path):
    lake_path = write_lake(
        tmp_path,
        raw_blocks=list(map(block, HEIGHTS)),
        raw_logs=[log(0, h) for h in HEIGHTS],
    )
    job = HourlyContractEvents(Lake(spark, lake_path))
    job.catch_up(LiveLake(spark, lake_path))
    backup = _corrupt_files(job.logs, *MIDDLE_PARTITIONS) | _corrupt_files(
        job.blocks, *MIDDLE_PARTITIONS
    )
    backup |= _corrupt_files(job.counts, "month=2024-03", "month=2024-04")
    append_raw_file(tmp_path, "raw_logs", [log(1, 500), log(1, 3500)])
    job.catch_up(LiveLake(spark, lake_path))
    _write(backup)
    assert [row.logs for row in job.read().orderBy("hour").collect()] == [2, 1, 1, 2]


def test_transfer_batch_does_not_read_or_rewrite_existing_balances(spark, tmp_path):
    logs = [transfer(0, 0, 1, 10, height=height) for height in HEIGHTS]
    lake_path = write_lake(
        tmp_path, raw_logs=logs, event_fragments=made_up.KNOWN_EVENTS
    )
    job = TokenBalances(Lake(spark, lake_path))
    job.catch_up(LiveLake(spark, lake_path))
    (first_file,) = job.balances.current().partitions
    backup = _corrupt_files(job.seen, *MIDDLE_PARTITIONS) | _corrupt_files(
        job.balances, first_file.partition("/")[0]
    )
    append_raw_file(
        tmp_path,
        "raw_logs",
        [transfer(1, 1, 2, 15, height=3500), log(0, 500, removed=True)],
    )
    job.catch_up(LiveLake(spark, lake_path))
    _write(backup)
    assert first_file in job.balances.current().partitions
    job.compact(job.balances)
    assert job.balances.read().count() == 2
    assert [row.balance for row in job.read().orderBy("holder").collect()] == [
        "15",
        "15",
    ]


def test_pruning_caps_range_predicates_for_sparse_heights():
    pruned = prune_to_height_ranges(Version(None), [(n * n, n * n) for n in range(500)])
    ranges = [
        tuple(map(int, predicate.split()[2::2]))
        for predicate in pruned.condition.split(" OR ")
    ]
    assert len(ranges) <= 32 and all(
        any(low <= 1000 * n * n < high for low, high in ranges) for n in range(500)
    )


def test_incremental_run_shuffles_new_rows_once(spark, tmp_path, monkeypatch):
    lake = Lake(spark, write_lake(tmp_path, raw_traces=[trace(0)]))
    _run_traces_model(lake, warehouse := Warehouse(spark))
    plans, original_publish = [], Table.publish

    def publish_spy(self, version_number, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_publish(self, version_number, df, *args)

    monkeypatch.setattr(Table, "publish", publish_spy)
    append_raw_file(tmp_path, "raw_traces", [trace(0, of=2, height=2)] * 3)
    assert sorted(
        row.block_number for row in _run_traces_model(lake, warehouse).read().collect()
    ) == [1, 2]
    assert [re.findall(r"\bExchange (\w+)", plan) for plan in plans] == [
        ["rangepartitioning"]
    ]


def test_merge_reads_landed_partitions_without_staging(spark, tmp_path, monkeypatch):
    first_lake = Lake(
        spark,
        write_lake(
            tmp_path / "first", raw_traces=[trace(0, of=n, height=n) for n in (5, 150)]
        ),
    )
    new_traces = [trace(0, of=n, height=n) for n in (149, 151, 200, 200)] + [
        trace(0, of=5, height=199)
    ]
    second_lake = Lake(spark, write_lake(tmp_path / "second", raw_traces=new_traces))
    landed_lake = LandedLake.at(str(tmp_path / "landed"), first_lake)
    warehouse = Warehouse(spark)
    input_files = []
    original_merge_columns = models.merge.merge_columns

    def merge_columns_spy(target_version, source_df, *args, **kwargs):
        input_files.extend(source_df.inputFiles())
        original_merge_columns(target_version, source_df, *args, **kwargs)

    monkeypatch.setattr(models.merge, "merge_columns", merge_columns_spy)
    for batch_name, source_lake in (
        ("first", first_lake),
        ("second", second_lake),
        ("second", second_lake),
    ):
        landed_lake.land(batch_name, source_lake, [find_model("main", "traces")], 100)
        table = _run_traces_model(landed_lake, warehouse)
    assert input_files and all(
        re.search(r"/landed/.*/range_start=[12]00/", file) for file in input_files
    )
    assert sorted(row.block_number for row in table.read().collect()) == [
        5,
        150,
        151,
        200,
    ]
    assert table.current().number == 2
