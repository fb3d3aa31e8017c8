"""Tests for versioned tables and merge operations."""

import re
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hexloom.operators import merge
from hexloom.operators.joins import BROADCAST_LIMIT_SETTING
from hexloom.sources.scratch import shared_folder, stage, stage_with_cleanup
from hexloom.sources.tables import ConcurrentWriteError, Table

KEYS = ["key", "part"]
FIRST_FILE = [
    (1, "a", "old", "kept"),
    (1, "a", "old", "twin"),
    (2, None, "old", "kept"),
]
SECOND_FILE = [(3, "a", "old", "kept")]


def _create_df(spark, rows):
    return spark.createDataFrame(
        rows, "key int, part string, state string, other string"
    ).coalesce(1)


def _rows(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=repr)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    target = Table(spark, str(tmp_path / "a table"), cluster_by=["key"]).replace(
        _create_df(spark, FIRST_FILE)
    )
    target.current().change(add=_create_df(spark, SECOND_FILE))
    return target


@pytest.fixture
def plans(table, monkeypatch) -> list[str]:
    """Capture the physical plan of every write made after the table is set up."""
    captured_plans = []
    original_publish = Table.publish

    def publish_spy(self, version_number, df, *args):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_publish(self, version_number, df, *args)

    monkeypatch.setattr(Table, "publish", publish_spy)
    return captured_plans


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            table.read().withColumn(
                "state", expr("IF(key = 3, raise_error('stopped midway'), 'new')")
            )
        )
    assert _rows(table) == FIRST_FILE + SECOND_FILE


def test_replace_preserves_reader_snapshot_and_lists_obsolete_files(spark, table):
    snapshot_df = table.read()
    table.replace(_create_df(spark, []))
    assert (
        snapshot_df.count(),
        table.read().count(),
        len(table.obsolete_partitions()),
    ) == (4, 0, 2)


def test_write_from_stale_version_raises_concurrent_write_error(spark, table):
    stale_version = table.current()
    table.current().change(add=_create_df(spark, [(4, "a", "first", "")]))
    with pytest.raises(ConcurrentWriteError):
        stale_version.change(add=_create_df(spark, [(4, "a", "second", "")]))
    assert _rows(table)[-1] == (4, "a", "first", "") and not table.obsolete_partitions()


@pytest.mark.parametrize(
    "broadcast_limit", ["0", "100", "1000000"], ids=["nothing", "hashes", "changes"]
)
def test_merge_updates_listed_columns_and_rewrites_only_matching_files(
    spark, table, settings, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    new_rows = [(9, "a", "new", "x"), (9, "a", "new", "y")]
    source_df = _create_df(
        spark,
        [
            (1, "a", "worse", "z"),
            (1, "a", "better", "b"),
            (2, None, None, ""),
            *new_rows,
        ],
    )
    first_file, second_file = table.current().partitions
    merge.merge_columns(table.current(), source_df, KEYS, ["state"], prefer=["other"])
    assert _rows(table) == [
        (1, "a", "better", "kept"),
        (1, "a", "better", "twin"),
        (2, None, None, "kept"),
        *SECOND_FILE,
        *new_rows,
    ]
    assert (
        second_file in table.current().partitions
        and first_file not in table.current().partitions
    )


def test_large_but_compressible_updates_are_not_broadcast(spark, table, plans):
    source_df = spark.range(500).selectExpr(
        "int(id) AS key", "'a' AS part", "repeat('x', 100000) AS state"
    )
    merge.update_columns(table.current(), source_df, KEYS, ["state"])
    (plan,) = plans
    assert re.findall(r"(\w+Join) .*LeftOuter", plan) == ["SortMergeJoin"]
    assert [len(row[2]) for row in _rows(table)] == [100_000, 100_000, 3, 100_000]


def test_delete_without_broadcast_splits_skewed_key_by_file(
    spark, table, plans, settings
):
    skewed_df = spark.range(0, 6000, 1, 6).selectExpr(
        "1 AS key", "'a' AS part", "'old' AS state", "string(id) AS other"
    )
    table.current().change(
        add=skewed_df.withColumn("part", expr("IF(other = '4242', 'b', part)"))
    )
    settings({BROADCAST_LIMIT_SETTING: "0"})
    merge.replace_rows(table.current(), _create_df(spark, FIRST_FILE).select(*KEYS))
    assert _rows(table) == [(1, "b", "old", "4242"), *SECOND_FILE]
    assert (
        re.search(r"SortMergeJoin \[[^]]*file#.*LeftAnti", plans[-1])
        and "Broadcast" not in plans[-1]
    )


def test_noop_update_does_not_create_new_version(spark, table):
    merge.update_columns(
        table.current(), _create_df(spark, [(3, "a", "old", "")]), KEYS, ["state"]
    )
    assert table.current().number == 2


def test_null_keys_do_not_match_when_null_safe_is_disabled(spark, table):
    merge.merge_columns(
        table.current(),
        _create_df(spark, [(2, None, "new", "")]),
        KEYS,
        ["state"],
        null_safe=False,
    )
    assert [row[2] for row in _rows(table) if row[0] == 2] == ["new", "old"]


def test_update_rejects_conflicting_source_rows(spark, table):
    with pytest.raises(Exception, match="Several source rows"):
        merge.update_columns(
            table.current(),
            _create_df(spark, [(3, "a", "x", ""), (3, "a", "y", "")]),
            KEYS,
            ["state"],
        )


def test_upsert_replaces_all_columns_and_is_idempotent(spark, table):
    source_rows = [(2, None, "new", "new"), (5, "a", "new", "new")]
    for _ in range(2):
        merge.upsert(table.current(), _create_df(spark, source_rows), KEYS)
        assert _rows(table) == [
            *FIRST_FILE[:2],
            source_rows[0],
            *SECOND_FILE,
            source_rows[1],
        ]


def test_compaction_merges_small_files_and_keeps_rows_and_batch_id(spark, table):
    for batch_id in range(4):
        table.current().change(add=_create_df(spark, []), batch_id=batch_id)
    merge.compact(table.current(), small_file_bytes=1)
    assert (table.current().number, len(table.current().partitions)) == (6, 6)
    merge.compact(table.current())
    assert (
        len(table.current().partitions),
        table.current().batch_id,
        _rows(table),
    ) == (1, 3, FIRST_FILE + SECOND_FILE)


def test_clustering_writes_disjoint_ranges_and_splits_skewed_key_across_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    clustered = Table(spark, str(tmp_path), cluster_by=["sender", "id"])
    clustered.replace(
        clustered.spread(
            spark.range(9000).selectExpr(
                "IF(id % 3 = 0, 500, pmod(hash(id), 1000)) AS sender", "id"
            )
        )
    )
    file_stats_df = (
        clustered.read()
        .groupBy("_metadata.file_name")
        .agg(F.min("sender"), F.max("sender"), count("*"))
    )
    ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert all(left[1] <= right[0] for left, right in pairwise(ranges))
    assert max(row_count for _, _, row_count in ranges) < 2000


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, applicationId="app"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///shared/hexloom-app"
    context.master = "local[2]"
    assert Path(
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    ).parent.is_dir()


def test_stage_with_cleanup_keeps_only_result_until_exit(spark):
    def list_staging_dirs() -> set[Path]:
        return set(Path(shared_folder(spark)).glob("stage-*"))

    dirs_before = list_staging_dirs()
    with stage_with_cleanup(
        lambda num_rows: stage(stage(spark.range(num_rows)).filter("id > 0")), 3
    ) as result:
        assert (result.rows.count(), len(list_staging_dirs() - dirs_before)) == (2, 1)
    assert list_staging_dirs() == dirs_before


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, settings
):
    def write_and_get_codec(table_name: str) -> str:
        Table(spark, str(tmp_path / table_name)).replace(_create_df(spark, FIRST_FILE))
        (file,) = (tmp_path / table_name).rglob("*.parquet")
        return pyarrow.parquet.read_metadata(file).row_group(0).column(0).compression

    assert write_and_get_codec("default") == "ZSTD"
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    assert write_and_get_codec("chosen") == "SNAPPY"


def test_large_update_shuffles_only_changed_rows(spark, table, settings, monkeypatch):
    settings({BROADCAST_LIMIT_SETTING: "10000"})
    original_spread, shuffled_rows = Table.spread, []
    monkeypatch.setattr(
        Table,
        "spread",
        lambda *args: shuffled_rows.extend(args[1].collect()) or original_spread(*args),
    )
    source_df = spark.range(1000).selectExpr(
        "int(id) AS key",
        "IF(id = 2, NULL, 'a') AS part",
        "IF(id = 2, 'new', 'old') AS state",
    )
    merge.update_columns(table.current(), source_df, KEYS, ["state"])
    assert shuffled_rows == [(2, None, "new", "kept")]
    assert _rows(table) == [*FIRST_FILE[:2], *shuffled_rows, *SECOND_FILE]


@pytest.mark.parametrize("first", [98, 100], ids=["two stored keys", "only new keys"])
def test_large_merge_broadcasts_only_existing_keys(spark, tmp_path, monkeypatch, first):
    def create_range_df(start: int, stop: int, state: str):
        return spark.range(start, stop).selectExpr(
            "IF(id = 99, NULL, sha2(string(id), 256)) AS key",
            "nullif(id % 2, 0) AS part",
            f"'{state}' AS state",
        )

    def broadcast_spy(df):
        if "key" in df.columns:
            row_counts.append(df.count())
        return broadcast(df)

    table = Table(spark, str(tmp_path)).replace(create_range_df(0, 100, "old"))
    row_counts = [0]
    broadcast = F.broadcast
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    merge.merge_columns(
        table.current(), stage(create_range_df(first, 20_000, "new")), KEYS, ["state"]
    )
    assert max(row_counts) == 100 - first
    assert dict(table.read().groupBy("state").count().collect()) == {
        "old": first,
        "new": 20_000 - first,
    }
