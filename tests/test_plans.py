"""Test the physical plan properties that jobs rely on to scale."""

import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hexloom.operators import merge
from hexloom.operators.copies import MIN_HOT_KEY_ROWS
from hexloom.operators.joins import BROADCAST_LIMIT_SETTING
from hexloom.plans import builds, models
from hexloom.plans.models import DecodedTable, Warehouse
from hexloom.sources.lake import Lake
from hexloom.sources.registry import MODELS, find_model
from hexloom.sources.tables import Table
from hexloom.tokens import balances
from tests.support.made_up import trace, write_lake

TRACES = find_model("main", "traces")


@pytest.fixture
def plan_of(settings):
    """Return a function that gets a DataFrame's physical plan, with auto-broadcast off to simulate large tables."""
    no_truncation = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "100",
    }
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1", **no_truncation})
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


def _build_decoded_table(spark, data_dir, model=TRACES):
    lake = Lake(spark, data_dir)
    return DecodedTable.open(model, lake, Warehouse(spark)).built_from(
        lake.source(model)
    )


@pytest.mark.parametrize(
    "model",
    [model for model in MODELS if model.entity.catalogue],
    ids=lambda model: f"{model.chain} {model.name}",
)
def test_build_decodes_once_in_jvm_after_single_shuffle(
    spark, data_dir, plan_of, model
):
    plan = plan_of(_build_decoded_table(spark, data_dir, model))
    streamed_side = plan[
        plan.index("BroadcastHashJoin") : plan.index("BroadcastExchange")
    ]
    assert re.findall(r"Exchange (\w+)", streamed_side) == ["rangepartitioning"]
    assert plan.count(f"AS {model.entity.decoded_column}") == 1 and "Python" not in plan


def test_deduplicates_within_buckets(spark, tmp_path, plan_of):
    table = Table(
        spark,
        str(tmp_path),
        published_as="unused.numbers",
        bucket_by=["key"],
        buckets=4,
    )
    df = spark.range(600).selectExpr("double(id % 100) AS key", "id % 200 AS value")

    def collect_with_partition_id(partitioned_df):
        return sorted(partitioned_df.selectExpr("*", "spark_partition_id()").collect())

    assert plan_of(table.spread_distinct(df)).count("Exchange") == 1
    assert collect_with_partition_id(
        table.spread_distinct(df)
    ) == collect_with_partition_id(table.spread(df.distinct()))


def test_large_build_deduplicates_hot_keys_before_repartitioning(
    spark, tmp_path, monkeypatch
):
    spread_distinct = Table.spread_distinct
    captured_dfs = []
    monkeypatch.setattr(models, "_BYTES_THAT_FIT_ONE_TASK", 0)
    monkeypatch.setattr(
        Table,
        "spread_distinct",
        lambda *args: captured_dfs.append(args[1]) or spread_distinct(*args),
    )
    lake_dir = write_lake(
        tmp_path,
        raw_traces=[trace(0)] * MIN_HOT_KEY_ROWS + [trace(1), trace(1), trace(2)],
    )
    assert sorted(
        row.trace_index for row in _build_decoded_table(spark, lake_dir).collect()
    ) == [0, 1, 2]
    assert Counter(row.trace_index for row in captured_dfs[0].collect()) == {
        0: 1,
        1: 2,
        2: 1,
    }


def test_large_catalogue_is_not_broadcast(spark, data_dir, plan_of, settings):
    settings({BROADCAST_LIMIT_SETTING: "1000"})
    plan = plan_of(_build_decoded_table(spark, data_dir))
    assert "Broadcast" not in plan and plan.index("rangepartitioning") < plan.index(
        "SortMergeJoin"
    )


def test_sender_lookup_uses_predicate_pushdown(spark, data_dir, plan_of):
    assert "EqualTo(from_address,0xabc)" in plan_of(
        builds.clustered_sender_lookup(spark, data_dir, sender="0xabc")
    )


def test_balances_prune_unused_columns(spark, data_dir, plan_of):
    (read_schema,) = re.findall(
        r"raw_logs\.parquet.*ReadSchema: struct<(.*)>",
        plan_of(balances.token_balances(spark, data_dir)),
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "address",
        "block_hash",
        "block_number",
        "data",
        "log_index",
        "topics",
        "removed",
    }


def test_top_holders_apply_group_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(balances.token_top_holders(spark, data_dir)),
    )


def test_range_partitions_on_short_keys_stay_disjoint_and_split_hot_sender(
    spark, plan_of, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = Warehouse(spark).table(find_model("main", "transactions"))
    df = spark.range(12_000).selectExpr(
        "concat('0x', sha1(string(IF(id % 3 = 0, 0, id % 1000)))) AS from_address",
        "double(id % 2) AS block_number",
        "concat('0x', sha2(string(id % 9000), 256)) AS transaction_hash",
    )
    for partitioned_df in (table.spread(df.distinct()), table.spread_distinct(df)):
        (partitioning,) = re.findall(r"rangepartitioning.*", plan_of(partitioned_df))
        assert not re.search(r"(_hash|_address)#\d+ ASC", partitioning)
        by_partition = partitioned_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).groupBy("task")
        stats_df = by_partition.agg(
            F.min("from_address"), F.max("from_address"), count("*")
        )
        ranges = sorted(row[1:] for row in stats_df.collect())
        sizes = [size for _, _, size in ranges]
        assert all(left[1] <= right[0] for left, right in pairwise(ranges))
        assert sum(sizes) == 9000 and max(sizes) < 2000


@pytest.mark.parametrize(
    "broadcast_limit",
    ["0", "100", "1000000"],
    ids=["no bitmap", "full bitmap", "sparse bitmap"],
)
def test_filter_new_rows_does_not_broadcast_keys(
    spark, tmp_path, plan_of, settings, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    existing_df, batch_df = (
        spark.range(low, low + 300).selectExpr("nullif(string(id), '250') AS key")
        for low in (0, 200)
    )
    new_df = merge.filter_new_rows(
        Table(spark, str(tmp_path)).replace(existing_df).current(),
        batch_df,
        ["key"],
        batch_df,
    )
    assert not re.search(r"BroadcastExchange .*string", plan_of(new_df))
    assert sorted(row.key for row in new_df.collect()) == list(
        map(str, range(300, 500))
    )
