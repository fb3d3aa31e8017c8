"""Tests for landed raw tables, VARIANT storage of decoded objects, and Z-ordering.

To verify that a file is pruned, these tests overwrite it with bytes that are not valid Parquet.
"""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet
import pytest

from hexloom import cli, known
from hexloom.operators.zorder import with_z_key
from hexloom.plans.builds import build_tables, build_user_model
from hexloom.plans.layouts import (
    raw_range_landing,
    swap_order_search,
    transactions_by_address,
)
from hexloom.plans.models import Warehouse
from hexloom.plans.replays import EARLY_RUN, PREVIOUS_RUN
from hexloom.plans.runner import raise_failures, run_models
from hexloom.plans.targets import drift
from hexloom.plans.user_models import parameter
from hexloom.sources.lake import Lake
from hexloom.sources.landing import LandedLake
from hexloom.sources.registry import ENTITIES, find_model
from hexloom.sources.settings import Settings
from hexloom.sources.tables import LayoutChangedError
from tests.support.brute_force import select_columns
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    LATE,
    abi,
    address,
    block,
    append_raw_file,
    event_fragment,
    log,
    method_fragment,
    trace,
    transaction,
    write_lake,
)
from tests.support.plain_abi import encode, word

SWAP_ALONG_SIGNATURE = "swapAlong(uint256,uint256,address[],address,uint256)"
SWAP_ONCE_SIGNATURE = "swapOnce((address,address,uint24,address,uint256))"


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_and_incremental_runs_match_reference(spark, data_dir, plain):
    expected = []
    for entity in ENTITIES:
        decoded_rows = None
        for batch_number, cutoff in enumerate([EARLY_RUN, PREVIOUS_RUN, None], start=1):
            landed_rows = plain.raw("main", entity, cutoff)
            if decoded_rows is None:
                decoded_rows = plain.build("main", entity, landed_rows)
            else:
                decoded_rows = plain.extend(
                    "main", entity, decoded_rows, raw=landed_rows
                )
            heights = [int(row["block_number"], 16) for row in landed_rows]
            decoded_counts = Counter(
                row["block_number"] // 100_000 for row in decoded_rows
            )
            for range_index, row_count in Counter(
                height // 100_000 for height in heights
            ).items():
                last_block = max(
                    height for height in heights if height // 100_000 == range_index
                )
                row_key = {
                    "model": entity,
                    "delivery": batch_number,
                    "range_start": range_index * 100_000,
                }
                expected.append(
                    row_key
                    | {
                        "landed_rows": row_count,
                        "last_block": last_block,
                        "decoded_table_rows": decoded_counts[range_index],
                    }
                )
    assert_same_rows(raw_range_landing(spark, data_dir), expected)


@pytest.mark.parametrize("database", [None, "landed"])
def test_incremental_run_prunes_landed_partitions_below_watermark(
    spark, tmp_path, settings, database
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    root = tmp_path / "landed"
    database_args = ["--landed-database", database] if database else []
    common_args = ["--chains", "side", "--models", "logs", *database_args]

    def land_and_run(batch_id: str, range_width: int, *heights: int) -> list[float]:
        lake_dir = write_lake(
            tmp_path / batch_id,
            other_logs=[log(height, height, chain="side") for height in heights],
        )
        land_args = ["--delivery", batch_id, "--range-width", str(range_width)]
        assert (
            cli.main(
                [
                    "land",
                    "--data",
                    lake_dir,
                    "--out",
                    str(root),
                    *land_args,
                    *common_args,
                ]
            )
            == 0
        )
        for file in root.rglob("*.parquet"):
            if {"range_end=99", "range_end=199"} & set(
                file.parts
            ) and batch_id != "first":
                file.write_bytes(bytes(file.stat().st_size))
        assert (
            cli.main(
                [
                    "run",
                    "--data",
                    lake_dir,
                    "--landed",
                    str(root),
                    "--out",
                    str(tmp_path),
                    *common_args,
                ]
            )
            == 0
        )
        return sorted(
            row.block_number
            for row in Warehouse(spark, str(tmp_path)).read("side", "logs").collect()
        )

    assert land_and_run("first", 100, 5, 150, 250) == [5, 150, 250]
    assert land_and_run("second", 100, 7, 250, 251, 300) == [5, 150, 250, 251, 300]
    assert land_and_run("wider", 1000, 8, 999, 1000) == [
        5,
        150,
        250,
        251,
        300,
        999,
        1000,
    ]
    landed_lake = LandedLake.at(
        str(root), Lake(spark, str(tmp_path / "first")), database
    )
    filters = _get_executed_plan(
        landed_lake.source_above(find_model("side", "logs"), 300)
    ).partition("PartitionFilters: ")[2]
    assert "range_end" in filters.partition("]")[0]


def test_landing_is_resumable_and_idempotent(spark, tmp_path):
    models = [find_model("main", "blocks"), find_model("main", "transactions")]
    tables = {
        "raw_blocks": [block(1), block(1), block(900)],
        "raw_transactions": [transaction(1, status="0x0")],
    }
    valid_lake = Lake(spark, write_lake(tmp_path / "whole", **tables))
    landed_lake = LandedLake.at(str(tmp_path / "landed"), valid_lake)
    # A deliberately malformed block number makes landing fail for one table.
    corrupt_dir = write_lake(tmp_path / "damaged", **tables)
    append_raw_file(
        tmp_path / "damaged",
        "raw_transactions",
        [transaction(2) | {"block_number": "0xoops"}],
    )
    with pytest.raises(Exception, match="Malformed hex quantity"):
        landed_lake.land("day-1", Lake(spark, corrupt_dir), models, 100)
    files_before_retry = {
        file: file.read_bytes() for file in Path(landed_lake.root).rglob("*.parquet")
    }

    assert [landed_lake.land("day-1", valid_lake, models, 100) for _ in range(2)] == [
        models[1:],
        [],
    ]
    for model in models:
        assert_same_rows(landed_lake.source(model), valid_lake.source(model))
    assert (
        landed_lake.land("day-2", valid_lake, models, 100) == models
        and landed_lake.source(models[0]).count() == 6
    )
    assert all(
        file.read_bytes() == content
        for file, content in files_before_retry.items()
        if "blocks" in file.parts
    )


def test_variants_match_json_across_builds_merges_and_backfills(
    spark, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    types = ["uint256", "string", "(int8,uint8[])[]"]
    values = [2**200, "7", [[-1, [0, 3]], [5, []]]]
    abi_json = abi("uint256 n", "string N", "(int8,uint8[])[]")
    payload = encode(types, values)
    fragments = [
        method_fragment("0x0000000a", "a", abi_json),
        method_fragment("0x0000000b", "b", abi_json, LATE),
    ]
    tables = {
        "raw_traces": [
            trace(0, input=f"0x0000000{selector}{payload}", of=n)
            for n, selector in enumerate("abbc")
        ],
        "raw_transactions": [transaction(1, input=f"0x0000000a{payload}")],
        "raw_logs": [log(0, topics=(5,), data=f"0x{payload}")],
        "event_fragments": [event_fragment(5, "E", abi_json)],
    }
    lake = Lake(spark, write_lake(tmp_path, method_fragments=fragments, **tables))
    variant_warehouse = Warehouse(
        spark,
        settings=Settings.for_chain(
            "main", objects="variant", decoded_database="paths"
        ),
    )
    raise_failures(run_models(lake.as_of(LATE), variant_warehouse, ["main"]))
    json_warehouse = build_tables(lake, ["main"], list(ENTITIES))

    append_raw_file(
        tmp_path, "raw_traces", [trace(0, of=1, height=2, input=f"0x0000000b{payload}")]
    )
    for backfill, undecoded_count in ((False, 2), (True, 1)):
        raise_failures(
            run_models(lake, variant_warehouse, ["main"], ["traces"], backfill=backfill)
        )
        assert (
            variant_warehouse.read("main", "traces").filter("NOT is_decoded").count()
            == undecoded_count
        )
    assert drift(variant_warehouse, json_warehouse).collect() == []
    for warehouse in (variant_warehouse, json_warehouse):
        assert (
            warehouse.read("main", "logs")
            .select(parameter("decoded_result", "n", "double"))
            .first()[0]
            == 2.0**200
        )

    result_df = spark.newSession().sql(
        """SELECT schema_of_variant(decoded_input:N), schema_of_variant(decoded_input:n) FROM paths.decoded_traces
           WHERE decoded_input:n::double > 1e60"""
    )
    assert (
        result_df.collect() == [("STRING", "DOUBLE")] * 3
        and "json" not in _get_executed_plan(result_df).lower()
    )
    (outcome,) = run_models(
        lake, Warehouse(spark, variant_warehouse.root), ["main"], ["traces"]
    )
    assert isinstance(outcome.error, LayoutChangedError)


def test_swap_order_search_matches_reference(spark, data_dir, plain):
    expected = []
    for row in plain.build("main", "traces"):
        params = row["decoded_input"] or {}
        path = params.get("path") or [None]
        order = params.get("order") or [None] * 5
        fields_by_signature = {
            SWAP_ALONG_SIGNATURE: (
                path[0],
                path[-1],
                params.get("to"),
                params.get("amountIn"),
            ),
            SWAP_ONCE_SIGNATURE: order[:2] + order[3:],
        }
        token_in, token_out, recipient, amount = fields_by_signature.get(
            row["hashable_signature"], [None] * 4
        )
        if known.QUOTE_TOKEN in (token_in, token_out):
            address_fields = {
                "token_in": token_in,
                "token_out": token_out,
                "recipient": recipient,
            }
            trace_fields = select_columns(
                row, "trace_hash", "block_hash", "hashable_signature"
            )
            expected.append(
                trace_fields | address_fields | {"amount_in": amount and float(amount)}
            )
    assert_same_rows(swap_order_search(spark, data_dir), expected)


def test_swap_order_search_handles_missing_fields(spark, tmp_path):
    inputs = [
        "uint256 amountIn",
        "uint256 least",
        "address[] path",
        "address to",
        "uint256 deadline",
    ]
    fragments = [
        method_fragment("0x0000000a", SWAP_ALONG_SIGNATURE, abi(*inputs)),
        method_fragment(
            "0x0000000a",
            SWAP_ALONG_SIGNATURE,
            abi(*(param.replace("In", "in").replace(" to", " To") for param in inputs)),
        ),
        method_fragment(
            "0x0000000b",
            SWAP_ONCE_SIGNATURE,
            abi("(address,address,uint24,address,uint256) order"),
        ),
    ]
    paths = [[7], [], [1, 7, 2]]
    calls = [
        "0x0000000a"
        + encode([param.split()[0] for param in inputs], [0, 1, path, 9, 1])
        for path in paths
    ]
    calls.append("0x0000000b" + word(7) + word(2)[:30])
    lake = write_lake(
        tmp_path,
        method_fragments=fragments,
        raw_traces=[trace(n, input=c) for n, c in enumerate(calls)],
    )
    result_df = swap_order_search(spark, lake, token=address(7)).select(
        "token_in", "token_out", "recipient", "amount_in"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [
            (address(7), address(7), address(9), 0.0),
            (address(7), address(7), None, None),
            (address(7), "0x000000", "0x", 0.0),
        ]
    )


def test_z_key_interleaves_column_rank_bits(spark):
    grid_df = spark.range(4000).selectExpr("pow(1.001, id) AS x", "id * 37 % 1000 AS y")
    test_points_df = spark.sql(
        "VALUES (0D, 0L), (9D, 0L), (0D, 600L), (1e9D, 400L), (1e9D, 2000L), (NULL, NULL) AS probes(x, y)"
    )
    keyed_df = with_z_key(grid_df.union(test_points_df), ["x", "y"], bits=2)
    assert [row.z_key for row in keyed_df.collect()[4000:]] == [
        0b0000,
        0b0100,
        0b1000,
        0b0111,
        0b1111,
        0,
    ]
    assert with_z_key(grid_df.limit(0), ["x", "y"]).collect() == []


def test_sender_and_contract_lookups_skip_most_row_groups(spark, tmp_path):
    rng = random.Random(5)
    # Half of the addresses have leading zeros, like mined vanity addresses.
    senders, contracts = (
        [rng.getrandbits(160 - n % 2 * 24) for n in range(300)] for _ in range(2)
    )
    rows = [
        transaction(n, sender=rng.choice(senders), to=rng.choice(contracts))
        for n in range(6400)
    ]
    df = build_user_model(
        Lake(spark, write_lake(tmp_path, raw_transactions=rows)),
        transactions_by_address("main", 64),
    )
    footers = [
        pyarrow.parquet.read_metadata(file.removeprefix("file://"))
        for file in df.inputFiles()
    ]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert df.count() == len(rows) and len(row_groups) >= 100

    for column, lookup_keys in (("from_address", senders), ("to_address", contracts)):
        column_stats = [
            group.column(df.columns.index(column)).statistics for group in row_groups
        ]
        scan_ratios = [
            sum(stats.min <= address(key) <= stats.max for stats in column_stats)
            / len(row_groups)
            for key in lookup_keys
        ]
        assert max(scan_ratios) < 0.35 and sum(scan_ratios) / len(scan_ratios) < 0.2
        assert f"EqualTo({column}," in _get_executed_plan(
            df.filter(f"{column} = '0xabc'").select(column)
        )
