"""Table repairs: block replays, late-arriving rows and chain reorg rollbacks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions.sql import literal, named
from hexloom.operators import merge
from hexloom.operators.joins import MeasuredFrame, lookup_join, union_all
from hexloom.operators.versions import BLOCK_NUMBER_EXPR
from hexloom.plans.builds import build_tables
from hexloom.plans.models import DecodedTable, Warehouse, flag_decoded, cast_raw_rows
from hexloom.plans.replays import PREVIOUS_RUN, build_then_extend
from hexloom.session import run_concurrently
from hexloom.sources.lake import Lake
from hexloom.sources.registry import ENTITIES, find_model


def replay_blocks(
    lake: Lake, warehouse: Warehouse, chain: str, since: datetime
) -> DataFrame:
    """Upsert the raw blocks with a timestamp at or after ``since``, overwriting all columns of matched rows."""
    model = find_model(chain, "blocks")
    blocks_df = cast_raw_rows(model, lake.source(model)).filter(
        f"`timestamp` >= {literal(since)}"
    )
    merge.upsert(
        warehouse.table(model).current(), blocks_df.distinct(), model.entity.merge_key
    )
    return warehouse.read(chain, "blocks")


def add_late_rows(
    lake: Lake, warehouse: Warehouse, chain: str, entity: str
) -> DataFrame:
    """Decode and insert the raw rows that incremental runs skipped, and return the inserted rows."""
    model = find_model(chain, entity)
    return flag_decoded(
        DecodedTable.open(model, lake, warehouse).add_missing(lake.source(model)),
        model.entity,
    )


def find_replaced_blocks(raw_blocks_df: DataFrame) -> DataFrame:
    """Return the blocks replaced by a later arrival at the same height, with the hash of the latest arrival."""
    blocks_df = raw_blocks_df.selectExpr("block_hash", BLOCK_NUMBER_EXPR, "arrived_at")
    latest_df = blocks_df.groupBy("block_number").agg(
        *named(
            replaced_by="max(struct(arrived_at, block_hash)).block_hash",
            has_rivals="min(block_hash) < max(block_hash)",
        )
    )
    forked_df = lookup_join(
        blocks_df.drop("arrived_at").distinct(),
        latest_df.filter("has_rivals"),
        ["block_number"],
    )
    return forked_df.filter("block_hash != replaced_by").select(
        "block_hash", "block_number", "replaced_by"
    )


def roll_back_replaced_blocks(
    lake: Lake, warehouse: Warehouse, chain: str
) -> DataFrame:
    """Delete the rows of replaced blocks from a chain's four tables and return delete counts per model and block."""
    replaced_df = MeasuredFrame(
        find_replaced_blocks(lake.source(find_model(chain, "blocks")))
    ).rows

    def roll_back(entity: str) -> DataFrame:
        table = warehouse.table(find_model(chain, entity))
        previous_version = table.current()
        merge.replace_rows(previous_version, replaced_df.select("block_hash"))
        return previous_version.rows_not_in(table.current()).selectExpr(
            f"'{entity}' AS model", "block_hash"
        )

    rewritten_df = union_all(run_concurrently(lake.spark, roll_back, ENTITIES))
    counts_df = rewritten_df.groupBy("model", "block_hash").agg(
        *named(deleted_rows="count(*)")
    )
    return counts_df.join(replaced_df, "block_hash").select(
        "model", *replaced_df.columns, "deleted_rows"
    )


def late_rows_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Decode, insert and return the late-arriving logs that an incremental run skipped."""
    lake = Lake.of(spark, data_dir)
    return add_late_rows(
        lake, build_then_extend(lake, "logs", previous_run, out_dir), "main", "logs"
    )


def reorg_rollback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the main chain's four tables, delete the rows of replaced blocks and return the delete counts."""
    lake = Lake.of(spark, data_dir)
    return roll_back_replaced_blocks(
        lake, build_tables(lake, ["main"], list(ENTITIES), out_dir), "main"
    )
