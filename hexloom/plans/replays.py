"""Replays of table maintenance over the lake's history.

Every raw row has an arrival timestamp, so past runs can be reproduced exactly: each one reads a
point-in-time snapshot of the lake. This shows which rows a schedule stores, skips or leaves
undecoded before it is deployed.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions.sql import named
from hexloom.operators.joins import union_all
from hexloom.plans.builds import build_tables
from hexloom.plans.figures import compute_backlog, read_stats_rows, compute_table_stats
from hexloom.plans.models import Warehouse
from hexloom.plans.runner import raise_failures, run_models
from hexloom.sources.lake import Lake
from hexloom.sources.registry import ENTITIES, SECONDARY_CHAINS, find_model

EARLY_RUN = datetime(2024, 1, 22)
PREVIOUS_RUN = datetime(2024, 2, 12)


def build_then_extend(
    lake: Lake, entity: str, previous_run: datetime, out_dir: str | None = None
) -> Warehouse:
    """Build a main-chain table as of the previous run, then update it incrementally from the current lake."""
    warehouse = build_tables(lake.as_of(previous_run), ["main"], [entity], out_dir)
    raise_failures(run_models(lake, warehouse, ["main"], [entity]))
    return warehouse


def build_missing_tables(lake: Lake, warehouse: Warehouse, chain: str) -> list[str]:
    """Build a chain's missing decoded tables and return their entity names. Existing tables are left unchanged."""
    missing_entities = [
        entity
        for entity in ENTITIES
        if not warehouse.table(find_model(chain, entity)).exists()
    ]
    raise_failures(run_models(lake, warehouse, [chain], missing_entities))
    return missing_entities


def _build_and_backfill(
    lake: Lake, entity: str, previous_run: datetime, out_dir: str | None
) -> DataFrame:
    warehouse = build_tables(
        lake.with_fragments_as_of(previous_run), ["main"], [entity], out_dir
    )
    raise_failures(run_models(lake, warehouse, ["main"], [entity], backfill=True))
    return warehouse.read("main", entity)


def decoded_blocks_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return the blocks table after an initial build and one incremental run above its high-water mark."""
    return build_then_extend(
        Lake.of(spark, data_dir), "blocks", previous_run, out_dir
    ).read("main", "blocks")


def decoded_transactions_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return the transactions after an initial build and one incremental run. Re-mined ones keep their old block."""
    warehouse = build_then_extend(
        Lake.of(spark, data_dir), "transactions", previous_run, out_dir
    )
    return warehouse.read("main", "transactions")


def decoded_logs_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return the logs table after an initial build and one incremental run, merged on transaction and log index."""
    return build_then_extend(
        Lake.of(spark, data_dir), "logs", previous_run, out_dir
    ).read("main", "logs")


def decoded_traces_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return the traces table after an initial build and one incremental run, merged on a nullable key."""
    return build_then_extend(
        Lake.of(spark, data_dir), "traces", previous_run, out_dir
    ).read("main", "traces")


def decoded_transactions_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Build the transactions table with the fragments as of the previous run, then backfill with all fragments."""
    return _build_and_backfill(
        Lake.of(spark, data_dir), "transactions", previous_run, out_dir
    )


def decoded_logs_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Build the logs table with the fragments as of the previous run, then backfill with all fragments."""
    return _build_and_backfill(Lake.of(spark, data_dir), "logs", previous_run, out_dir)


def decoded_traces_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Build the traces table with the fragments as of the previous run, then backfill with all fragments."""
    return _build_and_backfill(
        Lake.of(spark, data_dir), "traces", previous_run, out_dir
    )


def other_chains_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Report the effect of a backfill on each decoded table of the secondary chains.

    Counts the decoded rows before and after the backfill, and their distinct signatures after it.
    """
    lake = Lake.of(spark, data_dir)
    entities = [name for name, entity in ENTITIES.items() if entity.catalogue]
    tables = [(chain, entity) for chain in SECONDARY_CHAINS for entity in entities]
    warehouse = build_tables(
        lake.with_fragments_as_of(previous_run), SECONDARY_CHAINS, entities, out_dir
    )
    before_df = (
        read_stats_rows(warehouse, tables)
        .groupBy("chain", "model")
        .agg(*named(decoded_before="count_if(is_decoded)"))
    )
    raise_failures(
        run_models(lake, warehouse, SECONDARY_CHAINS, entities, backfill=True)
    )
    after_df = (
        read_stats_rows(warehouse, tables)
        .groupBy("chain", "model")
        .agg(
            *named(
                row_count="count_if(is_row)",
                decoded_after="count_if(is_decoded)",
                signatures_after="count(DISTINCT IF(is_decoded, hashable_signature, NULL))",
            )
        )
    )
    return before_df.join(after_df, ["chain", "model"]).select(
        "chain",
        "model",
        "row_count",
        "decoded_before",
        "decoded_after",
        "signatures_after",
    )


def table_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Report the backlog of the main chain's tables: rows awaiting the next run and late-arriving rows.

    Existing tables are not modified. Missing tables are first built as of the previous run.
    """
    lake = Lake.of(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    build_missing_tables(lake.as_of(previous_run), warehouse, "main")
    return compute_backlog(lake, warehouse, "main")


def scheduled_runs_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    schedule: Sequence[datetime | None] = (EARLY_RUN, PREVIOUS_RUN, None),
    stopped_run: int = 2,
    stop_after_tables: int = 5,
) -> DataFrame:
    """Return the secondary chains' table stats after each scheduled run, interrupting and restarting one run.

    The restart recovers from the stored tables alone, so the stats match those of an uninterrupted schedule.
    """
    warehouse = Warehouse(spark, out_dir)
    run_stats = []
    tables = [(chain, entity) for chain in SECONDARY_CHAINS for entity in ENTITIES]
    table_counter = count(1)
    for run, run_timestamp in enumerate(schedule, start=1):
        lake = Lake.of(spark, data_dir).as_of(run_timestamp)
        if run == stopped_run:
            run_models(
                lake,
                warehouse,
                SECONDARY_CHAINS,
                should_stop=lambda: next(table_counter) > stop_after_tables,
            )
        raise_failures(
            run_models(lake, warehouse, SECONDARY_CHAINS, full_refresh=run == 1)
        )
        run_stats.append(
            compute_table_stats(warehouse, tables).selectExpr("*", f"{run} AS run")
        )
    previous_count_expr = (
        "lag(row_count, 1, 0) OVER (PARTITION BY chain, model ORDER BY run)"
    )
    return union_all(run_stats).selectExpr(
        "chain",
        "model",
        "run",
        "row_count",
        f"row_count - {previous_count_expr} AS rows_added",
        "max_block_number",
    )
