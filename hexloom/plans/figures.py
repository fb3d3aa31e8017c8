"""Statistics and backlog metrics for the stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from hexloom.functions.sql import literal, named
from hexloom.operators import merge
from hexloom.operators.joins import union_all
from hexloom.plans.models import Warehouse, high_water_mark, cast_raw_rows
from hexloom.session import run_concurrently
from hexloom.sources.lake import Lake
from hexloom.sources.registry import ENTITIES, find_model
from hexloom.sources.tables import Table


def _read_tables(
    warehouse: Warehouse, tables: Sequence[tuple[str, str]]
) -> dict[tuple[str, str], DataFrame]:
    stored_tables = [
        (
            warehouse.table(find_model(chain, name))
            if name in ENTITIES
            else warehouse.derived_table(chain, name)
        )
        for chain, name in tables
    ]
    return dict(
        zip(
            tables,
            run_concurrently(warehouse.spark, Table.read, stored_tables),
            strict=True,
        )
    )


def _project_stats_columns(df: DataFrame, chain: str, name: str) -> DataFrame:
    column_exprs = {
        "block_number": "double(block_number) AS block_number",
        "hashable_signature": "hashable_signature",
        "decoded_input": "decoded_input IS NOT NULL AS is_decoded",
        "decoded_result": "decoded_result IS NOT NULL AS is_decoded",
    }
    select_exprs = (
        expression
        for column, expression in column_exprs.items()
        if column in df.columns
    )
    return df.selectExpr(
        f"{literal(chain)} AS chain",
        f"{literal(name)} AS model",
        "true AS is_row",
        *select_exprs,
    )


def read_stats_rows(
    warehouse: Warehouse, tables: Sequence[tuple[str, str]]
) -> DataFrame:
    """Union a narrow projection of the current rows of several (chain, model) tables to aggregate them together.

    Each table gets a placeholder row with ``is_row`` set to false, so empty tables still appear after grouping.
    ``is_decoded`` is null for a table without a decoded column.
    """
    return _union_stats_views(_read_tables(warehouse, tables))


def _union_stats_views(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    views = [_project_stats_columns(df, *table_key) for table_key, df in tables.items()]
    placeholders = ", ".join(
        f"({literal(chain)}, {literal(name)}, false, IF({'is_decoded' in view.columns}, false, NULL), double(NULL), '')"
        for (chain, name), view in zip(tables, views, strict=True)
    )
    columns = "chain, model, is_row, is_decoded, block_number, hashable_signature"
    return union_all(
        [
            views[0].sparkSession.sql(f"VALUES {placeholders} AS tables({columns})"),
            *views,
        ]
    )


def compute_table_stats(
    warehouse: Warehouse, tables: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``row_count``, ``decoded_count`` and ``max_block_number`` for each (chain, model) table."""
    return compute_frame_stats(_read_tables(warehouse, tables))


def compute_frame_stats(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Compute the same statistics as :func:`compute_table_stats` for tables passed as DataFrames."""
    aggregations = named(
        row_count="count_if(is_row)",
        decoded_count="sum(int(is_decoded))",
        max_block_number="bigint(max(block_number))",
    )
    return _union_stats_views(tables).groupBy("chain", "model").agg(*aggregations)


def compute_backlog(lake: Lake, warehouse: Warehouse, chain: str) -> DataFrame:
    """Return the high-water mark and counts of distinct missing raw rows for each decoded table of a chain.

    ``pending_rows`` are above the mark and will be picked up by the next run. ``late_rows`` are at or below it
    (or the table is empty), so only a repair adds them.
    """

    def count_missing_rows(name: str) -> DataFrame:
        model = find_model(chain, name)
        stored = warehouse.table(model).current()
        key_columns = model.entity.identity
        watermark = lit(high_water_mark(stored)).cast("bigint")
        raw = (
            cast_raw_rows(model, lake.source(model))
            .select(*key_columns, "block_number")
            .distinct()
        )
        return merge.filter_new_rows(stored, raw, key_columns).select(
            lit(chain).alias("chain"),
            lit(name).alias("model"),
            watermark.alias("high_water_mark"),
            count_if(col("block_number") > watermark).alias("pending_rows"),
            (count("*") - count_if(col("block_number") > watermark)).alias("late_rows"),
        )

    return union_all(run_concurrently(lake.spark, count_missing_rows, ENTITIES))
