"""Build a table with one typed column per parameter for each of the most frequently used event ABIs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, lit

from hexloom.functions import abi_layouts, abi_types
from hexloom.functions.sql import literal, named, record
from hexloom.operators import decoding
from hexloom.operators.decoding import EVENTS
from hexloom.operators.joins import union_all
from hexloom.operators.versions import get_unretracted_logs
from hexloom.session import run_concurrently
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import Staged, output_folder
from hexloom.sources.tables import Table

_FRAGMENT_KEY = ["fragment_id", "abi_hash"]
_LOG_COLUMNS = ["block_hash", "log_index", "address"]
_SUMMARY_SCHEMA = "event_id STRING, abi_hash STRING, row_count BIGINT, contracts BIGINT, parameter_columns ARRAY<STRING>"


def _column_layouts(fragments: DataFrame) -> DataFrame:
    """Build layouts that key decoded objects by the unique names in ``columns`` to avoid parameter name collisions."""
    clean_name = f"translate(regexp_replace(entry.name, '[^A-Za-z0-9]', ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    renamed = record(
        name=f"concat('p', place + 1, '_', {clean_name})",
        type="entry.type",
        indexed="entry.indexed",
    )
    column_type = f"""CASE WHEN {abi_types.kind("entry.type")} != 'word' THEN 'STRING'
                           WHEN entry.type = 'bool' THEN 'BOOLEAN'
                           WHEN entry.type RLIKE '^u?int' THEN 'DOUBLE' ELSE 'STRING' END"""
    abis = decoding.readable_abis(fragments)
    abis = abis.selectExpr(
        *_FRAGMENT_KEY, f"transform(inputs, (entry, place) -> {renamed}) AS inputs"
    )
    return decoding.place_parameters(abis, EVENTS).selectExpr(
        *_FRAGMENT_KEY,
        "placement",
        f"transform(inputs, entry -> {record(name='entry.name', type=column_type)}) AS columns",
        f"{abi_layouts.object_layout('parameters')} AS layout",
    )


def _collect_top_events(
    decoded: DataFrame, layouts: DataFrame, limit: int
) -> list[Row]:
    """Collect the event ABIs with the most decoded logs, along with their ``columns``."""
    order = [desc("count"), *_FRAGMENT_KEY]
    top = decoded.groupBy(*_FRAGMENT_KEY).count().orderBy(*order).limit(limit)
    return top.join(
        layouts.filter("placement = 'data'").select(*_FRAGMENT_KEY, "columns"),
        _FRAGMENT_KEY,
    ).collect()


def _typed_rows(decoded: DataFrame, event: Row) -> DataFrame:
    cast_exprs = (
        f"CAST(by_name['{column.name}'] AS {column.type}) AS {column.name}"
        for column in event.columns
    )
    return (
        decoded.filter(
            f"abi_hash = {literal(event.abi_hash)} AND fragment_id = {literal(event.fragment_id)}"
        )
        .selectExpr("*", "from_json(decoded, 'MAP<STRING, STRING>') AS by_name")
        .selectExpr(*_LOG_COLUMNS, *cast_exprs)
    )


def typed_event_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: int = 10
) -> DataFrame:
    """Write typed tables for the most frequently used event ABIs and return one summary row per table.

    Integers are stored as doubles, booleans as booleans, tuples and arrays as JSON, and other types as strings.
    """
    lake = Lake.of(spark, data_dir)
    root = output_folder(spark, out_dir)
    layouts = _column_layouts(lake.fragments("event"))
    logs = get_unretracted_logs(lake.table("raw_logs"), "address", "topics", "data")
    decoded = decoding.decode_successes(logs, layouts, EVENTS, "decoded")

    with Staged(
        decoded.select(*_FRAGMENT_KEY, *_LOG_COLUMNS, "decoded").sortWithinPartitions(
            "abi_hash"
        )
    ) as staged:

        def write_event_table(event: Row) -> DataFrame:
            table = Table(spark, f"{root}/events/{event.fragment_id}_{event.abi_hash}")
            stored = table.replace(_typed_rows(staged.rows, event)).read()
            return stored.select(
                lit(event.fragment_id).alias("event_id"),
                lit(event.abi_hash).alias("abi_hash"),
                lit(stored.columns[len(_LOG_COLUMNS) :])
                .cast("array<string>")
                .alias("parameter_columns"),
                "address",
            )

        stored_tables = run_concurrently(
            spark, write_event_table, _collect_top_events(staged.rows, layouts, limit)
        )

    empty_df = spark.createDataFrame([], _SUMMARY_SCHEMA).limit(0)
    if not stored_tables:
        return empty_df
    by_table = union_all(stored_tables).groupBy(
        "event_id", "abi_hash", "parameter_columns"
    )
    return by_table.agg(
        *named(row_count="count(*)", contracts="count(DISTINCT address)")
    ).select(empty_df.columns)
