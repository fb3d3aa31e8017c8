"""Data quality checks on the raw sources, to run before building the models."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import payloads, quantities
from hexloom.functions.sql import named
from hexloom.operators.joins import lookup_join, union_all
from hexloom.operators.versions import get_block_times
from hexloom.sources.lake import Lake
from hexloom.sources.registry import BLOCKS, ENTITIES, LOGS, MODELS, Entity

LATE_ARRIVAL_THRESHOLD = "INTERVAL 3600 SECONDS"


def _profile_source_rows(lake: Lake, entity: Entity) -> DataFrame:
    """Return each distinct row of an entity with its ``copies`` count, referenced ``block_hash`` and payload check."""
    if entity is BLOCKS:
        block_ref_column = "parent_hash"
        timestamp_expr = quantities.seconds_to_timestamp("`timestamp`")
        is_malformed = "false"
    else:
        payload_column = "data" if entity is LOGS else "input"
        is_hex = f"""startswith({payload_column}, '0x') AND octet_length({payload_column}) % 2 = 0
                     AND unhex(string({payloads.data_digits(payload_column)})) IS NOT NULL"""
        block_ref_column = "block_hash"
        timestamp_expr = "CAST(NULL AS TIMESTAMP_NTZ)"
        is_malformed = f"NOT coalesce({is_hex}, false)"
    source_rows = lake.across_chains(entity.name).selectExpr(
        "*", f"{timestamp_expr} AS own_time", f"{is_malformed} AS is_bad"
    )
    group_columns = dict.fromkeys(
        [
            "chain",
            *entity.identity,
            block_ref_column,
            "arrived_at",
            "own_time",
            "is_bad",
        ]
    )
    row_counts = source_rows.groupBy(*group_columns).count()
    return row_counts.selectExpr(
        "chain",
        f"'{entity.name}' AS entity",
        f"{block_ref_column} AS block_hash",
        "arrived_at",
        "own_time",
        "is_bad",
        "count AS copies",
    )


def raw_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, rows with no matching block, late arrivals and malformed payloads per chain and entity.

    Fails with a descriptive error if a declared column is missing from a source or has the wrong type.
    """
    lake = Lake.of(spark, data_dir)
    lake.check(lake.sources(MODELS, with_fragments=False))
    block_times = get_block_times(lake.across_chains("blocks"), ["chain", "block_hash"])
    profiled_rows = union_all(
        _profile_source_rows(lake, entity) for entity in ENTITIES.values()
    )
    with_block_time = lookup_join(
        profiled_rows, block_times, ["chain", "block_hash"], "left"
    )
    sources_sql = ", ".join(
        f"('{model.chain}', '{model.entity.name}')" for model in MODELS
    )
    return (
        union_all(
            [
                with_block_time,
                spark.sql(f"VALUES {sources_sql} AS sources(chain, entity)"),
            ]
        )
        .groupBy("chain", "entity")
        .agg(
            *named(
                row_count="coalesce(sum(copies), 0)",
                repeated_rows="coalesce(sum(copies - 1), 0)",
                without_block="count_if(copies > 0 AND block_time IS NULL)",
                late_rows=f"count_if(arrived_at > coalesce(own_time, block_time) + {LATE_ARRIVAL_THRESHOLD})",
                bad_payloads="count_if(is_bad)",
            )
        )
    )


def exact_trace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's value as an exact string, a decimal and the possibly lossy double used in stored tables."""
    traces = (
        Lake.of(spark, data_dir)
        .table("raw_traces")
        .select("trace_hash", "block_hash", "value")
        .distinct()
    )
    return traces.selectExpr(
        "trace_hash",
        "block_hash",
        f"{quantities.to_text('value')} AS value_text",
        f"{quantities.to_decimal('value')} AS value_decimal",
        f"{quantities.to_double('value')} AS value_double",
        f"{quantities.loses_precision('value')} AS is_lossy",
    )
