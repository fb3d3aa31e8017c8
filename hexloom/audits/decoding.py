"""Audits of ABI fragment coverage and collisions on the main chain.

These reports read only the raw columns they need, so they do not depend on materialized tables.
"""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import abi_decoder, abi_types, payloads
from hexloom.functions.sql import named, explode_non_null
from hexloom.operators import decoding
from hexloom.operators.decoding import CATALOGUES
from hexloom.operators.joins import broadcast_if_small, union_all
from hexloom.operators.ordered import running
from hexloom.operators.versions import BLOCK_NUMBER_EXPR, get_block_times
from hexloom.session import run_concurrently
from hexloom.sources.lake import Lake
from hexloom.sources.registry import (
    ENTITIES,
    LOGS,
    TRACES,
    TRANSACTIONS,
    Entity,
    find_model,
)
from hexloom.sources.scratch import stage

_PAYLOAD_ENTITIES = (TRANSACTIONS, LOGS, TRACES)


def _read_filtered_source(lake: Lake, entity: Entity) -> DataFrame:
    return lake.source(find_model("main", entity.name)).filter(entity.keeps)


def _item_columns(entity: Entity) -> list[str]:
    return [*entity.identity, *(("topics", "data") if entity is LOGS else ("input",))]


def _stage_layouts(lake: Lake) -> dict[str, DataFrame]:
    def stage_catalogue(name: str) -> DataFrame:
        return stage(decoding.layouts(lake.fragments(name), CATALOGUES[name]))

    return dict(
        zip(
            CATALOGUES,
            run_concurrently(lake.spark, stage_catalogue, CATALOGUES),
            strict=True,
        )
    )


def decode_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the decoded tables by model, signature and decoding outcome.

    ``outcome`` is one of ``decoded``, ``no_fragment`` (includes plain transfers), ``null_abi``, ``bad_abi``
    (the ABI cannot be parsed) or ``bad_parameter``.
    """
    lake = Lake.of(spark, data_dir)
    layouts = _stage_layouts(lake)

    def classify_outcomes(entity: Entity) -> DataFrame:
        catalogue = CATALOGUES[entity.catalogue]
        items = (
            _read_filtered_source(lake, entity)
            .selectExpr(*_item_columns(entity), BLOCK_NUMBER_EXPR)
            .distinct()
        )
        return decoding.join_fragments(
            items, layouts[catalogue.name], catalogue, "left"
        ).selectExpr(
            f"'{entity.name}' AS model",
            "coalesce(hashable_signature, '') AS signature",
            f"""CASE WHEN fragment_id IS NULL THEN 'no_fragment'
                     WHEN NOT has_abi THEN 'null_abi'
                     WHEN NOT is_readable THEN 'bad_abi'
                     WHEN {abi_decoder.is_decodable("layout", catalogue.row_payloads)} THEN 'decoded'
                     ELSE 'bad_parameter' END AS outcome""",
            "block_number",
        )

    agg_exprs = named(
        row_count="count(*)",
        first_block="min(block_number)",
        last_block="max(block_number)",
    )
    return (
        union_all(map(classify_outcomes, _PAYLOAD_ENTITIES))
        .groupBy("model", "signature", "outcome")
        .agg(*agg_exprs)
    )


def decode_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of calls and logs that at least one fragment decodes, per model and day.

    Each item is counted once, even if multiple fragments match it. Calls without a payload and items whose
    block is missing are excluded.
    """
    lake = Lake.of(spark, data_dir)
    layouts = _stage_layouts(lake)

    def flag_decodable_items(entity: Entity) -> DataFrame:
        catalogue = CATALOGUES[entity.catalogue]
        grouped_layouts = (
            layouts[catalogue.name]
            .filter("has_abi")
            .groupBy("fragment_id", "placement")
        )
        items = (
            _read_filtered_source(lake, entity)
            .filter(entity.has_payload)
            .select(*_item_columns(entity))
            .distinct()
        )
        with_layouts = decoding.join_fragments(
            items,
            grouped_layouts.agg(*named(layouts="collect_list(layout)")),
            catalogue,
            "left",
        )
        return with_layouts.selectExpr(
            f"'{entity.name}' AS model",
            "block_hash",
            "layouts IS NOT NULL AS has_abi",
            f"exists(layouts, layout -> {abi_decoder.is_decodable('layout', catalogue.row_payloads)}) AS is_decoded",
        )

    agg_exprs = named(
        items="count(*)", with_abi="count_if(has_abi)", decoded="count_if(is_decoded)"
    )
    block_stats = (
        union_all(map(flag_decodable_items, _PAYLOAD_ENTITIES))
        .groupBy("model", "block_hash")
        .agg(*agg_exprs)
    )
    return (
        block_stats.join(get_block_times(lake.table("raw_blocks")), "block_hash")
        .groupBy("model", *named(day="date(block_time)"))
        .agg(
            *named(items="sum(items)", with_abi="sum(with_abi)", decoded="sum(decoded)")
        )
        .selectExpr("*", "decoded / items AS coverage")
    )


def merge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check merge key uniqueness in the decoded tables, distinguishing forks from fragment join fan-out.

    A key is *repeated* if it has multiple rows, *forked* if they span multiple blocks, and *ambiguous* if they
    have multiple signatures. These keys matter because a merge applies the same update to every row of a key.
    """
    lake = Lake.of(spark, data_dir)

    def get_keys_with_signatures(entity: Entity) -> DataFrame:
        key_columns = list(dict.fromkeys([*entity.merge_key, *entity.identity]))
        if not entity.catalogue:
            return _read_filtered_source(lake, entity).selectExpr(
                *key_columns, "string(NULL) AS signature"
            )
        source_rows = (
            _read_filtered_source(lake, entity)
            .selectExpr(
                *key_columns, f"{CATALOGUES[entity.catalogue].row_id} AS fragment_id"
            )
            .distinct()
        )
        fragments = lake.fragments(entity.catalogue).drop("arrived_at").distinct()
        signatures = fragments.selectExpr(
            "fragment_id", "IF(abi IS NULL, NULL, hashable_signature) AS signature"
        )
        return source_rows.join(broadcast_if_small(signatures), "fragment_id", "left")

    def audit_entity(entity: Entity) -> DataFrame:
        key_stats = (
            get_keys_with_signatures(entity)
            .groupBy(*entity.merge_key)
            .agg(
                *named(
                    rows="count(*)",
                    is_forked="min(block_hash) < max(block_hash)",
                    is_ambiguous="min(signature) < max(signature)",
                )
            )
        )
        return key_stats.selectExpr(
            f"'{entity.name}' AS model",
            "coalesce(sum(rows), 0) AS row_count",
            "count(*) AS key_count",
            "count_if(rows > 1) AS repeated_keys",
            "count_if(is_forked) AS forked_keys",
            "count_if(is_ambiguous) AS ambiguous_keys",
            f"count_if({' OR '.join(f'{column} IS NULL' for column in entity.merge_key)}) AS null_keys",
            "coalesce(max(rows), 0) AS max_rows_per_key",
        )

    return union_all(map(audit_entity, ENTITIES.values()))


def selector_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fragment ids with multiple parseable ABIs, how the ABIs differ, and how many source rows fan out.

    ``conflict`` is the most severe difference: ``types``, ``indexed`` flags, ``names``, or otherwise ``cosmetic``.
    """
    lake = Lake.of(spark, data_dir)
    conflict_fields = {
        "types": "inputs.type",
        "indexed": "inputs.indexed",
        "names": "inputs.name",
    }
    when_clauses = " ".join(
        f"WHEN min({field}) != max({field}) THEN '{name}'"
        for name, field in conflict_fields.items()
    )

    def find_collisions(entity: Entity) -> DataFrame:
        parsed_fragments = lake.fragments(entity.catalogue).selectExpr(
            "*", f"{explode_non_null(abi_types.inputs())} AS inputs"
        )
        fragment_stats = parsed_fragments.groupBy("fragment_id").agg(
            *named(
                abi_count="count(DISTINCT abi)",
                signatures="sort_array(collect_set(hashable_signature))",
                conflict=f"CASE {when_clauses} ELSE 'cosmetic' END",
            )
        )
        source_rows = _read_filtered_source(lake, entity).selectExpr(
            *entity.identity, f"{CATALOGUES[entity.catalogue].row_id} AS fragment_id"
        )
        duplicate_ids = (
            lake.fragments(entity.catalogue)
            .groupBy("fragment_id")
            .count()
            .filter("count > 1")
        )
        affected_rows = source_rows.join(
            broadcast_if_small(duplicate_ids), "fragment_id", "left_semi"
        ).distinct()
        return (
            fragment_stats.filter("abi_count > 1")
            .join(affected_rows.groupBy("fragment_id").count(), "fragment_id", "left")
            .selectExpr(
                f"'{entity.catalogue}' AS catalogue",
                *fragment_stats.columns,
                "coalesce(count, 0) AS affected_rows",
            )
        )

    return union_all(map(find_collisions, (TRACES, LOGS)))


def undescribed_calls(lake: Lake, *columns: str) -> DataFrame:
    """Return distinct calls whose ``selector`` has no parseable ABI, with ``is_listed`` and the given ``columns``."""
    listed_selectors = (
        lake.fragments("method")
        .groupBy(*named(selector="fragment_id"))
        .agg(*named(is_readable=f"bool_or({abi_types.inputs()} IS NOT NULL)"))
    )
    calls = (
        lake.table("raw_traces")
        .filter("type NOT IN ('CREATE', 'CREATE2')")
        .selectExpr(
            *TRACES.identity, f"{payloads.complete_selector()} AS selector", *columns
        )
    )
    return (
        calls.filter("selector IS NOT NULL")
        .join(broadcast_if_small(listed_selectors), "selector", "left")
        .filter("NOT coalesce(is_readable, false)")
        .selectExpr(*calls.columns, "is_readable IS NOT NULL AS is_listed")
        .distinct()
    )


def unknown_selector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank selectors with no parseable ABI by descending call count, with their cumulative share of unknown calls.

    Use this to prioritize which ABIs to fetch. ``is_listed`` marks selectors that are in the catalogue but
    have only unparseable fragments.
    """
    selector_stats = (
        undescribed_calls(Lake.of(spark, data_dir), "to_address", BLOCK_NUMBER_EXPR)
        .groupBy("selector", "is_listed")
        .agg(
            *named(
                calls="count(*)",
                fewer_calls="-count(*)",
                contracts="count(DISTINCT to_address)",
                first_block="min(block_number)",
            )
        )
    )
    ranked = running(
        selector_stats,
        [],
        ["fewer_calls", "selector"],
        before={"busier": ("sum", "1"), "calls_above": ("sum", "calls")},
        after={"calls_below": ("sum", "calls")},
    )
    return ranked.selectExpr(
        "selector",
        "calls",
        "contracts",
        "first_block",
        "is_listed",
        "busier + 1 AS rank",
        "(calls_above + calls) / (calls_above + calls + calls_below) AS cumulative_share",
    )
