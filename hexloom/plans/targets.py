"""Publish tables to the catalog for other sessions, and detect drift between production and development targets."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions.sql import literal, named, without_whole_stage_codegen
from hexloom.operators.joins import split_by_possible_match, union_all
from hexloom.plans.builds import build_tables
from hexloom.plans.figures import compute_frame_stats
from hexloom.plans.models import Warehouse
from hexloom.plans.replays import PREVIOUS_RUN, build_missing_tables
from hexloom.plans.runner import raise_failures, run_models
from hexloom.plans.user_models import EXAMPLE_MODELS, load_sql_models
from hexloom.session import run_concurrently
from hexloom.sources.files import Folder
from hexloom.sources.lake import Lake
from hexloom.sources.registry import ENTITIES, MODELS, Entity, find_model
from hexloom.sources.scratch import Staged, output_folder, stage
from hexloom.sources.settings import Settings

# SQL expressions for the key that identifies a row within its block.
_ITEM_KEY_EXPRS = {
    "blocks": "block_hash",
    "transactions": "transaction_hash",
    "logs": "concat(bigint(log_index), '/', removed)",
    "traces": "trace_hash",
}

# Matches JSON text through the next number that has no exponent and is not inside a string.
_NEXT_PLAIN_NUMBER_PATTERN = (
    r'\G(?:"(?:[^"\\]++|\\.)*+"|[\d.]++[eE][+-]?\d++|[^"\d])*+[\d.]++'
)


def published_table_stats(
    reader_session: SparkSession, settings: Settings
) -> DataFrame:
    """Return stats for every published table, read through the catalog by ``table_name`` alone."""
    table_names = {
        (model.chain, model.name): name
        for model in MODELS
        if (name := settings.published_name(model))
    }
    tables = dict(
        zip(
            table_names,
            run_concurrently(
                reader_session, reader_session.table, table_names.values()
            ),
            strict=True,
        )
    )
    when_clauses = " ".join(
        f"WHEN '{chain}/{model}' THEN {literal(name)}"
        for (chain, model), name in table_names.items()
    )
    table_name_expr = f"CASE concat(chain, '/', model) {when_clauses} END AS table_name"
    return compute_frame_stats(tables).selectExpr(
        "chain", "model", table_name_expr, "* EXCEPT (chain, model)"
    )


def replay_published_runs(
    lake: Lake, warehouse: Warehouse, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Return table stats from a second session after a past ``full`` run, an ``incremental`` run and a ``backfill``."""
    runs = {
        "full": (lake.as_of(previous_run), {"full_refresh": True}),
        "incremental": (lake, {}),
        "backfill": (lake, {"backfill": True}),
    }
    chains = [
        model.chain for model in MODELS if warehouse.settings.published_name(model)
    ]
    reader_session = lake.spark.newSession()
    run_stats = []
    for run, (source, options) in runs.items():
        raise_failures(run_models(source, warehouse, chains, list(ENTITIES), **options))
        stats_df = Staged(
            published_table_stats(reader_session, warehouse.settings),
            read_with=lake.spark,
        ).rows
        run_stats.append(
            stats_df.selectExpr(
                "chain", "model", f"'{run}' AS run", "* EXCEPT (chain, model)"
            )
        )
    return union_all(run_stats)


def published_user_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | Path = EXAMPLE_MODELS / "usage",
    shown: str = "address_usage",
    database: str = "usage_data",
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return a published SQL model as read by a second session after a past ``run`` (1) and the current one (2).

    Each run refreshes the model and its upstream dependencies, tests it and publishes it to
    ``database``. The default model counts the calls to each address and the logs it emits.
    """
    lake = Lake.of(spark, data_dir)
    models = load_sql_models(models_dir)
    reader_session = spark.newSession()
    snapshots = []
    warehouse = Warehouse(
        spark, out_dir, Settings.for_chain("main", decoded_database=database)
    )
    for run, source in enumerate([lake.as_of(previous_run), lake], start=1):
        outcomes = run_models(
            source,
            warehouse,
            ["main"],
            [f"+{shown}"],
            full_refresh=run == 1,
            user_models=models,
        )
        raise_failures(outcomes)
        snapshots.append(
            Staged(
                reader_session.sql(f"SELECT {run} AS run, * FROM {database}.{shown}"),
                read_with=spark,
            ).rows
        )
    return union_all(snapshots)


def running_contract_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "totals_data",
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return calls, failures, gas and top method per called address after a past ``run`` (1) and the current one (2).

    The totals come from two incremental SQL models, so the second run reads only traces above their high-water marks.
    One accumulates per-method totals and the other appends contract creations. Calls in forked blocks are included.
    """
    models_dir = EXAMPLE_MODELS / "totals"
    return published_user_models(
        spark, data_dir, out_dir, models_dir, "contract_totals", database, previous_run
    )


def canonical_json(text: str) -> str:
    """Return a SQL expression that normalizes JSON: sorted keys, no whitespace and all numbers as doubles."""
    return f"coalesce(to_json(try_parse_json(regexp_replace({text}, {literal(_NEXT_PLAIN_NUMBER_PATTERN)}, '$0E0'))), {text})"


def _item_key_hash(entity: Entity) -> str:
    return f"xxhash64('{entity.name}', block_hash, {_ITEM_KEY_EXPRS[entity.name]})"


def _compute_fingerprints(rows: DataFrame, entity: Entity, target: str) -> DataFrame:
    """Return each row's item key hash, a 128-bit fingerprint of its exact stored values and a sign for its target."""
    value_exprs = (
        f"string({name})" if name == entity.decoded_column else f"`{name}`"
        for name in sorted(rows.columns)
    )
    schema_hash_expr = f"xxhash64({literal(str(sorted(rows.dtypes)))})"
    hash_args = ", ".join(
        [schema_hash_expr, *(f"{expr} IS NULL, {expr}" for expr in value_exprs)]
    )
    return rows.selectExpr(
        f"{without_whole_stage_codegen(_item_key_hash(entity))} AS item_hash",
        f"xxhash64(1, {hash_args}) AS upper_half",
        f"xxhash64(2, {hash_args}) AS lower_half",
        f"{1 if target == 'production' else -1} AS sign",
    )


def _digests(rows: DataFrame, entity: Entity, target: str) -> DataFrame:
    decoded_column = entity.decoded_column
    json_expr = f"{canonical_json(f'string({decoded_column})')} AS {decoded_column}"
    value_exprs = (
        json_expr if name == decoded_column else f"`{name}`"
        for name in sorted(rows.columns)
    )
    return rows.selectExpr(
        f"'{entity.name}' AS model",
        "block_hash",
        f"{_ITEM_KEY_EXPRS[entity.name]} AS item",
        f"unhex(sha2(to_json(struct({', '.join(value_exprs)})), 256)) AS digest",
        f"1 AS {target}_rows",
        f"int({decoded_column or 'NULL'} IS NOT NULL) AS {target}_decoded",
    )


def drift(
    production: Warehouse, development: Warehouse, chain: str = "main"
) -> DataFrame:
    """Return the items in a chain's blocks whose row values or duplicate counts differ between two targets.

    ``change`` is ``added`` if the item exists only in development, ``dropped`` if only in production, and
    ``changed`` otherwise. All columns are compared, with decoded objects compared as JSON values.

    Most rows are identical in both targets, so their compact signed fingerprints sum to zero. JSON parsing
    and the shuffle of item keys and full digests are limited to items with unmatched fingerprints.
    """
    targets = {"production": production, "development": development}
    tables = [
        (warehouse.table(find_model(chain, name)).read(), entity, target)
        for target, warehouse in targets.items()
        for name, entity in ENTITIES.items()
    ]
    by_fingerprint = union_all(
        _compute_fingerprints(*table) for table in tables
    ).groupBy("item_hash", "upper_half", "lower_half")
    unmatched_df = stage(
        by_fingerprint.agg(*named(surplus="sum(sign)"))
        .filter("surplus != 0")
        .select("item_hash")
    )
    digests_df = union_all(
        _digests(
            split_by_possible_match(df, [_item_key_hash(entity)], unmatched_df)[0],
            entity,
            target,
        )
        for df, entity, target in tables
    )
    key_columns = ["model", "block_hash", "item"]
    count_columns = [
        f"{target}_{metric}" for metric in ("rows", "decoded") for target in targets
    ]
    sum_exprs = named(**{name: f"coalesce(sum({name}), 0)" for name in count_columns})
    row_counts_df = digests_df.groupBy(*key_columns, "digest").agg(*sum_exprs)
    item_counts_df = row_counts_df.groupBy(*key_columns).agg(
        *sum_exprs, *named(differs="bool_or(production_rows != development_rows)")
    )
    change_expr = "CASE 0 WHEN production_rows THEN 'added' WHEN development_rows THEN 'dropped' ELSE 'changed' END"
    return item_counts_df.filter("differs").selectExpr(
        *key_columns, f"{change_expr} AS change", *count_columns
    )


def refresh_drift(
    lake: Lake, production: Warehouse, chain: str, development_dir: str | None = None
) -> DataFrame:
    """Fully rebuild a chain's tables in a development target and return their :func:`drift` from production."""
    development_dir = output_folder(lake.spark, development_dir)
    if (
        Folder(lake.spark, development_dir).uri
        == Folder(lake.spark, production.root).uri
    ):
        raise ValueError("The development target must lie apart from production")
    return drift(
        production, build_tables(lake, [chain], list(ENTITIES), development_dir), chain
    )


def full_refresh_drift(
    spark: SparkSession,
    data_dir: str,
    production_dir: str | None = None,
    development_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Report what a full refresh would change in the main chain's incrementally maintained tables.

    The refresh is built in the development target. Existing production tables are not modified; missing
    ones are first initialized with a build as of the previous run and one incremental run.
    """
    lake = Lake.of(spark, data_dir)
    production = Warehouse(spark, production_dir)
    raise_failures(
        run_models(
            lake,
            production,
            ["main"],
            build_missing_tables(lake.as_of(previous_run), production, "main"),
        )
    )
    return refresh_drift(lake, production, "main", development_dir)
