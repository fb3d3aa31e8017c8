"""Full builds of the decoded tables. Each job writes its tables under ``out_dir`` and reads them back."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hexloom import known
from hexloom.functions import quantities
from hexloom.functions.sql import named
from hexloom.operators.joins import union_all
from hexloom.plans.figures import compute_table_stats
from hexloom.plans.models import (
    Warehouse,
    flag_decoded,
    fragment_layouts,
    prepare_for_write,
    cast_raw_rows,
)
from hexloom.plans.runner import raise_failures, run_models
from hexloom.plans.user_models import (
    CONTRACT_CALLS,
    DAILY_METHOD_USAGE,
    EXAMPLE_MODELS,
    LOG_NUMBERS,
    UserModel,
    contract_calls,
    load_sql_models,
)
from hexloom.sources.lake import Lake
from hexloom.sources.registry import (
    CHAINS,
    SECONDARY_CHAINS,
    TRANSACTIONS,
    Model,
    find_model,
)
from hexloom.sources.scratch import output_folder
from hexloom.sources.settings import Settings
from hexloom.sources.tables import Table


def build_tables(
    lake: Lake,
    chains: Sequence[str],
    entities: Sequence[str],
    out_dir: str | None = None,
) -> Warehouse:
    """Run a full refresh of the given tables, overwriting any existing ones, and return their warehouse."""
    warehouse = Warehouse(lake.spark, out_dir)
    raise_failures(run_models(lake, warehouse, chains, entities, full_refresh=True))
    return warehouse


def build_user_model(
    lake: Lake,
    model: UserModel,
    out_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Update a model's upstream decoded tables, then overwrite its table and read it back."""
    warehouse = Warehouse(lake.spark, out_dir, settings)
    raise_failures(
        run_models(
            lake, warehouse, [model.chain], [f"+{model.name}"], user_models=[model]
        )
    )
    return warehouse.derived_table(model.chain, model.name).read()


def _build(
    spark: SparkSession, data_dir: str, chain: str, entity: str, out_dir: str | None
) -> DataFrame:
    return build_tables(Lake.of(spark, data_dir), [chain], [entity], out_dir).read(
        chain, entity
    )


def _build_further_chains(
    spark: SparkSession, data_dir: str, entity: str, out_dir: str | None
) -> DataFrame:
    return build_tables(
        Lake.of(spark, data_dir), SECONDARY_CHAINS, [entity], out_dir
    ).read_chains(SECONDARY_CHAINS, entity)


def decoded_blocks_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the main chain's block header table with typed columns, one row per raw row."""
    return _build(spark, data_dir, "main", "blocks", out_dir)


def decoded_transactions_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the main chain's table of successful transactions, typed and decoded once per matching fragment."""
    return _build(spark, data_dir, "main", "transactions", out_dir)


def decoded_logs_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the main chain's log table, including retractions, typed and decoded once per matching fragment."""
    return _build(spark, data_dir, "main", "logs", out_dir)


def decoded_traces_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the main chain's trace table, including failed calls, typed and decoded once per matching fragment."""
    return _build(spark, data_dir, "main", "traces", out_dir)


def side_transactions_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the side chain's decoded transaction table with its chain-specific schema."""
    return _build(spark, data_dir, "side", "transactions", out_dir)


def rollup_transactions_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the rollup's decoded transaction table, including its queue and L1 fee columns."""
    return _build(spark, data_dir, "rollup", "transactions", out_dir)


def testnet_transactions_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the testnet's decoded transaction table, including its deposit, system and L1 columns."""
    return _build(spark, data_dir, "testnet", "transactions", out_dir)


def other_chain_blocks_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a typed block table for each secondary chain and return their union."""
    return _build_further_chains(spark, data_dir, "blocks", out_dir)


def other_chain_logs_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a decoded log table for each secondary chain and return their union."""
    return _build_further_chains(spark, data_dir, "logs", out_dir)


def other_chain_traces_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a decoded trace table for each secondary chain and return their union."""
    return _build_further_chains(spark, data_dir, "traces", out_dir)


def contract_calls_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **filters
) -> DataFrame:
    """Build the user model of calls to a single contract method from the stored decoded transactions.

    ``filters`` accepts the ``contract``, ``signature``, ``above_block`` and ``limit`` of :func:`contract_calls`.
    """
    model = replace(CONTRACT_CALLS, transform=partial(contract_calls, **filters))
    return build_user_model(Lake.of(spark, data_dir), model, out_dir)


def daily_method_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SQL user model that counts successful calls and senders per method and day.

    A re-mined transaction is counted once, in its highest block.
    """
    return build_user_model(Lake.of(spark, data_dir), DAILY_METHOD_USAGE, out_dir)


def sql_log_numbers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SQL user model that converts each unretracted log's topics, words and full data to exact numbers.

    The model reads the raw logs, so it also covers events with no matching fragment.
    """
    return build_user_model(Lake.of(spark, data_dir), LOG_NUMBERS, out_dir)


def sql_parameter_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SQL user model that profiles the usage and values of each method and event parameter.

    Table functions expand every distinct call and log with each ABI that fully decodes it. For each parameter,
    the model counts uses, leaves at any depth and distinct leaf values, and reports the numeric range.
    """
    (model,) = load_sql_models(EXAMPLE_MODELS / "profiles")
    return build_user_model(Lake.of(spark, data_dir), model, out_dir)


def run_all_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chains: Sequence[str] = CHAINS,
    models: Sequence[str] | None = None,
    full_refresh: bool = False,
    backfill: bool = False,
) -> DataFrame:
    """Update all sixteen decoded tables and the user model, and return their statistics."""
    lake = Lake.of(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    results = run_models(
        lake, warehouse, chains, models, full_refresh=full_refresh, backfill=backfill
    )
    raise_failures(results)
    return compute_table_stats(
        warehouse, [(result.chain, result.model) for result in results]
    )


def _align_transactions(model: Model, lake: Lake) -> DataFrame:
    """Return a chain's typed transactions with column names and types normalized across chains."""
    aligned = replace(
        model, layout={**model.layout, "transaction_index": quantities.to_decimal}
    )
    typed = cast_raw_rows(aligned, lake.source(model)).withColumnRenamed(
        "max_priority_fee", "max_priority_fee_per_gas"
    )
    return typed.selectExpr(f"'{model.chain}' AS chain", "*")


def all_chain_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one decoded transaction table for all chains, partitioned by chain and using the widest schema."""
    lake = Lake.of(spark, data_dir)
    models = sorted(
        (find_model(chain, "transactions") for chain in CHAINS),
        key=lambda model: -len(model.layout),
    )
    lake.check(lake.sources(models))
    typed = union_all(_align_transactions(model, lake) for model in models)
    path = f"{output_folder(spark, out_dir)}/all_chain_transactions"
    table = Table(
        spark,
        path,
        TRANSACTIONS.cluster_by,
        partition_by={"chain": "chain"},
        spread_by=TRANSACTIONS.spread_by,
    )
    table.replace(
        prepare_for_write(
            typed, TRANSACTIONS, fragment_layouts(lake, TRANSACTIONS), table
        )
    )
    return flag_decoded(table.read(), TRANSACTIONS)


def sender_history(transactions: DataFrame, sender: str) -> DataFrame:
    """Return one row per transaction and block for a sender, with the signatures of the matching fragments."""
    sent = transactions.filter(col("from_address") == sender)
    by_transaction = sent.groupBy(
        "transaction_hash", "block_hash", "block_number", "nonce", "to_address", "value"
    )
    return by_transaction.agg(
        *named(signatures="sort_array(collect_set(hashable_signature))")
    )


def clustered_sender_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: str = known.EXCHANGE_WALLET,
) -> DataFrame:
    """Look up a sender's history in the stored transactions, where clustering enables Parquet data skipping."""
    return sender_history(decoded_transactions_build(spark, data_dir, out_dir), sender)
