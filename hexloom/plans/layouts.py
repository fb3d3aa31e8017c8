"""Jobs for the optional storage layouts: raw landing tables, bucketing, VARIANT columns and Z-ordering."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hexloom import known
from hexloom.functions.sql import named
from hexloom.operators.joins import union_all
from hexloom.operators.versions import BLOCK_NUMBER_EXPR
from hexloom.operators.zorder import hex_prefix_to_number, with_z_key
from hexloom.plans.builds import build_user_model
from hexloom.plans.models import Warehouse
from hexloom.plans.replays import EARLY_RUN, PREVIOUS_RUN
from hexloom.plans.runner import raise_failures, run_models
from hexloom.plans.user_models import EXAMPLE_MODELS, UserModel, load_sql_models
from hexloom.sources.lake import Lake
from hexloom.sources.landing import RANGE_WIDTH, LandedLake
from hexloom.sources.registry import ENTITIES, TRANSACTIONS, Model, find_model
from hexloom.sources.settings import Settings
from hexloom.sources.tables import ROWS_PER_FILE

_ADDRESS_COLUMNS = ("from_address", "to_address")


def compute_range_stats(
    landed: LandedLake, warehouse: Warehouse, models: Sequence[Model], range_width: int
) -> DataFrame:
    """Compute landed and decoded row counts and the last landed block per model and block range with landed rows."""
    landed_dfs, stats_dfs = [], []
    for model in models:
        model_expr = f"'{model.name}' AS model"
        decoded = warehouse.table(model).read()
        landed_dfs.append(landed.source(model).selectExpr(model_expr, "block_number"))
        stats_dfs.append(
            decoded.selectExpr(
                model_expr, "0L AS landed", "bigint(block_number) AS block_number"
            )
        )
    # Aggregate first so that hex block numbers are converted once per height instead of once per row.
    per_height = (
        union_all(landed_dfs)
        .groupBy("model", "block_number")
        .agg(*named(landed="count(*)"))
    )
    stats_dfs.append(per_height.selectExpr("model", "landed", BLOCK_NUMBER_EXPR))
    aggregations = named(
        landed_rows="sum(landed)",
        last_block="max(IF(landed > 0, block_number, NULL))",
        decoded_table_rows="count_if(landed = 0)",
    )
    ranges = union_all(stats_dfs).groupBy(
        "model", *named(range_start=f"block_number div {range_width} * {range_width}")
    )
    return ranges.agg(*aggregations).filter("landed_rows > 0")


def raw_range_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chain: str = "main",
    range_width: int = RANGE_WIDTH,
    cutoffs: Sequence[datetime] = (EARLY_RUN, PREVIOUS_RUN),
    redelivered_batches: Sequence[int] = (2,),
) -> DataFrame:
    """Return landed and decoded row counts per block range after each batch is landed and processed.

    The lake's history is replayed as numbered batches, split by arrival time at ``cutoffs``. After each batch
    is landed, the chain's tables are updated from the landing tables only.
    """
    lake = Lake.of(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    landed = LandedLake.at(f"{warehouse.root}/landed", lake)
    models = [find_model(chain, name) for name in ENTITIES]
    snapshots = []
    for batch_id, period in enumerate(pairwise([None, *cutoffs, None]), start=1):
        for _ in range(1 + (batch_id in redelivered_batches)):
            landed.land(str(batch_id), lake.between(*period), models, range_width)
        raise_failures(run_models(landed, warehouse, [chain], list(ENTITIES)))
        stats = compute_range_stats(landed, warehouse, models, range_width)
        snapshots.append(
            stats.selectExpr("model", f"{batch_id} AS delivery", "* EXCEPT (model)")
        )
    return union_all(snapshots)


def bucketed_traces_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "bucketed_data",
    num_buckets: int | None = None,
    previous_run: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return the trace table, bucketed by its merge key, after a full build, an incremental run and a backfill.

    Neither merge shuffles existing rows. Defaults to one bucket per cluster core.
    """
    bucket_counts = {"traces": num_buckets or spark.sparkContext.defaultParallelism}
    warehouse = Warehouse(
        spark,
        out_dir,
        Settings.for_chain("main", decoded_database=database, buckets=bucket_counts),
    )
    lake = Lake.of(spark, data_dir)
    for source, options in (
        (lake.as_of(previous_run), {"full_refresh": True}),
        (lake, {}),
        (lake, {"backfill": True}),
    ):
        raise_failures(run_models(source, warehouse, ["main"], ["traces"], **options))
    return warehouse.read("main", "traces")


def swap_order_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    token: str = known.QUOTE_TOKEN,
) -> DataFrame:
    """Find swap orders that buy or sell a token, using SQL path expressions on the traces' VARIANT columns.

    Includes calls to any contract, even failed calls and those in competing blocks, once per matching fragment.
    """
    (model,) = load_sql_models(EXAMPLE_MODELS / "orders", {"token": token})
    return build_user_model(
        Lake.of(spark, data_dir),
        model,
        out_dir,
        Settings.for_chain("main", objects="variant"),
    )


def transactions_by_address(
    chain: str = "main", rows_per_file: int = ROWS_PER_FILE
) -> UserModel:
    """Define a model that Z-orders the decoded transactions by sender and receiver, for lookups by either."""

    def add_z_key(transactions: DataFrame) -> DataFrame:
        return with_z_key(
            transactions, [hex_prefix_to_number(column) for column in _ADDRESS_COLUMNS]
        )

    # The clustering columns after z_key let a heavily skewed address pair span multiple files.
    layout = {
        "cluster_by": ("z_key", *_ADDRESS_COLUMNS, *TRANSACTIONS.identity),
        "rows_per_file": rows_per_file,
    }
    return UserModel(
        "transactions_by_address", chain, ("transactions",), add_z_key, layout=layout
    )


def address_history(transactions: DataFrame, addresses: Mapping[str, str]) -> DataFrame:
    """Return transactions matching the given addresses, once per block and matched column (``found_by``)."""
    matched = union_all(
        transactions.filter(col(column) == address).withColumn("found_by", lit(column))
        for column, address in addresses.items()
    )
    by_transaction = matched.groupBy(
        "found_by", *TRANSACTIONS.identity, "block_number", *_ADDRESS_COLUMNS, "value"
    )
    return by_transaction.agg(
        *named(signatures="sort_array(collect_set(hashable_signature))")
    )


def zorder_address_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sender: str = known.EXCHANGE_WALLET,
    contract: str = known.ROUTER,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Look up transactions from a sender or to a contract in one Z-ordered table, skipping most files for both."""
    table = build_user_model(
        Lake.of(spark, data_dir),
        transactions_by_address("main", rows_per_file),
        out_dir,
    )
    return address_history(
        table, dict(zip(_ADDRESS_COLUMNS, (sender, contract), strict=True))
    )
