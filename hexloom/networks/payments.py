"""Analytics on the graph of native-coin payments between wallets."""

from pyspark.sql import DataFrame, SparkSession

from hexloom import known
from hexloom.functions.quantities import to_double, to_long
from hexloom.functions.sql import named
from hexloom.operators import graphs
from hexloom.operators.joins import lookup_join
from hexloom.operators.versions import get_latest_versions
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage


def read_payments(lake: Lake) -> DataFrame:
    """Read successful plain coin transfers between distinct addresses as ``source``, ``target`` and sortable ``time``."""
    is_payment = f"status = '0x1' AND input = '0x' AND to_address != from_address AND {to_double('value')} > 0"
    payment_expr = f"IF({is_payment}, struct(from_address, to_address, {to_long('transaction_index')} AS place), NULL) AS payment"
    return (
        get_latest_versions(
            lake.table("raw_transactions"), ["transaction_hash"], payment_expr
        )
        .filter("payment IS NOT NULL")
        .selectExpr(
            "payment.from_address AS source",
            "payment.to_address AS target",
            "struct(block_number, payment.place) AS time",
        )
    )


def payment_components(
    spark: SparkSession, data_dir: str, max_neighbours: int = 50
) -> DataFrame:
    """Group wallets into connected components of the payment graph, each identified by its smallest address.

    Hubs with more than ``max_neighbours`` neighbours, such as exchanges, are excluded as they would connect everyone.
    """
    payments = read_payments(Lake.of(spark, data_dir))
    bidirectional_edges = payments.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    neighbours = stage(bidirectional_edges.distinct())
    wallets = stage(
        neighbours.groupBy("source")
        .count()
        .filter(f"count <= {max_neighbours}")
        .select("source")
    )
    edges = lookup_join(
        neighbours.filter("source < target"), wallets, ["source"], "left_semi"
    )
    edges = stage(lookup_join(edges, wallets.toDF("target"), ["target"], "left_semi"))
    labelled = stage(
        wallets.toDF("node")
        .join(graphs.connected_components(edges), "node", "left")
        .selectExpr("node AS address", "coalesce(label, node) AS label")
    )
    components = labelled.groupBy("label").agg(
        *named(component="min(address)", component_size="count(*)")
    )
    return lookup_join(labelled, components, ["label"]).drop("label")


def fund_tracing(
    spark: SparkSession,
    data_dir: str,
    wallet: str = known.EXCHANGE_WALLET,
    max_hops: int = 6,
) -> DataFrame:
    """Find the addresses that a wallet's funds may have reached through chronologically ordered payments.

    ``hops`` is the length of the shortest path, and ``first_block`` is the earliest arrival over any path.
    Payment amounts are ignored.
    """
    arrivals = graphs.earliest_arrivals(
        read_payments(Lake.of(spark, data_dir)), wallet, max_hops
    )
    return arrivals.selectExpr(
        "node AS address", "hops", "time.block_number AS first_block"
    )
