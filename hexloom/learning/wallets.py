"""Cluster sender wallets by transaction behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from hexloom import known
from hexloom.functions.sql import named
from hexloom.operators.versions import get_latest_versions
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import Staged

# Each feature is the share of a wallet's transactions that meet the condition.
BEHAVIOUR_FEATURES = {
    "payment_share": "input = '0x'",
    "transfer_share": f"startswith(input, '{known.TRANSFER_SELECTOR}')",
    "router_share": f"to_address = '{known.ROUTER}'",
}


def wallet_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, min_transactions: int = 3
) -> DataFrame:
    """Compute each active wallet's shares of payments, token transfers and trades, and cluster on them with k-means."""
    flags = (f"{condition} AS {name}" for name, condition in BEHAVIOUR_FEATURES.items())
    transactions = get_latest_versions(
        Lake.of(spark, data_dir).table("raw_transactions"),
        ["transaction_hash"],
        "from_address",
        *flags,
    )
    profiles = transactions.groupBy(*named(wallet="from_address")).agg(
        *named(
            transactions="count(*)",
            **{name: f"count_if({name}) / count(*)" for name in BEHAVIOUR_FEATURES},
        )
    )
    active_wallets = Staged(
        profiles.filter(f"transactions >= {min_transactions}"), size="count(*)"
    )
    if not active_wallets.metrics["size"]:
        return active_wallets.rows.selectExpr("*", "0 AS segment")
    features_df = VectorAssembler(
        inputCols=list(BEHAVIOUR_FEATURES), outputCol="features"
    ).transform(active_wallets.rows)
    return (
        KMeans(k=segments, seed=1, predictionCol="segment")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )
