"""Rank contracts by call graph centrality and compare them by the methods called on them."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import payloads
from hexloom.functions.sql import named
from hexloom.operators import graphs
from hexloom.operators.similarity import find_most_similar
from hexloom.operators.versions import get_latest_versions
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage


def call_graph_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute the weighted PageRank and distinct caller count of each address in the graph of successful calls."""
    edge = "IF(error IS NULL AND to_address != from_address, struct(from_address, to_address), NULL) AS edge"
    traces = Lake.of(spark, data_dir).table("raw_traces")
    calls = get_latest_versions(traces, ["trace_hash"], edge).filter("edge IS NOT NULL")
    edges = stage(
        calls.groupBy(*named(source="edge.from_address", target="edge.to_address")).agg(
            *named(weight="count(*)")
        )
    )
    caller_counts = edges.groupBy(*named(node="target")).count()
    ranked = graphs.pagerank(edges, iterations).join(caller_counts, "node", "left")
    return ranked.selectExpr(
        "node AS address", "score", "coalesce(count, 0) AS callers"
    )


def similar_contracts(
    spark: SparkSession,
    data_dir: str,
    min_methods: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find each contract's likely clone: the contract with the most similar set of called methods.

    A clone's ABI often works for a contract that has none. Candidates are found with MinHash, so finding the
    best match is very likely but not guaranteed; the reported Jaccard similarity is exact.
    """
    calls = (
        Lake.of(spark, data_dir)
        .table("raw_traces")
        .filter("type IN ('CALL', 'STATICCALL')")
    )
    methods = calls.selectExpr(
        "to_address AS id", f"{payloads.complete_selector()} AS element"
    ).dropna()
    return find_most_similar(methods, min_methods, min_similarity).toDF(
        "contract", "similar_contract", "similarity"
    )
