"""Call trees, and jobs that depend on whether a call was reverted by a failed ancestor."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import quantities, wide
from hexloom.functions.sql import named, record
from hexloom.operators.forests import (
    CHUNK_NODES,
    Combine,
    fold_paths,
    fold_paths_and_count,
)
from hexloom.operators.joins import MeasuredFrame, broadcast_if_small, lookup_join
from hexloom.operators.versions import greatest_per_key, get_latest_versions
from hexloom.sources.lake import Lake

_TRACE_KEY = ["trace_hash", "block_hash"]


def fold_calls(
    traces: DataFrame, value: str, combine: Combine, count: bool = False
) -> DataFrame:
    """Fold the SQL expression ``value`` along the path from the root call to each distinct trace.

    If ``count`` is true, also include each trace's number of ``descendants``.
    """
    nodes = traces.selectExpr(
        "*", f"{quantities.to_long('trace_index')} AS call_order"
    ).selectExpr(
        "block_hash",
        "transaction_hash",
        f"call_order div {CHUNK_NODES} AS stretch",
        "call_order",
        "trace_hash AS id",
        "parent_hash AS parent",
        f"{value} AS value",
    )
    fold_fn, count_columns = (
        (fold_paths_and_count, ["descendants"]) if count else (fold_paths, [])
    )
    folded = fold_fn(
        nodes,
        combine,
        scope=["block_hash"],
        chunk=["transaction_hash", "stretch"],
        order="call_order",
    )
    return folded.selectExpr(
        "id AS trace_hash", "block_hash", "transaction_hash", "value", *count_columns
    )


def drop_reverted_rows(rows: DataFrame, traces: DataFrame) -> DataFrame:
    """Drop rows whose trace was reverted because it or one of its ancestors failed.

    Only transactions with at least one failed call are traversed.
    """
    failure_keys = MeasuredFrame(
        traces.filter("error IS NOT NULL")
        .select("block_hash", "transaction_hash")
        .distinct()
    ).rows
    candidate_traces = lookup_join(
        traces, broadcast_if_small(failure_keys), failure_keys.columns, "left_semi"
    )
    reverted_traces = fold_calls(
        candidate_traces, "error IS NOT NULL", "({} OR {})".format
    ).filter("value")
    return rows.join(reverted_traces.select(*_TRACE_KEY), _TRACE_KEY, "left_anti")


def trace_call_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's depth, path and descendant count, and whether it or an ancestor failed.

    A call whose parent is missing becomes the root of its own tree, with ``is_rooted`` set to false. ``path``
    concatenates the trace indexes from the root to the call.
    """

    def combine_paths(ancestor: str, descendant: str) -> str:
        return record(
            path=f"concat({ancestor}.path, '.', {descendant}.path)",
            depth=f"{ancestor}.depth + {descendant}.depth + 1",
            is_rooted=f"{ancestor}.is_rooted",
            is_reverted=f"{ancestor}.is_reverted OR {descendant}.is_reverted",
        )

    initial_value = record(
        path="string(call_order)",
        depth="0",
        is_rooted="parent_hash IS NULL",
        is_reverted="error IS NOT NULL",
    )
    paths = fold_calls(
        Lake.of(spark, data_dir).table("raw_traces"),
        initial_value,
        combine_paths,
        count=True,
    )
    value_columns = [
        f"value.{name}" for name in ("depth", "path", "is_rooted", "is_reverted")
    ]
    return paths.select(*_TRACE_KEY, "transaction_hash", *value_columns, "descendants")


def native_balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the exact native amounts received and sent per address, including internal calls but not reverted ones."""
    traces = Lake.of(spark, data_dir).table("raw_traces")
    is_transfer = f"""type IN ('CALL', 'CREATE', 'CREATE2', 'SELFDESTRUCT')
                     AND to_address IS NOT NULL AND {quantities.to_double("value")} > 0"""
    transfer_expr = f"IF({is_transfer}, struct(from_address, to_address, substr(value, 3) AS digits), NULL) AS move"
    transfers = drop_reverted_rows(
        get_latest_versions(traces, ["trace_hash"], transfer_expr).filter(
            "move IS NOT NULL"
        ),
        traces,
    )
    totals = (
        transfers.selectExpr("move.*", f"{wide.from_hex('move.digits')} AS amount")
        .selectExpr(
            "stack(2, to_address, amount, NULL, from_address, NULL, amount) AS (address, received, sent)"
        )
        .groupBy("address")
        .agg(*named(received=wide.total("received"), sent=wide.total("sent")))
    )
    amounts_expr = f"array(received, sent, {wide.subtract('received', 'sent')})"
    formatted_totals = totals.selectExpr(
        "address",
        f"transform({amounts_expr}, figure -> {wide.to_text('figure')}) AS texts",
    )
    return formatted_totals.selectExpr(
        "address", "texts[0] AS received", "texts[1] AS sent", "texts[2] AS net"
    )


def deployer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each created contract through its factory contracts to the original deployer.

    Uses only the latest non-reverted creation of each contract. If the creators form a cycle, ``deployer``,
    ``generation`` and ``family_size`` are null.
    """
    traces = Lake.of(spark, data_dir).table("raw_traces")
    creation_attempts = traces.filter(
        "type IN ('CREATE', 'CREATE2') AND to_address IS NOT NULL"
    ).selectExpr(
        *_TRACE_KEY,
        "to_address AS id",
        "from_address AS creator",
        f"{quantities.to_long('block_number')} AS created_block",
    )
    creations = greatest_per_key(
        drop_reverted_rows(creation_attempts.distinct(), traces),
        ["id"],
        ["created_block", "block_hash", "trace_hash"],
    )

    def combine_lineages(ancestor: str, descendant: str) -> str:
        return record(
            deployer=f"{ancestor}.deployer",
            generation=f"{ancestor}.generation + {descendant}.generation",
        )

    nodes = creations.selectExpr(
        "id",
        "creator",
        "created_block",
        "creator AS parent",
        f"{record(deployer='creator', generation='1')} AS value",
    )
    lineages = fold_paths(nodes, combine_lineages).selectExpr(
        "id AS contract",
        "creator",
        "created_block",
        "IF(is_looped, NULL, value.deployer) AS deployer",
        "IF(is_looped, NULL, value.generation) AS generation",
    )
    contracts_per_deployer = (
        lineages.filter("deployer IS NOT NULL")
        .groupBy("deployer")
        .agg(*named(family_size="count(*)"))
    )
    return lookup_join(lineages, contracts_per_deployer, ["deployer"], "left")
