"""Per-contract reports: revert reasons, gas usage excluding subcalls, and proxy implementation history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from hexloom import known
from hexloom.functions import abi_values, payloads
from hexloom.functions.quantities import to_long
from hexloom.functions.sql import let, literal, named
from hexloom.functions.times import truncate_to_week
from hexloom.operators.joins import MeasuredFrame, is_small, lookup_join
from hexloom.operators.ordered import running, top_per_key
from hexloom.operators.versions import (
    BLOCK_NUMBER_EXPR,
    get_block_times,
    get_latest_versions,
)
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage

_TRACE_KEY_HASH = "xxhash64(trace_hash, block_hash)"


def revert_reason_report(
    spark: SparkSession, data_dir: str, error_selector: str = known.ERROR_SELECTOR
) -> DataFrame:
    """Count failed calls by contract, error and revert reason, decoding missing reasons from the return data.

    ``origin_calls`` counts calls where the failure originated rather than propagated from a subcall.
    """
    message_expr = let(
        "digits",
        abi_values.content(payloads.call_digits("output"), "1", "1"),
        abi_values.decode_utf8("digits"),
    )
    decoded_reason_expr = (
        f"IF(startswith(output, {literal(error_selector)}), {message_expr}, NULL)"
    )
    reason_expr = f"coalesce(revert_reason, {decoded_reason_expr}, '') AS reason"
    failed_traces = (
        Lake.of(spark, data_dir).table("raw_traces").filter("error IS NOT NULL")
    )
    calls = failed_traces.filter("to_address IS NOT NULL").selectExpr(
        "trace_hash",
        "block_hash",
        "transaction_hash",
        "to_address",
        "error",
        reason_expr,
    )
    failed_subcall_counts = failed_traces.groupBy(
        *named(trace_hash="parent_hash"), "block_hash"
    ).agg(*named(failed_below="count(*)"))
    return (
        calls.distinct()
        .join(failed_subcall_counts, ["trace_hash", "block_hash"], "left")
        .groupBy("to_address", "error", "reason")
        .agg(
            *named(
                calls="count(*)",
                transactions="count(DISTINCT transaction_hash)",
                origin_calls="count_if(failed_below IS NULL)",
            )
        )
    )


def top_gas_contracts_weekly(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top ``limit`` contracts per week by gas used, excluding gas used by their subcalls."""
    lake = Lake.of(spark, data_dir)
    traces = get_latest_versions(
        lake.table("raw_traces"),
        ["trace_hash"],
        "parent_hash",
        "to_address",
        f"coalesce({to_long('gas_used')}, 0) AS gas",
    )
    # Emit +gas for each call and -gas for its parent, so a single aggregation replaces a self-join.
    gas_deltas = traces.selectExpr(
        "stack(2, trace_hash, gas, struct(block_hash, to_address), parent_hash, -gas, NULL) AS (trace_hash, gas, call)"
    )
    calls = (
        gas_deltas.filter("trace_hash IS NOT NULL")
        .groupBy("trace_hash")
        .agg(*named(own_gas="greatest(sum(gas), 0)", call="max(call)"))
        .filter("call.to_address IS NOT NULL")
        .select("call.*", "own_gas")
    )
    weekly_contract_gas = stage(
        lookup_join(calls, get_block_times(lake.table("raw_blocks")), ["block_hash"])
        .groupBy(*named(week=truncate_to_week("block_time"), contract="to_address"))
        .agg(*named(own_gas="sum(own_gas)", calls="count(*)"))
    )
    weekly_totals = weekly_contract_gas.groupBy("week").agg(
        *named(week_gas="sum(own_gas)")
    )
    return (
        top_per_key(weekly_contract_gas, ["week"], "own_gas DESC, contract", limit)
        .join(weekly_totals, "week")
        .selectExpr(
            "week",
            "rank",
            "contract",
            "own_gas",
            "calls",
            "try_divide(own_gas, week_gas) AS share",
        )
    )


def _with_input_digest(traces: DataFrame) -> DataFrame:
    return traces.filter("input IS NOT NULL").selectExpr(
        "*", "unhex(sha2(input, 256)) AS input_digest"
    )


def _count_forwarded_calls(traces: DataFrame) -> DataFrame:
    """Count the ``calls`` forwarded with unchanged input per proxy, block number and implementation."""
    join_keys = ["trace_hash", "block_hash", "input_digest"]
    with_digest = _with_input_digest(traces)
    delegate_calls = with_digest.filter(
        "type = 'DELEGATECALL' AND to_address != from_address"
    ).selectExpr(
        *join_keys,
        "parent_hash",
        "from_address AS proxy",
        "to_address AS implementation",
        BLOCK_NUMBER_EXPR,
    )
    keyed_by_parent = (
        delegate_calls.distinct()
        .drop("trace_hash")
        .withColumnRenamed("parent_hash", "trace_hash")
    )
    delegate_call_counts = stage(
        keyed_by_parent.groupBy(*keyed_by_parent.columns).count()
    )
    # Identify parents by key hash, since far more hashes than full keys fit in a broadcast.
    parent_key_hashes = MeasuredFrame(
        delegate_call_counts.selectExpr(f"{_TRACE_KEY_HASH} AS code").distinct()
    ).rows
    if is_small(parent_key_hashes):
        is_parent = expr(f"{_TRACE_KEY_HASH} = code")
        with_digest = _with_input_digest(
            traces.join(broadcast(parent_key_hashes), is_parent, "left_semi")
        )
    return (
        delegate_call_counts.join(with_digest.select(*join_keys).distinct(), join_keys)
        .groupBy("proxy", "block_number", "implementation")
        .agg(*named(calls="sum(count)"))
    )


def proxy_implementation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each proxy's implementation history as numbered versions with block ranges.

    A forwarded call is a delegate call with the same input as its parent. Switching back to an earlier
    implementation starts a new version.
    """
    order_columns = ["block_number", "implementation"]
    forwarded_calls = running(
        _count_forwarded_calls(Lake.of(spark, data_dir).table("raw_traces")),
        ["proxy"],
        order_columns,
        before={"previous": ("max", "struct(block_number, implementation)")},
        after={"later_calls": ("sum", "calls")},
    )
    implementation_changes = forwarded_calls.filter(
        "NOT implementation <=> previous.implementation"
    ).selectExpr("proxy", *order_columns, "calls + later_calls AS calls_from_here")
    versions = running(
        implementation_changes,
        ["proxy"],
        order_columns,
        before={"earlier": ("sum", "1")},
        after={
            "next": ("min", "struct(block_number, implementation, calls_from_here)")
        },
    )
    return versions.selectExpr(
        "proxy",
        "int(earlier + 1) AS version",
        "implementation",
        "block_number AS from_block",
        "next.block_number AS until_block",
        "calls_from_here - coalesce(next.calls_from_here, 0) AS calls",
    )
