"""Detect contracts with anomalous calls, failures or value flows. Outliers warrant investigation but do not prove abuse."""

from pyspark.sql import DataFrame, SparkSession

from hexloom import known
from hexloom.calls.trees import fold_calls
from hexloom.functions import payloads
from hexloom.functions.quantities import to_double
from hexloom.functions.sql import named, record
from hexloom.operators.decoding import readable_abis
from hexloom.operators.joins import (
    MeasuredFrame,
    broadcast_if_small,
    join_catalogue,
    lookup_join,
    union_all,
)
from hexloom.operators.versions import get_latest_versions, get_unretracted_logs
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage

# Additive smoothing: ratios assume this many extra benign calls, so that a single failure does not skew them.
SMOOTHING_PSEUDOCOUNT = 5

# A signal is reported as a reason if at most this fraction of contracts has an equal or higher value.
RARITY_THRESHOLD = 0.05

# Each signal is zero for a normal contract; higher values are more suspicious.
SIGNALS = {
    "failure_share": f"failed / (calls + {SMOOTHING_PSEUDOCOUNT})",
    "undescribed_call_share": f"undescribed_calls / (calls + {SMOOTHING_PSEUDOCOUNT})",
    "undescribed_log_share": f"undescribed_logs / (logs + {SMOOTHING_PSEUDOCOUNT})",
    "silent_transfer_share": f"greatest(transfer_calls - transfer_logs, 0) / (transfer_calls + {SMOOTHING_PSEUDOCOUNT})",
    "reentry_share": f"reentries / (entries + {SMOOTHING_PSEUDOCOUNT})",
    "mean_depth": f"depths / (entries + {SMOOTHING_PSEUDOCOUNT})",
    "drained_share": "coalesce(try_divide(greatest(sent - received, 0), sent), 0)",
    "self_destructs": "double(destructs)",
}

_TRACE_KEY = ["trace_hash", "block_hash"]


def _with_described_flag(df: DataFrame, fragments: DataFrame) -> DataFrame:
    known_fragments = (
        readable_abis(fragments)
        .selectExpr("fragment_id", "true AS is_described")
        .distinct()
    )
    return join_catalogue(df, known_fragments, "fragment_id", "left")


def _with_call_tree_features(traces: DataFrame) -> DataFrame:
    """Compute each call's ``depth``, whether a failure on its path reverted it, and whether it is reentrant.

    A call is reentrant if its callee was already called higher up the path and is not the direct caller.
    """

    def merge_paths(ancestor: str, descendant: str) -> str:
        return record(
            depth=f"{ancestor}.depth + {descendant}.depth + 1",
            is_undone=f"{ancestor}.is_undone OR {descendant}.is_undone",
            entered=f"array_union(array_append({ancestor}.entered, {ancestor}.callee), {descendant}.entered)",
            caller=f"coalesce({descendant}.caller, {ancestor}.callee)",
            callee=f"{descendant}.callee",
        )

    initial_state = record(
        depth="0",
        is_undone="error IS NOT NULL",
        entered="CAST(array() AS ARRAY<BIGINT>)",
        caller="bigint(NULL)",
        callee="xxhash64(to_address)",
    )
    is_reentry = "array_contains(value.entered, value.callee) AND value.callee != value.caller AS is_reentry"
    return fold_calls(traces, initial_state, merge_paths).selectExpr(
        *_TRACE_KEY, "value.depth", "value.is_undone", is_reentry
    )


def _get_canonical_calls(lake: Lake) -> DataFrame:
    """Return the latest mined version of each call, excluding orphaned blocks identified by retracted logs."""
    orphaned_blocks = MeasuredFrame(
        lake.table("raw_logs").filter("removed").select("block_hash").distinct()
    ).rows
    traces = lookup_join(
        lake.table("raw_traces"),
        broadcast_if_small(orphaned_blocks),
        ["block_hash"],
        "left_anti",
    )
    calls = get_latest_versions(
        traces,
        ["trace_hash"],
        "from_address",
        "to_address",
        "type",
        "error IS NOT NULL AS has_failed",
        "parent_hash IS NOT NULL AS is_inner",
        "type LIKE 'CREATE%' OR coalesce(octet_length(input), 0) > 2 AS runs_code",
        f"IF(type LIKE 'CREATE%', NULL, {payloads.complete_selector()}) AS fragment_id",
        f"IF(type != 'DELEGATECALL', {to_double('value')}, NULL) AS coin",
    )
    return calls.join(_with_call_tree_features(traces), _TRACE_KEY)


def _get_call_counts(lake: Lake) -> DataFrame:
    participants = _with_described_flag(
        _get_canonical_calls(lake), lake.fragments("method")
    ).selectExpr(
        "*", "stack(2, to_address, true, from_address, false) AS (contract, is_callee)"
    )
    is_incoming_method_call = "is_callee AND fragment_id IS NOT NULL"
    is_transfer = (
        f"NOT is_undone AND type = 'CALL' AND fragment_id = '{known.TRANSFER_SELECTOR}'"
    )
    return participants.selectExpr(
        "contract",
        "int(IF(is_callee, runs_code, is_inner OR type = 'SELFDESTRUCT')) AS signs_of_code",
        f"int({is_incoming_method_call}) AS calls",
        f"int({is_incoming_method_call} AND has_failed) AS failed",
        f"int({is_incoming_method_call} AND is_described IS NULL) AS undescribed_calls",
        f"int({is_incoming_method_call} AND {is_transfer}) AS transfer_calls",
        "int(is_callee) AS entries",
        "int(is_callee AND is_reentry) AS reentries",
        "IF(is_callee, depth, 0) AS depths",
        "int(NOT is_callee AND NOT is_undone AND type = 'SELFDESTRUCT') AS destructs",
        "IF(is_callee AND NOT is_undone, coin, NULL) AS received",
        "IF(is_callee OR is_undone, NULL, coin) AS sent",
    )


def _get_log_counts(lake: Lake) -> DataFrame:
    fragments = lake.fragments("event")
    transfer_fragments = fragments.filter(
        fragments.hashable_signature == known.TRANSFER_EVENT
    ).selectExpr("fragment_id", "1 AS transfer_logs")
    logs = get_unretracted_logs(
        lake.table("raw_logs"),
        "address AS contract",
        f"{payloads.first_topic()} AS fragment_id",
    )
    flagged_logs = join_catalogue(
        _with_described_flag(logs, fragments),
        transfer_fragments.distinct(),
        "fragment_id",
        "left",
    )
    return flagged_logs.selectExpr(
        "contract",
        "1 AS logs",
        "int(is_described IS NULL) AS undescribed_logs",
        "transfer_logs",
    )


def suspicious_contract_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's signals, anomaly ``score`` and ``reasons`` (rarest signal first).

    A contract is an address that was created, was called with input, or made an internal call. Re-mined
    calls are deduplicated, and calls reverted by an ancestor's failure transfer no native coin or tokens.

    A signal's tail probability is the fraction of contracts with an equal or higher value. The score is
    the sum of the negative log tail probabilities (based on Li et al., "ECOD", 2022). Values are bucketed
    on a log scale, so the distribution table stays small regardless of the number of contracts.
    """
    lake = Lake.of(spark, data_dir)
    counts = union_all([_get_call_counts(lake), _get_log_counts(lake)]).filter(
        "contract IS NOT NULL"
    )
    totals = counts.groupBy("contract").agg(
        *named(**{name: f"coalesce(sum({name}), 0)" for name in counts.columns[1:]})
    )
    contracts = stage(
        totals.filter("signs_of_code > 0").selectExpr(
            "contract",
            "calls",
            *(f"{expr} AS {name}" for name, expr in SIGNALS.items()),
        )
    )
    bucketed_signals = contracts.unpivot(
        "contract", list(SIGNALS), "signal", "strength"
    ).selectExpr("contract", "signal", "floor(8 * log2(1 + 100 * strength)) AS step")
    tail_probabilities = (
        bucketed_signals.groupBy("signal", "step")
        .count()
        .selectExpr(
            "signal",
            "step",
            "sum(count) OVER (PARTITION BY signal ORDER BY step DESC) / sum(count) OVER (PARTITION BY signal) AS tail",
        )
    )
    scores = (
        lookup_join(bucketed_signals, tail_probabilities, ["signal", "step"])
        .groupBy("contract")
        .agg(
            *named(
                score="sum(ln(1 / tail))",
                reasons=f"sort_array(collect_list(struct(tail, signal)) FILTER (WHERE tail <= {RARITY_THRESHOLD})).signal",
            )
        )
    )
    return scores.join(contracts, "contract")
