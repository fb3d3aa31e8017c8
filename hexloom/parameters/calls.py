"""Call parameters and return values, one row per value.

Unlike in the decoded tables, a parameter that fails to decode does not affect the call's other parameters.
Every trace is joined to every distinct readable ABI for its selector.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hexloom import known
from hexloom.functions import abi_decoder, abi_values, payloads
from hexloom.functions.abi_values import AS_COLUMNS
from hexloom.functions.sql import let, literal, named, record
from hexloom.operators.decoding import METHODS
from hexloom.operators.joins import join_catalogue
from hexloom.operators.versions import get_latest_versions
from hexloom.parameters.catalogue import placed_parameters
from hexloom.parameters.expansion import leaf_rows
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import Staged

MAX_BATCH_DEPTH = 32

# Limits on decoding a parameter within a single row, which cap the row size at a few tens of megabytes.
MAX_LEAVES_IN_A_ROW = 100_000
MAX_TEXT_DIGITS_IN_A_ROW = 1 << 25

PARAMETER_COLUMNS = ("trace_hash", "block_hash", "abi_hash", "position", "name", "type")
_PAYLOAD = f"{payloads.call_digits()} AS payload"


def join_call_parameters(
    traces: DataFrame, parameters: DataFrame, payload_column: str = "input"
) -> DataFrame:
    """Join each distinct trace, with its payload column, to the parameters for its selector.

    Traces whose selector has no matching parameters are filtered out before the shuffle.
    """
    calls = traces.selectExpr(
        "trace_hash",
        "block_hash",
        f"{payloads.selector()} AS fragment_id",
        payload_column,
    )
    matched_calls = join_catalogue(
        calls, parameters.select("fragment_id"), "fragment_id", "left_semi"
    )
    return join_catalogue(matched_calls.distinct(), parameters, "fragment_id")


def _parameters_of_kinds(
    fragments: DataFrame, kinds: Sequence[str], side: str = "inputs"
) -> DataFrame:
    return placed_parameters(fragments, METHODS, side).filter(col("kind").isin(*kinds))


def _decode_scalar_values(
    call_params: DataFrame, digits: str, kinds: Sequence[str]
) -> DataFrame:
    decoders = {
        "word": abi_values.word_value("type", "word", AS_COLUMNS),
        "text": let(
            "payload", digits, abi_values.text_value("payload", "slot", AS_COLUMNS)
        ),
    }
    value_expr = (
        "CASE kind "
        + " ".join(f"WHEN '{kind}' THEN {decoders[kind]}" for kind in kinds)
        + " END"
    )
    return (
        call_params.selectExpr(
            "*", f"{abi_values.digits_at(digits, 'slot.head')} AS word"
        )
        .selectExpr(*PARAMETER_COLUMNS, f"{value_expr} AS value")
        .selectExpr(
            *PARAMETER_COLUMNS, "value.*", f"{abi_values.is_decoded('value')} AS ok"
        )
    )


def decode_scalar_parameters(lake: Lake, kind: str) -> DataFrame:
    """Decode parameters of kind ``word`` or ``text``, returning one row per call and parameter."""
    call_params = join_call_parameters(
        lake.table("raw_traces"), _parameters_of_kinds(lake.fragments("method"), [kind])
    )
    return _decode_scalar_values(call_params, payloads.call_digits(), [kind])


def explode_leaves(call_params: DataFrame, leaves: str) -> DataFrame:
    """Explode parameters into one row per ``leaf``. Undecodable (not ``ok``) or empty parameters get a null leaf."""
    return (
        call_params.selectExpr(*PARAMETER_COLUMNS, f"{leaves} AS leaves")
        .selectExpr("*", "leaves IS NOT NULL AS ok")
        .selectExpr(*PARAMETER_COLUMNS, "ok", "explode_outer(leaves) AS leaf")
    )


def parameter_leaves(
    lake: Lake, kind: str, place: str, max_leaves: int = MAX_LEAVES_IN_A_ROW
) -> DataFrame:
    """Return one row per call and composite parameter leaf; ``place`` is SQL deriving its position from ``leaf.path``.

    The fast path decodes a parameter's leaves into an array within its row. Parameters that exceed the count or
    size limit fall back to :func:`~hexloom.parameters.expansion.leaf_rows`, which gives the same result in bounded memory.
    """
    call_params = join_call_parameters(
        lake.table("raw_traces"), _parameters_of_kinds(lake.fragments("method"), [kind])
    )
    bounded_leaves = abi_decoder.decode_bounded_leaves(
        "layout", METHODS.row_payloads, max_leaves, MAX_TEXT_DIGITS_IN_A_ROW
    )
    decoded = call_params.selectExpr("*", f"{bounded_leaves} AS few").selectExpr(
        *PARAMETER_COLUMNS,
        "few.leaves",
        f"IF(few IS NULL, struct({_PAYLOAD}, layout), NULL) AS large",
    )
    staged = Staged(decoded, large="count(large)")
    rows = explode_leaves(staged.rows.filter("large IS NULL"), "leaves")
    if staged.metrics["large"]:
        rows = rows.unionByName(
            leaf_rows(
                staged.rows.filter("large IS NOT NULL").select(
                    *PARAMETER_COLUMNS, "large.*"
                )
            )
        )
    return rows.selectExpr(*PARAMETER_COLUMNS, place, "leaf.value.*", "ok")


def abi_leaf_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten array and tuple call parameters of any depth or size into one row per leaf, with its dotted path.

    A recursive query expands one level at a time. Parameters that are undecodable or have no leaves get an empty path.
    """
    lake = Lake.of(spark, data_dir)
    call_params = join_call_parameters(
        lake.table("raw_traces"),
        _parameters_of_kinds(lake.fragments("method"), ["array", "tuple", "nested"]),
    )
    rows = leaf_rows(call_params.selectExpr(*PARAMETER_COLUMNS, _PAYLOAD, "layout"))
    return rows.selectExpr(
        *PARAMETER_COLUMNS, "coalesce(leaf.path, '') AS path", "leaf.value.*", "ok"
    )


def abi_word_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the integer, address, boolean and fixed-bytes parameters of all calls."""
    return decode_scalar_parameters(Lake.of(spark, data_dir), "word")


def abi_text_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ``string`` and ``bytes`` parameters of all calls."""
    return decode_scalar_parameters(Lake.of(spark, data_dir), "text").drop(
        "number_value"
    )


def abi_array_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode flat array call parameters into one row per element. Undecodable or empty arrays get element 0."""
    return parameter_leaves(
        Lake.of(spark, data_dir), "array", "coalesce(int(leaf.path), 0) AS element"
    )


def abi_tuple_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode flat tuple call parameters into one row per member. Undecodable tuples get member 0."""
    return parameter_leaves(
        Lake.of(spark, data_dir), "tuple", "coalesce(int(leaf.path), 0) AS member"
    )


def abi_nested_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode nested call parameters into one row per leaf. The path is empty if decoding fails or finds no leaves."""
    return parameter_leaves(
        Lake.of(spark, data_dir), "nested", "coalesce(leaf.path, '') AS path"
    )


def trace_return_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the ``word`` and ``text`` return values of successful calls using their ABI outputs."""
    lake = Lake.of(spark, data_dir)
    successful_traces = lake.table("raw_traces").filter(
        "error IS NULL AND startswith(output, '0x')"
    )
    kinds = ["word", "text"]
    call_outputs = join_call_parameters(
        successful_traces,
        _parameters_of_kinds(lake.fragments("method"), kinds, side="outputs"),
        "output",
    )
    return _decode_scalar_values(
        call_outputs, payloads.data_digits("output"), kinds
    ).drop("name")


def inner_calls(
    call_input: str, batch_selector: str, max_depth: int = MAX_BATCH_DEPTH
) -> str:
    """Return SQL that extracts all calls from a batch and its nested batches, as structs of path, depth and input."""

    def decode_element(head: str, origin: str) -> str:
        return f"concat('0x', {abi_values.content('packed', head, origin)})"

    elements = let(
        "packed",
        payloads.call_digits("batch.input"),
        abi_values.decode_dynamic_array("packed", "1", decode_element),
    )
    call_struct = record(
        path="concat_ws('.', batch.path, string(place + 1))",
        depth="level",
        input="inner_input",
    )
    unpacked = f"transform(coalesce({elements}, array()), (inner_input, place) -> {call_struct})"
    batches = f"filter(state.newest, call -> startswith(call.input, {literal(batch_selector)}))"
    next_level = f"flatten(transform({batches}, batch -> {unpacked}))"
    root_level = f"array({record(path='string(NULL)', depth='0', input=call_input)})"
    next_state = let(
        "calls", next_level, record(found="concat(state.found, calls)", newest="calls")
    )
    return f"""aggregate(sequence(1, {max_depth}), {record(found=f"slice({root_level}, 1, 0)", newest=root_level)},
                         (state, level) -> IF(size(state.newest) = 0, state, {next_state}), state -> state.found)"""


def multicall_inner_calls(
    spark: SparkSession, data_dir: str, batch_selector: str = known.MULTICALL_SELECTOR
) -> DataFrame:
    """Return the inner calls of successful batch transactions, including nested batches, with their signatures.

    ``path`` holds a call's dot-separated positions, up to ``MAX_BATCH_DEPTH`` levels deep. A batch that fails
    to decode produces no rows.
    """
    lake = Lake.of(spark, data_dir)
    batch_input = f"IF(status = '0x1' AND startswith(input, {literal(batch_selector)}), input, NULL) AS batch_input"
    batches = get_latest_versions(
        lake.table("raw_transactions"), ["transaction_hash"], batch_input
    )
    calls = batches.filter("batch_input IS NOT NULL").selectExpr(
        "transaction_hash", f"inline({inner_calls('batch_input', batch_selector)})"
    )
    signatures = (
        lake.fragments("method")
        .groupBy(*named(selector="fragment_id"))
        .agg(*named(hashable_signature="min(hashable_signature)"))
    )
    with_selector = calls.selectExpr("*", f"{payloads.complete_selector()} AS selector")
    with_signature = join_catalogue(with_selector, signatures, "selector", "left")
    return with_signature.select(
        "transaction_hash", "path", "depth", "selector", "hashable_signature", "input"
    )
