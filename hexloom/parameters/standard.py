"""Decode call parameters according to the ABI standard and compare the results with compatible decoding."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import (
    abi_decoder,
    abi_standard,
    abi_values,
    payloads,
    quantities,
)
from hexloom.functions.sql import let, record
from hexloom.operators.decoding import METHODS
from hexloom.operators.joins import MeasuredFrame
from hexloom.parameters.calls import (
    PARAMETER_COLUMNS,
    explode_leaves,
    join_call_parameters,
)
from hexloom.parameters.catalogue import placed_parameters
from hexloom.sources.lake import Lake


def _standard_leaf(payload: str, slot: str) -> str:
    word = abi_values.digits_at(payload, f"{slot}.head")
    magnitude = f"concat('0x', IF(startswith(exact, '-'), {payloads.negate_word(word)}, {word}))"
    is_lossy = f"contains({slot}.type, 'int') AND length(exact) > 15 AND "
    is_lossy += let("quantity", magnitude, quantities.loses_precision("quantity"))
    leaf = record(text="exact", type=f"{slot}.type", is_lossy=is_lossy)
    return let(
        "exact",
        abi_standard.decode_exact_value(payload, slot),
        f"CASE WHEN exact IS NOT NULL THEN {leaf} END",
    )


def _standard_leaves(layout: str) -> str:
    return abi_decoder.leaves(
        layout, METHODS.row_payloads, _standard_leaf, standard=True
    )


def _is_trivial_match(abi_type: str, word: str) -> str:
    """Build a fast-path predicate covering most parameters: a complete address or hash, or a ``uint256`` below 2^52."""
    zero_count = f"CASE {abi_type} WHEN 'address' THEN 24 WHEN 'uint256' THEN 51 WHEN 'bytes32' THEN 0 END"
    return f"coalesce(octet_length({word}) = {payloads.WORD} AND startswith({word}, repeat('0', {zero_count})), false)"


def standard_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode call parameters into one row per leaf using the ABI standard, with integers as exact strings.

    A parameter that is malformed or has no leaves yields one row with an empty path and a null value.
    ``ok`` is false only if it is malformed: it has a truncated word, invalid padding or array lengths that
    exceed the payload, or it contains or follows a type of unknown width. A ``tuple`` with
    ``components`` is reported as type ``(T1,T2)``.
    """
    lake = Lake.of(spark, data_dir)
    joined = join_call_parameters(
        lake.table("raw_traces"),
        placed_parameters(lake.fragments("method"), METHODS, standard=True),
    )
    return explode_leaves(joined, _standard_leaves("layout")).selectExpr(
        *PARAMETER_COLUMNS,
        "coalesce(leaf.path, '') AS path",
        "leaf.value.type AS leaf_type",
        "leaf.value.text AS value",
        "ok",
    )


def standard_decode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify the call parameter leaves whose standard and compatible values differ.

    ``difference`` is one of:

    ``compatible_fails``  a valid parameter that the stored tables leave undecoded
    ``standard_rejects``  a truncated or incorrectly padded parameter that the stored tables accept
    ``misread``           a value mismatch or a leaf on only one side, e.g. from incorrect nested offsets
    ``precision``         an integer that cannot be represented exactly as a double
    ``padding``           a fixed-size bytes value that includes its word's padding
    """
    lake = Lake.of(spark, data_dir)
    join_keys = ["fragment_id", "abi_hash", "position"]
    compatible = placed_parameters(lake.fragments("method"), METHODS).select(
        *join_keys, "name", "type", "slot", "layout"
    )
    standard = placed_parameters(lake.fragments("method"), METHODS, standard=True)
    standard = standard.selectExpr(
        *join_keys, "slot AS standard_slot", "layout AS standard_layout"
    )
    layouts = MeasuredFrame(compatible.join(standard, join_keys)).rows

    joined = join_call_parameters(lake.table("raw_traces"), layouts)
    is_trivial = _is_trivial_match(
        "type", abi_values.head_word(METHODS.row_payloads, "slot")
    )
    decoded = joined.filter(f"NOT (slot = standard_slot AND {is_trivial})").selectExpr(
        *PARAMETER_COLUMNS,
        f"map_from_entries({_standard_leaves('standard_layout')}) AS by_standard",
        f"map_from_entries({abi_decoder.leaves('layout', METHODS.row_payloads)}) AS by_tables",
    )
    difference = """CASE
        WHEN by_tables IS NULL THEN 'compatible_fails'
        WHEN by_standard IS NULL THEN 'standard_rejects'
        WHEN exact IS NULL OR stored IS NULL THEN 'misread'
        WHEN contains(exact.type, 'int') THEN
            CASE WHEN double(exact.text) != coalesce(stored.number_value, 0) THEN 'misread'
                 WHEN exact.is_lossy THEN 'precision' END
        WHEN exact.type = 'bool' THEN IF(boolean(exact.text) = boolean(stored.text_value), NULL, 'misread')
        WHEN exact.text = stored.text_value THEN NULL
        WHEN exact.type RLIKE '^bytes[0-9]' AND rpad(exact.text, 66, '0') = stored.text_value THEN 'padding'
        ELSE 'misread' END"""
    comparison = record(
        path="path",
        difference=difference,
        standard_value="exact.text",
        compatible_value="coalesce(stored.text_value, string(stored.number_value))",
    )
    # A parameter that fails in one decoder and has no leaves in the other is reported with an empty path.
    has_no_leaves = "coalesce(array_size(map_keys(by_standard)), -1) + coalesce(array_size(map_keys(by_tables)), -1) = -1"
    leaf_maps = f"IF({has_no_leaves}, map('', NULL), coalesce(by_standard, map())), coalesce(by_tables, map())"
    leaves = f"map_zip_with({leaf_maps}, (path, exact, stored) -> {comparison})"
    return decoded.selectExpr(
        *PARAMETER_COLUMNS,
        f"inline(filter(map_values({leaves}), leaf -> leaf.difference IS NOT NULL))",
    )
