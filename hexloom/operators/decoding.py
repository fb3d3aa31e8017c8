"""Join ABI fragments to calls and logs, and decode their payloads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hexloom.functions import (
    abi_decoder,
    abi_layouts,
    abi_standard,
    abi_types,
    payloads,
)
from hexloom.functions.sql import named, explode_non_null
from hexloom.operators.joins import join_catalogue


@dataclass(frozen=True)
class Catalogue:
    """SQL expressions for joining rows to their ABI fragments and extracting their payloads."""

    name: str
    row_id: str
    row_placement: str
    row_payloads: str
    placements: tuple[str, ...]
    applies: str = "true"
    """Additional join condition between a row and a fragment with a matching id."""


METHODS = Catalogue(
    "method", payloads.selector(), "'data'", abi_layouts.call_payloads(), ("data",)
)
EVENTS = Catalogue(
    "event",
    payloads.first_topic(),
    abi_layouts.placement(),
    abi_layouts.log_payloads(),
    abi_layouts.PLACEMENTS,
)
CATALOGUES = {catalogue.name: catalogue for catalogue in (METHODS, EVENTS)}


def readable_abis(fragments: DataFrame) -> DataFrame:
    """Return each distinct ``fragment_id`` and parseable ``abi``, with ``abi_hash`` and the parsed ``inputs``."""
    distinct = fragments.select("fragment_id", "abi").distinct()
    return distinct.selectExpr(
        "*",
        "sha2(abi, 256) AS abi_hash",
        f"{explode_non_null(abi_types.inputs())} AS inputs",
    )


def place_parameters(
    abis: DataFrame,
    catalogue: Catalogue,
    entries_column: str = "inputs",
    standard: bool = False,
) -> DataFrame:
    """Explode each ABI into one row per ``placement``, adding its ``shapes`` and slot-assigned ``parameters``."""
    placements = ", ".join(f"'{name}'" for name in catalogue.placements)
    parameters = abi_layouts.assign_slots(entries_column, where="placement")
    if standard:
        abis = abis.withColumn(
            entries_column,
            expr(abi_standard.parse_expanded_entries("abi", entries_column)),
        )
        parameters = abi_standard.invalidate_after_unknown_type(parameters)
    return (
        abis.selectExpr(
            "*",
            f"{abi_types.build_shape_map(f'{entries_column}.type', standard)} AS shapes",
        )
        .selectExpr("*", f"explode(array({placements})) AS placement")
        .selectExpr("*", f"{parameters} AS parameters")
    )


def join_fragments(
    df: DataFrame, fragments: DataFrame, catalogue: Catalogue, how: str = "inner"
) -> DataFrame:
    """Join rows to fragments on id and placement; ids are compared case-sensitively."""
    condition = f"{catalogue.row_id} = fragment_id AND {catalogue.row_placement} = placement AND {catalogue.applies}"
    return join_catalogue(df, fragments, expr(condition), how)


def layouts(fragments: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Build the ``layout`` of each distinct fragment and placement; ``described_at`` is its earliest arrival time."""
    distinct = fragments.groupBy("fragment_id", "hashable_signature", "abi").agg(
        *named(described_at="min(arrived_at)")
    )
    return place_parameters(
        distinct.selectExpr("*", f"{abi_types.inputs()} AS inputs"), catalogue
    ).selectExpr(
        "fragment_id",
        "placement",
        "IF(abi IS NULL, NULL, hashable_signature) AS hashable_signature",
        "abi",
        "described_at",
        "abi IS NOT NULL AS has_abi",
        "inputs IS NOT NULL AS is_readable",
        "array_size(filter(inputs, entry -> entry.indexed)) AS indexed_inputs",
        f"{abi_layouts.object_layout('parameters')} AS layout",
    )


def decode(
    df: DataFrame, fragment_layouts: DataFrame, catalogue: Catalogue, output_column: str
) -> DataFrame:
    """Decode payloads to JSON in ``output_column``, returning one row per matching fragment, with its columns.

    The JSON object is null unless every parameter decodes, and an unmatched row is kept once. Partitioning
    is preserved as long as the fragments are small enough to broadcast.
    """
    decode_expr = abi_decoder.decode_to_json("layout", catalogue.row_payloads)
    joined = join_fragments(df, fragment_layouts, catalogue, "left")
    return joined.selectExpr(
        "* EXCEPT (layout, placement)", f"{decode_expr} AS {output_column}"
    )


def decode_successes(
    df: DataFrame, fragment_layouts: DataFrame, catalogue: Catalogue, output_column: str
) -> DataFrame:
    """Return the rows of :func:`decode` whose decoded object is not null."""
    decode_expr = abi_decoder.decode_to_json("layout", catalogue.row_payloads)
    joined = join_fragments(df, fragment_layouts, catalogue)
    return joined.selectExpr(
        "* EXCEPT (layout, placement)",
        f"{explode_non_null(decode_expr)} AS {output_column}",
    )
