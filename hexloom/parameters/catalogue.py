"""Parameter definitions from ABI fragments, one row per parameter."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import abi_layouts, abi_types
from hexloom.operators.decoding import (
    CATALOGUES,
    Catalogue,
    place_parameters,
    readable_abis,
)
from hexloom.operators.joins import union_all
from hexloom.sources.lake import Lake


def placed_parameters(
    fragments: DataFrame,
    catalogue: Catalogue,
    side: str = "inputs",
    standard: bool = False,
) -> DataFrame:
    """Return one row per readable ABI, placement and input (or output), with its ``kind`` and ``layout``."""
    abis = readable_abis(fragments).selectExpr(
        "*", f"{abi_types.parse_entries('abi', 'outputs')} AS outputs"
    )
    return (
        place_parameters(abis, catalogue, side, standard)
        .selectExpr(
            "fragment_id",
            "placement",
            "abi_hash",
            "shapes",
            "explode(parameters) AS slot",
        )
        .selectExpr(
            "* EXCEPT (shapes)",
            "slot.position",
            "slot.name",
            "slot.type",
            f"{abi_types.kind('slot.type')} AS kind",
            f"{abi_layouts.parameter_layout('slot')} AS layout",
        )
    )


def abi_fragment_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs of all readable method and event ABIs, with their kind, head offset and head size in words."""
    lake = Lake.of(spark, data_dir)
    abis = union_all(
        readable_abis(lake.fragments(name)).selectExpr(f"'{name}' AS catalogue", "*")
        for name in CATALOGUES
    )
    entries = abis.selectExpr(
        "*", f"{abi_types.build_shape_map('inputs.type')} AS shapes"
    ).selectExpr("*", "posexplode(inputs) AS (earlier, entry)")
    return entries.selectExpr(
        "catalogue",
        "fragment_id",
        "abi_hash",
        "earlier + 1 AS position",
        "entry.*",
        f"{abi_types.kind('entry.type')} AS kind",
        f"{abi_types.total_head_words('slice(inputs.type, 1, earlier)')} AS head_start",
        f"{abi_types.head_words('entry.type')} AS head_words",
    )
