"""SQL table functions that explode a call or a log into one row per parameter::

    SELECT trace_hash, p.name, p.number_value
    FROM traces, LATERAL call_parameters('{"inputs": [{"name": "id", "type": "uint8"}]}', input) AS p

The ABI can be a string literal or a column. ``ok`` indicates whether the parameter was decoded, and ``all_ok``
whether every parameter of the input row was, as the decoded tables require. ``leaves`` holds its scalar values at
any depth, each as a number or a string; scalar parameters also expose their value directly. Integers are returned
as numbers, including zero. An invalid ABI yields no rows, and a truncated or non-hex payload fails the parameters
that depend on it.

``call_parameters`` and ``event_parameters`` parse the ABI for every row. For large tables, apply ``prepare_abi``
before the join and use the ``prepared_`` functions. Each function is planned as a single generator, with no shuffle.
"""

from hexloom.functions import abi_decoder, abi_layouts, abi_types, abi_values
from hexloom.functions.sql import let, literal, record

TABLE_RETURN_TYPE = """TABLE(position INT, name STRING, type STRING, ok BOOLEAN, all_ok BOOLEAN,
                 text_value STRING, number_value DOUBLE,
                 leaves ARRAY<STRUCT<path: STRING, text_value: STRING, number_value: DOUBLE>>)"""

_PARAMETER_SLOTS_TYPE = """ARRAY<STRUCT<position: INT, name: STRING, type: STRING, indexed: BOOLEAN,
                          source: INT, origin: INT, head: INT>>"""
PREPARED_ABI_TYPE = f"STRUCT<shapes: {abi_types.SHAPES_TYPE}, placed: MAP<STRING, {_PARAMETER_SLOTS_TYPE}>>"

_ALL_PLACEMENTS = ", ".join(map(literal, abi_layouts.PLACEMENTS))


def prepare(abi: str, placements: str = _ALL_PLACEMENTS) -> str:
    """Precompute an ABI's type shapes and its input slots for each placement."""
    entry = f"struct(way, {abi_layouts.assign_slots('inputs', where='way')})"
    prepared = record(
        shapes="shapes",
        placed=f"map_from_entries(transform(array({placements}), way -> {entry}))",
    )
    return let(
        "inputs",
        abi_types.inputs(abi),
        let("shapes", abi_types.build_shape_map("inputs.type"), prepared),
    )


def _decode_typed_value(payload: str, slot: str) -> str:
    numeric_zero = record(text_value="string(NULL)", number_value="0D")
    is_uint_zero = f"startswith({slot}.type, 'uint') AND spelled.text_value = '0'"
    return let(
        "spelled",
        abi_values.typed_value(payload, slot),
        f"IF({is_uint_zero}, {numeric_zero}, spelled)",
    )


def _rows(prepared: str, placement: str, payloads: str) -> str:
    layout = abi_layouts.parameter_layout("own", "ready.shapes")
    leaves = let(
        "layout", layout, abi_decoder.leaves("layout", "sources", _decode_typed_value)
    )
    flat_leaf = record(
        path="leaf.path",
        text_value="leaf.value.text_value",
        number_value="leaf.value.number_value",
    )
    decoded = record(own="own", leaves=f"transform({leaves}, leaf -> {flat_leaf})")
    value_columns = ("text_value", "number_value")
    row = record(
        **{name: f"one.own.{name}" for name in ("position", "name", "type")},
        ok="one.leaves IS NOT NULL",
        all_ok="forall(tried, other -> other.leaves IS NOT NULL)",
        **{
            name: f"IF(get(one.leaves, 0).path = '', get(one.leaves, 0).{name}, NULL)"
            for name in value_columns
        },
        leaves="one.leaves",
    )
    rows = let(
        "tried",
        f"transform(ready.placed[{placement}], own -> {decoded})",
        f"transform(tried, one -> {row})",
    )
    sources = f"transform({payloads}, given -> IF(unhex(string(given)) IS NULL, NULL, binary(lower(string(given)))))"
    return f"SELECT inline({let('ready', prepared, let('sources', sources, rows))})"


def of_prepared_call(prepared: str, call_input: str) -> str:
    return _rows(prepared, "'data'", abi_layouts.call_payloads(call_input))


def of_prepared_event(prepared: str, data: str, topics: str) -> str:
    return _rows(
        prepared,
        abi_layouts.placement(data, topics),
        abi_layouts.log_payloads(data, topics),
    )


def of_call(abi: str, call_input: str) -> str:
    return of_prepared_call(prepare(abi, "'data'"), call_input)


def of_event(abi: str, data: str, topics: str) -> str:
    return of_prepared_event(
        prepare(abi, abi_layouts.placement(data, topics)), data, topics
    )
