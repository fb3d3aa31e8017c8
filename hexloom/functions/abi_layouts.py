"""Build layouts that map ABI entries to the slots their parameters are decoded from.

A *slot* locates a value: its ABI ``type``, the ``source`` payload that contains it, the position of
its ``head`` and the ``origin`` that its offsets are relative to. A *layout* has one slot per parameter,
the ``shapes`` of their tuple and array types, and the maximum nesting ``depth``.
"""

from hexloom.functions import abi_types, abi_values
from hexloom.functions.payloads import (
    WORD,
    call_digits,
    data_digits,
    topic,
    topic_count,
)
from hexloom.functions.sql import json_string, record

# The ways event parameters can be split between a log's topics and data.
PLACEMENTS = ("topics", "data", "flagged")


def placement(data: str = "data", topics: str = "topics") -> str:
    """Infer where a log's parameters are stored: all in topics, all in data, or split by their ``indexed`` flags."""
    return f"CASE WHEN {data} IN ('', '0x') THEN 'topics' WHEN contains({topics}, ',') THEN 'flagged' ELSE 'data' END"


def call_payloads(call_input: str = "input") -> str:
    """Return a call's payload array, which holds only the calldata after the selector."""
    return f"array({call_digits(call_input)})"


def log_payloads(data: str = "data", topics: str = "topics") -> str:
    """Return a log's payload array: its data, then the three topics after the event id (null where missing)."""
    topic_payloads = (
        f"IF({topic_count(topics)} > {n}, {data_digits(topic(n, topics))}, NULL)"
        for n in (1, 2, 3)
    )
    return f"array({data_digits(data)}, {', '.join(topic_payloads)})"


def assign_slots(entries: str, shapes: str = "shapes", where: str = "'data'") -> str:
    """Map ABI entries to slots for the given placement, including their ``position``, ``name`` and ``indexed``.

    Source 0 is the data and source n is the nth indexed topic. The source is null if the placement
    requires an ``indexed`` flag and the entry has none.
    """

    def is_in_topic(entry: str) -> str:
        return f"CASE {where} WHEN 'data' THEN false WHEN 'topics' THEN true ELSE {entry}.indexed END"

    preceding = f"slice({entries}, 1, place)"
    topic_index = f"1 + size(filter({preceding}, other -> {is_in_topic('other')}))"
    word_offset = abi_types.total_head_words(
        f"filter({preceding}, other -> NOT {is_in_topic('other')}).type", shapes
    )
    slot = record(
        position="place + 1",
        name="entry.name",
        type="entry.type",
        indexed="entry.indexed",
        source=f"CASE {is_in_topic('entry')} WHEN true THEN {topic_index} WHEN false THEN 0 END",
        origin="1",
        head=f"IF({is_in_topic('entry')}, 1, {abi_values.position(f'1L + {WORD}L * {word_offset}')})",
    )
    return f"transform({entries}, (entry, place) -> {slot})"


def _build_slot(parameter: str, **extra_fields: str) -> str:
    return record(
        **{
            field: f"{parameter}.{field}"
            for field in ("type", "source", "origin", "head")
        },
        **extra_fields,
    )


def object_layout(parameters: str, shapes: str = "shapes") -> str:
    """Build the layout for decoding parameter slots to a JSON object. For duplicate names, only the last is emitted."""

    def is_last_occurrence(entry: str) -> str:
        return f"NOT array_contains(slice({parameters}.name, {entry}.position + 1, size({parameters})), {entry}.name)"

    needs_comma = f"exists({parameters}, other -> other.position < entry.position AND {is_last_occurrence('other')})"
    key_prefix = f"concat(IF({needs_comma}, ',', ''), {json_string('entry.name')}, ':')"
    slot = _build_slot(
        "entry", shown=is_last_occurrence("entry"), before=key_prefix, after="''"
    )
    return record(
        slots=f"transform({parameters}, entry -> {slot})",
        shapes=shapes,
        depth=abi_types.depth(f"{parameters}.type", shapes),
    )


def parameter_layout(parameter: str, shapes: str = "shapes") -> str:
    """Build the layout for decoding a single parameter slot into its leaves."""
    return record(
        slots=f"array({_build_slot(parameter, path='string(NULL)')})",
        shapes=shapes,
        depth=f"coalesce({shapes}[{parameter}.type].depth, 0)",
    )
