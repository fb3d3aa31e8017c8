"""Decode a row's ABI payloads according to a layout, using Spark array functions.

Tuple and array slots are expanded into their component slots, one level at a time, until only
word and text (``string`` or ``bytes``) slots remain. Flat signatures need no expansion. Each slot stores
the JSON emitted ``before`` and ``after`` its value. For ``f(address to, uint8[] ids)`` with two ids::

    layout       "to": address    ,"ids": uint8[]
    one level    "to": address    ,"ids":[ uint8    , uint8 ]
    object      {"to":"0x..."     ,"ids":[ 7.0      , 9.0   ]}

Layouts are joined to the rows as data, so a single expression handles any number of signatures.
"""

from collections.abc import Callable

from hexloom.functions.abi_types import is_text
from hexloom.functions.abi_values import (
    AS_JSON,
    AS_SUCCESS,
    MAX_ARRAY_LENGTH,
    has_word,
    resolve_offset,
    position,
    size_at,
    decode_slot,
    typed_value,
)
from hexloom.functions.payloads import WORD
from hexloom.functions.sql import let, record

# Sentinel type for the placeholder slot of an empty array. An array that fails to decode gets a null type.
_EMPTY = "'[empty]'"
_PAYLOAD = "get(payloads, slot.source)"
_PATH = "concat_ws('.', slot.path, string(i))"

# Type and head position of component ``i`` (1-based) of a ``shape`` whose components start at ``extent.start``.
_MEMBER = "(i - 1) % size(shape.parts)"
PART_TYPE = f"shape.parts[{_MEMBER}]"
PART_HEAD = position(
    f"extent.start + {WORD}L * (shape.starts[{_MEMBER}] + bigint(i - 1) * shape.stride)"
)


def _collect_leaf_slots(
    layout: str,
    standard: bool = False,
    max_slots: int | None = None,
    **extra_fields: str,
) -> str:
    """Flatten a layout into its word and text slots, in order. The ``payloads`` array must be in scope.

    ``extra_fields`` derive additional fields of component ``i`` from its parent ``slot``. With ``standard``,
    offsets and counts must be complete words, and array length is bounded by the payload size: each element
    takes at least one word, so the arrays at one level cannot declare more words than the payload contains.
    Returns null if a level would exceed ``max_slots``; this is checked before the level is expanded.
    """
    content_start = f"IF(shape.indirect, {resolve_offset(_PAYLOAD, 'slot.head', 'slot.origin')}, slot.head)"
    is_readable = f"{_PAYLOAD} IS NOT NULL"
    if standard:
        is_readable += f" AND (NOT shape.indirect OR {has_word(_PAYLOAD, 'slot.head')})"
        is_readable += (
            f" AND (shape.count IS NOT NULL OR {has_word(_PAYLOAD, 'content_at')})"
        )
    extent = record(
        start=f"bigint(content_at) + IF(shape.count IS NULL, {WORD}L, 0L)",
        count=f"CASE WHEN {is_readable} THEN coalesce(shape.count, {size_at(_PAYLOAD, 'content_at')}) END",
    )

    def branch_on_shape(if_composite: str, if_leaf: str) -> str:
        composite = let(
            "extent", let("content_at", content_start, extent), if_composite
        )
        return let(
            "shape",
            f"{layout}.shapes[slot.type]",
            f"IF(shape IS NULL, {if_leaf}, {composite})",
        )

    is_valid_size = (
        f"claimed <= length({_PAYLOAD}) div {WORD}"
        if standard
        else f"extent.count <= {MAX_ARRAY_LENGTH}L"
    )
    has_children = f"extent.count >= 1L AND {is_valid_size}"
    child_slot = record(
        type=f"CASE WHEN {has_children} THEN {PART_TYPE} WHEN extent.count = 0L THEN {_EMPTY} END",
        source="slot.source",
        origin="IF(shape.rebases, int(extent.start), slot.origin)",
        head=PART_HEAD,
        **extra_fields,
    )
    child_slots = f"transform(sequence(1, IF({has_children}, int(extent.count), 1)), i -> {child_slot})"
    expanded = f"flatten(transform(slots, slot -> {branch_on_shape(child_slots, 'array(slot)')}))"
    if standard:
        word_count = branch_on_shape(
            "IF(endswith(slot.type, ']'), double(extent.count) * greatest(shape.stride, 1), 0D)",
            "0D",
        )
        expanded = let(
            "claimed",
            f"aggregate(slots, 0D, (so_far, slot) -> so_far + greatest({word_count}, 0D))",
            expanded,
        )
    if max_slots is not None:
        slot_count = branch_on_shape(f"IF({has_children}, extent.count, 1L)", "1L")
        within_limit = f"size(slots) * {MAX_ARRAY_LENGTH}L <= {max_slots}"
        within_limit += f" OR aggregate(slots, 0L, (so_far, slot) -> so_far + {slot_count}) <= {max_slots}"
        expanded = f"CASE WHEN {within_limit} THEN {expanded} END"
    return f"aggregate(array_repeat(0, {layout}.depth), {layout}.slots, (slots, level) -> {expanded})"


def decode_to_json(layout: str, payloads: str) -> str:
    """Decode payloads to a JSON object keyed by parameter name; null if the layout is null or any parameter fails."""
    slots = _collect_leaf_slots(
        layout,
        shown="slot.shown",
        before="IF(i = 1, concat(slot.before, '['), ',')",
        after="IF(bigint(i) >= extent.count, concat(']', slot.after), '')",
    )
    value = f"coalesce({decode_slot(_PAYLOAD, 'slot', AS_JSON)}, CASE slot.type WHEN {_EMPTY} THEN '' END)"
    # Repeat hidden parameters zero times: they emit no text, but a decoding failure still propagates as null.
    json_part = f"repeat(concat(slot.before, {value}, slot.after), int(slot.shown))"
    json_parts = let("payloads", payloads, f"transform({slots}, slot -> {json_part})")
    json_text = "CASE WHEN NOT exists(pieces, piece -> piece IS NULL) THEN concat('{', concat_ws('', pieces), '}') END"
    return f"CASE WHEN {layout}.slots IS NOT NULL THEN {let('pieces', json_parts, json_text)} END"


def is_decodable(layout: str, payloads: str) -> str:
    """Check whether :func:`decode_to_json` would be non-null, without the cost of building the JSON."""
    slots = _collect_leaf_slots(
        layout, shown="true", before="string(NULL)", after="string(NULL)"
    )
    is_valid = f"{_PAYLOAD} IS NOT NULL AND ({decode_slot(_PAYLOAD, 'slot', AS_SUCCESS)} OR slot.type = {_EMPTY})"
    return f"coalesce({let('payloads', payloads, f'forall({slots}, slot -> {is_valid})')}, false)"


def _read_leaves(slots: str, decoder: Callable[[str, str], str]) -> str:
    leaf = record(path="coalesce(slot.path, '')", value=decoder(_PAYLOAD, "slot"))
    decoded_leaves = f"transform(filter({slots}, slot -> NOT slot.type <=> {_EMPTY}), slot -> {leaf})"
    return let(
        "found",
        decoded_leaves,
        "CASE WHEN NOT exists(found, leaf -> leaf.value IS NULL) THEN found END",
    )


def leaves(
    layout: str,
    payloads: str,
    decoder: Callable[[str, str], str] = typed_value,
    standard: bool = False,
) -> str:
    """Decode a parameter's word and text leaves to structs of dotted ``path`` and ``value``; null if any leaf fails."""
    return let(
        "payloads",
        payloads,
        _read_leaves(_collect_leaf_slots(layout, standard, path=_PATH), decoder),
    )


def decode_bounded_leaves(
    layout: str, payloads: str, max_leaves: int, max_text_digits: int
) -> str:
    """Return a struct with a parameter's :func:`leaves`, or null if they could exceed the count or size limit.

    Multiple offsets can point to the same content, so a small payload can expand into many large values.
    """
    text_slots = f"filter(listed, slot -> {is_text('slot.type')})"
    max_payload_length = "array_max(transform(payloads, payload -> bigint(length(coalesce(payload, X'')))))"
    within_limits = f"listed IS NOT NULL AND size({text_slots}) * {max_payload_length} <= {max_text_digits}"
    result = f"CASE WHEN {within_limits} THEN {record(leaves=_read_leaves('listed', typed_value))} END"
    return let(
        "payloads",
        payloads,
        let(
            "listed",
            _collect_leaf_slots(layout, max_slots=max_leaves, path=_PATH),
            result,
        ),
    )
