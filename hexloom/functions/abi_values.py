"""Reading single values out of a payload, by the compatible rules.

A payload is hex digits held as binary, and positions in it count from 1. It may be cut anywhere: a
cut word is the number that its remaining digits spell, and what a wholly absent word means depends
on the type.
"""

from collections.abc import Callable
from typing import NamedTuple

from hexloom.functions import abi_types
from hexloom.functions.payloads import (
    WORD,
    is_all_zeros,
    ascii_substr,
    signed_double,
    unsigned_double,
)
from hexloom.functions.sql import json_string, let, record

# By the compatible rules, an array that claims more elements than this is taken for damaged and fails.
MAX_ARRAY_LENGTH = 10_000

_OUT_OF_BOUNDS_POSITION = "2000000000L"


def position(start: str) -> str:
    """Any position, however wild, as an int; null lies past the end too."""
    return f"int(least({start}, {_OUT_OF_BOUNDS_POSITION}))"


def digits_at(payload: str, start: str, length: str = str(WORD)) -> str:
    """The digits of a payload from position ``start``; fewer or none past its end."""
    return f"string(substr({payload}, {start}, {length}))"


def has_word(payload: str, start: str) -> str:
    """Whether a whole word lies at position ``start``."""
    return f"(bigint({start}) + {WORD - 1}L <= length({payload}))"


def head_word(payloads: str, slot: str) -> str:
    """The digits of a slot's head."""
    return digits_at(f"get({payloads}, {slot}.source)", f"{slot}.head")


def size_at(payload: str, start: str) -> str:
    """The offset, length or count word at ``start``; null if it is absent. Huge values saturate."""
    is_small = f"lpad(size_word, {WORD}, binary('0')) < binary(concat(repeat('0', {WORD - 9}), '1'))"
    size = f"IF({is_small}, bigint(conv(string(substr(size_word, -8)), 16, 10)), {_OUT_OF_BOUNDS_POSITION})"
    return let("size_word", f"substr({payload}, {start}, {WORD})", size)


def resolve_offset(payload: str, head: str, origin: str) -> str:
    """The position that the offset at ``head`` points at; past the end if the offset is absent."""
    return position(f"bigint({origin}) + 2L * {size_at(payload, head)}")


def content(payload: str, head: str, origin: str) -> str:
    """The digits of the ``string`` or ``bytes`` at ``head``, shortened at the payload's end; null if it fails."""
    digits = digits_at(
        payload,
        f"length_at + {WORD}",
        position(f"2L * {size_at(payload, 'length_at')}"),
    )
    present = f"CASE WHEN length_at <= length({payload}) THEN {digits} END"
    return let("length_at", resolve_offset(payload, head, origin), present)


def decode_dynamic_array(
    payload: str, head: str, element: Callable[[str, str], str]
) -> str:
    """The elements of the top-level ``T[]`` at ``head``; null if it or any element fails.

    ``element(head, origin)`` reads one element whose head takes a single word.
    """
    read = element(f"count_at + {WORD} * (nth + 1)", f"count_at + {WORD}")
    elements = f"transform(array_repeat(0, int(element_count)), (zero, nth) -> {read})"
    whole = let(
        "elements",
        elements,
        "CASE WHEN NOT exists(elements, item -> item IS NULL) THEN elements END",
    )
    counted = let(
        "element_count",
        size_at(payload, "count_at"),
        f"IF(element_count <= {MAX_ARRAY_LENGTH}L, {whole}, NULL)",
    )
    return let("count_at", resolve_offset(payload, head, "1"), counted)


def decode_utf8(digits: str) -> str:
    """Hex digits as text; null for an odd number of digits or invalid UTF-8."""
    return f"CASE WHEN octet_length({digits}) % 2 = 0 THEN try_validate_utf8(string(unhex({digits}))) END"


class OutputFormat(NamedTuple):
    """How values are presented: SQL for a number, for text that never needs escaping, and for any text."""

    number: Callable[[str], str]
    plain_text: Callable[[str], str]
    free_text: Callable[[str], str]


def _text_column(text: str) -> str:
    return record(text_value=text, number_value="double(NULL)")


AS_JSON = OutputFormat(
    "string({})".format, """concat('"', {}, '"')""".format, json_string
)
AS_COLUMNS = OutputFormat(
    record(text_value="string(NULL)", number_value="{}").format,
    _text_column,
    _text_column,
)
AS_SUCCESS = OutputFormat(
    lambda number: "true", "{} IS NOT NULL".format, "{} IS NOT NULL".format
)


def word_value(abi_type: str, word: str, form: OutputFormat) -> str:
    """The value of a type that fits in one word, given that word's digits. Uses no lambda, so it is compiled.

    Integers are numbers, except that an unsigned zero is the text ``0``. Booleans are the texts
    ``True`` and ``False``. Addresses and fixed bytes are ``0x`` text; the latter keep the whole word.
    """
    return f"""CASE
        WHEN {abi_type} = 'address' THEN {form.plain_text(f"concat('0x', {ascii_substr(word, 25, 40)})")}
        WHEN startswith({abi_type}, 'uint')
            THEN IF({is_all_zeros(word)}, {form.plain_text("'0'")}, {form.number(unsigned_double(word))})
        WHEN startswith({abi_type}, 'bytes') THEN {form.plain_text(f"concat('0x', {word})")}
        WHEN {abi_type} = 'bool' AND {word} != '' THEN {form.plain_text(f"IF(endswith({word}, '0'), 'False', 'True')")}
        WHEN startswith({abi_type}, 'int') AND {word} != '' THEN {form.number(signed_double(word))} END"""


def content_value(abi_type: str, digits: str, form: OutputFormat) -> str:
    """The value of a ``string``, or of ``bytes`` as ``0x`` text, given the digits of its content."""
    as_bytes = form.plain_text(f"concat('0x', {digits})")
    as_string = form.free_text(decode_utf8(digits))
    return f"IF({abi_type} = 'bytes', {as_bytes}, {as_string})"


def text_value(payload: str, slot: str, form: OutputFormat) -> str:
    """The value of a ``string`` or ``bytes`` slot."""
    digits = content(payload, f"{slot}.head", f"{slot}.origin")
    return let("digits", digits, content_value(f"{slot}.type", "digits", form))


def decode_slot(payload: str, slot: str, form: OutputFormat) -> str:
    """The value of a word or text slot. If it fails, the value is null, or a struct of nulls."""
    from_word = let(
        "word",
        digits_at(payload, f"{slot}.head"),
        word_value(f"{slot}.type", "word", form),
    )
    return f"IF({abi_types.is_text(f'{slot}.type')}, {text_value(payload, slot, form)}, {from_word})"


def is_decoded(value: str) -> str:
    """Whether a value in the form ``AS_COLUMNS`` did not fail."""
    return f"({value}.text_value IS NOT NULL OR {value}.number_value IS NOT NULL)"


def typed_value(payload: str, slot: str) -> str:
    """A word or text slot as a struct with one of ``text_value`` and ``number_value``; null if it fails."""
    return let(
        "typed",
        decode_slot(payload, slot, AS_COLUMNS),
        f"CASE WHEN {is_decoded('typed')} THEN typed END",
    )
