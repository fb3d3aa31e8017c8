"""Support for the contract ABI specification: JSON tuple components and exact decoding with strict validation."""

from hexloom.functions import abi_types, abi_values, wide
from hexloom.functions.payloads import WORD, is_all_zeros, negate_word
from hexloom.functions.sql import let, record

# Matches elementary type names and the punctuation used in tuple and array types.
_KNOWN_TYPE_TOKEN_PATTERN = r"\b(u?int\d*|u?fixed(\d+x\d+)?|bytes\d*|address|bool|string|function)\b|\[\d*\]|[(), ]"
_MEMBERS_TYPE = "ARRAY<STRUCT<type: STRING, components: STRING>>"


def parse_expanded_entries(abi: str, field: str) -> str:
    """Parse an ABI's ``inputs`` or ``outputs``, expanding each ``tuple`` that has ``components`` to ``(T1,T2)``."""

    def make_token(text: str) -> str:
        return record(type=text, components="string(NULL)")

    member_tokens = f"flatten(transform(members, (member, place) -> array({make_token("IF(place = 0, '(', ',')")}, member)))"
    tuple_tokens = f"concat({member_tokens}, array({make_token("concat(')', substr(token.type, 6))")}))"
    expanded_tokens = let(
        "members",
        f"from_json(token.components, '{_MEMBERS_TYPE}')",
        f"IF(startswith(token.type, 'tuple') AND array_size(members) > 0, {tuple_tokens}, array(token))",
    )
    expanded_type = f"""aggregate(regexp_extract_all({abi}, 'components', 0), array(described),
                            (tokens, level) -> flatten(transform(tokens, token -> {expanded_tokens})),
                            tokens -> array_join(tokens.type, '', '?'))"""
    entry = record(name="entry.name", type=expanded_type, indexed="entry.indexed")
    nested_types = f"from_json({abi}, '{field} {_MEMBERS_TYPE}').{field}"
    return f"zip_with({abi_types.parse_entries(abi, field)}, {nested_types}, (entry, described) -> {entry})"


def invalidate_after_unknown_type(parameters: str, shapes: str = "shapes") -> str:
    """Set ``source`` to null for data parameters that follow an inline type not defined by the specification."""
    is_inline = f"NOT {shapes}[other.type].indirect <=> true"
    is_unknown = f"{is_inline} AND regexp_replace(other.type, r'{_KNOWN_TYPE_TOKEN_PATTERN}', '') != ''"
    follows_unknown = f"entry.source = 0 AND exists(slice(listed, 1, place), other -> other.source = 0 AND {is_unknown})"
    fields = {
        name: f"entry.{name}"
        for name in ("position", "name", "type", "indexed", "source", "origin", "head")
    }
    entry = record(**fields | {"source": f"IF({follows_unknown}, NULL, entry.source)"})
    return let("listed", parameters, f"transform(listed, (entry, place) -> {entry})")


def _decode_number(abi_type: str) -> str:
    """Decode a complete ``word`` as an integer or fixed-point number."""
    declared_bits = f"try_cast(regexp_extract({abi_type}, r'\\d+', 0) AS SMALLINT)"
    bit_width = f"coalesce({declared_bits}, IF(contains({abi_type}, 'int'), 256, 128))"
    negative_text = let(
        "magnitude",
        negate_word("word"),
        f"concat('-', {wide.hex_to_text('magnitude')})",
    )
    integer_text = f"""CASE
        WHEN startswith({abi_type}, 'u') OR substr(word, padding + 1, 1) < '8'
            THEN IF({is_all_zeros("substr(word, 1, padding)")}, {wide.hex_to_text("word")}, NULL)
        WHEN startswith(word, repeat('f', padding)) THEN {negative_text} END"""
    scale = f"coalesce(try_cast(substring_index({abi_type}, 'x', -1) AS TINYINT), 18)"
    zero_padded = f"regexp_replace(units, '^-?', concat('$0', repeat(r'\\0', {scale})))"
    decimal_text = f"regexp_replace({zero_padded}, concat(r'^(-?)0*(\\d+)(\\d{{', {scale}, '}})$'), '$1$2.$3')"
    unscaled_value = let("padding", f"{WORD} - int({bit_width} div 4)", integer_text)
    return let(
        "units",
        unscaled_value,
        f"IF(contains({abi_type}, 'fixed'), {decimal_text}, units)",
    )


def decode_exact_value(payload: str, slot: str) -> str:
    """Decode a word or text slot to an exact string; null if any of its words is truncated or has invalid padding."""
    abi_type = f"{slot}.type"
    head = f"{slot}.head"
    origin = f"{slot}.origin"
    fixed_bytes = f"IF({is_all_zeros('substr(word, used + 1)')}, concat('0x', substr(word, 1, used)), NULL)"
    hex_length = f"2 * IF({abi_type} = 'function', 24, try_cast(substr({abi_type}, 6) AS SMALLINT))"
    decoded_word = f"""CASE
        WHEN {abi_type} = 'address' AND startswith(word, repeat('0', 24)) THEN concat('0x', substr(word, 25))
        WHEN {abi_type} RLIKE r'^u?(int\\d*|fixed(\\d+x\\d+)?)$' THEN {_decode_number(abi_type)}
        WHEN {abi_type} = 'bool' AND word <= lpad('1', {WORD}, '0') THEN string(endswith(word, '1'))
        WHEN startswith({abi_type}, 'bytes') OR {abi_type} = 'function' THEN {let("used", hex_length, fixed_bytes)} END"""

    padding_length = f"int(pmod(-announced, {WORD}))"
    padding = abi_values.digits_at(
        payload, abi_values.position(f"length_at + {WORD}L + announced"), padding_length
    )
    digits = abi_values.digits_at(payload, f"length_at + {WORD}", "int(announced)")
    text = let(
        "digits",
        digits,
        f"IF({abi_type} = 'bytes', concat('0x', digits), {abi_values.decode_utf8('digits')})",
    )
    is_complete = abi_values.has_word(
        payload, f"length_at + announced + {padding_length}"
    )
    declared_length = f"2L * {abi_values.size_at(payload, 'length_at')}"
    valid_text = let(
        "announced",
        declared_length,
        f"CASE WHEN {is_complete} AND {is_all_zeros(padding)} THEN {text} END",
    )
    return f"""CASE WHEN NOT {abi_values.has_word(payload, head)} THEN NULL
                    WHEN {abi_types.is_text(abi_type)}
                        THEN {let("length_at", abi_values.resolve_offset(payload, head, origin), valid_text)}
                    ELSE {let("word", abi_values.digits_at(payload, head), decoded_word)} END"""
