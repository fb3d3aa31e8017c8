"""Parse ABI types and derive how they are encoded. Computed once per fragment, never per call.

Every tuple or array type is described by a *shape*:

``indirect``  whether its content is referenced by an offset instead of stored inline
``count``     the number of components; null if the content is length-prefixed
``rebases``   whether offsets in its components are relative to the start of its content
``parts``     the member types of a tuple, or the element type of an array
``starts``    the offset of each component's head from the start of the content, in words
``stride``    the distance between consecutive array elements, in words
``words``     the number of words it occupies in its parent's head
``depth``     the nesting depth of its tuples and arrays

By default, shapes follow the *compatible* rules of the decoded tables: a tuple is dynamic only if
a direct member is, the members of a dynamic tuple are one word apart, and a fixed-size array is always
inline. ``standard=True`` follows the public contract ABI specification instead.
"""

from hexloom.functions.sql import let, record

SHAPES_TYPE = """MAP<STRING, STRUCT<indirect: BOOLEAN, count: BIGINT, rebases: BOOLEAN, parts: ARRAY<STRING>,
                               starts: ARRAY<BIGINT>, stride: BIGINT, words: BIGINT, depth: INT>>"""

# Clamp widths to this limit, far beyond any payload size, so that summing them cannot overflow.
_MAX_WORDS = 2**40


def parse_entries(abi: str, field: str) -> str:
    """Parse the ``inputs`` or ``outputs`` of ABI JSON into structs of name, type and indexed."""
    schema = f"{field} ARRAY<STRUCT<name: STRING, type: STRING, indexed: BOOLEAN>>"
    return f"from_json({abi}, '{schema}', map('allowSingleQuotes', 'false')).{field}"


def inputs(abi: str = "abi") -> str:
    """Parse an ABI's inputs; null unless the ABI is a single JSON object whose inputs all have a name and a type."""
    is_valid = f"""json_array_length(concat('[', {abi}, ']')) = 1
                   AND forall(listed, entry -> entry.name IS NOT NULL AND entry.type IS NOT NULL)"""
    return let("listed", parse_entries(abi, "inputs"), f"IF({is_valid}, listed, NULL)")


def is_text(abi_type: str) -> str:
    """Check whether a type is ``string`` or ``bytes``, the two length-prefixed elementary types."""
    return f"{abi_type} IN ('string', 'bytes')"


def _is_tuple(abi_type: str) -> str:
    return f"(startswith({abi_type}, '(') AND endswith({abi_type}, ')'))"


def _is_composite(abi_type: str) -> str:
    return f"({_is_tuple(abi_type)} OR endswith({abi_type}, ']'))"


def kind(abi_type: str, shapes: str = "shapes") -> str:
    """Classify a type as ``word``, ``text``, ``tuple``, ``array``, ``nested`` or ``unsupported``."""
    return f"""CASE WHEN {is_text(abi_type)} THEN 'text'
                    WHEN {shapes}[{abi_type}].depth > 1 THEN 'nested'
                    WHEN {_is_tuple(abi_type)} THEN 'tuple'
                    WHEN endswith({abi_type}, ']') THEN 'array'
                    WHEN {abi_type} IN ('address', 'bool') OR {abi_type} RLIKE '^(uint|int|bytes)' THEN 'word'
                    ELSE 'unsupported' END"""


def head_words(abi_type: str, shapes: str = "shapes") -> str:
    """Return the number of words a type occupies in its parent's head."""
    return f"coalesce({shapes}[{abi_type}].words, 1L)"


def total_head_words(abi_types: str, shapes: str = "shapes") -> str:
    """Sum the head sizes of an array of types, in words."""
    return f"aggregate({abi_types}, 0L, (so_far, next_type) -> so_far + {head_words('next_type', shapes)})"


def depth(abi_types: str, shapes: str = "shapes") -> str:
    """Return the maximum tuple and array nesting depth across an array of types."""
    return f"aggregate({abi_types}, 0, (so_far, next_type) -> greatest(so_far, {shapes}[next_type].depth))"


def _component_types(abi_type: str) -> str:
    """Return the member types of a tuple, or the element type of an array."""
    last_member = "try_element_at(members, -1)"
    member_types = f"""aggregate(
        split(substr({abi_type}, 2, length({abi_type}) - 2), ','), CAST(array() AS ARRAY<STRING>),
        (members, piece) -> IF(length(replace({last_member}, '(')) != length(replace({last_member}, ')')),
                               concat(slice(members, 1, size(members) - 1), array(concat({last_member}, ',', piece))),
                               concat(members, array(piece))))"""
    element_type = f"substr({abi_type}, 1, length({abi_type}) - length(substring_index({abi_type}, '[', -1)) - 1)"
    return f"IF({_is_tuple(abi_type)}, transform({member_types}, part -> trim(part)), array({element_type}))"


def _declared_array_length(abi_type: str) -> str:
    """Return k for ``T[k]``, null for ``T[]``, and -1 if the brackets contain anything else."""
    digits = f"replace(substring_index({abi_type}, '[', -1), ']')"
    return f"""CASE WHEN endswith({abi_type}, '[]') THEN CAST(NULL AS BIGINT)
                    WHEN {abi_type} RLIKE r'\\[[0-9]+\\]$' THEN least(try_cast({digits} AS BIGINT), {_MAX_WORDS})
                    ELSE -1L END"""


def _build_shape(standard: bool) -> str:
    """Build the shape of ``node`` from the ``known`` shapes of all types with shorter names."""
    is_tuple = _is_tuple("node.type")
    is_unsized = "endswith(node.type, '[]')"
    element_type = "node.parts[0]"
    head_offset = total_head_words("slice(node.parts, 1, place)", "known")
    if standard:
        is_dynamic = f"exists(node.parts, part -> {is_text('part')} OR known[part].indirect <=> true)"
        rebases = "true"
    else:
        is_dynamic = f"({is_tuple} AND exists(node.parts, part -> {is_text('part')} OR endswith(part, '[]')))"
        is_element_indirect = f"{is_text(element_type)} OR {_is_tuple(element_type)} AND known[{element_type}].indirect"
        rebases = f"{is_dynamic} OR {is_unsized} AND ({is_element_indirect})"
        head_offset = f"IF({is_dynamic}, bigint(place), {head_offset})"
    inline_words = f"try_multiply(IF({is_tuple}, 1L, node.count), {total_head_words('node.parts', 'known')})"
    return record(
        indirect=f"{is_unsized} OR {is_dynamic}",
        count=f"IF({is_tuple}, bigint(size(node.parts)), node.count)",
        rebases=rebases,
        parts="node.parts",
        starts=f"transform(node.parts, (ignored, place) -> {head_offset})",
        stride=f"IF({is_tuple}, 0L, {head_words(element_type, 'known')})",
        words=f"IF(NOT {is_dynamic} AND ({is_tuple} OR node.count >= 0L), least({inline_words}, {_MAX_WORDS}), 1L)",
        depth=f"1 + {depth('node.parts', 'known')}",
    )


def build_shape_map(abi_types: str, standard: bool = False) -> str:
    """Map every tuple and array type in ``abi_types``, including nested ones, to its shape.

    Types are expanded once per closing bracket, since the bracket count is an upper bound on their depth. Shapes
    are then computed in order of type name length, because a component's name is always shorter than its parent's.
    """
    nested_types = f"filter(flatten(transform(found, holder -> {_component_types('holder')})), held -> {_is_composite('held')})"
    composite_types = f"""aggregate(
        regexp_extract_all(array_join({abi_types}, ''), r'[)\\]]', 0),
        filter({abi_types}, held -> {_is_composite("held")}),
        (found, closing_bracket) -> array_union(found, {nested_types}))"""
    node = record(
        size="length(holder)",
        type="holder",
        parts=_component_types("holder"),
        count=_declared_array_length("holder"),
    )
    return f"""aggregate(
        sort_array(transform({composite_types}, holder -> {node})), CAST(map() AS {SHAPES_TYPE}),
        (known, node) -> map_concat(known, map(node.type, {_build_shape(standard)})))"""
