"""An unoptimized pure-Python reference ABI decoder for validating the Spark expressions, and a standard encoder."""

import json
import re
from dataclasses import dataclass
from functools import cache
from itertools import accumulate


class DecodeError(Exception):
    pass


@dataclass(frozen=True)
class AbiType:
    """A parsed ABI type. Tuples have ``members``; arrays have an ``element`` and a ``size`` (the bracket contents)."""

    text: str
    members: tuple["AbiType", ...] = ()
    element: "AbiType | None" = None
    size: str | None = None

    @property
    def is_text(self) -> bool:
        return self.text in ("string", "bytes")

    @property
    def parts(self) -> tuple["AbiType", ...]:
        return (self.element,) if self.element else self.members

    @property
    def is_pointed_tuple(self) -> bool:
        return any(member.is_text or member.size == "" for member in self.members)

    @property
    def is_dynamic_by_standard(self) -> bool:
        return (
            self.is_text
            or self.size == ""
            or any(part.is_dynamic_by_standard for part in self.parts)
        )

    @property
    def words(self) -> int:
        if self.element and self.size.isdigit():
            return int(self.size) * self.element.words
        return (
            sum(member.words for member in self.members)
            if self.members and not self.is_pointed_tuple
            else 1
        )

    @property
    def kind(self) -> str:
        if self.parts:
            return (
                "nested"
                if any(part.parts for part in self.parts)
                else "tuple" if self.members else "array"
            )
        if self.is_text:
            return "text"
        return (
            "word"
            if re.fullmatch("address|bool|(u?int|bytes).*", self.text)
            else "unsupported"
        )


@cache
def parse_type(text: str) -> AbiType:
    if tuple_match := re.fullmatch(r"\((.*)\)", text):
        depths = accumulate({"(": 1, ")": -1}.get(char, 0) for char in tuple_match[1])
        delimited = "".join(
            "|" if (char, depth) == (",", 0) else char
            for char, depth in zip(tuple_match[1], depths, strict=True)
        )
        return AbiType(
            text,
            members=tuple(
                parse_type(member.strip()) for member in delimited.split("|")
            ),
        )
    if array_match := re.fullmatch(r"(.*)\[([^\[]*)\]", text):
        return AbiType(text, element=parse_type(array_match[1]), size=array_match[2])
    return AbiType(text)


@cache
def inputs_of(abi: str | None) -> list[dict] | None:
    """Return the ABI's inputs, or None if the ABI is missing or malformed."""
    try:
        entries = json.loads(abi)["inputs"]
        return (
            entries
            if all(None not in (entry["name"], entry["type"]) for entry in entries)
            else None
        )
    except (TypeError, ValueError, KeyError):
        return None


class Payload:
    """A hex payload whose values are decoded with the compatible decoding rules."""

    def __init__(self, digits: str):
        self.digits = digits

    def word(self, offset: int, required: bool = False) -> str:
        if required and offset >= len(self.digits):
            raise DecodeError
        return self.digits[offset : offset + 64]

    def number(self, offset: int) -> int:
        return int(self.word(offset, required=True), 16)

    def places(
        self, abi_type: AbiType, head: int, base_offset: int
    ) -> list[tuple[AbiType, int, int]]:
        """Return the type, head offset and base offset of each tuple member or array element."""
        if abi_type.is_pointed_tuple:
            start = base_offset + 2 * self.number(head)
            return [
                (member, start + 64 * i, start)
                for i, member in enumerate(abi_type.members)
            ]
        if abi_type.members:
            return [
                (
                    member,
                    head + 64 * sum(m.words for m in abi_type.members[:i]),
                    base_offset,
                )
                for i, member in enumerate(abi_type.members)
            ]
        count = int(abi_type.size) if abi_type.size.isdigit() else None
        if abi_type.size == "":
            head = base_offset + 2 * self.number(head) + 64
            count = self.number(head - 64)
            base_offset = (
                head
                if abi_type.element.is_text or abi_type.element.is_pointed_tuple
                else base_offset
            )
        if count is None or count > 10_000:
            raise DecodeError
        return [
            (abi_type.element, head + 64 * abi_type.element.words * i, base_offset)
            for i in range(count)
        ]

    def value(self, abi_type: AbiType, head: int, base_offset: int = 0):
        if abi_type.parts:
            return [
                self.value(*location)
                for location in self.places(abi_type, head, base_offset)
            ]
        if abi_type.is_text:
            start = base_offset + 2 * self.number(head) + 64
            content = self.digits[start : start + 2 * self.number(start - 64)]
            return (
                f"0x{content}"
                if abi_type.text == "bytes"
                else bytes.fromhex(content).decode()
            )
        match re.match("address$|bool$|uint|int|bytes|", abi_type.text)[0]:
            case "address":
                return f"0x{self.word(head)[24:]}"
            case "bool":
                return str(self.number(head) % 16 != 0)
            case "uint":
                return float(int(f"0{self.word(head)}", 16)) or "0"
            case "int":
                return float(
                    int.from_bytes(self.number(head).to_bytes(32), signed=True)
                )
            case "bytes":
                return f"0x{self.word(head)}"
        raise DecodeError


def read(digits: str | None, type_text: str, head_words: int = 0):
    """Decode a single parameter, returning None on failure."""
    try:
        return (
            None
            if digits is None
            else Payload(digits).value(parse_type(type_text), 64 * head_words)
        )
    except (DecodeError, ValueError):
        return None


def decode_parameters(entries: list[dict], digits: str) -> list:
    """Decode consecutive parameters from a payload."""
    offsets = accumulate(
        (parse_type(entry["type"]).words for entry in entries), initial=0
    )
    return [
        read(digits, entry["type"], offset)
        for entry, offset in zip(entries, offsets, strict=False)
    ]


def decode_event_parameters(
    entries: list[dict], data: str | None, topics: list[str]
) -> list[tuple[str | None, object]]:
    """Return the source (topic or data) and decoded value of each event parameter."""
    source_override = (
        "topic" if data in ("", "0x") else "data" if len(topics) == 1 else None
    )
    sources = [
        source_override or {True: "topic", False: "data"}.get(entry.get("indexed"))
        for entry in entries
    ]
    data_entries = [
        entry
        for entry, source in zip(entries, sources, strict=True)
        if source == "data"
    ]
    data_iter = iter(decode_parameters(data_entries, data and data[2:]))
    topic_iter = (t[2:] for t in topics[1:])
    return [
        (
            source,
            (
                next(data_iter)
                if source == "data"
                else source and read(next(topic_iter, None), entry["type"])
            ),
        )
        for entry, source in zip(entries, sources, strict=True)
    ]


def decoded_object(abi: str | None, row: dict) -> dict | None:
    """Decode a call (a row with ``input``) or a log into a dict keyed by parameter name, or None on failure."""
    entries = inputs_of(abi)
    if entries is None:
        return None
    if "input" in row:
        values = decode_parameters(entries, row["input"][10:])
    else:
        values = [
            value
            for _, value in decode_event_parameters(
                entries, row["data"], json.loads(row["topics"])
            )
        ]
    return (
        None
        if None in values
        else {
            entry["name"]: value for entry, value in zip(entries, values, strict=True)
        }
    )


def leaves(value, path: tuple[int, ...] = ()):
    """Flatten a nested value into (dotted path, leaf value) pairs."""
    if isinstance(value, list):
        for position, child in enumerate(value, start=1):
            yield from leaves(child, (*path, position))
    else:
        yield ".".join(map(str, path)), value


def word(number: int) -> str:
    return f"{number % 2**256:064x}"


def encode(types: list[str], values: list) -> str:
    """Encode values as hex per the ABI spec. Pass integers, addresses and booleans as ints, and bytes as ``bytes``."""
    parts = [
        _encode_value(parse_type(text), value)
        for text, value in zip(types, values, strict=True)
    ]
    dynamic_flags = [parse_type(text).is_dynamic_by_standard for text in types]
    head_length = sum(
        64 if is_dynamic else len(part)
        for part, is_dynamic in zip(parts, dynamic_flags, strict=True)
    )
    head = tail = ""
    for part, is_dynamic in zip(parts, dynamic_flags, strict=True):
        head += word((head_length + len(tail)) // 2) if is_dynamic else part
        tail += part if is_dynamic else ""
    return head + tail


def _encode_value(abi_type: AbiType, value) -> str:
    if abi_type.members:
        return encode([member.text for member in abi_type.members], value)
    if abi_type.element:
        return (word(len(value)) if abi_type.size == "" else "") + encode(
            [abi_type.element.text] * len(value), value
        )
    if isinstance(value, int):
        return word(value)
    content = value.encode() if isinstance(value, str) else value
    return (word(len(content)) if abi_type.is_text else "") + (
        content + bytes(-len(content) % 32)
    ).hex()
