"""SQL expressions to parse the strings published by nodes into typed values.

A quantity is ``0x`` followed by hex digits, in either case and with any zero padding. Null,
``''`` and ``'0x'`` are blank and parse to null. Any other input fails the job, so that a corrupt feed
is detected rather than stored as nulls. Pass ``strict=False`` to return null instead.
"""

from hexloom.functions import wide

# Epoch values below this limit are in seconds; each additional factor of 1000 indicates the next finer unit.
EPOCH_SECONDS_LIMIT = 31_536_000_000

# Boolean representations used by the feeds, matched case-insensitively.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _strip_hex_prefix(quantity: str) -> str:
    return f"substr({quantity}, 3)"


def _parse_long(quantity: str) -> str:
    return f"bigint(conv({_strip_hex_prefix(quantity)}, 16, 10))"


def _guard_hex_quantity(quantity: str, value_expr: str, strict: bool) -> str:
    on_malformed = (
        f"raise_error(concat('Malformed hex quantity: ', {quantity}))"
        if strict
        else "NULL"
    )
    return f"""CASE WHEN {is_blank(quantity)} THEN NULL
                    WHEN startswith({quantity}, '0x') AND unhex({_strip_hex_prefix(quantity)}) IS NOT NULL THEN {value_expr}
                    ELSE {on_malformed} END"""


def is_blank(quantity: str) -> str:
    """Check whether a quantity is null, ``''`` or ``'0x'``. The result is never null."""
    return f"({quantity} IS NULL OR {quantity} IN ('', '0x'))"


def to_digits(quantity: str, strict: bool = True) -> str:
    """Return a quantity's hex digits without the ``0x`` prefix."""
    return _guard_hex_quantity(quantity, _strip_hex_prefix(quantity), strict)


def to_long(quantity: str, strict: bool = True) -> str:
    """Convert a quantity below 2^63, such as a block height, index or gas amount, to a long."""
    return _guard_hex_quantity(quantity, _parse_long(quantity), strict)


def to_double(quantity: str, strict: bool = True) -> str:
    """Convert a quantity of any size to the nearest double, rounding ties to even.

    Appending the exponent ``p0`` turns a quantity into a hexadecimal floating-point literal, which
    the cast parses exactly. Short quantities take a fast path through a long.
    """
    value_expr = f"IF(octet_length({quantity}) <= 17, double({_parse_long(quantity)}), double(concat({quantity}, 'p0')))"
    return _guard_hex_quantity(quantity, value_expr, strict)


def loses_precision(quantity: str, strict: bool = True) -> str:
    """Check whether a quantity loses precision as a double, i.e. its set bits span more than 53 positions."""
    significant_digits = f"regexp_extract({quantity}, '^0x0*(.*[^0]|)')"
    number = f"bigint(conv({significant_digits}, 16, 10))"
    is_lossy = f"IF(length({significant_digits}) = 14, bigint(double({number})) != {number}, length({significant_digits}) > 14)"
    return _guard_hex_quantity(
        quantity, f"octet_length({quantity}) > 15 AND {is_lossy}", strict
    )


def to_decimal(quantity: str, strict: bool = True) -> str:
    """Convert a quantity to ``DECIMAL(38, 0)``, or null if it has more than 38 decimal digits."""
    return _guard_hex_quantity(
        quantity, wide.hex_to_decimal(_strip_hex_prefix(quantity)), strict
    )


def to_text(quantity: str, strict: bool = True) -> str:
    """Convert a quantity of up to 300 bits to an exact decimal string."""
    return _guard_hex_quantity(
        quantity, wide.hex_to_text(_strip_hex_prefix(quantity)), strict
    )


def to_index_text(quantity: str, strict: bool = True) -> str:
    """Convert a counter below 2^63 to a decimal string, using a much smaller expression than :func:`to_text`."""
    return f"string({to_long(quantity, strict)})"


def seconds_to_timestamp(quantity: str, strict: bool = True) -> str:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC, regardless of the session time zone."""
    return f"({_EPOCH} + INTERVAL '1' SECOND * {to_long(quantity, strict)})"


def epoch_to_timestamp(
    quantity: str, strict: bool = True, nanoseconds: bool = False
) -> str:
    """Convert an epoch value to a UTC timestamp, inferring s, ms, us or (with ``nanoseconds``) ns from its magnitude."""
    epoch = _parse_long(quantity)
    micros = f"""{epoch} * CASE WHEN {epoch} < {EPOCH_SECONDS_LIMIT} THEN 1000000
                                WHEN {epoch} < {EPOCH_SECONDS_LIMIT * 1000} THEN 1000 ELSE 1 END"""
    if nanoseconds:
        micros = (
            f"IF({epoch} < {EPOCH_SECONDS_LIMIT * 1000**2}, {micros}, {epoch} div 1000)"
        )
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * {_guard_hex_quantity(quantity, micros, strict)})"


def decimal_text_to_double(text: str) -> str:
    """Parse a decimal string with an optional exponent as a double. Returns null for invalid input."""
    return f"IF({text} RLIKE '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$', double({text}), NULL)"


def text_to_boolean(text: str) -> str:
    """Parse a string as a boolean. Returns null for unrecognized values."""
    return f"""CASE WHEN {text} RLIKE '(?i)^({"|".join(TRUE_STRINGS)})$' THEN true
                    WHEN {text} RLIKE '(?i)^({"|".join(FALSE_STRINGS)})$' THEN false END"""
