"""Exact arithmetic on integers that exceed Spark's 38-digit decimal precision.

A wide integer is an array of five decimals, least significant first, where limb ``i`` has weight
``2 ** (60 * i)`` and a null limb is zero. Limbs may be negative or exceed 60 bits, so wide integers
can be added limb by limb with Spark's built-in partial ``sum``. Carries are propagated only once, when
a result is formatted. Sums stay exact for up to 10^13 terms of 256 bits.
"""

from hexloom.functions.payloads import ascii_substr
from hexloom.functions.sql import let, record

LIMBS = 5
LIMB_DIGITS = 15
LIMB_BASE = 16**LIMB_DIGITS

# Decimal digits emitted per step. A limb times 10 ** digits_per_step must fit well within DECIMAL(38, 0).
_SUM_DIGITS_PER_STEP = 6
_WORD_DIGITS_PER_STEP = 18


def _map_limbs(template: str) -> str:
    return "array(" + ", ".join(template.format(i=i) for i in range(LIMBS)) + ")"


def _fits_width(digits: str, width: int) -> str:
    return f"startswith({digits}, repeat('0', octet_length({digits}) - {width}))"


def from_hex(digits: str) -> str:
    """Parse hex digits (without ``0x``) into a wide integer of at most 300 bits."""
    limbs = [
        f"CAST(bigint(conv({ascii_substr(digits, -LIMB_DIGITS * position, LIMB_DIGITS)}, 16, 10)) AS DECIMAL(38, 0))"
        for position in range(1, LIMBS + 1)
    ]
    low_limbs = limbs[:2] + ["NULL"] * (LIMBS - 2)
    return f"IF({_fits_width(digits, 2 * LIMB_DIGITS)}, array({', '.join(low_limbs)}), array({', '.join(limbs)}))"


def negate(value: str) -> str:
    """Negate a wide integer."""
    return _map_limbs(f"-{value}[{{i}}]")


def subtract(left: str, right: str) -> str:
    """Subtract wide integer ``right`` from ``left``, treating a null operand as zero."""
    return _map_limbs(f"coalesce({left}[{{i}}], 0) - coalesce({right}[{{i}}], 0)")


def total(value: str, clause: str = "") -> str:
    """Build an aggregate that sums wide integers. ``clause`` is an optional ``FILTER`` or ``OVER`` clause."""
    return _map_limbs(f"sum({value}[{{i}}]) {clause}")


def to_text(value: str) -> str:
    """Format a wide integer as an exact decimal string, prefixed with ``-`` if negative. Null becomes ``0``."""
    fits_two_limbs = " AND ".join(
        f"coalesce({value}[{i}], 0) = 0" for i in range(2, LIMBS)
    )
    fast_path = f"try_add(try_multiply(coalesce({value}[1], 0), {LIMB_BASE}), coalesce({value}[0], 0))"
    return f"coalesce(IF({fits_two_limbs}, string({fast_path}), NULL), {_limbs_to_decimal_text(value, _SUM_DIGITS_PER_STEP)})"


def hex_to_decimal(digits: str) -> str:
    """Convert hex digits to ``DECIMAL(38, 0)``, or null if the number has more than 38 decimal digits."""
    low = f"CAST(conv({ascii_substr(digits, -16, 16)}, 16, 10) AS DECIMAL(38, 0))"
    high = f"CAST(conv({ascii_substr(digits, -32, 16)}, 16, 10) AS DECIMAL(38, 0))"
    return f"""CASE WHEN {_fits_width(digits, 16)} THEN {low}
                    WHEN {_fits_width(digits, 32)} THEN try_add(try_multiply({high}, {2**64}), {low}) END"""


def hex_to_text(digits: str) -> str:
    """Convert an unsigned hex number of at most 300 bits to an exact decimal string."""
    return f"""CASE WHEN {_fits_width(digits, 16)} THEN conv({ascii_substr(digits, -16, 16)}, 16, 10)
                    WHEN {_fits_width(digits, LIMBS * LIMB_DIGITS)} THEN
                        coalesce(string({hex_to_decimal(digits)}), {_limbs_to_decimal_text(from_hex(digits), _WORD_DIGITS_PER_STEP)})
                    WHEN {digits} IS NOT NULL THEN raise_error(concat('Number too wide: 0x', {digits})) END"""


def difference_as_double(left: str, right: str) -> str:
    """Compute the exact difference of two hex numbers (without ``0x``) and round it to the nearest double."""
    fast_path = f"double(bigint(conv({left}, 16, 10)) - bigint(conv({right}, 16, 10)))"
    operands = f"transform(array({left}, {right}), operand -> {from_hex('operand')})"
    slow_path = let(
        "operands",
        operands,
        let(
            "difference", subtract("operands[0]", "operands[1]"), to_text("difference")
        ),
    )
    return f"IF(greatest(octet_length({left}), octet_length({right})) <= {LIMB_DIGITS}, {fast_path}, double({slow_path}))"


def _limbs_to_decimal_text(value: str, digits_per_step: int) -> str:
    """Format limbs as a decimal string by long multiplication with their weights, ``digits_per_step`` digits at a time."""
    base = 10**digits_per_step
    weights = [LIMB_BASE**i for i in range(LIMBS)]
    num_steps = -(-len(str(weights[-1])) // digits_per_step)
    weight_digits = ", ".join(
        "array("
        + ", ".join(f"{weight // base**step % base}L" for weight in weights)
        + ")"
        for step in range(num_steps)
    )
    # The carry out of the most significant limb is negative if and only if the number is negative.
    carry_out = f"""aggregate(limbs, 0L, (carry, limb) ->
                     (carry + limb - pmod(carry + limb, {LIMB_BASE})) div {LIMB_BASE})"""
    products = " + ".join(f"limbs[{i}] * weight[{i}]" for i in range(LIMBS))
    next_state = record(
        carry=f"CAST((amount - pmod(amount, {base})) / {base} AS DECIMAL(38, 0))",
        text=f"concat(lpad(string(pmod(amount, {base})), {digits_per_step}, '0'), done.text)",
    )
    decimal_text = f"""aggregate(
        array({weight_digits}),
        {record(carry="CAST(0 AS DECIMAL(38, 0))", text="''")},
        (done, weight) -> {let("amount", f"done.carry + direction * ({products})", next_state)},
        done -> concat(IF(direction < 0, '-', ''), regexp_replace(concat(done.carry, done.text), '^0+(?=.)', '')))"""
    non_null_limbs = (
        f"transform(coalesce({value}, {_map_limbs('NULL')}), limb -> coalesce(limb, 0))"
    )
    return let(
        "limbs",
        non_null_limbs,
        let("direction", f"IF({carry_out} < 0, -1, 1)", decimal_text),
    )
