"""Convert arbitrary-precision hex numbers to exact decimal strings.

These are the only functions that process chain data in Python. Spark integers are limited to 38 digits,
and long multiplication in SQL is quadratic, while a payload can have hundreds of thousands of digits.
"""

import re
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.udf import UserDefinedFunction


def make_hex_to_text_udf(is_array: bool = False) -> UserDefinedFunction:
    """Create an Arrow UDF that converts hex strings, or arrays of them if ``is_array``, to decimal strings.

    The ``0x`` prefix is optional. Null, ``''`` and ``'0x'`` return null; any other non-hex input fails the job.
    """

    # Nested functions are pickled by value, so this library does not need to be installed on executors.
    def hex_to_decimal(hex_string: str | None) -> str | None:
        if not (match := re.fullmatch("(?:0[xX])?([0-9a-fA-F]*)", hex_string or "")):
            raise ValueError(f"Malformed hex number: {hex_string[:100]}")
        return str(int(match[1], 16)) if match[1] else None

    def hex_to_text(hex_strings: pa.Array) -> pa.Array:
        sys.set_int_max_str_digits(0)
        encoded = hex_strings.dictionary_encode()
        return pa.array(
            map(hex_to_decimal, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    def hex_list_to_text(hex_lists: pa.Array) -> pa.Array:
        offsets = pc.subtract(hex_lists.offsets, hex_lists.offsets[0])
        hex_strings = hex_lists.values[
            hex_lists.offsets[0].as_py() : hex_lists.offsets[-1].as_py()
        ]
        return pa.ListArray.from_arrays(
            offsets, hex_to_text(hex_strings), mask=hex_lists.is_null()
        )

    return (
        arrow_udf(hex_list_to_text, "array<string>")
        if is_array
        else arrow_udf(hex_to_text, "string")
    )
