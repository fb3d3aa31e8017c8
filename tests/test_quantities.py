"""Test hex quantity conversions and wide integer arithmetic against Python integers."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest

from hexloom.functions import payloads, quantities, wide
from hexloom.functions.sql import named
from tests.support.plain_abi import word


def _numbers() -> list[int]:
    rng = random.Random(1)
    boundary_values = [
        base + delta
        for base in (2**53, 2**60, 2**63, 2**64, 2**120, 10**38, 2**128, 2**255)
        for delta in (-1, 0, 1)
    ]
    rounding_cases = [
        ((2**53 + odd) << shift) + delta
        for odd in (1, 3)
        for shift in (0, 5, 11, 70, 202)
        for delta in (-1, 0, 1)
    ]
    return [
        0,
        1,
        10**18,
        10**54,
        2**256 - 1,
        *boundary_values,
        *rounding_cases,
        *(rng.getrandbits(rng.randint(1, 256)) for _ in range(600)),
    ]


def _evaluate(spark, expression: str, inputs: list[str | None]) -> list:
    return [
        row[0]
        for row in spark.createDataFrame([(text,) for text in inputs], "x string")
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("conversion", "expected"),
    [
        (quantities.to_double, float),
        (quantities.to_text, str),
        (
            quantities.to_decimal,
            lambda number: Decimal(number) if number < 10**38 else None,
        ),
        (quantities.loses_precision, lambda number: int(float(number)) != number),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_are_exact_for_any_padding_or_case(
    spark, settings, ansi, conversion, expected
):
    settings({"spark.sql.ansi.enabled": ansi})
    inputs = [
        fmt.format(number)
        for number in _numbers()
        for fmt in ("0x{:x}", "0x00{:X}", "0x{:080x}", "0x{:0400x}")
    ]
    actual = _evaluate(spark, conversion("x"), [None, "", "0x", *inputs])
    assert actual == [None, None, None, *(expected(int(text, 16)) for text in inputs)]


@pytest.mark.parametrize("text", ["0xzz", "12", "0x1.8", "0x-1", " 0x1", "0x1p3"])
def test_malformed_quantity_raises_only_in_strict_mode(spark, text):
    with pytest.raises(Exception, match="Malformed hex quantity"):
        spark.sql(
            f"SELECT {quantities.to_double('x')} FROM VALUES ('{text}') AS t(x)"
        ).collect()
    assert (
        spark.sql(
            f"SELECT {quantities.to_long('x', strict=False)} FROM VALUES ('{text}') AS t(x)"
        ).first()[0]
        is None
    )


def test_epoch_unit_is_inferred_from_magnitude(spark):
    base_time = datetime(2024, 1, 1)
    epoch_values = [
        1704067200,
        1704067200123,
        1704067200123456,
        31535999999,
        31536000000,
    ]
    assert _evaluate(
        spark, quantities.epoch_to_timestamp("x"), [*map(hex, epoch_values), "0x"]
    ) == [
        base_time,
        base_time.replace(microsecond=123000),
        base_time.replace(microsecond=123456),
        datetime(2969, 5, 2, 23, 59, 59),
        datetime(1971, 1, 1),
        None,
    ]


def test_parses_decimal_and_boolean_strings(spark):
    numbers = {
        "1.5": 1.5,
        "15e-1": 1.5,
        ".5": 0.5,
        "1": 1.0,
        "": None,
        "n/a": None,
        "0x1p0": None,
        "1d": None,
        None: None,
    }
    assert _evaluate(
        spark, quantities.decimal_text_to_double("x"), list(numbers)
    ) == list(numbers.values())
    flags = {
        "TRUE": True,
        "On": True,
        "1": True,
        "False": False,
        "off": False,
        "n": False,
        "n/a": None,
        "": None,
        None: None,
    }
    assert _evaluate(spark, quantities.text_to_boolean("x"), list(flags)) == list(
        flags.values()
    )


def test_signed_words_round_to_nearest_double(spark):
    numbers = [
        sign * number for number in _numbers() if number < 2**255 for sign in (1, -1)
    ] + [-(2**255)]
    assert _evaluate(
        spark, payloads.signed_double("x"), [word(number) for number in numbers]
    ) == list(map(float, numbers))


def test_wide_sums_do_not_lose_precision_or_overflow(spark):
    rng = random.Random(2)
    terms = [(rng.randrange(150), rng.choice([1, -1]), number) for number in _numbers()]
    terms += [(-1, 1, 2**256 - 1)] * 300 + [
        (-2, 1, 2**200),
        (-2, -1, 2**200 - 1),
        (-3, 1, 2**180),
        (-3, -1, 2**180),
    ]
    df = spark.createDataFrame(
        [(key, sign, f"{number:x}") for key, sign, number in terms],
        "key int, sign int, x string",
    )
    signed_df = df.selectExpr("*", f"{wide.from_hex('x')} AS n").selectExpr(
        "key", f"IF(sign > 0, n, {wide.negate('n')}) AS n"
    )
    sums_df = (
        signed_df.groupBy("key")
        .agg(*named(n=wide.total("n")))
        .selectExpr("key", wide.to_text("n"))
    )
    assert dict(sums_df.collect()) == {
        key: str(sum(s * n for k, s, n in terms if k == key)) for key, _, _ in terms
    }


def test_subtracting_nearly_equal_wide_integers_is_exact(spark):
    pairs = [(5, 7), (2**200 + 3, 2**200), (2**120, 2**120 - 1), (1, 2**255)]
    df = spark.createDataFrame(
        [(f"{a:x}", f"{b:x}") for a, b in pairs], "a string, b string"
    )
    assert [
        row[0] for row in df.selectExpr(wide.difference_as_double("a", "b")).collect()
    ] == [float(a - b) for a, b in pairs]


def test_topics_are_split_with_or_without_spaces(spark):
    hashes = [f"0x{word(number)}" for number in range(4)]
    inputs = [
        json.dumps(hashes, separators=(",", ":")),
        json.dumps(hashes),
        json.dumps(hashes[:1]),
        "[]",
        "",
        None,
    ]
    assert _evaluate(spark, payloads.topic_list("x"), inputs) == [
        hashes,
        hashes,
        hashes[:1],
        [],
        [],
        None,
    ]
    assert _evaluate(spark, payloads.first_topic("x"), inputs) == [hashes[0]] * 3 + [
        "",
        "",
        None,
    ]
    assert _evaluate(spark, payloads.topic(3, "x"), inputs) == [hashes[3]] * 2 + [
        "",
        "",
        "",
        None,
    ]
    assert _evaluate(spark, payloads.topic_count("x"), inputs) == [4, 4, 1, 0, 0, None]
