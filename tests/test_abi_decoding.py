"""Per-rule and randomized ABI decoder tests. All payloads are synthetic, and many are deliberately corrupted."""

import json
import random
from datetime import datetime

import pytest

from hexloom.functions.registration import register_functions
from hexloom.parameters.standard import standard_decode_differences, standard_parameters
from hexloom.plans import builds
from hexloom.plans.user_models import parameter
from tests.support import made_up, plain_abi
from tests.support.brute_force import ReferenceLake, drop_fragment_columns
from tests.support.compare import assert_same_rows
from tests.support.made_up import abi, address, digest
from tests.support.plain_abi import encode, word

SELECTOR = "0x0000000a"

CALLS = {
    "an unsigned zero is text": (
        abi("uint256 a", "uint8 b"),
        word(0) + word(7),
        {"a": "0", "b": 7.0},
    ),
    "a cut or absent uint succeeds": (
        abi("uint256 a", "uint256 b"),
        "00ff",
        {"a": 255.0, "b": "0"},
    ),
    "ints are 256-bit two's complement": (
        abi("int8 a", "int8 b", "int8 c"),
        word(-1) + word(0) + word(255),
        {"a": -1.0, "b": 0.0, "c": 255.0},
    ),
    "a cut int is never negative": (abi("int256 a"), "ff", {"a": 255.0}),
    "an absent int fails": (abi("int256 a"), "", None),
    "only a bool's last digit counts": (
        abi("bool a", "bool b"),
        word(2) + word(16),
        {"a": "True", "b": "False"},
    ),
    "an absent bool fails": (abi("bool a"), "", None),
    "addresses are not checked": (
        abi("address a", "address b"),
        "f" * 24 + "0" * 39 + "1",
        {"a": address(1), "b": "0x"},
    ),
    "fixed bytes keep the whole word": (
        abi("bytes4 a", "bytes4 b"),
        word(5),
        {"a": digest(5), "b": "0x"},
    ),
    "strings are escaped": (
        abi("string a"),
        encode(["string"], ['[é"\\\n\0]']),
        {"a": '[é"\\\n\0]'},
    ),
    "empty texts": (
        abi("string a", "bytes b"),
        encode(["string", "bytes"], ["", b""]),
        {"a": "", "b": "0x"},
    ),
    "content is shortened at the end": (
        abi("string a"),
        word(32) + word(2**255) + "6869",
        {"a": "hi"},
    ),
    "bytes may have an odd length": (
        abi("bytes a"),
        word(32) + word(9) + "abc",
        {"a": "0xabc"},
    ),
    "a string may not": (abi("string a"), word(32) + word(9) + "686", None),
    "invalid UTF-8 fails": (abi("string a"), word(32) + word(3) + "eda080", None),
    "a wild offset fails": (abi("bytes a"), word(2**64 + 32) + word(0), None),
    "an offset past 32 bits does not wrap": (
        abi("bytes a"),
        word(2**32 + 32) + word(0),
        None,
    ),
    "empty arrays": (
        abi("bool[] a", "function[] b", "bool[0] c"),
        word(64) * 2 + word(0),
        {"a": [], "b": [], "c": []},
    ),
    "the longest array": (
        abi("uint8[] a"),
        word(32) + word(10_000),
        {"a": ["0"] * 10_000},
    ),
    "one element too many": (abi("uint8[] a"), word(32) + word(10_001), None),
    "a fixed array that is too long": (abi("uint8[10001] a"), "", None),
    "an absurd size": (
        abi("uint8[99999999999999999999][99999999999] a", "bool b"),
        "",
        None,
    ),
    "a size that is no number": (abi("uint8[x] a"), word(1), None),
    "inline composites take their width": (
        abi("uint8[2] a", "(bool,uint8) b", "uint8 c"),
        "".join(map(word, range(1, 6))),
        {"a": [1.0, 2.0], "b": ["True", 4.0], "c": 5.0},
    ),
    "arrays of dynamic tuples": (
        abi("(string,uint8)[] a"),
        encode(["(string,uint8)[]"], [[["x", 1], ["", 0]]]),
        {"a": [["x", 1.0], ["", "0"]]},
    ),
    "a fixed array of strings lies inline": (
        abi("string[1] a"),
        word(32) + word(1) + "61",
        {"a": ["a"]},
    ),
    "inner arrays keep the outer origin": (
        abi("uint8[][] a"),
        "".join(map(word, [32, 1, 96, 1, 7])),
        {"a": [[7.0]]},
    ),
    "members of a dynamic tuple are one word apart": (
        abi("(uint8[2],bytes) a"),
        "".join(map(word, [32, 5, 64, 0])),
        {"a": [[5.0, 64.0], "0x"]},
    ),
    "unsupported types": (abi("tuple a"), word(1), None),
    "an empty tuple": (abi("() a"), word(1), None),
    "the last of equal names wins": (
        abi("uint8", "uint8[1] a", "uint8", "uint8 a"),
        "".join(map(word, range(1, 5))),
        {"": 3.0, "a": 4.0},
    ),
    "a hidden parameter still fails": (abi("function a", "uint8 a"), word(1) * 2, None),
    "no parameters": (abi(), "ff", {}),
    "a cut ABI": ('{"inputs": [], "outputs": [', "", None),
    "an ABI with more after it": ('{"inputs": []} x', "", None),
    "an ABI without inputs": ('{"name": "x"}', "", None),
    "an input without a name": ('{"inputs": [{"type": "uint8"}]}', "", None),
    "a list of ABIs": ('[{"inputs": []}]', "", None),
    "an empty ABI": ("", "", None),
}

TWO_PARAMETER_ABI = abi("uint8 a indexed", "uint8 b")
EVENTS = {
    "flags decide": (
        abi("uint8 a", "uint8 b indexed", "uint8 c"),
        "0x" + word(1) + word(3),
        [2],
        {"a": 1.0, "b": 2.0, "c": 3.0},
    ),
    "without data all are topics": (
        TWO_PARAMETER_ABI,
        "0x",
        [1, 2],
        {"a": 1.0, "b": 2.0},
    ),
    "blank data is no data": (TWO_PARAMETER_ABI, "", [1, 2], {"a": 1.0, "b": 2.0}),
    "with one topic all are data": (
        TWO_PARAMETER_ABI,
        "0x" + word(1) + word(2),
        [],
        {"a": 1.0, "b": 2.0},
    ),
    "a missing topic fails": (TWO_PARAMETER_ABI, "0x", [1], None),
    "null data fails": (TWO_PARAMETER_ABI, None, [1], None),
    "null data is not needed": (abi("uint8 a indexed"), None, [1], {"a": 1.0}),
    "a missing flag fails if it is needed": (
        abi("uint8 a unflagged"),
        "0x" + word(1),
        [2],
        None,
    ),
    "and not otherwise": (abi("uint8 a unflagged"), "0x", [2], {"a": 2.0}),
    "a hashed string fails": (abi("string a indexed"), "0x", [2**250], None),
    "a hashed fixed array is misread": (
        abi("uint8[2] a indexed"),
        "0x",
        [2**250],
        {"a": [2.0**250, "0"]},
    ),
}


def _objects(df) -> dict:
    return {
        name: decoded_json and json.loads(decoded_json)
        for name, decoded_json in df.collect()
    }


@pytest.fixture(scope="module")
def decoded(spark) -> dict:
    register_functions(spark)
    calls_df = spark.createDataFrame(
        [
            (name, abi_json, SELECTOR + payload)
            for name, (abi_json, payload, _) in CALLS.items()
        ],
        "name string, abi string, input string",
    )
    logs_df = spark.createDataFrame(
        [
            (name, abi_json, data, made_up.log(0, topics=(0, *topics))["topics"])
            for name, (abi_json, data, topics, _) in EVENTS.items()
        ],
        "name string, abi string, data string, topics string",
    )
    return _objects(calls_df.selectExpr("name", "decode_call(abi, input)")) | _objects(
        logs_df.selectExpr("name", "decode_event(abi, data, topics)")
    )


@pytest.mark.parametrize("rule", CALLS | EVENTS)
def test_decoding_rule(decoded, rule):
    assert decoded[rule] == (CALLS | EVENTS)[rule][-1]


def test_conversions_as_sql_functions(spark):
    register_functions(spark)
    actual_df = spark.sql(
        f"""SELECT hex_to_text('{digest(2**255)}'), hex_to_double('0x'), hex_to_long('0xFF'),
                   call_selector('{SELECTOR}00')"""
    )
    assert tuple(actual_df.first()) == (str(2**255), None, 255, SELECTOR)


def test_hex_to_timestamp_accepts_epoch_seconds_through_nanoseconds(spark):
    register_functions(spark)
    epochs = [1681234567 * 1000**unit for unit in range(4)] + [1681234567_123456_789]
    actual = spark.sql(
        "SELECT " + ", ".join(f"hex_to_timestamp('{epoch:#x}')" for epoch in epochs)
    ).first()
    timestamp = datetime(2023, 4, 11, 17, 36, 7)
    assert list(actual) == [timestamp] * 4 + [timestamp.replace(microsecond=123456)]


def test_parameter_extracts_typed_values_from_decoded_json(spark):
    df = spark.createDataFrame(
        [('{"zero":"0","amount":1.0E22,"ok":"True","path":["0xa"]}',)], "decoded string"
    )
    fields = [
        ("zero", "double"),
        ("amount", "double"),
        ("ok", "boolean"),
        ("path[0]", "string"),
        ("absent", "double"),
    ]
    assert tuple(
        df.select([parameter("decoded", *field) for field in fields]).first()
    ) == (
        0.0,
        1e22,
        True,
        "0xa",
        None,
    )


def _random_type(rng: random.Random, depth: int) -> str:
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(
            [
                "uint256",
                "uint24",
                "int256",
                "int16",
                "address",
                "bool",
                "bytes4",
                "bytes32",
                "string",
                "bytes",
            ]
        )
    if rng.random() < 0.4:
        return (
            "("
            + ",".join(_random_type(rng, depth - 1) for _ in range(rng.randint(1, 3)))
            + ")"
        )
    return _random_type(rng, depth - 1) + rng.choice(["[]", "[]", "[1]", "[2]"])


def _random_value(rng: random.Random, abi_type: plain_abi.AbiType):
    if abi_type.parts:
        return [
            _random_value(rng, t)
            for t in abi_type.members
            or [abi_type.element] * int(abi_type.size or rng.randint(0, 3))
        ]
    if "int" in abi_type.text:
        bits = int(abi_type.text.partition("int")[2])
        return rng.getrandbits(rng.randint(1, bits - 1)) * (
            rng.choice([1, -1]) if abi_type.text[0] == "i" else 1
        )
    if abi_type.text.startswith("bytes"):
        return rng.randbytes(int(abi_type.text[5:] or rng.randint(0, 40)))
    text = "".join(rng.choices('aé"\\ 日🙂', k=rng.randint(0, 30)))
    return {
        "address": rng.getrandbits(160).to_bytes(32),
        "bool": rng.random() < 0.5,
        "string": text,
    }[abi_type.text]


def _random_calls(seed: int, count: int):
    rng = random.Random(seed)
    for call_id in range(count):
        types = [_random_type(rng, 4) for _ in range(rng.randint(1, 4))]
        yield call_id, types, [
            _random_value(rng, plain_abi.parse_type(type_text)) for type_text in types
        ]


def _corrupt_payload(rng: random.Random, payload: str) -> str:
    offset = 64 * rng.randrange(len(payload) // 64)
    corrupt_word = word(rng.choice([0, 1, 31, 32, 64, 96, 2**31, 2**200]))
    return rng.choice(
        [
            payload[: rng.randrange(len(payload))],
            payload[:offset] + corrupt_word + payload[offset + 64 :],
        ]
    )


def test_random_types_and_corrupted_payloads_match_reference_decoder(spark, tmp_path):
    rng = random.Random(3)
    tables = {
        name: []
        for name in ("method_fragments", "event_fragments", "raw_traces", "raw_logs")
    }
    for call_id, types, values in _random_calls(seed=4, count=250):
        flags = rng.choices(["", "indexed", "unflagged"], [12, 3, 1], k=len(types))
        abi_json = abi(
            *(
                f"{type_text} {rng.choice('abcdef')} {flag}"
                for type_text, flag in zip(types, flags, strict=True)
            )
        )
        tables["method_fragments"].append(
            made_up.method_fragment(f"0x{call_id:08x}", "f", abi_json)
        )
        tables["event_fragments"].append(made_up.event_fragment(call_id, "F", abi_json))
        valid_payload = encode(types, values)
        for variant, payload in enumerate(
            [valid_payload, *(_corrupt_payload(rng, valid_payload) for _ in range(4))]
        ):
            topics = (call_id, *rng.choices([0, 1, 32, 2**255], k=rng.randint(0, 3)))
            tables["raw_traces"].append(
                made_up.trace(variant, of=call_id, input=f"0x{call_id:08x}{payload}")
            )
            tables["raw_logs"].append(
                made_up.log(call_id * 5 + variant, topics=topics, data=f"0x{payload}")
            )
    lake = made_up.write_lake(tmp_path, **tables)
    assert_same_rows(
        builds.decoded_traces_build(spark, lake),
        drop_fragment_columns(ReferenceLake(lake).build("main", "traces")),
    )
    assert_same_rows(
        builds.decoded_logs_build(spark, lake),
        drop_fragment_columns(ReferenceLake(lake).build("main", "logs")),
    )


def _write_calls_lake(lake_dir, calls: list[tuple[list[str], str]]) -> str:
    return made_up.write_lake(
        lake_dir,
        method_fragments=[
            made_up.method_fragment(f"0x{n:08x}", "f", abi(*types))
            for n, (types, _) in enumerate(calls)
        ],
        raw_traces=[
            made_up.trace(n, of=0, input=f"0x{n:08x}{payload}")
            for n, (_, payload) in enumerate(calls)
        ],
    )


def test_standard_decoding_round_trips_encoded_values(spark, tmp_path):
    calls = list(_random_calls(seed=5, count=200))
    lake = _write_calls_lake(
        tmp_path, [(types, encode(types, values)) for _, types, values in calls]
    )
    actual = {
        (int(row.trace_hash, 16), f"{row.position}.{row.path}".rstrip(".")): row
        for row in standard_parameters(spark, lake).collect()
    }
    assert all(row.ok for row in actual.values())
    expected = {
        (call_id, path): leaf
        for call_id, _, values in calls
        for path, leaf in plain_abi.leaves(values)
    }
    assert {key for key, row in actual.items() if row.value is not None} == set(
        expected
    )
    for key, leaf in expected.items():
        if isinstance(leaf, bytes):
            assert (
                actual[key].value
                == "0x"
                + (leaf[12:] if actual[key].leaf_type == "address" else leaf).hex()
            )
        else:
            assert actual[key].value == (
                str(leaf).lower() if isinstance(leaf, bool) else str(leaf)
            )


def test_standard_decode_differences_are_classified(spark, tmp_path):
    cases = [
        (None, "uint256", word(2**200)),
        (
            None,
            "(string,bool,address)[]",
            encode(["(string,bool,address)[]"], [[["a", 1, 2]]]),
        ),
        (None, "bytes32", word(1)),
        ("precision", "int256", word(-(2**53) - 1)),
        ("padding", "bytes4", word(2**255)),
        ("standard_rejects", "uint8", word(256)),
        ("standard_rejects", "int8", word(128)),
        ("standard_rejects", "address", "00"),
        ("standard_rejects", "bytes", word(32) + word(5) + "ab"),
        ("standard_rejects", "uint256[]", word(32) + "00"),
        ("standard_rejects", "bytes", word(32) + "00"),
        ("standard_rejects", "uint256[]", "00"),
        ("standard_rejects", "bytes", word(32) + word(1) + "ab" + "ff" * 31),
        ("standard_rejects", "string", word(32) + word(2) + "6869"),
        ("compatible_fails", "uint16[]", encode(["uint16[]"], [[7] * 10_001])),
        ("compatible_fails", "function", word(2**64)),
        ("compatible_fails", "string[1]", encode(["string[1]"], [["é" * 100]])),
        ("misread", "uint8[][]", encode(["uint8[][]"], [[[7]]])),
    ]
    lake = _write_calls_lake(
        tmp_path, [([type_text], payload) for _, type_text, payload in cases]
    )
    actual = {
        (int(row.trace_hash, 16), row.difference)
        for row in standard_decode_differences(spark, lake).collect()
    }
    assert actual == {
        (call_id, case[0]) for call_id, case in enumerate(cases) if case[0]
    }


def test_standard_array_length_is_limited_only_by_payload_size(spark, tmp_path):
    # In the last call, 20,000 offsets all point to the same 20,000-element array.
    calls = [
        (["uint16[]"], encode(["uint16[]"], [list(range(10_001))])),
        (["uint16[10001]"], encode(["uint16[10001]"], [list(range(10_001))])),
        (["uint16[]"], word(32) + word(2**31 - 1) + word(1)),
        (["uint16[999999999999]"], word(1)),
        (
            ["uint16[][]"],
            word(32)
            + word(20_000)
            + word(32 * 20_000) * 20_000
            + word(20_000) * 20_001,
        ),
    ]
    actual_df = standard_parameters(spark, _write_calls_lake(tmp_path, calls))
    counts = (
        actual_df.filter("NOT ok OR int(path) = int(value) + 1")
        .groupBy("trace_hash", "ok")
        .count()
        .collect()
    )
    assert [row[1:] for row in sorted(counts)] == [(True, 10_001)] * 2 + [
        (False, 1)
    ] * 3


def test_standard_decoding_handles_structs_functions_and_fixed_point_numbers(
    spark, tmp_path
):
    def make_input(abi_type: str, *components: dict) -> dict:
        return {"name": "", "type": abi_type} | (
            {"components": components} if components else {}
        )

    uint256 = make_input("uint256")
    pair = make_input("tuple", uint256, uint256)
    nested = make_input("tuple[]", make_input("string"), make_input("tuple[1]", pair))
    cases = [
        ([pair, uint256], word(1) + word(2) + word(3), ["1", "2", "3"]),
        (
            [nested],
            encode(["(string,((uint256,uint256))[1])[]"], [[["a", [[[4, 5]]]]]]),
            ["a", "4", "5"],
        ),
        (
            [uint256, make_input("tuple"), uint256],
            word(1) + word(2) + word(3),
            ["1", None, None],
        ),
        (
            [make_input("tuple[]"), uint256],
            word(64) + word(6) + word(1) + word(0),
            [None, "6"],
        ),
        (
            [make_input("function"), make_input("function")],
            word(2**64) + word(1),
            ["0x" + "0" * 47 + "1", None],
        ),
        (
            [make_input("fixed8x2"), make_input("ufixed")],
            word(-5) + word(15 * 10**17),
            ["-0.05", "1.500000000000000000"],
        ),
    ]
    lake = made_up.write_lake(
        tmp_path,
        method_fragments=[
            made_up.method_fragment(f"0x{n:08x}", "f", json.dumps({"inputs": case[0]}))
            for n, case in enumerate(cases)
        ],
        raw_traces=[
            made_up.trace(n, of=0, input=f"0x{n:08x}{case[1]}")
            for n, case in enumerate(cases)
        ],
    )
    rows = (
        standard_parameters(spark, lake)
        .orderBy("trace_hash", "position", "path")
        .collect()
    )
    assert [(row.value, row.ok) for row in rows] == [
        (value, value is not None) for case in cases for value in case[2]
    ]
    (diff,) = (
        standard_decode_differences(spark, lake)
        .filter(f"trace_hash = '{digest(0)}' AND position = 2")
        .collect()
    )
    assert (diff.difference, diff.standard_value, diff.compatible_value) == (
        "misread",
        "3",
        "2.0",
    )


def test_hex_to_text_sql_functions_support_arbitrary_width_and_reject_malformed_input(
    spark,
):
    register_functions(spark, only=["hex_to_text", "hex_list_to_text"])
    hex_df = spark.createDataFrame([(f"{10**50_000:X}",)], "text string")
    actual_df = spark.sql(
        """SELECT max(hex_to_text(text)), hex_list_to_text(array('ff', '0X0A', '0x', '', NULL)),
                  hex_list_to_text(CAST(NULL AS ARRAY<STRING>)) FROM {texts}""",
        texts=hex_df,
    )
    assert tuple(actual_df.first()) == (
        "1" + "0" * 50_000,
        ["255", "10", None, None, None],
        None,
    )
    for malformed_hex in ("0xzz", "-1", "1_0"):
        with pytest.raises(Exception, match="Malformed hex number"):
            spark.sql(f"SELECT hex_to_text('{malformed_hex}')").collect()
