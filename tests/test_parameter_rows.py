"""Test expanding parameters into rows with SQL table functions and recursion. Payloads are synthetic, many corrupt by design."""

import json
import random
from collections import defaultdict

import pytest

from hexloom.functions.registration import register_functions
from hexloom.operators.joins import BROADCAST_LIMIT_SETTING
from hexloom.parameters import calls
from hexloom.plans.builds import sql_parameter_profile
from hexloom.sources.lake import Lake
from tests.support import plain_abi
from tests.support.brute_force import ReferenceLake, distinct, fragment_id, sha256
from tests.support.compare import assert_same_rows
from tests.support.made_up import abi, log
from tests.support.plain_abi import encode, word
from tests.test_abi_decoding import (
    CALLS,
    EVENTS,
    SELECTOR,
    _corrupt_payload,
    _write_calls_lake,
    _random_calls,
)
from tests.test_parameters import _call_parameters, _value_columns

COMPOSITE_KINDS = {"array", "tuple", "nested"}


def _reference_leaf_rows(reference_lake: ReferenceLake, kinds: set[str]) -> list[dict]:
    return [
        row | _value_columns(leaf) | {"path": path}
        for row, value in _call_parameters(reference_lake, kinds)
        for path, leaf in list(plain_abi.leaves(value)) or [("", None)]
    ]


def _numeric_leaves(abi_type: plain_abi.AbiType, value) -> list:
    if not abi_type.parts:
        return [0.0 if value == "0" and abi_type.text.startswith("uint") else value]
    subtypes = abi_type.members or [abi_type.element] * len(value)
    return [
        leaf
        for subtype, child in zip(subtypes, value, strict=True)
        for leaf in _numeric_leaves(subtype, child)
    ]


def _reference_parameters(abi_json: str, row: dict) -> list[tuple[dict, list | None]]:
    entries = plain_abi.inputs_of(abi_json) or []
    if "input" in row:
        values = plain_abi.decode_parameters(entries, row["input"][10:])
    else:
        values = [
            value
            for _, value in plain_abi.decode_event_parameters(
                entries, row["data"], json.loads(row["topics"])
            )
        ]
    return [
        (
            entry,
            (
                None
                if value is None
                else _numeric_leaves(plain_abi.parse_type(entry["type"]), value)
            ),
        )
        for entry, value in zip(entries, values, strict=True)
    ]


def test_recursive_decoder_matches_reference_on_sample_data(spark, data_dir, plain):
    assert_same_rows(
        calls.abi_leaf_rows(spark, data_dir),
        _reference_leaf_rows(plain, COMPOSITE_KINDS),
    )


def test_recursive_decoder_matches_reference_on_random_and_corrupt_payloads(
    spark, tmp_path, settings
):
    settings({BROADCAST_LIMIT_SETTING: "0"})
    rng, cases = random.Random(8), []
    for _, types, values in _random_calls(seed=9, count=120):
        cases += [
            (types, encode(types, values)),
            *((types, _corrupt_payload(rng, encode(types, values))) for _ in range(3)),
        ]
    for abi_json, payload, _ in CALLS.values():
        cases.append(
            ([entry["type"] for entry in plain_abi.inputs_of(abi_json) or []], payload)
        )
    # Cover string lengths on both sides of the page size boundaries.
    cases.append(
        (
            ["string[]"],
            encode(
                ["string[]"],
                [["é" * size for size in (63, 64, 65, 1024, 1025, 20_000)]],
            ),
        )
    )
    lake_dir = _write_calls_lake(tmp_path, cases)
    assert_same_rows(
        calls.abi_leaf_rows(spark, lake_dir),
        _reference_leaf_rows(ReferenceLake(lake_dir), COMPOSITE_KINDS),
    )


def test_only_oversized_parameters_use_recursive_decoder(spark, tmp_path, monkeypatch):
    def encode_aliased(outer_length: int, inner_payload: str) -> str:
        return (
            word(32)
            + word(outer_length)
            + word(64 + 32 * outer_length) * outer_length
            + inner_payload
        )

    large_array = word(10_000) + "".join(map(word, range(10_000)))
    cases = [
        (["uint256[][]"], encode_aliased(110, large_array)),
        (["uint256[][]"], encode_aliased(2, word(1) + word(5))),
    ]
    cases.append((["int256[][]"], encode_aliased(11, large_array[:-64])))
    oversized_counts, leaf_rows = [], calls.leaf_rows
    monkeypatch.setattr(
        calls,
        "leaf_rows",
        lambda df: oversized_counts.append(df.count()) or leaf_rows(df),
    )
    leaves_df = calls.abi_nested_params(spark, _write_calls_lake(tmp_path, cases))
    leaves_df.createOrReplaceTempView("found_leaves")
    totals_sql = "SELECT count(*), sum(number_value), max(path), bool_and(ok) FROM found_leaves GROUP BY trace_hash"
    assert spark.sql(f"{totals_sql} ORDER BY trace_hash").collect() == [
        (1_100_000, 110 * sum(range(10_000)), "99.9999", True),
        (2, 10, "2.1", True),
        (1, None, "", False),
    ]
    assert oversized_counts == [2]


@pytest.mark.parametrize("prepared", [False, True])
def test_table_functions_follow_every_decoding_rule(spark, prepared):
    register_functions(spark)
    cases = [
        (name, abi_json, {"input": SELECTOR + payload})
        for name, (abi_json, payload, _) in CALLS.items()
    ]
    for name, (abi_json, data, topics, _) in EVENTS.items():
        cases.append(
            (
                name,
                abi_json,
                {"data": data, "topics": log(0, topics=(0, *topics))["topics"]},
            )
        )
    input_rows = [
        (name, abi_json, *map(row.get, ("input", "data", "topics")))
        for name, abi_json, row in cases
    ]
    prefix, abi_column = ("prepared_", "prepared") if prepared else ("", "abi")
    result_df = spark.sql(
        f"""WITH cases AS (SELECT *, prepare_abi(abi) AS prepared FROM {{given}})
            SELECT rule, p.* FROM cases, LATERAL {prefix}call_parameters({abi_column}, input) p WHERE topics IS NULL
            UNION ALL
            SELECT rule, p.* FROM cases, LATERAL {prefix}event_parameters({abi_column}, data, topics) p
            WHERE topics IS NOT NULL""",
        given=spark.createDataFrame(
            input_rows,
            "rule string, abi string, input string, data string, topics string",
        ),
    )
    actual_by_rule = defaultdict(list)
    for row in result_df.orderBy("position").collect():
        leaves = row.leaves and [
            leaf.text_value if leaf.number_value is None else leaf.number_value
            for leaf in row.leaves
        ]
        actual_by_rule[row.rule].append(
            (row.name, row.type, row.ok, row.all_ok, leaves)
        )
    for name, abi_json, row in cases:
        all_ok = (CALLS | EVENTS)[name][-1] is not None
        parameters = _reference_parameters(abi_json, row)
        assert actual_by_rule[name] == [
            (entry["name"], entry["type"], values is not None, all_ok, values)
            for entry, values in parameters
        ], name


def test_custom_abi_expands_any_input_without_python_udf_or_shuffle(spark, tmp_path):
    register_functions(spark, only=["call_parameters"])
    encoded = encode(["uint8", "string", "uint8[]"], [0, "0", [255]])
    lake = Lake(
        spark,
        _write_calls_lake(
            tmp_path, [([], payload) for payload in (encoded.upper(), "no hex" * 40)]
        ),
    )
    result_df = spark.sql(
        "SELECT position, ok, text_value, number_value, leaves FROM {traces}, LATERAL call_parameters(:abi, input)",
        {"abi": abi("uint8 a", "string a", "uint8[]")},
        traces=lake.table("raw_traces"),
    )
    assert result_df.collect() == [
        (1, True, None, 0.0, [("", None, 0.0)]),
        (2, True, "0", None, [("", "0", None)]),
        (3, True, None, None, [("1", None, 255.0)]),
        *((position, False, None, None, None) for position in (1, 2, 3)),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate") == 1 and not any(
        node in plan for node in ("Python", "Exchange", "Join ")
    )


def test_parameter_profile_matches_reference_on_sample_data(spark, data_dir, plain):
    occurrences = defaultdict(list)
    for catalogue, source in (("method", "raw_traces"), ("event", "raw_logs")):
        abis = plain.readable_abis(catalogue)
        for row in distinct(plain.table(source)):
            for abi_json in abis.get(fragment_id(row), ()):
                parameters = _reference_parameters(abi_json, row)
                if all(leaves is not None for _, leaves in parameters):
                    for position, (entry, leaves) in enumerate(parameters, start=1):
                        occurrences[
                            catalogue,
                            fragment_id(row),
                            sha256(abi_json),
                            position,
                            entry["name"],
                            entry["type"],
                        ].append(leaves)
    expected = []
    for key, leaf_lists in occurrences.items():
        leaves = [leaf for leaf_list in leaf_lists for leaf in leaf_list]
        numbers = [leaf for leaf in leaves if isinstance(leaf, float)]
        expected.append(
            (
                *key,
                len(leaf_lists),
                len(leaves),
                len(set(leaves)),
                min(numbers, default=None),
                max(numbers, default=None),
            )
        )
    assert sorted(
        map(tuple, sql_parameter_profile(spark, data_dir).collect())
    ) == sorted(expected)
