"""Register the conversions and decoders as SQL functions for models written in plain SQL."""

from collections.abc import Collection
from functools import partial
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from hexloom.functions import (
    abi_decoder,
    abi_layouts,
    abi_rows,
    abi_types,
    big_numbers,
    payloads,
    quantities,
)
from hexloom.functions.sql import let


def _decode(abi: str, placement: str, sources: str) -> str:
    layout = let(
        "parameters",
        abi_layouts.assign_slots("inputs", where=placement),
        abi_layouts.object_layout("parameters"),
    )
    layout = let(
        "inputs",
        abi_types.inputs(abi),
        let("shapes", abi_types.build_shape_map("inputs.type"), layout),
    )
    return let("layout", layout, abi_decoder.decode_to_json("layout", sources))


def decode_call(abi: str, call_input: str) -> str:
    """Decode a call's input to a JSON object using a per-row ABI. Returns null if decoding fails."""
    return _decode(abi, "'data'", abi_layouts.call_payloads(call_input))


def decode_event(abi: str, data: str, topics: str) -> str:
    """Decode a log to a JSON object using a per-row ABI. Returns null if decoding fails."""
    return _decode(
        abi, abi_layouts.placement(data, topics), abi_layouts.log_payloads(data, topics)
    )


# Name, builder, parameters and return type of each SQL function. All parameters except a prepared ABI are strings.
_FUNCTIONS = (
    ("quantity_to_text", quantities.to_text, ("quantity",), "STRING"),
    ("hex_to_long", quantities.to_long, ("quantity",), "BIGINT"),
    ("hex_to_double", quantities.to_double, ("quantity",), "DOUBLE"),
    ("hex_to_decimal", quantities.to_decimal, ("quantity",), "DECIMAL(38, 0)"),
    (
        "hex_to_timestamp",
        partial(quantities.epoch_to_timestamp, nanoseconds=True),
        ("quantity",),
        "TIMESTAMP_NTZ",
    ),
    ("call_selector", payloads.selector, ("call_input",), "STRING"),
    ("first_topic", payloads.first_topic, ("topics",), "STRING"),
    ("topic_list", payloads.topic_list, ("topics",), "ARRAY<STRING>"),
    ("data_words", payloads.data_words, ("log_data",), "ARRAY<STRING>"),
    ("decode_call", decode_call, ("abi", "call_input"), "STRING"),
    ("decode_event", decode_event, ("abi", "log_data", "topics"), "STRING"),
    (
        "call_parameters",
        abi_rows.of_call,
        ("abi", "call_input"),
        abi_rows.TABLE_RETURN_TYPE,
    ),
    (
        "event_parameters",
        abi_rows.of_event,
        ("abi", "log_data", "topics"),
        abi_rows.TABLE_RETURN_TYPE,
    ),
    ("prepare_abi", abi_rows.prepare, ("abi",), abi_rows.PREPARED_ABI_TYPE),
    (
        "prepared_call_parameters",
        abi_rows.of_prepared_call,
        ("prepared", "call_input"),
        abi_rows.TABLE_RETURN_TYPE,
    ),
    (
        "prepared_event_parameters",
        abi_rows.of_prepared_event,
        ("prepared", "log_data", "topics"),
        abi_rows.TABLE_RETURN_TYPE,
    ),
)
_PARAMETER_TYPES = {"prepared": abi_rows.PREPARED_ABI_TYPE}

# Replacing a function briefly drops it, which could break concurrent models, so create each one once per session.
_registered_by_session: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_registration_lock = Lock()


def register_functions(
    spark: SparkSession, only: Collection[str] | None = None
) -> None:
    """Register all SQL functions in a session, or just those listed in ``only``.

    ``hex_to_text`` and ``hex_list_to_text`` accept numbers of any width, with or without ``0x``, and run as
    Python UDFs on Arrow batches. Spark inlines all the others, whose conversions accept only quantities.
    ``decode_call`` and ``decode_event`` compute the ABI layout for every row, which suits ad hoc
    queries; :mod:`hexloom.operators.decoding` is faster for full tables. The functions ending
    in ``_parameters`` are the table-valued functions from :mod:`hexloom.functions.abi_rows`.
    """
    with _registration_lock:
        registered = _registered_by_session.setdefault(spark, set())
        for name, builder, parameters, return_type in _FUNCTIONS:
            if (only is None or name in only) and name not in registered:
                typed_params = ", ".join(
                    f"{param} {_PARAMETER_TYPES.get(param, 'STRING')}"
                    for param in parameters
                )
                create_clause = (
                    f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({typed_params})"
                )
                spark.sql(
                    f"{create_clause} RETURNS {return_type} RETURN {builder(*parameters)}"
                )
                registered.add(name)
    for name, accepts_lists in (("hex_to_text", False), ("hex_list_to_text", True)):
        if only is None or name in only:
            spark.udf.register(name, big_numbers.make_hex_to_text_udf(accepts_lists))
