"""Event parameters as rows, the best decoding for each log, and an index of addresses in log topics."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import abi_decoder, abi_values, payloads, quantities
from hexloom.functions.sql import named, nulls_last
from hexloom.operators import decoding
from hexloom.operators.decoding import EVENTS
from hexloom.operators.versions import BLOCK_NUMBER_EXPR, get_unretracted_logs
from hexloom.parameters.catalogue import placed_parameters
from hexloom.sources.lake import Lake


def abi_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode event parameters from topics and data, returning one row per log, readable event ABI and parameter.

    ``ok`` indicates whether decoding succeeded. Values are returned for ``word`` and ``text`` parameters;
    tuples and arrays are only validated.
    """
    lake = Lake.of(spark, data_dir)
    log_index_expr = f"{quantities.to_long('log_index')} AS log_index"
    logs = (
        lake.table("raw_logs")
        .selectExpr("block_hash", log_index_expr, "removed", "topics", "data")
        .distinct()
    )
    log_params = decoding.join_fragments(
        logs, placed_parameters(lake.fragments("event"), EVENTS), EVENTS
    )
    parameter_columns = [
        "block_hash",
        "log_index",
        "removed",
        "abi_hash",
        "position",
        "name",
        "type",
    ]
    with_word = log_params.selectExpr(
        "*", f"{abi_values.head_word(EVENTS.row_payloads, 'slot')} AS word"
    )
    value_expr = (
        "CASE kind WHEN 'word' THEN word_value WHEN 'text' THEN leaves[0].value END"
    )
    return with_word.selectExpr(
        *parameter_columns,
        "kind",
        "slot.source",
        f"{abi_values.word_value('type', 'word', abi_values.AS_COLUMNS)} AS word_value",
        f"IF(kind = 'word', NULL, {abi_decoder.leaves('layout', EVENTS.row_payloads)}) AS leaves",
    ).selectExpr(
        *parameter_columns,
        "CASE WHEN source = 0 THEN 'data' WHEN source > 0 THEN 'topic' END AS source",
        f"({value_expr}).text_value AS text_value",
        f"({value_expr}).number_value AS number_value",
        f"IF(kind = 'word', {abi_values.is_decoded('word_value')}, leaves IS NOT NULL) AS ok",
    )


def best_fragment_per_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per unretracted log, using the best of the fragments that decode it.

    Fragments whose indexed flags match the topic count are preferred, with ties broken by earliest ``described_at``.
    """
    lake = Lake.of(spark, data_dir)
    logs = get_unretracted_logs(
        lake.table("raw_logs"), "transaction_hash", "topics", "data"
    )
    decoded = decoding.decode(
        logs,
        decoding.layouts(lake.fragments("event"), EVENTS),
        EVENTS,
        "decoded_result",
    )
    scored = decoded.selectExpr(
        "*", f"indexed_inputs = {payloads.topic_count()} - 1 AS flags_fit"
    )
    sort_key = ", ".join(
        ["NOT flags_fit", "described_at", "abi", *nulls_last("hashable_signature")]
    )
    best_matches = scored.groupBy("block_hash", "log_index", "transaction_hash").agg(
        *named(
            candidates="count(decoded_result)",
            best=f"min(struct({sort_key}, flags_fit, decoded_result)) FILTER (WHERE decoded_result IS NOT NULL)",
        )
    )
    return best_matches.selectExpr(
        "* EXCEPT (best)",
        "best.hashable_signature",
        "sha2(best.abi, 256) AS abi_hash",
        "best.flags_fit",
        "best.decoded_result",
    )


def topic_address_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the addresses that appear in log topics, so their activity can be found even in undecoded events.

    A topic is treated as an address if it is zero-padded like one and is too large to be a small integer.
    """
    logs = get_unretracted_logs(
        Lake.of(spark, data_dir).table("raw_logs"),
        "address",
        BLOCK_NUMBER_EXPR,
        "topics",
    )
    with_event_id = logs.selectExpr("*", f"{payloads.first_topic()} AS event_id")
    topics = with_event_id.selectExpr(
        "*", f"posexplode({payloads.topic_list()}) AS (topic_position, topic)"
    )
    is_address = (
        f"startswith(topic, '0x{'0' * 24}') AND NOT startswith(topic, '0x{'0' * 32}')"
    )
    return (
        topics.filter(f"topic_position > 0 AND {is_address}")
        .groupBy(
            *named(mentioned=payloads.word_address("topic")),
            "event_id",
            "topic_position",
        )
        .agg(
            *named(
                logs="count(*)",
                contracts="count(DISTINCT address)",
                first_block="min(block_number)",
                last_block="max(block_number)",
            )
        )
    )
