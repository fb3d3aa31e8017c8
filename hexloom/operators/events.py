"""Select an event's logs by signature, topic count and data length rather than by a specific ABI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hexloom.functions import payloads, quantities
from hexloom.operators.joins import join_catalogue
from hexloom.operators.versions import get_unretracted_logs


def topic_address(index: int) -> str:
    """Return SQL that extracts the address from the log topic at the zero-based ``index``."""
    return payloads.word_address(payloads.topic(index))


def filter_event_logs(
    raw_logs: DataFrame,
    fragments: DataFrame,
    signature: str,
    topics: int,
    words: int | None,
) -> DataFrame:
    """Return an event's raw logs plus all retractions, which may omit the retracted log's contents.

    A log matches if its first topic is a fragment id for ``signature`` and it has exactly ``topics``
    topics and ``words`` data words; ``words=None`` allows any data.
    """
    fragment_ids = (
        fragments.filter(col("hashable_signature") == signature)
        .select("fragment_id")
        .distinct()
    )
    has_shape = f"{payloads.topic_count()} = {topics}"
    if words is not None:
        has_shape = f"octet_length(data) = {2 + payloads.WORD * words} AND {has_shape}"
    joined = join_catalogue(
        raw_logs,
        fragment_ids,
        F.expr(f"{payloads.first_topic()} = fragment_id"),
        "left",
    )
    return joined.filter(f"removed OR fragment_id IS NOT NULL AND {has_shape}").drop(
        "fragment_id"
    )


def get_unretracted_events(
    raw_logs: DataFrame,
    fragments: DataFrame,
    signature: str,
    topics: int,
    words: int | None,
    **fields: str,
) -> DataFrame:
    """Return an event's deduplicated, unretracted logs.

    The columns are ``block_hash``, ``log_index``, ``block_number`` and the SQL expressions in ``fields``.
    """
    fields = {"block_number": quantities.to_long("block_number"), **fields}
    event_logs = filter_event_logs(raw_logs, fragments, signature, topics, words)
    return get_unretracted_logs(
        event_logs,
        *(f"IF(removed, NULL, {expr}) AS {name}" for name, expr in fields.items()),
    )
