"""Derive keys for documents whose ids may be null or duplicated, preserving their other columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

# A 128-bit hash of id and text. Every operator treats rows with the same key as interchangeable.
_DOCUMENT_KEY = "unhex(left(sha2(concat(coalesce(string(doc_id), ''), ':', coalesce(text, '')), 256), 32))"


def with_document_key(documents_df: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id``, ``text`` and the original ``row``, nested in a struct to avoid column name collisions."""
    return documents_df.select(
        expr(_DOCUMENT_KEY).alias("key"), "doc_id", "text", struct("*").alias("row")
    )
