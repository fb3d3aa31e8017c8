"""Persist a manifest alongside its dataset, and verify a copy of the dataset against it.

Only the leaves are stored. A reader who knows the root hash need not trust those files: the Merkle trees are
rebuilt on read, so any modified, added or missing leaf is detected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hexloom.functions.sql import named
from hexloom.llm.manifest import (
    FANOUT,
    LEAF_FIELDS,
    Manifest,
    leaf_digest,
    build_manifest_from_leaves,
)

_KEY = ("source", "doc_id")


class ManifestMismatchError(ValueError):
    """Raised when the stored leaves do not hash to the expected root."""


def _compute_leaves(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    return documents.select("doc_id", "source", leaf_digest(fields).alias("leaf"))


def write_manifest(
    documents: DataFrame,
    path: str,
    base_manifest: Manifest | None = None,
    fields: Sequence[str] = LEAF_FIELDS,
    fanout: int = FANOUT,
) -> Manifest:
    """Write the documents' manifest to a new directory and return it. Its ``root`` is the hash to publish.

    Rows of ``base_manifest``, if given, are included without rereading their texts. Nulls, long texts, duplicate
    rows, empty input and other columns are handled as in :func:`~hexloom.llm.manifest.build_manifest`.
    """
    leaves = _compute_leaves(documents, fields)
    (
        leaves if base_manifest is None else leaves.unionByName(base_manifest.leaves)
    ).write.parquet(path)
    return build_manifest_from_leaves(
        documents.sparkSession.read.parquet(path), col("leaf"), fanout
    )


def read_manifest(
    spark: SparkSession, path: str, expected_root: str | None, fanout: int = FANOUT
) -> Manifest:
    """Read the manifest at ``path`` and verify it against ``expected_root`` (``None`` for an empty table)."""
    manifest = build_manifest_from_leaves(spark.read.parquet(path), col("leaf"), fanout)
    if manifest.root != expected_root:
        raise ManifestMismatchError(
            f"The leaves in {path} lead to the root {manifest.root}, not {expected_root}"
        )
    return manifest


def compare_copy(
    manifest: Manifest, copy_df: DataFrame, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Reconcile the rows ``listed`` in a manifest with those ``found`` in a copy, per ``source`` and ``doc_id``.

    The ``status`` is ``missing`` if none is found, ``added`` if none is listed, ``intact`` if both sides have the
    same rows with the same counts, and ``altered`` otherwise. Key comparison is null-safe, and a row that moved to
    another source is missing from one and added to the other. Texts of any length are hashed in full and duplicates
    are counted map-side, so only digests are shuffled. Either side may be empty. Other columns
    are ignored.
    """
    expected = manifest.leaves.selectExpr("*", "1 AS listed", "0 AS found")
    actual = _compute_leaves(copy_df, fields).selectExpr(
        "*", "0 AS listed", "1 AS found"
    )
    totals = named(listed="sum(listed)", found="sum(found)")
    per_leaf = expected.unionByName(actual).groupBy(*_KEY, "leaf").agg(*totals)
    per_id = per_leaf.groupBy(*_KEY).agg(
        *totals, *named(differing="count_if(listed != found)")
    )
    status = "CASE 0 WHEN found THEN 'missing' WHEN listed THEN 'added' WHEN differing THEN 'intact' ELSE 'altered' END"
    return per_id.selectExpr(*_KEY, "listed", "found", f"{status} AS status")
