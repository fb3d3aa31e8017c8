"""A Merkle manifest of a dataset: a root digest, a subroot per source, and an inclusion proof for every row.

Each tree level is built with one pivot. Conditional aggregates put the children of each parent into one column
per slot. Hashing the concatenated columns gives the parent's digest, and omitting a child's own column gives its
siblings. No group is larger than the fanout, so a source of any size is distributed across all tasks.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, concat, expr, lit, sha2, struct

from hexloom.functions.sql import named, record
from hexloom.operators.joins import MeasuredFrame, broadcast_if_small, union_all
from hexloom.sources.scratch import Staged, stage

FANOUT = 16
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RESULT_COLUMNS = ("position", "leaf", "subroot", "root", "proof")
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


class Manifest(NamedTuple):
    """A dataset's Merkle manifest. Digests are SHA-256 in lowercase hex, and are hashed in that form."""

    root: str | None
    subroots: DataFrame
    """One row per ``source``, with its ``documents`` count and ``subroot``."""
    proofs: DataFrame
    """Each row's ``position`` in its source, ``leaf``, ``subroot``, ``root`` and ``proof``. The proof lists, for each
    level from the leaf up, the concatenated sibling digests ``before`` and ``after`` the row's own node."""
    leaves: DataFrame
    """Each row's ``doc_id``, ``source`` and ``leaf``, which are enough to rebuild the manifest."""


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Compute a row's digest. Each field is serialised as ``<byte length>:<text>``, or as ``-`` if null."""
    field_exprs = (
        f"coalesce(concat(octet_length(string(`{name}`)), ':', string(`{name}`)), '-')"
        for name in fields
    )
    return expr(f"sha2(concat({', '.join(field_exprs)}), 256)")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the leaf is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


def _rank_leaves(leaves_df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the leaves with their ``position`` in their ``tree`` and that tree's ``width``, plus the maximum width.

    After one global sort, each tree consists of a few ranges of consecutive row numbers, one per partition
    that it spans. The window functions run over those ranges rather than over individual rows.
    """
    sorted_df = leaves_df.repartitionByRange("tree", *order).sortWithinPartitions(
        "tree", *order
    )
    numbered_df = stage(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS task",
            "monotonically_increasing_id() AS number",
        )
    )
    ranges_df = numbered_df.groupBy("tree", "task").agg(
        *named(size="count(*)", first="min(number)")
    )
    shift_expr = (
        "sum(size) OVER (PARTITION BY tree ORDER BY task) - size - first AS shift"
    )
    width_expr = "sum(size) OVER (PARTITION BY tree) AS width"
    offsets = MeasuredFrame(
        ranges_df.selectExpr("tree", "task", shift_expr, width_expr),
        widest="coalesce(max(width), 0)",
    )
    joined_df = numbered_df.join(broadcast_if_small(offsets.rows), ["tree", "task"])
    return (
        joined_df.selectExpr(*leaves_df.columns, "number + shift AS position", "width"),
        offsets.metrics["widest"],
    )


class _MerkleForest:
    """One Merkle tree per ``tree`` key, built from leaves with a ``digest``, the ``order`` columns and a ``row``."""

    def __init__(self, leaves: DataFrame, order: Sequence[str], fanout: int):
        self._fanout, self._levels = fanout, []
        self.leaves, max_width = _rank_leaves(leaves, order)
        slot_exprs = {
            f"slot_{slot}": f"max(digest) FILTER (WHERE position % {fanout} = {slot})"
            for slot in range(fanout)
        }
        node_dfs = [
            self.leaves.selectExpr(
                "tree", "position", "width", "digest", "width AS leaves", "0 AS height"
            )
        ]
        while max_width > 1:
            parent_cols = named(
                parent=f"position div {fanout}", parents=f"(width - 1) div {fanout} + 1"
            )
            level_df = stage(
                node_dfs[-1]
                .filter("width > 1")
                .groupBy("tree", "leaves", *parent_cols)
                .agg(*named(**slot_exprs))
            )
            digest_expr = f"sha2(concat_ws('', {', '.join(slot_exprs)}), 256) AS digest"
            height_expr = f"{len(node_dfs)} AS height"
            node_dfs.append(
                level_df.selectExpr(
                    "tree",
                    "parent AS position",
                    "parents AS width",
                    digest_expr,
                    "leaves",
                    height_expr,
                )
            )
            self._levels.append(level_df.drop("leaves", "parents"))
            max_width = (max_width - 1) // fanout + 1
        self.tops = (
            union_all(node_dfs)
            .filter("width = 1")
            .select("tree", "digest", "leaves", "height")
        )

    def _one_step_longer(self, slot: str) -> str:
        """Build the SQL for the proof of the child in ``slot``, prepending its siblings to its parent's ``proof``."""

        def concat_siblings(comparison: str) -> str:
            columns = (
                f"IF({sibling_slot} {comparison} {slot}, slot_{sibling_slot}, NULL)"
                for sibling_slot in range(self._fanout)
            )
            return f"concat_ws('', {', '.join(columns)})"

        return f"array_prepend(proof, {record(before=concat_siblings('<'), after=concat_siblings('>'))})"

    def proofs(self, roots_df: DataFrame) -> DataFrame:
        """Return each leaf with its tree's root (``top``) and its ``proof``, given :attr:`tops` with a ``proof`` column.

        Proofs are propagated down from the roots, so they are shuffled once per parent rather than once per leaf.
        """

        def get_roots_at_height(height: int) -> DataFrame:
            return roots_df.filter(f"height = {height}").selectExpr(
                "tree", "0L AS parent", "digest AS top", "proof"
            )

        parents_df = None
        child_count_expr = f"size(array_compact(array({', '.join(f'slot_{n}' for n in range(self._fanout))})))"
        for height, level_df in reversed(list(enumerate(self._levels, start=1))):
            proofs_df = get_roots_at_height(height)
            if parents_df is not None:
                children_df = parents_df.selectExpr(
                    "*", f"explode(sequence(0, {child_count_expr} - 1)) AS slot"
                )
                position_expr = f"parent * {self._fanout} + slot AS parent"
                proof_expr = self._one_step_longer("slot")
                proofs_df = proofs_df.unionByName(
                    children_df.selectExpr(
                        "tree", position_expr, "top", f"{proof_expr} AS proof"
                    )
                )
            parents_df = level_df.join(proofs_df.hint("merge"), ["tree", "parent"])

        leaf_parents_df = (
            get_roots_at_height(0)
            if parents_df is None
            else union_all([parents_df, get_roots_at_height(0)])
        )
        leaf_proof_expr = (
            "proof"
            if parents_df is None
            else self._one_step_longer(f"position % {self._fanout}")
        )
        leaves_df = self.leaves.selectExpr(
            "*", f"position div {self._fanout} AS parent"
        )
        return leaves_df.join(
            leaf_parents_df.hint("merge"), ["tree", "parent"]
        ).selectExpr(
            "row",
            "position",
            "digest",
            "top",
            f"IF(width = 1, proof, {leaf_proof_expr}) AS proof",
        )


def build_manifest(
    documents_df: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    fanout: int = FANOUT,
    carry: Sequence[str] = (),
) -> Manifest:
    """Build a manifest of rows with a ``doc_id`` and a ``source``. Those and the ``carry`` columns appear in the proofs.

    A leaf is the :func:`leaf_digest` of a row's ``fields``. Each source's leaves are sorted by id. Every group of
    ``fanout`` consecutive nodes, even a trailing group of one, is hashed into a parent until only the subroot
    remains. The subroots, sorted by source in byte order, are combined into the root in the same way.

    Rows with a null source form their own source, which sorts first, as do null ids within a source. Ties on id are
    broken by leaf digest, and each duplicate row gets its own leaf. Null and empty fields hash differently, and long
    texts are hashed in full. Empty input gives no root and no rows. Other columns are ignored, whatever their names.
    """
    return build_manifest_from_leaves(documents_df, leaf_digest(fields), fanout, carry)


def build_manifest_from_leaves(
    df: DataFrame, leaf: Column, fanout: int = FANOUT, carry: Sequence[str] = ()
) -> Manifest:
    """Like :func:`build_manifest`, but with any expression as the ``leaf``, such as a previously stored digest."""
    if fanout < 2 or not set(_RESULT_COLUMNS).isdisjoint(map(str.lower, carry)):
        raise ValueError(
            f"The fanout must be at least 2, and no carried column may be named like one of {_RESULT_COLUMNS}"
        )
    # The prefix makes a null-safe join key that sorts null sources first. A unique id spreads duplicates across tasks.
    keys = named(
        tree="coalesce(concat('+', source), '')", copy="monotonically_increasing_id()"
    )
    row_struct = struct(
        *(f"`{name}`" for name in dict.fromkeys(["doc_id", "source", *carry]))
    ).alias("row")
    with Staged(
        df.select(*keys, "doc_id", leaf.alias("digest"), row_struct)
    ) as staged_leaves:
        source_trees = _MerkleForest(
            staged_leaves.rows, ["doc_id", "digest", "copy"], fanout
        )
    source_roots_df = stage(source_trees.tops)
    subroots_df = source_roots_df.selectExpr(
        "'' AS tree", "tree AS name", "digest", "struct(tree, height) AS row"
    )
    dataset_tree = _MerkleForest(subroots_df, ["name"], fanout)
    root = dataset_tree.tops.agg(F.max("digest")).first()[0]

    subroot_proofs_df = dataset_tree.proofs(
        dataset_tree.tops.selectExpr("*", f"{_EMPTY_PROOF} AS proof")
    )
    leaf_proofs_df = source_trees.proofs(
        subroot_proofs_df.select("row.*", "digest", "proof")
    ).withColumn("root", lit(root).cast("string"))
    return Manifest(
        root,
        source_roots_df.selectExpr(
            "substr(nullif(tree, ''), 2) AS source",
            "leaves AS documents",
            "digest AS subroot",
        ),
        leaf_proofs_df.selectExpr(
            "row.*", "position", "digest AS leaf", "top AS subroot", "root", "proof"
        ),
        source_trees.leaves.selectExpr("doc_id", "row.source", "digest AS leaf"),
    )


def audit_documents(
    documents_df: DataFrame, received_cols: Mapping[str, str], fanout: int = FANOUT
) -> DataFrame:
    """Verify each row's received values against its proof from :func:`build_manifest`.

    ``received_cols`` maps any of the leaf fields to the column holding its received value. ``folded_root`` is
    recomputed from those values and the original siblings, and the row is ``verified`` if it matches the root.
    """
    received_leaf = leaf_digest(
        [received_cols.get(name, name) for name in LEAF_FIELDS]
    ).alias("received_leaf")
    manifest = build_manifest(
        documents_df.select(*LEAF_FIELDS, received_leaf),
        fanout=fanout,
        carry=["received_leaf"],
    )
    recomputed_df = manifest.proofs.withColumn(
        "folded_root", folded_root("received_leaf", "proof")
    )
    return recomputed_df.selectExpr(
        "* EXCEPT (received_leaf)", "folded_root = root AS verified"
    )
