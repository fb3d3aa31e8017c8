"""Join-based merges into stored tables, with null-safe key comparison.

A merge first scans only the key columns to find the partitions that contain matching rows. Only those
partitions are rewritten, and the change is committed atomically. A table bucketed by the merge key
is never shuffled, regardless of source size: each task joins one bucket and writes it back.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import VariantType

from hexloom.functions.sql import named, quoted
from hexloom.operators.joins import (
    CompressedFrame,
    MeasuredFrame,
    broadcast_if_small,
    broadcast_limit,
    is_small,
    lookup_join,
    scanned_bytes,
    split_by_possible_match,
)
from hexloom.sources.catalog import KEY_HASH
from hexloom.sources.tables import (
    TASK_PARTITIONING,
    PARTITION_PATH_EXPR,
    Version,
    partition_value,
)

SMALL_FILE_BYTES = 32 * 1024 * 1024
_HASH_BYTES = 16
_PARTITION = f"{PARTITION_PATH_EXPR} AS partition"
_FILE = "_metadata.file_path AS file"

# Up to this input size, broadcasting the full keys is cheaper than prefiltering them by hash.
_SMALL_CHANGES_BYTES = 512 << 10

# Aggregates that :func:`upsert_with_rules` uses to combine a column's stored and incoming values.
RULES = {
    "update": "max_by({}, _is_new)",
    "sum": "sum({})",
    "min": "min({})",
    "max": "max({})",
}
_KEEP_STORED_RULE = "min_by({}, _is_new)"


def _is_bucketed_by(stored: Version, keys: Sequence[str]) -> bool:
    return bool(stored.buckets and stored.table.buckets) and list(keys) == list(
        stored.table.bucket_by
    )


def _join_buckets(
    target: Version, columns: Sequence[str], other: DataFrame, how: str
) -> DataFrame:
    """Join a projection of a bucketed table to a DataFrame that contains its bucket columns.

    Only the hashes are compared with ``=``, because Spark shuffles a table unless it is bucketed by all equi-join keys.
    """
    keys = ", ".join(target.table.bucket_by)
    keyed = other.selectExpr(
        "*", f"xxhash64({keys}) AS other_hash", f"array(struct({keys})) AS other_key"
    )
    right = keyed.drop(*target.table.bucket_by).hint(
        "shuffle_hash" if is_small(other) else "merge"
    )
    join_condition = F.expr(
        f"{KEY_HASH} = other_hash AND array_contains(other_key, struct({keys}))"
    )
    left = target.read_by_bucket().selectExpr(KEY_HASH, *columns)
    return left.join(right, join_condition, how).drop(
        KEY_HASH, "other_hash", "other_key"
    )


def filter_matching_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``wanted`` on all columns of ``wanted``."""
    right = broadcast(wanted) if is_small(wanted) else wanted.distinct().hint("merge")
    return lookup_join(rows, right, wanted.columns, "left_semi")


def _locate_matches(
    stored: Version, columns: Sequence[str], wanted: DataFrame, place: str = _PARTITION
) -> DataFrame:
    """Return the matching values of ``columns`` with their partition or file, deduplicating before any shuffle."""
    if _is_bucketed_by(stored, columns):
        return _join_buckets(stored, [*columns, place], wanted.distinct(), "left_semi")
    locations = stored.read().selectExpr(*columns, place)
    return filter_matching_rows(
        locations if is_small(wanted) else locations.distinct(), wanted
    )


def _collect_partitions(locations: DataFrame) -> list[str]:
    return [row.partition for row in locations.select("partition").distinct().collect()]


def find_matching_partitions(stored: Version, wanted: DataFrame) -> list[str]:
    """Return the partitions containing a row that matches ``wanted`` on all its columns."""
    return (
        _collect_partitions(_locate_matches(stored, wanted.columns, wanted))
        if stored.partitions
        else []
    )


def _prune_by_keys(stored: Version, source: DataFrame, keys: Sequence[str]) -> Version:
    """Prune a table to the partitions that may contain a source key.

    For a large unbucketed table, only the first key column is scanned and only its hashes are compared.
    The source hashes are usually small enough to broadcast, which avoids shuffling the table.
    """
    if _is_bucketed_by(stored, keys) or sum(
        stored.partitions.values()
    ) <= broadcast_limit(source.sparkSession):
        return stored
    probe_expr = f"xxhash64({keys[0]}) AS probe"
    with MeasuredFrame(source.selectExpr(probe_expr).distinct()) as source_hashes:
        return stored.only(
            _collect_partitions(
                _locate_matches(stored, [probe_expr], source_hashes.rows)
            )
        )


@contextmanager
def _find_candidate_matches(
    stored: Version, wanted: DataFrame
) -> Iterator[tuple[Version, DataFrame]]:
    """Yield a pruned table and a subset of the ``wanted`` keys that together cover all matches.

    Keys are wide and nearly all of them are new, so both sides are prefiltered on the hash of the first key
    column. Only the remaining keys are broadcast or shuffled.
    """
    keys = wanted.columns
    if (
        not stored.partitions
        or _is_bucketed_by(stored, keys)
        or scanned_bytes(wanted) <= _SMALL_CHANGES_BYTES
    ):
        yield _prune_by_keys(stored, wanted, keys), wanted
        return
    hash_expr = f"xxhash64({keys[0]})"
    probe_expr = f"{hash_expr} AS probe"
    with (
        MeasuredFrame(wanted.selectExpr(probe_expr).distinct()) as source_hashes,
        MeasuredFrame(
            _locate_matches(stored, [probe_expr], source_hashes.rows).distinct(),
            touched="collect_set(partition)",
        ) as hash_matches,
        MeasuredFrame(
            split_by_possible_match(
                wanted, [hash_expr], hash_matches.rows.select("probe")
            )[0].distinct()
        ) as candidate_keys,
    ):
        yield stored.only(hash_matches.metrics["touched"]), candidate_keys.rows


def best_per_key(
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, returning ``columns`` of the row that sorts first by ``prefer`` as the struct ``changed``.

    Without ``prefer``, duplicate source keys are ambiguous and fail the job.
    """
    values_expr = f"struct({', '.join(columns)})"
    if prefer:
        changed_expr = f"min_by({values_expr}, struct({', '.join(prefer)}))"
    else:
        changed_expr = f"IF(count(*) = 1, first({values_expr}), raise_error('Several source rows share one merge key'))"
    return source.groupBy(*keys).agg(*named(changed=changed_expr))


def _stage_changes(
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    prefer: Sequence[str],
) -> MeasuredFrame:
    return CompressedFrame(best_per_key(source, keys, columns, prefer))


def _can_broadcast_hashes(changes: MeasuredFrame) -> bool:
    """Return whether the hashes of the changes fit the broadcast limit, regardless of the size of the values."""
    return _HASH_BYTES * changes.metrics["size"] <= broadcast_limit(
        changes.rows.sparkSession
    )


def _key_and_value_hashes(
    changes: MeasuredFrame, keys: Sequence[str], prefix: str = ""
) -> tuple[str, str]:
    """Return SQL expressions that hash a row's key and its values in the updated columns."""
    fields = changes.rows.schema["changed"].dataType
    hashable = (
        f"string({prefix}{f.name})" if f.dataType == VariantType() else prefix + f.name
        for f in fields
    )
    return (
        f"xxhash64({', '.join(keys)})",
        f"xxhash64({', '.join(f'{value} IS NULL, {value}' for value in hashable)})",
    )


def _find_outdated_rows(
    target: Version, changes: MeasuredFrame, keys: Sequence[str]
) -> MeasuredFrame:
    """Return the :func:`_key_and_value_hashes` and ``touched`` partitions of matched rows whose values differ."""
    (key_hash, stored_value_hash), (_, new_value_hash) = _key_and_value_hashes(
        changes, keys
    ), _key_and_value_hashes(changes, keys, "changed.")
    if _is_bucketed_by(target, keys):
        rows = target.read_by_bucket()
        stored_key_hash = KEY_HASH
        strategy = "shuffle_hash"
    else:
        rows = target.read()
        stored_key_hash = f"{key_hash} AS {KEY_HASH}"
        strategy = "broadcast"
    incoming = changes.rows.selectExpr(
        f"{key_hash} AS {KEY_HASH}", f"{new_value_hash} AS offered"
    )
    existing = rows.selectExpr(
        stored_key_hash, f"{stored_value_hash} AS held", _PARTITION
    )
    matched = existing.join(
        incoming.hint(strategy if _can_broadcast_hashes(changes) else "merge"), KEY_HASH
    )
    return MeasuredFrame(
        matched.filter("held != offered").drop("offered"),
        touched="collect_set(partition)",
    )


def _apply_changes(
    target: Version,
    changes: MeasuredFrame,
    keys: Sequence[str],
    outdated: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``target`` with the changes applied, partitioned for writing.

    No target rows are shuffled if the table is bucketed or the changes can be broadcast. Otherwise, only rows
    that may change are shuffled. These are identified by key or, more precisely, by the ``outdated`` hashes.
    """
    column_names = target.schema.names
    updated_columns = changes.rows.schema["changed"].dataType.names
    select_exprs = [
        (
            f"IF(changed IS NULL, {c}, changed.{c}) AS {c}"
            if c in updated_columns
            else f"`{c}`"
        )
        for c in column_names
    ]

    def apply_updates(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, broadcast_if_small(changes.rows), keys, "left"
        ).selectExpr(*select_exprs)

    if _is_bucketed_by(target, keys):
        return _join_buckets(
            target, [f"`{name}`" for name in column_names], changes.rows, "left"
        ).selectExpr(*select_exprs)
    rows = target.read()
    if is_small(changes.rows):
        return apply_updates(rows)
    if outdated is None:
        affected, unaffected = split_by_possible_match(
            rows, keys, changes.rows.select(*keys)
        )
    else:
        affected, unaffected = split_by_possible_match(
            rows,
            _key_and_value_hashes(changes, keys),
            outdated.select(KEY_HASH, "held"),
        )
    return unaffected.unionByName(target.table.spread(apply_updates(affected)))


def update_columns(
    stored: Version,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    prefer: Sequence[str] = (),
    among: Version | None = None,
) -> None:
    """Update ``columns`` of each stored row from the preferred source row with the same key. Nothing is inserted.

    ``among`` limits the search to a subset of the table known to contain all matching rows.
    """
    with _stage_changes(source, keys, columns, prefer) as changes:
        if not changes.metrics["size"]:
            return
        pruned = among or _prune_by_keys(stored, changes.rows, keys)
        if not pruned.partitions:
            return
        with _find_outdated_rows(pruned, changes, keys) as outdated:
            if touched := list(outdated.metrics["touched"]):
                stored.change(
                    add=_apply_changes(
                        stored.only(touched), changes, keys, outdated.rows
                    ),
                    drop=touched,
                )


def merge_columns(
    stored: Version,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    prefer: Sequence[str] = (),
    as_updates: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    as_inserts: Callable[[DataFrame], DataFrame] | None = None,
    null_safe: bool = True,
) -> None:
    """Insert all source rows with a new key, and update only ``columns`` for existing keys.

    The source is first scanned for its keys, so it should be cheap to evaluate. Put expensive transformations
    in ``as_updates`` and ``as_inserts``, which receive the matched and unmatched rows; the latter also partitions
    its output for writing. With ``null_safe=False``, a key containing a null never matches, as in a SQL ``MERGE``.
    """
    as_inserts = as_inserts or stored.table.spread
    source_keys = source.select(*keys) if null_safe else source.select(*keys).dropna()
    with _find_candidate_matches(stored, source_keys) as (pruned, candidate_keys):
        if not pruned.partitions:
            stored.change(add=as_inserts(source))
            return
        matches = MeasuredFrame(
            _locate_matches(pruned, keys, candidate_keys).distinct(),
            touched="collect_set(partition)",
        )
    with matches:
        touched = list(matches.metrics["touched"])
        if not touched:
            stored.change(add=as_inserts(source))
            return
        existing_keys = broadcast_if_small(matches.rows.select(*keys))
        inserts = as_inserts(lookup_join(source, existing_keys, keys, "left_anti"))
        updates = as_updates(lookup_join(source, existing_keys, keys, "left_semi"))
        with _stage_changes(updates, keys, columns, prefer) as changes:
            stored.change(
                add=_apply_changes(stored.only(touched), changes, keys).unionByName(
                    inserts
                ),
                drop=touched,
            )


def _exclude_deleted_rows(target: Version, delete_keys: DataFrame) -> DataFrame:
    """Return the rows of ``target`` that match no row of ``delete_keys``, partitioned for writing.

    If a shuffle is needed, the file path is added to the join key to limit skew. A hot key, such as that of
    a very large block, then never sends a task more than one file's worth of rows at a time.
    """
    keys = delete_keys.columns
    if _is_bucketed_by(target, keys):
        return _join_buckets(
            target,
            [f"`{name}`" for name in target.schema.names],
            delete_keys.distinct(),
            "left_anti",
        )
    if is_small(delete_keys):
        return lookup_join(
            target.read(), broadcast(delete_keys.distinct()), keys, "left_anti"
        )
    matches = _locate_matches(target, keys, delete_keys, _FILE).hint("merge")
    remaining_rows = lookup_join(
        target.read().selectExpr("*", _FILE), matches, [*keys, "file"], "left_anti"
    )
    return target.table.spread(remaining_rows.drop("file"))


def replace_rows(
    stored: Version,
    delete_keys: DataFrame,
    rows: DataFrame | None = None,
    among: Version | None = None,
    batch_id: int | None = None,
) -> None:
    """Delete the stored rows that match ``delete_keys`` on all its columns, and add ``rows`` without repartitioning.

    ``among`` limits the search to a subset of the table known to contain all matching rows.
    """
    if touched := find_matching_partitions(among or stored, delete_keys):
        remaining_rows = _exclude_deleted_rows(stored.only(touched), delete_keys)
        rows = remaining_rows if rows is None else remaining_rows.unionByName(rows)
    if rows is not None:
        stored.change(add=rows, drop=touched, batch_id=batch_id)


def upsert(stored: Version, rows: DataFrame, keys: Sequence[str]) -> None:
    """Replace the stored rows that match a source key, and insert the rows with new keys."""
    replace_rows(stored, rows.select(*keys), stored.table.spread(rows))


def _read_matching_rows(target: Version, wanted: DataFrame) -> DataFrame:
    """Read the rows of ``target`` that match a row of ``wanted`` on all its columns."""
    if target.partitions and _is_bucketed_by(target, wanted.columns):
        return _join_buckets(
            target, list(map(quoted, target.schema.names)), wanted, "left_semi"
        )
    return filter_matching_rows(target.read(), wanted)


def upsert_with_rules(
    stored: Version,
    source: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, str],
    audit: Callable[[DataFrame], None] = lambda rows: None,
) -> None:
    """Insert source rows with new keys, and merge the rest into the stored rows using per-column rules.

    Both sides must have one row per key. ``rules`` maps columns to entries of :data:`RULES`; other columns keep
    their stored value. ``audit`` receives the inserted and merged rows, and nothing is committed if it raises.
    """
    source_keys = source.select(*keys)
    target = stored.only(find_matching_partitions(stored, source_keys))
    existing = _read_matching_rows(target, source_keys).selectExpr(
        "*", "false AS _is_new"
    )
    value_types = {
        field.name: field.dataType for field in stored.schema if field.name not in keys
    }
    agg_exprs = {
        name: RULES.get(rules.get(name), _KEEP_STORED_RULE).format(quoted(name))
        for name in value_types
    }
    agg_columns = [
        F.expr(expr).cast(value_types[name]).alias(name)
        for name, expr in agg_exprs.items()
    ]
    combined = existing.unionByName(source.selectExpr("*", "true AS _is_new"))
    with MeasuredFrame(
        combined.groupBy(*keys).agg(*agg_columns) if agg_columns else source_keys
    ) as merged:
        audit(merged.rows)
        rows = stored.table.spread(merged.rows)
        if target.partitions:
            rows = _exclude_deleted_rows(target, source_keys).unionByName(rows)
        stored.change(add=rows, drop=target.partitions)


def filter_new_rows(
    stored: Version,
    rows: DataFrame,
    keys: Sequence[str],
    incoming_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key is not in the stored table.

    If given, ``incoming_keys`` must list every key in ``rows``. It filters out most other stored keys before the shuffle.
    """
    if not stored.partitions:
        return rows
    existing_keys = stored.read().select(*keys)
    if incoming_keys is not None:
        existing_keys, _ = split_by_possible_match(
            existing_keys, list(map(quoted, keys)), incoming_keys.select(*keys)
        )
    return lookup_join(rows, existing_keys, keys, "left_anti")


def compact(
    stored: Version,
    small_file_bytes: float = SMALL_FILE_BYTES,
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Compact the small partitions left by frequent runs into fewer clustered files, where they share partition values.

    Rows are unchanged unless ``fold`` aggregates them.
    """
    table = stored.table
    threshold_bytes = small_file_bytes * max(stored.buckets, 1)
    small_partitions = {
        path: tuple(
            partition_value(path, name)
            for name in table.levels
            if name not in TASK_PARTITIONING
        )
        for path, size in stored.partitions.items()
        if size < threshold_bytes
    }
    value_counts = Counter(small_partitions.values())
    if paths := [
        path for path, values in small_partitions.items() if value_counts[values] > 1
    ]:
        rows = fold(stored.only(paths).read())
        stored.change(
            add=table.spread(rows) if table.cluster_by else rows.hint("rebalance"),
            drop=paths,
        )
