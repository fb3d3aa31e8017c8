"""Path aggregation over forests of any depth, such as call trees, factory lineages and block chains.

Nodes have an ``id``, a ``parent`` that is null or missing for a root, and ``scope`` columns that a
node shares with its parent. Most edges connect nearby nodes, so they are first resolved within small
chunks of neighbours, in one shuffle. Only nodes referenced from another chunk take part in pointer
jumping, which needs a number of iterations logarithmic in the depth. Chunking affects performance
only: edges between any two chunks are still followed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hexloom.functions.sql import let, named, record
from hexloom.operators.joins import MeasuredFrame, broadcast_if_small, lookup_join
from hexloom.operators.ordered import with_segment
from hexloom.sources.scratch import Staged, stage

CHUNK_NODES = 128

Combine = Callable[[str, str], str]


def _split_oversized_chunks(nodes: DataFrame, chunk: Sequence[str]) -> DataFrame:
    """Add a ``part`` salt that splits chunks much larger than ``CHUNK_NODES`` into parts of about that size."""
    keyed = nodes.selectExpr("*", f"xxhash64({', '.join(chunk)}) AS chunk_key")
    oversized = MeasuredFrame(
        keyed.groupBy("chunk_key").count().filter(f"count > {4 * CHUNK_NODES}")
    )
    if not oversized.metrics["size"]:
        return nodes.selectExpr("*", "0L AS part")
    return lookup_join(
        keyed, broadcast_if_small(oversized.rows), ["chunk_key"], "left"
    ).selectExpr(
        "* EXCEPT (chunk_key, count)",
        f"pmod(xxhash64(id), count div {CHUNK_NODES}) AS part",
    )


def _group_by_chunk(nodes: DataFrame, chunk: Sequence[str], order: str) -> DataFrame:
    """Return one row per chunk, with its distinct nodes collected into ``members``, parents first."""
    fields = ", ".join(
        f"`{name}`"
        for name in dict.fromkeys([order, *nodes.columns])
        if name not in chunk
    )
    return nodes.groupBy(*chunk).agg(
        *named(members=f"sort_array(collect_set(struct({fields})))")
    )


def _fold_to_chunk_roots(
    nodes: DataFrame,
    chunk: Sequence[str],
    order: str,
    combine: Combine,
    **extra_columns: str,
) -> DataFrame:
    """Fold each ``value`` up to its root within the chunk, and set ``parent`` to that root's parent.

    ``extra_columns`` are array expressions with one element for each of a chunk's ``members``.
    """
    child_path = record(
        parent="above.parent", value=combine("above.value", "member.value")
    )
    root_path = record(parent="member.parent", value="member.value")
    step = let(
        "above",
        "get(done, int(array_position(ids, member.parent)) - 1)",
        f"IF(above IS NULL, {root_path}, {child_path})",
    )
    empty_array = f"transform(slice(members, 1, 0), member -> {root_path})"
    paths = let(
        "ids",
        "members.id",
        f"aggregate(members, {empty_array}, (done, member) -> concat(done, array({step})))",
    )
    passthrough_columns = [
        f"members.`{name}`"
        for name in nodes.columns
        if name not in (*chunk, "parent", "value")
    ]
    arrays = {"members": "members", "path": paths, **extra_columns}
    return (
        _group_by_chunk(nodes, chunk, order)
        .selectExpr(
            *chunk,
            f"inline(arrays_zip({', '.join(arrays.values())})) AS ({', '.join(arrays)})",
        )
        .selectExpr(
            *chunk, *passthrough_columns, "path.parent", "path.value", *extra_columns
        )
    )


def _jump_pointers(
    nodes: DataFrame, targets: DataFrame, scope: Sequence[str], combine: Combine
) -> DataFrame:
    """Advance each ``parent`` pointer to its target's parent, folding in the target's value."""
    parents = targets.selectExpr(
        *scope, "id AS parent", "struct(parent, value) AS above"
    )
    advanced = lookup_join(
        nodes.filter("parent IS NOT NULL"), parents, [*scope, "parent"], "left"
    ).selectExpr(
        "* EXCEPT (parent, value, above)",
        "above.parent AS parent",
        f"IF(above IS NULL, value, {combine('above.value', 'value')}) AS value",
    )
    return nodes.filter("parent IS NULL").unionByName(advanced)


def _jump_until_converged(
    nodes: DataFrame, jump: Callable[[DataFrame], DataFrame]
) -> Staged:
    """Apply ``jump`` until no more pointers reach a root; any left unresolved lead into a cycle."""
    metrics = {"nodes": "count(*)", "open": "count(parent)"}
    state = Staged(nodes, **metrics)
    previous_unresolved = None
    while state.metrics["open"] not in (0, previous_unresolved):
        previous = state
        previous_unresolved = state.metrics["open"]
        state = Staged(jump(previous.rows), **metrics)
        previous.discard()
    return state


def fold_paths(
    nodes: DataFrame,
    combine: Combine,
    scope: Sequence[str] = (),
    chunk: Sequence[str] = (),
    order: str | None = None,
) -> DataFrame:
    """Replace each ``value`` with the fold of all values on the path from the root to that node.

    ``combine(ancestor, descendant)`` must return an associative SQL expression. ``chunk`` optionally
    names columns that group neighbouring nodes; within a chunk, parents sort first by ``order`` and
    nodes are deduplicated. Other columns pass through. The result replaces ``parent`` with
    ``is_looped``, which is true if the path leads into a cycle, in which case the value is undefined.
    """
    if chunk:
        salted = _split_oversized_chunks(nodes, [*scope, *chunk])
        nodes = _fold_to_chunk_roots(
            salted, [*scope, *chunk, "part"], order, combine
        ).drop("part")
    nodes = stage(nodes)
    parent_ids = (
        nodes.filter("parent IS NOT NULL").selectExpr(*scope, "parent AS id").distinct()
    )
    boundary_nodes = lookup_join(
        nodes.select(*scope, "id", "parent", "value"),
        parent_ids,
        [*scope, "id"],
        "left_semi",
    )
    converged = _jump_until_converged(
        boundary_nodes, lambda df: _jump_pointers(df, df, scope, combine)
    )
    if not converged.metrics["nodes"]:
        return nodes.selectExpr("* EXCEPT (parent)", "false AS is_looped")
    return _jump_pointers(nodes, converged.rows, scope, combine).selectExpr(
        "* EXCEPT (parent)", "parent IS NOT NULL AS is_looped"
    )


def _subtree_sums_sql(value_expr: str) -> str:
    """Return SQL that sums ``value_expr`` over each of a chunk's ``members`` and its descendants in the chunk."""
    children_sum = "aggregate(done, 0L, (so_far, child) -> so_far + IF(child.link = member.id, child.total, 0L))"
    step = record(link="member.link", total=f"{value_expr} + {children_sum}")
    empty_array = f"transform(slice(members, 1, 0), member -> {record(link='member.link', total='0L')})"
    return f"aggregate(reverse(members), {empty_array}, (done, member) -> concat(array({step}), done)).total"


def fold_paths_and_count(
    nodes: DataFrame,
    combine: Combine,
    scope: Sequence[str],
    chunk: Sequence[str],
    order: str,
) -> DataFrame:
    """Fold values as in :func:`fold_paths` and count each node's ``descendants``. The input must be acyclic.

    Descendants are counted bottom-up within each chunk. Those in other chunks are summed during
    pointer jumping, and only the chunks that have such descendants are processed again.
    """
    join_keys = [*scope, "id"]
    salted = _split_oversized_chunks(
        nodes.selectExpr("*", "parent AS link"), [*scope, *chunk]
    )
    columns = [name for name in nodes.columns if name != "parent"]
    chunk = [*scope, *chunk, "part"]

    def sum_by_parent(df: DataFrame, value_expr: str) -> DataFrame:
        sums = (
            df.filter("parent IS NOT NULL")
            .groupBy(*scope, "parent")
            .agg(*named(passed=f"sum({value_expr})"))
        )
        return sums.withColumnRenamed("parent", "id")

    def jump(df: DataFrame) -> DataFrame:
        advanced = lookup_join(
            _jump_pointers(df, df, scope, combine),
            sum_by_parent(df, "hanging"),
            join_keys,
            "left",
        )
        return advanced.selectExpr(
            "* EXCEPT (hanging, passed)", "hanging + coalesce(passed, 0) AS hanging"
        )

    chunk_paths = _fold_to_chunk_roots(
        salted, chunk, order, combine, subtree=_subtree_sums_sql("1L")
    )
    folded = Staged(chunk_paths, open="count(parent)")
    if not folded.metrics["open"]:
        return folded.rows.selectExpr(*columns, "subtree - 1 AS descendants")
    boundary_nodes = lookup_join(
        folded.rows, sum_by_parent(folded.rows, "1L"), join_keys
    )
    converged = _jump_until_converged(
        boundary_nodes.selectExpr(*chunk, "id", "parent", "value", "passed AS hanging"),
        jump,
    )
    if not converged.metrics["nodes"]:
        return folded.rows.selectExpr(*columns, "subtree - 1 AS descendants")

    affected = lookup_join(
        folded.rows.select(*chunk, order, "id", "link"),
        converged.rows.select(*chunk),
        chunk,
        "left_semi",
    )
    seeded = _group_by_chunk(
        lookup_join(
            affected, converged.rows.select(*join_keys, "hanging"), join_keys, "left"
        ),
        chunk,
        order,
    )
    sums = _subtree_sums_sql("coalesce(member.hanging, 0L)")
    cross_chunk_counts = seeded.selectExpr(
        *scope, f"inline(arrays_zip(members.id, {sums})) AS (id, beyond)"
    )
    counted = lookup_join(
        _jump_pointers(folded.rows, converged.rows, scope, combine),
        cross_chunk_counts.filter("beyond > 0"),
        join_keys,
        "left",
    )
    return counted.selectExpr(
        *columns, "subtree - 1 + coalesce(beyond, 0) AS descendants"
    )


def find_longest_descendant_paths(
    nodes: DataFrame, scope: Sequence[str], order: str, chunk_nodes: int = CHUNK_NODES
) -> DataFrame:
    """Add the length (``steps``) and leaf (``tip``) of each node's longest descendant path.

    Ties are broken by the smallest leaf id. Nodes must be distinct, and parents should sort first by ``order``.
    """
    join_keys = [*scope, "id"]
    chunk = [*scope, "segment"]
    add = "{} + {}".format

    def build_path(steps: str, tip: str) -> str:
        return record(minus_steps=f"-({steps})", tip=tip)

    def extend_path(path: str, steps: str) -> str:
        return build_path(f"{steps} - {path}.minus_steps", f"{path}.tip")

    def get_longest_by_parent(df: DataFrame, path: str) -> DataFrame:
        candidates = df.filter("parent IS NOT NULL").selectExpr(
            *scope, "parent AS target", f"{path} AS offer"
        )
        return (
            candidates.groupBy(*scope, "target")
            .agg(*named(offer="min(offer)"))
            .withColumnRenamed("target", "id")
        )

    def jump(df: DataFrame) -> DataFrame:
        advanced = lookup_join(
            _jump_pointers(df, df, scope, add),
            get_longest_by_parent(df, extend_path("best", "value")),
            join_keys,
            "left",
        )
        return advanced.selectExpr(
            *join_keys, "parent", "value", "least(best, offer) AS best"
        )

    # Propagate the longest paths up across chunk boundaries; ``value`` is the distance to ``parent``.
    chunked = with_segment(nodes, [*scope, order, "id"], chunk_nodes).selectExpr(
        "*", "parent AS link", "1L AS value"
    )
    folded = stage(_fold_to_chunk_roots(chunked, chunk, order, add))
    boundary_nodes = lookup_join(
        folded, get_longest_by_parent(folded, build_path("value", "id")), join_keys
    )
    converged = _jump_until_converged(
        boundary_nodes.selectExpr(*join_keys, "parent", "value", "offer AS best"), jump
    )

    # Resolve the paths within each chunk in reverse order, so children are processed before their parents.
    seeded = lookup_join(
        folded.drop("parent", "value"),
        converged.rows.select(*join_keys, "best"),
        join_keys,
        "left",
    )
    initial_path = f"coalesce(member.best, {build_path('0L', 'member.id')})"
    child_paths = f"transform(filter(done, child -> child.link = member.id), child -> {extend_path('child.best', '1L')})"
    step = record(
        link="member.link", best=f"least({initial_path}, array_min({child_paths}))"
    )
    empty_array = f"transform(slice(members, 1, 0), member -> {record(link='member.link', best='member.best')})"
    longest_paths = f"aggregate(reverse(members), {empty_array}, (done, member) -> concat(array({step}), done))"
    passthrough_columns = [
        f"members.`{name}`" for name in nodes.columns if name not in (*scope, "parent")
    ]
    return (
        _group_by_chunk(seeded, chunk, order)
        .selectExpr(
            *scope, f"inline(arrays_zip(members, {longest_paths})) AS (members, below)"
        )
        .selectExpr(
            *scope,
            *passthrough_columns,
            "-below.best.minus_steps AS steps",
            "below.best.tip AS tip",
        )
    )
