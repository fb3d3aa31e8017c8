"""Connected components, PageRank and temporal reachability, implemented as iterative joins and aggregations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hexloom.functions.sql import named, record
from hexloom.operators.joins import lookup_join, salted_lookup_join, union_all
from hexloom.sources.scratch import Staged, stage

_ITERATIONS_PER_STAGE = 5
_DANGLING_NODE_ID = "-1L"
EDGES_PER_PARTITION = 100_000


def connected_components(
    edges: DataFrame, edges_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in the undirected edges (``source``, ``target``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into
    the one with the smallest hash among itself and its neighbours. The graph shrinks geometrically, so the
    iteration count is logarithmic regardless of diameter. Alternate iterations compare raw ids instead,
    which collapses stars and cliques immediately. ``edges`` is read twice, so it should be cheap to compute.
    A hub's edges, and the nodes merged into it, are joined in salt buckets of about ``edges_per_part`` rows.
    """

    def join_labels(
        df: DataFrame,
        labels_df: DataFrame,
        key: str,
        contraction: Staged,
        how: str = "inner",
    ) -> DataFrame:
        if contraction.metrics["busiest"] <= edges_per_part:
            return lookup_join(df, labels_df, [key], how)
        return salted_lookup_join(
            df,
            labels_df,
            key,
            contraction.rows.select("node", "degree"),
            edges_per_part,
            how,
        )

    graph = edges.filter("source != target").selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    staged, contractions = None, []
    for seed in count():
        node_rank, neighbour_rank = (
            record(priority=f"xxhash64({name}, {seed})", id=name)
            for name in ("node", "other")
        )
        label = (
            f"min(least({node_rank}, {neighbour_rank})).id"
            if seed % 2
            else "min(least(node, other))"
        )
        assignments = graph.groupBy("node").agg(*named(label=label, degree="count(*)"))
        contractions.append(
            contraction := Staged(assignments, busiest="coalesce(max(degree), 0)")
        )
        labels = contraction.rows.drop("degree")
        source_labelled = join_labels(graph, labels, "node", contraction).toDF(
            "other", "node", "merged"
        )
        contracted = (
            join_labels(source_labelled, labels, "node", contraction)
            .filter("label != merged")
            .select("label", "merged")
        )
        previous = staged
        staged = Staged(contracted.toDF("node", "other").distinct(), links="count(*)")
        graph = staged.rows
        if previous:
            previous.discard()
        if not staged.metrics["links"]:
            break

    for earlier in reversed(contractions[:-1]):
        relabelled = join_labels(
            earlier.rows.drop("degree"),
            labels.toDF("label", "final"),
            "label",
            earlier,
            "left",
        )
        labels = relabelled.selectExpr("node", "coalesce(final, label) AS label")
    return labels


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, edges_per_part: int
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``source`` to each ``target``, by numeric node id.

    Dangling nodes have no outgoing edges and distribute their score over all nodes. Their combined score is
    held by one virtual node, which gets a copy of every edge into them and has an edge to every node. Each edge
    belongs to one salt bucket (``part``) of its source and carries its target's bucket count (``parts``).
    """
    num_dangling_buckets = num_nodes // edges_per_part + 1
    edges_with_source = lookup_join(
        edges, nodes.toDF("source", "outgoing", "source_parts", "sender"), ["source"]
    )
    normalised_edges = edges_with_source.selectExpr(
        "sender AS source",
        "source_parts",
        "target AS node",
        "double(weight) / outgoing AS share",
    )
    dangling_edges = nodes.selectExpr(
        "*",
        f"{_DANGLING_NODE_ID} AS source",
        f"{num_dangling_buckets}L AS source_parts",
        f"1D / {max(num_nodes, 1)} AS share",
    )
    target_exprs = f"number, parts, share, {_DANGLING_NODE_ID}, {num_dangling_buckets}L, IF(outgoing IS NULL, share, 0D)"
    transitions = union_all(
        [lookup_join(normalised_edges, nodes, ["node"]), dangling_edges]
    ).selectExpr(
        "source",
        "pmod(hash(node), source_parts) AS part",
        f"stack(2, {target_exprs}) AS (target, parts, share)",
    )
    aggregated = transitions.groupBy("source", "part", "target", "parts").agg(
        *named(share="sum(share)")
    )
    return aggregated.filter(f"share > 0 OR source = {_DANGLING_NODE_ID}")


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges (``source``, ``target``, ``weight``).

    Scores start uniform. Each iteration is one join and one aggregation on numeric node ids, with no total
    collected to the driver in between. The edges of a high-degree node are salted into buckets of about
    ``edges_per_part``, and its score is replicated to each bucket.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    weights = endpoints.groupBy("node").agg(
        *named(outgoing="sum(weight)", parts=f"count(weight) div {edges_per_part} + 1")
    )
    nodes = Staged(
        weights.selectExpr("*", "monotonically_increasing_id() AS number"),
        size="count(*)",
    )
    transitions = stage(
        _build_transitions(edges, nodes.rows, nodes.metrics["size"], edges_per_part)
    )

    score_expr = f"sum(share * ({damping!r}D * score + IF(source = {_DANGLING_NODE_ID}, 1D - {damping!r}D, 0D)))"
    uniform = transitions.filter(f"source = {_DANGLING_NODE_ID}")
    staged = None
    scores = uniform.groupBy("target", "parts").agg(*named(score="sum(share)"))
    for iteration in range(1, iterations + 1):
        replicated = scores.selectExpr(
            "target AS source", "explode(sequence(0L, parts - 1)) AS part", "score"
        )
        scores = (
            lookup_join(transitions, replicated, ["source", "part"])
            .groupBy("target", "parts")
            .agg(*named(score=score_expr))
        )
        if iteration % _ITERATIONS_PER_STAGE == 0 and iteration < iterations:
            previous, staged = staged, Staged(scores)
            scores = staged.rows
            if previous:
                previous.discard()
    return nodes.rows.join(
        scores.selectExpr("target AS number", "score"), "number"
    ).select("node", "score")


def earliest_arrivals(edges: DataFrame, start: str, max_hops: int) -> DataFrame:
    """Find the nodes reachable from ``start`` within ``max_hops`` edges (``source``, ``target``, ``time``).

    Edge times must strictly increase along a path. Returns each ``node`` with the fewest ``hops``
    and the earliest ``time`` over all such paths. An earlier arrival never reduces reachability, so
    each iteration expands only the nodes whose earliest time has just improved.
    """
    if max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    with Staged(edges.filter(col("target") != start)) as staged_edges:
        frontier_edges, improvements = (
            staged_edges.rows.filter(col("source") == start),
            [],
        )
        for hops in range(1, max_hops + 1):
            arrivals = union_all(
                [
                    frontier_edges.selectExpr(
                        "target AS node", "time", f"{hops} AS hops"
                    ),
                    *improvements,
                ]
            )
            earliest = (
                arrivals.groupBy("node")
                .agg(*named(first="min(struct(time, hops))"))
                .selectExpr("node", "first.*")
            )
            improved = Staged(earliest.filter(f"hops = {hops}"), nodes="count(*)")
            improvements.append(improved.rows)
            if not improved.metrics["nodes"]:
                break
            frontier = improved.rows.selectExpr("node AS source", "time AS since")
            frontier_edges = lookup_join(
                staged_edges.rows, frontier, ["source"]
            ).filter("time > since")
    return (
        union_all(improvements)
        .groupBy("node")
        .agg(*named(hops="min(hops)", time="min(time)"))
    )
