"""Test the generic operators against brute-force results on small random inputs, using tiny segments and chunks."""

import random
from collections import Counter
from itertools import permutations

import numpy
import pyarrow
import pytest

from hexloom.operators import forests, graphs
from hexloom.operators.copies import deduplicate_hot_keys
from hexloom.operators.intervals import max_covering_interval
from hexloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    is_small,
    join_catalogue,
    lookup_join,
    salted_lookup_join,
    with_group_totals,
)
from hexloom.operators.ordered import running
from hexloom.operators.similarity import find_most_similar
from hexloom.sources.lake import Lake

NO_BROADCAST_NO_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize(
    ("keys", "segment"), [(["key"], None), ([], None), (["key"], "place div 7")]
)
def test_running_aggregates_across_segments(spark, keys, segment):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), pos, rng.choice([None, None, rng.randint(-9, 99)]))
        for pos in range(150)
    ]
    result = running(
        spark.createDataFrame(rows, "key string, place int, amount int"),
        keys,
        ["place"],
        before={"total": ("sum", "amount"), "highest": ("max", "amount")},
        after={"lowest": ("min", "amount")},
        segment=segment,
        segment_rows=4,
    ).collect()
    assert sorted(row[:3] for row in result) == sorted(rows)
    for row in result:
        group = [
            (pos, amount)
            for key, pos, amount in rows
            if amount is not None and (key == row.key or not keys)
        ]
        before = [n for pos, n in group if pos < row.place]
        after = [n for pos, n in group if pos > row.place]
        assert (row.total, row.highest, row.lowest) == (
            sum(before),
            max(before, default=None),
            min(after, default=None),
        )


def test_max_covering_interval(spark):
    rng = random.Random(2)
    starts = [(rng.choice("ab"), rng.randrange(300)) for _ in range(60)]
    intervals = [
        (key, low, low + rng.choice([-1, 0, 1, 7, 8, 33]), rng.random())
        for key, low in starts
    ] + [("c", 0, 255, 1.0)]
    points = [(key, pos) for key in "abcd" for pos in range(340)]
    result_df = max_covering_interval(
        spark.createDataFrame(points, "key string, place long"),
        spark.createDataFrame(
            intervals, "key string, low long, high long, value double"
        ),
        ["key"],
        "place",
    )
    covering_values = {
        (key, pos): [
            v for k, low, high, v in intervals if k == key and low <= pos <= high
        ]
        for key, pos in points
    }
    assert {row[:2]: row.cover for row in result_df.collect()} == {
        point: max(values) for point, values in covering_values.items() if values
    }


def _build_forest(size: int) -> dict[int, int | None]:
    """Return a node-to-parent map that is mostly one long chain, with branches, extra roots and missing parents."""
    rng = random.Random(3)
    return {
        node: rng.choices(
            [node - 1, rng.randint(-1, node - 1), None, -5], [88, 10, 1, 1]
        )[0]
        for node in range(size)
    }


def _path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[0]] in parents:
        path.insert(0, parents[path[0]])
    return path


@pytest.mark.parametrize("chunk", [None, "id div 16", "id % 5"])
def test_folds_paths_and_flags_cycles_for_any_chunking(spark, chunk):
    parents = _build_forest(150)
    cyclic_parents = {200: 201, 201: 202, 202: 200, 203: 202, 204: 204}
    nodes_df = spark.createDataFrame(
        list((parents | cyclic_parents).items()), "id long, parent long"
    )
    nodes_df = nodes_df.selectExpr(
        "*", "array(id) AS value", "id AS place", f"{chunk or 0} AS chunk"
    )
    folded = forests.fold_paths(
        nodes_df,
        "concat({}, {})".format,
        chunk=["chunk"] if chunk else [],
        order="place",
    ).collect()
    assert sorted(row.id for row in folded if row.is_looped) == list(cyclic_parents)
    assert sorted((row.id, row.value) for row in folded if not row.is_looped) == [
        (node, _path(parents, node)) for node in parents
    ]


@pytest.mark.parametrize("chunk", ["0", "id div 16", "id % 5"])
def test_counts_descendants_for_any_chunking(spark, chunk):
    parents = _build_forest(150)
    nodes_df = spark.createDataFrame(list(parents.items()) * 2, "id long, parent long")
    nodes_df = nodes_df.selectExpr(
        "*", "1 AS value", "id AS place", f"{chunk} AS chunk"
    )
    actual = forests.fold_paths_and_count(
        nodes_df, "{} + {}".format, [], ["chunk"], "place"
    ).collect()
    paths = [_path(parents, node) for node in parents]
    expected = [
        (node, len(paths[node]), sum(node in path[:-1] for path in paths))
        for node in parents
    ]
    assert sorted((row.id, row.value, row.descendants) for row in actual) == expected


def test_splitting_oversized_chunk_preserves_paths(spark):
    heap_df = spark.range(1, 40_000).selectExpr(
        "id", "id div 2 AS parent", "1 AS value", "0 AS chunk", "0 AS place"
    )
    folded_df = forests.fold_paths(
        heap_df.union(heap_df), "{} + {}".format, chunk=["chunk"], order="place"
    )
    assert sorted((row.id, row.value) for row in folded_df.collect()) == [
        (n, n.bit_length()) for n in range(1, 40_000)
    ]


def test_longest_descendant_paths_across_chunks(spark):
    parents = _build_forest(200)
    nodes_df = spark.createDataFrame(
        [("x", node, parent, node) for node, parent in parents.items()],
        "tree string, id long, parent long, place long",
    )
    paths = [_path(parents, node) for node in parents]
    expected = {
        node: min(
            (path.index(node) + 1 - len(path), path[-1])
            for path in paths
            if node in path
        )
        for node in parents
    }
    actual = forests.find_longest_descendant_paths(
        nodes_df, ["tree"], "place", chunk_nodes=6
    ).collect()
    assert sorted((row.id, (-row.steps, row.tip)) for row in actual) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "edges_per_part",
    [graphs.EDGES_PER_PARTITION, 3],
    ids=["whole", "with hubs in parts"],
)
def test_connected_components_of_chain_star_and_random_edges(spark, edges_per_part):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(201, 260)]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(110)]
    components = []
    for edge in map(set, edges):
        components = [component for component in components if not component & edge] + [
            edge.union(*(component for component in components if component & edge))
        ]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    actual = graphs.connected_components(edges_df, edges_per_part).collect()
    by_label = [
        sorted(row.node for row in actual if row.label == label)
        for label in {row.label for row in actual}
    ]
    assert sorted(by_label) == sorted(map(sorted, components))


@pytest.mark.parametrize(
    "sources", [12, 20], ids=["with dead ends", "without dead ends"]
)
def test_pagerank_matches_power_iteration(spark, sources):
    rng = random.Random(5)
    weights = {
        (node, (node + step) % 20): rng.randint(1, 9)
        for node in range(sources)
        for step in (1, 8, rng.randint(1, 19))
    }
    matrix = numpy.zeros((20, 20))
    matrix[sources:] = 1
    for edge, weight in weights.items():
        matrix[edge] = weight
    scores = numpy.full(20, 1 / 20)
    for _ in range(7):
        scores = 0.15 / 20 + 0.85 * scores @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    assert [
        score
        for _, score in sorted(
            graphs.pagerank(edges_df, iterations=7, edges_per_part=2).collect()
        )
    ] == pytest.approx(scores, rel=1e-12)


def test_longer_path_can_arrive_earlier_and_reach_more_nodes(spark):
    edges = [
        ("s", "a", 9),
        ("s", "b", 1),
        ("b", "a", 2),
        ("a", "c", 3),
        ("c", "d", 4),
        ("b", "e", 1),
        ("a", "s", 10),
    ]
    arrivals_df = graphs.earliest_arrivals(
        spark.createDataFrame(edges, "source string, target string, time int"),
        "s",
        max_hops=3,
    )
    assert sorted(map(tuple, arrivals_df.collect())) == [
        ("a", 1, 2),
        ("b", 1, 1),
        ("c", 3, 3),
    ]


def test_most_similar_sets_in_dense_cluster(spark):
    rng = random.Random(6)
    sets = {
        n: {e for e in range(12) if rng.random() < 0.7} | {rng.randrange(12, 40)}
        for n in range(300)
    }
    sets |= {300: sets[0], 301: sets[0], 302: {1, 2}, 303: {1, 2}, 304: {50, 51, 52}}
    sets |= {
        n: set(range(*bounds))
        for n, bounds in enumerate(
            [(100, 1100), (200, 1200), (100, 340), (100, 400)], 305
        )
    }
    df = spark.createDataFrame(
        [(n, e) for n, elements in sets.items() for e in elements] * 2,
        "id long, element long",
    )
    actual = {
        row.id: row
        for row in find_most_similar(df, min_size=3, min_similarity=0.5).collect()
    }

    def jaccard(left: int, right: int) -> float:
        return len(sets[left] & sets[right]) / len(sets[left] | sets[right])

    best_scores = Counter()
    for left, right in permutations([n for n in sets if len(sets[n]) >= 3], 2):
        best_scores[left] = max(best_scores[left], jaccard(left, right))
    assert all(
        row.id != row.other and 0.5 <= row.similarity == jaccard(row.id, row.other)
        for row in actual.values()
    )
    assert [actual[n].similarity for n in (0, 300, 301)] == [1, 1, 1] and not {
        302,
        303,
        304,
    } & set(actual)
    assert [actual[n].other for n in range(305, 309)] == [306, 305, 308, 307]
    in_tolerance = [
        n in actual and actual[n].similarity >= best - 0.1
        for n, best in best_scores.items()
        if best >= 0.6
    ]
    assert sum(in_tolerance) >= 0.9 * len(in_tolerance)


def test_most_similar_sets_at_scale_with_few_distinct_elements(spark):
    rng = random.Random(1)
    sets = [rng.sample(range(27), 9) for _ in range(70_000)]
    df = spark.createDataFrame(
        pyarrow.table({"id": range(len(sets)), "elements": sets})
    )
    matches_df = find_most_similar(
        df.selectExpr("id", "explode(elements) AS element"),
        min_size=3,
        min_similarity=0.5,
    )
    similarities = dict(matches_df.select("id", "similarity").collect())
    masks = (1 << numpy.array(sets)).sum(axis=1)
    in_tolerance = []
    for n in range(0, len(sets), 35):
        max_overlap = numpy.bitwise_count(numpy.delete(masks, n) & masks[n]).max()
        in_tolerance.append(
            similarities.get(n, 0) >= max_overlap / (18 - max_overlap) - 0.1
        )
    assert sum(in_tolerance) >= 0.95 * len(in_tolerance)


def test_group_totals_combine_rows_across_partitions(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id div 2) AS key", "id")
    totals_df = with_group_totals(
        df, ["key"], "id", "size > 1", size=("sum", "1"), first=("min", "id")
    )
    size_offset_counts = Counter(
        (row.size, row.id - row.first)
        for row in totals_df.filter("key IS NOT NULL").collect()
    )
    assert size_offset_counts == {(2, 0): 500, (2, 1): 500}
    assert totals_df.filter("key IS NULL AND size = 1000 AND first = 0").count() == 1000


def test_large_catalogue_join_salts_hot_keys(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: "0", "spark.sql.adaptive.enabled": "false"})
    df = spark.range(3000).selectExpr("id", "id % 2 AS key")
    catalogue_df = spark.range(1).selectExpr("id AS key", "1 AS n")
    joined = (
        join_catalogue(df, catalogue_df, "key", "left")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:3] for row in joined) == sorted(
        (n % 2, n, None if n % 2 else 1) for n in range(3000)
    )
    assert max(Counter(row.task for row in joined).values()) < 1000


def test_hot_key_salting_scales_with_shuffle_partitions(spark, settings):
    settings(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.shuffle.partitions": "128",
            **NO_BROADCAST_NO_AQE_SETTINGS,
        }
    )
    df = spark.range(5000).selectExpr("id", "id div 5000 AS key")
    joined_df = join_catalogue(df, spark.range(2).toDF("key"), "key")
    partition_sizes = Counter(
        partition_id
        for partition_id, in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 5000 and len(partition_sizes) > 64


@pytest.mark.parametrize("hub", [0, None])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_balances_hot_key_without_aqe(spark, settings, hub, how):
    settings(NO_BROADCAST_NO_AQE_SETTINGS)
    keys = [hub if n % 3 else n for n in range(3000)]
    values = {key: str(key) for key in {hub, *range(0, 3000, 2)}}
    df = spark.createDataFrame(pyarrow.table({"id": range(3000), "key": keys}))
    lookup_df = spark.createDataFrame(
        pyarrow.table({"key": list(values), "value": list(values.values())})
    )
    joined_df = salted_lookup_join(
        df, lookup_df, "key", df.groupBy("key").count(), rows_per_part=20, how=how
    )
    actual = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = [
        (n, key, values.get(key))
        for n, key in enumerate(keys)
        if how == "left" or key in values
    ]
    assert sorted(row[:3] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < 700


def test_deduplicates_only_hot_keys(spark):
    # Hot key 1 has two distinct rows, and both must be kept.
    row_counts = {
        (None, "a"): 900,
        (1, "b"): 800,
        (1, "c"): 2,
        (2, "d"): 30,
        **{(n, "e"): 1 for n in range(3, 1000)},
    }
    keys, values = zip(*Counter(row_counts).elements())
    df = spark.createDataFrame(
        pyarrow.table({"key": keys, "count": values})
    ).repartition(5)
    deduplicated_counts = Counter(
        map(tuple, deduplicate_hot_keys(df, ["key"], smallest=20).collect())
    )
    assert deduplicated_counts == row_counts | {
        (None, "a"): 1,
        (1, "b"): 1,
        (1, "c"): 1,
    }
    assert deduplicate_hot_keys(df, ["key"], smallest=1000) is df
    assert deduplicate_hot_keys(df.filter("key < 0"), ["key"]).count() == 0


def test_skew_join_applies_between_two_aggregations_on_join_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id % 1000, 0) AS key", "id"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(joined_df.collect()) == 100
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_is_small_requires_small_source_files(spark, data_dir, settings):
    fragments_df = Lake(spark, data_dir).fragments("method")
    assert is_small(fragments_df) and not is_small(
        spark.createDataFrame([(1,)], "unknown_size int")
    )
    settings({BROADCAST_LIMIT_SETTING: "1000"})
    assert not is_small(fragments_df.select("fragment_id").limit(1))


def test_is_small_uses_uncompressed_size(spark, tmp_path, settings):
    settings({BROADCAST_LIMIT_SETTING: "100000"})
    spark.range(100).selectExpr(
        "map(id, array(repeat('x', 5000))) AS nested"
    ).write.parquet(str(tmp_path / "a b"))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert not is_small(spark.read.parquet(str(tmp_path / "a b")))
