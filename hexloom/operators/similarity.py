"""Approximate nearest-neighbour search over sets by Jaccard similarity, using a MinHash LSH forest.

Each *band* sorts the sets by a MinHash signature (Bawa, Condie and Ganesan, 2005). Sets that share a
signature prefix form a bucket, each additional hash splits it, and the members of a bucket are adjacent
in sort order. Comparing neighbours therefore covers all pairs in every sufficiently small bucket,
whatever its prefix length, and no task ever has to hold a large bucket.

The longer the prefix a set needs to reach a small bucket, the more likely it is to miss a good match. This
risk is tracked per set, and bands are added until it is low (Aumüller et al., 2019).
"""

from itertools import count

from pyspark.sql import DataFrame

from hexloom.functions.sql import let, named, record
from hexloom.operators.joins import lookup_join, union_all, with_group_totals
from hexloom.operators.ordered import SEGMENT_ROWS, with_segment
from hexloom.sources.scratch import Staged

SMALL_BUCKET = 6

_BANDS_PER_PASS = 16
_HASHES = 16

# Sets up to this size are collected into arrays. Larger ones are intersected by joining on their elements.
_LISTED_ELEMENTS = 256


def _find_neighbours(
    elements: DataFrame,
    distinct_sets: DataFrame,
    first_band: int,
    min_similarity: float,
) -> DataFrame:
    """Return the candidate matches (``partners``) and ``depth`` for each set and band.

    ``depth`` is the number of leading MinHash values another set must share to be guaranteed a comparison.
    A candidate's ``similarity`` is null if either set is too large to be collected into an array.
    """
    minhash_exprs = ", ".join(
        f"min(hash(band, {seed}, code))" for seed in range(_HASHES)
    )
    signatures = (
        elements.selectExpr("id", "xxhash64(element) AS code")
        .selectExpr(
            "*",
            f"explode(sequence({first_band}, {first_band + _BANDS_PER_PASS - 1})) AS band",
        )
        .groupBy("id", "band")
        .agg(*named(signature=f"array(band, {minhash_exprs})"))
    )
    members = lookup_join(
        signatures,
        distinct_sets.selectExpr("id", "struct(id, size, listed, is_open) AS own"),
        ["id"],
    )
    order_by = ["band", "signature", "draw"]
    ordered = with_segment(
        members.selectExpr("*", "xxhash64(band, id) AS draw"), order_by, SEGMENT_ROWS
    )

    window = f"OVER (PARTITION BY segment ORDER BY {', '.join(order_by)})"
    following_sets = ", ".join(
        f"lead(own, {offset}) {window}" for offset in range(1, SMALL_BUCKET)
    )
    boundary_signatures = ", ".join(
        f"{func}(signature, {SMALL_BUCKET}, array()) {window}"
        for func in ("lag", "lead")
    )
    depth = "nullif(array_position(zip_with(signature, other, (ours, theirs) -> ours <=> theirs), false), 0) - 1"
    intersection_size = "array_size(array_intersect(own.listed, next.listed))"
    similarity = let(
        "common", intersection_size, "common / (own.size + next.size - common)"
    )
    candidate_struct = record(
        other="next.id", other_size="next.size", similarity=similarity
    )
    size_filter = f"least(own.size, next.size) >= {min_similarity} * greatest(own.size, next.size)"
    candidates = f"filter(following, next -> next.id != own.id AND (own.is_open OR next.is_open) AND {size_filter})"
    scored_candidates = f"transform({candidates}, next -> {candidate_struct})"
    return ordered.selectExpr(
        "*",
        f"array({following_sets}) AS following",
        f"array({boundary_signatures}) AS beyond",
    ).selectExpr(
        "id",
        "own.size",
        f"array_max(transform(beyond, other -> coalesce({depth}, double('inf')))) AS depth",
        f"filter({scored_candidates}, partner -> coalesce(partner.similarity, 1) >= {min_similarity}D) AS partners",
    )


def _score_pairs(neighbours: DataFrame, elements: DataFrame) -> DataFrame:
    """Return all candidate pairs (``id``, ``other``) with their exact Jaccard ``similarity``."""
    pairs = neighbours.selectExpr("id", "size", "inline(partners)")
    ids_by_size = "sort_array(array(struct(size, id), struct(other_size AS size, other AS id))).id"
    unscored_pairs = pairs.filter("similarity IS NULL").selectExpr(
        f"{ids_by_size}[0] AS id",
        f"{ids_by_size}[1] AS other",
        "size + other_size AS sizes",
    )
    smaller_set_elements = lookup_join(unscored_pairs.distinct(), elements, ["id"])
    intersection = lookup_join(
        smaller_set_elements,
        elements.toDF("other", "element"),
        ["other", "element"],
        "left_semi",
    )
    scored_pairs = intersection.groupBy(*unscored_pairs.columns).agg(
        *named(similarity="count(*) / (sizes - count(*))")
    )
    return union_all([pairs.filter("similarity IS NOT NULL"), scored_pairs])


def _with_miss_risk(
    distinct_sets: DataFrame,
    guarantee_threshold: float,
    tolerance: float,
    max_risk: float,
) -> Staged:
    """Estimate each set's ``risk`` that all bands so far missed a clearly better match; set ``is_open`` if too high."""
    target_similarity = (
        f"greatest({guarantee_threshold}D, best.similarity + {tolerance}D)"
    )
    miss_probability = f"aggregate(depths, 1D, (so_far, depth) -> so_far * (1 - pow({target_similarity}, depth)))"
    with_risk = distinct_sets.selectExpr(
        "*", f"IF({target_similarity} >= 1, 0D, {miss_probability}) AS risk"
    )
    metrics = {
        "misses": "coalesce(sum(IF(is_open, risk, 0)), 0)",
        "hits": f"count_if(best.similarity >= {guarantee_threshold}D)",
    }
    return Staged(with_risk.selectExpr("*", f"risk > {max_risk} AS is_open"), **metrics)


def _update_best_matches(
    distinct_sets: DataFrame, neighbours: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Update each set's ``best`` match and append the ``depths`` of the latest bands."""
    symmetric_pairs_expr = "stack(2, id, struct(similarity, other), other, struct(similarity, id AS other)) AS (id, offer)"
    pass_results = union_all(
        [pairs.selectExpr(symmetric_pairs_expr), neighbours.select("id", "depth")]
    )
    updates = pass_results.groupBy("id").agg(
        *named(offer="max(offer)", new_depths="collect_list(depth)")
    )
    return lookup_join(distinct_sets, updates, ["id"]).selectExpr(
        "id",
        "size",
        "listed",
        "greatest(best, offer) AS best",
        "concat(depths, new_depths) AS depths",
    )


def find_most_similar(
    memberships: DataFrame,
    min_size: int,
    min_similarity: float,
    guarantee_threshold: float = 0.6,
    tolerance: float = 0.1,
    max_risk: float = 0.025,
) -> DataFrame:
    """Return the best match found (``other``) and its exact ``similarity`` for sets given as (``id``, ``element``) rows.

    Identical sets are always matched. Among sets whose true best similarity is at least ``guarantee_threshold``,
    the expected fraction that miss it by more than ``tolerance`` is at most twice ``max_risk``, at any scale.
    """
    with Staged(memberships.select("id", "element").distinct()) as elements:
        hashes = {
            f"hash_{seed}": f"bit_xor(xxhash64({seed}, element))" for seed in (1, 2)
        }
        sets = (
            elements.rows.groupBy("id")
            .agg(*named(size="count(*)", **hashes))
            .filter(f"size >= {min_size}")
        )
        sets = Staged(
            with_group_totals(
                sets, ["size", *hashes], "id", first=("min", "id"), last=("max", "id")
            )
        ).rows
        distinct_set_elements = lookup_join(
            elements.rows,
            sets.filter("id = first").select("id", "size", "last"),
            ["id"],
        )
        fits_in_array = f"size <= {_LISTED_ELEMENTS}"
        initial_state = distinct_set_elements.groupBy("id", "size").agg(
            *named(
                listed=f"IF({fits_in_array}, collect_list(IF({fits_in_array}, element, NULL)), NULL)",
                best=f"max(IF(id = last, NULL, {record(similarity='1D', other='last')}))",
                depths="CAST(array() AS ARRAY<DOUBLE>)",
            )
        )
        distinct_sets = _with_miss_risk(
            initial_state, guarantee_threshold, tolerance, max_risk
        )
        for first_band in count(0, _BANDS_PER_PASS):
            if (
                distinct_sets.metrics["misses"]
                <= max_risk * distinct_sets.metrics["hits"]
            ):
                break
            with distinct_sets, Staged(
                _find_neighbours(
                    distinct_set_elements,
                    distinct_sets.rows,
                    first_band,
                    min_similarity,
                )
            ) as neighbours:
                pairs = _score_pairs(neighbours.rows, elements.rows).filter(
                    f"similarity >= {min_similarity}D"
                )
                distinct_sets = _with_miss_risk(
                    _update_best_matches(distinct_sets.rows, neighbours.rows, pairs),
                    guarantee_threshold,
                    tolerance,
                    max_risk,
                )
    duplicates = sets.filter("id != first").selectExpr(
        "id", "first AS other", "1D AS similarity"
    )
    return duplicates.unionByName(
        distinct_sets.rows.filter("best IS NOT NULL").select("id", "best.*")
    )
