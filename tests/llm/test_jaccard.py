import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexloom.llm import jaccard
from hexloom.llm.jaccard import drop_near_duplicates, jaccard_join
from hexloom.llm.jobs import near_duplicate_documents
from hexloom.llm.shared_keys import ALONE, FIRST, LATER, KeyTracker
from hexloom.llm.shingles import (
    JaccardThreshold,
    build_bitmap,
    fold_bitmap,
    intersection_sizes,
    build_shingle_sets,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    components,
    row_counts,
    random_words,
    table,
)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similarity_join(rows: list[tuple], width: int, percent: int) -> Counter:
    sets = [reference_shingles(text, width) for _, text in rows]

    def is_similar(left: int, right: int) -> bool:
        overlap = len(sets[left] & sets[right])
        return overlap > 0 and 100 * overlap >= percent * (
            len(sets[left]) + len(sets[right]) - overlap
        )

    assignments = components([doc_id for doc_id, _ in rows], is_similar)
    return Counter(
        (row[0], len(shingles), *component)
        for row, shingles, component in zip(rows, sets, assignments)
    )


def edge_case_documents() -> list[tuple]:
    rng = random.Random(1)
    passage, long_text, chain_words = (
        random_words(rng, count) for count in (40, 30_000, 400)
    )
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "a\x0bb",
    ]
    texts += [
        " ".join(words)
        for words in ("x" * 900, "x" * 5, long_text, long_text[500:], long_text[9000:])
    ]
    # Pairs exactly at the threshold (8 of 10 shingles) and just below it, then a transitive chain with disjoint ends.
    texts += [" ".join(passage[:count]) for count in (14, 12, 11)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    # Sizes on both sides of many band boundaries, a passage shared by unrelated texts, and many near-duplicates.
    texts += [" ".join(long_text[-count:]) for count in range(5, 150, 3)]
    texts += [
        " ".join(passage + random_words(rng, rng.randrange(12))) for _ in range(40)
    ]
    for _ in range(90):
        words = long_text[:120]
        for position in rng.sample(range(120), rng.randrange(4)):
            words[position] = rng.choice(passage)
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *rows,
        rows[6],
        rows[-1],
        (None, "one"),
        (None, "all by itself"),
        (2000, "one id"),
        (2000, "two texts"),
    ]


@given(
    st.lists(
        st.none() | st.text("abAÉé \n\x0b\x00\xa0", max_size=40), min_size=1, max_size=6
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = build_shingle_sets(pa.array(texts, pa.string()), width)
    for left, left_text in zip(hashed, texts):
        for right, right_text in zip(hashed, texts):
            overlap = (
                intersection_sizes(left, [right])[0] if len(left) and len(right) else 0
            )
            assert overlap == len(
                reference_shingles(left_text, width)
                & reference_shingles(right_text, width)
            )


@given(
    st.sets(st.integers(0, 2**64 - 1)),
    st.sets(st.integers(0, 2**64 - 1)),
    st.sets(st.integers(0, 2**64 - 1)),
)
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(
    common, left, right
):
    left, right = common | left, common | right
    wide = build_bitmap(np.array(list(left), dtype=np.uint64), 8)
    narrow = build_bitmap(np.array(list(right), dtype=np.uint64), 2)
    assert np.bitwise_count(fold_bitmap(wide, 2) ^ narrow).sum() <= len(left ^ right)


@pytest.mark.parametrize(
    "ratio", [Fraction(1, 3), Fraction(4, 5), Fraction(99, 100), Fraction(1)]
)
def test_similar_sizes_map_to_same_or_adjacent_bands(ratio):
    threshold = JaccardThreshold(ratio)
    assert all(
        threshold.band(int(size / ratio)) - threshold.band(size) <= 1
        for size in range(1, 5000)
    )


@pytest.mark.parametrize("ratio", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_a_shingle_in_short_prefix_of_smaller_set(ratio):
    threshold = JaccardThreshold(ratio)
    for small, large in (
        (small, large) for large in range(1, 70) for small in range(1, large + 1)
    ):
        for overlap in (
            overlap
            for overlap in range(1, small + 1)
            if threshold.is_met(overlap, small + large)
        ):
            assert small - overlap < threshold.early_length(
                small
            ) and large - overlap < threshold.prefix_length(large)


def test_pages_sharing_only_a_template_are_pruned_before_tiling(spark, monkeypatch):
    rng = random.Random(8)
    tiled_counts = []
    tiled = jaccard.tiled
    monkeypatch.setattr(
        jaccard,
        "tiled",
        lambda *args: tiled_counts.append(tiled(*args).count()) or tiled(*args),
    )
    template = random_words(rng, 170)
    texts = [" ".join(template + random_words(rng, 30)) for _ in range(4000)]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[:50]]))
    result = jaccard_join(
        table(spark, rows, DOCUMENT_SCHEMA), count_links=False
    ).filter("doc_id != component_id")
    assert sorted((row.doc_id, row.component_id) for row in result.collect()) == [
        (4000 + n, n) for n in range(50)
    ]
    assert max(tiled_counts) <= 4 * 50


def test_key_tracker_marks_repeated_key_as_first_only_once():
    tracker = KeyTracker()
    assert tracker.of(np.array([7, 1, 7, 7])).tolist() == [FIRST, ALONE, LATER, LATER]
    assert tracker.of(np.array([2, 7])).tolist() == [ALONE, LATER]


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(5, 80, 16), (2, 50, 512)]
)
def test_join_matches_all_pairs_reference(spark, width, percent, block_rows):
    rows = edge_case_documents()
    result = jaccard_join(
        table(spark, rows, DOCUMENT_SCHEMA), width, percent / 100, block_rows=block_rows
    )
    assert row_counts(result) == reference_similarity_join(rows, width, percent)


def test_skipping_connected_pairs_in_skewed_cells_preserves_components(spark):
    rows = edge_case_documents()
    result = jaccard_join(
        table(spark, rows, DOCUMENT_SCHEMA), count_links=False, block_rows=3
    )
    assert row_counts(result) == Counter(
        row[:3] for row in reference_similarity_join(rows, 5, 80).elements()
    )


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    words = random_words(random.Random(2), 100)
    first = " ".join(words)
    second = " ".join(words[1:])
    rows = [
        (5, first),
        (3, second),
        (3, second),
        (None, first),
        (8, "alone"),
        (None, "nameless"),
        (1, None),
        (2, ""),
    ]
    deduplicated = drop_near_duplicates(table(spark, rows, DOCUMENT_SCHEMA))
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert row_counts(deduplicated.select("doc_id", "text")) == Counter(
        [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(table(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_job_matches_reference_definition(spark, data_dir, defined):
    result = near_duplicate_documents(spark, data_dir)
    assert sorted(map(tuple, result.collect())) == defined(
        "near_duplicate_documents", data_dir, "documents"
    )
