import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hexloom.llm.jobs import repeated_passages
from hexloom.llm.repeats import find_repeats, remove_repeats
from hexloom.llm.suffix_sort import SuffixOrder, suffix_array
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    row_counts,
    random_words,
    table,
)


def reference_repeats(
    texts: list[str | None], min_length: int
) -> list[tuple[int, tuple, bytes]]:
    """Return each text's byte length, repeated spans and remaining bytes by brute-force substring counting."""
    encoded = [(text or "").encode() for text in texts]
    results = []
    counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    for data in encoded:
        repeat_mask = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                repeat_mask[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (len(data), tuple(zip(boundaries[::2], boundaries[1::2])), remaining)
        )
    return results


def edge_case_documents() -> list[tuple]:
    rng = random.Random(3)

    def random_text(size: int) -> str:
        return " ".join(random_words(rng, size // 4))[:size]

    passage, line, exact, short, split_text, other = map(
        random_text, (600, 170, 200, 199, 300, 200)
    )
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        exact,
        f"<{exact}>",
        short,
        short,
        f"({exact}{other})",
        f"[{other}]",
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        "a" * 200,
        "b" * 201,
        "abc" * 30_000,
        "é€" * 45,
    ]
    texts += [random_text(80_000) + passage]
    texts += [
        f"{line}{random_text(40)}" * 2,
        "".join(rng.choice(["01", "0"]) for _ in range(3000)),
    ]
    texts += [
        random_text(rng.randrange(1, 150))
        + passage
        + random_text(rng.randrange(1, 150))
        for _ in range(25)
    ]
    texts += [
        random_text(60)
        + rng.choice("xy") * 15
        + line
        + rng.choice("xy") * 15
        + random_text(60)
        for _ in range(25)
    ]
    bad_id_rows = [(100, random_text(300))] * 2 + [
        (None, passage),
        (None, random_text(300)),
        (101, random_text(250)),
        (101, passage[:250]),
    ]
    return [*enumerate(texts), *bad_id_rows]


@given(
    st.text("ab\x00", min_size=30, max_size=150), st.integers(1, 20), st.integers(1, 9)
)
def test_suffixes_are_sorted_within_their_buckets(text, depth, boundary):
    data = (text * 2).encode()
    suffixes = np.arange(len(data) - depth + 1)
    sorted_suffixes, tie_indices = suffix_array(
        np.frombuffer(data, np.uint8),
        suffixes,
        np.array([0, boundary, len(suffixes)]),
        depth,
    )
    strings = [data[start : start + depth] for start in sorted_suffixes]
    assert (
        sorted(sorted_suffixes[:boundary]) + sorted(sorted_suffixes[boundary:])
        == suffixes.tolist()
    )
    assert strings == sorted(strings[:boundary]) + sorted(strings[boundary:])
    assert tie_indices.tolist() == [
        i
        for i in range(len(strings) - 1)
        if i != boundary - 1 and strings[i] == strings[i + 1]
    ]


def test_suffix_sort_retries_on_hash_collision():
    rng, depth, modulus = random.Random(4), 24, 127
    strings = [b"common head " + rng.randbytes(12) for _ in range(24)]
    data = np.frombuffer(b"".join(strings), np.uint8)
    suffixes = depth * np.arange(24)
    offsets = np.array([0, 24])
    expected = sorted(suffixes, key=lambda start: strings[start // depth])
    sorters = (SuffixOrder(data, depth, base, modulus) for base in range(2, modulus))
    unverified = [sorter.sort(suffixes, offsets).tolist() for sorter in sorters]
    assert unverified.count(expected) < 0.8 * len(unverified)
    assert suffix_array(data, suffixes, offsets, depth, modulus)[0].tolist() == expected
    with pytest.raises(RuntimeError, match="collided"):
        suffix_array(data, suffixes, offsets, depth, modulus=3)


@pytest.mark.parametrize(
    ("size", "bucket_excerpts"), [(200, 4096), (200, 3), (13, 4096)]
)
def test_find_repeats_matches_brute_force(spark, size, bucket_excerpts):
    rows = edge_case_documents()
    result_rows = find_repeats(
        table(spark, rows, DOCUMENT_SCHEMA), size, bucket_excerpts
    ).collect()
    expected = reference_repeats([text for _, text in rows], size)
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )
    assert actual == Counter((row[0], *result) for row, result in zip(rows, expected))


def test_remove_repeats_respects_utf8_boundaries_and_preserves_other_rows(spark):
    passage = " ".join(random_words(random.Random(5), 40))
    # The characters adjacent to the passage differ in only one of their two UTF-8 bytes.
    rows = [(1, f"aé{passage}èb", 0), (2, f"cĩ{passage}êd", 0), (3, f" {passage}\n", 0)]
    rows += [(4, "clean", 77), (5, None, None)]
    cleaned_df = remove_repeats(
        table(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars long"), length_column="n_chars"
    )
    assert cleaned_df.columns == ["doc_id", "text", "n_chars", *CONFLICTING_COLUMNS]
    assert row_counts(cleaned_df.drop(*CONFLICTING_COLUMNS)) == Counter(
        [(1, "ab", 2), (2, "cd", 2), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(table(spark, [], DOCUMENT_SCHEMA)).collect() == []


def test_job_matches_brute_force(spark, data_dir, sample_rows):
    documents = sample_rows("documents")
    expected = reference_repeats([document["text"] for document in documents], 200)
    assert row_counts(repeated_passages(spark, data_dir)) == Counter(
        (
            document["doc_id"],
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for document, (n_bytes, spans, remaining) in zip(documents, expected)
    )
