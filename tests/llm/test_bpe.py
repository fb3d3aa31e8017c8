import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hexloom.llm.bpe import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    decode,
    encode,
    unpack_token_ids,
)
from hexloom.llm.jobs import token_round_trip
from tests.llm.support import DOCUMENT_SCHEMA, row_counts, get_executed_plan, table

CHARACTERS = (
    "as'tdm 1!\n\t\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}é中😀²\N{COMBINING ACUTE ACCENT}"
)
FRAGMENTS = [
    *CHARACTERS,
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]

vocabulary = cache(Vocabulary.load)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def library_ids(texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in library().encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def assert_encodes_like_the_library(texts: list[str | None]) -> None:
    assert vocabulary().encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(packed, library_ids(texts))
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_reference_for_arbitrary_text(texts):
    assert_encodes_like_the_library(texts)


def test_encode_matches_reference_across_unicode_range():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    assert_encodes_like_the_library(
        [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points]
    )


def test_merges_leftmost_first_for_single_and_batched_pieces():
    rng = random.Random(8)
    assert_encodes_like_the_library(
        ["a" * 100_001, " " * 1000, "=" * 2049, "".join(rng.choices("thean", k=5000))]
    )
    alphabets = ["a", "=", "\n", "01", "thean", "éü中"]
    assert_encodes_like_the_library(
        [
            "".join(rng.choices(alphabet, k=size))
            for alphabet in alphabets
            for size in range(300)
        ]
    )


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300) | st.just(50_256)))
def test_decode_matches_reference_for_arbitrary_ids(ids):
    assert vocabulary().decode(pa.array([packed(ids)])) == [
        library().decode(ids, skip_special_tokens=False)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a long text, " * 100_000),
    ]
    decoded = decode(
        encode(table(spark, rows, DOCUMENT_SCHEMA), vocabulary()), vocabulary()
    )
    assert "Exchange" not in get_executed_plan(decoded)
    assert row_counts(decoded.select("doc_id", "text")) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    unpacked_rows = (
        decoded.filter("doc_id IN (2, 3)")
        .selectExpr(unpack_token_ids("token_ids"))
        .collect()
    )
    assert sorted(row[0] for row in unpacked_rows) == library_ids(
        ["", "twice", "twice"]
    )
    assert (
        decode(
            encode(table(spark, [], DOCUMENT_SCHEMA), vocabulary()), vocabulary()
        ).collect()
        == []
    )


def test_round_trip_job_matches_reference(spark, data_dir, sample_rows):
    documents = sample_rows("documents")
    expected = Counter(
        (
            document["doc_id"],
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for document, ids in zip(
            documents, library_ids([document["text"] for document in documents])
        )
        for decoded in [library().decode(ids, skip_special_tokens=False)]
    )
    assert row_counts(token_round_trip(spark, data_dir)) == expected
