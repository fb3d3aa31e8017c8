import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from hexloom.llm.jobs import packed_pieces
from hexloom.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    plan_slots,
)
from tests.llm.support import CONFLICTING_COLUMNS, row_counts, table
from tests.llm.test_bpe import library_ids, packed

ENCODED_SCHEMA = "doc_id long, token_ids binary"


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time using best-fit decreasing and return the sorted sequence lengths."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (used for used in bin_loads if used + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps or overlaps."""
    used = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == used[sequence]
        used[sequence] += length
    assert sorted(used) == list(range(len(used)))
    return sorted(used.values())


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 25)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    placements, ranks = [], Counter()
    for slots in plan_slots(histogram, 32):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.pieces
        for sequence, position in (
            divmod(rank, slots.each) for rank in range(slots.pieces)
        ):
            placements.append(
                (
                    slots.first_sequence + sequence,
                    slots.used + position * slots.length,
                    slots.length,
                )
            )
    assert ranks == histogram
    assert sequence_lengths(placements) == reference_best_fit(
        list(ranks.elements()), 32
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            list(
                plan_slots(
                    {length: 10**11 // length for length in range(1, 1025)}, 1024
                )
            )
        )
        < 10_000
    )


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    rows = [
        (1, None),
        (2, packed([5, 6, 7])),
        (3, packed([5, 6, 7, 8])),
        (None, packed([9] * 7)),
    ]
    assert row_counts(
        split_documents(table(spark, rows, ENCODED_SCHEMA), end_id=2, capacity=4)
    ) == Counter(
        [
            (1, 0, 0, 1, packed([2])),
            (2, 0, 0, 4, packed([5, 6, 7, 2])),
            (3, 0, 0, 1, packed([5])),
            (3, 1, 1, 4, packed([6, 7, 8, 2])),
            (None, 0, 0, 4, packed([9, 9, 9, 9])),
            (None, 1, 4, 4, packed([9, 9, 9, 2])),
        ]
    )


def test_duplicate_rows_get_distinct_placements(spark):
    rows = [(7, 0, 3, "old")] * 3000 + [
        (None, None, length, "old") for length in [1, 2, 4, 7, 10] * 40
    ]
    invalid_rows = [(8, 0, length, "old") for length in (None, 0, 11)]
    pieces = pack_pieces(
        table(
            spark,
            rows + invalid_rows,
            "doc_id long, piece int, length long, offset string",
        ),
        capacity=10,
    )
    assert pieces.columns == [
        "doc_id",
        "piece",
        "length",
        "offset",
        *CONFLICTING_COLUMNS,
        "sequence_id",
    ]
    result = pieces.collect()
    assert [row.sequence_id for row in result if row.doc_id == 8] == [None] * 3
    placements = [
        (row.sequence_id, row.offset, row.length) for row in result if row.doc_id != 8
    ]
    assert sequence_lengths(placements) == reference_best_fit(
        [row[2] for row in rows], 10
    )


def test_sequences_concatenate_token_ids_in_offset_order(spark):
    encoded = table(
        spark,
        [(1, packed([11])), (2, packed([21, 22])), (3, packed([31, 32, 33]))],
        ENCODED_SCHEMA,
    )
    sequences = assemble_sequences(
        pack_pieces(split_documents(encoded, 2, capacity=5), capacity=5)
    ).collect()
    assert sorted(map(tuple, sequences)) == [
        (0, packed([31, 32, 33, 2]), [3], [0]),
        (1, packed([21, 22, 2, 11, 2]), [2, 1], [0, 3]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(split_documents(table(spark, [], ENCODED_SCHEMA), 2)).collect()
        == []
    )


def test_job_packs_every_token_once_and_matches_reference_best_fit(
    spark, data_dir, sample_rows
):
    documents = sample_rows("documents")
    expected = Counter()
    for document, ids in zip(
        documents, library_ids([document["text"] for document in documents])
    ):
        ids.append(2)
        for piece, stop in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(stop - 1024, 0)
            expected[
                document["doc_id"],
                piece,
                start,
                stop - start,
                zlib.crc32(packed(ids[start:stop])),
            ] += 1
    result = packed_pieces(spark, data_dir).collect()
    assert Counter(tuple(row[:5]) for row in result) == expected
    placements = [(row.sequence_id, row.offset, row.length) for row in result]
    assert sequence_lengths(placements) == reference_best_fit(
        [row.length for row in result], 1024
    )


def test_unassigned_pieces_are_excluded_from_sequences(spark):
    rows = [(0, 0, None, packed([7])), (0, 1, 2, None), (None, None, 3, packed([9]))]
    pieces = table(spark, rows, f"sequence_id long, offset long, {ENCODED_SCHEMA}")
    assert assemble_sequences(pieces).collect() == [(0, packed([7]), [None, 2], [0, 1])]
    assert assemble_sequences(pieces.limit(0)).collect() == []
