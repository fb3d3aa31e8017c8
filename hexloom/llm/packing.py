"""Best-fit packing of tokenized documents into training sequences (Ding et al., 2024).

Pieces of equal length are interchangeable, so best-fit decreasing is planned from the length histogram
alone. The plan's size depends on the sequence length, not on the corpus size. Each piece is then
assigned a slot by joining to the plan on its rank among pieces of the same length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from hexloom.functions.sql import let, named, record
from hexloom.llm.bpe import ID_BYTES
from hexloom.operators.ordered import running
from hexloom.sources.scratch import stage

SEQUENCE_TOKENS = 1024


class Slots(NamedTuple):
    """An allocation for ``pieces`` consecutive ranks of one length, ``each`` per sequence, from token offset ``used``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    used: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    size: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[Slots]:
    """Plan best-fit decreasing bin packing from the number of pieces per length.

    The best-fitting sequence for a piece remains the best fit for that length until no more such pieces
    fit, so a whole range of equivalent sequences is filled in one step. Each length splits off at most
    two ranges, and a range holds fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan's size.
    """
    open_ranges: list[_SequenceRange] = []
    num_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if (best_fit_index := bisect_left(open_ranges, (length,))) < len(
                open_ranges
            ):
                seq_range = open_ranges.pop(best_fit_index)
            else:
                seq_range = _SequenceRange(
                    capacity, num_sequences, -(-remaining // (capacity // length))
                )
                num_sequences += seq_range.size
            per_sequence = min(seq_range.room // length, remaining)
            num_filled = min(seq_range.size, remaining // per_sequence)
            yield Slots(
                length,
                rank,
                num_filled * per_sequence,
                seq_range.first,
                per_sequence,
                capacity - seq_range.room,
            )
            rank += num_filled * per_sequence
            insort(
                open_ranges,
                _SequenceRange(
                    seq_range.room - per_sequence * length, seq_range.first, num_filled
                ),
            )
            if num_filled < seq_range.size:
                insort(
                    open_ranges,
                    _SequenceRange(
                        seq_range.room,
                        seq_range.first + num_filled,
                        seq_range.size - num_filled,
                    ),
                )


def split_documents(
    encoded_df: DataFrame, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Append ``end_id`` to each document (``doc_id``, ``token_ids``) and split those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids``. All pieces but a document's first are full. Null ``token_ids`` are treated as empty, giving a
    piece with only the end id. Null document ids and duplicate rows pass through; other columns are ignored.
    There is no limit on the number of pieces per document, and empty input gives empty output.
    """
    terminated_expr = f"concat(coalesce(token_ids, X''), X'{end_id.to_bytes(ID_BYTES, 'little').hex()}')"
    token_count_expr = f"(length(whole) div {ID_BYTES})"
    start_expr = f"greatest(stop - {capacity}, 0)"
    piece_expr = record(
        piece="number",
        start=start_expr,
        length=f"stop - {start_expr}",
        token_ids=f"substring(whole, {ID_BYTES} * {start_expr} + 1, {ID_BYTES} * (stop - {start_expr}))",
    )
    stops_expr = f"sequence(({token_count_expr} - 1) % {capacity} + 1, {token_count_expr}, {capacity}L)"
    pieces_expr = let(
        "whole",
        terminated_expr,
        f"transform({stops_expr}, (stop, number) -> {piece_expr})",
    )
    return encoded_df.selectExpr("doc_id", f"inline({pieces_expr})")


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to pieces (``doc_id``, ``piece``, ``length``) by best fit.

    Every row gets its own slot, including duplicates and rows with null ids, and sequences have no gaps.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through. Pieces whose length is
    null or outside 1 to ``capacity`` cannot be packed and get nulls in both. Empty input gives empty output.
    """
    ranking_cols = named(
        length=f"IF(length BETWEEN 1 AND {capacity}, bigint(length), 0)",
        lot="xxhash64(doc_id, piece)",
        number="monotonically_increasing_id()",
    )
    staged_df = stage(pieces_df.select(struct("*").alias("row"), *ranking_cols))
    histogram = dict(staged_df.groupBy("length").count().collect())
    slots_pdf = pd.DataFrame(
        plan_slots(histogram | {0: 0}, capacity), columns=Slots._fields, dtype="int64"
    )
    plan_df = pieces_df.sparkSession.createDataFrame(
        slots_pdf, ", ".join(f"{name} long" for name in Slots._fields)
    )

    # Full pieces can make up most of the corpus. To avoid skew, rank the n pieces of each length in sqrt(n) shards.
    shard_counts = [
        math.isqrt(histogram.get(length, 1)) for length in range(capacity + 1)
    ]
    shard_expr = (
        f"pmod(hash(number), array({', '.join(map(str, shard_counts))})[length])"
    )
    ranked_df = running(
        staged_df,
        ["length"],
        ["lot", "number"],
        before={"rank": ("sum", "1L")},
        segment=shard_expr,
    )
    join_condition = expr(
        "length = planned AND rank BETWEEN first_rank AND first_rank + pieces - 1"
    )
    assigned_df = ranked_df.join(
        broadcast(plan_df.withColumnRenamed("length", "planned")),
        join_condition,
        "left",
    )
    packed_row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + (rank - first_rank) div each"))
        .withField("offset", expr("used + (rank - first_rank) % each * length"))
    )
    return assigned_df.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with its ``token_ids``, ``doc_ids`` and ``offsets``.

    Pieces with a null ``sequence_id`` are dropped, null ``token_ids`` are treated as empty, and null document ids
    are listed as null. Empty input gives empty output, and other columns are ignored.
    """
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, coalesce(token_ids, X'') AS token_ids)))"
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            *named(
                token_ids=f"aggregate({sorted_pieces_expr}.token_ids, X'', (before, ids) -> concat(before, ids))",
                doc_ids=f"{sorted_pieces_expr}.doc_id",
                offsets=f"{sorted_pieces_expr}.offset",
            )
        )
    )
