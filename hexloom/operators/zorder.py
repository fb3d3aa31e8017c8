"""Z-order keys, which enable data skipping on a sorted table for filters on any of several columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexloom.functions.sql import let

RANK_BITS = 10


def hex_prefix_to_number(hex_expr: str) -> str:
    """Return SQL that maps a hash or address to an order-preserving number: its first 13 hex digits, which fit a double."""
    return f"bigint(conv(rpad(substr({hex_expr}, 3, 13), 13, '0'), 16, 10))"


def _double_array_literal(values: Sequence[float]) -> str:
    """Build a constant array from a single SQL literal, which is much faster to plan than one literal per value."""
    return f"CAST(split('{','.join(map(repr, values))}', ',') AS ARRAY<DOUBLE>)"


def _quantile_rank_sql(expr: str, bounds: Sequence[float], bits: int) -> str:
    """Return SQL that counts the sorted bounds at or below a value, using binary search. Nulls get rank 0."""
    bounds_array = _double_array_literal(bounds)
    steps = ", ".join(str(1 << bit) for bit in reversed(range(bits)))
    search_expr = f"aggregate(array({steps}), 0, (rank, step) -> rank + IF(sought >= {bounds_array}[rank + step - 1], step, 0))"
    return let("sought", f"double({expr})", search_expr)


def with_z_key(
    df: DataFrame, dimensions: Sequence[str], bits: int = RANK_BITS
) -> DataFrame:
    """Add ``z_key``, which interleaves the bits of a row's ranks in the numeric SQL expressions ``dimensions``.

    A rank is the index of one of ``2 ** bits`` quantile buckets, estimated in a single pass, so each dimension
    splits the rows evenly even if its values are skewed. With two dimensions and ``n`` equal-sized ranges of the
    sort order, a single value of either dimension falls in about ``sqrt(n)`` ranges. Nulls rank lowest.
    """
    if not dimensions or not 1 <= bits <= min(16, 63 // len(dimensions)):
        raise ValueError(
            "A key needs a coordinate, and holds up to 16 bits of each and 63 in all"
        )
    probabilities = _double_array_literal([i / 2**bits for i in range(1, 2**bits)])
    quantiles = df.selectExpr(
        *(f"percentile_approx(double({expr}), {probabilities})" for expr in dimensions)
    ).first()
    interleaved = []
    for axis, (expr, bounds) in enumerate(zip(dimensions, quantiles, strict=True)):
        shifted_bits = (
            f"shiftleft(rank & {1 << bit}L, {bit * (len(dimensions) - 1) + axis})"
            for bit in range(bits)
        )
        interleaved.append(
            let(
                "rank", _quantile_rank_sql(expr, bounds, bits), " | ".join(shifted_bits)
            )
            if bounds
            else "0L"
        )
    return df.selectExpr("*", f"{' | '.join(interleaved)} AS z_key")
