"""Running totals, ranks and as-of lookups over groups of any size.

A window function sorts a whole group in one task. To avoid that, each group is split into consecutive
segments of bounded size. Windows run within each segment, and a second, much smaller window
accumulates the per-segment totals across segments.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hexloom.functions.sql import named
from hexloom.sources.scratch import stage

SEGMENT_ROWS = 65_536

_COMBINE = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
    "min": "least({}, {})",
}

Aggregates = Mapping[str, tuple[str, str]]


def with_segment(
    df: DataFrame, order_by: Sequence[str], segment_rows: int
) -> DataFrame:
    """Add a ``segment`` ID that increases with ``order_by`` and is shared by at most ``segment_rows`` rows."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.selectExpr(
        "*", f"monotonically_increasing_id() div {segment_rows} AS segment"
    )


def _preceding_window_sql(
    keys: Sequence[str], order_by: Sequence[str], direction: str
) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ordering = ", ".join(f"{column} {direction}" for column in order_by)
    return f"OVER ({partition_clause} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Aggregates | None = None,
    after: Aggregates | None = None,
    segment: str | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add running aggregates over the strictly preceding or following rows with the same (non-null) keys.

    ``before`` and ``after`` map each output column to a function (``sum``, ``max`` or ``min``) and its
    argument. Over an empty frame, ``sum`` is 0 and the others are null. ``segment`` is an expression that
    must be non-decreasing in ``order_by`` and keep segments small. If it is omitted, the rows are
    sorted and split every ``segment_rows`` rows.
    """
    specs = [(name, *aggregate, "ASC") for name, aggregate in (before or {}).items()]
    specs += [(name, *aggregate, "DESC") for name, aggregate in (after or {}).items()]
    columns = df.columns
    segment_keys = [*keys, "segment"]
    if segment:
        df = df.selectExpr("*", f"{segment} AS segment")
    else:
        df = stage(with_segment(df, [*keys, *order_by], segment_rows))

    within_segment = df.selectExpr(
        "*",
        *(
            f"{func}({value}) {_preceding_window_sql(segment_keys, order_by, direction)} AS inside_{name}"
            for name, func, value, direction in specs
        ),
    )
    segment_totals = df.groupBy(*segment_keys).agg(
        *named(**{name: f"{func}({value})" for name, func, value, _ in specs})
    )
    across_segments = segment_totals.selectExpr(
        *segment_keys,
        *(
            f"{func}({name}) {_preceding_window_sql(keys, ['segment'], direction)} AS carried_{name}"
            for name, func, _, direction in specs
        ),
    ).filter(" OR ".join(f"carried_{name} IS NOT NULL" for name, *_ in specs))
    combined_exprs = (
        _COMBINE[func].format(f"inside_{name}", f"carried_{name}") + f" AS {name}"
        for name, func, *_ in specs
    )
    return within_segment.join(across_segments, segment_keys, "left").selectExpr(
        *columns, *combined_exprs
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key with their ``rank``. Spark pushes the limit below the shuffle."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank",
    )
    return ranked.filter(f"rank <= {limit}")
