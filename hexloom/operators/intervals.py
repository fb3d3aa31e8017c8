"""Find the highest-valued interval covering each point, without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexloom.functions.sql import named
from hexloom.operators.joins import lookup_join


def max_covering_interval(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Return each covered point with ``cover``, the maximum ``value`` among the intervals containing it.

    ``intervals`` has the keys, ``low`` and ``high`` (inclusive, non-negative) and ``value``. Each is
    decomposed into aligned cells whose widths are powers of two, at most two per width, and only the maximum
    value per cell is kept. A point lies in one cell per width, so however many intervals overlap,
    the work per point and per interval is logarithmic in the length of the longest interval.
    """
    by_level = intervals.filter("low <= high").selectExpr(
        "*", "explode(sequence(0, length(bin(high - low + 1)) - 1)) AS level"
    )
    # Cells in [start, end) fit in the interval. Keep only unpaired boundary cells; the rest merge at the next level.
    start = "shiftright(low + shiftleft(1L, level) - 1, level)"
    end = "shiftright(high + 1, level)"
    boundary_cells = f"array_compact(array(IF({start} % 2 = 1, {start}, NULL), IF({end} % 2 = 1, {end} - 1, NULL)))"
    cells = (
        by_level.filter(f"{start} < {end}")
        .selectExpr(*keys, "level", "value", f"explode({boundary_cells}) AS cell")
        .groupBy(*keys, "level", "cell")
        .agg(*named(cover="max(value)"))
    )
    max_lengths = (
        intervals.groupBy(*keys)
        .agg(*named(longest="max(high - low + 1)"))
        .filter("longest > 0")
    )
    probes = (
        lookup_join(points, max_lengths, keys)
        .selectExpr("*", "explode(sequence(0, length(bin(longest)) - 1)) AS level")
        .selectExpr("*", f"shiftright({position}, level) AS cell")
    )
    return (
        lookup_join(probes, cells, [*keys, "level", "cell"])
        .groupBy(*points.columns)
        .agg(*named(cover="max(cover)"))
    )
