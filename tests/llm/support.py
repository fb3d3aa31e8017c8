"""Test DataFrame helpers and pure-Python reference implementations shared by the operator tests."""

import random
from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "label",
    "data",
    "spans",
    "number",
    "copies",
    "rank",
    "digest",
    "salt",
    "path",
)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a test DataFrame with up to three partitions and extra columns that expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.randrange(10**7)}" for _ in range(count)]


def components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int | None, int]]:
    """Return (minimum id in its connected component, degree) for each row, using brute-force pairwise comparison."""
    neighbors = [
        [other for other in range(len(ids)) if other != row and has_edge(row, other)]
        for row in range(len(ids))
    ]
    component_ids = {}
    for row in (row for row in range(len(ids)) if row not in component_ids):
        visited, frontier = {row}, {row}
        while frontier:
            frontier = {
                other for member in frontier for other in neighbors[member]
            } - visited
            visited |= frontier
        min_id = min(
            (ids[member] for member in visited if ids[member] is not None), default=None
        )
        component_ids.update(dict.fromkeys(visited, min_id))
    return [(component_ids[row], len(neighbors[row])) for row in range(len(ids))]
