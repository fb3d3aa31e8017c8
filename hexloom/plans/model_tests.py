"""Data quality tests that a user model's new rows must pass before they are published. Declared in SQL comments::

-- test: unique(block_hash, log_index)
-- test: not_null(address)
-- test: holds(callers <= call_count)
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

_KINDS = ("unique", "not_null", "holds")


class ModelTestError(RuntimeError):
    """Raised when a model's new rows fail one or more of its tests."""


@dataclass(frozen=True)
class ModelTest:
    """A data quality test. ``unique`` and ``not_null`` take comma-separated columns; ``holds`` takes a SQL predicate."""

    kind: str
    argument: str

    def __post_init__(self):
        if self.kind not in _KINDS or not self.argument.strip():
            raise ValueError(
                f"Unknown test {self}; the tests are {_KINDS}, each with an argument"
            )

    def __str__(self) -> str:
        return f"{self.kind}({self.argument})"

    @property
    def columns(self) -> list[str]:
        return [name.strip() for name in self.argument.split(",")]

    @property
    def condition(self) -> str:
        """The SQL predicate that every row must satisfy in a row-level test."""
        return (
            self.argument
            if self.kind == "holds"
            else " AND ".join(f"{name} IS NOT NULL" for name in self.columns)
        )


def parse_tests(query: str) -> tuple[ModelTest, ...]:
    """Parse the tests declared in a query's ``-- test:`` comments."""
    declarations = (
        line.strip().partition("(")
        for line in re.findall(r"^\s*--\s*test:(.*)$", query, re.MULTILINE)
    )
    return tuple(
        ModelTest(kind.strip(), argument.removesuffix(")"))
        for kind, _, argument in declarations
    )


def run_tests(tests: Sequence[ModelTest], rows: DataFrame) -> None:
    """Run the tests and raise an error listing each failure with its row count. Row-level tests share one scan."""
    failure_counts = {}
    if row_tests := [test for test in tests if test.kind != "unique"]:
        counts_df = rows.selectExpr(
            *(f"count_if(({test.condition}) IS NOT TRUE)" for test in row_tests)
        )
        failure_counts |= zip(row_tests, counts_df.first())
    for test in (test for test in tests if test.kind == "unique"):
        duplicates_df = (
            rows.groupBy(struct(*test.columns).alias("key")).count().filter("count > 1")
        )
        failure_counts[test] = duplicates_df.agg(F.sum("count")).first()[0]
    if failures := [
        f"{test} fails for {failure_counts[test]} rows"
        for test in tests
        if failure_counts[test]
    ]:
        raise ModelTestError("; ".join(failures))
