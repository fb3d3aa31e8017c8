"""Incremental user models. A SQL model declares its storage options in comments::

    -- store: incremental(logs)
    -- store: key(address)
    -- store: mark(last_block)
    -- store: sum(events)
    -- store: min(first_block)
    -- store: buckets(256)

Every run executes the same query. Later runs just restrict the incremental source table to its new rows.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from hexloom.functions.sql import quoted
from hexloom.operators import merge
from hexloom.operators.joins import MeasuredFrame, broadcast_if_small, lookup_join
from hexloom.plans.model_tests import ModelTest, run_tests
from hexloom.sources.tables import TASK_PARTITIONING, LayoutChangedError, Version

_SINGLE_OPTIONS = ("incremental", "mark", "buckets")
_OPTIONS = (*_SINGLE_OPTIONS, "key", "cluster_by", *merge.RULES)


@dataclass(frozen=True)
class IncrementalConfig:
    """Configuration for incrementally loading new blocks from ``source``, a decoded or raw table.

    The model's ``mark`` column must hold the highest block number of the source rows behind each output row.
    Its stored maximum is the high-water mark for the next run, so repeated or interrupted runs never double-count.
    Source rows added or removed at or below the mark, and changes to the model itself, require a full refresh.

    Without a ``key``, new rows are appended. With one, they are upserted, and each run must produce at most one
    row per key (keys are compared null-safely). If ``rules`` are given, only their columns are updated:
    ``update`` takes the new value, while ``sum``, ``min`` and ``max`` combine it with the stored value.
    """

    source: str
    mark: str = "block_number"
    key: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self):
        if unknown := set(self.rules.values()).difference(merge.RULES):
            raise ValueError(
                f"Unknown rules {sorted(unknown)}; choose from {list(merge.RULES)}"
            )
        if self.rules and (not self.key or self.rules.keys() & {*self.key, self.mark}):
            raise ValueError(
                "Rules need a key, and apply neither to its columns nor to the mark"
            )

    @property
    def layout(self) -> dict[str, object]:
        """Table options that let a merge rewrite only the affected key ranges or buckets."""
        return (
            {
                "cluster_by": self.key,
                "bucket_by": self.key,
                "set_apart": TASK_PARTITIONING,
            }
            if self.key
            else {}
        )

    @property
    def tests(self) -> list[ModelTest]:
        """Data tests that every batch must pass for subsequent runs to be correct."""
        unique_tests = [ModelTest("unique", ", ".join(self.key))] if self.key else []
        return [*unique_tests, ModelTest("not_null", self.mark)]

    def stored_mark(self, stored: Version) -> int | None:
        """Return the stored model's high-water mark, or None if the table is empty."""
        return (
            stored.read().selectExpr(f"bigint(max({quoted(self.mark)}))").first()[0]
            if stored.partitions
            else None
        )

    def check_columns(self, df: DataFrame) -> None:
        """Raise if ``df`` is missing a declared column or uses a column name reserved by the table layout."""
        if missing := {self.mark, *self.key, *self.rules}.difference(df.columns):
            raise ValueError(f"The model lacks the declared columns {sorted(missing)}")
        if self.key and (
            reserved := TASK_PARTITIONING.keys() & map(str.lower, df.columns)
        ):
            raise ValueError(
                f"A model with a key cannot have the columns {sorted(reserved)}"
            )

    def extend(
        self, stored: Version, df: DataFrame, tests: Sequence[ModelTest] = ()
    ) -> None:
        """Upsert or append a batch of model output, unless the result would fail a test."""
        if df.schema.simpleString() != stored.schema.simpleString():
            raise LayoutChangedError(
                f"{stored.table.path} needs a full refresh to change its columns"
            )
        validate = partial(self._test_change, stored, tests)
        with MeasuredFrame(df) as batch:
            if not batch.metrics["size"]:
                return
            run_tests(self.tests, batch.rows)
            if self.key:
                rules = {
                    **(self.rules or dict.fromkeys(df.columns, "update")),
                    self.mark: "max",
                }
                merge.upsert_with_rules(stored, batch.rows, self.key, rules, validate)
            else:
                validate(batch.rows)
                stored.change(add=stored.table.spread(batch.rows))

    def _test_change(
        self, stored: Version, tests: Sequence[ModelTest], changed: DataFrame
    ) -> None:
        """Test the changed rows. Unchanged rows are read only for uniqueness tests not implied by the key."""
        run_tests([test for test in tests if test.kind != "unique"], changed)
        implied_tests = [
            test for test in tests if self.key and set(self.key) <= set(test.columns)
        ]
        if full_table_tests := [
            test
            for test in tests
            if test.kind == "unique" and test not in implied_tests
        ]:
            unchanged = stored.read()
            if self.key:
                unchanged = lookup_join(
                    unchanged,
                    broadcast_if_small(changed.select(*self.key)),
                    self.key,
                    "left_anti",
                )
            run_tests(full_table_tests, unchanged.unionByName(changed))


def _parse_options(query: str) -> dict[str, tuple[str, ...]]:
    options = {}
    for line in re.findall(r"^\s*--\s*store:(.*)$", query, re.MULTILINE):
        match = re.fullmatch(
            r"\s*(\w+)\(\s*(\w+(?:\s*,\s*\w+)*)\s*\)\s*", line, re.ASCII
        )
        if (
            not match
            or match[1] not in _OPTIONS
            or match[1] in options
            or (match[1] in _SINGLE_OPTIONS and "," in match[2])
        ):
            raise ValueError(
                f"Cannot store a model by {line.strip()!r}; each of {_OPTIONS} may be given once"
            )
        options[match[1]] = tuple(name.strip() for name in match[2].split(","))
    return options


def parse_storage_config(
    query: str,
) -> tuple[dict[str, object], IncrementalConfig | None]:
    """Parse a model's table layout and optional incremental config from its SQL comments."""
    options = _parse_options(query)
    layout = (
        {"cluster_by": options.pop("cluster_by")} if "cluster_by" in options else {}
    )
    if not options:
        return layout, None
    if "incremental" not in options:
        raise ValueError(f"Only an incremental model can declare {sorted(options)}")
    if "buckets" in options:
        layout["buckets"] = int(*options["buckets"])
    column_rules = [
        (column, rule) for rule in merge.RULES for column in options.get(rule, ())
    ]
    if len(dict(column_rules)) < len(column_rules):
        raise ValueError("A column can have only one rule")
    (source,), (mark,) = options["incremental"], options.get(
        "mark", [IncrementalConfig.mark]
    )
    return layout, IncrementalConfig(
        source, mark, options.get("key", ()), dict(column_rules)
    )
