"""Read raw tables with their declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from hexloom.functions import quantities
from hexloom.functions.sql import literal
from hexloom.session import DEFAULT_THREADS, run_concurrently
from hexloom.sources.registry import CHAINS, MODELS, Model, find_model
from hexloom.sources.settings import Settings, Source


class SourceSchemaError(ValueError):
    """Raised when a declared column is missing from a raw table or has a different type."""


def filter_above_height(raw_df: DataFrame, height: int) -> DataFrame | None:
    """Return the raw rows strictly above a block height, or ``None`` if there are none.

    A predicate on the numeric value of a hex string cannot skip files. This first scans only that column
    to find its min and max strings, which can be checked against Parquet statistics. Lexicographic order matches
    numeric order only for strings of equal length, so each length gets its own range.
    """
    new_df = raw_df.filter(f"{quantities.to_long('block_number')} > {height}")
    hex_col = col("block_number")
    ranges = (
        new_df.groupBy(length(hex_col)).agg(F.min(hex_col), F.max(hex_col)).collect()
    )
    return (
        new_df.filter(
            reduce(or_, (hex_col.between(low, high) for _, low, high in ranges))
        )
        if ranges
        else None
    )


@dataclass(frozen=True)
class Lake:
    """A folder containing a Parquet file or folder named ``<table>.parquet`` for each raw table.

    ``main_chain`` substitutes another chain for ``main``; columns missing from its layout are filled with nulls.
    """

    spark: SparkSession
    root: str
    settings: Settings = field(default_factory=Settings)
    main_chain: str = "main"
    rows_before: datetime | None = None
    fragments_before: datetime | None = None
    since: datetime | None = None

    @staticmethod
    def of(spark: SparkSession, path_or_lake: "str | Lake") -> "Lake":
        """Return an existing lake unchanged, or create one from a path using the default table names."""
        return (
            path_or_lake
            if isinstance(path_or_lake, Lake)
            else Lake(spark, path_or_lake)
        )

    def as_of(self, cutoff: datetime | None) -> "Lake":
        """Return a point-in-time view with only the rows and fragments that arrived before ``cutoff`` (UTC)."""
        return replace(self, rows_before=cutoff, fragments_before=cutoff)

    def between(self, since: datetime | None, before: datetime | None) -> "Lake":
        """Return a view of the data that arrived in the UTC interval ``[since, before)``."""
        return replace(self.as_of(before), since=since)

    def with_fragments_as_of(self, cutoff: datetime | None) -> "Lake":
        """Return a view with fragments limited to those that arrived before ``cutoff`` (UTC)."""
        return replace(self, fragments_before=cutoff)

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name.replace('.', '/')}.parquet"

    def load(self, source: Source) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(source.schema).parquet(self.path(source.name))

    def stored_types(self, name: str) -> dict[str, str]:
        """Return the actual column names and types of a raw table."""
        return dict(self.spark.read.parquet(self.path(name)).dtypes)

    def refresh(self, source: Source) -> None:
        """Invalidate a table's cached file listing. A no-op here, because folders are listed on every read."""

    def _arrived(self, source: Source, before: datetime | None) -> DataFrame:
        df = self.load(source)
        df = df.filter(f"arrived_at >= {literal(self.since)}") if self.since else df
        return df.filter(f"arrived_at < {literal(before)}") if before else df

    def _stand_in(self, model: Model) -> Model:
        return find_model(
            self.main_chain if model.chain == "main" else model.chain, model.name
        )

    def source(self, model: Model) -> DataFrame:
        """Read a model's raw rows."""
        resolved_model = self._stand_in(model)
        source = self.settings.source(resolved_model)
        df = self._arrived(source, self.rows_before)
        df = (
            df.filter(f"chain = '{resolved_model.chain}'").drop("chain")
            if "chain" in source.columns
            else df
        )
        missing_columns = [
            f"string(NULL) AS {column}"
            for column in model.layout
            if column not in source.columns
        ]
        return df.selectExpr("*", *missing_columns) if missing_columns else df

    @property
    def rereads_cheaply(self) -> bool:
        """Whether :meth:`source_above` reads a fixed set of files with few extra rows, making staging unnecessary."""
        return False

    def source_above(self, model: Model, height: int) -> DataFrame | None:
        """Return a model's raw rows strictly above a block height, or ``None`` if the result is known to be empty."""
        return filter_above_height(self.source(model), height)

    def table(self, name: str) -> DataFrame:
        """Read a raw table by its default name, returning its rows as delivered."""
        models = [model for model in MODELS if model.source == name]
        if not models:
            return self._arrived(
                self.settings.fragment_source(name.removesuffix("_fragments")),
                self.fragments_before,
            )
        if models[0].shares_source:
            return self.across_chains(models[0].name, [model.chain for model in models])
        return self.source(models[0])

    def fragments(self, fragment_type: str) -> DataFrame:
        """Read the submitted ``method`` or ``event`` ABI fragments, with the ID column renamed to ``fragment_id``."""
        return self.table(f"{fragment_type}_fragments").withColumnRenamed(
            f"{fragment_type}_id", "fragment_id"
        )

    def across_chains(self, entity: str, chains: Iterable[str] = CHAINS) -> DataFrame:
        """Union an entity's raw rows across chains, with a ``chain`` column and nulls for missing columns."""
        chains_by_source: dict[Source, list[str]] = {}
        for chain in chains:
            chains_by_source.setdefault(
                self.settings.source(find_model(chain, entity)), []
            ).append(literal(chain))
        dfs = []
        for source, chain_literals in chains_by_source.items():
            df = self._arrived(source, self.rows_before)
            chain_sql = ", ".join(chain_literals)
            is_shared = "chain" in source.columns
            dfs.append(
                df.filter(f"chain IN ({chain_sql})")
                if is_shared
                else df.selectExpr("*", f"{chain_sql} AS chain")
            )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )

    def sources(
        self, models: Iterable[Model], with_fragments: bool = True
    ) -> list[Source]:
        """Return the distinct raw tables that the given models read."""
        sources = []
        for model in models:
            sources.append(self.settings.source(self._stand_in(model)))
            if with_fragments and model.entity.catalogue:
                sources.append(self.settings.fragment_source(model.entity.catalogue))
        return list(dict.fromkeys(sources))

    def check(self, sources: Iterable[Source], threads: int = DEFAULT_THREADS) -> None:
        """Validate tables against their declared schemas, since a missing column would silently read as null."""
        run_concurrently(self.spark, self._check, sources, threads)

    def _check(self, source: Source) -> None:
        actual_types = self.stored_types(source.name)
        errors = [
            f"column {column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in source.columns.items()
            if actual_types.get(column)
            not in (expected_type, expected_type.removesuffix("_ntz"))
        ]
        if errors:
            raise SourceSchemaError(
                f"Source {source.name} does not match its declared schema: "
                + "; ".join(errors)
            )


class CatalogLake(Lake):
    """Raw tables of any format in the Spark catalog; ``root`` is the database for unqualified table names."""

    def path(self, name: str) -> str:
        return name if "." in name else f"{self.root}.{name}"

    def load(self, source: Source) -> DataFrame:
        return self.spark.table(self.path(source.name)).select(*source.columns)

    def stored_types(self, name: str) -> dict[str, str]:
        return dict(self.spark.table(self.path(name)).dtypes)

    def refresh(self, source: Source) -> None:
        self.spark.catalog.refreshTable(self.path(source.name))
