"""Ingest raw deliveries into landing tables partitioned by block height range.

Heights arrive as hex strings, which do not support file skipping. Landing tables store the bounds of each row's
range as numeric partition columns, so Spark scans only the ranges that a run needs.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hexloom.functions import quantities
from hexloom.functions.sql import literal, quoted
from hexloom.session import run_concurrently
from hexloom.sources.catalog import empty_dataframe
from hexloom.sources.lake import Lake
from hexloom.sources.registry import CHAINS, ENTITIES, Model
from hexloom.sources.scratch import output_folder
from hexloom.sources.settings import Source, validate_name
from hexloom.sources.tables import Table

RANGE_WIDTH = 100_000

_RANGE_COLUMNS = ("range_start", "range_end")


@dataclass(frozen=True)
class LandedLake(Lake):
    """A lake that reads chain data from landing tables at ``root/<chain>/<entity>`` and fragments from ``origin``.

    If ``database`` is set, the tables are published there as ``<chain>_<entity>`` and read through the catalog.
    """

    origin: Lake | None = None
    database: str | None = None
    rows_above: int | None = None

    @classmethod
    def at(
        cls, root: str | None, origin: Lake, database: str | None = None
    ) -> "LandedLake":
        """Open the landing tables under ``root``, which defaults to a new subfolder of the shared folder."""
        validate_name(database or "none")
        table_names = {
            chain: {entity: f"{chain}.{entity}" for entity in ENTITIES}
            for chain in CHAINS
        }
        root = output_folder(origin.spark, root)
        settings = replace(origin.settings, raw=table_names)
        return cls(origin.spark, root, settings, origin=origin, database=database)

    def _table(self, name: str, delivery_id: str = "") -> Table:
        path = f"{self.root}/{name.replace('.', '/')}"
        partition_exprs = {
            **{column: column for column in _RANGE_COLUMNS},
            "delivery": literal(delivery_id),
        }
        published_as = self.database and f"{self.database}.{name.replace('.', '_')}"
        return Table(
            self.spark, path, partition_by=partition_exprs, published_as=published_as
        )

    def land(
        self,
        delivery_id: str,
        source_lake: Lake,
        models: Sequence[Model],
        range_width: int = RANGE_WIDTH,
    ) -> list[Model]:
        """Append a lake's rows under ``delivery_id``, and return the models that had not already ingested it.

        Rows are appended unchanged to their height range's partition, and existing data is never rewritten.
        Ingestion is atomic and idempotent per table, so an interrupted load can be resumed by retrying the delivery.
        ``range_width`` may vary between deliveries.
        """
        if range_width < 1 or not re.fullmatch(r"[\w-]+", delivery_id, re.ASCII):
            raise ValueError(
                "A range needs a positive width, and a delivery a name of letters, digits, _ and -"
            )
        source_lake.check(source_lake.sources(models, with_fragments=False))
        range_start = f"coalesce({quantities.to_long('block_number')}, 0) div {range_width} * {range_width}"
        range_exprs = (
            f"{range_start} AS range_start",
            f"{range_start} + {range_width - 1} AS range_end",
        )

        def ingest_table(model: Model) -> bool:
            source = self.settings.source(model)
            version = self._table(source.name, delivery_id).current()
            if delivery_id in version.partition_values("delivery"):
                version.table.show_in_catalog()
                return False
            version.change(
                add=source_lake.source(model).selectExpr(
                    *map(quoted, source.columns), *range_exprs
                )
            )
            return True

        return [
            model
            for model, is_new in zip(
                models, run_concurrently(self.spark, ingest_table, models)
            )
            if is_new
        ]

    def _is_landed(self, name: str) -> bool:
        return any(
            name in table_names.values() for table_names in self.settings.raw.values()
        )

    def load(self, source: Source) -> DataFrame:
        if not self._is_landed(source.name):
            return self.origin.load(source)
        version = self._table(source.name).current()
        height = self.rows_above
        if not version.number:
            return empty_dataframe(self.spark, StructType.fromDDL(source.schema))
        if self.database:
            version.table.show_in_catalog()
            df = self.spark.table(version.table.published_as)
        else:
            # Prune up front: without a catalog, Spark would list the files of every partition before pruning.
            df = version.having(
                "range_end", lambda end: height is None or int(end) > height
            ).read()
        if height is not None:
            # Parse hex strings only in ranges that start at or below the height, or may contain null heights.
            height_filter = f"range_start > {max(height, 0)} OR {quantities.to_long('block_number')} > {height}"
            df = df.filter(f"range_end > {height}").filter(height_filter)
        return df.select(*source.columns)

    def refresh(self, source: Source) -> None:
        if not self._is_landed(source.name):
            self.origin.refresh(source)

    def _check(self, source: Source) -> None:
        """Validate a source. Landing tables were validated at ingestion, so their data files are not opened."""
        if not self._is_landed(source.name):
            self.origin.check([source])
        elif not self._table(source.name).exists():
            raise FileNotFoundError(
                f"No delivery of {source.name} has landed in {self.root}"
            )

    @property
    def rereads_cheaply(self) -> bool:
        """False for catalog tables, which may resolve to different files between reads."""
        return not self.database

    def source_above(self, model: Model, height: int) -> DataFrame:
        return replace(self, rows_above=height).source(model)
