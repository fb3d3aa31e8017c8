"""Publish stored tables to the Spark catalog so that any session can query them by name with partition pruning.

Each name is a view over an external, partitioned table whose partitions point to the stored table's folders.
This backing table has two partition slots. A new version is registered in the inactive slot, and a single statement
then switches the view to it. Readers therefore see each version atomically, with that version's schema and
without ``REFRESH TABLE``, and no catalog definition depends on the table's contents.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hexloom.functions.sql import literal, quoted
from hexloom.sources.scratch import WRITE_OPTIONS

# Hash of each row's key in a bucketed table. Unlike the key it is never null, so joins need no null-safe equality.
KEY_HASH = "key_hash"

_INTERNAL_PREFIX = "hexloom_"
_SLOT = f"{_INTERNAL_PREFIX}slot"
_PARTITIONS_PER_STATEMENT = 500


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def _values(partition: str) -> list[str]:
    return [unquote(segment.partition("=")[2]) for segment in partition.split("/")]


@dataclass(frozen=True)
class CatalogTable:
    """Catalog entry ``name`` for the table at ``path``. Each partition is a data folder ``write=.../<level>=...``."""

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    levels: Sequence[str] = ()
    buckets: int = 0

    @property
    def partitioned_name(self) -> str:
        """The backing table's name. It changes with the layout because sessions cache table schemas."""
        layout = repr(
            (self.path, self.schema.simpleString(), list(self.levels), self.buckets)
        )
        return f"{self.name}__{sha256(layout.encode()).hexdigest()[:12]}"

    @property
    def _partition_columns(self) -> list[str]:
        return [_SLOT, f"{_INTERNAL_PREFIX}write", *self.levels]

    def show(self, partitions: Collection[str]) -> None:
        """Publish exactly these partitions through the view. If interrupted, the view keeps its previous contents."""
        table, (active_table, active_slot) = self.partitioned_name, self._shown()
        if not self.spark.catalog.tableExists(table):
            self._create()
        if active_table == table and self._entered(active_slot) == set(partitions):
            return
        slot = 1 - active_slot
        registered = self._entered(slot)
        for batch in batched(
            sorted(registered.difference(partitions)), _PARTITIONS_PER_STATEMENT
        ):
            self.spark.sql(
                f"ALTER TABLE {table} DROP {', '.join(self._clause(slot, part) for part in batch)}"
            )
        for batch in batched(
            sorted(set(partitions) - registered), _PARTITIONS_PER_STATEMENT
        ):
            clauses = (
                f"{self._clause(slot, part)} LOCATION {literal(f'{self.path}/data/{part}')}"
                for part in batch
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(clauses)}")

        # Replacing a view drops it first, whereas ALTER VIEW is atomic.
        action = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        columns = ", ".join(map(quoted, self.schema.names))
        self.spark.sql(
            f"{action} VIEW {self.name} AS SELECT {columns} FROM {table} WHERE {_SLOT} = {slot}"
        )
        if active_table not in (None, table):
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {active_table}")

    def read(self, partitions: Collection[str]) -> DataFrame:
        """Read a subset of the published partitions through the catalog so that Spark can use their bucketing."""
        in_list = (
            ", ".join(literal("/".join(_values(partition))) for partition in partitions)
            or "NULL"
        )
        partition_filter = (
            f"concat_ws('/', {', '.join(self._partition_columns[1:])}) IN ({in_list})"
        )
        return self.spark.table(self.partitioned_name).filter(
            f"{_SLOT} = {self._shown()[1]} AND {partition_filter}"
        )

    def _create(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.partition('.')[0]}")
        hidden = {
            name: lit("")
            for name in self._partition_columns
            if name not in self.schema.names
        }
        hidden |= {_SLOT: lit(0)} | (
            {KEY_HASH: lit(0).cast("long")} if self.buckets else {}
        )
        writer = (
            empty_dataframe(self.spark, self.schema)
            .withColumns(hidden)
            .write.partitionBy(*self._partition_columns)
        )
        writer = writer.bucketBy(self.buckets, KEY_HASH) if self.buckets else writer
        writer.options(path=f"{self.path}/catalog", **WRITE_OPTIONS).saveAsTable(
            self.partitioned_name, "parquet"
        )

    def _shown(self) -> tuple[str | None, int]:
        """Return the backing table and slot that the view currently points to."""
        if not self.spark.catalog.tableExists(self.name):
            return None, 1
        ((view_ddl,),) = self.spark.sql(f"SHOW CREATE TABLE {self.name}").collect()
        match = re.search(
            rf"FROM (\S+__[0-9a-f]{{12}}) WHERE {_SLOT} = ([01])\s*$", view_ddl
        )
        return (match[1], int(match[2])) if match else (None, 1)

    def _entered(self, slot: int) -> set[str]:
        rows = self.spark.sql(
            f"SHOW PARTITIONS {self.partitioned_name} PARTITION ({_SLOT} = {slot})"
        ).collect()
        return {
            row.partition.removeprefix(f"{_SLOT}={slot}/{_INTERNAL_PREFIX}")
            for row in rows
        }

    def _clause(self, slot: int, partition: str) -> str:
        partition_spec = zip(
            self._partition_columns, [str(slot), *_values(partition)], strict=True
        )
        return f"PARTITION ({', '.join(f'{column} = {literal(value)}' for column, value in partition_spec)})"
