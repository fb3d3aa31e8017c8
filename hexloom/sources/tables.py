"""Versioned Parquet tables with atomic commits.

Each write creates new partition directories under ``data/`` and commits by adding a numbered manifest under
``versions/`` that lists the table's partitions. If a run stops before committing, the previous version stays
current. A merge rewrites only the affected partitions. Each table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import count
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from hexloom.functions.sql import quoted
from hexloom.sources.catalog import KEY_HASH, CatalogTable, empty_dataframe
from hexloom.sources.files import Folder, RunScopedFolder
from hexloom.sources.scratch import compression_options, output_folder

ROWS_PER_FILE = 1_000_000

# The path of the partition a row was read from, in the format used by :attr:`Version.partitions`.
PARTITION_PATH_EXPR = "concat('write=', replace(substring_index(_metadata.file_path, '/write=', -1), concat('/', _metadata.file_name)))"

# Pass as ``set_apart`` to write each clustering range to its own partition, so a merge can rewrite it independently.
TASK_PARTITIONING = {"task": "spark_partition_id()"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another run committed to the table after this run read it."""


class LayoutChangedError(RuntimeError):
    """Raised when a table's storage layout differs from its settings. Changing it requires a full refresh."""


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after a commit. Version 0 means the table has never been written."""

    table: "Table"
    number: int = 0
    schema: StructType | None = None
    partitions: Mapping[str, int] = field(default_factory=dict)
    """Partition sizes, keyed by path relative to ``data/``."""
    batch_id: int = -1
    """The ID of the last applied micro-batch, for streams whose updates are not inherently idempotent."""
    buckets: int = 0
    condition: str | None = None
    """For a pruned version, a predicate that all relevant rows satisfy. Applied as a filter on read."""

    def read(self) -> DataFrame:
        spark = self.table.spark
        data_path = f"{self.table.path}/data"
        if self.schema is None:
            raise FileNotFoundError(f"No table at {self.table.path}")
        if not self.partitions:
            return empty_dataframe(spark, self.schema)
        has_partition_columns = not set(self.table.partition_by).isdisjoint(
            self.schema.names
        )
        options = (
            {"basePath": data_path}
            if has_partition_columns
            else {"recursiveFileLookup": "true"}
        )
        reader = spark.read.schema(self.schema).options(**options)
        return self._selected(
            reader.parquet(
                *(f"{data_path}/{partition}" for partition in self.partitions)
            )
        )

    def read_by_bucket(self) -> DataFrame:
        """Read a bucketed table's current version, including ``key_hash`` for shuffle-free joins."""
        self.table.show_in_catalog()
        return self._selected(self.in_catalog().read(self.partitions), KEY_HASH)

    def _selected(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        rows = rows.selectExpr(*map(quoted, self.schema.names), *extra_columns)
        return rows.filter(self.condition) if self.condition else rows

    def in_catalog(self) -> CatalogTable:
        table = self.table
        path = unquote(Folder(table.spark, table.path).uri)
        return CatalogTable(
            table.spark,
            table.published_as,
            path,
            self.schema,
            list(table.levels),
            self.buckets,
        )

    def partition_values(self, column: str) -> set[str]:
        """Return the distinct values of a partition column."""
        return {partition_value(path, column) for path in self.partitions} - {None}

    def having(self, column: str, predicate: Callable[[str], bool]) -> "Version":
        """Prune to partitions whose ``column`` value satisfies ``predicate``, plus those without that column."""
        values = {None, *filter(predicate, self.partition_values(column))}
        return self.only(
            path for path in self.partitions if partition_value(path, column) in values
        )

    def only(self, partitions: Iterable[str]) -> "Version":
        """Return this version pruned to the given partitions, for reading."""
        selected = set(partitions)
        return replace(
            self,
            partitions={
                path: size for path, size in self.partitions.items() if path in selected
            },
        )

    def without(self, partitions: Iterable[str]) -> "Version":
        """Return this version with the given partitions excluded."""
        return self.only(self.partitions.keys() - set(partitions))

    def rows_not_in(self, other: "Version") -> DataFrame:
        """Read the partitions that are in this version but not in ``other``."""
        return self.without(other.partitions).read()

    def change(
        self, add: DataFrame, drop: Iterable[str] = (), batch_id: int | None = None
    ) -> None:
        """Commit the next version, removing the partitions in ``drop`` and appending the rows in ``add``."""
        if self.number and self.buckets != self.table.buckets:
            raise LayoutChangedError(
                f"{self.table.path} has {self.buckets} buckets, not {self.table.buckets}"
            )
        rows = add.selectExpr(*map(quoted, self.schema.names)) if self.schema else add
        last_batch_id = self.batch_id if batch_id is None else batch_id
        self.table.publish(
            self.number + 1, rows, self.without(drop).partitions, last_batch_id
        )


def partition_value(partition_path: str, column: str) -> str | None:
    """Extract a partition column's value from a partition path, or return ``None`` if it is absent."""
    return partition_path.partition(f"/{column}=")[2].partition("/")[0] or None


def _version_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. Files are sorted by ``cluster_by`` to enable data skipping on those columns.

    ``partition_by`` maps each partition column to its SQL expression. ``set_apart`` adds subpartition columns,
    which split each task's output but do not affect repartitioning. If ``published_as`` is set, the current
    version is registered in the catalog under that name. A published table can also be split into ``buckets``
    by the hash of the ``bucket_by`` columns, so merges on those columns never shuffle it.

    To compute range boundaries, each write samples a few hundred keys per shuffle partition on the driver.
    For wide clustering keys, ``spread_by`` provides SQL for shorter, similarly ordered keys to sample instead.
    """

    spark: SparkSession
    path: str
    cluster_by: Sequence[str] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict, hash=False)
    set_apart: Mapping[str, str] = field(default_factory=dict, hash=False)
    published_as: str | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    rows_per_file: int = ROWS_PER_FILE
    spread_by: Sequence[str] = ()

    def __post_init__(self):
        if self.buckets and not (self.bucket_by and self.published_as):
            raise ValueError(
                "A bucketed table needs a key, and a name, since Spark finds buckets through its catalog"
            )

    @property
    def levels(self) -> dict[str, str]:
        return {**self.partition_by, **self.set_apart}

    def current(self) -> Version:
        """Return the latest version. Version numbers are contiguous, so exponential search finds it in few probes."""
        versions_dir = Folder(self.spark, f"{self.path}/versions")

        def is_missing(version_number: int) -> bool:
            return not versions_dir.has(_version_file_name(version_number))

        upper_bound = next(filter(is_missing, (4**power for power in count())))
        version_number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not version_number:
            return Version(self)
        manifest = json.loads(
            versions_dir.read_text(_version_file_name(version_number))
        )
        return Version(
            self,
            version_number,
            StructType.fromJson(manifest.pop("schema")),
            **manifest,
        )

    def exists(self) -> bool:
        return Folder(self.spark, f"{self.path}/versions").has(_version_file_name(1))

    def read(self) -> DataFrame:
        return self.current().read()

    def _short_keys(self) -> list[Column]:
        """Return the range partitioning keys. Partition values are hashed, as they need grouping but not ordering."""
        return [
            *(F.hash(F.expr(expr)) for expr in self.partition_by.values()),
            *map(F.expr, self.spread_by),
        ]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition so each task, and thus each file, covers one bucket or one partition and clustering range."""
        if self.buckets:
            return rows.repartition(self.buckets, xxhash64(*self.bucket_by))
        if self.spread_by:
            return rows.repartitionByRange(*self._short_keys())
        range_keys = [*map(F.expr, self.partition_by.values()), *self.cluster_by]
        return rows.repartitionByRange(*range_keys) if self.cluster_by else rows

    def spread_distinct(self, rows: DataFrame) -> DataFrame:
        """Repartition like :meth:`spread` and deduplicate. Duplicates are co-located, so this adds no shuffle."""
        if self.buckets:
            hashed_df = rows.withColumn(KEY_HASH, xxhash64(*self.bucket_by))
            return (
                hashed_df.repartition(self.buckets, KEY_HASH).distinct().drop(KEY_HASH)
            )
        if self.spread_by:
            # Add the range keys as columns so Spark knows that duplicates are already co-located.
            key_columns = {
                f"_key_{index}": key for index, key in enumerate(self._short_keys())
            }
            return (
                self.spread(rows).withColumns(key_columns).distinct().drop(*key_columns)
            )
        if not self.cluster_by:
            return rows.distinct()
        # Spark normalizes doubles before grouping, which would force another shuffle, so partition on long casts.
        long_aliases = {
            name: f"_{name}"
            for name, dtype in rows.dtypes
            if dtype == "double" and name in self.cluster_by
        }
        partition_columns = {
            f"_{name}": F.expr(expr) for name, expr in self.partition_by.items()
        }
        temp_columns = partition_columns | {
            alias: col(name).try_cast("long") for name, alias in long_aliases.items()
        }
        range_keys = [
            *partition_columns,
            *(long_aliases.get(name, name) for name in self.cluster_by),
        ]
        return (
            rows.withColumns(temp_columns)
            .repartitionByRange(*range_keys)
            .distinct()
            .drop(*temp_columns)
        )

    def replace(
        self, rows: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> "Table":
        """Overwrite the table. ``audit`` receives the written rows and can raise to abort the commit."""
        self.publish(self.current().number + 1, rows, {}, -1, audit)
        return self

    def publish(
        self,
        version_number: int,
        rows: DataFrame,
        retained_partitions: Mapping[str, int],
        batch_id: int = -1,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Write ``rows`` and commit them, together with the retained partitions, as the given version."""
        write_dir = RunScopedFolder(self.spark, f"{self.path}/data", "write=w")
        try:
            self._write(rows, write_dir.path)
            new_partitions = Folder(self.spark, f"{self.path}/data").find(
                write_dir.name + "/*=*" * len(self.levels)
            )
            manifest = {
                "partitions": {**retained_partitions, **new_partitions},
                "batch_id": batch_id,
                "buckets": self.buckets,
            }
            if audit:
                audit(Version(self, version_number, rows.schema, **manifest).read())
        except Exception:
            write_dir.remove()
            raise
        try:
            content = json.dumps(
                {"schema": rows.schema.jsonValue(), **manifest}
            ).encode()
            Folder(self.spark, f"{self.path}/versions").publish(
                _version_file_name(version_number), content
            )
        except FileExistsError as error:
            write_dir.remove()
            raise ConcurrentWriteError(
                f"Version {version_number} of {self.path} was written by another run"
            ) from error
        self.show_in_catalog()

    def _write(self, rows: DataFrame, path: str) -> None:
        output_df = rows.withColumns(
            {name: F.expr(expr) for name, expr in self.levels.items()}
        )
        if self.buckets:
            output_df = output_df.withColumn(KEY_HASH, xxhash64(*self.bucket_by))
        elif self.cluster_by:
            output_df = output_df.sortWithinPartitions(*self.levels, *self.cluster_by)
        options = compression_options(self.spark)
        writer = output_df.write.options(
            maxRecordsPerFile=self.rows_per_file, **options
        ).partitionBy(*self.levels)
        if not self.buckets:
            writer.parquet(path)
            return
        # Bucketed writes require a catalog table. The staging table is external, so dropping it keeps the files.
        staging_table = f"{self.published_as}__{uuid4().hex}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {staging_table.partition('.')[0]}"
        )
        writer = writer.bucketBy(self.buckets, KEY_HASH).sortBy(
            *(self.cluster_by or [KEY_HASH])
        )
        writer.saveAsTable(
            staging_table, format="parquet", path=unquote(Folder(self.spark, path).uri)
        )
        self.spark.sql(f"DROP TABLE {staging_table}")

    def show_in_catalog(self) -> None:
        """Atomically point the catalog entry at the current version, if the table is published."""
        if self.published_as and (current := self.current()).number:
            current.in_catalog().show(current.partitions)

    def obsolete_partitions(self) -> list[str]:
        """Return partition paths the current version does not reference, for a retention job to delete between runs."""
        referenced = self.current().partitions
        depth = max((partition.count("/") for partition in referenced), default=0)
        stored = Folder(self.spark, f"{self.path}/data").find(
            "write=*" + "/*=*" * depth
        )
        return [
            f"{self.path}/data/{partition}"
            for partition in sorted(stored.keys() - referenced.keys())
        ]


def materialize(rows: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite the derived table ``name`` with ``rows`` and read it back."""
    spark = rows.sparkSession
    return Table(spark, f"{output_folder(spark, out_dir)}/{name}").replace(rows).read()
