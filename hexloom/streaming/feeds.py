"""Streaming readers for raw tables, and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hexloom.operators import merge
from hexloom.operators.joins import MeasuredFrame
from hexloom.session import default_settings, is_local
from hexloom.sources.heights import collect_height_ranges
from hexloom.sources.lake import CatalogLake, Lake
from hexloom.sources.scratch import output_folder
from hexloom.sources.settings import Source
from hexloom.sources.tables import Table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for a RocksDB state store, since state may not fit in memory.

    State partitions are never coalesced, so local mode uses fewer shuffle partitions.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # State eviction can wait until the next non-empty micro-batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@dataclass(frozen=True)
class LiveLake(Lake):
    """A lake that reads each table as a stream of Parquet files from its landing directory."""

    files_per_batch: int = 1000

    def load(self, source: Source) -> DataFrame:
        reader = self.spark.readStream.schema(source.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path(source.name)
        )


class LiveCatalogLake(CatalogLake):
    """A lake that reads append-only catalog tables as streams."""

    def load(self, source: Source) -> DataFrame:
        return self.spark.readStream.table(self.path(source.name)).select(
            *source.columns
        )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``root``.

    The checkpoint is stored alongside the tables, so a new instance resumes from it.
    ``lake`` provides the job's static inputs, such as ABI fragments.
    """

    batches_per_compaction = 100

    def __init__(self, lake: Lake, root: str | None = None):
        self.lake = lake
        self.spark = lake.spark
        self.root = output_folder(lake.spark, root)
        self._tables: dict[str, Table] = {}

    @abstractmethod
    def feed(self, streaming_lake: Lake) -> DataFrame:
        """Return the streaming DataFrame that the job consumes."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def table(self, name: str, *cluster_by: str, **options) -> Table:
        """Get or register one of the job's tables. Extra ``options`` are passed to :class:`Table`."""
        return self._tables.setdefault(
            name, Table(self.spark, f"{self.root}/{name}", cluster_by, **options)
        )

    def compact(self, table: Table) -> None:
        """Compact one of the job's tables. Called every ``batches_per_compaction`` micro-batches."""
        merge.compact(table.current())

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        if (batch_id + 1) % self.batches_per_compaction == 0:
            for table in self._tables.values():
                self.compact(table)

    def start(self, streaming_lake: Lake, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="1 minute"``."""
        # A previous run may have stopped between committing a version and updating the catalog.
        for table in self._tables.values():
            table.show_in_catalog()
        writer = (
            self.feed(streaming_lake)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
        )
        # A streaming query copies the session config when it starts.
        with default_settings(self.spark, _state_store_settings(self.spark)):
            return (
                writer.option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def run(self, streaming_lake: Lake, **trigger) -> None:
        """Start the job and block until it terminates."""
        self.start(streaming_lake, **trigger).awaitTermination()

    def catch_up(self, streaming_lake: Lake) -> None:
        """Process all currently available files, then stop."""
        self.run(streaming_lake, availableNow=True)


def get_batch_keys(batch_df: DataFrame, *key_columns: str) -> MeasuredFrame:
    """Return a batch's keys and block numbers, with their block height ranges in the ``heights`` metric."""
    return MeasuredFrame(
        batch_df.select(*key_columns, "block_number"), heights=collect_height_ranges()
    )
