"""Streaming jobs that maintain decoded tables and backfill traces as new ABI fragments arrive."""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from hexloom.functions import payloads, quantities
from hexloom.functions.sql import named, nulls_last
from hexloom.operators import decoding, merge
from hexloom.operators.joins import MeasuredFrame, lookup_join, union_all
from hexloom.operators.versions import greatest_per_key
from hexloom.plans.models import DecodedTable, flag_decoded, cast_raw_rows
from hexloom.sources.heights import (
    prune_to_height_ranges,
    height_partitioning,
    collect_height_ranges,
)
from hexloom.sources.lake import Lake
from hexloom.sources.registry import LOGS, TRACES, TRANSACTIONS, Entity, find_model
from hexloom.sources.scratch import Staged
from hexloom.sources.tables import TASK_PARTITIONING, Table, Version
from hexloom.streaming.feeds import StreamJob, get_batch_keys
from hexloom.streaming.fragments import RefreshingLayouts


class _DecodedStream(StreamJob):
    """Base job that decodes one entity of a chain. Each batch uses the ABI fragments in ``lake`` at processing time.

    ``layouts`` can be shared between streams. The lake's settings determine the table name and whether it is published.
    """

    entity: Entity

    def __init__(
        self,
        lake: Lake,
        root: str | None = None,
        chain: str = "main",
        layouts: RefreshingLayouts | None = None,
    ):
        super().__init__(lake, root)
        self.model = find_model(chain, self.entity.name)
        self.decoded = self.table(
            lake.settings.table_name(self.model),
            *self.entity.cluster_by,
            spread_by=self.entity.spread_by,
            partition_by=height_partitioning(self.spark),
            published_as=lake.settings.published_name(self.model),
        )
        self._layouts = layouts or RefreshingLayouts(lake, self.entity.catalogue)
        self._objects = lake.settings.storage(chain).objects

    def typed(self, raw_df: DataFrame) -> DataFrame:
        return cast_raw_rows(self.model, raw_df)

    def storable(self, typed_df: DataFrame, target: DecodedTable) -> DataFrame:
        return target.storable(typed_df)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int, target: DecodedTable) -> None:
        """Merge one micro-batch into the decoded table."""

    def feed(self, streaming_lake: Lake) -> DataFrame:
        return self.typed(streaming_lake.source(self.model))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._layouts.current() as layouts_df:
            self.store(
                batch_df,
                batch_id,
                DecodedTable(self.model, self.decoded, layouts_df, self._objects),
            )

    def read(self) -> DataFrame:
        """Read the decoded table, or return an empty DataFrame if no file has been ingested yet."""
        if self.decoded.exists():
            return flag_decoded(self.decoded.read(), self.entity)
        empty_df = self.typed(
            self.spark.createDataFrame([], self.lake.settings.source(self.model).schema)
        )
        with self._layouts.current() as layouts_df:
            decoded_df = self.storable(
                empty_df,
                DecodedTable(self.model, self.decoded, layouts_df, self._objects),
            )
        return flag_decoded(decoded_df.limit(0), self.entity)


class _DeduplicatingStream(_DecodedStream):
    """Appends rows not yet in the table. The table is the only state, and reads are pruned to the batch's heights."""

    def store(self, batch_df: DataFrame, batch_id: int, target: DecodedTable) -> None:
        snapshot = target.current()
        key_columns = self.entity.identity
        if not snapshot.partitions:
            snapshot.change(add=self.storable(batch_df, target))
            return
        with get_batch_keys(batch_df, *key_columns) as batch_keys:
            pruned_snapshot = prune_to_height_ranges(
                snapshot, batch_keys.metrics["heights"]
            )
            snapshot.change(
                add=self.storable(
                    merge.filter_new_rows(
                        pruned_snapshot,
                        batch_df.distinct(),
                        key_columns,
                        batch_keys.rows,
                    ),
                    target,
                )
            )


class DecodedTraces(_DeduplicatingStream):
    """Stores each trace exactly once, regardless of late or duplicate delivery."""

    entity = TRACES


class LogsAsDescribed(_DeduplicatingStream):
    """Stores each log and retraction once, decoded with the ABI fragments available as of its ``arrived_at``.

    A fragment is effective from its first arrival, ``described_at``, and never updates existing rows. The result is
    independent of batch boundaries as long as each fragment is delivered no later than the logs that arrived after it.
    """

    entity = LOGS

    def typed(self, raw_df: DataFrame) -> DataFrame:
        return cast_raw_rows(
            replace(self.model, layout={"arrived_at": str, **self.model.layout}), raw_df
        )

    def storable(self, typed_df: DataFrame, target: DecodedTable) -> DataFrame:
        as_of_catalogue = replace(decoding.EVENTS, applies="described_at <= arrived_at")
        decoded_df = decoding.decode(
            typed_df.distinct(), target.layouts, as_of_catalogue, LOGS.decoded_column
        )
        output_df = decoded_df.select(
            *self.model.layout,
            "hashable_signature",
            LOGS.decoded_column,
            "described_at",
        )
        return target.in_stored_form(self.decoded.spread(output_df))

    def read(self) -> DataFrame:
        return super().read().selectExpr("* EXCEPT (described_at)", "described_at")


class DecodedLogs(_DecodedStream):
    """Stores unretracted logs. A retraction deletes its log and leaves a tombstone in case the log arrives later."""

    entity = LOGS

    def store(self, batch_df: DataFrame, batch_id: int, target: DecodedTable) -> None:
        key_columns = ["block_hash", "log_index"]
        snapshot = target.current()
        retractions = self.table("retractions", "block_number")
        with get_batch_keys(batch_df, *key_columns) as batch_keys, get_batch_keys(
            batch_df.filter("removed"), *key_columns
        ) as retracted_keys:
            retractions.current().change(add=retracted_keys.rows.distinct())
            new_df = batch_df.filter("NOT removed").distinct()
            for existing in (retractions.current(), snapshot):
                new_df = merge.filter_new_rows(
                    prune_to_height_ranges(existing, batch_keys.metrics["heights"]),
                    new_df,
                    key_columns,
                    batch_keys.rows,
                )
            pruned_snapshot = prune_to_height_ranges(
                snapshot, retracted_keys.metrics["heights"]
            )
            merge.replace_rows(
                snapshot,
                retracted_keys.rows.select(*key_columns),
                target.storable(new_df),
                pruned_snapshot,
            )


class DecodedTransactions(_DecodedStream):
    """Stores the latest mined version of each transaction, if that version succeeded.

    Spark's state store aggregates only versions that arrived within roughly twice the ``horizon``; a watermark
    evicts the rest, so state stays bounded. This filters out duplicate and stale versions of recent
    transactions. All other rows, however late, are checked against the ``versions`` table, which holds the latest
    version of every transaction. Each batch searches a single 8-byte column there, and reads the decoded table
    only at the block heights of the versions it replaces.
    """

    entity = TRANSACTIONS
    horizon = "1 hour"

    @property
    def versions(self) -> Table:
        return self.table("versions", "fingerprint", set_apart=TASK_PARTITIONING)

    def feed(self, streaming_lake: Lake) -> DataFrame:
        """Union the raw rows, which bypass the watermark, with the windowed aggregates they updated."""
        version_expr = f"struct({quantities.to_long('block_number')} AS height, arrived_at, block_hash) AS version"
        raw_df = streaming_lake.source(self.model).selectExpr("*", version_expr)
        watermarked_df = raw_df.selectExpr(
            "*", "timestamp(arrived_at) AS arrival"
        ).withWatermark("arrival", self.horizon)
        agg_exprs = named(
            least_version="min(version)",
            last_version="max(version)",
            deliveries="count(*)",
        )
        aggregates_df = watermarked_df.groupBy(
            "transaction_hash", window("arrival", self.horizon)
        ).agg(*agg_exprs)
        return union_all([raw_df, aggregates_df.drop("window")])

    def store(self, batch_df: DataFrame, batch_id: int, target: DecodedTable) -> None:
        snapshot = target.current()
        versions_snapshot = self.versions.current()
        # Spark commits state only if the batch is consumed, so read it even if it was already applied.
        with Staged(batch_df, self.spark) as staged:
            if versions_snapshot.batch_id >= batch_id:
                return
            raw_df = staged.rows.filter("version IS NOT NULL")
            aggregates_df = staged.rows.filter("version IS NULL")
            with MeasuredFrame(self._unsettled(raw_df, aggregates_df)) as candidates:
                if snapshot.number and not candidates.metrics["size"]:
                    return
                new_versions = MeasuredFrame(
                    self._greater(candidates.rows, versions_snapshot),
                    heights=collect_height_ranges("replaces", "replaces"),
                )
            # Commit the versions table last, so a replayed batch selects the same new versions.
            with new_versions:
                if snapshot.batch_id < batch_id:
                    # Nearly every row is a new version, so a broadcast would send all batch keys through the driver.
                    new_keys_df = new_versions.rows.select(
                        "transaction_hash", "version.block_hash"
                    ).hint("merge")
                    upserts_df = target.storable(
                        lookup_join(
                            self.typed(raw_df).distinct(),
                            new_keys_df,
                            new_keys_df.columns,
                            "left_semi",
                        )
                    )
                    replaced_keys_df = new_versions.rows.filter(
                        "replaces IS NOT NULL"
                    ).select("transaction_hash")
                    pruned_snapshot = prune_to_height_ranges(
                        snapshot,
                        [
                            bounds
                            for bounds in new_versions.metrics["heights"]
                            if None not in bounds
                        ],
                    )
                    merge.replace_rows(
                        snapshot,
                        replaced_keys_df,
                        upserts_df,
                        pruned_snapshot,
                        batch_id,
                    )
                versions_snapshot.change(
                    add=new_versions.rows.drop("replaces"), batch_id=batch_id
                )

    def compact(self, table: Table) -> None:
        if table == self.versions:
            merge.compact(
                table.current(),
                fold=lambda df: greatest_per_key(df, ["transaction_hash"], ["version"]),
            )
        else:
            super().compact(table)

    @staticmethod
    def _unsettled(raw_df: DataFrame, aggregates_df: DataFrame) -> DataFrame:
        """Return each transaction's latest version in the batch, unless state shows it is stale or a duplicate."""
        counts_df = raw_df.groupBy("transaction_hash", "version").agg(
            *named(copies="count(*)")
        )
        combined_df = union_all(
            [
                counts_df,
                aggregates_df.select(
                    "transaction_hash", "least_version", "last_version", "deliveries"
                ),
            ]
        )
        comparison_df = combined_df.groupBy("transaction_hash").agg(
            *named(
                offer="max(struct(version, copies))",
                recent="max(struct(last_version, least_version, deliveries))",
            )
        )
        is_stale = "offer.version < recent.last_version"
        is_duplicate = (
            "offer.version = recent.least_version AND recent.deliveries > offer.copies"
        )
        return comparison_df.filter(
            f"({is_stale} OR {is_duplicate}) IS NOT TRUE"
        ).selectExpr(
            "xxhash64(transaction_hash) AS fingerprint",
            "transaction_hash",
            "offer.version",
        )

    @staticmethod
    def _greater(candidates_df: DataFrame, versions_snapshot: Version) -> DataFrame:
        """Return candidates newer than all stored versions, with the superseded block height in ``replaces``."""
        pruned_snapshot = versions_snapshot.only(
            merge.find_matching_partitions(
                versions_snapshot, candidates_df.select("fingerprint")
            )
        )
        if not pruned_snapshot.partitions:
            return candidates_df.selectExpr("*", "bigint(NULL) AS replaces")
        existing_df = merge.filter_matching_rows(
            pruned_snapshot.read(), candidates_df.select("fingerprint")
        )
        latest_stored_df = existing_df.groupBy("transaction_hash").agg(
            *named(held="max(version)")
        )
        newer_df = lookup_join(
            candidates_df, latest_stored_df, ["transaction_hash"], "left"
        ).filter("held IS NULL OR version > held")
        return newer_df.selectExpr(*candidates_df.columns, "held.height AS replaces")


class FragmentBackfill(StreamJob):
    """Decodes the lake's traces as ABI fragments arrive, using the earliest fragment that succeeds for each trace.

    The table is clustered by selector, so each batch of fragments reads only the ranges it can affect.
    """

    def __init__(self, lake: Lake, root: str | None = None, chain: str = "main"):
        super().__init__(lake, root)
        self.traces = self.table(
            "described_traces",
            "selector",
            *TRACES.identity,
            set_apart=TASK_PARTITIONING,
        )
        if not self.traces.exists():
            self._store_undecoded(lake.source(find_model(chain, "traces")))

    def _store_undecoded(self, raw_traces_df: DataFrame) -> None:
        calls_df = raw_traces_df.selectExpr(
            *TRACES.identity, "input", f"{payloads.selector()} AS selector"
        ).distinct()
        undecoded_df = self.traces.spread(calls_df).selectExpr(
            "*",
            "CAST(NULL AS TIMESTAMP_NTZ) AS described_at",
            *(
                f"string(NULL) AS {name}"
                for name in ("hashable_signature", "abi", "decoded_input")
            ),
        )
        self.traces.replace(undecoded_df)

    def feed(self, streaming_lake: Lake) -> DataFrame:
        return streaming_lake.fragments("method")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.traces.current()
        order_by = ["described_at", *nulls_last("hashable_signature"), "abi"]
        precedence = f"struct({', '.join(order_by)})"
        pruned_snapshot = snapshot.only(
            merge.find_matching_partitions(
                snapshot, batch_df.selectExpr("fragment_id AS selector")
            )
        )
        if not pruned_snapshot.partitions:
            return
        calls_df = pruned_snapshot.read().selectExpr(
            *TRACES.identity, "input", f"{precedence} AS held"
        )
        decoded_df = decoding.decode_successes(
            calls_df,
            decoding.layouts(batch_df, decoding.METHODS),
            decoding.METHODS,
            "decoded_input",
        )
        updates_df = decoded_df.filter(
            f"held.described_at IS NULL OR {precedence} < held"
        )
        columns = ["described_at", "hashable_signature", "abi", "decoded_input"]
        merge.update_columns(
            snapshot,
            updates_df,
            TRACES.identity,
            columns,
            order_by,
            among=pruned_snapshot,
        )

    def read(self) -> DataFrame:
        return self.traces.read().select(
            *TRACES.identity, "hashable_signature", "described_at", "decoded_input"
        )
