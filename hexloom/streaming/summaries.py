"""Streaming aggregates: the latest block at each height, hourly event counts and exact token balances."""

import math

from pyspark.sql import DataFrame

from hexloom.functions import wide
from hexloom.functions.quantities import seconds_to_timestamp, to_long
from hexloom.functions.sql import named, record
from hexloom.functions.times import truncate_to_hour
from hexloom.operators import merge
from hexloom.operators.events import filter_event_logs
from hexloom.operators.joins import (
    MeasuredFrame,
    broadcast_if_small,
    lookup_join,
    union_all,
)
from hexloom.operators.versions import BLOCK_NUMBER_EXPR, greatest_per_key
from hexloom.session import run_concurrently
from hexloom.sources.heights import (
    prune_to_height_ranges,
    height_partitioning,
    collect_height_ranges,
)
from hexloom.sources.lake import Lake
from hexloom.sources.tables import Table
from hexloom.streaming.feeds import StreamJob, get_batch_keys
from hexloom.tokens.balances import nonzero_text, postings
from hexloom.tokens.transfers import TRANSFER_FIELDS, TRANSFER_SHAPE

_BLOCK_TIME = seconds_to_timestamp("`timestamp`")
_LOG_KEY = ["block_hash", "log_index"]
_MONTH = "left(string(hour), 7)"


class BlocksByHeight(StreamJob):
    """Track the most recently received block per chain and height, and the number of competing blocks."""

    def __init__(self, lake: Lake, root: str | None = None):
        super().__init__(lake, root)
        self.seen = self.table("seen_blocks", "chain", "block_number")
        self.winners = self.table(
            "blocks_by_height",
            "chain",
            "block_number",
            partition_by=height_partitioning(self.spark),
        )

    def feed(self, streaming_lake: Lake) -> DataFrame:
        return streaming_lake.across_chains("blocks").selectExpr(
            "chain",
            BLOCK_NUMBER_EXPR,
            "arrived_at",
            "block_hash",
            "parent_hash",
            f"{_BLOCK_TIME} AS `timestamp`",
            f"{to_long('gas_used')} AS gas_used",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key_columns = ["chain", "block_number"]
        snapshot = self.winners.current()
        self.seen.current().change(add=batch.distinct())
        with get_batch_keys(batch, "chain") as batch_keys:
            height_ranges = batch_keys.metrics["heights"]
            candidates = merge.filter_matching_rows(
                prune_to_height_ranges(self.seen.current(), height_ranges).read(),
                batch_keys.rows,
            )
            per_height = candidates.groupBy(*key_columns).agg(
                *named(
                    winner="max(struct(arrived_at, block_hash, parent_hash, `timestamp`, gas_used))",
                    rivals="count(DISTINCT block_hash) - 1",
                )
            )
            latest_blocks = per_height.select(*key_columns, "winner.*", "rivals").drop(
                "arrived_at"
            )
            merge.replace_rows(
                snapshot,
                batch_keys.rows,
                latest_blocks,
                prune_to_height_ranges(snapshot, height_ranges),
            )

    def read(self) -> DataFrame:
        return self.winners.read()


class HourlyContractEvents(StreamJob):
    """Count unretracted logs and their distinct transactions per contract and hour of block time.

    A log and its block can arrive in either order, and distinct counts cannot be decremented on retraction,
    so each batch recomputes the affected hours from the logs and blocks seen so far. Reads are pruned
    by height and month, so the cost of a batch does not grow with the history.
    """

    def __init__(self, lake: Lake, root: str | None = None):
        super().__init__(lake, root)
        by_height = height_partitioning(self.spark)
        by_month = {"month": _MONTH}
        self.logs = self.table(
            "seen_logs", "block_number", "log_index", partition_by=by_height
        )
        self.blocks = self.table(
            "seen_blocks", "block_number", partition_by=by_month | by_height
        )
        self.counts = self.table(
            "hourly_events", "hour", "address", partition_by=by_month
        )

    def feed(self, streaming_lake: Lake) -> DataFrame:
        logs = streaming_lake.table("raw_logs").selectExpr(
            *_LOG_KEY, BLOCK_NUMBER_EXPR, "removed", "address", "transaction_hash"
        )
        return union_all(
            [
                logs,
                streaming_lake.table("raw_blocks").selectExpr(
                    "block_hash",
                    BLOCK_NUMBER_EXPR,
                    f"{truncate_to_hour(_BLOCK_TIME)} AS hour",
                ),
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_rows_by_table = {
            self.logs: batch.filter("hour IS NULL").drop("hour").distinct(),
            self.blocks: batch.filter("hour IS NOT NULL").select(
                "block_hash", "block_number", "hour"
            ),
        }
        run_concurrently(
            self.spark,
            lambda table: table.current().change(add=new_rows_by_table[table]),
            new_rows_by_table,
        )

        with get_batch_keys(
            batch.select("block_hash", "block_number").distinct(), "block_hash"
        ) as batch_keys:
            candidate_blocks = prune_to_height_ranges(
                self.blocks.current(), batch_keys.metrics["heights"]
            ).read()
            affected_hours = (
                merge.filter_matching_rows(candidate_blocks, batch_keys.rows)
                .select("hour")
                .distinct()
            )
            with MeasuredFrame(
                affected_hours, months=f"collect_set({_MONTH})"
            ) as hours:
                self._recount(hours.rows, hours.metrics["months"])

    def _recount(self, hours: DataFrame, months: list[str]) -> None:
        snapshot = self.counts.current()
        blocks_in_months, counts_in_months = (
            table.having("month", months.__contains__)
            for table in (self.blocks.current(), snapshot)
        )
        with MeasuredFrame(
            merge.filter_matching_rows(blocks_in_months.read(), hours).distinct(),
            heights=collect_height_ranges(),
        ) as blocks:
            candidate_logs = (
                prune_to_height_ranges(self.logs.current(), blocks.metrics["heights"])
                .read()
                .drop("block_number")
            )
            logs_with_hour = lookup_join(
                candidate_logs,
                broadcast_if_small(blocks.rows.select("block_hash", "hour")),
                ["block_hash"],
            )
            counts = (
                greatest_per_key(logs_with_hour, _LOG_KEY, ["removed"])
                .filter("NOT removed")
                .groupBy("hour", "address")
                .agg(
                    *named(
                        logs="count(*)", transactions="count(DISTINCT transaction_hash)"
                    )
                )
            )
            merge.replace_rows(snapshot, hours, counts, among=counts_in_months)

    def read(self) -> DataFrame:
        return self.counts.read()


def _sum_net_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("token", "holder").agg(*named(net=wide.total("net")))


class TokenBalances(StreamJob):
    """Maintain exact token balances. Each batch applies new transfers and reverses retracted ones.

    Writes are append-only: each batch adds one net delta per account, and the deltas are summed on read.
    Compaction merges the recent deltas, with a full merge every ``compactions_per_fold`` compactions.
    """

    compactions_per_fold = 100

    def __init__(self, lake: Lake, root: str | None = None):
        super().__init__(lake, root)
        self.seen = self.table(
            "seen_logs",
            "block_number",
            "log_index",
            partition_by=height_partitioning(self.spark),
        )
        self.balances = self.table("balances", "token", "holder")

    def feed(self, streaming_lake: Lake) -> DataFrame:
        transfer_expr = record(
            **{
                name: TRANSFER_FIELDS[name]
                for name in ("token", "sender", "receiver", "amount_digits")
            }
        )
        transfer_logs = filter_event_logs(
            streaming_lake.table("raw_logs"),
            self.lake.fragments("event"),
            **TRANSFER_SHAPE,
        )
        return transfer_logs.selectExpr(
            *_LOG_KEY,
            BLOCK_NUMBER_EXPR,
            "removed",
            f"IF(removed, NULL, {transfer_expr}) AS transfer",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        logs_snapshot = self.seen.current()
        balances_snapshot = self.balances.current()
        if logs_snapshot.batch_id < batch_id:
            logs_snapshot.change(
                add=batch.distinct().selectExpr("*", f"{batch_id}L AS batch_id"),
                batch_id=batch_id,
            )
        if balances_snapshot.batch_id < batch_id:
            with get_batch_keys(batch, *_LOG_KEY) as batch_keys:
                candidate_logs = prune_to_height_ranges(
                    self.seen.current(), batch_keys.metrics["heights"]
                ).read()
                transfer_deltas = self._movements(
                    merge.filter_matching_rows(candidate_logs, batch_keys.rows),
                    batch_id,
                )
                balances_snapshot.change(
                    add=_sum_net_changes(
                        postings(transfer_deltas).withColumnRenamed("change", "net")
                    ),
                    batch_id=batch_id,
                )

    def compact(self, table: Table) -> None:
        if table != self.balances:
            super().compact(table)
            return
        snapshot = table.current()
        is_full_compaction = (snapshot.batch_id + 1) % (
            self.batches_per_compaction * self.compactions_per_fold
        ) == 0
        merge.compact(
            snapshot,
            math.inf if is_full_compaction else merge.SMALL_FILE_BYTES,
            fold=_sum_net_changes,
        )

    @staticmethod
    def _movements(log_history: DataFrame, batch_id: int) -> DataFrame:
        """Return the transfers that take effect in this batch, plus reversals of previously applied ones it retracts."""
        log_states = log_history.groupBy(*_LOG_KEY).agg(
            *named(
                transfer="max(transfer)",
                counts="NOT bool_or(removed)",
                counted=f"coalesce(NOT bool_or(removed) FILTER (WHERE batch_id < {batch_id}), false)",
            )
        )
        return log_states.filter("counts != counted").selectExpr(
            "transfer.token",
            "IF(counts, transfer.sender, transfer.receiver) AS sender",
            "IF(counts, transfer.receiver, transfer.sender) AS receiver",
            "transfer.amount_digits",
        )

    def read(self) -> DataFrame:
        return _sum_net_changes(self.balances.read()).selectExpr(
            "token", "holder", f"{nonzero_text('net')} AS balance"
        )
