"""Chain usage reports: daily activity, sender retention and transaction summaries."""

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import payloads
from hexloom.functions.quantities import to_double, to_long
from hexloom.functions.sql import named
from hexloom.functions.times import truncate_to_week
from hexloom.operators.joins import broadcast_if_small, lookup_join
from hexloom.operators.versions import (
    get_block_times,
    get_latest_versions,
    get_unretracted_logs,
)
from hexloom.sources.lake import Lake


def chain_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, failures, senders, first-time senders, gas and fees per chain and day.

    Uses only the latest mined version of each transaction, regardless of status. Fees are gas used times the
    effective gas price (falling back to ``gas_price``), plus any L1 data fee.
    """
    lake = Lake.of(spark, data_dir)
    block_key = ["chain", "block_hash"]
    transactions = get_latest_versions(
        lake.across_chains("transactions"),
        ["chain", "transaction_hash"],
        "from_address",
        "status = '0x0' AS has_failed",
        f"coalesce({to_long('gas_used')}, 0) AS gas",
        f"coalesce({to_double('effective_gas_price')}, {to_double('gas_price')}, 0) AS price",
        f"coalesce({to_double('l1_fee')}, 0) AS posting_fee",
    )
    daily_sender_stats = (
        lookup_join(
            transactions,
            get_block_times(lake.across_chains("blocks"), block_key),
            block_key,
        )
        .groupBy("chain", "from_address", *named(day="date(block_time)"))
        .agg(
            *named(
                transactions="count(*)",
                failed="count_if(has_failed)",
                gas="sum(gas)",
                fees="sum(gas * price + posting_fee)",
            )
        )
    )
    # Each sender has at most one row per day here, so window partitions stay small even for high-volume senders.
    return (
        daily_sender_stats.selectExpr(
            "*", "day = min(day) OVER (PARTITION BY chain, from_address) AS is_new"
        )
        .groupBy("chain", "day")
        .agg(
            *named(
                transactions="sum(transactions)",
                failed="sum(failed)",
                senders="count(*)",
                new_senders="count_if(is_new)",
                gas_used="sum(gas)",
                fees="sum(fees)",
            )
        )
    )


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each cohort of first-time senders, counting only successful transactions."""
    lake = Lake.of(spark, data_dir)
    transactions = get_latest_versions(
        lake.table("raw_transactions"), ["transaction_hash"], "from_address", "status"
    )
    block_senders = (
        transactions.filter("status = '0x1'")
        .select("block_hash", "from_address")
        .distinct()
    )
    with_block_time = lookup_join(
        block_senders, get_block_times(lake.table("raw_blocks")), ["block_hash"]
    )
    sender_weeks = with_block_time.groupBy("from_address").agg(
        *named(weeks=f"collect_set({truncate_to_week('block_time')})")
    )
    cohort_activity = (
        sender_weeks.selectExpr(
            "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            "cohort_week", *named(weeks_later="int(datediff(week, cohort_week) div 7)")
        )
        .agg(*named(active="count(*)"))
    )
    with_cohort_size = cohort_activity.selectExpr(
        "*", "max(active) OVER (PARTITION BY cohort_week) AS cohort_size"
    )
    return with_cohort_size.selectExpr("*", "active / cohort_size AS retention")


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per transaction, with log and call counts and event signatures.

    Uses only the latest mined version of each transaction and the logs and traces from that block.
    """
    lake = Lake.of(spark, data_dir)
    join_keys = ["transaction_hash", "block_hash"]
    transactions = get_latest_versions(
        lake.table("raw_transactions"),
        ["transaction_hash"],
        "from_address",
        "to_address",
        "status <=> '0x1' AS succeeded",
    )
    event_signatures = (
        lake.fragments("event")
        .groupBy("fragment_id")
        .agg(*named(signatures="collect_set(hashable_signature)"))
    )
    log_stats = (
        get_unretracted_logs(
            lake.table("raw_logs"),
            "transaction_hash",
            f"{payloads.first_topic()} AS fragment_id",
        )
        .join(broadcast_if_small(event_signatures), "fragment_id", "left")
        .groupBy(*join_keys)
        .agg(
            *named(
                log_count="count(*)",
                events="sort_array(array_distinct(flatten(collect_set(signatures))))",
            )
        )
    )
    trace_stats = (
        lake.table("raw_traces")
        .selectExpr(
            *join_keys, "trace_hash", "to_address", "error IS NOT NULL AS has_failed"
        )
        .distinct()
        .groupBy(*join_keys)
        .agg(
            *named(
                trace_count="count(*)",
                failed_calls="count_if(has_failed)",
                addresses_called="count(DISTINCT to_address)",
            )
        )
    )
    count_columns = ["log_count", "trace_count", "failed_calls", "addresses_called"]
    return (
        transactions.join(log_stats, join_keys, "left")
        .join(trace_stats, join_keys, "left")
        .fillna(0, count_columns)
        .selectExpr(
            "transaction_hash",
            "block_number",
            "from_address",
            "to_address",
            "succeeded",
            *count_columns,
            "coalesce(events, array()) AS events",
        )
    )
