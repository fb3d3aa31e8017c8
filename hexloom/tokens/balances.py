"""Exact token balances, supplies and allowances. Sums can exceed 256 bits without losing precision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from hexloom import known
from hexloom.functions import payloads, quantities, wide
from hexloom.functions.payloads import ZERO_ADDRESS
from hexloom.functions.sql import let, named, explode_non_null
from hexloom.operators.events import get_unretracted_events, topic_address
from hexloom.operators.joins import lookup_join
from hexloom.operators.ordered import top_per_key
from hexloom.operators.versions import get_block_times
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import stage
from hexloom.tokens.transfers import transfers

_TRANSFER_COLUMNS = ("token", "sender", "receiver", "amount_digits")


def postings(transfers_df: DataFrame) -> DataFrame:
    """Unpivot each transfer into a signed wide-integer ``change`` per ``holder``, excluding the zero address.

    A self-transfer produces a single posting with a null change.
    """
    with_amounts = transfers_df.selectExpr(
        "*", f"IF(sender = receiver, NULL, {wide.from_hex('amount_digits')}) AS amount"
    )
    unpivot_expr = f"stack(2, receiver, amount, nullif(sender, receiver), {wide.negate('amount')}) AS (holder, change)"
    return with_amounts.selectExpr("*", unpivot_expr).filter(
        f"holder != '{ZERO_ADDRESS}'"
    )


def nonzero_text(value: str) -> str:
    """Build a SQL generator expression that formats a wide integer as a decimal string, dropping the row if it is zero."""
    return explode_non_null(
        let("printed", wide.to_text(value), "IF(printed = '0', NULL, printed)")
    )


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-zero net balances per token and holder; these can be negative if inflows predate the ingested blocks."""
    accounts = (
        postings(transfers(Lake.of(spark, data_dir), *_TRANSFER_COLUMNS))
        .groupBy("token", "holder")
        .agg(
            *named(
                net=wide.total("change"),
                transfers="count(*)",
                last_block="max(block_number)",
            )
        )
    )
    return accounts.selectExpr(
        "token",
        "holder",
        f"{nonzero_text('net')} AS balance",
        "transfers",
        "last_block",
    )


def token_top_holders(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top holders of each token and their share of its total positive balance."""
    balances = token_balances(spark, data_dir).select("token", "holder", "balance")
    positive_balances = stage(balances.filter("NOT startswith(balance, '-')"))
    totals = positive_balances.groupBy("token").agg(
        *named(holders="count(*)", held="sum(double(balance))")
    )
    top_holders = top_per_key(
        positive_balances,
        ["token"],
        "length(balance) DESC, balance DESC, holder",
        limit,
    )
    return top_holders.join(totals, "token").selectExpr(
        "token",
        "rank",
        "holder",
        "balance",
        "holders",
        "double(balance) / held AS share",
    )


def token_supply_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's daily minted amount, burned amount and supply, starting from its first mint or burn.

    A transfer from the zero address is a mint, and a transfer to it is a burn. The series ends on the date of
    the latest block. All amounts are exact decimal strings.
    """
    lake = Lake.of(spark, data_dir)
    blocks = lake.table("raw_blocks")
    is_mint = f"sender = '{ZERO_ADDRESS}'"
    is_burn = f"receiver = '{ZERO_ADDRESS}'"
    supply_changes = lookup_join(
        transfers(lake, *_TRANSFER_COLUMNS).filter(f"{is_mint} OR {is_burn}"),
        get_block_times(blocks),
        ["block_hash"],
    )
    daily_totals = (
        supply_changes.selectExpr("*", f"{wide.from_hex('amount_digits')} AS amount")
        .groupBy("token", *named(active_day="date(block_time)"))
        .agg(
            *named(
                minted=wide.total("amount", f"FILTER (WHERE {is_mint})"),
                burned=wide.total("amount", f"FILTER (WHERE {is_burn})"),
            )
        )
    )
    # There is at most one row per token and day here, so window partitions stay small even for high-volume tokens.
    window_spec = "OVER (PARTITION BY token ORDER BY active_day)"
    last_day = blocks.selectExpr(
        f"date(max({quantities.seconds_to_timestamp('`timestamp`')}))"
    ).scalar()
    supply_intervals = (
        daily_totals.selectExpr("*", f"{wide.subtract('minted', 'burned')} AS net")
        .selectExpr(
            "*",
            f"{wide.total('net', window_spec)} AS supply",
            f"lead(active_day) {window_spec} - 1 AS quiet_until",
        )
        .withColumn("quiet_until", coalesce("quiet_until", last_day))
        .selectExpr(
            "*",
            f"transform(array(minted, burned, supply), figure -> {wide.to_text('figure')}) AS texts",
        )
    )
    return supply_intervals.selectExpr(
        "*", "explode(sequence(active_day, quiet_until)) AS day"
    ).selectExpr(
        "token",
        "day",
        "IF(day = active_day, texts[0], '0') AS minted",
        "IF(day = active_day, texts[1], '0') AS burned",
        "texts[2] AS supply",
    )


def open_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active allowances, flagging the unlimited ones.

    The latest approval per token, owner and spender sets the allowance; an approval of zero revokes it.
    """
    lake = Lake.of(spark, data_dir)
    approvals = get_unretracted_events(
        lake.table("raw_logs"),
        lake.fragments("event"),
        known.APPROVAL_EVENT,
        topics=3,
        words=1,
        token="address",
        owner=topic_address(1),
        spender=topic_address(2),
        digits=payloads.data_word(0),
    )
    latest_approvals = approvals.groupBy("token", "owner", "spender").agg(
        *named(
            last="max(struct(block_number, log_index, block_hash, digits))",
            approvals="count(*)",
        )
    )
    return latest_approvals.filter(
        f"NOT {payloads.is_all_zeros('last.digits')}"
    ).selectExpr(
        "token",
        "owner",
        "spender",
        f"{wide.hex_to_text('last.digits')} AS amount",
        f"last.digits = repeat('f', {payloads.WORD}) AS is_unlimited",
        "last.block_number",
        "approvals",
    )
