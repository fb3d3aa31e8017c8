"""Registry of chains, their raw sources and their decoded table layouts.

All chains share one code path. To add a chain, add its four models to ``MODELS``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from hexloom.functions import quantities

Layout = Mapping[str, Callable[[str], str]]


@dataclass(frozen=True)
class Entity:
    """Configuration for one kind of table, shared across all chains."""

    name: str
    identity: tuple[str, ...]
    """Deduplication key: raw rows with equal values in these columns are duplicates."""
    merge_key: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    """Storage sort order. Trailing columns let a skewed value in the first column span several files."""
    catalogue: str | None = None
    """The type of ABI fragment that decodes its payloads: ``method``, ``event`` or ``None``."""
    decoded_column: str | None = None
    keeps: str = "true"
    """SQL predicate selecting the raw rows to include in the decoded table."""
    has_payload: str = "true"
    """SQL predicate selecting the rows with a payload that a fragment could decode."""

    @property
    def spread_by(self) -> tuple[str, ...]:
        """A compact form of ``cluster_by``: a prefix of its first column, then expressions that split skewed keys."""
        if not self.cluster_by:
            return ()
        height_exprs = (
            ["try_cast(block_number AS BIGINT)"]
            if "block_number" in self.cluster_by
            else []
        )
        return (
            f"substr(binary({self.cluster_by[0]}), 3, 8)",
            *height_exprs,
            f"hash({', '.join(self.cluster_by)})",
        )


BLOCKS = Entity("blocks", identity=("block_hash",), merge_key=("block_hash",))
TRANSACTIONS = Entity(
    "transactions",
    identity=("transaction_hash", "block_hash"),
    merge_key=("transaction_hash",),
    cluster_by=("from_address", "block_number", "transaction_hash"),
    catalogue="method",
    decoded_column="decoded_input",
    keeps="status = '0x1'",
    has_payload="input != '0x'",
)
LOGS = Entity(
    "logs",
    identity=("block_hash", "log_index", "removed"),
    merge_key=("transaction_hash", "log_index"),
    cluster_by=("transaction_hash", "log_index", "block_hash"),
    catalogue="event",
    decoded_column="decoded_result",
)
TRACES = Entity(
    "traces",
    identity=("trace_hash", "block_hash"),
    merge_key=("transaction_hash", "trace_hash", "parent_hash", "trace_index"),
    cluster_by=("transaction_hash", "trace_index", "block_hash", "trace_hash"),
    catalogue="method",
    decoded_column="decoded_input",
    has_payload="input != '0x'",
)
ENTITIES = {entity.name: entity for entity in (BLOCKS, TRANSACTIONS, LOGS, TRACES)}


def _passthrough(column: str) -> str:
    return column


# Default type conversions by raw column name, which a layout may override. Other columns pass through unchanged.
_CONVERSIONS = {
    **dict.fromkeys(
        """base_fee_per_gas block_number cumulative_gas_used deposit_nonce difficulty effective_gas_price gas
        gas_limit gas_price gas_used l1_block_number l1_fee l1_gas_price l1_gas_used log_index max_fee_per_gas
        max_priority_fee max_priority_fee_per_gas mint size total_difficulty trace_index type value""".split(),
        quantities.to_double,
    ),
    **dict.fromkeys(
        ("index", "nonce", "queue_index", "transaction_index"), quantities.to_decimal
    ),
    "timestamp": quantities.seconds_to_timestamp,
    "l1_timestamp": quantities.epoch_to_timestamp,
    "l1_fee_scalar": quantities.decimal_text_to_double,
    "is_system_tx": quantities.text_to_boolean,
    "status": "{} = '0x1'".format,
}


def _build_layout(columns: str, **overrides: Callable[[str], str]) -> Layout:
    return {
        name: overrides.get(name) or _CONVERSIONS.get(name, _passthrough)
        for name in columns.split()
    }


# The columns of each decoded table, in storage order.
_BLOCK_COLUMNS = """difficulty extra_data gas_limit gas_used {early_fee} block_hash block_number logs_bloom miner
    mix_hash nonce parent_hash receipts_root sha3_uncles size state_root timestamp total_difficulty
    transactions_root uncles {late_fee}"""


def _build_block_layout(early_fee: str = "", late_fee: str = "") -> Layout:
    return _build_layout(
        _BLOCK_COLUMNS.format(early_fee=early_fee, late_fee=late_fee),
        nonce=quantities.to_double,
    )


_MAIN_TRANSACTION_LAYOUT = _build_layout(
    """block_number block_hash cumulative_gas_used effective_gas_price from_address gas gas_price gas_used
    logs_bloom max_fee_per_gas max_priority_fee_per_gas nonce r s status to_address transaction_hash
    transaction_index type v value access_list input""",
    transaction_index=quantities.to_index_text,
)
_SIDE_TRANSACTION_LAYOUT = _build_layout(
    """block_number block_hash cumulative_gas_used from_address gas gas_price gas_used effective_gas_price
    max_fee_per_gas max_priority_fee_per_gas input logs_bloom nonce r s status type to_address transaction_hash
    transaction_index v value access_list"""
)
_ROLLUP_TRANSACTION_LAYOUT = _build_layout(
    """block_number block_hash cumulative_gas_used from_address gas gas_price gas_used input logs_bloom nonce r s
    status to_address transaction_hash transaction_index v value queue_origin l1_tx_origin l1_block_number
    l1_timestamp index queue_index raw_transaction l1_fee l1_fee_scalar l1_gas_price l1_gas_used"""
)
_TESTNET_TRANSACTION_LAYOUT = _build_layout(
    """block_number block_hash cumulative_gas_used from_address gas gas_price gas_used effective_gas_price
    max_fee_per_gas max_priority_fee input logs_bloom nonce r s status mint is_system_tx type to_address source_hash
    transaction_hash transaction_index v value queue_origin l1_tx_origin l1_block_number l1_timestamp index
    queue_index raw_transaction l1_fee l1_fee_scalar l1_gas_price l1_gas_used access_list deposit_nonce"""
)
_LOG_LAYOUT = _build_layout(
    "address block_hash block_number data log_index topics transaction_hash transaction_index removed",
    transaction_index=quantities.to_double,
)
_TRACE_LAYOUT = _build_layout(
    """block_hash block_number error from_address gas gas_used trace_index input output parent_hash revert_reason
    to_address trace_hash transaction_hash type value""",
    type=_passthrough,
)


@dataclass(frozen=True, eq=False)
class Model:
    """The decoded table for one entity on one chain."""

    chain: str
    entity: Entity
    source: str
    layout: Layout
    shares_source: bool = False
    """Whether the source contains multiple chains, distinguished by its ``chain`` column."""

    @property
    def name(self) -> str:
        return self.entity.name


MODELS = (
    Model(
        "main", BLOCKS, "raw_blocks", _build_block_layout(late_fee="base_fee_per_gas")
    ),
    Model("main", TRANSACTIONS, "raw_transactions", _MAIN_TRANSACTION_LAYOUT),
    Model("main", LOGS, "raw_logs", _LOG_LAYOUT),
    Model("main", TRACES, "raw_traces", _TRACE_LAYOUT),
    Model(
        "side",
        BLOCKS,
        "other_blocks",
        _build_block_layout(late_fee="base_fee_per_gas"),
        shares_source=True,
    ),
    Model("side", TRANSACTIONS, "side_transactions", _SIDE_TRANSACTION_LAYOUT),
    Model("side", LOGS, "other_logs", _LOG_LAYOUT, shares_source=True),
    Model("side", TRACES, "other_traces", _TRACE_LAYOUT, shares_source=True),
    Model("rollup", BLOCKS, "other_blocks", _build_block_layout(), shares_source=True),
    Model("rollup", TRANSACTIONS, "rollup_transactions", _ROLLUP_TRANSACTION_LAYOUT),
    Model("rollup", LOGS, "other_logs", _LOG_LAYOUT, shares_source=True),
    Model("rollup", TRACES, "other_traces", _TRACE_LAYOUT, shares_source=True),
    Model(
        "testnet",
        BLOCKS,
        "other_blocks",
        _build_block_layout(early_fee="base_fee_per_gas"),
        shares_source=True,
    ),
    Model("testnet", TRANSACTIONS, "testnet_transactions", _TESTNET_TRANSACTION_LAYOUT),
    Model("testnet", LOGS, "other_logs", _LOG_LAYOUT, shares_source=True),
    Model("testnet", TRACES, "other_traces", _TRACE_LAYOUT, shares_source=True),
)
CHAINS = tuple(dict.fromkeys(model.chain for model in MODELS))
SECONDARY_CHAINS = tuple(chain for chain in CHAINS if chain != "main")


def find_model(chain: str, entity: str) -> Model:
    """Return the model for the given chain and entity."""
    for model in MODELS:
        if (model.chain, model.entity.name) == (chain, entity):
            return model
    raise ValueError(
        f"No model {entity!r} on chain {chain!r}; chains are {CHAINS} and models {tuple(ENTITIES)}"
    )


def _build_source_schemas() -> dict[str, dict[str, str]]:
    columns = {
        f"{kind}_fragments": [f"{kind}_id", "hashable_signature", "abi"]
        for kind in ("method", "event")
    }
    for model in MODELS:
        columns.setdefault(model.source, []).extend(
            [*model.layout, "chain"] if model.shares_source else model.layout
        )
    type_overrides = {"removed": "boolean", "arrived_at": "timestamp_ntz"}
    return {
        source: {
            name: type_overrides.get(name, "string")
            for name in [*column_names, "arrived_at"]
        }
        for source, column_names in columns.items()
    }


# The declared columns and types of every raw table.
SOURCE_SCHEMAS = _build_source_schemas()
