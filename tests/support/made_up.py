"""Builders for small synthetic test data lakes. Hashes and addresses are specified as small integers."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet

from hexloom import known
from hexloom.sources.registry import SOURCE_SCHEMAS
from tests.support.plain_abi import word

EARLY = datetime(2024, 1, 5)
LATE = datetime(2024, 2, 20)
GENESIS = int(datetime(2024, 1, 1, tzinfo=UTC).timestamp())
EVENT_IDS = {
    signature: 0xE0 + index
    for index, signature in enumerate(
        value for name, value in vars(known).items() if name.endswith("_EVENT")
    )
}
_ARROW_TYPES = {
    "string": pyarrow.string(),
    "boolean": pyarrow.bool_(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}


def digest(number: int) -> str:
    return f"0x{word(number)}"


def address(number: int) -> str:
    return f"0x{number:040x}"


def _block_fields(height: int, fork: int) -> dict:
    return {
        "block_hash": digest(height * 16 + fork),
        "block_number": hex(height),
        "arrived_at": EARLY,
    }


def block(height: int, fork: int = 0, parent_fork: int = 0, **columns) -> dict:
    """Build a raw block row timestamped ``height`` hours after the start of 2024."""
    parent = digest((height - 1) * 16 + parent_fork)
    return (
        _block_fields(height, fork)
        | {"parent_hash": parent, "timestamp": hex(GENESIS + 3600 * height)}
        | columns
    )


def transaction(
    number: int, height: int = 1, fork: int = 0, sender: int = 1, to: int = 2, **columns
) -> dict:
    address_fields = {"from_address": address(sender), "to_address": address(to)}
    sequence_fields = {"transaction_index": hex(number), "nonce": hex(number)}
    return (
        _block_fields(height, fork)
        | address_fields
        | sequence_fields
        | {"transaction_hash": digest(number), "status": "0x1", "input": "0x"}
        | columns
    )


def log(
    index: int,
    height: int = 1,
    fork: int = 0,
    topics: tuple[int, ...] | None = (),
    contract: int = 9,
    **columns,
) -> dict:
    topics_json = (
        None
        if topics is None
        else json.dumps([digest(topic) for topic in topics], separators=(",", ":"))
    )
    position_fields = {
        "log_index": hex(index),
        "transaction_hash": digest(index),
        "transaction_index": hex(index),
    }
    return (
        _block_fields(height, fork)
        | position_fields
        | {
            "address": address(contract),
            "topics": topics_json,
            "data": "0x",
            "removed": False,
        }
        | columns
    )


def event(
    signature: str,
    index: int,
    indexed: tuple[int, ...],
    words: tuple[int, ...] = (),
    **columns,
) -> dict:
    return log(
        index,
        **{
            "topics": (EVENT_IDS[signature], *indexed),
            "data": "0x" + "".join(map(word, words)),
            **columns,
        },
    )


def transfer(index: int, sender: int, receiver: int, amount: int, **columns) -> dict:
    return event(known.TRANSFER_EVENT, index, (sender, receiver), (amount,), **columns)


def trace(
    index: int,
    parent: int | None = None,
    of: int = 1,
    height: int = 1,
    fork: int = 0,
    sender: int = 1,
    to: int = 2,
    **columns,
) -> dict:
    """Build a raw trace row for call ``index`` in the transaction numbered ``of``."""
    hash_fields = {
        "trace_hash": digest(of * 10**6 + index),
        "parent_hash": None if parent is None else digest(of * 10**6 + parent),
    }
    address_fields = {"from_address": address(sender), "to_address": address(to)}
    call_fields = {
        "transaction_hash": digest(of),
        "trace_index": hex(index),
        "type": "CALL",
        "input": "0x",
    }
    return (
        _block_fields(height, fork)
        | hash_fields
        | address_fields
        | call_fields
        | columns
    )


def abi(*inputs: str) -> str:
    """Build ABI JSON from inputs like ``"uint256 amount"``, ``"address owner indexed"``, ``"bool done unflagged"``."""
    flags = {"": {"indexed": False}, "indexed": {"indexed": True}, "unflagged": {}}
    entries = [(*spec.split(" "), "", "")[:3] for spec in inputs]
    return json.dumps(
        {
            "inputs": [
                {"name": name, "type": type_text, **flags[flag]}
                for type_text, name, flag in entries
            ]
        }
    )


def method_fragment(
    selector: str,
    signature: str | None,
    abi_json: str | None,
    arrived_at: datetime = EARLY,
) -> dict:
    return {
        "method_id": selector,
        "hashable_signature": signature,
        "abi": abi_json,
        "arrived_at": arrived_at,
    }


def event_fragment(
    event_id: int,
    signature: str | None,
    abi_json: str | None,
    arrived_at: datetime = EARLY,
) -> dict:
    return {
        "event_id": digest(event_id),
        "hashable_signature": signature,
        "abi": abi_json,
        "arrived_at": arrived_at,
    }


KNOWN_EVENTS = [
    event_fragment(event_id, signature, None)
    for signature, event_id in EVENT_IDS.items()
] * 2


def append_raw_file(lake_dir: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a raw table, using an atomic rename so that streams never read a partial file."""
    table_dir = lake_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pyarrow.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in SOURCE_SCHEMAS[name].items()
    )
    target_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    temp_path = table_dir / ".draft"
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(target_path)


def write_lake(lake_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data lake and return its path. All other source tables are created empty."""
    for name in SOURCE_SCHEMAS | tables:
        append_raw_file(lake_dir, name, tables.get(name, []))
    return str(lake_dir)
