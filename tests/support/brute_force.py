"""Row-by-row Python reference implementation for building and updating the decoded tables."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet

from tests.support import plain_abi

PREVIOUS_RUN = datetime(2024, 2, 12)
SECONDARY_CHAINS = ("side", "rollup", "testnet")
MERGE_KEYS = {
    "blocks": ["block_hash"],
    "transactions": ["transaction_hash"],
    "logs": ["transaction_hash", "log_index"],
    "traces": ["transaction_hash", "trace_hash", "parent_hash", "trace_index"],
}
_DOUBLE_COLUMNS = """base_fee_per_gas block_number cumulative_gas_used deposit_nonce difficulty effective_gas_price gas
    gas_limit gas_price gas_used l1_block_number l1_fee l1_gas_price l1_gas_used log_index max_fee_per_gas
    max_priority_fee max_priority_fee_per_gas mint nonce size total_difficulty trace_index transaction_index
    value""".split()


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return dict(groups)


def distinct(rows: Iterable[dict]) -> list[dict]:
    return list({tuple(row.values()): row for row in rows}.values())


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def nulls_last(text: str | None) -> tuple:
    return text is None, text or ""


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fragment_id(row: dict) -> str | None:
    return (
        row["input"] and row["input"][:10]
        if "input" in row
        else next(iter(json.loads(row["topics"] or "[]")), None)
    )


def decoded_column(entity: str) -> str:
    return "decoded_result" if entity == "logs" else "decoded_input"


def unretracted_logs(logs: list[dict]) -> list[dict]:
    versions = group_rows(logs, "block_hash", "log_index").values()
    return [rows[0] for rows in versions if not any(row["removed"] for row in rows)]


def latest_transaction_versions(transactions: list[dict]) -> list[dict]:
    versions = group_rows(transactions, "transaction_hash").values()
    return [
        max(
            rows,
            key=lambda row: (
                int(row["block_number"], 16),
                row["arrived_at"],
                row["block_hash"],
            ),
        )
        for rows in versions
    ]


def _quantity_parser(convert: Callable) -> Callable:
    return lambda text: None if text in (None, "", "0x") else convert(int(text, 16))


def _epoch_to_datetime(count: int) -> datetime:
    unit = (
        "seconds"
        if count < 31_536_000_000
        else "milliseconds" if count < 31_536_000_000_000 else "microseconds"
    )
    return datetime(1970, 1, 1) + timedelta(**{unit: count})


def _parse_float(text: str | None) -> float | None:
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _parse_bool(text: str | None) -> bool | None:
    lowered = (text or "").lower()
    return (
        True
        if lowered in "true t yes y on 1".split()
        else False if lowered in "false f no n off 0".split() else None
    )


def _conversions(chain: str, entity: str) -> dict[str, Callable]:
    conversions = dict.fromkeys(
        _DOUBLE_COLUMNS, _quantity_parser(float)
    ) | dict.fromkeys(
        ["timestamp", "l1_timestamp"], _quantity_parser(_epoch_to_datetime)
    )
    if entity == "transactions":
        conversions |= dict.fromkeys(
            ["nonce", "index", "queue_index"], _quantity_parser(Decimal)
        )
        conversions |= {
            "type": _quantity_parser(float),
            "status": bool,
            "l1_fee_scalar": _parse_float,
            "is_system_tx": _parse_bool,
        }
        conversions["transaction_index"] = _quantity_parser(
            str if chain == "main" else Decimal
        )
    return conversions


def drop_fragment_columns(rows: Iterable[dict]) -> list[dict]:
    """Drop the ABI fragment used for decoding from each row to match the job output schema."""
    return [
        {name: value for name, value in row.items() if name != "fragment"}
        for row in rows
    ]


class ReferenceLake:
    """In-memory reference model of a data lake, with each table loaded as a list of dicts."""

    def __init__(self, lake_dir: str):
        self.folder, self._tables = lake_dir, {}

    def table(self, name: str, cutoff: datetime | None = None) -> list[dict]:
        if name not in self._tables:
            self._tables[name] = pyarrow.parquet.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return [
            row
            for row in self._tables[name]
            if cutoff is None or row["arrived_at"] < cutoff
        ]

    def raw(
        self, chain: str, entity: str, cutoff: datetime | None = None
    ) -> list[dict]:
        if chain == "main" or entity == "transactions":
            return self.table(f"{'raw' if chain == 'main' else chain}_{entity}", cutoff)
        return [
            row
            for row in self.table(f"other_{entity}", cutoff)
            if row["chain"] == chain
        ]

    def fragments(
        self, catalogue: str, cutoff: datetime | None = None
    ) -> dict[str, list[dict]]:
        """Return deduplicated ABI fragments grouped by ID, keeping the earliest arrival of each."""
        by_id = defaultdict(list)
        groups = group_rows(
            self.table(f"{catalogue}_fragments", cutoff),
            f"{catalogue}_id",
            "hashable_signature",
            "abi",
        )
        for key, rows in groups.items():
            by_id[key[0]].append(min(rows, key=lambda row: row["arrived_at"]))
        return dict(by_id)

    def readable_abis(self, catalogue: str) -> dict[str, set[str]]:
        return {
            key: {
                row["abi"]
                for row in rows
                if plain_abi.inputs_of(row["abi"]) is not None
            }
            for key, rows in self.fragments(catalogue).items()
        }

    def decode(
        self, entity: str, rows: Iterable[dict], cutoff: datetime | None = None
    ) -> list[dict]:
        fragments = self.fragments("event" if entity == "logs" else "method", cutoff)
        fallback = [{"abi": None}]
        decoded_rows = []
        for row in rows:
            for fragment in fragments.get(fragment_id(row), fallback):
                decoded = plain_abi.decoded_object(fragment["abi"], row)
                signature = (
                    None if fragment["abi"] is None else fragment["hashable_signature"]
                )
                result = {
                    "hashable_signature": signature,
                    decoded_column(entity): decoded,
                    "is_decoded": decoded is not None,
                }
                decoded_rows.append({**row, **result, "fragment": fragment})
        return decoded_rows

    def build(
        self,
        chain: str,
        entity: str,
        raw: list[dict] | None = None,
        fragments_before: datetime | None = None,
    ) -> list[dict]:
        conversions = _conversions(chain, entity)
        excluded_columns = {
            "arrived_at",
            "chain",
            chain == "rollup" and "base_fee_per_gas",
        }
        typed_rows = [
            {
                name: conversions[name](value) if name in conversions else value
                for name, value in row.items()
                if name not in excluded_columns
            }
            for row in (self.raw(chain, entity) if raw is None else raw)
            if row.get("status", "0x1") == "0x1"
        ]
        return (
            typed_rows
            if entity == "blocks"
            else self.decode(entity, distinct(typed_rows), fragments_before)
        )

    def build_as_of(self, chain: str, entity: str, cutoff: datetime) -> list[dict]:
        return self.build(chain, entity, self.raw(chain, entity, cutoff), cutoff)

    def extend(
        self,
        chain: str,
        entity: str,
        target: list[dict],
        cutoff: datetime | None = None,
        raw: list[dict] | None = None,
    ) -> list[dict]:
        watermark = max((row["block_number"] for row in target), default=float("inf"))
        new_rows = self.build(
            chain,
            entity,
            [
                row
                for row in raw or self.raw(chain, entity, cutoff)
                if int(row["block_number"], 16) > watermark
            ],
            cutoff,
        )
        if entity == "blocks":
            return target + new_rows
        target_by_key = group_rows(target, *MERGE_KEYS[entity])
        inserts = [
            row
            for key, rows in group_rows(new_rows, *MERGE_KEYS[entity]).items()
            if key not in target_by_key
            for row in rows
        ]
        return _apply_updates(entity, target, new_rows) + inserts

    def backfill(self, entity: str, target: list[dict]) -> list[dict]:
        retried_rows = self.decode(
            entity,
            [
                row
                for row in target
                if not row["is_decoded"] and row.get("input", "") not in (None, "0x")
            ],
        )
        return _apply_updates(
            entity, target, [row for row in retried_rows if row["is_decoded"]]
        )


def _apply_updates(entity: str, target: list[dict], source: list[dict]) -> list[dict]:
    def priority_key(row: dict) -> tuple:
        fragment_key = nulls_last(row["hashable_signature"]), nulls_last(
            row["fragment"]["abi"]
        )
        return (
            not row["is_decoded"],
            fragment_key,
            row["block_hash"],
            row.get("removed"),
        )

    updates = {
        key: select_columns(
            min(rows, key=priority_key),
            "hashable_signature",
            decoded_column(entity),
            "is_decoded",
        )
        for key, rows in group_rows(source, *MERGE_KEYS[entity]).items()
    }
    return [
        row | updates.get(key, {})
        for key, rows in group_rows(target, *MERGE_KEYS[entity]).items()
        for row in rows
    ]
