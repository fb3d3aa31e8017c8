"""Database names, table names and storage options, loaded from a TOML file::

    [fragments]
    database = "abis"
    tables = { method = "methods" }       # defaults to method_fragments and event_fragments

    [chains.side]
    raw_database = "side_raw"
    raw_tables = { logs = "events" }      # defaults to blocks, transactions, logs and traces
    decoded_database = "side_decoded"
    decoded_tables = { logs = "events" }  # defaults to decoded_blocks, etc.
    models_database = "side_marts"        # for user models; defaults to the decoded database
    objects = "variant"                   # store decoded parameters as VARIANT; defaults to "json" (strings)
    buckets = { traces = 1024 }           # bucket counts for published tables, bucketed by merge key

All keys are optional, and names that are not overridden default to those in :mod:`hexloom.sources.registry`.
In a file-based lake, a raw database is a subdirectory. Tables configured with a database are published to it.
"""

import re
import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from pathlib import Path

from hexloom.sources.registry import CHAINS, ENTITIES, SOURCE_SCHEMAS, Model

CATALOGUES = ("method", "event")
OBJECT_FORMS = ("json", "variant")

_NAME_KEYS = (
    "raw_database",
    "raw_tables",
    "decoded_database",
    "decoded_tables",
    "models_database",
)


class SettingsError(ValueError):
    """Raised when the settings contain an unknown key or an invalid value."""


@dataclass(frozen=True)
class Source:
    """A raw table's name, optionally database-qualified, and its declared column names and types."""

    name: str
    columns: Mapping[str, str] = field(hash=False)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


def _validate_keys(section: Mapping, allowed_keys: Collection[str]) -> Mapping:
    if unknown_keys := section.keys() - set(allowed_keys):
        raise SettingsError(
            f"Unknown settings {sorted(unknown_keys)}; expected some of {list(allowed_keys)}"
        )
    return section


def validate_name(name: str) -> None:
    """Raise :class:`SettingsError` unless the name is safe to use unescaped in a catalog or a path."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise SettingsError(
            f"The name {name!r} may hold only letters, digits and underscores"
        )


def _resolve_table_names(
    database: str | None, overrides: Mapping[str, str], defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the resolved names of the tables whose name or database is overridden."""
    for name in [database or "none", *_validate_keys(overrides, defaults).values()]:
        validate_name(name)
    return (
        {key: f"{database}.{name}" for key, name in {**defaults, **overrides}.items()}
        if database
        else dict(overrides)
    )


@dataclass(frozen=True)
class StorageSettings:
    """Storage options for one chain's decoded tables, and the database its user models are published to."""

    models_database: str | None = None
    objects: str = "json"
    buckets: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self):
        validate_name(self.models_database or "none")
        if self.objects not in OBJECT_FORMS:
            raise SettingsError(
                f"Objects are stored as one of {OBJECT_FORMS}, not as {self.objects!r}"
            )
        counts = _validate_keys(
            self.buckets,
            [name for name, entity in ENTITIES.items() if entity.catalogue],
        ).values()
        if not all(isinstance(count, int) and count > 0 for count in counts):
            raise SettingsError("A number of buckets must be a positive integer")


@dataclass(frozen=True)
class Settings:
    """Overrides for fragment table names (by catalogue), chain table names (by chain and entity) and storage."""

    fragments: Mapping[str, str] = field(default_factory=dict)
    raw: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    decoded: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    storages: Mapping[str, StorageSettings] = field(default_factory=dict)

    def __post_init__(self):
        qualified_names = self.full_names()
        if duplicates := {
            name for name in qualified_names if qualified_names.count(name) > 1
        }:
            raise SettingsError(f"Several tables are named {sorted(duplicates)}")

    @classmethod
    def load(cls, path: str | Path) -> "Settings":
        """Load settings from a local TOML file."""
        return cls.of(tomllib.loads(Path(path).read_text()))

    @classmethod
    def for_chain(cls, chain: str, **chain_config) -> "Settings":
        """Build settings from a single chain's config keys."""
        return cls.of({"chains": {chain: chain_config}})

    @classmethod
    def of(cls, config: Mapping) -> "Settings":
        """Validate a parsed TOML document and build settings from it."""
        _validate_keys(config, ["fragments", "chains"])
        fragment_config = _validate_keys(
            config.get("fragments", {}), ["database", "tables"]
        )
        raw = {}
        decoded = {}
        storages = {}
        for chain, chain_config in _validate_keys(
            config.get("chains", {}), CHAINS
        ).items():
            _validate_keys(chain_config, [*_NAME_KEYS, "objects", "buckets"])
            for layer, names, prefix in (
                ("raw", raw, ""),
                ("decoded", decoded, "decoded_"),
            ):
                defaults = {entity: prefix + entity for entity in ENTITIES}
                names[chain] = _resolve_table_names(
                    chain_config.get(f"{layer}_database"),
                    chain_config.get(f"{layer}_tables", {}),
                    defaults,
                )
            if chain_config.get("buckets") and not chain_config.get("decoded_database"):
                raise SettingsError(
                    f"Buckets are recorded in the catalog, so chain {chain} needs a decoded_database"
                )
            database = chain_config.get(
                "models_database", chain_config.get("decoded_database")
            )
            storages[chain] = StorageSettings(
                database,
                chain_config.get("objects", "json"),
                chain_config.get("buckets", {}),
            )
        defaults = {catalogue: f"{catalogue}_fragments" for catalogue in CATALOGUES}
        return cls(
            _resolve_table_names(
                fragment_config.get("database"),
                fragment_config.get("tables", {}),
                defaults,
            ),
            raw,
            decoded,
            storages,
        )

    def full_names(self) -> list[str]:
        """Return all database-qualified raw and decoded table names."""
        table_names = (
            name
            for layer in (self.raw, self.decoded)
            for names in layer.values()
            for name in names.values()
        )
        return [name for name in table_names if "." in name]

    def source(self, model: Model) -> Source:
        """Return a model's raw source table. An explicitly configured table contains only that chain's rows."""
        columns = SOURCE_SCHEMAS[model.source]
        if name := self.raw.get(model.chain, {}).get(model.name):
            return Source(
                name,
                {column: columns[column] for column in [*model.layout, "arrived_at"]},
            )
        return Source(model.source, columns)

    def fragment_source(self, catalogue: str) -> Source:
        """Return the source table for ``method`` or ``event`` ABI fragments."""
        default = f"{catalogue}_fragments"
        return Source(self.fragments.get(catalogue, default), SOURCE_SCHEMAS[default])

    def storage(self, chain: str) -> StorageSettings:
        return self.storages.get(chain, StorageSettings())

    def table_name(self, model: Model) -> str:
        """Return the unqualified name of a model's decoded table."""
        return (
            self.decoded.get(model.chain, {})
            .get(model.name, f"decoded_{model.name}")
            .rpartition(".")[2]
        )

    def published_name(self, model: Model) -> str | None:
        """Return the qualified name of a model's decoded table, or ``None`` if no database is configured."""
        name = self.decoded.get(model.chain, {}).get(model.name, "")
        return name if "." in name else None
