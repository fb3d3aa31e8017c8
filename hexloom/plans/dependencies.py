"""Model selection, validation and dependency ordering."""

from collections import Counter
from collections.abc import Iterator, Sequence
from graphlib import CycleError, TopologicalSorter

from hexloom.plans.user_models import UserModel
from hexloom.sources.registry import ENTITIES, Model, find_model
from hexloom.sources.settings import CATALOGUES, Settings, validate_name

# Source table names that models can reference, mapped to their entity or catalogue.
RAW_TABLES = {f"raw_{entity}": entity for entity in ENTITIES}
FRAGMENT_TABLES = {f"{catalogue}_fragments": catalogue for catalogue in CATALOGUES}

_BUILTIN_TABLES = frozenset([*ENTITIES, *RAW_TABLES, *FRAGMENT_TABLES])


def group_by_dependency_level(models: Sequence[UserModel]) -> Iterator[list[UserModel]]:
    """Yield groups of models in topological order. Models in the same group can run concurrently."""
    by_name = {(model.chain, model.name): model for model in models}
    graph = {
        key: [(model.chain, name) for name in model.reads]
        for key, model in by_name.items()
    }
    sorter = TopologicalSorter(
        {key: filter(by_name.__contains__, deps) for key, deps in graph.items()}
    )
    try:
        sorter.prepare()
    except CycleError as error:
        raise ValueError(
            f"Models read each other in a cycle: {' -> '.join(map('/'.join, error.args[1]))}"
        ) from None
    while ready := sorter.get_ready():
        yield [by_name[key] for key in ready]
        sorter.done(*ready)


def validate_models(models: Sequence[UserModel], settings: Settings) -> None:
    """Raise on name collisions, unknown chains or input tables, invalid storage options, or dependency cycles."""
    name_counts = Counter((model.chain, model.name.lower()) for model in models)
    full_name_counts = Counter(map(str.lower, settings.full_names()))
    for model in models:
        validate_name(model.name)
        name = model.name.lower()
        database = settings.storage(model.chain).models_database
        full_name_counts[full_name := f"{database}.{name}".lower()] += bool(database)
        decoded = {
            settings.table_name(find_model(model.chain, entity)).lower()
            for entity in ENTITIES
        }
        if (
            name in _BUILTIN_TABLES | decoded
            or name_counts[model.chain, name] > 1
            or full_name_counts[full_name] > 1
        ):
            raise ValueError(
                f"The name of model {model.chain}/{model.name} is taken by another table"
            )
        if (
            unknown := set(model.reads)
            - _BUILTIN_TABLES
            - {other.name for other in models if other.chain == model.chain}
        ):
            raise ValueError(
                f"Model {model.chain}/{model.name} reads unknown tables {sorted(unknown)}"
            )
        _validate_storage(model, database)
    next(group_by_dependency_level(models), None)


def _validate_storage(model: UserModel, database: str | None) -> None:
    name = f"{model.chain}/{model.name}"
    options = model.table_options
    if model.increment and model.increment.source not in {
        *ENTITIES,
        *RAW_TABLES,
    }.intersection(model.reads):
        raise ValueError(
            f"The incremental table of model {name} must be a decoded or raw table that it reads"
        )
    if options.get("buckets") and not (options.get("bucket_by") and database):
        raise ValueError(f"To have buckets, model {name} needs a key and a database")


def _find_reachable(names: set[str], edges: Sequence[tuple[str, str]]) -> set[str]:
    while frontier := {target for source, target in edges if source in names} - names:
        names = names | frontier
    return names


def select_models(
    chains: Sequence[str],
    selection: Sequence[str] | None,
    user_models: Sequence[UserModel],
) -> tuple[list[Model], list[UserModel]]:
    """Return the selected decoded tables and user models, or all of them if ``selection`` is None.

    ``+name`` also selects upstream models, and ``name+`` also selects downstream models.
    """
    available = [*ENTITIES, *(model.name for model in user_models)]
    selection = available if selection is None else selection
    requested = {entry.strip("+") for entry in selection}
    if unknown := requested.difference(available):
        raise ValueError(f"Unknown models {sorted(unknown)}; choose from {available}")
    decoded, derived = [], []
    for chain in dict.fromkeys(chains):
        chain_models = [model for model in user_models if model.chain == chain]
        edges = [(model.name, name) for model in chain_models for name in model.reads]
        upstream = _find_reachable(
            {entry.strip("+") for entry in selection if entry[0] == "+"}, edges
        )
        downstream = _find_reachable(
            {entry.strip("+") for entry in selection if entry[-1] == "+"},
            [e[::-1] for e in edges],
        )
        selected = requested | upstream | downstream
        decoded += [find_model(chain, name) for name in ENTITIES if name in selected]
        derived += [model for model in chain_models if model.name in selected]
    return decoded, derived
