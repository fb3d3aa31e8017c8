"""Entry point for refreshing any selection of decoded tables and user models."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hexloom.operators import decoding
from hexloom.operators.joins import MeasuredFrame
from hexloom.plans.dependencies import (
    FRAGMENT_TABLES,
    RAW_TABLES,
    validate_models,
    group_by_dependency_level,
    select_models,
)
from hexloom.plans.model_tests import run_tests
from hexloom.plans.models import DecodedTable, Warehouse
from hexloom.plans.user_models import USER_MODELS, UserModel
from hexloom.session import DEFAULT_THREADS, run_concurrently
from hexloom.sources.lake import Lake
from hexloom.sources.registry import CHAINS, ENTITIES, Model, find_model
from hexloom.sources.settings import Source
from hexloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The result of a run for one table: ``built``, ``extended``, ``backfilled``, ``failed`` or ``skipped``."""

    chain: str
    model: str
    status: str
    error: Exception | None = None


def raise_failures(outcomes: Sequence[Outcome]) -> None:
    """Raise the error of the first failed model, if there is one."""
    for outcome in outcomes:
        if outcome.error:
            raise outcome.error


def run_models(
    lake: Lake,
    warehouse: Warehouse,
    chains: Sequence[str] = CHAINS,
    models: Sequence[str] | None = None,
    *,
    full_refresh: bool = False,
    backfill: bool = False,
    load_if_empty: bool = False,
    user_models: Sequence[UserModel] = USER_MODELS,
    threads: int = DEFAULT_THREADS,
    should_stop: Callable[[], bool] = lambda: False,
) -> list[Outcome]:
    """Run the selected models (all by default) concurrently on the given chains.

    ``+name`` also selects upstream models, and ``name+`` downstream ones. All user model dependencies
    and the source schemas are validated before any write. A missing table is built in full, as
    is every table under ``full_refresh``. An existing table is loaded incrementally above its
    high-water mark or, under ``backfill``, has its undecoded rows retried; blocks ignore that flag.
    An existing empty table has no high-water mark, so nothing is loaded unless ``load_if_empty`` is set.

    User models run after their upstream tables. If a model or one of its tests fails, it keeps its existing
    rows and only its downstream models are skipped. An incremental model is built in full if it is empty,
    or if this run built or backfilled a decoded table that it reads. ``should_stop`` is checked before each
    table. To resume a run that was interrupted for any reason, run it again.
    """
    if full_refresh and backfill:
        raise ValueError(
            "A full refresh decodes every row anew and cannot be combined with a backfill"
        )
    validate_models(user_models, warehouse.settings)
    decoded_models, derived_models = select_models(chains, models, user_models)
    lake.check(
        dict.fromkeys(
            [*lake.sources(decoded_models), *_required_sources(lake, derived_models)]
        ),
        threads,
    )

    def get_target_status(model: Model) -> str:
        if full_refresh or not warehouse.table(model).exists():
            return "built"
        return "backfilled" if backfill and model.entity.catalogue else "extended"

    def try_run_model(model: Model | UserModel, action: Callable[..., str]) -> Outcome:
        try:
            return Outcome(
                model.chain, model.name, "skipped" if should_stop() else action(model)
            )
        except Exception as error:
            log.error("Model %s on chain %s failed: %s", model.name, model.chain, error)
            return Outcome(model.chain, model.name, "failed", error)

    goals = {model: get_target_status(model) for model in decoded_models}
    with _fragment_layouts(lake, goals) as layouts:

        def run_decoded_model(model: Model) -> str:
            object_format = warehouse.settings.storage(model.chain).objects
            target = DecodedTable(
                model,
                warehouse.table(model),
                layouts.get(model.entity.catalogue),
                object_format,
            )
            if goals[model] != "built":
                # An earlier run may have stopped between committing a version and publishing it to the catalog.
                target.table.show_in_catalog()
            match goals[model]:
                case "built":
                    target.build(lake.source(model))
                case "extended":
                    target.extend(lake, load_if_empty)
                case "backfilled":
                    target.backfill()
            return goals[model]

        outcomes = run_concurrently(
            lake.spark,
            lambda model: try_run_model(model, run_decoded_model),
            decoded_models,
            threads,
        )

    def run_user_model(model: UserModel) -> str:
        table = warehouse.derived_table(model.chain, model.name, **model.table_options)
        # Point the catalog at the latest committed version, regardless of this run's outcome.
        table.show_in_catalog()
        upstream_outcomes = [
            outcome
            for outcome in outcomes
            if outcome.chain == model.chain and outcome.model in model.reads
        ]
        if any(
            outcome.status in ("failed", "skipped") for outcome in upstream_outcomes
        ):
            return "skipped"
        upstream_rewritten = any(
            outcome.model in ENTITIES and outcome.status != "extended"
            for outcome in upstream_outcomes
        )
        return _store_user_model(
            lake, warehouse, model, table, in_full=full_refresh or upstream_rewritten
        )

    for level_models in group_by_dependency_level(derived_models):
        outcomes += run_concurrently(
            lake.spark,
            lambda model: try_run_model(model, run_user_model),
            level_models,
            threads,
        )
    return outcomes


def _read_table(
    lake: Lake, warehouse: Warehouse, chain: str, name: str, watermark: int | None
) -> DataFrame:
    """Read a model's input table by name. Decoded and raw tables are filtered to rows above ``watermark``, if set."""
    if name in FRAGMENT_TABLES:
        return lake.table(name)
    if name in RAW_TABLES:
        model = find_model(chain, RAW_TABLES[name])
        raw_df = (
            lake.source(model)
            if watermark is None
            else lake.source_above(model, watermark)
        )
        return lake.source(model).limit(0) if raw_df is None else raw_df
    return (
        warehouse.read(chain, name, watermark)
        if name in ENTITIES
        else warehouse.derived_table(chain, name).read()
    )


def _store_user_model(
    lake: Lake, warehouse: Warehouse, model: UserModel, table: Table, in_full: bool
) -> str:
    increment = model.increment
    version = table.current()
    tests = list(model.tests)
    watermark = increment.stored_mark(version) if increment and not in_full else None
    watermarks = {increment.source: watermark} if increment else {}
    df = model.transform(
        *(
            _read_table(lake, warehouse, model.chain, name, watermarks.get(name))
            for name in model.reads
        )
    )
    if increment:
        increment.check_columns(df)
        tests += increment.tests
    if watermark is not None:
        increment.extend(version, df, model.tests)
        return "extended"
    table.replace(
        table.spread(df),
        partial(run_tests, list(dict.fromkeys(tests))) if tests else None,
    )
    return "built"


def _required_sources(lake: Lake, models: Sequence[UserModel]) -> list[Source]:
    dependencies = [(model.chain, name) for model in models for name in model.reads]
    raw_models = [
        find_model(chain, RAW_TABLES[name])
        for chain, name in dependencies
        if name in RAW_TABLES
    ]
    fragment_sources = [
        lake.settings.fragment_source(FRAGMENT_TABLES[name])
        for _, name in dependencies
        if name in FRAGMENT_TABLES
    ]
    return lake.sources(raw_models, with_fragments=False) + fragment_sources


@contextmanager
def _fragment_layouts(
    lake: Lake, goals: Mapping[Model, str]
) -> Iterator[dict[str, DataFrame]]:
    """Yield the required fragment layouts, keyed by catalogue. Layouts used more than once are materialized first."""
    usage_counts = Counter()
    for model, target_status in goals.items():
        if model.entity.catalogue:
            usage_counts[model.entity.catalogue] += (
                2 if target_status == "extended" else 1
            )
    with ExitStack() as stack:

        def load_layouts(name: str) -> DataFrame:
            layouts = decoding.layouts(lake.fragments(name), decoding.CATALOGUES[name])
            return (
                stack.enter_context(MeasuredFrame(layouts)).rows
                if usage_counts[name] > 1
                else layouts
            )

        yield dict(
            zip(
                usage_counts,
                run_concurrently(lake.spark, load_layouts, usage_counts),
                strict=True,
            )
        )
