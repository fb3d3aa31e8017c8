"""Command-line interface. Run with ``python -m hexloom`` or through ``spark-submit``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

import hexloom
from hexloom.operators.merge import SMALL_FILE_BYTES, compact
from hexloom.plans import repairs
from hexloom.plans.figures import compute_backlog
from hexloom.plans.models import Warehouse
from hexloom.plans.runner import run_models
from hexloom.plans.targets import refresh_drift
from hexloom.plans.user_models import USER_MODELS, load_sql_models
from hexloom.session import DEFAULT_THREADS, build_session
from hexloom.sources.lake import CatalogLake, Lake
from hexloom.sources.landing import RANGE_WIDTH, LandedLake
from hexloom.sources.registry import CHAINS, ENTITIES, MODELS, find_model
from hexloom.sources.settings import Settings
from hexloom.sources.tables import materialize
from hexloom.streaming import decoded, summaries
from hexloom.streaming.chains import DECODED_STREAMS, ChainStreams
from hexloom.streaming.feeds import LiveCatalogLake, LiveLake

JOB_PACKAGES = (
    "activity",
    "audits",
    "calls",
    "learning",
    "markets",
    "networks",
    "parameters",
    "plans",
    "tokens",
)

OTHER_STREAMS = {
    "fragment-backfill": decoded.FragmentBackfill,
    "logs-as-described": decoded.LogsAsDescribed,
    "blocks-by-height": summaries.BlocksByHeight,
    "hourly-events": summaries.HourlyContractEvents,
    "token-balances": summaries.TokenBalances,
}


def find_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Callable]:
    """Return the packages' jobs by name: public functions whose first parameters are ``spark`` and ``data_dir``."""
    imported_packages = (
        importlib.import_module(f"hexloom.{name}") for name in packages
    )
    modules = (
        module
        for pkg in imported_packages
        for module in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _create_warehouse(lake: Lake, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(lake.spark, arguments.out, lake.settings)


def _land(lake: Lake, arguments: argparse.Namespace) -> None:
    models = [
        find_model(chain, entity)
        for chain in arguments.chains
        for entity in arguments.models
    ]
    landed_lake = LandedLake.at(arguments.out, lake, arguments.landed_database)
    landed_models = landed_lake.land(
        arguments.delivery, lake, models, arguments.range_width
    )
    for model in models:
        print(
            f"{model.chain}/{model.name}: {'landed' if model in landed_models else 'landed before'}"
        )


def _run(lake: Lake, arguments: argparse.Namespace) -> int:
    sql_models = (
        load_sql_models(arguments.sql_models, dict(arguments.parameter))
        if arguments.sql_models
        else []
    )
    results = run_models(
        lake,
        _create_warehouse(lake, arguments),
        arguments.chains,
        arguments.models,
        full_refresh=arguments.full_refresh,
        backfill=arguments.backfill,
        load_if_empty=arguments.load_if_empty,
        user_models=[*USER_MODELS, *sql_models],
        threads=arguments.threads,
    )
    for result in results:
        print(f"{result.chain}/{result.model}: {result.status}")
    return int(any(result.error for result in results))


def _check(lake: Lake, arguments: argparse.Namespace) -> None:
    for source in lake.sources(
        model for model in MODELS if model.chain in arguments.chains
    ):
        lake.check([source])
        print(f"{source.name}: ok")


def _add_late_rows(lake: Lake, arguments: argparse.Namespace) -> None:
    added_df = repairs.add_late_rows(
        lake, _create_warehouse(lake, arguments), arguments.chain, arguments.model
    )
    print(f"{added_df.count()} rows added")


def _roll_back(lake: Lake, arguments: argparse.Namespace) -> None:
    deletions_df = repairs.roll_back_replaced_blocks(
        lake, _create_warehouse(lake, arguments), arguments.chain
    )
    deletions_df.groupBy("model").sum("deleted_rows").show()


def _replay_blocks(lake: Lake, arguments: argparse.Namespace) -> None:
    repairs.replay_blocks(
        lake, _create_warehouse(lake, arguments), arguments.chain, arguments.since
    )


def _status(lake: Lake, arguments: argparse.Namespace) -> None:
    compute_backlog(lake, _create_warehouse(lake, arguments), arguments.chain).show()


def _drift(lake: Lake, arguments: argparse.Namespace) -> None:
    drift_df = refresh_drift(
        lake, _create_warehouse(lake, arguments), arguments.chain, arguments.development
    )
    materialize(drift_df, "drift", arguments.development).groupBy(
        "model", "change"
    ).count().show()


def _compact(lake: Lake, arguments: argparse.Namespace) -> None:
    warehouse = _create_warehouse(lake, arguments)
    chain = arguments.chain
    tables = [warehouse.table(find_model(chain, entity)) for entity in ENTITIES]
    for model in load_sql_models(arguments.sql_models) if arguments.sql_models else []:
        if model.chain == chain and model.increment:
            tables.append(
                warehouse.derived_table(chain, model.name, **model.table_options)
            )
    for table in tables:
        compact(table.current(), arguments.small_file_bytes)


def _stream(lake: Lake, arguments: argparse.Namespace) -> None:
    root = f"{arguments.out}/streams"
    feed_cls = LiveCatalogLake if arguments.catalog else LiveLake
    if set(arguments.names) <= set(DECODED_STREAMS):
        job = ChainStreams(lake, root, arguments.chains, arguments.names)
    elif len(arguments.names) == len(arguments.chains) == 1:
        lake = replace(lake, main_chain=arguments.chains[0])
        job = OTHER_STREAMS[arguments.names[0]](
            lake, f"{root}/{lake.main_chain}/{arguments.names[0]}"
        )
    else:
        raise ValueError(
            f"Only {list(DECODED_STREAMS)} can be streamed together or for several chains"
        )
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    job.run(
        feed_cls(
            lake.spark,
            arguments.feed or arguments.data,
            arguments.settings,
            lake.main_chain,
        ),
        **trigger,
    )


def _job(lake: Lake, arguments: argparse.Namespace) -> None:
    job = find_jobs()[arguments.name]
    out_dir = f"{arguments.out}/jobs/{arguments.name}" + (
        "" if arguments.chain == "main" else f"-{arguments.chain}"
    )
    job_kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    )
    materialize(
        job(lake.spark, replace(lake, main_chain=arguments.chain), **job_kwargs),
        "result",
        out_dir,
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("hexloom", description=hexloom.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, has_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--data", required=True, help="the folder of the raw tables"
        )
        subparser.add_argument(
            "--catalog", action="store_true", help="--data names a database instead"
        )
        subparser.add_argument(
            "--settings",
            type=Settings.load,
            default=Settings(),
            help="a TOML file of table names",
        )
        subparser.add_argument(
            "--landed",
            help="read chain tables from this folder of landed ones, not from --data",
        )
        subparser.add_argument(
            "--landed-database",
            help="the database in which landed tables are published",
        )
        if has_output:
            subparser.add_argument(
                "--out", required=True, help="the folder of the stored tables"
            )
        return subparser

    run = add_command("run", _run, "build missing tables and extend existing ones")
    run.add_argument("--chains", nargs="+", choices=CHAINS, default=CHAINS)
    run.add_argument(
        "--models",
        nargs="+",
        help="decoded tables or user models, by default all; +name adds inputs, name+ readers",
    )
    run.add_argument(
        "--sql-models",
        help="a local folder of further user models, as <chain>/<name>.sql",
    )
    run.add_argument(
        "--parameter",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a :NAME of SQL models",
    )
    run.add_argument(
        "--threads",
        type=int,
        default=DEFAULT_THREADS,
        help="how many models run at a time",
    )
    run.add_argument(
        "--load-if-empty",
        action="store_true",
        help="let a stored but empty table take all rows",
    )
    mode_group = run.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild existing tables from all raw rows",
    )
    mode_group.add_argument(
        "--backfill",
        action="store_true",
        help="retry undecoded rows instead of adding new ones",
    )

    land = add_command(
        "land",
        _land,
        "add a delivery of raw rows to tables that are partitioned by height",
    )
    land.add_argument(
        "--delivery", required=True, help="its name; a delivery lands only once"
    )
    land.add_argument("--chains", nargs="+", choices=CHAINS, default=CHAINS)
    land.add_argument(
        "--models", nargs="+", choices=list(ENTITIES), default=list(ENTITIES)
    )
    land.add_argument(
        "--range-width",
        type=int,
        default=RANGE_WIDTH,
        help="the heights in one partition",
    )

    check = add_command(
        "check",
        _check,
        "compare the raw tables with their declared schemas",
        has_output=False,
    )
    check.add_argument("--chains", nargs="+", choices=CHAINS, default=CHAINS)

    late_rows = add_command(
        "add-late-rows",
        _add_late_rows,
        "insert the raw rows that incremental runs passed over",
    )
    late_rows.add_argument("--model", choices=list(ENTITIES), required=True)
    rollback = add_command(
        "roll-back",
        _roll_back,
        "delete the rows of blocks that later arrivals replaced",
    )
    replay = add_command(
        "replay-blocks",
        _replay_blocks,
        "rewrite the stored blocks from a block time on",
    )
    replay.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="a date or time in UTC",
    )
    status = add_command(
        "status",
        _status,
        "show each table's high-water mark and the raw rows that it lacks",
    )
    compaction = add_command(
        "compact", _compact, "rewrite small files as few clustered ones"
    )
    compaction.add_argument(
        "--small-file-bytes",
        type=int,
        default=SMALL_FILE_BYTES,
        help="larger files stay",
    )
    compaction.add_argument(
        "--sql-models",
        help="a local folder of user models; incremental ones are compacted too",
    )
    drift = add_command(
        "drift",
        _drift,
        "rebuild the tables elsewhere and list what a full refresh would change",
    )
    drift.add_argument(
        "--development",
        required=True,
        help="the folder for the rebuilt tables and the list",
    )

    stream = add_command(
        "stream", _stream, "keep tables current from files as they land"
    )
    stream.add_argument("names", nargs="+", choices=[*DECODED_STREAMS, *OTHER_STREAMS])
    stream.add_argument(
        "--chains", "--chain", nargs="+", choices=CHAINS, default=["main"]
    )
    stream.add_argument(
        "--feed", help="the folder that files land in, if it is not --data"
    )
    stream.add_argument(
        "--every",
        help="run for good with a batch this often, such as '1 minute'; else catch up and stop",
    )

    job = add_command("job", _job, "run one job and store its result")
    job.add_argument("name", choices=list(find_jobs()), metavar="name")
    for single_chain_parser in (
        late_rows,
        rollback,
        replay,
        status,
        compaction,
        drift,
        job,
    ):
        single_chain_parser.add_argument("--chain", choices=CHAINS, default="main")
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    lake = (CatalogLake if arguments.catalog else Lake)(
        build_session(), arguments.data, arguments.settings
    )
    if arguments.landed:
        lake = LandedLake.at(arguments.landed, lake, arguments.landed_database)
    return arguments.action(lake, arguments) or 0
