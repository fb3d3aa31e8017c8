"""User-defined derived tables. Each run overwrites or incrementally updates them after their upstream tables."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, parse_json, try_variant_get, typeof, when

from hexloom import known
from hexloom.functions.registration import register_functions
from hexloom.plans.increments import IncrementalConfig, parse_storage_config
from hexloom.plans.model_tests import ModelTest, parse_tests

# Root folder of the SQL models bundled with the library.
EXAMPLE_MODELS = Path(__file__).parents[1] / "models"


@dataclass(frozen=True)
class UserModel:
    """A table ``name`` on ``chain``, built by applying ``transform`` to the input tables listed in ``reads``.

    An entity name such as ``logs`` refers to its decoded table, and ``raw_logs`` to its source. A model
    may also read ``method_fragments``, ``event_fragments`` and other models on the same chain. New rows replace
    existing ones only if they pass ``tests``. ``layout`` holds the table's storage options.
    If ``increment`` is set, runs after the initial load transform only new blocks and merge the result into the table.
    """

    name: str
    chain: str
    reads: tuple[str, ...]
    transform: Callable[..., DataFrame]
    tests: Sequence[ModelTest] = ()
    layout: Mapping[str, object] = field(default_factory=dict, hash=False)
    increment: IncrementalConfig | None = None

    @property
    def table_options(self) -> dict[str, object]:
        return {**(self.increment.layout if self.increment else {}), **self.layout}


def sql_model(
    name: str, chain: str, query: str, parameters: Mapping[str, object] | None = None
) -> UserModel:
    """Build a model from a Spark SQL query with its input tables in braces, as in ``SELECT * FROM {logs}``.

    Escape literal braces by doubling them. The query may reference ``parameters`` as ``:name`` and call the functions
    in :mod:`hexloom.functions.registration`. SQL comments declare its tests (see :mod:`hexloom.plans.model_tests`)
    and storage configuration (see :mod:`hexloom.plans.increments`).
    """
    input_tables = tuple(
        dict.fromkeys(
            table for _, table, _, _ in Formatter().parse(query) if table is not None
        )
    )
    if not input_tables:
        raise ValueError(f"Model {name} reads no table")

    def transform(*dfs: DataFrame) -> DataFrame:
        spark = dfs[0].sparkSession
        register_functions(spark, only=re.findall(r"\w+", query.lower()))
        return spark.sql(
            query,
            dict(parameters) if parameters else None,
            **dict(zip(input_tables, dfs, strict=True)),
        )

    return UserModel(
        name,
        chain,
        input_tables,
        transform,
        parse_tests(query),
        *parse_storage_config(query),
    )


def load_sql_models(
    folder: str | Path, parameters: Mapping[str, object] | None = None
) -> list[UserModel]:
    """Load models from local files matching ``<folder>/<chain>/<name>.sql``."""
    if not (files := sorted(Path(folder).glob("*/*.sql"))):
        raise ValueError(f"There are no files <chain>/<name>.sql in {folder}")
    return [
        sql_model(file.stem, file.parent.name, file.read_text(), parameters)
        for file in files
    ]


def parameter(decoded_column: str, path: str, data_type: str = "string") -> Column:
    """Extract a value such as ``amount`` or ``path[0]`` from a decoded object as ``data_type``, or null if absent.

    The cast normalizes string values: ``0`` becomes a number and ``True`` a boolean.
    JSON string columns are parsed, while variant columns are used directly.
    """
    decoded_col = col(decoded_column)
    parsed_col = parse_json(decoded_col.cast("string"))
    variant_col = when(
        typeof(decoded_col) == "variant", decoded_col.cast("variant")
    ).otherwise(parsed_col)
    return try_variant_get(variant_col, f"$.{path}", data_type)


def contract_calls(
    transactions: DataFrame,
    contract: str = known.ROUTER,
    signature: str = known.MULTICALL_METHOD,
    above_block: int = 16_000_000,
    limit: int = 100,
) -> DataFrame:
    """Return the first ``limit`` calls to a contract method by transaction hash, including decoding failures."""
    calls_df = transactions.filter(
        (col("block_number") > float(above_block))
        & (col("to_address") == contract)
        & (col("hashable_signature") == signature)
    )
    columns = [
        "block_number",
        "block_hash",
        "transaction_hash",
        "from_address",
        "to_address",
        "value",
        "decoded_input",
    ]
    sort_keys = "transaction_hash", "block_hash", col("decoded_input").cast("string")
    return calls_df.select(*columns).orderBy(*sort_keys).limit(limit)


CONTRACT_CALLS = UserModel("contract_calls", "main", ("transactions",), contract_calls)

DAILY_METHOD_USAGE = sql_model(
    "daily_method_usage",
    "main",
    """
    WITH versions AS (
        SELECT transaction_hash, block_number, block_hash, from_address, call_selector(input) AS selector,
               min(hashable_signature) FILTER (WHERE is_decoded) AS signature, bool_or(is_decoded) AS is_decoded
        FROM {transactions}
        WHERE to_address IS NOT NULL AND length(input) >= 10
        GROUP BY ALL
    ), calls AS (
        SELECT *, row_number() OVER (PARTITION BY transaction_hash ORDER BY block_number DESC, block_hash DESC) AS age
        FROM versions
    )
    SELECT day, selector, min(signature) AS signature, count(*) AS calls, count_if(is_decoded) AS decoded,
           count(DISTINCT from_address) AS senders
    FROM calls JOIN (SELECT DISTINCT block_hash, date(`timestamp`) AS day FROM {blocks}) USING (block_hash)
    WHERE age = 1
    GROUP BY day, selector
    """,
)

LOG_NUMBERS = sql_model(
    "log_numbers",
    "main",
    """
    WITH published AS (
        SELECT DISTINCT block_hash, log_index, address, topics, data FROM {raw_logs} WHERE NOT removed
    ), retracted AS (
        SELECT DISTINCT block_hash, log_index FROM {raw_logs} WHERE removed
    )
    SELECT block_hash, hex_to_long(log_index) AS log_index, address,
           hex_list_to_text(filter(topic_list(coalesce(topics, '')), (topic, place) -> place > 0)) AS topic_numbers,
           hex_list_to_text(data_words(data)) AS word_numbers,
           hex_to_text(data) AS data_number
    FROM published LEFT ANTI JOIN retracted USING (block_hash, log_index)
    """,
)

# Default models for runs that do not specify any.
USER_MODELS = (CONTRACT_CALLS,)
