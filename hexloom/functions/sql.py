"""Helpers for composing SQL expressions."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)


def literal(value: str | datetime) -> str:
    """Format a string or datetime as a SQL literal. Timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime):
        naive_utc = (
            value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        )
        return f"TIMESTAMP_NTZ '{naive_utc.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark SQL has no local variables. Aggregating over an empty array emulates one without copying any data.
    """
    return f"aggregate(array(), {value}, ({name}, nothing) -> {name}, {name} -> {body})"


def without_whole_stage_codegen(value: str) -> str:
    """Wrap ``value`` in a no-op that excludes its projection from whole-stage code generation.

    Whole-stage codegen emits one Java method per stage, which the JVM does not JIT-compile beyond 8 KB. A
    standalone projection is split into smaller methods that do get compiled.
    """
    return let("unchanged", value, "unchanged")


def explode_non_null(value: str) -> str:
    """Build a generator that drops the row if ``value`` is null. A row filter would evaluate it twice."""
    return f"explode(filter(array({value}), kept -> kept IS NOT NULL))"


def json_string(text: str) -> str:
    """Encode text as a quoted and escaped JSON string, preserving nulls."""
    return let(
        "text",
        text,
        "CASE WHEN text IS NOT NULL THEN trim(BOTH '[]' FROM to_json(array(text))) END",
    )


def record(**fields: str) -> str:
    """Build a struct from the given field names and expressions, in order."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``groupBy``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def nulls_last(column: str) -> list[str]:
    """Return struct fields that sort like ``column ASC NULLS LAST``."""
    return [f"{column} IS NULL", column]


def _estimate_value_bytes(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            size_expr = f"octet_length({value})"
        case VariantType():
            size_expr = f"octet_length(to_json({value}))"
        case StructType():
            size_expr = " + ".join(
                _estimate_value_bytes(f"{value}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType():
            size_expr = f"aggregate({value}, 0L, (so_far, item) -> so_far + {_estimate_value_bytes('item', data_type.elementType)})"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            size_expr = _estimate_value_bytes(
                f"map_entries({value})", ArrayType(entry_type)
            )
        case _:
            return "8L"
    return f"(8L + coalesce({size_expr}, 0))"


def estimate_total_bytes(schema: StructType) -> str:
    """Build an aggregate estimating the total in-memory size of rows with this schema, with 32 bytes of overhead per row."""
    return f"coalesce(sum(32L + {' + '.join(_estimate_value_bytes(f'`{field.name}`', field.dataType) for field in schema)}), 0)"
