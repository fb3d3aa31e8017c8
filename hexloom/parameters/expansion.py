"""Explode nested parameters into rows one level at a time, so row size does not grow with the leaf count.

A *cursor* is a row that points to one position (``at``) in a payload. A recursive CTE joins each cursor to the
payload page containing that position and advances it based on the word there: it follows an offset, skips a
length prefix, or emits one cursor per tuple or array element. A cursor with a non-null ``length`` has reached
a leaf. Cursors never carry the payload, so at most the 10,000 elements of one array are held at once.
"""

from pyspark.sql import DataFrame

from hexloom.functions import abi_decoder, abi_types, abi_values
from hexloom.functions.abi_values import AS_COLUMNS, MAX_ARRAY_LENGTH, position
from hexloom.functions.payloads import WORD
from hexloom.functions.sql import let, named, record
from hexloom.operators.joins import MeasuredFrame, broadcast_if_small, lookup_join
from hexloom.sources.scratch import Staged, stage

# Page sizes in hex digits. Using several sizes lets a value be read from a page not much larger than the value.
# Each page also includes the next one, so it fully contains any value up to the page size that starts in it.
_PAGE_SIZES = tuple(256 * 16**exponent for exponent in range(6))

_CURSOR = ("id", "size", "shapes", "path", "type", "origin", "at", "followed", "length")


def _split_into_pages(parameters: DataFrame) -> DataFrame:
    sizes = f"filter(array{_PAGE_SIZES}, span -> span = {_PAGE_SIZES[0]} OR span div 16 < length(whole))"
    page = record(
        span="span", page="page", digits="substr(whole, page * span + 1, 2 * span)"
    )
    pages = f"flatten(transform({sizes}, span -> transform(sequence(0, int(length(whole) div span)), page -> {page})))"
    return parameters.selectExpr(
        "id AS payload_id", f"inline({let('whole', "coalesce(payload, X'')", pages)})"
    )


def _page_join_condition(page_size: str) -> str:
    """Build the condition that joins a cursor to its page. Cursors past the end of a payload match its last page."""
    return f"id = payload_id AND span = {page_size} AND page = least(`at` - 1, size) div {page_size}"


def _cursor_struct(**overrides: str) -> str:
    return record(**{name: overrides.get(name, f"`{name}`") for name in _CURSOR})


def _next_cursors_sql() -> str:
    """Build the SQL that computes a cursor's successors from its page. A failure yields a leaf with a null type."""
    needs_expansion = f"{abi_types.is_text('part')} OR shapes[part] IS NOT NULL"
    child = _cursor_struct(
        shapes="IF(shapes[part] IS NULL, NULL, shapes)",
        path="concat_ws('.', path, string(i))",
        type="part",
        origin="IF(shape.rebases, int(extent.start), origin)",
        at=abi_decoder.PART_HEAD,
        followed="false",
        length=f"IF({needs_expansion}, NULL, {WORD})",
    )
    children = f"transform(sequence(1, int(extent.count)), i -> {let('part', abi_decoder.PART_TYPE, child)})"
    target = _cursor_struct(at=position("origin + 2L * number"), followed="true")
    content = _cursor_struct(
        at=f"`at` + {WORD}",
        length=f"int(least(2L * number, greatest(size - `at` - {WORD - 1}, 0)))",
    )
    next_cursors = f"""CASE WHEN NOT followed AND (shape IS NULL OR shape.indirect) THEN array({target})
                     WHEN shape IS NULL AND number IS NOT NULL THEN array({content})
                     WHEN extent.count >= 1 AND extent.count <= {MAX_ARRAY_LENGTH} THEN {children}
                     WHEN extent.count = 0 THEN NULL
                     ELSE array({_cursor_struct(type="string(NULL)", length="0")}) END"""
    extent = record(
        start=f"`at` + IF(shape.count IS NULL, {WORD}L, 0L)",
        count="coalesce(shape.count, number)",
    )
    number = abi_values.size_at("digits", "`at` - page * span")
    return let(
        "shape",
        "shapes[type]",
        let("number", number, let("extent", extent, next_cursors)),
    )


def _expand_leaves(parameters: DataFrame, pages: DataFrame, depth: int) -> DataFrame:
    """Return the ``id``, ``path`` and ``value`` of every leaf. The value is null if decoding fails."""
    size_cases = " ".join(
        f"WHEN length <= {page_size} THEN {page_size}" for page_size in _PAGE_SIZES[:-1]
    )
    # Each nesting level takes at most two recursion steps, as does a text value below the deepest level.
    raw_leaves = parameters.sparkSession.sql(
        f"""WITH RECURSIVE cursors MAX RECURSION LEVEL {2 * depth + 4} AS (
                SELECT id, coalesce(length(payload), 0) AS size, layout.shapes, string(NULL) AS path,
                       IF(payload IS NULL, NULL, layout.slots[0].type) AS type, layout.slots[0].origin AS origin,
                       layout.slots[0].head AS `at`, false AS followed, IF(payload IS NULL, 0, NULL) AS length
                FROM {{parameters}}
                UNION ALL
                SELECT inline({_next_cursors_sql()})
                FROM cursors JOIN {{pages}} ON {_page_join_condition(str(_PAGE_SIZES[0]))}
                WHERE length IS NULL
            )
            SELECT id, path, type, string(substr(digits, `at` - page * span, length)) AS content
            FROM (SELECT * FROM cursors LIMIT ALL)
                 JOIN {{pages}} ON {_page_join_condition(f"CASE {size_cases} ELSE {_PAGE_SIZES[-1]} END")}
            WHERE length IS NOT NULL""",
        parameters=parameters,
        pages=pages,
    )
    text, word = (
        decode("type", "content", AS_COLUMNS)
        for decode in (abi_values.content_value, abi_values.word_value)
    )
    decoded = raw_leaves.selectExpr(
        "id", "path", f"IF({abi_types.is_text('type')}, {text}, {word}) AS value"
    )
    return decoded.selectExpr(
        "id", "path", f"IF({abi_values.is_decoded('value')}, value, NULL) AS value"
    )


def leaf_rows(parameters: DataFrame) -> DataFrame:
    """Explode tuple and array parameters into one row per ``leaf`` (``path``, ``value``).

    Leaves are decoded from the ``payload`` and ``layout`` columns; all other columns are repeated for each leaf.
    A parameter is ``ok`` only if all its leaves decode under the compatible rules. A parameter that fails to
    decode or has no leaves yields a single row with a null leaf.
    """
    other_cols = [
        name for name in parameters.columns if name not in ("payload", "layout")
    ]
    with_ids = parameters.selectExpr(
        "monotonically_increasing_id() AS id", "payload", "layout", *other_cols
    )
    with Staged(with_ids, depth="coalesce(max(layout.depth), 0)") as staged:
        with MeasuredFrame(_split_into_pages(staged.rows)) as pages:
            leaves = stage(
                _expand_leaves(
                    staged.rows, broadcast_if_small(pages.rows), staged.metrics["depth"]
                )
            )
        statuses = leaves.groupBy("id").agg(
            *named(listed="bool_and(value IS NOT NULL)")
        )
        with_status = MeasuredFrame(
            staged.rows.select("id", *other_cols).join(statuses, "id", "left")
        ).rows
    valid_leaves = lookup_join(
        leaves, broadcast_if_small(with_status.filter("listed")), ["id"]
    )
    return valid_leaves.selectExpr(
        *other_cols, "true AS ok", "struct(path, value) AS leaf"
    ).unionByName(
        with_status.filter("listed IS NOT TRUE").selectExpr(
            *other_cols, "listed IS NULL AS ok"
        ),
        allowMissingColumns=True,
    )
