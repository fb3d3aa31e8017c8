"""Format conversations for fine-tuning using only Spark built-in functions.

A :class:`~hexloom.llm.chat_templates.Template` is compiled into SQL: its state machine becomes a fold
over the roles, which validates their order, and each step emits the turn's segments with their loss flags.

Very long conversations are split into chunks that are formatted in parallel. Each chunk is first reduced to
a mapping from every possible entry state to its exit state. Composing these mappings, a few bytes each,
gives the actual entry state of every chunk (Mytkowicz, Musuvathi and Schulte, 2014).
"""

from collections.abc import Iterable, Mapping
from string import ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hexloom.functions.sql import let, literal, named, record
from hexloom.llm.chat_templates import INSTRUCT, Template
from hexloom.operators.joins import (
    MeasuredFrame,
    broadcast_if_small,
    lookup_join,
    union_all,
)
from hexloom.operators.ordered import with_segment
from hexloom.sources.scratch import Staged, stage

MAX_TURNS_PER_CHUNK = 4096

# States are encoded as single letters so that a conversation's state path is a short byte string.
_START, _REJECTED = "A", "?"


def _escape_regex(text: str) -> str:
    return "".join(
        character if character.isalnum() else f"\\x{{{ord(character):x}}}"
        for character in text
    )


def _regex_alternation(texts: Iterable[str]) -> str:
    return "|".join(
        map(_escape_regex, sorted(set(texts), key=lambda text: (-len(text), text)))
    )


def _map_lookup(key: str, mapping: Mapping[str, str], default: str) -> str:
    entries = ", ".join(f"{literal(name)}, {value}" for name, value in mapping.items())
    return f"coalesce(map({entries})[{key}], {default})" if mapping else default


def escape_text(text: str, template: Template) -> str:
    """Return SQL that doubles backslashes and inserts one after the first character of every control string."""
    escape_pattern = f"(?s)(?={_regex_alternation([*template.controls, '\\'])})."
    return f"regexp_replace({text}, {literal(escape_pattern)}, {literal(r'$0\\')})"


def unescape_text(text: str) -> str:
    """Return SQL that reverses :func:`escape_text`."""
    return f"regexp_replace({text}, {literal(r'(?s)\\(.)')}, '$1')"


def _state_codes(template: Template) -> dict[str, str]:
    return dict(zip(template.states, ascii_uppercase))


def _last_state(path: str) -> str:
    return f"string(substring({path}, -1))"


def _path(template: Template) -> str:
    """Return SQL for the ``entry`` state and the state after each of the ``turns``. Rejection is permanent."""
    codes = _state_codes(template)
    transitions = {
        codes[name] + role: literal(codes[target])
        for name, state in template.states.items()
        for role, target in state.moves.items()
    }
    next_state = _map_lookup(
        f"concat({_last_state('walked')}, turn.role)", transitions, literal(_REJECTED)
    )
    return f"aggregate(turns, binary(entry), (walked, turn) -> concat(walked, binary({next_state})))"


def _render_segments(template: Template) -> str:
    """Return SQL that emits an opening, text and closing segment for each turn along the state ``path``."""
    codes = _state_codes(template)
    fallback_format = template.other
    prefix, suffix = map(literal, fallback_format.opening.split("{role}"))
    fallback_opening = (
        f"concat({prefix}, {escape_text('turn.role', template)}, {suffix})"
    )
    leads = {
        codes[name]: literal(state.lead) for name, state in template.states.items()
    }
    lead = _map_lookup("string(substring(states, i + 1, 1))", leads, "''")

    def lookup_by_role(field: str, render, default: str | None = None) -> str:
        values = {
            role: render(getattr(role_format, field))
            for role, role_format in template.roles.items()
        }
        return _map_lookup(
            "turn.role", values, default or render(getattr(fallback_format, field))
        )

    segments = [
        record(
            text=f"concat({lead}, {lookup_by_role('opening', literal, fallback_opening)})",
            loss="false",
        ),
        record(
            text=escape_text("turn.text", template), loss=lookup_by_role("loss", str)
        ),
        record(
            text=lookup_by_role("closing", literal),
            loss=lookup_by_role("closing_loss", str),
        ),
    ]
    return let(
        "states",
        "path",
        f"flatten(transform(turns, (turn, i) -> array({', '.join(segments)})))",
    )


def _collect_sorted_turns(turns_df: DataFrame, *keys: str) -> DataFrame:
    return turns_df.groupBy(*keys).agg(*named(turns="sort_array(collect_list(turn))"))


def _compute_entry_states(chunked_df: DataFrame, template: Template) -> DataFrame:
    """Return ``first_turn``, the ``entry`` state and the conversation's ``outcome`` per ``conv_id`` and ``segment``."""
    codes = "".join(_state_codes(template).values())
    roles_df = _collect_sorted_turns(
        chunked_df.withColumn("turn", col("turn").dropFields("text")),
        "conv_id",
        "segment",
    )
    exit_states = (
        f"transform(split('{codes}', ''), entry -> {_last_state(_path(template))})"
    )
    summaries_df = roles_df.selectExpr(
        "conv_id", "segment", "size(turns) AS size", f"{exit_states} AS exits"
    ).selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY conv_id ORDER BY segment) - size AS first_turn",
    )
    conversations_df = summaries_df.groupBy("conv_id").agg(
        *named(parts="sort_array(collect_list(struct(segment, first_turn, exits)))")
    )
    next_state = f"coalesce(get(part.exits, instr('{codes}', {_last_state('walked')}) - 1), '{_REJECTED}')"
    state_path = f"aggregate(parts, binary('{_START}'), (walked, part) -> concat(walked, binary({next_state})))"
    entry_struct = record(
        segment="part.segment",
        first_turn="part.first_turn",
        entry="string(substring(route, i + 1, 1))",
        outcome=_last_state("route"),
    )
    return conversations_df.selectExpr(
        "conv_id",
        f"inline({let('route', state_path, f'transform(parts, (part, i) -> {entry_struct})')})",
    )


def _chunk_turns(turns_df: DataFrame, template: Template, part_turns: int) -> DataFrame:
    """Group up to ``part_turns`` sorted ``turns`` per row, with ``whole`` and the :func:`_compute_entry_states` columns."""
    single_chunk_exprs = [
        "*",
        "true AS whole",
        "0L AS first_turn",
        f"'{_START}' AS entry",
        "string(NULL) AS outcome",
    ]
    long_conversations = MeasuredFrame(
        turns_df.groupBy("conv_id")
        .count()
        .filter(f"count > {part_turns}")
        .select("conv_id")
    )
    if not long_conversations.metrics["size"]:
        long_conversations.discard()
        return _collect_sorted_turns(turns_df, "conv_id").selectExpr(
            *single_chunk_exprs
        )

    long_ids_df = broadcast_if_small(long_conversations.rows)
    short_df, long_df = (
        lookup_join(turns_df, long_ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    # A materialized row id distinguishes duplicate turns, so they can also be spread across tasks.
    with Staged(
        long_df.selectExpr("*", "monotonically_increasing_id() AS number")
    ) as numbered:
        chunked_df = stage(
            with_segment(numbered.rows, ["conv_id", "turn", "number"], part_turns).drop(
                "number"
            )
        )
    chunks_df = lookup_join(
        _collect_sorted_turns(chunked_df, "conv_id", "segment"),
        _compute_entry_states(chunked_df, template),
        ["conv_id", "segment"],
    )
    return union_all(
        [
            _collect_sorted_turns(short_df, "conv_id").selectExpr(*single_chunk_exprs),
            chunks_df.selectExpr("*", "false AS whole"),
        ]
    )


def format_conversations(
    df: DataFrame, template: Template = INSTRUCT, part_turns: int = MAX_TURNS_PER_CHUNK
) -> DataFrame:
    """Format the turns (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    Returns ``conv_id``, ``valid`` (whether the state machine accepts the role sequence), ``first_misplaced``
    (the zero-based position of the rejected turn, or null), ``segments`` (``text`` and ``loss``) and
    ``formatted``, their concatenation. Invalid conversations are also formatted; filtering is up to the caller.

    A conversation of up to ``part_turns`` turns yields one row with ``whole`` set, and its text is shuffled once.
    A longer one yields several rows of at most that many turns, which produce the same text when concatenated
    in ``first_turn`` order. Of these, only the row containing the rejected turn has ``first_misplaced`` set.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as repeated turns. Rows with a null id form one conversation. Long texts
    are never split, empty input returns no rows, and other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("A part holds at least one turn")
    turn_struct = record(
        last="turn IS NULL",
        number="turn",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
    )
    chunks_df = _chunk_turns(
        df.selectExpr("conv_id", f"{turn_struct} AS turn"), template, part_turns
    )
    accepting_codes = "".join(
        code
        for name, code in _state_codes(template).items()
        if template.states[name].may_end
    )
    rejected_position = (
        f"first_turn + nullif(instr(string(path), '{_REJECTED}'), 0) - 2"
    )
    rendered_df = chunks_df.selectExpr("*", f"{_path(template)} AS path").selectExpr(
        "conv_id",
        "whole",
        "first_turn",
        f"contains('{accepting_codes}', coalesce(outcome, {_last_state('path')})) AS valid",
        f"IF(entry = '{_REJECTED}', NULL, {rejected_position}) AS first_misplaced",
        f"{_render_segments(template)} AS segments",
    )
    return rendered_df.selectExpr("*", "array_join(segments.text, '') AS formatted")


def conversation_segments(
    df: DataFrame, template: Template = INSTRUCT, part_turns: int = MAX_TURNS_PER_CHUNK
) -> DataFrame:
    """Explode the output of :func:`format_conversations` into one row per segment.

    Returns ``conv_id``, ``position``, ``text``, ``loss`` and ``valid``. Positions are zero-based and span
    the whole conversation, so the result does not depend on ``part_turns``.
    """
    chunks_df = stage(format_conversations(df, template, part_turns).drop("formatted"))
    sizes_df = chunks_df.filter("NOT whole").selectExpr(
        "conv_id", "first_turn", "size(segments) AS size"
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY conv_id ORDER BY first_turn) - size AS earlier"
    )
    with_offsets_df = lookup_join(
        chunks_df,
        sizes_df.selectExpr("*", offset_expr),
        ["conv_id", "first_turn"],
        "left",
    )
    return with_offsets_df.selectExpr(
        "*", "posexplode(segments) AS (place, segment)"
    ).selectExpr(
        "conv_id",
        "coalesce(earlier, 0) + place AS position",
        "segment.text",
        "segment.loss",
        "valid",
    )


def parse_turns(formatted: str, template: Template = INSTRUCT) -> str:
    """Return SQL that parses the turns (``role``, ``text``) using only the formatted text."""
    prefix, suffix = map(_escape_regex, template.other.opening.split("{role}"))
    leads = _regex_alternation(
        ["", *(state.lead for state in template.states.values())]
    )
    roles_by_opening = {
        role_format.opening: literal(role)
        for role, role_format in template.roles.items()
    }
    closings = _regex_alternation(
        role_format.closing
        for role_format in (*template.roles.values(), template.other)
    )
    pattern = literal(
        f"(?s)\\G(?:{leads})(?:{prefix}(.*?){suffix}|({_regex_alternation(roles_by_opening)}))(.*?)(?:{closings})"
    )
    role_name, opening, text = (
        f"regexp_extract(marked, {pattern}, {group})" for group in (1, 2, 3)
    )
    turn_struct = record(
        role=_map_lookup(opening, roles_by_opening, unescape_text(role_name)),
        text=unescape_text(text),
    )
    return f"transform(regexp_extract_all({formatted}, {pattern}, 0), marked -> {turn_struct})"


def extract_loss_text(segments: str) -> str:
    """Return SQL that unescapes and concatenates the text of all segments with ``loss`` set."""
    return f"array_join(transform(filter({segments}, segment -> segment.loss), kept -> {unescape_text('kept.text')}), '')"


def conversation_digests(
    df: DataFrame, template: Template = INSTRUCT, part_turns: int = MAX_TURNS_PER_CHUNK
) -> DataFrame:
    """Format conversations, parse them back and hash the result to verify that nothing was lost or injected.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, both newline-terminated),
    ``loss_chars`` and ``loss_sha256`` (over the text included in the loss), ``formatted_chars`` and ``valid``.
    Chunks are parsed independently, but SHA-256 is sequential, so a conversation's plain text must fit in one task.
    """

    def concat_in_order(column: str) -> str:
        return f"array_join(sort_array(collect_list(struct(first_turn, {column}))).{column}, '')"

    parsed_df = format_conversations(df, template, part_turns).selectExpr(
        "*", f"{parse_turns('formatted', template)} AS turns"
    )
    round_trip_df = parsed_df.selectExpr(
        "*",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS listed",
        f"{extract_loss_text('segments')} AS learned",
        "bigint(length(formatted)) AS formatted_chars",
    )
    agg_exprs = named(
        n_turns="sum(n_turns)",
        listed=concat_in_order("listed"),
        learned=concat_in_order("learned"),
        formatted_chars="sum(formatted_chars)",
    )
    merged_df = (
        round_trip_df.filter("NOT whole").groupBy("conv_id", "valid").agg(*agg_exprs)
    )
    return union_all(
        [round_trip_df.filter("whole").select(merged_df.columns), merged_df]
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(listed, 256) AS turns_sha256",
        "bigint(length(learned)) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "formatted_chars",
        "valid",
    )
