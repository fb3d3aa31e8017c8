"""All conversations defined in this module are synthetic."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest

from hexloom.llm.chat import (
    conversation_digests,
    conversation_segments,
    format_conversations,
    parse_turns,
)
from hexloom.llm.chat_templates import CHATML, INSTRUCT, RoleFormat, State
from hexloom.llm.jobs import chat_digests, chat_examples, read_table
from hexloom.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import row_counts, get_executed_plan, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}


def conversations(rows: list[tuple]) -> dict[int | None, list[tuple[str, str]]]:
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn is None, turn, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def reference_digests(rows: list[tuple]) -> Counter:
    digests = Counter()
    for conv_id, turns in conversations(rows).items():
        turns_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests[
            conv_id,
            len(turns),
            turns_hash,
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        ] += 1
    return digests


def test_segments_follow_the_template(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", r"a\b</s>"),
        ("user", None),
        ("assistant", "Bye"),
    ]
    result = format_conversations(
        table(spark, [(1, turn, *turns[turn]) for turn in (4, 2, 0, 1, 3)], TURN_SCHEMA)
    )
    assert (
        "Python" not in get_executed_plan(result)
        and "Arrow" not in get_executed_plan(result)
        and get_executed_plan(result).count("Exchange") == 1
    )
    (row,) = result.collect()
    exchanges = r"[INST] Hi [/INST] a\\b<\/s></s><s>[INST]  [/INST] Bye</s>"
    assert row.formatted == f"<s><<SYS>>\nBe brief.\n<</SYS>>\n\n{exchanges}"
    assert [segment.text for segment in row.segments if segment.loss] == [
        r"a\\b<\/s>",
        "Bye",
    ]


def test_state_machine_reports_first_misplaced_turn(spark):
    expected = {
        "u": (True, None),
        "suaua": (True, None),
        "s": (False, None),
        "au": (False, 0),
        "uaa": (False, 2),
    }
    expected |= {"usa": (False, 1), "uatua": (False, 2), "u-": (False, 1)}
    rows = [
        (case, turn, ROLES[role], "x")
        for case, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    result = (
        format_conversations(table(spark, rows, TURN_SCHEMA))
        .orderBy("conv_id")
        .select("valid", "first_misplaced")
    )
    assert list(map(tuple, result.collect())) == list(expected.values())


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(9)
    affixes = [
        affix
        for control in template.controls
        for i in (1, 2, -1)
        for affix in (control[:i], control[i:])
    ]
    fragments = [*template.controls, *affixes, *"\\\\ \n\r$😀", "user", "$1"]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = [*ROLES.values(), "user", "assistant"]
    rows = [
        (rng.randrange(300), turn, rng.choice([*roles, fuzz_text()]), fuzz_text())
        for turn in range(2000)
    ]
    formatted = format_conversations(table(spark, rows, TURN_SCHEMA), template)
    result = formatted.selectExpr(
        "conv_id", "segments", f"{parse_turns('formatted', template)} AS turns"
    ).collect()
    assert {
        row.conv_id: list(map(tuple, row.turns)) for row in result
    } == conversations(rows)
    texts = [segment.text for row in result for segment in row.segments[1::3]]
    assert not any(control in text for text in texts for control in template.controls)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_split_conversations_match_unsplit_output(spark, settings, broadcast_limit):
    orders = {
        1: "s" + "ua" * 40,
        2: "ua" * 20 + "a" + "ua" * 20,
        3: "t" + "ua" * 9,
        4: "uau",
        None: "ua" * 11 + "u",
    }
    rows = [
        (key, turn, ROLES[role], f"</s>{turn}")
        for key, roles in orders.items()
        for turn, role in enumerate(roles)
    ]
    turns = table(spark, rows + [(5, None, "user", "again")] * 90, TURN_SCHEMA)
    unsplit_rows = format_conversations(turns).collect()
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    result = format_conversations(turns, part_turns=7)
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)

    parts = sorted(result.collect(), key=lambda part: part.first_turn)
    assert all(
        len(part.segments) <= 3 * 7 and part.whole == (part.conv_id == 4)
        for part in parts
    )
    for unsplit in unsplit_rows:
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        assert "".join(part.formatted for part in conv_parts) == unsplit.formatted
        assert all(
            part.segments
            == unsplit.segments[3 * part.first_turn :][: len(part.segments)]
            for part in conv_parts
        )
        assert {part.valid for part in conv_parts} == {unsplit.valid}
    misplaced = [
        (part.conv_id, part.first_misplaced)
        for part in parts
        if part.first_misplaced is not None
    ]
    assert sorted(misplaced) == [(2, 40), (3, 0), (5, 1)]


def test_digests_match_reference_on_edge_cases(spark):
    rows = [
        (1, 0, "user", None),
        (1, None, "assistant", "last"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
    ]
    rows += [(None, 0, None, "😀")] * 2 + [(2, 0, "assistant", "</s>\\ long " * 50_000)]
    rows += [
        (3, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(20_000)
    ]
    digests = conversation_digests(table(spark, rows, TURN_SCHEMA))
    assert row_counts(digests.drop("formatted_chars", "valid")) == reference_digests(
        rows
    )
    assert conversation_digests(table(spark, [], TURN_SCHEMA)).collect() == []


def test_job_segments_are_independent_of_part_size(spark, tmp_path):
    rows = [
        (conv_id, turn, ROLES["ua"[turn % 2]], f"t{turn}")
        for conv_id in (1, None)
        for turn in range(8)
    ]
    turns = table(spark, [*rows, (2, 0, "assistant", None)], TURN_SCHEMA)
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    expected = Counter(
        (row.conv_id, position, *segment, row.valid)
        for row in format_conversations(turns).collect()
        for position, segment in enumerate(row.segments)
    )
    assert (
        row_counts(chat_examples(spark, str(tmp_path)))
        == row_counts(conversation_segments(turns, part_turns=3))
        == expected
    )


def test_control_strings_in_extra_turns_round_trip_as_text(spark, data_dir):
    rows = [
        (-7, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(["user", "assistant"])
    ]
    result = chat_digests(
        spark, data_dir, spark.createDataFrame(rows, TURN_SCHEMA)
    ).filter("conv_id = -7")
    assert row_counts(result.drop("formatted_chars", "valid")) == reference_digests(
        rows
    )


def test_digests_match_reference_on_sample_data(spark, data_dir, sample_rows):
    digests = conversation_digests(read_table(spark, data_dir, "conversations")).drop(
        "formatted_chars", "valid"
    )
    assert row_counts(digests) == reference_digests(
        [tuple(row.values()) for row in sample_rows("conversations")]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"states": {"start": State({"user": "nowhere"})}},
        {"roles": {"user": RoleFormat("[INST]", "\n")}},
        {"other": RoleFormat("[ROLE]", "[/ROLE]")},
        {"controls": (*INSTRUCT.controls, "s>>")},
        {"controls": (*INSTRUCT.controls, "#")},
    ],
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
