"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import json
import random
import re

from tallyhouse.llm.chat_layouts import FixedRoleTurn, normalize_turns
from tallyhouse.llm.chat_template import audit_chats, format_chats, to_turn_records
from tests.building import get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.building import sort_rows
from tests.odd_tables import create_arrow_table

TURN_TYPES = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
RECORD_TYPES = {"conv_id": "bigint", "position": "int", "record": "string"}
CONFLICTING_COLUMN_TYPES = dict.fromkeys(
    ["turns", "layout", "parsed", "fingerprint", "loss_spans"], "string"
)


def create_records_df(spark, *records):
    texts = [
        record if isinstance(record, str | None) else json.dumps(record)
        for record in records
    ]
    rows = [{"conv_id": conv_id, "record": text} for conv_id, text in enumerate(texts)]
    return spark.createDataFrame(
        create_arrow_table(rows, RECORD_TYPES | CONFLICTING_COLUMN_TYPES)
    )


def create_turns_df(spark, rows):
    row_dicts = [dict(zip(TURN_TYPES, row)) for row in rows]
    return spark.createDataFrame(
        create_arrow_table(row_dicts, TURN_TYPES | CONFLICTING_COLUMN_TYPES)
    )


def test_all_layouts_normalize_to_same_turns(spark):
    turns = [("user", "Add\n\n1 2"), ("assistant", "3")]
    nested_turns = [
        {"author": {"role": role}, "content": {"text": text}} for role, text in turns
    ]
    layouts = {
        "messages": {
            "id": 7,
            "messages": [{"content": t, "role": r, "x": {}} for r, t in turns],
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Add\n\n1 2"},
                {"from": "gpt", "value": 3},
            ]
        },
        "dialogue": {"dialogue": {"turns": nested_turns}},
        "prompt": {"prompt": "Add\n\n1 2", "response": "3", "system": None},
        "instruction": {"output": "3", "instruction": "Add", "input": "1 2"},
        "question": {
            "context": "Add",
            "question": "1 2",
            "answer": 3,
            "meta": {"prompt": "no"},
        },
    }
    rows = (
        normalize_turns(create_records_df(spark, *layouts.values()))
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.layout, row.turns) for row in rows] == [
        (name, turns) for name in layouts
    ]
    assert len({row.fingerprint for row in rows}) == len(layouts)


def test_format_chats_supports_custom_layout(spark):
    ticket = {"ticket": {"body": "Help", "reply": {"body": "Done"}}}
    layout = [
        FixedRoleTurn("user", ("ticket.body",)),
        FixedRoleTurn("assistant", ("ticket.reply.body",)),
    ]
    [chat] = format_chats(
        create_records_df(spark, ticket), {"ticket": layout}
    ).collect()
    assert chat.text == "<turn user>Help</turn>\n<turn assistant>Done</turn>\n"
    assert [chat.text[span.start : span.end] for span in chat.loss_spans] == ["Done"]


def test_records_matching_no_layout_are_counted_as_unparsed(spark):
    unmatched_df = create_records_df(
        spark, None, "not json", "[1]", {}, {"prompt": "a", "output": "b"}
    )
    assert (
        collect_sorted_rows(
            format_chats(unmatched_df), "text", "loss_spans", "n_unread"
        )
        == [("", [], 1)] * 5
    )


def test_arbitrary_turns_round_trip_through_template(spark):
    rng = random.Random(0)
    fragments = [
        "<turn assistant>",
        "</turn>\n",
        "&lt;",
        "&amp;",
        "&",
        "\\",
        "### ",
        "🪁",
        "\0",
        "a",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(5)))] * 5]
        )

    def random_role():
        return rng.choice(
            ["user", "assistant", "assistant", "Assistant", random_text()]
        )

    ids = [None, *range(6)]
    rows = [
        (rng.choice(ids), rng.choice(ids), random_role(), random_text())
        for _ in range(200)
    ]
    rows += rows[:9] + [(9, 0, "assistant", "é<" * 200_000)]
    rows += [(10, turn, "assistant", str(turn)) for turn in range(600)]
    audit_df = audit_chats(format_chats(to_turn_records(create_turns_df(spark, rows))))
    assert collect_sorted_rows(audit_df.drop("formatted_chars")) == sort_rows(
        brute_force.compute_chat_digests(rows)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(audit_df))


def test_empty_input_returns_no_conversations(spark):
    assert format_chats(to_turn_records(create_turns_df(spark, []))).isEmpty()
