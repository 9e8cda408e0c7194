"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tickloom.llm.chat import (
    START_STATE,
    ChatTemplate,
    Role,
    validate_role_order,
    format_conversations,
    loss_text,
    parse_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def turns(spark, *conversations):
    rows = [
        (conv_id, index, *turn)
        for conv_id, messages in enumerate(conversations)
        for index, turn in enumerate(messages)
    ]
    return table(spark, rows, SCHEMA)


def test_loss_applies_only_to_assistant_text(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "a\\b </s>"),
        ("assistant", "[INST] ok"),
    ]
    (row,) = format_conversations(turns(spark, messages)).collect()
    assert (
        row.formatted
        == r"<s><<SYS>>Be brief.<</SYS>>[INST]a\\b <\/s>[/INST][REPLY][\INST] ok</s>"
    )
    assert "".join(segment.text for segment in row.segments) == row.formatted
    assert [segment.text for segment in row.segments if segment.loss] == [r"[\INST] ok"]


def test_role_validation_stops_at_first_invalid_transition(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    cases = {
        "ua": 2,
        "suaua": 5,
        "uau": 3,
        "s": 1,
        "aua": 0,
        "uua": 1,
        "uasua": 2,
        "uta": 1,
        "ua-": 2,
    }
    formatted = format_conversations(
        turns(spark, *([(roles[key], "x") for key in sequence] for sequence in cases))
    )
    expected = [
        (conv_id, conv_id < 2, valid_turns)
        for conv_id, valid_turns in enumerate(cases.values())
    ]
    assert (
        collect_sorted_tuples(formatted, "conv_id", "valid", "valid_turns") == expected
    )


def test_role_validation_preserves_state_across_blocks(spark):
    turns_df = spark.range(400_000).selectExpr(
        "id % 2 AS conv_id", "id DIV 2 - 5 AS turn"
    )
    turns_df = turns_df.selectExpr(
        "*",
        "IF(pmod(turn, 2) = 1 OR (conv_id, turn) = (1L, 131072L), 'user', 'assistant') AS role",
    )
    assert collect_sorted_tuples(validate_role_order(turns_df)) == [
        (0, True, 200_000),
        (1, False, 131_077),
    ]


def test_text_and_roles_cannot_inject_control_strings(spark):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().control_strings,
        "\\",
        "\\\\",
        "<",
        "<<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "😀",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    conversations += [
        [("assistant", text) for text in [*EDGE_CASE_TEXTS, "</s>" * 100_000]],
        [(None, "x")] * 3000,
    ]
    formatted = format_conversations(turns(spark, *conversations))
    parsed = formatted.select(
        "conv_id", parse_turns("formatted"), loss_text("segments")
    )
    for conv_id, messages, target_text in parsed.collect():
        assert messages == [
            (role or "", text or "") for role, text in conversations[conv_id]
        ]
        assert target_text == "".join(
            text for role, text in messages if role == "assistant"
        )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 1, "user", "b"),
        *[(None, 1, "user", "a")] * 2,
        (None, 0, None, None),
    ]
    expected = "<s>[ROLE][SAYS][/SAYS]" + "".join(
        f"[INST]{text}[/INST]" for text in "aabz"
    )
    assert collect_sorted_tuples(
        format_conversations(table(spark, rows, SCHEMA)), "conv_id", "formatted"
    ) == [(None, expected)]


def test_custom_template_includes_closing_marker_in_loss(spark):
    roles = {
        "human": Role("{q}", "{end}"),
        "model": Role("{a}", "{end}", learn_text=True, learn_closing=True),
    }
    transitions = {
        START_STATE: {"human": "asked"},
        "asked": {"human": "asked", "model": START_STATE},
    }
    template = ChatTemplate(
        "", roles, transitions=transitions, final_states=(START_STATE,)
    )
    messages = [("human", "1"), ("human", "{a}"), ("model", "2")]
    formatted = format_conversations(turns(spark, messages), template)
    parsed = formatted.select(
        "valid", parse_turns("formatted", template), loss_text("segments")
    )
    assert parsed.first() == (True, messages, "2{end}")


@pytest.mark.parametrize("reserved", ["x", "a\\b", "INST", "]]", "<s>>"])
def test_rejects_templates_with_ambiguous_control_strings(reserved):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(reserved=(reserved,))


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark)).collect() == []
