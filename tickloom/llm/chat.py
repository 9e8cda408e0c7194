"""Format conversations as training text with a chat template, and validate role order with a state machine.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    expr,
    flatten,
    isnull,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tickloom.llm.corpus import null_to_empty

START_STATE = "start"

_DEAD_STATE = ""
_TURNS_PER_BLOCK = 65_536
_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A role's opening and closing markers, and whether its text and closing marker count toward the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how conversations are formatted and which role sequences are valid.

    ``transitions`` maps a state and a role to the next state, beginning at ``START_STATE``. A role missing from
    ``roles`` is rendered by name between the first two ``other_role`` markers, so no turn is dropped.
    ``reserved`` lists additional strings that a tokenizer would interpret as control tokens.
    """

    opening: str = "<s>"
    roles: Mapping[str, Role] = field(
        default_factory=lambda: {
            "system": Role("<<SYS>>", "<</SYS>>"),
            "user": Role("[INST]", "[/INST]"),
            "assistant": Role("[REPLY]", "</s>", learn_text=True),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")
    reserved: tuple[str, ...] = ("<unk>",)
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            START_STATE: {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        if len({self.opening, *self.turn_openings}) <= len(self.turn_openings):
            raise ValueError(
                "the conversation and each role need an opening marker of their own"
            )
        if {
            *self.other_role[1:],
            *(role.closing for role in self.roles.values()),
        } & set(self.turn_openings):
            raise ValueError(
                "a marker that opens a turn cannot be used for anything else"
            )
        for control, other in product(self.control_strings, repeat=2):
            if len(control) < 2 or _ESCAPE in control:
                raise ValueError(
                    f"control string {control!r} needs two or more characters, none of them a backslash"
                )
            if (
                control != other
                and control in other
                or any(other.startswith(control[i:]) for i in range(1, len(control)))
            ):
                raise ValueError(
                    f"control strings {control!r} and {other!r} overlap, so a text could forge one"
                )

    @property
    def turn_openings(self) -> list[str]:
        return [self.other_role[0], *(role.opening for role in self.roles.values())]

    @property
    def control_strings(self) -> list[str]:
        closings = (role.closing for role in self.roles.values())
        return sorted(
            {
                self.opening,
                *self.turn_openings,
                *closings,
                *self.other_role,
                *self.reserved,
            }
            - {""}
        )


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add a ``segments`` array of ``(text, loss)`` structs to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Null roles and texts become empty strings, and other columns are dropped. There is no shuffle, so duplicate
    rows, null ids, empty inputs and conversations of any length pass through.
    """
    normalized_df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    return normalized_df.withColumn(
        "segments", _build_segments(col("role"), col("text"), template)
    )


def validate_role_order(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return, per ``conv_id``, whether its role sequence is ``valid`` and how many leading turns were accepted.

    Turns are grouped into blocks by turn number. The state machine evaluates each block from every state, and the
    results are composed in order. This avoids collecting all turns of a very long conversation in one task.
    """
    transitions = _map_literal(
        {
            state: _map_literal(by_role)
            for state, by_role in template.transitions.items()
        }
    )

    def apply_role(acc: Column, role: Column) -> Column:
        return _advance_state(
            acc, try_element_at(try_element_at(transitions, acc["state"]), role), lit(1)
        )

    def apply_block(acc: Column, block: Column) -> Column:
        outcome = try_element_at(
            map_from_arrays(lit(states), block["outcomes"]), acc["state"]
        )
        return _advance_state(acc, outcome["state"], outcome["steps"])

    states = list(template.transitions)
    block_id = expr(f"turn DIV {_TURNS_PER_BLOCK}").alias("block")
    blocks_df = turns_df.groupBy("conv_id", block_id).agg(
        _collect_sorted("turn", null_to_empty("role").alias("role")).alias("turns")
    )
    outcomes = array(
        *(
            aggregate("turns.role", _state_struct(lit(state), lit(0)), apply_role)
            for state in states
        )
    )
    end_state = aggregate(
        _collect_sorted("block", outcomes.alias("outcomes")),
        _state_struct(lit(START_STATE), lit(0)),
        apply_block,
    )
    end_states_df = blocks_df.groupBy("conv_id").agg(end_state.alias("walk"))
    is_valid = col("walk.state").isin(*template.final_states)
    return end_states_df.select(
        "conv_id", is_valid.alias("valid"), col("walk.steps").alias("valid_turns")
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per conversation with its ``segments``, ``formatted`` text and ``validate_role_order`` result.

    Invalid conversations are still formatted in full. Turns are ordered by ``turn`` with nulls last, then by role
    and formatted text. Null roles and texts are treated as empty, duplicate rows are kept, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input yields empty output.

    Each conversation must fit in memory as one value. ``format_turns`` and ``validate_role_order`` have no such limit.
    """
    turn_segments = flatten(_collect_sorted("turn", "role", "segments")["segments"])
    segments = concat(
        array(_segment_struct(lit(template.opening), False)), turn_segments
    )
    conversations_df = (
        format_turns(turns_df, template)
        .groupBy("conv_id")
        .agg(segments.alias("segments"))
    )
    validation_df = validate_role_order(turns_df, template).withColumnRenamed(
        "conv_id", "checked_id"
    )
    joined_df = conversations_df.join(
        validation_df, col("conv_id").eqNullSafe(col("checked_id"))
    )
    formatted = array_join("segments.text", "").alias("formatted")
    return joined_df.select("conv_id", "segments", formatted, "valid", "valid_turns")


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse a formatted conversation back into its exact original ``(role, text)`` pairs."""
    turn_start_pattern = "(?=" + "|".join(map(re.escape, template.turn_openings)) + ")"
    formatted_turns = split(
        substr(formatted, lit(len(template.opening) + 1)), turn_start_pattern
    )
    return transform(formatted_turns, lambda turn: _parse_turn(turn, template))


def loss_text(segments: Column | str) -> Column:
    """Concatenate and unescape the text of all segments that count toward the loss."""
    return unescape(
        array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def escape(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Double each backslash, and break each control string with a backslash after its first character."""
    text = replace(text, lit(_ESCAPE), lit(_ESCAPE * 2))
    for control in template.control_strings:
        text = replace(text, lit(control), lit(control[0] + _ESCAPE + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape``, regardless of the template used."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _collect_sorted(order_col: str, *fields: Column | str) -> Column:
    """Aggregate rows into an array of structs, sorted by ``order_col`` with nulls last and then by ``fields``."""
    return sort_array(
        collect_list(struct(isnull(order_col).alias("unnumbered"), order_col, *fields))
    )


def _state_struct(state: Column, steps: Column) -> Column:
    return struct(state.alias("state"), steps.cast("long").alias("steps"))


def _advance_state(acc: Column, next_state: Column, steps: Column) -> Column:
    """Transition to ``next_state``, or to the dead state, which has no outgoing transitions, if it is null."""
    return _state_struct(
        coalesce(next_state, lit(_DEAD_STATE)),
        acc["steps"] + when(next_state.isNull(), 0).otherwise(steps),
    )


def _map_literal(entries: Mapping[str, Column | str]) -> Column:
    return create_map(*(lit(item) for entry in entries.items() for item in entry))


def _segment_struct(text: Column, loss: Column | bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    def get_role_setting(name: str, default: Column | str | bool) -> Column:
        by_role = _map_literal(
            {
                role_name: getattr(config, name)
                for role_name, config in template.roles.items()
            }
        )
        return coalesce(try_element_at(by_role, role), lit(default))

    name_prefix, name_suffix, closing = template.other_role
    fallback_opening = concat(
        lit(name_prefix), escape(role, template), lit(name_suffix)
    )
    return array(
        _segment_struct(get_role_setting("opening", fallback_opening), False),
        _segment_struct(escape(text, template), get_role_setting("learn_text", False)),
        _segment_struct(
            get_role_setting("closing", closing),
            get_role_setting("learn_closing", False),
        ),
    )


def _parse_turn(formatted_turn: Column, template: ChatTemplate) -> Column:
    def strip_markers(opening: str, closing: str) -> Column:
        return substr(
            formatted_turn,
            lit(len(opening) + 1),
            length(formatted_turn) - len(opening) - len(closing),
        )

    def build_turn(role: Column, text: Column) -> Column:
        return struct(role.alias("role"), unescape(text).alias("text"))

    name_prefix, name_suffix, closing = template.other_role
    name, text = (
        split_part(strip_markers(name_prefix, closing), lit(name_suffix), lit(part))
        for part in (1, 2)
    )
    known_role_cases = (
        when(
            formatted_turn.startswith(config.opening),
            build_turn(lit(role), strip_markers(config.opening, config.closing)),
        )
        for role, config in template.roles.items()
    )
    return coalesce(*known_role_cases, build_turn(unescape(name), text))
