"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import random
import re
from itertools import product

from gleanery.llm.chat import ChatTemplate, format_conversations
from gleanery.llm.role_repair import TurnAutomaton
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_as_dicts, create_dataframe

MESSAGES_DDL = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("system", "user", "assistant", "tool")
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
BRACKET_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", joint="+")


def get_role_initials(roles):
    return "".join(role[0] for role in roles)


VALID_ROLE_SEQUENCES = [
    f"{prefix}ua" + "".join(exchanges)
    for prefix in ("", "s")
    for count in range(5)
    for exchanges in product(("ua", "ta"), repeat=count)
]


def brute_force_min_cost(input_roles):
    """Return the minimum repair cost over all valid role sequences and all assignments of messages to turns."""

    def compute_cost(roles, turns):
        if not turns:
            return float("inf") if roles else 0
        relabel_costs = [
            1 if role is None else 3 * (role[0] != turns[0]) for role in roles
        ]
        turn_costs = [
            2,
            *(
                sum(relabel_costs[:consumed]) + consumed - 1
                for consumed in range(1, len(roles) + 1)
            ),
        ]
        return min(
            cost + compute_cost(roles[consumed:], turns[1:])
            for consumed, cost in enumerate(turn_costs)
        )

    return min(
        compute_cost(input_roles, turns)
        for turns in VALID_ROLE_SEQUENCES
        if len(turns) <= 2 * len(input_roles) + 3
    )


def test_repair_produces_valid_sequence_at_minimum_cost():
    rng, automaton = random.Random(0), TurnAutomaton()
    short_sequences = [
        input_roles
        for size in (1, 2, 3)
        for input_roles in product([*ROLES, None], repeat=size)
    ]
    for input_roles in short_sequences + [
        rng.choices([*ROLES, None], k=4) for _ in range(10)
    ]:
        moves, final_move = automaton.repair(input_roles)
        turns = [
            role
            for move in moves
            if not move.merged
            for role in (*move.inserted, move.role)
        ]
        assert VALID_ROLE_PATTERN.fullmatch(
            get_role_initials([*turns, *final_move.inserted])
        )
        assert sum(move.cost for move in (*moves, final_move)) == brute_force_min_cost(
            input_roles
        )


def test_renders_valid_conversation_as_chatml_and_escapes_special_tokens(spark):
    rows = [
        (1, 2, "assistant", "Olá 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi<|im_end|>"),
    ]
    (actual,) = collect_as_dicts(
        format_conversations(create_dataframe(spark, rows, MESSAGES_DDL))
    )
    assert actual["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nOlá 😀<|im_end|>\n"
    )
    assert [
        actual["text"][span["start"] : span["end"]] for span in actual["reply_spans"]
    ] == ["Olá 😀"]
    assert actual["cost"] == 0


def test_handles_each_repair_type_and_edge_case_rows(spark):
    long_text = "long " * 400_000
    rows = [
        *[(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")],
        *[
            (2, 0, "user", "a"),
            (2, 1, "assistant", "b"),
            (2, 2, "system", "c"),
            (2, 3, "assistant", "d"),
        ],
        *[(3, 0, "assistant", "a"), (3, 1, "user", long_text)],
        *[(4, 0, " Human", "a"), (4, 0, " Human", "a"), (4, None, None, None)],
        *[(5, 0, "user", "b"), (5, 0, "user", "a"), (5, 1, "start", "")],
        *[(None, 1, "gpt", "b"), (None, 0, "user", "a")],
    ]
    actual = format_conversations(
        with_conflicting_columns(create_dataframe(spark, rows, MESSAGES_DDL)),
        BRACKET_TEMPLATE,
    )
    assert_same_rows(
        actual.select("conv_id", "text", "n_merged", "n_relabelled", "n_inserted"),
        [
            (1, "[user:a+b][assistant:c]", 1, 0, 0),
            (2, "[user:a][assistant:b][user:c][assistant:d]", 0, 1, 0),
            (3, f"[user:][assistant:a][user:{long_text}][assistant:]", 0, 0, 2),
            (4, "[user:a][assistant:]", 0, 1, 0),
            (5, "[user:a+b][assistant:]", 1, 1, 0),
            (None, "[user:a][assistant:b]", 0, 0, 0),
        ],
    )


def test_splitting_long_conversation_preserves_repair_cost(spark):
    input_roles = random.Random(0).choices([*ROLES, None], [1, 5, 5, 1, 1], k=150)
    rows = [(None, turn, role, f"m{turn}") for turn, role in enumerate(input_roles)]
    messages = create_dataframe(
        spark, [*rows, *rows[::7], (2, 0, "user", "short")], MESSAGES_DDL
    )
    *parts, short_conversation = collect_as_dicts(
        format_conversations(messages, BRACKET_TEMPLATE, part_size=4).orderBy(
            "conv_id", "part"
        )
    )
    moves, final_move = TurnAutomaton().repair(input_roles)
    assert sum(part["cost"] for part in parts) == sum(
        move.cost for move in (*moves, final_move)
    )
    assert [part["n_messages"] for part in parts] == [4] * 37 + [2]
    full_text = "".join(part["text"] for part in parts)
    assert re.fullmatch(r"(\[\w+:(m\d+(\+m\d+)*)?\])+", full_text)
    assert VALID_ROLE_PATTERN.fullmatch(
        get_role_initials(re.findall(r"\[(\w+):", full_text))
    )
    assert re.findall(r"m\d+", full_text) == [row[3] for row in rows]
    assert short_conversation["text"] == "[user:short][assistant:]"


def test_handles_empty_input(spark):
    assert (
        collect_as_dicts(
            format_conversations(create_dataframe(spark, [], MESSAGES_DDL))
        )
        == []
    )
