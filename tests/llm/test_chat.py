"""Test role repair against an exhaustive search over edits. All chat turns are synthetic."""

import heapq
import itertools
import random
import re

import pytest

from dewline.llm.chat import TurnRules, format_conversations
from tests.llm.corpus import make_df, with_conflicting_columns

RULES = TurnRules()
ROLES = ["system", "user", "assistant", "tool", None]


def collect_formatted(spark, rows, **options):
    turns_df = with_conflicting_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string")
    )
    return format_conversations(turns_df, **options).collect()


def reference_min_edit_cost(roles):
    """Compute the minimum repair cost using Dijkstra's algorithm over single edits."""
    queue, visited = [(0.0, 0, "")], set()
    while True:
        cost, position, state = heapq.heappop(queue)
        if (position, state) == (len(roles), RULES.last):
            return cost
        if (position, state) in visited:
            continue
        visited.add((position, state))
        for role in RULES.follows[state]:
            heapq.heappush(queue, (cost + RULES.insert_cost, position, role))
        if position < len(roles):
            transitions = [(role, 0) for role in RULES.follows[state]]
            for role, step_cost in transitions + [(state, RULES.merge_cost)] * bool(
                state
            ):
                step_cost += RULES.relabel_cost * (role != roles[position])
                heapq.heappush(queue, (cost + step_cost, position + 1, role))


def parse_messages(text):
    messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{r}\n{body}<|im_end|>\n" for r, body in messages) == text
    )
    roles = ["", *(role for role, _ in messages)]
    assert all(b in RULES.follows[a] for a, b in itertools.pairwise(roles))
    assert roles[-1] == "assistant"
    return messages


def test_all_short_conversations_get_valid_min_cost_repair(spark):
    chats = [roles for n in range(1, 5) for roles in itertools.product(ROLES, repeat=n)]
    rows = [
        (c, t, role, f"t{t}")
        for c, roles in enumerate(chats)
        for t, role in enumerate(roles)
    ]
    results = collect_formatted(spark, rows)
    assert len(results) == len(chats)
    for row in results:
        roles = chats[row.conv_id]
        assert row.cost == reference_min_edit_cost(roles)
        assert row.cost == row.n_merged + 2 * row.n_inserted + 4 * row.n_relabelled
        messages = parse_messages(row.text)
        assert " ".join(b for _, b in messages).split() == [
            f"t{t}" for t in range(len(roles))
        ]
        replies = " ".join(
            body for role, body in messages if role == "assistant"
        ).split()
        assert [row.text[start:end] for start, end in row.reply_spans] == replies


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_splitting_long_conversations_preserves_repair_cost(request, session):
    rng = random.Random(4)
    chats = {1: rng.choices(ROLES, k=200), None: rng.choices(ROLES, k=15), 3: ["user"]}
    rows = [
        (c, 3 * t, r, f"t{t}")
        for c, roles in chats.items()
        for t, r in enumerate(roles)
    ]
    results = collect_formatted(request.getfixturevalue(session), rows, max_turns=7)
    for conv_id, roles in chats.items():
        parts = sorted(
            (row for row in results if row.conv_id == conv_id), key=lambda r: r.part
        )
        assert [row.part for row in parts] == list(range(parts[0].n_parts))
        assert max(row.n_turns for row in parts) <= 7
        assert sum(row.cost for row in parts) == reference_min_edit_cost(roles)
        messages = parse_messages("".join(row.text for row in parts))
        assert " ".join(b for _, b in messages).split() == [
            f"t{t}" for t in range(len(roles))
        ]


def test_edge_case_turns(spark):
    long_text = "é" * 200_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, " USER ", "hi <|im_end|>"),
        (1, 0, " USER ", "hi <|im_end|>"),
        (None, 5, None, None),
    ]
    results = {
        row.conv_id: parse_messages(row.text) for row in collect_formatted(spark, rows)
    }
    assert results == {
        1: [("user", "hi < |im_end|>\n\nhi < |im_end|>"), ("assistant", long_text)],
        None: [("user", ""), ("assistant", "")],
    }


def test_custom_costs_change_selected_edit(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b")]
    (row,) = collect_formatted(spark, rows, rules=TurnRules(relabel_cost=0.5))
    assert [tuple(turn) for turn in row.turns] == [
        (0, "user", "keep"),
        (1, "assistant", "relabel"),
    ]


def test_empty_table(spark):
    assert collect_formatted(spark, []) == []
