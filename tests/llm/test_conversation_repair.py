"""Tests for conversation repair against a brute-force edit search. All turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest

from duebook.llm.conversation_repair import repair_conversations
from duebook.llm.conversations import explode_turns
from duebook.llm.edit_search import AFTER_SYSTEM, AFTER_USER, START, EditSearch
from tests.llm import plain_chats
from tests.support import to_multiset, frozen

COLUMNS = (
    "gaps",
    "blank",
    "duplicate",
    "truncated",
    "illegal",
    "cost",
    "audit",
    "turns",
)


def generate_random_turns(rng, conv_id, count):
    for turn in range(count):
        role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", "", None])
        text = rng.choice(
            [f"Line {turn}."] * 5 + [f"cut {turn}", "Again! ", " \n", None]
        )
        yield conv_id, rng.choice([turn] * 8 + [turn * 2, None]), role, text


def merge_pieces(pieces):
    merged = {}
    for row in pieces.orderBy("piece").collect():
        values, previous = frozen([row[name] for name in COLUMNS]), merged.get(
            row.conv_id
        )
        merged[row.conv_id] = (
            tuple(a + b for a, b in zip(previous, values)) if previous else values
        )
    return merged


def expected(rows):
    return {
        n: plain_chats.repair_conversation(turns)
        for n, turns in plain_chats.group_conversations(rows).items()
    }


def test_edit_search_matches_brute_force_on_all_short_conversations():
    turn_types = list(
        product(("system", "user", "assistant", "tool"), ("{}.", "{}", ""))
    )
    for pattern in (
        pattern for length in range(4) for pattern in product(turn_types, repeat=length)
    ):
        messages = [
            (role, text.format(index)) for index, (role, text) in enumerate(pattern)
        ]
        turns = [
            (role[0], fault)
            for (role, _), fault in zip(
                messages, plain_chats.detect_turn_faults(messages)
            )
        ]
        assert (
            EditSearch(turns).cheapest()
            == plain_chats.find_min_cost_repair(messages)[:2]
        )


def test_edit_search_returns_none_for_unreachable_goal_state():
    assert EditSearch([("s", None)], goal=START).cheapest(AFTER_USER) is None
    assert EditSearch([("u", None)], goal=AFTER_SYSTEM).cheapest(START) is None


def test_repairs_conversation_with_multiple_faults(chats):
    messages = [
        ("user", "Hello?"),
        ("user", "Hello?"),
        ("user", "Hi there"),
        ("user", "Bye."),
    ]
    rows = [(1, turn, *message) for turn, message in zip((0, 0, 1, 4), messages)]
    turns = (("user", "Hello?"), ("assistant", "Bye."))
    assert merge_pieces(repair_conversations(chats(rows))) == {
        1: (2, 0, 1, 1, 3, 11, "KDDR", turns)
    }


@pytest.mark.parametrize("piece_turns", [1, 4, 48])
def test_matches_reference_at_any_piece_size(chats, piece_turns):
    rng = random.Random(piece_turns)
    rows = [
        row
        for n in range(150)
        for row in generate_random_turns(rng, n, rng.randint(1, 12))
    ]
    rows += rng.sample(rows, 60) + [(None, 0, "user", "Nobody's.")]
    assert merge_pieces(repair_conversations(chats(rows), piece_turns)) == expected(
        rows
    )


@pytest.mark.parametrize(("piece_turns", "stretch_pieces"), [(1, 3), (5, 2)])
def test_multilevel_merge_minimizes_cost_and_breaks_ties_by_audit(
    chats, piece_turns, stretch_pieces
):
    rng = random.Random(stretch_pieces)
    rows = [
        row
        for n in range(120)
        for row in generate_random_turns(rng, n, rng.randint(1, 27))
    ]
    # Consecutive turns with the same role have many equal-cost repairs.
    rows += [
        (-n, turn, "user", f"Line {turn}.") for n in range(1, 27) for turn in range(n)
    ]
    assert merge_pieces(
        repair_conversations(chats(rows), piece_turns, stretch_pieces)
    ) == expected(rows)


def test_rejects_stretch_pieces_below_two(chats):
    with pytest.raises(ValueError, match="two pieces"):
        repair_conversations(chats([]), stretch_pieces=1)


def test_splits_skewed_conversation_and_preserves_long_texts(chats):
    rows = [
        *generate_random_turns(random.Random(3), 1, 1500),
        *[(2, 0, "user", "Same.")] * 200,
    ]
    rows += [
        (3, 0, "user", "word " * 400_000 + "end."),
        (3, 2**63 - 1, "assistant", "Yes."),
    ]
    pieces = repair_conversations(chats(rows))
    assert merge_pieces(pieces) == expected(rows)
    assert pieces.filter("conv_id = 1 AND NOT whole").count() == 32


def test_repaired_pieces_explode_to_one_row_per_turn(chats):
    rng = random.Random(4)
    rows = [row for n in range(20) for row in generate_random_turns(rng, n, n)]
    assert to_multiset(
        explode_turns(repair_conversations(chats(rows), 8))
    ) == to_multiset(
        (n, turn, *message)
        for n, repair in expected(rows).items()
        for turn, message in enumerate(repair[-1])
    )


def test_empty_table_returns_no_rows(chats):
    assert repair_conversations(chats([])).collect() == []
