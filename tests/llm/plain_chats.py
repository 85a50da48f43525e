"""Unoptimized pure-Python reference implementations of the conversation operators."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")


def group_conversations(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Group rows by conversation id into sorted lists of (turn, role, text)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        for conv_id, turns in conversations.items()
    }


def detect_turn_faults(messages: list[tuple[str, str]]) -> Iterator[str | None]:
    for index, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"


def _get_role_initials(turns: Iterable[tuple[str, str]]) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def find_min_cost_repair(messages: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Find the minimum-cost edit script by trying every edit at every position.

    Each step retains only the cheapest script for each final role.
    """

    def extend_scripts(scripts: Iterable[tuple], options: list[tuple]) -> list[tuple]:
        best = {}
        for cost, audit, turns in scripts:
            for edit_cost, edits, added_turns in options:
                script = cost + edit_cost, audit + edits, turns + added_turns
                initials = _get_role_initials(script[2])
                if any(
                    VALID_ROLE_PATTERN.fullmatch(initials + suffix)
                    for suffix in ("", "a", "ua")
                ):
                    best[initials[-1:]] = min(script, best.get(initials[-1:], script))
        return list(best.values())

    role_sequences = [
        (),
        *((a,) for a in ROLES),
        *((a, b) for a in ROLES for b in ROLES),
    ]
    inserts = [
        (3 * len(roles), "I" * len(roles), tuple((role, "") for role in roles))
        for roles in role_sequences
    ]
    scripts = [(0, "", ())]
    for (role, text), fault in zip(messages, detect_turn_faults(messages)):
        turn_edits = [(4, "D", ())]
        if fault in (None, "truncated"):
            truncation_penalty = 3 * bool(fault)
            turn_edits += [(truncation_penalty, "K", ((role, text),))]
            turn_edits += [
                (3 + truncation_penalty, "R", ((new_role, text),)) for new_role in ROLES
            ]
        options = [
            tuple(a + b for a, b in zip(insert, edit))
            for insert in inserts
            for edit in turn_edits
        ]
        scripts = extend_scripts(scripts, options)
    return min(
        s
        for s in extend_scripts(scripts, inserts)
        if VALID_ROLE_PATTERN.fullmatch(_get_role_initials(s[2]))
    )


def repair_conversation(turns: list[tuple]) -> tuple:
    """Return (gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns)."""
    messages = [turn[1:] for turn in turns]
    turn_numbers = {turn[0] for turn in turns} - {None}
    faults = list(detect_turn_faults(messages))
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise(_get_role_initials(messages))
        ),
        *find_min_cost_repair(messages),
    )


def formatted(turns: list[tuple], template) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted text and its loss spans, built by string concatenation."""
    escape_patterns = (
        *template.controls,
        *(c[0] + template.escape for c in template.controls),
    )

    def escape_text(text: str) -> str:
        escapes = (
            template.escape * text.startswith(escape_patterns, n)
            for n in range(len(text))
        )
        return "".join(map(str.__add__, text, escapes))

    out, spans = "", []
    for _, role, text in turns:
        out += template.turn_start + escape_text(role) + template.role_end
        start = len(out)
        out += escape_text(text) + template.turn_end
        if role in template.learned_roles:
            spans.append(
                (
                    start,
                    len(out) - len(template.turn_end) * (not template.learn_turn_end),
                )
            )
    return out, spans
