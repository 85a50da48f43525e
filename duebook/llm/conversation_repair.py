"""Repairing the structure of conversations with the cheapest edits, which `edit_search` finds.

A conversation of several pieces is solved exactly too. Each piece is searched from every stage to
every stage, the cheapest chain of these crossings is chosen, and each piece is then repaired
between its two stages. A long chain is itself cut into stretches, each of which is crossed like a
piece, so no task ever sees a whole conversation of unbounded length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
)

from duebook.llm import edit_search as edits
from duebook.llm.conversations import chunk_conversations
from duebook.llm.frames import floor_div
from duebook.plans.joins import join_aggregated
from duebook.plans.lineage import materialize, spread
from duebook.plans.tasks import flat_map, register_pickle_by_value

register_pickle_by_value(__name__)

# A search takes time in the square of its turns, and a level of recursion for each.
MAX_CHUNK_TURNS = 48
MAX_SEGMENT_CHUNKS = 1024

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
_MAX_LONG = 2**63 - 1

_TRANSITIONS_TYPE = "array<struct<entry: tinyint, goal: tinyint, cost: long>>"
_PREVIOUS_TURN_TYPE = "struct<turn: long, initial: string>"
_SUMMARY_SCHEMA = f"last_turn {_PREVIOUS_TURN_TYPE}, crossings {_TRANSITIONS_TYPE}"
_ROUTE_SCHEMA = f"before {_PREVIOUS_TURN_TYPE}, entry int, goal int"
_REPAIRED_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " turns array<struct<role: string, text: string>>"
)


def _diagnose_turns(
    turns: list[dict], seen_before: Sequence[int] | None
) -> tuple[edits.Turn, ...]:
    """`seen_before` has the places of turns whose role and text occur in an earlier piece."""
    said = [(turn["role"], turn["text"]) for turn in turns]
    seen = {said[place] for place in seen_before or ()}
    diagnosed = []
    for role, text in said:
        if not (visible := text.rstrip(_WHITESPACE)):
            fault = edits.BLANK
        elif (role, text) in seen:
            fault = edits.DUPLICATE
        else:
            fault = None if visible.endswith(_SENTENCE_TERMINATORS) else edits.TRUNCATED
        seen.add((role, text))
        diagnosed.append((role[:1], fault))
    return tuple(diagnosed)


def _apply_edits(
    turns: list[dict], audit: str, stage: int
) -> Iterator[tuple[str, str]]:
    remaining = iter(turns)
    for edit in audit:
        turn = {"text": ""} if edit == edits.INSERT else next(remaining)
        if edit != edits.DELETE:
            role = (
                turn["role"] if edit == edits.KEEP else edits.get_expected_role(stage)
            )
            stage = edits.get_next_stage(stage, role)
            yield role, turn["text"]


def _count_sequence_errors(turns: list[dict], before: dict | None) -> tuple[int, int]:
    """The missing turn numbers and the illegal pairs of roles, from the turn `before` on."""
    run = [(before["turn"], before["initial"])] if before else []
    numbers, initials = zip(*run, *((turn["turn"], turn["role"][:1]) for turn in turns))
    known = set(numbers) - {None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return min(gaps, _MAX_LONG), sum(
        pair not in _VALID_ROLE_PAIRS for pair in pairwise(initials)
    )


def _repair_chunk(
    conv_id: object,
    piece: int,
    turns: list[dict],
    seen_before: list[int] | None = None,
    before: dict | None = None,
    entry: int = edits.START,
    goal: int = edits.END,
) -> Iterator[tuple]:
    diagnosed = _diagnose_turns(turns, seen_before)
    cost, audit = edits.EditSearch(diagnosed, goal).cheapest(entry)
    faults = [sum(fault == name for _, fault in diagnosed) for name in edits.FAULTS]
    gaps, illegal = _count_sequence_errors(turns, before)
    yield conv_id, piece, gaps, *faults, illegal, cost, audit, list(
        _apply_edits(turns, audit, entry)
    )


def _compute_chunk_transitions(
    conv_id: object,
    piece: int,
    turns: list[dict],
    seen_before: list[int] | None,
    is_last: bool,
) -> Iterator[tuple]:
    """The cost of each way through a piece, in the ASCII order of their edits."""
    diagnosed = _diagnose_turns(turns, seen_before)
    found = []
    for goal in [edits.END] if is_last else edits.STAGES:
        search = edits.EditSearch(diagnosed, goal)
        for entry in edits.STAGES if piece else [edits.START]:
            if way := search.cheapest(entry):
                found.append((way[1], entry, goal, way[0]))
    last_turn = turns[-1]["turn"], turns[-1]["role"][:1]
    yield conv_id, piece, last_turn, [crossing[1:] for crossing in sorted(found)]


def _find_min_cost_paths(
    pieces: list[dict], goal: int
) -> dict[int, tuple[int, list[int]]]:
    """For each stage that leads to the goal: the cost, and the place of each piece's crossing.

    Of equally cheap crossings, the first is taken.
    """
    to_goal, choices = {goal: 0}, []
    for piece in reversed(pieces):
        costs, chosen = {}, {}
        for place, (entry, left_in, cost) in enumerate(
            map(dict.values, piece["crossings"])
        ):
            if left_in in to_goal and cost + to_goal[left_in] < costs.get(entry, inf):
                costs[entry], chosen[entry] = cost + to_goal[left_in], (place, left_in)
        to_goal = costs
        choices.append(chosen)

    def places(stage: int) -> Iterator[int]:
        for chosen in reversed(choices):
            place, stage = chosen[stage]
            yield place

    return {entry: (cost, list(places(entry))) for entry, cost in to_goal.items()}


def _compute_segment_transitions(
    conv_id: object, stretch: int, pieces: list[dict]
) -> Iterator[tuple]:
    """Like `_crossings`, for several pieces in a row.

    From one stage, no piece's edits are the start of others for it. So chains are in the ASCII
    order of their edits when they are in the order of their places.
    """
    found = [
        (places, entry, goal, cost)
        for goal in {crossing["goal"] for crossing in pieces[-1]["crossings"]}
        for entry, (cost, places) in _find_min_cost_paths(pieces, goal).items()
    ]
    yield conv_id, stretch, pieces[-1]["last_turn"], [
        crossing[1:] for crossing in sorted(found)
    ]


def _trace_segment_route(
    conv_id: object,
    pieces: list[dict],
    before: dict | None = None,
    entry: int = edits.START,
    goal: int = edits.END,
) -> Iterator[tuple]:
    _, places = _find_min_cost_paths(pieces, goal)[entry]
    for piece, place in zip(pieces, places):
        left_in = piece["crossings"][place]["goal"]
        yield conv_id, piece["piece"], before, entry, left_in
        before, entry = piece["last_turn"], left_in


def _plan_routes(
    summaries: DataFrame, key_schema: str, stretch_pieces: int
) -> DataFrame:
    """Each piece's `before`, `entry` and `goal` on the cheapest chain through its conversation."""
    stretch = floor_div(col("piece"), stretch_pieces).alias("stretch")
    in_order = sort_array(collect_list(struct("piece", "last_turn", "crossings")))
    stretches = materialize(
        summaries.groupBy("conv_id", stretch).agg(in_order.alias("pieces"))
    )
    if not stretches.filter("stretch > 0").isEmpty():
        joined = flat_map(
            stretches, _compute_segment_transitions, f"{key_schema}, {_SUMMARY_SCHEMA}"
        )
        outer = _plan_routes(joined, key_schema, stretch_pieces).withColumnRenamed(
            "piece", "stretch"
        )
        stretches = stretches.join(outer, ["conv_id", "stretch"])
    routes = flat_map(
        stretches.drop("stretch"),
        _trace_segment_route,
        f"{key_schema}, {_ROUTE_SCHEMA}",
    )
    return materialize(routes)


def _with_context(parts: DataFrame) -> DataFrame:
    """Add `seen_before` and `is_last`. Texts are compared by SHA-256 and not shuffled for it."""
    said = parts.select(
        "conv_id", "piece", posexplode("turns").alias("place", "said")
    ).select(
        "conv_id",
        "piece",
        "place",
        "said.role",
        unhex(sha2("said.text", 256)).alias("digest"),
    )
    key = ["conv_id", "role", "digest"]
    firsts = said.groupBy(*key).agg(F.min("piece").alias("first_piece"))
    repeats = (
        join_aggregated(said, firsts, key)
        .filter("piece > first_piece")
        .groupBy("conv_id", "piece")
        .agg(collect_list("place").alias("seen_before"))
    )
    ends = parts.groupBy("conv_id").agg(
        F.max("piece").alias("piece"), lit(True).alias("is_last")
    )
    piece = ["conv_id", "piece"]
    return parts.join(repeats, piece, "left").join(ends, piece, "left")


def _repair_chunks(parts: DataFrame, key_schema: str, stretch_pieces: int) -> DataFrame:
    key = ["conv_id", "piece"]
    parts = materialize(spread(_with_context(parts), *key))
    summaries = flat_map(
        parts, _compute_chunk_transitions, f"{key_schema}, {_SUMMARY_SCHEMA}"
    )
    routes = _plan_routes(summaries, key_schema, stretch_pieces)
    return flat_map(
        parts.drop("is_last").join(routes, key),
        _repair_chunk,
        f"{key_schema}, {_REPAIRED_SCHEMA}",
    )


def repair_conversations(
    turns: DataFrame,
    piece_turns: int = MAX_CHUNK_TURNS,
    stretch_pieces: int = MAX_SEGMENT_CHUNKS,
) -> DataFrame:
    """Each piece of each conversation, with its faults counted and its repaired `turns`.

    A repaired conversation is empty, or an optional system turn and then pairs of a user and an
    assistant turn. Roles are told by their initials. A turn's first fault counts: it is `blank`
    (only ASCII white space), a `duplicate` (its role and text came before) or `truncated` (it does
    not end in '.', '!' or '?'). `gaps` counts missing turn numbers, and `illegal` adjacent roles
    that may not follow each other.

    `audit` spells the edits and `cost` is their sum: Keep 0, Rerole 3, Insert an empty turn 3, and
    Delete 4, which blank and duplicate turns need. A truncated turn that stays adds 3. Of equally
    cheap repairs, the one with the ASCII-least audit is made.

    Over the pieces of a conversation, counts and costs add up, and audits and turns follow each
    other. See `conversations.in_pieces` for order, ties, nulls and extra columns; a null text is
    blank. Texts are read whole at any length, and an empty table gives no rows.
    """
    if stretch_pieces < 2:
        raise ValueError("A stretch must join at least two pieces.")
    pieces = chunk_conversations(turns, piece_turns)
    columns = ["conv_id", "piece", "turns"]
    key_schema = pieces.select("conv_id", "piece").schema.toNullable().toDDL()
    whole, parts = (
        pieces.filter(kind).select(*columns) for kind in ("whole", "NOT whole")
    )
    repaired = flat_map(whole, _repair_chunk, f"{key_schema}, {_REPAIRED_SCHEMA}")
    repaired = repaired.withColumn("whole", lit(True))
    if parts.isEmpty():
        return repaired
    parts = _repair_chunks(parts, key_schema, stretch_pieces)
    return repaired.unionByName(parts.withColumn("whole", lit(False)))
