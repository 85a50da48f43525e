"""Find the minimum-cost edits that make turn roles alternate, using iterative-deepening A*.

Roles are identified by their initials, and a valid conversation matches `(s?(ua)+)?`. A search
state is a turn position and a stage of that pattern. Edits are tried depth first in ASCII order,
under a cost bound that increases until a path fits, so the first path found has minimum cost, with
ties broken by ASCII order. A transposition table caches a cost lower bound for each failed state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf

from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATION_COST = 3

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STAGES = range(4)
# Goal for a search that ends the conversation. Any other goal is the next chunk's entry stage.
END = 4

# A turn's role initial and its fault, if any.
Turn = tuple[str, str | None]

_STAGE_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_MIN_COST_BY_FAULT = {
    None: 0,
    BLANK: EDIT_COSTS[DELETE],
    DUPLICATE: EDIT_COSTS[DELETE],
    TRUNCATED: min(TRUNCATION_COST, EDIT_COSTS[DELETE]),
}


def get_expected_role(stage: int) -> str:
    """Return the role assigned to a turn by an `INSERT` or `REROLE` edit at this stage."""
    return "assistant" if stage == AFTER_USER else "user"


def get_next_stage(stage: int, role: str) -> int:
    """Return the stage after a turn with the given role, which must be valid at this stage."""
    return _STAGE_TRANSITIONS[stage, role[0]]


class EditSearch:
    """Search one chunk of turns for one goal, sharing failed states across entry stages.

    Unless the goal is `END`, insertions after the last turn are left to the next chunk.
    """

    def __init__(self, turns: Sequence[Turn], goal: int = END) -> None:
        self.turns, self.goal = turns, goal
        min_costs = (_MIN_COST_BY_FAULT[fault] for _, fault in reversed(turns))
        self.unavoidable = list(accumulate(min_costs, initial=0))[::-1]
        self.failed: dict[tuple[int, int], float] = {}

    def _estimate(self, position: int, stage: int) -> float:
        """Return a lower bound on the remaining cost. The first two stages cannot be re-entered."""
        if self.goal <= AFTER_SYSTEM and stage > self.goal:
            return inf
        return self.failed.get((position, stage), self.unavoidable[position])

    def _moves(self, position: int, stage: int) -> Iterator[tuple[str, int, int, int]]:
        """Yield each possible edit in ASCII order, with its cost and resulting state."""
        next_stage = get_next_stage(stage, get_expected_role(stage))
        if position == len(self.turns):
            if self.goal == END:
                yield INSERT, EDIT_COSTS[INSERT], position, next_stage
            return
        initial, fault = self.turns[position]
        yield DELETE, EDIT_COSTS[DELETE], position + 1, stage
        yield INSERT, EDIT_COSTS[INSERT], position, next_stage
        if fault not in (BLANK, DUPLICATE):
            penalty = TRUNCATION_COST if fault else 0
            if (stage, initial) in _STAGE_TRANSITIONS:
                yield KEEP, EDIT_COSTS[
                    KEEP
                ] + penalty, position + 1, _STAGE_TRANSITIONS[stage, initial]
            yield REROLE, EDIT_COSTS[REROLE] + penalty, position + 1, next_stage

    def _descend(self, position: int, stage: int, budget: float) -> str | None:
        accepting_stages = (
            (START, AFTER_ASSISTANT) if self.goal == END else (self.goal,)
        )
        if position == len(self.turns) and stage in accepting_stages:
            return ""
        lower_bound = inf
        for edit, cost, *state in self._moves(position, stage):
            if cost + self._estimate(*state) <= budget:
                if (
                    remaining_edits := self._descend(*state, budget - cost)
                ) is not None:
                    return edit + remaining_edits
            lower_bound = min(lower_bound, cost + self._estimate(*state))
        self.failed[position, stage] = lower_bound
        return None

    def cheapest(self, stage: int = START) -> tuple[int, str] | None:
        """Return the minimum cost and edit script from `stage` to the goal; None if unreachable."""
        while (bound := self._estimate(0, stage)) < inf:
            if (edit_script := self._descend(0, stage, bound)) is not None:
                return int(bound), edit_script
        return None
