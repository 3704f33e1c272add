"""Cheapest edits that make the roles of a conversation alternate, by block lookup.

A good conversation is empty, or pairs of user and assistant after at most one
system message.  Each message is kept, given another role or deleted, and empty
messages are inserted.  The cost from a message to the end depends on which
role may come next (a state), so the future of a conversation is a vector of
four costs.  Up to a constant there are only a few such vectors; a table says
how each changes under every block of ``BLOCK`` messages, so a conversation is
worked off by one lookup a block, from its end.  To list the edits, the blocks
are then opened one by one and the vectors within are filled in from behind.

Of equally cheap lists of edits the first in the alphabet is taken.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK = 4

#: A message's symbol is role * 3 + condition.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, TRUNCATED, USELESS = range(3)
SYMBOLS = 12

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

#: States: nothing yet; after the system message; after a user; after an assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The role that an inserted or changed message gets in each state, and the state after it.
NEXT_ROLE = [USER, USER, ASSISTANT, USER]
NEXT_STATE = [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]
#: Edits that end a conversation in each state.
ENDINGS = ["", INSERT * 2, INSERT, ""]


def _kept(state: int, role: int) -> int | None:
    """The state after a message that keeps its role, if it may."""
    if role == NEXT_ROLE[state]:
        return NEXT_STATE[state]
    return AFTER_SYSTEM if state == START and role == SYSTEM else None


def _choices(state: int, symbol: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, next state) for a message, in alphabetical order."""
    role, condition = divmod(symbol, 3)
    found = [(DELETE_COST + after[state], DELETE, state)]
    if condition != USELESS:
        extra = TRUNCATED_COST * (condition == TRUNCATED)
        if (kept := _kept(state, role)) is not None:
            found.append((extra + after[kept], KEEP, kept))
        found.append((extra + REROLE_COST + after[NEXT_STATE[state]], REROLE, NEXT_STATE[state]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a message from those after it."""
    costs = [min(_choices(state, symbol, after))[0] for state in range(4)]
    for _ in range(3):  # messages may be inserted first
        costs = [min(c, INSERT_COST + costs[NEXT_STATE[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


class EditTables:
    """Normalised cost vectors, their steps and their block steps."""

    def __init__(self) -> None:
        self.vectors = [tuple(INSERT_COST * len(e) for e in ENDINGS)]  # at the end of a conversation
        numbers = {self.vectors[0]: 0}
        steps: list[list[tuple[int, int]]] = []
        for vector in self.vectors:  # grows while new ones are found
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                form = tuple(c - least for c in costs)
                if form not in numbers:
                    numbers[form] = len(self.vectors)
                    self.vectors.append(form)
                row.append((numbers[form], least))
            steps.append(row)
        self.steps = steps
        self._join_blocks(np.array(steps, np.int32))
        self.edits = [[[self._edit(v, symbol, state) for state in range(4)] for symbol in range(SYMBOLS)]
                      for v in range(len(self.vectors))]

    def _join_blocks(self, steps: np.ndarray) -> None:
        """``after[v, block]`` and ``cost[v, block]`` for blocks read as numbers to
        the base SYMBOLS, the first message in the highest digit."""
        after, cost = steps[:, :, 0], steps[:, :, 1]
        for _ in range(BLOCK - 1):
            # One more message in front of what is joined already.
            cost = (cost[:, None, :] + steps[after, :, 1].transpose(0, 2, 1)).reshape(len(steps), -1)
            after = steps[after, :, 0].transpose(0, 2, 1).reshape(len(steps), -1)
        self.after, self.cost = after, cost

    def _edit(self, vector: int, symbol: int, state: int) -> tuple[str, int]:
        """The first cheapest edits up to and with a message, and the state then."""
        after = self.vectors[vector]
        before = _before(symbol, after)
        done = ""
        while True:
            cheapest = [(e, s) for cost, e, s in _choices(state, symbol, after) if cost == before[state]]
            if before[state] == INSERT_COST + before[NEXT_STATE[state]]:
                cheapest.append((INSERT, NEXT_STATE[state]))
            edit, state = min(cheapest)
            done += edit
            if edit != INSERT:
                return done, state


@lru_cache(maxsize=1)
def edit_tables() -> EditTables:
    return EditTables()


def cheapest_edits(symbols: np.ndarray) -> tuple[int, list[str], list[int]]:
    """The least cost for a conversation, the edits up to each message (those
    that follow the last one are the last entry) and the state before each."""
    tables = edit_tables()
    odd = len(symbols) % BLOCK  # single messages at the start
    digits = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    blocks = (symbols[odd:].reshape(-1, BLOCK).astype(np.int64) @ digits).tolist()
    vector, total, ends = 0, 0, []
    for block in reversed(blocks):
        ends.append(vector)
        total += int(tables.cost[vector, block])
        vector = int(tables.after[vector, block])
    symbols = symbols.tolist()
    parts = [(symbols[odd + i * BLOCK:odd + (i + 1) * BLOCK], end) for i, end in enumerate(reversed(ends))]
    if odd:
        parts.insert(0, (symbols[:odd], vector))
        for symbol in reversed(symbols[:odd]):
            vector, cost = tables.steps[vector][symbol]
            total += cost
    total += tables.vectors[vector][START]

    edits, states, state = [], [], START
    for part, end in parts:
        inner = [end]
        for symbol in reversed(part[1:]):
            inner.append(tables.steps[inner[-1]][symbol][0])
        for symbol, after in zip(part, reversed(inner)):
            states.append(state)
            edit, state = tables.edits[after][symbol][state]
            edits.append(edit)
    return total, edits + [ENDINGS[state]], states + [state]
