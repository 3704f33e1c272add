"""Cheapest edits of conversations against trying out every list of edits."""

import re
from functools import lru_cache

import numpy as np

from tagstream.llm.turn_edits import SYMBOLS, cheapest_edits, edit_tables

GOOD = re.compile("(s?(ua)+)?")


@lru_cache(maxsize=None)
def tried(symbols):
    """(cost, edits) over every choice with up to two insertions in a place."""
    best = 3 * len(symbols), "D" * len(symbols)
    def go(i, cost, edits, roles, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(symbols) and GOOD.fullmatch(roles):
            best = min(best, (cost, edits))
        if inserted < 2:
            for r in "ua":
                go(i, cost + 2, edits + "I", roles + r, inserted + 1)
        if i < len(symbols):
            role, condition = divmod(symbols[i], 3)
            go(i + 1, cost + 3, edits + "D", roles, 0)
            if condition < 2:
                go(i + 1, cost + condition, edits + "K", roles + "sua-"[role], 0)
                for r in "ua":
                    go(i + 1, cost + condition + 2, edits + "R", roles + r, 0)
    go(0, 0, "", "", 0)
    return best


def test_equals_all_choices():
    rng = np.random.default_rng(3)
    cases = [[a, b] for a in range(SYMBOLS) for b in range(SYMBOLS)] + [[]]
    cases += [rng.integers(0, SYMBOLS, n).tolist() for n in (3, 4) for _ in range(30)]
    for case in cases:
        total, edits, _ = cheapest_edits(np.array(case, np.int64))
        assert (total, "".join(edits)) == tried(tuple(case)), case


def test_blocks_equal_single_steps():
    tables = edit_tables()
    rng = np.random.default_rng(4)
    assert len(tables.vectors) < 100
    for _ in range(200):
        symbols, v = rng.integers(0, SYMBOLS, 4), int(rng.integers(len(tables.vectors)))
        at, cost = v, 0
        for s in reversed(symbols.tolist()):
            at, c = tables.steps[at][s]
            cost += c
        block = int(symbols @ np.array([SYMBOLS ** 3, SYMBOLS ** 2, SYMBOLS, 1]))
        assert (tables.after[v, block], tables.cost[v, block]) == (at, cost)
