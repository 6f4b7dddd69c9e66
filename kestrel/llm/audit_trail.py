"""The cheapest edits that turn a row of chat roles into a well-formed dialogue.

A dialogue is well formed if the initials of its roles read ``(s?(ua)+)?``: an
optional system turn, then user and assistant by turns.  Edits are named by their
initials: (K)eep a turn, (R)erole it, (D)elete it, (I)nsert an empty one.

Dynamic programming goes through the turns once and keeps, for each point a
dialogue can be at, the cheapest edits so far and among equals the ASCII-least.
All these lists of edits share their beginnings: each is a node that points to
the edits before its last one, so a turn adds a few nodes and copies nothing.
Nodes with equal edits are one node, found by a rolling hash and verified, and
every node knows its ancestors at distances 1, 2, 4 and so on.  A tie is thus
decided by a search for the longest common beginning in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Sequence

#: Points of a dialogue: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
POINTS = (START, SYSTEM, USER, ASSISTANT)
ENDS = (START, ASSISTANT)
#: Where a kept turn leads from each point, by the initial of its role.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Where the only fitting user or assistant turn leads.
FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Faults of a turn, one character each.
FINE, BLANK, DUPLICATE, TRUNCATED = ".bdt"

_PRIME, _BASE = (1 << 61) - 1, 1_000_003

#: End point to the cost and the edits that lead there.
Plans = dict[int, tuple[int, str]]


class EditLists:
    """Lists of edits that share their beginnings; node 0 is the empty list."""

    def __init__(self) -> None:
        self._last = [""]
        self._depth = [0]
        self._hash = [0]
        self._above: list[list[int]] = [[]]
        self._known: dict[int, int] = {}

    def extend(self, node: int, edit: str) -> int:
        """The node for the edits of ``node`` followed by ``edit``."""
        mark = (self._hash[node] * _BASE + ord(edit)) % _PRIME
        slot = mark
        while (known := self._known.get(slot)) is not None:
            if self._last[known] == edit and self._above[known][0] == node:
                return known
            slot += 1  # other edits with the same hash
        above = [node]
        while len(above) <= len(self._above[above[-1]]):
            above.append(self._above[above[-1]][len(above) - 1])
        self._known[slot] = new = len(self._last)
        self._last.append(edit)
        self._depth.append(self._depth[node] + 1)
        self._hash.append(mark)
        self._above.append(above)
        return new

    def _beginning(self, node: int, depth: int) -> int:
        while (surplus := self._depth[node] - depth) > 0:
            node = self._above[node][surplus.bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether the edits of ``a`` come before those of ``b`` in ASCII order."""
        shorter = self._depth[a] < self._depth[b]
        depth = min(self._depth[a], self._depth[b])
        a, b = self._beginning(a, depth), self._beginning(b, depth)
        if a == b:
            return shorter
        while self._above[a][0] != self._above[b][0]:
            far = max(k for k, (x, y) in enumerate(zip(self._above[a], self._above[b])) if x != y)
            a, b = self._above[a][far], self._above[b][far]
        return self._last[a] < self._last[b]

    def edits(self, node: int) -> str:
        found = []
        while node:
            found.append(self._last[node])
            node = self._above[node][0]
        return "".join(reversed(found))


def cheapest_edits(initials: Sequence[str], faults: Sequence[str], begin: int = START) -> Plans:
    """For each point that a dialogue can be at after these turns, the cheapest
    edits that lead there from the point ``begin``, ties to the ASCII-least."""
    lists = EditLists()

    def offer(best: dict[int, tuple[int, int]], point: int, cost: int, node: int, edit: str) -> None:
        held = best.get(point)
        if held is None or cost <= held[0]:
            new = lists.extend(node, edit)
            if held is None or cost < held[0] or lists.less(new, held[1]):
                best[point] = cost, new

    def insert(best: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        for _ in range(2):  # a user turn, then its answer
            for point, (cost, node) in list(best.items()):
                offer(best, FITTING[point], cost + INSERT_COST, node, "I")
        return best

    best = insert({begin: (0, 0)})
    for initial, fault in zip(initials, faults):
        after: dict[int, tuple[int, int]] = {}
        leads = KEPT.get(initial, {})
        for point, (cost, node) in best.items():
            offer(after, point, cost + DELETE_COST, node, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            if point in leads:
                offer(after, leads[point], cost, node, "K")
            offer(after, FITTING[point], cost + REROLE_COST, node, "R")
        best = insert(after)
    return {point: (cost, lists.edits(node)) for point, (cost, node) in best.items()}


def apply_edits(edits: str, turns: Sequence[tuple[str, str]], begin: int = START) -> list[tuple[str, str]]:
    """The (role, text) turns that ``edits`` make of ``turns``."""
    point, at, repaired = begin, 0, []
    for edit in edits:
        role, text = ("", "") if edit == "I" else turns[at]
        at += edit != "I"
        if edit == "D":
            continue
        if edit == "K":
            point = KEPT[role[:1]][point]
        else:
            point = FITTING[point]
            role = "user" if point == USER else "assistant"
        repaired.append((role, text))
    return repaired
