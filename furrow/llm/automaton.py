"""Regular expressions over bytes, compiled together into one deterministic automaton.

Supports what rules for credentials need: literals, ``\\xHH`` and escaped
punctuation, classes with ranges, groups, ``|``, ``?``, ``*``, ``+`` and ``{m,n}``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

_REPEAT = re.compile(r"\{(\d+)(,?)(\d*)\}")


class _States:
    """A nondeterministic automaton under construction: free moves, and moves on sets of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[np.ndarray, int] | None] = []

    def new(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def closure(self, state: int) -> int:
        """What ``state`` reaches by free moves, itself included, as bits."""
        seen, todo = 1 << state, [state]
        while todo:
            for x in self.free[todo.pop()]:
                if not seen >> x & 1:
                    seen |= 1 << x
                    todo.append(x)
        return seen


class _Parser:
    """Reads an expression into a tree, and adds copies of its parts to the automaton."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.pattern, self.at, self.ignore_case = pattern, 0, ignore_case

    def peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def next(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def either(self):
        choices = [self.sequence()]
        while self.peek() == "|":
            self.next()
            choices.append(self.sequence())
        return ("either", choices) if len(choices) > 1 else choices[0]

    def sequence(self):
        parts = []
        while self.peek() not in ("", "|", ")"):
            part, sign = self.one(), self.peek()
            if sign and sign in "?*+":
                self.next()
                part = ("repeat", part, int(sign == "+"), 1 if sign == "?" else None)
            elif found := _REPEAT.match(self.pattern, self.at):
                self.at = found.end()
                least, comma, most = found.groups()
                part = ("repeat", part, int(least), int(most) if most else None if comma else int(least))
            parts.append(part)
        return ("row", parts)

    def one(self):
        c = self.next()
        if c == "(":
            inner = self.either()
            self.next()
            return inner
        if c == "[":
            allowed = np.zeros(256, bool)
            while self.peek() != "]":
                low = high = self.byte(self.next())
                if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                    self.next()
                    high = self.byte(self.next())
                allowed[low : high + 1] = True
            self.next()
        else:
            allowed = np.zeros(256, bool)
            allowed[self.byte(c)] = True
        if self.ignore_case:
            letters = allowed[65:91] | allowed[97:123]
            allowed[65:91] = allowed[97:123] = letters
        return ("byte", allowed)

    def byte(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self.next()
        if c == "x":
            self.at += 2
            return int(self.pattern[self.at - 2 : self.at], 16)
        return ord(c)


def _build(states: _States, tree, start: int) -> int:
    """Add the states for ``tree`` behind ``start``; returns the state reached after it."""
    kind = tree[0]
    if kind == "byte":
        end = states.new()
        step = states.new()
        states.free[start].append(step)
        states.moves[step] = (tree[1], end)
        return end
    if kind == "row":
        for part in tree[1]:
            start = _build(states, part, start)
        return start
    end = states.new()
    if kind == "either":
        for part in tree[1]:
            states.free[_build(states, part, start)].append(end)
        return end
    _, part, least, most = tree
    for _ in range(least):
        start = _build(states, part, start)
    if most is None:
        loop = states.new()
        states.free[start].append(loop)
        states.free[_build(states, part, loop)].append(loop)
        states.free[loop].append(end)
    else:
        for _ in range(most - least):
            states.free[start].append(end)
            start = _build(states, part, start)
        states.free[start].append(end)
    return end


class Automaton:
    """The smallest deterministic automaton for some expressions.

    ``moves[state, byte]`` is the next state and ``accepts[state]`` a bit for each
    expression that a match ends for.  State 0 is the start.  With ``anywhere``,
    matches may begin at any byte; else only at the first, and ``dead`` is the
    state that no match leaves.
    """

    def __init__(self, patterns: Sequence[tuple[str, bool]], anywhere: bool):
        states = _States()
        root = states.new()
        ends = {}
        for i, (pattern, ignore_case) in enumerate(patterns):
            first = states.new()
            states.free[root].append(first)
            ends[_build(states, _Parser(pattern, ignore_case).either(), first)] = 1 << i
        start = states.closure(root)
        moving = [i for i, m in enumerate(states.moves) if m]
        sets = np.array([states.moves[i][0] for i in moving])
        _, first_byte, byte_class = np.unique(sets, axis=1, return_index=True, return_inverse=True)
        # For each state that moves: the classes of bytes it moves on, and the states reached, as bits.
        reach = [(i, np.flatnonzero(states.moves[i][0][first_byte]).tolist(), states.closure(states.moves[i][1])) for i in moving]
        useful = sum(1 << i for i in [*moving, *ends])
        start &= useful
        numbers, table, accepts, todo = {start: 0}, [], [], [start]
        for now in todo:  # grows as new sets of states turn up
            accepts.append(sum(bit for end, bit in ends.items() if now >> end & 1))
            row = [start if anywhere else 0] * len(first_byte)
            for i, classes, after in reach:
                if now >> i & 1:
                    for c in classes:
                        row[c] |= after & useful
            for after in row:
                if after not in numbers:
                    numbers[after] = len(numbers)
                    todo.append(after)
            table.append([numbers[after] for after in row])
        table, accepts = np.array(table), np.array(accepts)
        # Merge states that accept alike and lead to alike states, until nothing splits further.
        group = np.unique(accepts, return_inverse=True)[1].reshape(-1)
        while True:
            finer = group
            for column in table.T:
                finer = np.unique(finer * (len(table) + 1) + group[column], return_inverse=True)[1].reshape(-1)
            if finer.max() == group.max():
                break
            group = finer
        order = np.full(group.max() + 1, -1)
        order[group[0]] = 0
        order[order < 0] = np.arange(1, len(order))
        group = order[group]
        one = np.unique(group, return_index=True)[1]
        self.accepts = accepts[one].astype(np.uint32)
        self.moves = group[table[one]][:, byte_class.reshape(-1)].astype(np.uint16)
        alone = (self.moves == np.arange(len(one))[:, None]).all(axis=1) & (self.accepts == 0)
        self.dead = int(np.argmax(alone)) if alone.any() and not anywhere else -1

    def longest(self, data: bytes, start: int, end: int) -> int:
        """End of the longest match that begins at ``start``, or -1."""
        rows, accepts, state, found = self._rows(), self._accepts, 0, -1
        for at in range(start, end):
            state = rows[state][data[at]]
            if state == self.dead:
                break
            if accepts[state]:
                found = at + 1
        return found

    def _rows(self) -> list[list[int]]:
        if not hasattr(self, "_lists"):
            self._lists, self._accepts = self.moves.tolist(), self.accepts.tolist()
        return self._lists


def states_along(automaton: Automaton, data: np.ndarray, starts: np.ndarray, lane: int = 1024) -> np.ndarray:
    """The state after each byte of some texts that lie in ``data`` one after the other, from ``starts`` on.

    Texts are cut into lanes that advance together, each from the start state as
    a guess.  Where a lane's predecessor ended in another state, the lane is run
    again from that state until it meets the states already noted; this repeats
    until every lane began as its predecessor ended.
    """
    moves = automaton.moves.reshape(-1)
    noted = np.zeros(len(data), np.uint16)
    sizes = np.diff(np.append(starts, len(data)))
    lanes = -(-sizes // lane)
    text = np.repeat(np.arange(len(starts)), lanes)
    number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    begin = starts[text] + number * lane
    size = np.minimum(lane, sizes[text] - number * lane)

    order = np.argsort(-size, kind="stable")
    at, state = begin[order], np.zeros(len(order), np.int64)
    active = len(order) - np.searchsorted(np.sort(size), np.arange(size.max(initial=0)), "right")
    for count in active:
        here = at[:count]
        state = moves[state[:count] * 256 + data[here]].astype(np.int64)
        noted[here] = state
        at = here + 1

    follows = np.flatnonzero(number > 0)
    entry = np.zeros(len(begin), np.int64)
    while True:
        true = noted[begin[follows] - 1]
        wrong = follows[true != entry[follows]]
        if not len(wrong):
            return noted
        entry[wrong] = noted[begin[wrong] - 1]
        at, end, state = begin[wrong], begin[wrong] + size[wrong], entry[wrong]
        while len(at):
            state = moves[state * 256 + data[at]].astype(np.int64)
            differs = noted[at] != state
            noted[at] = state
            at = at + 1
            go = differs & (at < end)
            at, end, state = at[go], end[go], state[go]
