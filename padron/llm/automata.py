"""Byte patterns compiled to deterministic automata: subset construction, then minimisation.

Patterns use literals, escapes, classes, groups, ``|`` and the repeats ``? * + {m} {m,} {m,n}``. An
automaton is a table of transitions, 256 per state. For each state it also tells which patterns
end there, as one bit per pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CLASS = frozenset(range(256))


def _escape(text: str, at: int) -> tuple[int, int]:
    """The byte that the escape at ``at`` stands for, and the place after it."""
    if text[at + 1] == "x":
        return int(text[at + 2 : at + 4], 16), at + 4
    return ord(text[at + 1]), at + 2


def _class(text: str, at: int) -> tuple[frozenset[int], int]:
    negated = text[at] == "^"
    at += negated
    members: set[int] = set()
    while text[at] != "]":
        first, at = _escape(text, at) if text[at] == "\\" else (ord(text[at]), at + 1)
        last = first
        if text[at] == "-" and text[at + 1] != "]":
            last, at = _escape(text, at + 1) if text[at + 1] == "\\" else (ord(text[at + 1]), at + 2)
        members.update(range(first, last + 1))
    return _CLASS - members if negated else frozenset(members), at + 1


class _Pattern:
    """A pattern as nested tuples: ``bytes``, ``all``, ``any`` or ``repeat``."""

    def __init__(self, text: str) -> None:
        self.text, self.at = text, 0
        self.tree = self._choice()
        if self.at < len(text):
            raise ValueError(f"unexpected {text[self.at]!r} in {text!r}")

    def _choice(self) -> tuple:
        options = [self._sequence()]
        while self.text[self.at : self.at + 1] == "|":
            self.at += 1
            options.append(self._sequence())
        return ("any", options)

    def _sequence(self) -> tuple:
        parts = []
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            part = self._single()
            parts.append(("repeat", part, *self._times()))
        return ("all", parts)

    def _single(self) -> tuple:
        c = self.text[self.at]
        self.at += 1
        if c == "(":
            inner = self._choice()
            self.at += 1
            return inner
        if c == "[":
            members, self.at = _class(self.text, self.at)
            return ("bytes", members)
        if c == "\\":
            byte, self.at = _escape(self.text, self.at - 1)
            return ("bytes", frozenset([byte]))
        if c in "?*+{.^$":
            raise ValueError(f"{c!r} is not supported in {self.text!r}")
        return ("bytes", frozenset([ord(c)]))

    def _times(self) -> tuple[int, int | None]:
        c = self.text[self.at : self.at + 1]
        if c and c in "?*+":
            self.at += 1
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[c]
        if c == "{":
            end = self.text.index("}", self.at)
            low, comma, high = self.text[self.at + 1 : end].partition(",")
            self.at = end + 1
            return int(low), (int(high) if high else None if comma else int(low))
        return 1, 1


class _Steps:
    """A nondeterministic automaton that grows pattern by pattern; ``free`` steps read no byte."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.read: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.read.append(None)
        return len(self.free) - 1

    def add(self, tree: tuple, start: int, backwards: bool) -> int:
        """Build ``tree`` from ``start`` on, and return the state after it."""
        kind, inner = tree[0], tree[1]
        if kind == "bytes":
            enter, end = self.state(), self.state()
            self.free[start].append(enter)
            self.read[enter] = (inner, end)
            return end
        if kind == "all":
            for part in reversed(inner) if backwards else inner:
                start = self.add(part, start, backwards)
            return start
        end = self.state()
        if kind == "any":
            for option in inner:
                self.free[self.add(option, start, backwards)].append(end)
            return end
        _, inner, low, high = tree
        for _ in range(low):
            start = self.add(inner, start, backwards)
        if high is None:
            again = self.state()
            self.free[start].append(again)
            self.free[self.add(inner, again, backwards)].append(again)
            self.free[again].append(end)
        else:
            for _ in range(high - low):
                self.free[start].append(end)
                start = self.add(inner, start, backwards)
            self.free[start].append(end)
        return end

    def closed(self, states: set[int]) -> frozenset[int]:
        """``states`` and all that free steps reach; only those that matter for what follows are kept."""
        todo, seen = list(states), set(states)
        while todo:
            for following in self.free[todo.pop()]:
                if following not in seen:
                    seen.add(following)
                    todo.append(following)
        return frozenset(s for s in seen if self.read[s] is not None or not self.free[s])


@dataclass(frozen=True)
class Automaton:
    """``following[state * 256 + byte]`` is the next state times 256; ``ends[state]`` has a bit per pattern.

    The first state is 0. ``dead`` is the state that no pattern leaves (times 256), or -1.
    """

    following: list[int]
    ends: np.ndarray
    dead: int


def compile_patterns(patterns: list[tuple[str, bool]], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """One automaton for all ``patterns``, each with whether ASCII letters match in either case.

    ``backwards`` reads matches from their ends; with ``anywhere`` a match may begin at every byte.
    """
    steps = _Steps()
    start, final = steps.state(), []
    for text, either_case in patterns:
        end = steps.add(_either_case(_Pattern(text).tree) if either_case else _Pattern(text).tree, start, backwards)
        # A state of its own that nothing leaves marks the pattern's end.
        final.append(steps.state())
        steps.free[end].append(final[-1])
    first = steps.closed({start})
    # Bytes that no pattern tells apart share one column while the table is built.
    signature = np.zeros((len(steps.read), 256), bool)
    for state, read in enumerate(steps.read):
        if read:
            signature[state, list(read[0])] = True
    _, sample, column = np.unique(signature, axis=1, return_index=True, return_inverse=True)
    numbers, table, todo = {first: 0}, [], [first]
    for current in todo:
        row = []
        for byte in sample.tolist():
            after = {steps.read[s][1] for s in current if steps.read[s] and byte in steps.read[s][0]}
            after = steps.closed(after) | (first if anywhere else frozenset())
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    ends = np.array([sum(1 << i for i, f in enumerate(final) if f in states) for states in todo], np.int64)
    group, table = _minimised(np.array(table), ends)
    ends_of = np.zeros(len(table), np.int64)
    ends_of[group] = ends
    following = table[:, column.ravel()]
    idle = (following == np.arange(len(table))[:, None]).all(axis=1) & (ends_of == 0)
    # One number object per state, shared by all its entries, keeps the table small in memory.
    shared = [state * 256 for state in range(len(table))]
    return Automaton([shared[state] for state in following.ravel().tolist()], ends_of, int(idle.argmax()) * 256 if idle.any() else -1)


def _either_case(tree: tuple) -> tuple:
    kind, inner, *times = tree
    if kind == "bytes":
        return kind, inner | {b ^ 32 for b in inner if chr(b).isalpha() and b < 128}
    if kind == "repeat":
        return kind, _either_case(inner), *times
    return kind, [_either_case(part) for part in inner]


def _minimised(table: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every state, those alike in all that can follow together, and the table of the groups."""
    group = np.unique(ends, return_inverse=True)[1]
    count = 0
    while group.max() + 1 > count:
        count = group.max() + 1
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    # The first state becomes group 0.
    group = np.where(group == group[0], 0, np.where(group == 0, group[0], group))
    states = np.unique(group, return_index=True)[1]
    return group, group[table[states]]
