"""Rules of a small regular language compiled into one deterministic byte automaton.

Patterns use literals, ``[...]`` classes with ranges, ``(a|b)`` groups and the suffixes ``?``, ``*``,
``+`` and ``{n}``; a backslash makes the next character literal.  All rules become one
nondeterministic automaton, subset construction makes it deterministic, and minimisation merges
states that cannot be told apart.  What remains is an array of transitions to index by byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field


@dataclass
class _Nfa:
    """States as lists of ``(bytes, target)`` moves and of free moves."""

    moves: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def closure(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            new = [t for t in self.free[todo.pop()] if t not in states]
            states.update(new)
            todo += new
        return frozenset(states)

    def add(self, tree: tuple, start: int) -> int:
        """Adds ``tree`` after ``start``; returns its end state."""
        kind, *args = tree
        if kind == "bytes":
            end = self.state()
            self.moves[start].append((args[0], end))
            return end
        if kind == "sequence":
            for part in args[0]:
                start = self.add(part, start)
            return start
        if kind == "either":
            end = self.state()
            for part in args[0]:
                self.free[self.add(part, start)].append(end)
            return end
        part, least, most = args
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(part, loop)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            start = self.add(part, start)
            self.free[start].append(end)
        return end


def _parse(pattern: str, at: int, any_case: bool) -> tuple[tuple, int]:
    """The tree of ``pattern`` from ``at`` up to its end or an unmatched bracket."""
    branches, parts = [], []

    def one(chars: set[int]) -> tuple:
        if any_case:
            chars = chars | {ord(chr(c).swapcase()) for c in chars if chr(c).isalpha()}
        return "bytes", frozenset(chars)

    while at < len(pattern) and pattern[at] != ")":
        c = pattern[at]
        at += 1
        if c == "|":
            branches.append(("sequence", parts))
            parts = []
        elif c == "(":
            tree, at = _parse(pattern, at, any_case)
            parts.append(tree)
            at += 1
        elif c == "[":
            end = pattern.index("]", at)
            chars: set[int] = set()
            while at < end:
                if at + 2 < end and pattern[at + 1] == "-":
                    chars.update(range(ord(pattern[at]), ord(pattern[at + 2]) + 1))
                    at += 3
                else:
                    chars.add(ord(pattern[at]))
                    at += 1
            parts.append(one(chars))
            at = end + 1
        elif c in "?*+":
            parts[-1] = ("repeat", parts[-1], int(c == "+"), 1 if c == "?" else None)
        elif c == "{":
            end = pattern.index("}", at)
            parts[-1] = ("repeat", parts[-1], int(pattern[at:end]), int(pattern[at:end]))
            at = end + 1
        else:
            if c == "\\":
                c = pattern[at]
                at += 1
            parts.append(one({ord(c)}))
    branches.append(("sequence", parts))
    return (("either", branches) if len(branches) > 1 else branches[0]), at


def _reversed(tree: tuple) -> tuple:
    kind, *args = tree
    if kind == "bytes":
        return tree
    if kind == "repeat":
        return kind, _reversed(args[0]), *args[1:]
    parts = [_reversed(p) for p in args[0]]
    return kind, parts[::-1] if kind == "sequence" else parts


@dataclass
class Automaton:
    """A transition array: the state after byte b in state s is ``step[s + classes[b]]``.

    Bytes that no state tells apart share a class, which keeps the array small enough for a
    processor's cache.  States are multiples of ``width``, 0 being the start.  States from
    ``accepting`` on accept, and ``rules[s // width]`` names the rules that end there.  State
    ``dead``, if any, has no way out.
    """

    step: list[int]
    classes: bytes
    width: int
    accepting: int
    rules: list[tuple[int, ...]]
    dead: int

    def hits(self, data: bytes) -> Iterator[tuple[int, tuple[int, ...]]]:
        """``(end, rules)`` wherever an accepting state is reached, in one pass."""
        step, accepting, state = self.step, self.accepting, 0
        for i, c in enumerate(data.translate(self.classes), 1):
            state = step[state + c]
            if state >= accepting:
                yield i, self.rules[state // self.width]

    def longest(self, data: bytes) -> int:
        """Length of the longest accepted beginning of ``data``, or -1."""
        return self.read(data)[0]

    def read(self, data: bytes) -> tuple[int, int]:
        """Length of the longest accepted beginning of ``data``, or -1, and how many bytes could still have
        led to a longer one."""
        best, state = -1, 0
        for i, c in enumerate(data.translate(self.classes), 1):
            state = self.step[state + c]
            if state == self.dead:
                return best, i - 1
            if state >= self.accepting:
                best = i
        return best, len(data)


def compile_rules(patterns: Sequence[tuple[str, bool]], anywhere: bool = False,
                  backwards: bool = False) -> Automaton:
    """One minimal automaton for all ``(pattern, any case)`` rules.

    With ``anywhere`` a match may begin at any byte; with ``backwards`` it reads reversed text.
    """
    nfa = _Nfa()
    start = nfa.state()
    if anywhere:
        nfa.moves[start].append((frozenset(range(256)), start))
    ends: dict[int, int] = {}
    for rule, (pattern, any_case) in enumerate(patterns):
        tree, at = _parse(pattern, 0, any_case)
        if at != len(pattern):
            raise ValueError(f"unmatched bracket in {pattern}")
        first = nfa.state()
        nfa.free[start].append(first)
        ends[nfa.add(_reversed(tree) if backwards else tree, first)] = rule

    subsets = {nfa.closure({start}): 0}
    table: list[list[int]] = []
    todo = list(subsets)
    for subset in todo:
        targets: list[set[int]] = [set() for _ in range(256)]
        for s in subset:
            for chars, target in nfa.moves[s]:
                for c in chars:
                    targets[c].add(target)
        row, seen = [], {}
        for t in map(frozenset, targets):
            if t not in seen:
                closed = nfa.closure(set(t))
                if closed not in subsets:
                    subsets[closed] = len(subsets)
                    todo.append(closed)
                seen[t] = subsets[closed]
            row.append(seen[t])
        table.append(row)
    accepts = [tuple(sorted({ends[s] for s in subset if s in ends})) for subset in subsets]
    return _minimal(table, accepts)


def _minimal(table: list[list[int]], accepts: list[tuple[int, ...]]) -> Automaton:
    """Merges states by refining blocks until members agree on the blocks they move to."""
    names = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    block = [names[a] for a in accepts]
    while True:
        seen: dict[tuple, int] = {}
        finer = [seen.setdefault((b, *[block[t] for t in row]), len(seen)) for b, row in zip(block, table)]
        if len(seen) == len(set(block)):
            break
        block = finer
    members = {b: s for s, b in reversed(list(enumerate(block)))}
    order = sorted(members, key=lambda b: (bool(accepts[members[b]]), b != block[0]))
    if accepts[0]:
        raise ValueError("a rule matches the empty text")
    columns = list(zip(*[[block[t] for t in table[members[b]]] for b in order]))
    kinds = {column: i for i, column in enumerate(dict.fromkeys(columns))}
    width = len(kinds)
    place = {b: i * width for i, b in enumerate(order)}
    step = [place[b] for row in zip(*kinds) for b in row]
    dead = next((place[b] for i, b in enumerate(order) if not accepts[members[b]]
                 and all(column[i] == b for column in kinds)), -1)
    rules = [accepts[members[b]] for b in order]
    return Automaton(step, bytes(kinds[c] for c in columns), width, width * sum(not r for r in rules), rules, dead)
