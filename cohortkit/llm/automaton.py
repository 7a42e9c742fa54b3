"""One automaton for many patterns: where in a text does any of them match?

Patterns over bytes are compiled together, by subset construction and
minimisation, into one transition array. It reads texts from their end to
their beginning, so that a pattern is reported where its match starts.
"""

from __future__ import annotations

import numpy as np

_ALL = frozenset(range(256))
_NAMED = {"d": frozenset(b"0123456789"), "s": frozenset(b" \t\n\r\f\v"), "n": frozenset(b"\n"), "t": frozenset(b"\t")}
_WORD = frozenset(b for b in range(128) if chr(b).isalnum() or b == 95)
_NAMED |= {"w": _WORD, "S": _ALL - _NAMED["s"], "D": _ALL - _NAMED["d"], "W": _ALL - _WORD}
#: Bytes read at once, as so many runs side by side.
_PIECE, _RUNS = 1 << 22, 4096


class _Parser:
    """Patterns with classes, groups, alternatives and the repeats ? * + {m} {m,} {m,n}.

    A node is a set of bytes, ("all", nodes), ("any", nodes) or ("repeat", node, least, most).
    """

    def __init__(self, pattern: str, ignore_case: bool):
        self.left, self.ignore_case = list(pattern.encode().decode("latin-1"))[::-1], ignore_case

    def peek(self) -> str:
        return self.left[-1] if self.left else ""

    def parse(self):
        options = [self._sequence()]
        while self.peek() == "|":
            self.left.pop()
            options.append(self._sequence())
        return ("any", options)

    def _sequence(self):
        nodes = []
        while self.peek() not in ("", "|", ")"):
            nodes.append(self._repeated(self._atom()))
        return ("all", nodes)

    def _repeated(self, node):
        while (c := self.peek()) and c in "?*+{":
            self.left.pop()
            if c == "{":
                text = ""
                while (x := self.left.pop()) != "}":
                    text += x
                least, comma, most = text.partition(",")
                span = int(least), int(most) if most else None if comma else int(least)
            else:
                span = {"?": (0, 1), "*": (0, None), "+": (1, None)}[c]
            node = ("repeat", node, *span)
        return node

    def _atom(self):
        c = self.left.pop()
        if c == "(":
            if self.left[-2:] == [":", "?"]:
                del self.left[-2:]
            node = self.parse()
            self.left.pop()
            return node
        if c == "[":
            return self._class()
        return self._cased(_ALL - {10} if c == "." else self._escape() if c == "\\" else frozenset([ord(c)]))

    def _escape(self) -> frozenset[int]:
        c = self.left.pop()
        if c == "x":
            return frozenset([int(self.left.pop() + self.left.pop(), 16)])
        return _NAMED.get(c) or frozenset([ord(c)])

    def _class(self) -> frozenset[int]:
        negated, found = self.peek() == "^", frozenset()
        if negated:
            self.left.pop()
        while (c := self.left.pop()) != "]":
            low = self._escape() if c == "\\" else frozenset([ord(c)])
            if self.peek() == "-" and self.left[-2] != "]":
                self.left.pop()
                c = self.left.pop()
                high = self._escape() if c == "\\" else frozenset([ord(c)])
                low = frozenset(range(min(low), max(high) + 1))
            found |= low
        found = self._cased(found)
        return _ALL - found if negated else found

    def _cased(self, found: frozenset[int]) -> frozenset[int]:
        return found | {ord(x) for b in found if b < 128 for x in (chr(b).lower(), chr(b).upper())} if self.ignore_case else found


class Automaton:
    """All of ``patterns`` (pattern, ignore case) as one minimal deterministic automaton."""

    def __init__(self, patterns: list[tuple[str, bool]]):
        self._steps: list[tuple[int, frozenset[int], int]] = []
        self._free: list[tuple[int, int]] = []
        self._states = 1
        ends = {self._add(_Parser(*p).parse(), 0): 1 << i for i, p in enumerate(patterns)}
        self._determine(ends)

    def _new(self) -> int:
        self._states += 1
        return self._states - 1

    def _add(self, node, begin: int) -> int:
        """Add ``node``, to be read backwards, behind state ``begin``; returns where it ends."""
        if isinstance(node, frozenset):
            end = self._new()
            self._steps.append((begin, node, end))
        elif node[0] == "all":
            end = begin
            for part in reversed(node[1]):
                end = self._add(part, end)
        elif node[0] == "any":
            end = self._new()
            for part in node[1]:
                fresh = self._new()
                self._free += [(begin, fresh), (self._add(part, fresh), end)]
        else:
            _, part, least, most = node
            end = begin
            for _ in range(least):
                end = self._add(part, end)
            if most is None:
                loop = self._new()
                self._free += [(end, loop), (self._add(part, loop), loop)]
                return loop
            skips = [end]
            for _ in range(most - least):
                end = self._add(part, end)
                skips.append(end)
            last = self._new()
            self._free += [(s, last) for s in skips]
            return last
        return end

    def _determine(self, ends: dict[int, int]) -> None:
        free, steps = {}, {}
        for a, b in self._free:
            free.setdefault(a, []).append(b)
        for a, chars, b in self._steps:
            steps.setdefault(a, []).append((chars, b))
        sets = list({chars for _, chars, _ in self._steps})
        kinds: dict[tuple, int] = {}
        # Bytes that no pattern tells apart share a column.
        self.kind = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)])
        sample = [int(np.flatnonzero(self.kind == k)[0]) for k in range(len(kinds))]

        def closure(states) -> frozenset[int]:
            seen, todo = set(states), list(states)
            while todo:
                for b in free.get(todo.pop(), ()):
                    if b not in seen:
                        seen.add(b)
                        todo.append(b)
            return frozenset(seen)

        start = closure([0])
        known, todo, table = {start: 0}, [start], []
        for states in todo:
            row = []
            for byte in sample:
                after = closure({b for a in states for chars, b in steps.get(a, ()) if byte in chars}) | start
                if after not in known:
                    known[after] = len(todo)
                    todo.append(after)
                row.append(known[after])
            table.append(row)
        self._minimise(np.array(table), np.array([sum(ends.get(s, 0) for s in states) for states in todo]))

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        """Join states that no further bytes tell apart; those that accept come last."""
        block = np.unique(accepts, return_inverse=True)[1]
        while True:
            _, first, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == block.max():
                break
            block = finer
        order = np.argsort(accepts[first] > 0, kind="stable")
        rank = np.argsort(order)
        width = table.shape[1]
        self.accepts = accepts[first][order]
        self.table = (rank[finer[table[first][order]]] * width).ravel()
        self.start, self.width = int(rank[finer[0]]) * width, width
        self.least = int(np.argmax(self.accepts > 0)) * width if self.accepts.any() else len(self.table)

    def starts(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``data`` where patterns begin to match, ascending, and a bit set of these patterns."""
        places, masks, state = [], [], self.start
        for end in range(len(data), 0, -_PIECE):
            begin = max(0, end - _PIECE)
            at, states, state = self._read(np.frombuffer(data, np.uint8)[begin:end][::-1], state)
            places.append((end - 1 - at)[::-1])
            masks.append(self.accepts[states // self.width][::-1])
        return (np.concatenate(x[::-1]) if x else np.zeros(0, np.int64) for x in (places, masks))

    def _read(self, data: np.ndarray, state: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Read bytes in runs side by side. A run whose state at its begin was assumed
        wrongly is read again, until it meets the states that it had."""
        runs = max(1, min(_RUNS, len(data) // 512))
        size = -(-len(data) // runs)
        kinds = np.zeros(runs * size, np.int64)
        kinds[: len(data)] = self.kind[data]
        kinds = np.ascontiguousarray(kinds.reshape(runs, size).T)
        states = np.empty_like(kinds)
        begin = np.full(runs, self.start)
        begin[0] = state
        now = begin
        for t in range(size):
            now = np.take(self.table, now + kinds[t], out=states[t], mode="clip")
        while len(wrong := np.flatnonzero(begin[1:] != states[-1, :-1]) + 1):
            now = begin[wrong] = states[-1, wrong - 1]
            for t in range(size):
                now = self.table[now + kinds[t, wrong]]
                differs = now != states[t, wrong]
                wrong, now = wrong[differs], now[differs]
                if not len(wrong):
                    break
                states[t, wrong] = now
        flat = states.T.ravel()[: len(data)]
        found = np.flatnonzero(flat >= self.least)
        return found, flat[found], int(flat[-1])
