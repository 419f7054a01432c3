"""Probabilistic automata inferred from example strings.

The examples form a prefix tree.  States whose continuations are statistically alike, by a
Hoeffding bound on their frequencies, are merged until none can be; the result scores how
well a string fits the format of the examples.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

END = ""


@dataclass
class State:
    """Counts of what follows: ``ends`` here, and per symbol the next state."""

    seen: int = 0
    ends: int = 0
    counts: Counter = field(default_factory=Counter)
    next: dict = field(default_factory=dict)


@dataclass
class Automaton:
    """States reachable from ``states[0]``; ``symbols`` is the size of the alphabet."""

    states: list[State]
    symbols: int

    def likelihood(self, string: list[str] | str) -> float:
        """Mean log-probability per symbol, the end included; unseen symbols get little."""
        at, total = 0, 0.0
        for symbol in string:
            state = self.states[at] if at is not None else None
            count, seen = (state.counts[symbol], state.seen) if state else (0, 0)
            total += math.log((count + 0.01) / (seen + 0.01 * (self.symbols + 1)))
            at = state.next.get(symbol) if state else None
        state = self.states[at] if at is not None else None
        ends, seen = (state.ends, state.seen) if state else (0, 0)
        total += math.log((ends + 0.01) / (seen + 0.01 * (self.symbols + 1)))
        return total / (len(string) + 1)


def _alike(a: int, n: int, b: int, m: int, alpha: float) -> bool:
    return abs(a / n - b / m) < math.sqrt(0.5 * math.log(2 / alpha)) * (n ** -0.5 + m ** -0.5)


def infer_automaton(examples: list[str], alpha: float = 0.05) -> Automaton:
    """Merge compatible states of the prefix tree of ``examples``, from the root outwards."""
    states = [State()]
    for example in examples:
        at = 0
        for symbol in example:
            states[at].seen += 1
            states[at].counts[symbol] += 1
            if symbol not in states[at].next:
                states[at].next[symbol] = len(states)
                states.append(State())
            at = states[at].next[symbol]
        states[at].seen += 1
        states[at].ends += 1

    def compatible(a: int, b: int) -> bool:
        stack = [(a, b)]
        while stack:
            x, y = (states[i] for i in stack.pop())
            if not _alike(x.ends, x.seen, y.ends, y.seen, alpha):
                return False
            for symbol in x.counts.keys() | y.counts.keys():
                if not _alike(x.counts[symbol], x.seen, y.counts[symbol], y.seen, alpha):
                    return False
                if symbol in x.next and symbol in y.next:
                    stack.append((x.next[symbol], y.next[symbol]))
        return True

    def fold(a: int, b: int) -> None:
        """Add the subtree of ``b`` to ``a``."""
        stack = [(a, b)]
        while stack:
            x, y = (states[i] for i in stack.pop())
            x.seen, x.ends = x.seen + y.seen, x.ends + y.ends
            x.counts.update(y.counts)
            for symbol, target in y.next.items():
                if symbol in x.next:
                    stack.append((x.next[symbol], target))
                else:
                    x.next[symbol] = target

    kept, waiting = [0], [(0, symbol) for symbol in sorted(states[0].next)]
    while waiting:
        parent, symbol = waiting.pop(0)
        state = states[parent].next[symbol]
        if state in kept:
            continue
        match = next((k for k in kept if compatible(k, state)), None)
        if match is None:
            kept.append(state)
            waiting += [(state, s) for s in sorted(states[state].next)]
        else:
            states[parent].next[symbol] = match
            fold(match, state)
            waiting += [(match, s) for s in sorted(states[match].next)
                        if states[match].next[s] not in kept and (match, s) not in waiting]
    number = {state: i for i, state in enumerate(kept)}
    for state in kept:
        states[state].next = {s: number[t] for s, t in states[state].next.items() if t in number}
    symbols = {symbol for example in examples for symbol in example}
    return Automaton([states[i] for i in kept], len(symbols))
