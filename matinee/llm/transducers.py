"""Deterministic weighted finite-state transducers and their composition.

Arc weights are symbolic: a tuple of pattern names represents the sum of those patterns' values. This allows the
values to be fitted without recomposing the transducers.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Arc(NamedTuple):
    """A transition's next state, output symbol and weight."""

    state: Hashable
    output: Hashable
    weight: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A ``start`` state and a transition function that maps a state and input symbol to an arc."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other`` and sums their weights."""

        def transition(state: tuple, symbol: Hashable) -> Arc:
            first = self.arc(state[0], symbol)
            second = other.arc(state[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight + second.weight
            )

        return Transducer((self.start, other.start), transition)


class CompiledTransducer:
    """Transition tables for the reachable states of a transducer over the symbols 0 to n - 1.

    ``counts`` has one row per arc, giving the number of times each of the ``patterns`` occurs in the arc's weight.
    """

    def __init__(
        self, transducer: Transducer, alphabet: Sequence[int], patterns: Sequence[str]
    ):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._first_arc_after, counts = [], []
        for state in states:
            for symbol in alphabet:
                arc = transducer.arc(state, symbol)
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
                self._first_arc_after.append(state_ids[arc.state] * len(alphabet))
                counts.append([arc.weight.count(pattern) for pattern in patterns])
        self.counts = np.array(counts, np.int32)

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Run from the start state and return the index of the arc taken for each symbol."""
        next_state_offsets = self._first_arc_after
        arcs = accumulate(
            symbols.tolist(), lambda arc, symbol: next_state_offsets[arc] + symbol
        )
        return np.fromiter(arcs, np.int64, len(symbols))
