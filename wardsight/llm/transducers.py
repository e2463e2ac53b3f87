"""Weighted finite-state transducers that emit one output symbol per input symbol.

Costs are summed along a path, and the best path is the one with the lowest total cost.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with an output symbol, a target state and a cost."""

    output: str
    target: Hashable
    cost: float = 0.0


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by its start state, its arcs per state and input symbol, and its final states."""

    start: Hashable
    arcs: Mapping[tuple[Hashable, str], Sequence[Arc]]
    finals: frozenset

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition_fn: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer from a transition function by visiting every state reachable from ``start``."""
        arcs, seen, stack = {}, {start}, [start]
        while stack:
            state = stack.pop()
            for symbol in alphabet:
                arcs[state, symbol] = tuple(transition_fn(state, symbol))
                new_states = {arc.target for arc in arcs[state, symbol]} - seen
                seen |= new_states
                stack += new_states
        return cls(start, arcs, frozenset(filter(is_final, seen)))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def compose_arcs(state: tuple, symbol: str) -> Iterator[Arc]:
            for first in self.arcs[state[0], symbol]:
                for second in other.arcs[state[1], first.output]:
                    yield Arc(
                        second.output,
                        (first.target, second.target),
                        first.cost + second.cost,
                    )

        def is_final(state: tuple) -> bool:
            return state[0] in self.finals and state[1] in other.finals

        return self.explore(
            {symbol for _, symbol in self.arcs},
            (self.start, other.start),
            compose_arcs,
            is_final,
        )

    def best_path(self, symbols: Iterable[str]) -> list[Arc]:
        """Return the arcs of the lowest-cost accepting path for ``symbols`` (Viterbi). Such a path must exist."""
        # Map each state to the lowest cost of reaching it and its backpointers, stored as nested pairs.
        paths = {self.start: (0.0, None)}
        for symbol in symbols:
            next_paths = {}
            for state, (cost, backpointer) in paths.items():
                for arc in self.arcs[state, symbol]:
                    if (
                        arc.target not in next_paths
                        or cost + arc.cost < next_paths[arc.target][0]
                    ):
                        next_paths[arc.target] = (cost + arc.cost, (arc, backpointer))
            paths = next_paths
        _, backpointer = min(
            (path for state, path in paths.items() if state in self.finals),
            key=lambda path: path[0],
        )
        reversed_arcs = []
        while backpointer:
            arc, backpointer = backpointer
            reversed_arcs.append(arc)
        return reversed_arcs[::-1]
