"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

State = Symbol = Hashable
# Candidate symbols and their weights at each input position.
Lattice = Iterable[Sequence[tuple[Symbol, float]]]


class Arc(NamedTuple):
    """A weighted transition that emits ``output`` and moves to state ``target``."""

    output: Symbol
    target: State
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with integer states, starting in 0. A final weight of 0 rejects."""

    alphabet: tuple[Symbol, ...]
    arcs: Sequence[Mapping[Symbol, Sequence[Arc]]]
    final_weights: Sequence[float]

    @classmethod
    def build(
        cls,
        alphabet: Iterable[Symbol],
        start: State,
        step: Callable[[State, Symbol], Iterable[Arc]],
        final_weight: Callable[[State], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer by enumerating all states reachable from ``start`` via ``step``."""
        alphabet, states, state_to_idx = tuple(alphabet), [start], {start: 0}

        def index_target(arc: Arc) -> Arc:
            if arc.target not in state_to_idx:
                state_to_idx[arc.target] = len(states)
                states.append(arc.target)
            return arc._replace(target=state_to_idx[arc.target])

        arcs = []
        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    symbol: tuple(map(index_target, step(state, symbol)))
                    for symbol in alphabet
                }
            )
        return cls(alphabet, arcs, [float(final_weight(state)) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def step(state: tuple[int, int], symbol: Symbol) -> Iterable[Arc]:
            for first_arc in self.arcs[state[0]][symbol]:
                for second_arc in other.arcs[state[1]][first_arc.output]:
                    target = first_arc.target, second_arc.target
                    yield Arc(
                        second_arc.output, target, first_arc.weight * second_arc.weight
                    )

        def final_weight(state: tuple[int, int]) -> float:
            return self.final_weights[state[0]] * other.final_weights[state[1]]

        return Transducer.build(self.alphabet, (0, 0), step, final_weight)

    def weigh(self, lattice: Lattice) -> float:
        """Sum the weights of all accepting paths through the lattice in one forward pass."""
        state_weights = {0: 1.0}
        for candidates in lattice:
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for symbol, symbol_weight in candidates:
                    for _, target, weight in self.arcs[state][symbol]:
                        next_weights[target] += state_weight * symbol_weight * weight
            state_weights = next_weights
        return sum(
            weight * self.final_weights[state]
            for state, weight in state_weights.items()
        )
