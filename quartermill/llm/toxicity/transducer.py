"""Weighted finite-state transducers that emit one output symbol per input symbol.

Arcs carry weight names (tags) rather than numeric weights, so a path also explains its score.
Weights are probabilities: they multiply along a path, and the best path is the most probable one.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

Tags = tuple[str, ...]
# (next state, output symbol, weight tags)
Arc = tuple[Hashable, str, Tags]
# Candidate (symbol, weight) pairs for a word.
Readings = Sequence[tuple[str, float]]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    ``arcs`` returns the outgoing arcs for a state and input symbol. ``final`` returns a state's final weight
    tags, or None if the state is not accepting.
    """

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], Tags | None] = lambda state: ()

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def arcs(states: tuple, symbol: str) -> Iterator[Arc]:
            for first_state, intermediate, first_tags in self.arcs(states[0], symbol):
                for second_state, output, second_tags in other.arcs(
                    states[1], intermediate
                ):
                    yield (first_state, second_state), output, first_tags + second_tags

        def final(states: tuple) -> Tags | None:
            first_tags = self.final(states[0])
            second_tags = other.final(states[1])
            return (
                None
                if first_tags is None or second_tags is None
                else first_tags + second_tags
            )

        return Transducer((self.start, other.start), arcs, final)


class Decoder:
    """Viterbi decoder that compiles a transducer's reachable states into transition tables with numeric weights."""

    def __init__(
        self,
        transducer: Transducer,
        alphabet: Sequence[str],
        weights: Mapping[str, float],
    ):
        def resolve_weight(tags: Tags) -> tuple[float, Tags]:
            return math.prod(weights.get(tag, 1.0) for tag in tags), tags

        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs, self._finals = {}, {}
        for state_id, state in enumerate(states):
            if (tags := transducer.final(state)) is not None:
                self._finals[state_id] = resolve_weight(tags)
            for symbol in alphabet:
                self._arcs[state_id, symbol] = []
                for target, _, tags in transducer.arcs(state, symbol):
                    if state_ids.setdefault(target, len(states)) == len(states):
                        states.append(target)
                    self._arcs[state_id, symbol].append(
                        (state_ids[target], *resolve_weight(tags))
                    )

    def best_path(self, words: Iterable[Readings]) -> tuple[float, Tags]:
        """Return the weight and tags of the best accepting path (Viterbi). The weight is 0 if no path is accepted."""
        paths = {0: (1.0, ())}
        for readings in words:
            next_paths = {}
            for state, (path_weight, tags) in paths.items():
                for symbol, symbol_weight in readings:
                    for target, arc_weight, arc_tags in self._arcs[state, symbol]:
                        if (
                            target not in next_paths
                            or path_weight * symbol_weight * arc_weight
                            > next_paths[target][0]
                        ):
                            next_paths[target] = (
                                path_weight * symbol_weight * arc_weight,
                                tags + arc_tags,
                            )
            paths = next_paths
        accepted = (
            (path, self._finals[state])
            for state, path in paths.items()
            if state in self._finals
        )
        return max(
            ((path[0] * final[0], path[1] + final[1]) for path, final in accepted),
            default=(0.0, ()),
        )
