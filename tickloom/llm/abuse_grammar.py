"""A weighted finite-state grammar for scoring insults and threats.

A clause is encoded as a string with one symbol per word. Five transducers are composed into one.
Each accepting path marks exactly one word as the head of a match. Weights are multiplied along a
path and summed across paths, so a clause's score is the sum of its context-weighted matches.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

# Word class symbols and the two match markers.
WORD, INSULT, SLIGHT, BOOSTER, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE = (
    "wisbvftnrq"
)
ABUSE, MENACE = MATCHES = "AM"
ALPHABET = "wisbvftnrqAM"

# Scope of an intent, target or negation symbol, in words.
CONTEXT_WINDOW = 4

# SLIGHT words also have a harmless meaning. Violent verbs are mainly threats when intent is stated.
HEAD_WEIGHTS = {INSULT: 1.0, SLIGHT: 0.25}
BOOSTED, INTENDED, UNINTENDED = 1.5, 2.0, 0.25
AIMED, UNAIMED = 2.0, {ABUSE: 0.5, MENACE: 0.0}
NEGATED, REPORTED = 0.1, 0.15

Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    `arcs` maps (state, input) to (output, weight, next state) tuples. `finals` maps each state to
    its final weight.
    """

    start: Hashable
    arcs: dict[tuple[Hashable, str], list[Arc]]
    finals: dict[Hashable, float]

    @classmethod
    def of(
        cls,
        start: Hashable,
        get_arcs: Callable[[Hashable, str], Iterable[Arc]],
        get_final_weight: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer by evaluating `get_arcs` for every state reachable from `start`."""
        arcs, finals, pending = {}, {}, [start]
        while pending:
            if (state := pending.pop()) not in finals:
                finals[state] = get_final_weight(state)
                for symbol in ALPHABET:
                    arcs[state, symbol] = list(get_arcs(state, symbol))
                    pending.extend(next_state for *_, next_state in arcs[state, symbol])
        return cls(start, arcs, finals)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def get_arcs(state_pair: tuple, symbol: str) -> Iterator[Arc]:
            for intermediate, weight, next_state in self.arcs[state_pair[0], symbol]:
                for output, other_weight, other_next_state in other.arcs[
                    state_pair[1], intermediate
                ]:
                    yield output, weight * other_weight, (next_state, other_next_state)

        def get_final_weight(state_pair: tuple) -> float:
            return self.finals[state_pair[0]] * other.finals[state_pair[1]]

        return Transducer.of((self.start, other.start), get_arcs, get_final_weight)

    def weigh(self, symbols: str) -> float:
        """Return the total weight of all paths that consume `symbols`."""
        weights = {self.start: 1.0}
        for symbol in symbols:
            next_weights = defaultdict(float)
            for state, weight in weights.items():
                for _, arc_weight, next_state in self.arcs[state, symbol]:
                    next_weights[next_state] += weight * arc_weight
            weights = next_weights
        return sum(weight * self.finals[state] for state, weight in weights.items())


def build_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in order."""
    cascade = [
        Transducer.of("plain", _insult_arcs),
        Transducer.of(0, _threat_arcs, lambda state: float(state == "matched")),
        Transducer.of(
            (None, 0), _target_arcs, lambda state: UNAIMED.get(state[0], AIMED)
        ),
        Transducer.of(0, _negation_arcs),
        Transducer.of((False, False), _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, cascade)


def _update_remaining_window(reach: int, reset: bool) -> int:
    return CONTEXT_WINDOW if reset else max(reach - 1, 0)


def _insult_arcs(state: str, symbol: str) -> Iterator[Arc]:
    """Yield arcs that optionally mark one insult, weighted higher directly after an intensifier."""
    if state == "matched":
        yield symbol, 1.0, state
        return
    yield symbol, 1.0, "boosted" if symbol == BOOSTER else "plain"
    if symbol in HEAD_WEIGHTS:
        yield ABUSE, HEAD_WEIGHTS[symbol] * (
            BOOSTED if state == "boosted" else 1.0
        ), "matched"


def _threat_arcs(state: int | str, symbol: str) -> Iterator[Arc]:
    """Yield arcs that mark one violent verb on paths with no insult match, weighted by intent."""
    if state == "matched":
        if symbol != ABUSE:
            yield symbol, 1.0, state
        return
    yield symbol, 1.0, (
        "matched"
        if symbol == ABUSE
        else _update_remaining_window(state, symbol == INTENT)
    )
    if symbol == VIOLENCE:
        yield MENACE, INTENDED if state else UNINTENDED, "matched"


def _target_arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
    """Yield arcs that end in `TARGET` if a person is addressed in the window around the match."""
    match, reach = state
    if match is None and symbol in MATCHES:
        yield symbol, 1.0, (TARGET, 0) if reach else (symbol, CONTEXT_WINDOW)
    elif match is None:
        yield symbol, 1.0, (None, _update_remaining_window(reach, symbol == TARGET))
    elif reach and symbol == TARGET:
        yield symbol, 1.0, (TARGET, 0)
    else:
        yield symbol, 1.0, (match, _update_remaining_window(reach, False))


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Yield arcs that down-weight a match in the context window after a negation."""
    weight = NEGATED if reach and symbol in MATCHES else 1.0
    yield symbol, weight, _update_remaining_window(reach, symbol == NEGATION)


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Yield arcs that down-weight a match after a reporting verb or inside quotation marks."""
    is_reported, in_quotes = state
    weight = REPORTED if (is_reported or in_quotes) and symbol in MATCHES else 1.0
    yield symbol, weight, (
        is_reported or symbol == REPORT,
        in_quotes != (symbol == QUOTE),
    )
