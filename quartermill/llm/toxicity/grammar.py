"""Five transducers whose composition accepts clauses with exactly one abusive head word.

The first two mark the head. The others weight it by context: whether it is targeted at a person, negated, or
reported speech. Integer states count the tokens remaining in an earlier token's context window.
"""

from collections.abc import Iterator
from functools import reduce

from quartermill.llm.toxicity.transducer import Arc, Transducer

WORD, INSULT, HARM, INTENT, TARGET, NEGATION, SAYING, QUOTE, PAUSE = ALPHABET = (
    "word insult harm intent target negation saying quote pause".split()
)
_INSULT_HEAD, _THREAT_HEAD = _HEADS = "insult head", "threat head"

# Default weights before training. Each tag scales down the probability that a clause is abusive.
PRIOR_WEIGHTS = {
    "untargeted_insult": 0.35,
    "untargeted_threat": 0.1,
    "unannounced": 0.5,
    "negated": 0.1,
    "reported": 0.25,
}
UNTARGETED = ["untargeted_insult", "untargeted_threat"]

_INTENT_WINDOW = 3
_NEGATION_WINDOW = 4
_TARGET_WINDOW_BEFORE = 5
_TARGET_WINDOW_AFTER = 2
_DONE = "done"


def build_clause_grammar() -> Transducer:
    return reduce(
        Transducer.compose,
        [insult(), threat(), target(), negation(), reported_speech()],
    )


def insult() -> Transducer:
    """Build a transducer that marks at most one insult as the head."""

    def arcs(has_head: bool, symbol: str) -> Iterator[Arc]:
        if symbol != INSULT:
            yield has_head, symbol, ()
        elif not has_head:
            yield True, _INSULT_HEAD, ("insult",)

    return Transducer(False, arcs)


def threat() -> Transducer:
    """Build a transducer that marks a harm verb as the head and accepts only clauses with exactly one head.

    A harm verb is down-weighted unless it closely follows an intent word.
    """

    def arcs(state: int | str, symbol: str) -> Iterator[Arc]:
        if state == _DONE:
            if symbol not in (HARM, _INSULT_HEAD):
                yield _DONE, symbol, ()
        elif symbol == HARM:
            yield _DONE, _THREAT_HEAD, (
                ("threat",) if state else ("threat", "unannounced")
            )
        elif symbol == _INSULT_HEAD:
            yield _DONE, symbol, ()
        else:
            yield (
                _INTENT_WINDOW if symbol == INTENT else _decrement_window(state, symbol)
            ), symbol, ()

    return Transducer(0, arcs, lambda state: () if state == _DONE else None)


def target() -> Transducer:
    """Build a transducer that looks for a targeted person shortly after the head or, for insults, also before it."""

    def arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
        head, remaining = state
        if head is None and symbol in _HEADS:
            state = (
                (_DONE, 0)
                if remaining and symbol == _INSULT_HEAD
                else (symbol, _TARGET_WINDOW_AFTER)
            )
        elif head is None and symbol == TARGET:
            state = None, _TARGET_WINDOW_BEFORE
        else:
            state = (
                (_DONE, 0)
                if remaining and symbol == TARGET
                else (head, _decrement_window(remaining, symbol))
            )
        yield state, symbol, ()

    untargeted_tags = {
        _INSULT_HEAD: ("untargeted_insult",),
        _THREAT_HEAD: ("untargeted_threat",),
    }
    return Transducer((None, 0), arcs, lambda state: untargeted_tags.get(state[0], ()))


def negation() -> Transducer:
    """Build a transducer that down-weights a head closely following a negation."""

    def arcs(remaining: int, symbol: str) -> Iterator[Arc]:
        tags = ("negated",) if remaining and symbol in _HEADS else ()
        yield (
            _NEGATION_WINDOW
            if symbol == NEGATION
            else _decrement_window(remaining, symbol)
        ), symbol, tags

    return Transducer(0, arcs)


def reported_speech() -> Transducer:
    """Build a transducer that down-weights a head inside quotation marks or after a reporting verb."""

    def arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
        is_reported, in_quotes = state
        tags = ("reported",) if (is_reported or in_quotes) and symbol in _HEADS else ()
        yield (
            is_reported or symbol == SAYING,
            in_quotes != (symbol == QUOTE),
        ), symbol, tags

    return Transducer((False, False), arcs)


def _decrement_window(remaining: int, symbol: str) -> int:
    return 0 if symbol == PAUSE else max(remaining - 1, 0)
