"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each read one symbol per token and emit an output symbol and a weight. Composition
multiplies the weights, so "you are such an idiot" scores higher than "idiot", while "you are not an
idiot" and "he called me an idiot" score far lower. A clause's score is the sum of its match weights.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Input token types, followed by the three symbols that only transducers emit.
Symbol = IntEnum(
    "Symbol",
    "WORD INSULT INTENSIFIER VIOLENCE INTENT TARGET NEGATION REPORT QUOTE CLAUSE_END SENTENCE_END ABUSE MENACE MATCH",
    start=0,
)

# English cue words and punctuation, keyed by input symbol.
CUES = {
    Symbol.INSULT: (
        "asshole assholes bastard bastards bitch bitches clown clowns coward cretin cretins degenerate dimwit "
        "disgusting dumb dumbass filth fool fools idiot idiotic idiots imbecile imbeciles jerk loser losers lowlife "
        "moron moronic morons pathetic scum scumbag stupid trash vermin worthless"
    ),
    Symbol.INTENSIFIER: "absolute bloody complete completely damn fucking really such total totally utter utterly",
    Symbol.VIOLENCE: "beat burn choke destroy hurt kill murder punch shoot slap smash stab strangle torture",
    Symbol.INTENT: "going gonna ll shall should wanna want will",
    Symbol.TARGET: "he her him she them they you your yours yourself yourselves",
    Symbol.NEGATION: "cannot hardly neither never nobody nor not",
    Symbol.REPORT: "alleged called calls claimed claims quoted reported said says shouted told wrote yelled",
    Symbol.QUOTE: '"',
    Symbol.CLAUSE_END: ", ; : although because but however",
    Symbol.SENTENCE_END: ". ! ? \n",
}

# The default scope of a cue in tokens, and the weight multiplier for each construction.
CUE_SCOPE_TOKENS = 5
INTENSIFIED = 1.5
TARGETED = 3.0
HARM = 1.0
THREAT = 5.0
NEGATED = 0.05
REPORTED = 0.1

_END_SYMBOLS = (Symbol.CLAUSE_END, Symbol.SENTENCE_END)
Transition = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer: ``step(state, symbol)`` returns the next state, an output and a weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Transition]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` to ``second`` and multiplies their weights."""

    def step(states: tuple, symbol: Symbol) -> Transition:
        first_state, first_output, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _update_scope(
    remaining: int, symbol: Symbol, cue: Symbol, scope_tokens: int = CUE_SCOPE_TOKENS
) -> int:
    """Return the number of tokens remaining in a cue's scope, which never crosses a clause boundary."""
    return (
        scope_tokens
        if symbol == cue
        else 0 if symbol in _END_SYMBOLS else max(remaining - 1, 0)
    )


def _insult_step(stress: int, symbol: Symbol) -> Transition:
    if symbol == Symbol.INSULT:
        return 0, Symbol.ABUSE, INTENSIFIED if stress else 1.0
    return _update_scope(stress, symbol, Symbol.INTENSIFIER, 2), symbol, 1.0


def _threat_step(intent: int, symbol: Symbol) -> Transition:
    if symbol == Symbol.VIOLENCE and intent:
        return 0, Symbol.MENACE, 1.0
    return _update_scope(intent, symbol, Symbol.INTENT, 3), symbol, 1.0


def _target_step(state: tuple[int, float], symbol: Symbol) -> Transition:
    """Upweight abuse that follows a target, and match violence only when its object is a target."""
    scope, pending_weight = state
    next_state = _update_scope(scope, symbol, Symbol.TARGET), {
        Symbol.VIOLENCE: HARM,
        Symbol.MENACE: THREAT,
    }.get(symbol, 0)
    if symbol == Symbol.ABUSE:
        return next_state, Symbol.MATCH, TARGETED if scope else 1.0
    if symbol == Symbol.TARGET and pending_weight:
        return next_state, Symbol.MATCH, pending_weight
    return next_state, symbol, 1.0


def _negation_step(scope: int, symbol: Symbol) -> Transition:
    return (
        _update_scope(scope, symbol, Symbol.NEGATION),
        symbol,
        NEGATED if scope and symbol == Symbol.MATCH else 1.0,
    )


def _reported_speech_step(state: tuple[bool, bool], symbol: Symbol) -> Transition:
    is_reported, is_quoted = state
    next_state = is_reported or symbol == Symbol.REPORT, is_quoted != (
        symbol == Symbol.QUOTE
    )
    weight = REPORTED if any(state) and symbol == Symbol.MATCH else 1.0
    return (
        (False, False) if symbol == Symbol.SENTENCE_END else next_state,
        symbol,
        weight,
    )


CASCADE = (
    Transducer(0, _insult_step),
    Transducer(0, _threat_step),
    Transducer((0, 0), _target_step),
    Transducer(0, _negation_step),
    Transducer((False, False), _reported_speech_step),
)


class Grammar:
    """Transition and weight tables for the composed :data:`CASCADE`'s reachable states. Resets after each sentence."""

    def __init__(self) -> None:
        transducer = reduce(compose, CASCADE)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._next, weights = [], []
        for state in states:
            transitions = [
                transducer.step(state, symbol)
                for symbol in Symbol
                if symbol <= Symbol.SENTENCE_END
            ]
            for next_state, _, _ in transitions:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            self._next.append(
                [state_ids[next_state] for next_state, _, _ in transitions]
            )
            weights.append(
                [
                    weight if output == Symbol.MATCH else 0.0
                    for _, output, weight in transitions
                ]
            )
        self._weights = np.array(weights)

    def match_weights(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of the match ending at each token, or 0. Sentences that cannot match are skipped."""
        is_end = symbols == Symbol.SENTENCE_END
        sentence_ids = np.cumsum(is_end) - is_end
        can_match = np.isin(
            sentence_ids,
            sentence_ids[(symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)],
        )
        candidate_symbols = symbols[can_match]
        transitions = self._next
        states = accumulate(
            candidate_symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        weights = np.zeros(len(symbols))
        weights[can_match] = self._weights[
            np.fromiter(states, np.intp, len(candidate_symbols)), candidate_symbols
        ]
        return weights
