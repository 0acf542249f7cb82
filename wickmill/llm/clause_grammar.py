"""A weighted finite-state grammar for abusive clauses, composed from five small transducers.

Each transducer maps one input symbol per token to an output symbol and a multiplicative weight.
Two rewrite insults and threats as attacks; the others weight an attack by whether it is negated,
reported speech, or aimed at a person. Their composition compiles to a single transition table
that scores many clauses in a vectorized pass.
"""

from collections.abc import Callable, Hashable
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

SYMBOLS = range(15)
WORD, END, PAUSE, QUOTE, INSULT, BOOSTER, INTENT, HARM, DEFEAT = SYMBOLS[:9]
TARGET, SPEAKER, VOW, NEGATOR, REPORTER, ATTACK = SYMBOLS[9:]

# English words for each symbol. Additional insults are learned from labelled data.
LEXICON = {
    INSULT: """idiot idiots idiotic moron morons moronic imbecile imbeciles cretin stupid dumb
        loser losers jerk scum scumbag bastard asshole pathetic worthless disgusting""",
    BOOSTER: "absolute complete total utter totally utterly such damn bloody fucking",
    INTENT: "will shall gonna going should deserve deserves hope go",
    HARM: "kill murder hurt stab shoot strangle punch die suffer",
    DEFEAT: "beat destroy",
    SPEAKER: "i we i'm we're i've we've",
    VOW: "i'll we'll",
    TARGET: "you your you're yours yourself yourselves u he she he's she's him her they're them",
    NEGATOR: """not never nobody neither nor isn't aren't wasn't weren't don't doesn't won't
        wouldn't""",
    REPORTER: "said says wrote writes called calls told claimed shouted quoted reported threatened",
    PAUSE: "but however because although",
}

# Maximum number of words between a cue and the word it governs.
_MAX_SCOPE_LENGTH = 3


class Transducer(NamedTuple):
    """A deterministic weighted transducer.

    ``step`` maps a state and an input symbol to the next state, an output symbol and a weight.
    ``final`` returns the weight of ending a clause in a given state.
    """

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state: tuple, symbol: int) -> tuple[tuple, int, float]:
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    def final(state: tuple) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), step, final)


def build_insult_transducer(boosted_weight: float = 1.5) -> Transducer:
    """Rewrite insults as attacks, weighted higher directly after an intensifier like "utter"."""

    def step(after_booster: bool, symbol: int) -> tuple[bool, int, float]:
        if symbol == INSULT:
            return False, ATTACK, boosted_weight if after_booster else 1.0
        return symbol == BOOSTER, symbol, 1.0

    return Transducer(False, step)


def build_threat_transducer(
    weight: float = 1.5, ambiguous_weight: float = 0.3
) -> Transducer:
    """Rewrite intent followed by harm as an attack if it has a target.

    Examples are "will hurt you" and "you should die". Verbs that just as often refer to winning a
    game get ``ambiguous_weight``.
    """
    attack_weights = {"attack": weight, "taunt": ambiguous_weight}
    transitions = {
        ("idle", TARGET): "victim",
        ("idle", INTENT): "intent",
        ("intent", TARGET): "doomed",
        ("intent", HARM): "harm",
        ("intent", DEFEAT): "defeat",
        ("harm", TARGET): "attack",
        ("defeat", TARGET): "taunt",
        ("victim", INTENT): "doomed",
        ("doomed", INTENT): "doomed",
        ("doomed", HARM): "attack",
        ("doomed", DEFEAT): "taunt",
    }

    def step(state: tuple[str, int], symbol: int) -> tuple[tuple[str, int], int, float]:
        (phase, scope), input_symbol = state, INTENT if symbol == VOW else symbol
        next_phase = transitions.get((phase, input_symbol)) or transitions.get(
            ("idle", input_symbol)
        )
        if next_phase in attack_weights:
            return ("idle", 0), ATTACK, attack_weights[next_phase]
        if next_phase:
            return (next_phase, _MAX_SCOPE_LENGTH - 1), symbol, 1.0
        return (
            (phase, scope - 1) if scope and symbol != PAUSE else ("idle", 0),
            symbol,
            1.0,
        )

    return Transducer(("idle", 0), step)


def build_target_transducer(targeted_weight: float = 3.0) -> Transducer:
    """Upweight clauses that address or refer to a person."""

    def step(has_target: bool, symbol: int) -> tuple[bool, int, float]:
        return has_target or symbol == TARGET, symbol, 1.0

    return Transducer(
        False, step, lambda has_target: targeted_weight if has_target else 1.0
    )


def build_negation_transducer(negated_weight: float = 0.05) -> Transducer:
    """Downweight attacks shortly after a negator. A pause or a new "I" ends the negation scope."""

    def step(scope: int, symbol: int) -> tuple[int, int, float]:
        if symbol == NEGATOR:
            return _MAX_SCOPE_LENGTH + 1, symbol, 1.0
        if symbol == ATTACK:
            return scope, symbol, negated_weight if scope else 1.0
        ends_scope = symbol in (PAUSE, SPEAKER, VOW)
        return 0 if ends_scope else max(scope - (symbol == WORD), 0), symbol, 1.0

    return Transducer(0, step)


def build_reported_speech_transducer(reported_weight: float = 0.1) -> Transducer:
    """Downweight attacks that are quoted or attributed to someone else by a reporting verb."""

    def step(
        state: tuple[bool, ...], symbol: int
    ) -> tuple[tuple[bool, ...], int, float]:
        reported, quoted, after_speaker = state
        weight = reported_weight if symbol == ATTACK and (reported or quoted) else 1.0
        reported = reported or (symbol == REPORTER and not after_speaker)
        return (
            (reported, quoted != (symbol == QUOTE), symbol == SPEAKER),
            symbol,
            weight,
        )

    return Transducer((False, False, False), step)


class Grammar(NamedTuple):
    """A transducer compiled to tables indexed by state and symbol.

    ``attacks`` is 0 for arcs that do not emit an attack.
    """

    successors: np.ndarray
    attacks: np.ndarray
    finals: np.ndarray

    def clause_scores(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        quoted: ArrayLike = False,
    ) -> np.ndarray:
        """Score each clause as the sum of its attack weights times its final state weight.

        A ``quoted`` clause starts in the state that follows an opening quotation mark.
        """
        states = np.zeros(len(starts), np.intp)
        scores = np.zeros(len(starts))
        states[quoted] = self.successors[0, QUOTE]
        active, offset = np.arange(len(starts)), 0
        while len(active := active[starts[active] + offset < ends[active]]):
            arcs = states[active], symbols[starts[active] + offset]
            scores[active] += self.attacks[arcs]
            states[active] = self.successors[arcs]
            offset += 1
        return scores * self.finals[states]


def compile_transducer(transducer: Transducer) -> Grammar:
    """Enumerate the reachable states, with the start state as 0, and build transition tables."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    successors, attacks = [], []
    for state in states:
        arcs = [transducer.step(state, symbol) for symbol in SYMBOLS]
        for next_state, _, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
        successors.append([state_ids[next_state] for next_state, _, _ in arcs])
        attacks.append([weight * (output == ATTACK) for _, output, weight in arcs])
    finals = [transducer.final(state) for state in states]
    return Grammar(np.array(successors), np.array(attacks), np.array(finals))


def build_abuse_transducers() -> list[Transducer]:
    """Build the cascade. Target detection runs first because a threat can rewrite its target."""
    return [
        build_target_transducer(),
        build_insult_transducer(),
        build_threat_transducer(),
        build_negation_transducer(),
        build_reported_speech_transducer(),
    ]


def build_abuse_grammar() -> Grammar:
    """Compose the five transducers and compile them into a single grammar."""
    return compile_transducer(reduce(compose, build_abuse_transducers()))
