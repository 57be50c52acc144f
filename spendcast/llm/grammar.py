"""Weighted finite-state transducers over the marked words of a text.

A transducer reads one symbol at a time, changes its state and writes one
symbol. ``compose`` feeds one transducer's output to the next, giving a single
machine that runs over a text once. The chain below decides, for each insult
or threat, whether it is aimed at somebody, negated, or only reported.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Symbols read: insult, threat, target (somebody addressed or named), negation,
# reported speech, end of a clause, end of a sentence.
INSULT, THREAT, TARGET, NOT, SAID, CLAUSE, SENTENCE = "ihtns,."
# What a matched word may become: aimed, bare, negated, reported.
OUTCOMES = {"A": "aimed insult", "I": "insult", "N": "negated insult", "R": "reported insult", "T": "threat", "M": "negated threat", "Q": "reported threat"}


@dataclass(frozen=True)
class Transducer:
    """``arcs`` maps (state, symbol) to (next state, symbol written); any other symbol is copied and keeps the state."""

    start: str
    arcs: dict[tuple[str, str], tuple[str, str]]

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def states(self) -> set[str]:
        return {self.start} | {s for s, _ in self.arcs} | {s for s, _ in self.arcs.values()}

    def run(self, symbols: Iterable[str]) -> str:
        state, out = self.start, []
        for symbol in symbols:
            state, written = self.step(state, symbol)
            out.append(written)
        return "".join(out)


def compose(first: Transducer, second: Transducer, alphabet: str) -> Transducer:
    """The transducer that does what ``second`` does to what ``first`` writes."""
    arcs = {}
    for a in first.states():
        for b in second.states():
            for symbol in alphabet:
                next_a, written = first.step(a, symbol)
                next_b, last = second.step(b, written)
                arcs[f"{a}/{b}", symbol] = f"{next_a}/{next_b}", last
    return Transducer(f"{first.start}/{second.start}", arcs)


#: Words after a verb of saying are reported until the sentence ends.
REPORTED = Transducer("own", {("own", SAID): ("said", SAID), ("said", INSULT): ("said", "R"), ("said", THREAT): ("said", "Q"), ("said", SENTENCE): ("own", SENTENCE)})
#: A negation holds until the clause ends or one word has used it.
NEGATED = Transducer("plain", {("plain", NOT): ("not", NOT), ("not", INSULT): ("plain", "N"), ("not", THREAT): ("plain", "M"), ("not", CLAUSE): ("plain", CLAUSE), ("not", SENTENCE): ("plain", SENTENCE)})
#: An insult is aimed if its clause has named somebody before it.
AIMED = Transducer("none", {("none", TARGET): ("some", TARGET), ("some", INSULT): ("some", "A"), ("none", INSULT): ("none", "I"), ("none", THREAT): ("none", "T"), ("some", THREAT): ("some", "T"), ("some", CLAUSE): ("none", CLAUSE), ("some", SENTENCE): ("none", SENTENCE)})

ALPHABET = INSULT + THREAT + TARGET + NOT + SAID + CLAUSE + SENTENCE
CLAUSES = compose(compose(REPORTED, NEGATED, ALPHABET), AIMED, ALPHABET)
