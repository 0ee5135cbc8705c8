"""A weighted finite-state grammar for detecting verbal attacks.

Tokens are mapped to symbol classes. Five small transducers are composed into one that scans a text in a single pass:
insults and threats are tagged as attacks, then down-weighted if they are negated, are reported speech, or occur in
a clause with no target. A threat, or an ambiguous insult describing an object, is only tagged as a `HINT`, which
counts if its clause mentions a person. Weights multiply along a path. Arcs refer to them by name, so that
their values can be fitted to labels afterwards.
"""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from math import prod

# Word and punctuation classes, plus the two output symbols of the insult and threat transducers.
SYMBOLS = range(17)
(
    WORD,
    INSULT,
    AMBIGUOUS,
    VIOLENCE,
    INTENT,
    TARGET,
    ARTICLE,
    THING,
    COPULA,
    NEGATION,
    REPORT,
) = SYMBOLS[:11]
QUOTE, PAUSE, STOP, BREAK, ATTACK, HINT = SYMBOLS[11:]
ATTACK_SYMBOLS = (ATTACK, HINT)
CLAUSE_ENDS = (PAUSE, STOP, BREAK)

# Names of the built-in weights. Each insult also has its own weight, keyed by the term.
THREAT = "<threat>"
NEGATED = "<negated>"
REPORTED = "<reported>"
UNTARGETED = "<untargeted>"
DOUBTED, IMPERSONAL = "<doubted>", "<impersonal>"

# Insults that also have a harmless sense.
AMBIGUOUS_INSULTS = "clown creep disgusting dumb fool freak garbage pathetic pig trash ugly useless worthless".split()

# Cue words in English, German, French and Spanish, plus punctuation, by symbol class.
CUE_WORDS = {
    TARGET: "you your you're yourself he she him her they them du dich dir ihr euch tu toi vous te eres usted vosotros",
    ARTICLE: "the a an some my our its",
    THING: "it this that",
    COPULA: "is are was were looks smells tastes",
    NEGATION: "not never no isn't aren't don't won't wouldn't nicht nie kein keine pas jamais nunca",
    REPORT: "said says wrote called calls claimed quoted sagte schrieb nannte dit écrit traité dijo escribió llamó",
    INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    VIOLENCE: "kill murder stab shoot strangle hurt töten umbringen erschießen tuer frapper matar golpear",
    QUOTE: '" “ ” „ « »',
    PAUSE: "; : but however aber sondern mais pero sino",
    STOP: ". ! ?",
}

# Number of following tokens in the scope of a negation or intent cue.
_CUE_WINDOW = 3
_TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[\"“”„«».!?;:\n]")
_STEM_WILDCARD = "*"

Arc = tuple[Hashable, int, tuple[str, ...]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer. `arcs[state, symbol]` is (next state, output symbol, weight names)."""

    start: Hashable
    arcs: dict[tuple[Hashable, int], Arc]

    @classmethod
    def tabulate(
        cls, start: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> "Transducer":
        """Build the transition table for all states reachable from `start`, assigning each an integer id."""
        arcs, states, state_ids = {}, [start], {start: 0}
        for state_id, state in enumerate(states):
            for symbol in SYMBOLS:
                next_state, output, weights = transition(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs[state_id, symbol] = state_ids[next_state], output, weights
        return cls(0, arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to `other` and multiplies their weights."""

        def transition(state: tuple, symbol: int) -> Arc:
            self_state, intermediate, self_weights = self.arcs[state[0], symbol]
            other_state, output, other_weights = other.arcs[state[1], intermediate]
            return (self_state, other_state), output, self_weights + other_weights

        return Transducer.tabulate((self.start, other.start), transition)


def _insult_transition(before: int, symbol: int) -> Arc:
    """Tag insults as attacks, or as hints if they are ambiguous and describe an object.

    A word describes an object if it follows an article ("the trash") or an object's copula ("it is ugly").
    """
    describes_object = symbol == AMBIGUOUS and before in (ARTICLE, COPULA)
    output = (
        HINT
        if describes_object
        else ATTACK if symbol in (INSULT, AMBIGUOUS) else symbol
    )
    if symbol in (ARTICLE, THING) or (before, symbol) == (THING, COPULA):
        return symbol, output, ()
    return (
        THING if before == ARTICLE and symbol in (WORD, AMBIGUOUS) else WORD,
        output,
        (),
    )


def _update_cue_window(left: int, symbol: int, cue: int) -> int:
    return (
        _CUE_WINDOW
        if symbol == cue
        else 0 if symbol in CLAUSE_ENDS else max(left - 1, 0)
    )


def _threat_transition(left: int, symbol: int) -> Arc:
    """Tag a violent verb as a hint if it falls within the window of an intent cue."""
    return (
        _update_cue_window(left, symbol, INTENT),
        HINT if left and symbol == VIOLENCE else symbol,
        (),
    )


def _negation_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Down-weight attacks within a negation window, which extends across consecutive attacks.

    An attack is `NEGATED` if it follows a target or an intent cue in its clause, and `DOUBTED` otherwise.
    """
    remaining, is_personal = state
    if remaining and symbol in ATTACK_SYMBOLS:
        return state, symbol, (NEGATED if is_personal else DOUBTED,)
    is_personal = symbol in (TARGET, INTENT) or (
        is_personal and symbol not in CLAUSE_ENDS
    )
    return (_update_cue_window(remaining, symbol, NEGATION), is_personal), symbol, ()


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Mark attacks as `REPORTED` after a reporting verb in the same sentence, or inside quotes on the same line."""
    in_report, in_quotes = state
    weights = (
        (REPORTED,) if symbol in ATTACK_SYMBOLS and (in_report or in_quotes) else ()
    )
    in_report = symbol == REPORT or (in_report and symbol not in (STOP, BREAK))
    return (
        (in_report, in_quotes != (symbol == QUOTE) and symbol != BREAK),
        symbol,
        weights,
    )


def _target_transition(owed: tuple[str, ...], symbol: int) -> Arc:
    """Track the end-of-clause penalty: none once a person is mentioned, and highest if the clause has only hints."""
    if symbol in CLAUSE_ENDS:
        return (IMPERSONAL,), symbol, owed
    return (
        (
            ()
            if symbol == TARGET
            else (UNTARGETED,) if owed and symbol == ATTACK else owed
        ),
        symbol,
        (),
    )


def build_transducers() -> list[Transducer]:
    """Build the grammar's five transducers, in the order in which they apply."""
    stages = [
        (WORD, _insult_transition),
        (0, _threat_transition),
        ((0, False), _negation_transition),
        ((False, False), _reported_speech_transition),
        ((IMPERSONAL,), _target_transition),
    ]
    return [Transducer.tabulate(*stage) for stage in stages]


def build_attack_transducer() -> Transducer:
    """Compose the full grammar into a single transducer."""
    return reduce(Transducer.compose, build_transducers())


class Grammar:
    """The attack transducer combined with an insult lexicon of whole words and stems ending in `*`."""

    def __init__(self, insults: Iterable[str]):
        self._machine = build_attack_transducer()
        self._words = {
            word: (symbol, THREAT)
            for symbol, words in CUE_WORDS.items()
            for word in words.split()
        }
        self._words["\n"] = BREAK, ""
        self._stems = {}
        for term in insults:
            term_class = AMBIGUOUS if term in AMBIGUOUS_INSULTS else INSULT
            (self._stems if term.endswith(_STEM_WILDCARD) else self._words)[
                term.removesuffix(_STEM_WILDCARD)
            ] = (term_class, term)
        self._stem = re.compile(
            "|".join(map(re.escape, sorted(self._stems, key=len, reverse=True)))
            or "(?!)"
        )
        lexicon = (self._words | self._stems).items()
        attack_words = [
            word
            for word, (symbol, _) in lexicon
            if symbol in (INSULT, AMBIGUOUS, VIOLENCE)
        ]
        self.trigger = "|".join(map(re.escape, attack_words))

    def _classify(self, token: str) -> tuple[int, str]:
        word = token.lower().replace("’", "'")
        for part in (word, *word.split("'")) if "'" in word else (word,):
            if part in self._words:
                return self._words[part]
            if stem := self._stem.match(part):
                return self._stems[stem[0]]
        return WORD, ""

    def clauses(
        self, text: str, weights: Mapping[str, float]
    ) -> Iterator[tuple[int, int, list[str], float]]:
        """Yield (start, stop, weight names, weight product) for each clause's top-scoring attack, if nonzero."""
        arcs, state, start, paths = self._machine.arcs, self._machine.start, None, []
        for token in _TOKEN_PATTERN.finditer(text + "\n"):
            symbol, term = self._classify(token[0])
            state, output, weight_names = arcs[state, symbol]
            start = token.start() if start is None else start
            if output in ATTACK_SYMBOLS:
                paths.append((term, *weight_names))
            elif output in CLAUSE_ENDS:
                if paths:
                    weight, path = max(
                        (
                            prod(weights[name] for name in path + weight_names),
                            path + weight_names,
                        )
                        for path in paths
                    )
                    if weight:
                        yield start, token.start(), list(path), weight
                start, paths = None, []
