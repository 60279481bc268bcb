"""A weighted finite-state grammar for scoring abusive clauses (Mohri 1997).

Words are mapped to symbols. Five small transducers each detect one feature: insults, threats,
negation, reported speech and the presence of a target. They are composed into one deterministic
transducer that scores a clause in a single pass.
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple

SYMBOLS = range(10)
WORD, INSULT, BOOSTER, HARM, INTENT, TARGET, NEGATOR, REPORT, QUOTE, ATTACK = SYMBOLS

# Lexicon for each symbol, with one line each for English, German, French and Spanish. The insults
# are only a seed list; ``toxicity.fit_toxicity`` learns more.
SYMBOL_WORDS = {
    INSULT: """
        asshole bastard bitch idiot idiots imbecile loser moron morons scum stupid worthless
        abschaum arschloch dummkopf trottel
        abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil
    """,
    BOOSTER: """
        absolute complete fucking total utter
        verdammter völliger
        espèce putain
        maldito pedazo
    """,
    HARM: """
        hurt kill murder shoot stab strangle
        erschießen töten umbringen
        étrangler tuer
        apuñalar matar mataré
    """,
    INTENT: """
        going gonna i'll should we'll will
        werde werden
        allons vais
        vamos voy
    """,
    TARGET: """
        you you're your yourself
        dein deine dich dir euch
        toi tu vous
        eres tú usted ustedes
    """,
    NEGATOR: """
        aren't don't isn't never no not wasn't won't wouldn't
        kein keine nicht niemals
        jamais pas
        jamás nunca
    """,
    REPORT: """
        according called claimed quoted said says shouted wrote
        nannte sagte schrieb
        dit écrit selon
        dijo escribió llamó según
    """,
    QUOTE: '" “ ” „ « »',
}
WORD_SYMBOLS = {
    word: symbol for symbol, words in SYMBOL_WORDS.items() for word in words.split()
}

# Number of words after an intent marker or negator that fall within its scope.
SCOPE_WORDS = 4

BOOSTED = 1.5
THREATENED = 1.0
BARE_HARM = 0.1
NEGATED = 0.2
REPORTED = 0.2
AIMED = 3.0

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A weighted finite-state transducer with start state 0.

    ``arcs[state][symbol]`` holds the next state, output symbol and weight.
    """

    arcs: list[list[Arc]]
    final_weights: list[float]

    def weigh(self, tokens: Iterable[tuple[int, float]]) -> float:
        """Return the sum of a clause's attack weights multiplied by its final state's weight."""
        state, total = 0, 0.0
        for symbol, word_weight in tokens:
            state, output, weight = self.arcs[state][symbol]
            if output == ATTACK:
                total += weight * word_weight
        return total * self.final_weights[state]


def build_transducer(
    start_state: Hashable,
    transition: Callable[[Hashable, int], Arc],
    final_weight: Callable[[Hashable], float] = lambda state: 1.0,
) -> Transducer:
    """Build a transducer over all states reachable from ``start_state`` via ``transition``."""
    states = [start_state]
    state_ids = {start_state: 0}
    arcs = []
    for state in states:
        arcs.append([])
        for next_state, output, weight in (
            transition(state, symbol) for symbol in SYMBOLS
        ):
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[-1].append((state_ids[next_state], output, weight))
    return Transducer(arcs, [final_weight(state) for state in states])


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding ``first`` into ``second`` and multiplying their weights."""

    def transition(state: tuple[int, int], symbol: int) -> Arc:
        first_state, intermediate, first_weight = first.arcs[state[0]][symbol]
        second_state, output, second_weight = second.arcs[state[1]][intermediate]
        return (first_state, second_state), output, first_weight * second_weight

    return build_transducer(
        (0, 0),
        transition,
        lambda s: first.final_weights[s[0]] * second.final_weights[s[1]],
    )


def _insult_transition(boosted: bool, symbol: int) -> Arc:
    if symbol == INSULT:
        return False, ATTACK, BOOSTED if boosted else 1.0
    return symbol == BOOSTER, symbol, 1.0


def _threat_transition(scope: int, symbol: int) -> Arc:
    if symbol == HARM:
        return 0, ATTACK, THREATENED if scope else BARE_HARM
    return SCOPE_WORDS if symbol == INTENT else max(0, scope - 1), symbol, 1.0


def _negation_transition(scope: int, symbol: int) -> Arc:
    weight = NEGATED if scope and symbol == ATTACK else 1.0
    return SCOPE_WORDS if symbol == NEGATOR else max(0, scope - 1), symbol, weight


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    reported, quoted = state
    weight = REPORTED if (reported or quoted) and symbol == ATTACK else 1.0
    return (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, weight


def _target_transition(aimed: bool, symbol: int) -> Arc:
    return aimed or symbol == TARGET, symbol, 1.0


def build_abuse_grammar() -> Transducer:
    """Build the composed grammar. An unmodified insult scores 1, or 3 if it targets someone."""
    transducers = [
        build_transducer(False, _insult_transition),
        build_transducer(0, _threat_transition),
        build_transducer(
            False, _target_transition, lambda aimed: AIMED if aimed else 1.0
        ),
        build_transducer(0, _negation_transition),
        build_transducer((False, False), _reported_speech_transition),
    ]
    return reduce(compose, transducers)
