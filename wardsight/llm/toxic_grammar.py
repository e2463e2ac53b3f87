"""Weighted pattern grammar for toxic clauses, composed from eight transducers over word classes.

The first five emit ``attack`` for an insult, ``name`` for an insult used as a form of address, and ``threat`` for a
stated intent to harm, a death wish or incitement to self-harm. The other three raise the cost of these symbols when
they are untargeted, negated or in reported speech. Costs are negative log weights.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, reduce

from wardsight.llm.transducers import Arc, Transducer

# Seed lexicon for each word class in English, German, French and Spanish. More insults are learned from labels.
WORD_CLASSES = {
    "insult": """asshole assholes bastard bastards bitch cretin dumbass idiot idiots imbecile jerk loser losers moron
        morons scum scumbag arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud cabrón estúpido
        gilipollas idiota imbécil""",
    "slight": """clown disgusting dumb filth fool freak garbage pathetic pig stupid trash ugly useless vermin worthless
        abschaum dumm erbärmlich minable ordure stupide basura inútil patético""",
    "intensifier": "absolute bloody complete damn fucking total utter verdammter putain maldito",
    "harm": """beat choke destroy hurt kill murder punch shoot stab strangle erschießen töten umbringen frapper tuer
        golpear matar""",
    "intent": "gonna going i'll shall we'll will werde werden allons vais vamos voy",
    "wish": "deserve hope hoping wish",
    "demise": "dead die rot suffer",
    "link": "all be both that to were would",
    "addressee": "u you",
    "target": "you're your bist dich dir euch toi tu vous eres tú usted",
    "reflexive": "yourself yourselves",
    "speaker": "i we ich wir j'ai je yo",
    "negation": """ain't aren't can't didn't doesn't don't isn't never nobody not wasn't weren't won't wouldn't kein
        keine nicht nie jamais pas no nunca""",
    "limiter": "just merely only nur seulement sólo",
    "report": """according alleged called claimed claims quoted reported said says shouted told wrote nannte sagte
        schrieb disait dit écrit dice dijo escribió""",
    "quote": '" “ ” „ « »',
    "pause": ", but aber mais pero",
    "stop": ". ! ? ;",
    "paragraph": "¶",
}
SYMBOLS = ("word", *WORD_CLASSES)
TRIGGER_CLASSES = ("insult", "slight", "harm", "wish")

_NEGATABLE_SYMBOLS = ("attack", "slight", "threat")
_HOSTILE_SYMBOLS = (*_NEGATABLE_SYMBOLS, "name")
_ALPHABET = (*SYMBOLS, "attack", "name", "threat")
# Symbols allowed between a subject and its verb.
_AUXILIARY_SYMBOLS = ("intensifier", "intent", "limiter", "link", "negation", "wish")

# Number of words for which a cue stays in scope.
_CONTEXT_WINDOW = 4
# An imperative verb must appear within this many words of the start of a command.
_COMMAND_WINDOW = 2

_INTENSIFIED_COST = -math.log(1.5)
_TARGETED_COST = -math.log(2.0)
_UNTARGETED_COSTS = {
    "attack": 0.0,
    "name": 0.0,
    "slight": -math.log(0.1),
    "threat": -math.log(0.05),
}
_NEGATED_COST = -math.log(0.05)
_REPORTED_SPEECH_COST = -math.log(0.1)


def _advance_cue_window(left: int, symbol: str, cue: str) -> int:
    return (
        _CONTEXT_WINDOW
        if symbol == cue
        else 0 if symbol == "pause" else max(left - 1, 0)
    )


def _insult_arcs(intensified: bool, symbol: str) -> Iterator[Arc]:
    """Emit ``attack`` for an insult, or for an ambiguous word (``slight``) preceded by an intensifier."""
    if symbol == "insult" or (symbol == "slight" and intensified):
        yield Arc("attack", False, _INTENSIFIED_COST if intensified else 0.0)
    else:
        yield Arc(symbol, symbol == "intensifier")


def _threat_arcs(left: int, symbol: str) -> Iterator[Arc]:
    """Emit ``threat`` for a harm verb within the context window of an intent cue."""
    yield Arc(
        "threat" if symbol == "harm" and left else symbol,
        _advance_cue_window(left, symbol, "intent"),
    )


def _death_wish_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Emit ``threat`` for a death wish aimed at the addressee.

    The wish cue must come just before the addressee or among the auxiliaries that follow.
    """
    has_wish, addressed = state
    if symbol == "addressee":
        yield Arc(symbol, (has_wish, True))
    elif addressed and symbol in _AUXILIARY_SYMBOLS:
        yield Arc(symbol, (has_wish or symbol == "wish", True))
    else:
        is_threat = symbol == "demise" and has_wish and addressed
        yield Arc(
            "threat" if is_threat else symbol,
            (symbol == "wish" or (has_wish and symbol == "link"), False),
        )


def _name_calling_arcs(addressed: bool, symbol: str) -> Iterator[Arc]:
    """Emit ``name`` for an attack that follows the addressee directly or with only abusive words in between."""
    if symbol == "addressee":
        yield Arc("target", True)
    else:
        still_addressed = addressed and symbol in ("attack", "intensifier", "slight")
        yield Arc(
            "name" if addressed and symbol == "attack" else symbol, still_addressed
        )


def _incitement_arcs(state: tuple[int, bool | None], symbol: str) -> Iterator[Arc]:
    """Emit ``threat`` for a command to self-harm.

    Paths branch on whether a reflexive follows the verb, and the branch that does not match is pruned.
    """
    left, expects_reflexive = state
    if expects_reflexive is not None and expects_reflexive != (symbol == "reflexive"):
        return
    if symbol == "harm" and left:
        yield Arc("harm", (0, False))
        yield Arc("threat", (0, True))
    elif symbol in ("reflexive", "target"):
        yield Arc("target", (0, None))
    else:
        yield Arc(
            symbol,
            (
                _COMMAND_WINDOW if symbol in ("pause", "quote") else max(left - 1, 0),
                None,
            ),
        )


def _target_arcs(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
    """Weight hostile symbols by whether a target appears nearby.

    A path may assume that a target follows, and is pruned if none appears within the lookahead window.
    """
    left, lookahead = state
    if lookahead and symbol != "target" and (lookahead == 1 or symbol == "pause"):
        return
    next_state = (
        _advance_cue_window(left, symbol, "target"),
        0 if symbol == "target" else max(lookahead - 1, 0),
    )
    if symbol not in _HOSTILE_SYMBOLS:
        yield Arc(symbol, next_state)
    elif left:
        yield Arc(symbol, next_state, _TARGETED_COST)
    else:
        yield Arc(symbol, next_state, _UNTARGETED_COSTS[symbol])
        yield Arc(symbol, (0, next_state[1] or _CONTEXT_WINDOW // 2), _TARGETED_COST)


def _negation_arcs(left: int, symbol: str) -> Iterator[Arc]:
    """Down-weight hostile symbols shortly after a negation. Name-calling is exempt, and "not only" does not negate."""
    next_state = (
        0 if symbol == "limiter" else _advance_cue_window(left, symbol, "negation")
    )
    yield Arc(
        symbol,
        next_state,
        _NEGATED_COST if left and symbol in _NEGATABLE_SYMBOLS else 0.0,
    )


def _reported_speech_arcs(state: tuple[bool, bool, bool], symbol: str) -> Iterator[Arc]:
    """Down-weight hostile symbols inside quotes, or between someone else's reporting verb and the next pause."""
    quoted, reported, first_person = state
    next_reported = (symbol == "report" and not first_person) or (
        reported and symbol not in ("pause", "quote")
    )
    next_state = (
        quoted != (symbol == "quote"),
        next_reported,
        symbol == "speaker" and not reported,
    )
    yield Arc(
        symbol,
        next_state,
        (
            _REPORTED_SPEECH_COST
            if (quoted or reported) and symbol in _HOSTILE_SYMBOLS
            else 0.0
        ),
    )


@cache
def grammar() -> Transducer:
    """Build the grammar by composing all eight transducers."""
    transducers = [
        Transducer.explore(_ALPHABET, False, _insult_arcs),
        Transducer.explore(_ALPHABET, 0, _threat_arcs),
        Transducer.explore(_ALPHABET, (False, False), _death_wish_arcs),
        Transducer.explore(_ALPHABET, False, _name_calling_arcs),
        Transducer.explore(
            _ALPHABET,
            (_COMMAND_WINDOW, None),
            _incitement_arcs,
            is_final=lambda state: not state[1],
        ),
        Transducer.explore(
            _ALPHABET, (0, 0), _target_arcs, is_final=lambda state: not state[1]
        ),
        Transducer.explore(_ALPHABET, 0, _negation_arcs),
        Transducer.explore(_ALPHABET, (False, False, False), _reported_speech_arcs),
    ]
    return reduce(Transducer.compose, transducers)


def compute_clause_weight(symbols: Sequence[str]) -> float:
    """Sum the hostile symbols' weights along a clause's best path. A plain insult weighs 1, and no match gives 0."""
    return sum(
        math.exp(-arc.cost)
        for arc in grammar().best_path(symbols)
        if arc.output in _HOSTILE_SYMBOLS
    )
