"""A grammar for abusive clauses, composed from five small transducers over token kinds.

The first two tag insults and threats as abuse. The others weight that abuse by whether it is targeted, negated or
reported speech. A clause's weights sum to its log-odds of being toxic.
"""

from enum import IntEnum
from functools import cache, reduce

from matinee.llm.transducers import Arc, CompiledTransducer, Transducer


class TokenKind(IntEnum):
    """The category of a word or punctuation mark in the grammar."""

    WORD = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    COMMA = 8
    CLAUSE_END = 9
    LINE_END = 10
    ABUSE = 11


# Common English words of each kind. Additional insults in any language are learned from labeled data.
SEED_WORDS = {
    TokenKind.INSULT: (
        "asshole bastard bitch cretin dickhead disgusting dumb dumbass fool idiot idiotic idiots imbecile jerk loser"
        " losers moron morons pathetic scum scumbag stupid ugly useless vermin worthless"
    ),
    TokenKind.VIOLENCE: "attack beat burn choke destroy hang hurt kill murder punch shoot smash stab strangle torture",
    TokenKind.INTENT: "deserve deserves going gonna i'd i'll shall should wanna want we'll will",
    TokenKind.TARGET: "her him them u you you'll you're your yours yourself yourselves",
    TokenKind.NEGATION: (
        "ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not shouldn't"
        " wasn't weren't won't wouldn't"
    ),
    TokenKind.REPORT: "according alleged called claimed claims quoted reported said says shouted told tweeted wrote yelled",
    TokenKind.CLAUSE_END: "although but however whereas",
}
MARKS = {
    '"': TokenKind.QUOTE,
    ",": TokenKind.COMMA,
    "\n": TokenKind.LINE_END,
} | dict.fromkeys(".!?;", TokenKind.CLAUSE_END)

# Prior log-odds, with "clause" as the intercept. An insult alone is toxic; a threat is toxic only if targeted.
PRIOR_WEIGHTS = {
    "clause": -3.0,
    "insult": 4.5,
    "threat": 2.5,
    "violence": 0.5,
    "target": 2.0,
    "negated": -5.0,
    "reported": -5.0,
}

# Window size of each cue, in tokens.
_INTENT_WINDOW = 3
_TARGET_WINDOW = 5
_OBJECT_WINDOW = 3
_NEGATION_WINDOW = 4

_CLAUSE_TERMINATORS = (TokenKind.CLAUSE_END, TokenKind.LINE_END)


def _insult_transition(state: None, kind: TokenKind) -> Arc:
    return (
        Arc(state, TokenKind.ABUSE, ("insult",))
        if kind == TokenKind.INSULT
        else Arc(state, kind)
    )


def _threat_transition(reach: int, kind: TokenKind) -> Arc:
    """Tag violence as a threat when it closely follows an intent word, as in "I will kill"."""
    if kind == TokenKind.VIOLENCE:
        return Arc(0, TokenKind.ABUSE, ("threat" if reach else "violence",))
    return Arc(
        _INTENT_WINDOW if kind == TokenKind.INTENT else _decrement_window(reach, kind),
        kind,
    )


def _target(state: tuple[TokenKind, int], kind: TokenKind) -> Arc:
    """Tag abuse as targeted when a target word closely precedes or follows it: "you are an idiot", "hurt you"."""
    expected_kind, reach = state
    if reach and kind == expected_kind:
        return Arc((TokenKind.WORD, 0), kind, ("target",))
    if kind == TokenKind.TARGET:
        return Arc((TokenKind.ABUSE, _TARGET_WINDOW), kind)
    if kind == TokenKind.ABUSE:
        return Arc((TokenKind.TARGET, _OBJECT_WINDOW), kind)
    reach = _decrement_window(reach, kind)
    return Arc((expected_kind if reach else TokenKind.WORD, reach), kind)


def _negation_transition(reach: int, kind: TokenKind) -> Arc:
    """Tag abuse as negated when it closely follows a negation with no comma in between: "you are not stupid"."""
    weight = ("negated",) if reach and kind == TokenKind.ABUSE else ()
    reach = 0 if kind == TokenKind.COMMA else _decrement_window(reach, kind)
    return Arc(_NEGATION_WINDOW if kind == TokenKind.NEGATION else reach, kind, weight)


def _reported_speech_transition(state: tuple[bool, bool], kind: TokenKind) -> Arc:
    """Tag abuse as reported when it follows a word like "said" in the same clause or is quoted within a line."""
    is_reported, is_quoted = state
    weight = (
        ("reported",) if kind == TokenKind.ABUSE and (is_reported or is_quoted) else ()
    )
    is_reported = (
        kind == TokenKind.REPORT or is_reported and kind not in _CLAUSE_TERMINATORS
    )
    is_quoted = is_quoted != (kind == TokenKind.QUOTE) and kind != TokenKind.LINE_END
    return Arc((is_reported, is_quoted), kind, weight)


TRANSDUCERS = (
    Transducer(None, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer((TokenKind.WORD, 0), _target),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


@cache
def machine() -> CompiledTransducer:
    """Compose and compile the five transducers. The result resets to its start state at the end of each line."""
    return CompiledTransducer(
        reduce(Transducer.compose, TRANSDUCERS), list(TokenKind), list(PRIOR_WEIGHTS)
    )


def _decrement_window(reach: int, kind: TokenKind) -> int:
    return 0 if kind in _CLAUSE_TERMINATORS else max(reach - 1, 0)
