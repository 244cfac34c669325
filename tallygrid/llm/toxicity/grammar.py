"""Toxicity grammar composed of five weighted finite-state transducers over token tags.

The first two mark exactly one token in a clause as its abusive core. The others reweight that core
based on context. A clause's weight is the sum over all candidate cores; a bare insult has weight 1.
"""

from collections.abc import Iterator
from enum import IntEnum, auto
from functools import cache, reduce

from tallygrid.llm.toxicity.transducers import Arc, Transducer

# Number of tokens for which a cue stays in scope.
_CONTEXT_WINDOW = 4

_UNINTENDED_HARM_WEIGHT = 0.15
_TARGETED_WEIGHT = 4.0
_UNTARGETED_THREAT_WEIGHT = 0.05
_NEGATION_WEIGHT = 0.05
_REPORTED_SPEECH_WEIGHT = 0.15


class Tag(IntEnum):
    """Token classes, plus the two core tags emitted by the grammar."""

    OTHER = auto()
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    INSULT_CORE = auto()
    THREAT_CORE = auto()


_CORE_TAGS = (Tag.INSULT_CORE, Tag.THREAT_CORE)


def build_insult_transducer() -> Transducer:
    """Build a transducer that marks at most one insult as the core."""

    def step(has_core: bool, tag: Tag) -> Iterator[Arc]:
        if tag != Tag.INSULT:
            yield Arc(tag, has_core)
        elif not has_core:
            yield Arc(Tag.INSULT_CORE, True)

    return Transducer.build(Tag, False, step)


def build_threat_transducer() -> Transducer:
    """Build a transducer that marks a harm verb as the core unless an insult is marked.

    The verb gets full weight only after an intent cue.
    """

    def step(state: tuple[bool, int], tag: Tag) -> Iterator[Arc]:
        has_core, intent_scope = state
        if tag not in (Tag.HARM, Tag.INSULT_CORE):
            yield Arc(tag, (has_core, _update_cue_scope(intent_scope, tag, Tag.INTENT)))
        elif not has_core and tag == Tag.HARM:
            yield Arc(
                Tag.THREAT_CORE,
                (True, 0),
                1.0 if intent_scope else _UNINTENDED_HARM_WEIGHT,
            )
        elif not has_core:
            yield Arc(tag, (True, 0))

    return Transducer.build(Tag, (False, 0), step, final_weight=lambda state: state[0])


def target() -> Transducer:
    """Build a transducer that upweights a core with a nearby target on either side.

    Untargeted threats are downweighted.
    """

    def step(state: tuple[Tag | None, int], tag: Tag) -> Iterator[Arc]:
        # Before a core, scope tracks the last target; after an untargeted core, it tracks the core.
        untargeted_core, scope = state
        if tag in _CORE_TAGS:
            yield (
                Arc(tag, (None, 0), _TARGETED_WEIGHT)
                if scope
                else Arc(tag, (tag, _CONTEXT_WINDOW))
            )
        elif not untargeted_core:
            yield Arc(tag, (None, _update_cue_scope(scope, tag, Tag.TARGET)))
        elif tag == Tag.TARGET and scope:
            yield Arc(tag, (None, 0), _TARGETED_WEIGHT)
        else:
            yield Arc(tag, (untargeted_core, max(scope - 1, 0)))

    def final_weight(state: tuple[Tag | None, int]) -> float:
        return _UNTARGETED_THREAT_WEIGHT if state[0] == Tag.THREAT_CORE else 1.0

    return Transducer.build(Tag, (None, 0), step, final_weight)


def build_negation_transducer() -> Transducer:
    """Build a transducer that downweights a core in a negation's scope. A pause ends the scope."""

    def step(scope: int, tag: Tag) -> Iterator[Arc]:
        next_scope = (
            0 if tag == Tag.PAUSE else _update_cue_scope(scope, tag, Tag.NEGATION)
        )
        yield Arc(
            tag, next_scope, _NEGATION_WEIGHT if scope and tag in _CORE_TAGS else 1.0
        )

    return Transducer.build(Tag, 0, step)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights a core inside quotes or after a reporting verb."""

    def step(state: tuple[bool, bool], tag: Tag) -> Iterator[Arc]:
        is_reported, is_quoted = state
        next_state = is_reported or tag == Tag.REPORT, is_quoted != (tag == Tag.QUOTE)
        yield Arc(
            tag,
            next_state,
            _REPORTED_SPEECH_WEIGHT if any(state) and tag in _CORE_TAGS else 1.0,
        )

    return Transducer.build(Tag, (False, False), step)


@cache
def abusive_clause() -> Transducer:
    """Compose the five transducers into the full grammar."""
    return reduce(
        Transducer.compose,
        [
            build_insult_transducer(),
            build_threat_transducer(),
            target(),
            build_negation_transducer(),
            build_reported_speech_transducer(),
        ],
    )


def _update_cue_scope(scope: int, tag: Tag, cue: Tag) -> int:
    return _CONTEXT_WINDOW if tag == cue else max(scope - 1, 0)
