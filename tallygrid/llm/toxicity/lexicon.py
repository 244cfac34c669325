"""Split text into clauses, tag the tokens and score each clause with the grammar."""

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick

from tallygrid.llm.toxicity.grammar import Tag, abusive_clause

# A term is an exact word, or a stem plus this wildcard to match any longer word with that prefix.
WILDCARD = "*"
STEM_LENGTHS = range(4, 13)

# Common insults in English, German, French and Spanish. More are learned from labelled documents.
SEED_INSULTS = """
    asshole assholes bastard bastards bitch bitches cretin cretins dickhead dimwit dumbass halfwit
    idiot idiots imbecile imbeciles jackass loser losers moron morons scum scumbag scumbags stupid
    abschaum arschloch dummkopf mistkerl schlampe trottel vollidiot
    abruti connard connasse crétin imbécile salaud salope
    cabrón estúpida estúpido gilipollas idiota imbécil pendejo
"""

# The grammar's cue words in the same four languages.
CUES = {
    Tag.HARM: """
        behead hurt kill lynch murder punch rape shoot slaughter stab strangle torture
        abstechen erschießen töten umbringen égorger massacrer tuer apuñalar degollar matar
    """,
    Tag.INTENT: """
        deserve deserves go going gonna i'll must shall should wanna want we'll will
        werde werden allons vais va vamos voy
    """,
    Tag.TARGET: """
        he's her him she's them they're u you you're your yourself yourselves
        dich dir du euch te toi tu vous eres sois tú usted ustedes
    """,
    Tag.NEGATION: """
        ain't aren't can't didn't doesn't don't hardly isn't neither never no nobody nor not wasn't
        weren't won't wouldn't kein keine nicht nie niemals jamais pas jamás nunca
    """,
    Tag.REPORT: """
        according alleged called calling calls claimed claims quoted reported said says shouted
        testified threatened told tweeted wrote yelled
        nannte sagte schrieb dit écrit traité dijo escribió llamó
    """,
    Tag.QUOTE: '" “ ” „ « »',
    Tag.PAUSE: ", : but aber sondern mais pero sino",
}

_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r"""\w+(?:'\w+)?|[,:"“”„«»]""")
_QUOTE = re.compile('["“”„«»]')
_TAG_OF_CUE = {word: tag for tag, words in CUES.items() for word in words.split()}


def normalize_text(text: str) -> str:
    """Lowercase the text and normalize apostrophes."""
    return text.lower().replace("’", "'")


def extract_distinct_words(text: str) -> set[str]:
    """Return the distinct words that could be learned as insults, excluding cue words."""
    return {
        _strip_clitic(token)
        for token in set(_TOKEN.findall(normalize_text(text))) - set(_TAG_OF_CUE)
    }


def get_matching_terms(word: str) -> list[str]:
    """Return all terms that match a word, most specific first."""
    return [
        word,
        *(word[:n] + WILDCARD for n in reversed(STEM_LENGTHS) if n < len(word)),
    ]


class ClauseScorer:
    """Score clauses using the grammar and per-term insult weights between 0 and 1.

    Each word takes the weight of its most specific matching term.
    """

    def __init__(self, insults: Mapping[str, float]):
        self._insults = insults
        self._readings = lru_cache(maxsize=100_000)(self._read_token)
        self._triggers = ahocorasick.Automaton()
        for term in [*insults, *CUES[Tag.HARM].split()]:
            self._triggers.add_word(term.removesuffix(WILDCARD), None)
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield each clause accepted by the grammar, lowercased, with its weight.

        An open quotation carries across clauses and resets at the end of the line.
        """
        for line in filter(self._could_match, normalize_text(text).split("\n")):
            is_quoted = False
            for clause in _CLAUSE.findall(line):
                if self._could_match(clause):
                    tokens = ['"'] * is_quoted + _TOKEN.findall(clause)
                    if weight := abusive_clause().weigh(map(self._readings, tokens)):
                        yield clause.strip(), weight
                is_quoted ^= len(_QUOTE.findall(clause)) % 2 == 1

    def _could_match(self, text: str) -> bool:
        """Prefilter for an insult or harm verb, since the grammar cannot match without one."""
        return any(self._triggers.iter(text))

    def _read_token(self, token: str) -> list[tuple[Tag, float]]:
        tag = _TAG_OF_CUE.get(token, Tag.INSULT)
        weight = 1.0
        if tag not in (Tag.INSULT, Tag.HARM):
            return [(tag, weight)]
        if tag == Tag.INSULT:
            matched_terms = filter(
                self._insults.__contains__, get_matching_terms(_strip_clitic(token))
            )
            weight = self._insults.get(next(matched_terms, None), 0.0)
        return [(Tag.OTHER, 1.0), (tag, weight)] if weight else [(Tag.OTHER, 1.0)]


def _strip_clitic(token: str) -> str:
    """Strip the clitic from a token such as "idiot's" or "l'idiot" by keeping the longest part."""
    return max(token.split("'"), key=len) if "'" in token else token
