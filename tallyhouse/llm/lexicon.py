"""A weighted toxicity lexicon and its matcher."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick

from tallyhouse.llm.folding import normalize_words

STEM_WILDCARD = "*"

# Added to every word count so that a single word cannot dominate the score of a short text.
_LENGTH_OFFSET = 100

# Placeholder for 1, which can mean i or l. Normalization removes all other occurrences of it.
_AMBIGUOUS_CHAR = "|"


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms``, plus ``exceptions`` that suppress any term matched inside them.

    Entries are words or phrases matched on word boundaries. A trailing ``*`` makes the last word a
    stem that matches by prefix. A text with a term density of ``threshold`` scores 0.5, and
    ``steepness`` controls the slope of the score at that point.
    """

    terms: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.2
    steepness: float = 4.0


# Common English insults and benign phrases containing them, as a baseline when labels are scarce.
STARTER_LEXICON = Lexicon(
    terms={
        "asshole*": 1.5,
        "bastard*": 1.0,
        "cretin*": 1.0,
        "dumbass*": 1.5,
        "go to hell": 1.5,
        "idiot*": 1.0,
        "imbecile*": 1.0,
        "kill yourself": 3.0,
        "moron*": 1.0,
        "piece of shit": 2.0,
        "scumbag*": 1.5,
        "shut up": 0.5,
    },
    exceptions=(
        "bastard sword*",
        "cretinism",
        "idiot proof*",
        "idiot savant*",
        "shut up shop",
    ),
)


class LexiconMatcher:
    """Aho-Corasick matcher that finds all of a lexicon's terms and exceptions in a single pass.

    The scan treats i, l and 1 as the same character, then verifies each match against the entry's
    spelling. As a result, "he1l" matches "hell", but "fail" does not match "fall".
    """

    def __init__(self, lexicon: Lexicon) -> None:
        entries = [
            *lexicon.terms.items(),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]
        weights = {
            _build_pattern(entry): weight
            for entry, weight in entries
            if normalize_words(entry)
        }
        self._automaton = ahocorasick.Automaton()
        for pattern, weight in weights.items():
            variants = self._automaton.get(_collapse_ambiguous_chars(pattern), ())
            self._automaton.add_word(
                _collapse_ambiguous_chars(pattern),
                (*variants, (pattern, len(pattern), weight)),
            )
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the total match weight divided by the cube root of the smoothed word count.

        This downweights isolated matches in long texts without diluting an abusive passage too
        much. Matches nested in a longer match are ignored, so exceptions suppress the terms they
        contain. Repeated matches of the same text are scaled logarithmically.
        """
        words = normalize_words(text, one_as=_AMBIGUOUS_CHAR)
        normalized = f" {' '.join(words)} "
        collapsed = _collapse_ambiguous_chars(normalized)
        matches = self._automaton.iter(collapsed) if len(self._automaton) else ()
        spans = sorted(
            (
                last - length + 1,
                -normalized.index(" ", last),
                weight is not None,
                -length,
                weight,
            )
            for last, variants in matches
            for pattern, length, weight in variants
            if _matches_pattern(normalized[last - length + 1 : last + 1], pattern)
        )
        match_counts, covered_end = Counter(), 0
        for start, negated_end, is_term, _, weight in spans:
            if -negated_end > covered_end:
                covered_end = -negated_end
                if is_term:
                    match_counts[collapsed[start:covered_end], weight] += 1
        total_weight = sum(
            weight * (1 + math.log10(n)) for (_, weight), n in match_counts.items()
        )
        return total_weight / (len(words) + _LENGTH_OFFSET) ** (1 / 3)


def _collapse_ambiguous_chars(normalized: str) -> str:
    return normalized.replace("l", "i").replace(_AMBIGUOUS_CHAR, "i")


def _matches_pattern(text: str, pattern: str) -> bool:
    return text == pattern or all(
        a in (b, _AMBIGUOUS_CHAR) for a, b in zip(text, pattern)
    )


def _build_pattern(entry: str) -> str:
    return f" {' '.join(normalize_words(entry))}" + (
        "" if entry.endswith(STEM_WILDCARD) else " "
    )
