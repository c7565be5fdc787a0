"""Normalize text to reverse common word obfuscations, such as homoglyphs and leetspeak."""

import re
import unicodedata
from functools import partial

# Map Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авеёкмнорстухѕіїјһԁԛԝ" "αβεηικνορτυχω" "ΖΗΜΝΥ",
    "abeekmhopctyxsiijhdqw" "abenikvoptuxw" "zhmny",
)
# Map leetspeak digits and symbols to letters. 1 is handled separately, as it can mean i or l.
_LEETSPEAK_MAP = str.maketrans("034578@$", "oeastbas")

# Digits are decoded next to a letter, and symbols only before one: "h3ll0", "$cam", but not "45$".
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$]+")


class _CharNormalizationCache(dict):
    """Translation table that computes and caches each character's normalized form on first use."""

    def __missing__(self, code_point: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(code_point)).translate(
            _HOMOGLYPHS
        )
        self[code_point] = "".join(
            map(_replace_non_word_char, normalized.casefold().translate(_HOMOGLYPHS))
        )
        return self[code_point]


_CHAR_NORMALIZATION_CACHE = _CharNormalizationCache()


def normalize_words(text: str, one_as: str = "i") -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and leetspeak with plain letters.

    Full-width and styled letters are normalized, and invisible characters are removed. Accented
    letters are preserved because they distinguish words. Any other non-alphanumeric character is
    a word separator. A 1 within a word is replaced with ``one_as``.
    """
    normalized = unicodedata.normalize("NFC", text).translate(_CHAR_NORMALIZATION_CACHE)
    substitutes = _LEETSPEAK_MAP | {ord("1"): one_as}
    return _LEETSPEAK_PATTERN.sub(
        partial(_decode_leetspeak, substitutes), normalized
    ).split()


def _replace_non_word_char(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return ""
    return character if category[0] in "LMN" or character in "@$" else " "


def _decode_leetspeak(substitutes: dict, match: re.Match) -> str:
    matched_text, text, (start, end) = match[0], match.string, match.span()
    if text[end : end + 1].isalpha():
        return matched_text.translate(substitutes)
    digits = matched_text.replace("@", " ").replace("$", " ")
    return (
        digits.translate(substitutes) if text[start - 1 : start].isalpha() else digits
    )
