"""Normalize company names so that spelling variants compare equal."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal suffixes and connector words that do not help distinguish companies.
NAME_STOP_WORDS = (
    "ag and bv co company corp corporation gmbh inc incorporated limited llc llp ltd ltda nv plc "
    "pty pvt sa sarl srl the"
).split()

# Map accented Latin letters to base letters. Letters with a stroke have no Unicode decomposition.
_ACCENT_MAP = {"đ": "d", "ł": "l", "ø": "o"} | {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def tokenize_name(name: Column) -> Column:
    """Split a company name into normalized tokens, preserving their order.

    Folds case and strips accents, punctuation, stop words and any "c/o" suffix.
    """
    # Uppercase first so that ß expands to ss.
    normalized = F.translate(
        F.lower(F.upper(name)), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    cleaned = F.regexp_replace(
        normalized, r"(?s)\sc/o\s.*|[.'’\p{InCombiningDiacriticalMarks}]", ""
    )
    tokens = F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.filter(tokens, lambda token: ~token.isin(NAME_STOP_WORDS))
