"""Text quality metrics, each computed per row in O(n log n) time or better."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.columns import WORD_PATTERN, evaluate_once, split_words

_WINDOW_DOUBLINGS = 3
WINDOW_WORDS = 2**_WINDOW_DOUBLINGS

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_PUNCTUATION_PATTERN = r"\p{Punct}"
_SENTENCE_END_PATTERN = r"[.!?](?!\S)"
_NON_ALPHA_WORD_PATTERN = r"\s[^\s\p{L}]++(?!\S)"


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics for non-null text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts lines that contain a word
    and duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated eight-word
    window, including its first occurrence. ``n_echo_words`` counts words equal to the previous one.
    """

    def count_matches(pattern: str, column: Column = text) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def build_metrics(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(_SYMBOL_PATTERN),
            "n_lines": F.size(lines),
            "n_dup_lines": evaluate_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_letterless_words": count_matches(
                _NON_ALPHA_WORD_PATTERN, F.concat(F.lit(" "), text)
            ),
            "n_capitals": count_matches(_UPPERCASE_PATTERN),
            "n_punctuation": count_matches(_PUNCTUATION_PATTERN),
            "n_sentence_ends": count_matches(_SENTENCE_END_PATTERN),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return evaluate_once(split_words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check rules out repeats in most texts. For the rest, sorting makes duplicates adjacent.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))

    def build_window(start: Column) -> Column:
        window = F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
        return F.struct(window.alias("words"), start.alias("start"))

    repeat_starts = evaluate_once(
        F.sort_array(F.transform(starts, build_window)), _find_repeat_starts
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(evaluate_once(_hash_windows(words), _count_duplicates) == 0, 0)
        .otherwise(evaluate_once(repeat_starts, _count_covered_words))
    )


def _hash_windows(words: Column) -> Column:
    """Hash each window by successively combining the hashes of one, two and four words."""

    def combine_hashes(width: int, hashes: Column) -> Column:
        right_hashes = F.slice(hashes, width + 1, F.size(hashes))
        return F.transform(
            right_hashes,
            lambda right, i: F.shiftleft(hashes[i], width).bitwiseXOR(right),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in range(_WINDOW_DOUBLINGS):
        hashes = evaluate_once(hashes, partial(combine_hashes, 2**step))
    return hashes


def _find_repeat_starts(windows: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        prev_words, next_words = (
            F.get(windows, i + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda total, n: total + n
    )
