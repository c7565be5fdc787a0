"""Fuzzy matching: find words one typo apart without pairwise comparison, and score typos in names.

A typo is a single-character substitution, deletion or insertion, or an adjacent transposition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A substitution yields another real word more often than a deletion, insertion or transposition.
SLIP_COST, WRONG_LETTER_COST = 1.0, 1.5


def generate_typo_keys(words: DataFrame) -> DataFrame:
    """Generate blocking keys as ``(word_id, key)`` rows, where ``word_id`` is the word's hash.

    Input ``word`` values must be distinct. Two words share a key if and only if they are one typo
    apart. Each key represents the word with a wildcard at one position, built from running hashes
    of the prefix and suffix. This yields three narrow rows per character regardless of word length.
    """
    letters = words.select(
        F.xxhash64("word").alias("word_id"), F.split("word", "").alias("all")
    )
    letters = letters.select("word_id", F.posexplode("all").alias("place", "letter"))
    word_window = Window.partitionBy("word_id")
    asc_window = word_window.orderBy("place")
    desc_window = word_window.orderBy(F.desc("place"))
    hashed_df = letters.withColumns(
        {
            "from_left": F.xxhash64("place", "letter"),
            "from_right": F.xxhash64(F.row_number().over(desc_window), "letter"),
        }
    ).withColumns(
        {
            "before": F.bit_xor("from_left")
            .over(asc_window)
            .bitwiseXOR(F.col("from_left")),
            "after": F.bit_xor("from_right")
            .over(desc_window)
            .bitwiseXOR(F.col("from_right")),
        }
    )
    prefix_hash = F.col("before")
    suffix_hash = F.col("after")
    next_letter = F.lead("letter").over(asc_window)
    sorted_pair = F.sort_array(F.array("letter", next_letter))
    transposition_key = F.xxhash64(
        prefix_hash, sorted_pair, F.lead(suffix_hash).over(asc_window)
    )
    append_key = F.xxhash64(prefix_hash.bitwiseXOR(F.col("from_left")), suffix_hash)
    keys = F.array(
        F.xxhash64(prefix_hash, suffix_hash),
        F.xxhash64(prefix_hash, suffix_hash.bitwiseXOR(F.col("from_right"))),
        F.when(next_letter.isNull(), append_key).otherwise(transposition_key),
    )
    return hashed_df.withColumn("keys", keys).select(
        "word_id", F.explode("keys").alias("key")
    )


def typo_cost(left_words: Column, right_words: Column) -> Column:
    """Return the weighted edit cost between two names, ignoring word order.

    The cost is infinite unless every differing word is one typo from a word in the other name.
    """
    infinity = F.lit(float("inf"))

    def edit_cost(a: Column, b: Column) -> Column:
        distance = F.levenshtein(a, b, 2)
        has_same_letters = F.sort_array(F.split(a, "")) == F.sort_array(F.split(b, ""))
        return (
            F.when((distance == 1) & (F.length(a) == F.length(b)), WRONG_LETTER_COST)
            .when((distance == 1) | ((distance == 2) & has_same_letters), SLIP_COST)
            .otherwise(infinity)
        )

    def sum_edit_costs(source_words: Column, target_words: Column) -> Column:
        def add_min_cost(acc: Column, word: Column) -> Column:
            costs = F.transform(
                target_words, lambda candidate: edit_cost(word, candidate)
            )
            return acc + F.least(F.array_min(costs), infinity)

        return F.aggregate(
            F.array_except(source_words, target_words), F.lit(0.0), add_min_cost
        )

    return F.greatest(
        sum_edit_costs(left_words, right_words), sum_edit_costs(right_words, left_words)
    )
