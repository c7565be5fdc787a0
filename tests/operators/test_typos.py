import itertools

from pyspark.sql import functions as F

from tallyhouse.operators.typos import typo_cost, generate_typo_keys
from tests.support import collect_rows


def test_words_share_blocking_key_iff_one_edit_apart(frame):
    words = [
        "".join(word)
        for n in (1, 2, 3, 4)
        for word in itertools.product("abc", repeat=n)
    ]
    df = frame("word string", [(word,) for word in words])
    keys_df = generate_typo_keys(df).join(
        df.withColumn("word_id", F.xxhash64("word")), "word_id"
    )
    keys = dict(keys_df.groupBy("word").agg(F.collect_set("key")).collect())

    def generate_single_edits(word):
        for pos in range(len(word) + 1):
            head, tail = word[:pos], word[pos:]
            yield head + tail[1:]
            yield head + tail[:2][::-1] + tail[2:]
            yield from (
                head + letter + rest for letter in "abc" for rest in (tail, tail[1:])
            )

    for left, right in itertools.combinations(words, 2):
        assert bool(set(keys[left]) & set(keys[right])) == (
            right in generate_single_edits(left)
        )


def test_typo_cost_allows_at_most_one_edit_per_word(frame):
    inf = float("inf")
    costs = {
        "tea miller": 0,
        "miler tae": 2,
        "filler tea": 1.5,
        "fuller tea": inf,
        "tea": inf,
    }
    names = frame("name string", [(name,) for name in costs])
    cost = typo_cost(F.split("name", " "), F.lit(["miller", "tea"]))
    assert dict(collect_rows(names.select("name", cost))) == costs
