"""Quality filtering by weak supervision: a label model combines the votes of heuristic rules.

Requiring every rule to pass would drop good documents over a single outlier metric. Instead, each
rule votes good or bad, or abstains, and documents are filtered on their posterior probability of
being good. Text metrics are computed once, with built-in functions and without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import named, sanitize_text, unpack_columns
from tallyhouse.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tallyhouse.llm.text_measures import compute_text_metrics
from tallyhouse.sources.workspace import working_table

# Hard limits regardless of votes: minimum word count and maximum percentage in repeated windows.
MIN_WORDS, MAX_REPEAT_PCT = 20, 30

# The model is fitted on one count per vote pattern, and there are at most 3 ** len(rules) patterns.
MAX_RULES = 12

_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A labelling function on the ratio of two SQL expressions over ``compute_text_metrics`` fields.

    The rule votes good within ``usual`` and bad outside ``tolerable``. It abstains if the ratio
    falls between the two or is undefined.
    """

    name: str
    numerator: str
    denominator: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Build the rule's vote expression. Requires the text metrics as top-level columns."""
        ratio = F.try_divide(F.expr(self.numerator), F.expr(self.denominator))
        return (
            F.when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


# Rules for prose in any language with space-delimited words.
PROSE_RULES = (
    Rule("word_length", "word_chars", "n_words", (3.5, 7), (3, 10)),
    Rule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    Rule("punctuation", "n_punctuation", "word_chars", (0, 0.1), (0, 0.2)),
    Rule("capitals", "n_capitals", "word_chars", (0, 0.15), (0, 0.5)),
    Rule("letterless_words", "n_letterless_words", "n_words", (0, 0.1), (0, 0.25)),
    Rule("sentence_ends", "n_sentence_ends", "n_words", (0.02, 0.3), (0.005, 0.6)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.4)),
    Rule(
        "repeated_windows",
        "n_repeat_words",
        "n_words",
        (0, 0.05),
        (0, MAX_REPEAT_PCT / 100),
    ),
    Rule("echoed_words", "n_echo_words", "n_words", (0, 0.05), (0, 0.2)),
    Rule(
        "vocabulary", "ln(n_distinct_words)", "ln(n_words)", (0.85, 1), (0.7, math.inf)
    ),
)


@dataclass(frozen=True)
class QualityResult:
    """The evaluated ``documents`` and the fitted ``model`` with each rule's estimated accuracy."""

    documents: DataFrame
    model: LabelModel


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    min_probability: float = 0.5,
    text_col: str = "text",
    keep_text: bool = True,
) -> QualityResult:
    """Estimate rule accuracies on all of ``docs`` and evaluate the quality of every row.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept``, ``quality_probability`` and the rules'
    ``votes``. Rows are materialized with their metrics; the text is dropped unless ``keep_text``.

    Null text is treated as empty and fails the base checks. Long texts are not truncated. Duplicate
    rows all count towards the fit and get the same result. ``min_probability`` is inclusive. Other
    columns pass through, including nulls, unless they share a name with an output column. Empty
    input yields empty output and the prior accuracies.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    passthrough_cols = [
        named(name) for name in docs.columns if keep_text or name != text_col
    ]
    with_metrics = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        F.inline(F.array(compute_text_metrics(sanitize_text(text_col)))),
    )
    votes = F.array(*[rule.vote() for rule in rules])
    with_votes = working_table(with_metrics.withColumn("votes", votes), "quality-votes")
    pattern_counts = {
        tuple(pattern): n
        for pattern, n in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (100 * n_repeats > MAX_REPEAT_PCT * n_words)
    probability = model.posterior(F.col("votes"))
    evaluated_docs = unpack_columns(
        with_votes,
        **{name: F.col(name) for name in _BASE_METRICS},
        base_failed=base_failed,
        kept=~base_failed & (probability >= min_probability),
        quality_probability=probability,
        votes=F.col("votes"),
    )
    return QualityResult(evaluated_docs, model)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with exactly their input columns."""
    packed_docs = docs.select(F.struct("*").alias("row"), named(text_col).alias("text"))
    result = evaluate_quality(packed_docs, rules, min_probability, keep_text=False)
    return unpack_columns(result.documents.filter("kept"))
