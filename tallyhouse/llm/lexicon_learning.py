"""Learn a toxicity lexicon from labelled documents.

Words and stems are counted in toxic and clean documents. Those significantly associated with toxic
documents become terms. Words that share such a stem but not the association become exceptions.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_arrow_slices
from tallyhouse.llm.folding import normalize_words
from tallyhouse.llm.lexicon import STARTER_LEXICON, STEM_WILDCARD, Lexicon
from tallyhouse.llm.sample_copies import find_near_duplicates
from tallyhouse.llm.toxicity import term_density
from tallyhouse.llm.training import SampleLimit, sample_labelled_documents
from tallyhouse.sources.workspace import working_table

TRAINING_SAMPLE_LIMIT = SampleLimit(documents=20_000, characters=80_000_000)

_SHORTEST_STEM, _LONGEST_STEM = 3, 10
# A term must be at least this many times as frequent in toxic text as in clean text.
_MIN_RATE_RATIO = 8.0
# A term's weight is the log of its rate ratio, scaled so that this ratio has weight 1.
_UNIT_RATE_RATIO = 200.0


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    start: Lexicon = STARTER_LEXICON,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Extend ``start`` with up to ``max_terms`` terms and fit its threshold and steepness.

    Trains on a sample drawn by ``sample_labelled_documents``, capped at ``sample_limit``.
    Returns ``start`` unchanged unless the sample has words from both toxic and clean documents.
    """
    sample = _deduplicate_sample(
        sample_labelled_documents(
            docs, labels, label_col, sample_limit, id_col, text_col
        )
    )
    counts = working_table(
        sample.select(
            "label", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
        )
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")),
        "word-counts",
    )
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return start
    base_rate = total_toxic / (total_toxic + total_clean)
    # Correct for multiple comparisons: more words mean more chance associations with toxic text.
    min_llr = math.log(total_toxic + total_clean) - 1
    candidates = (
        _find_candidate_terms(counts, base_rate, min_llr).limit(max_terms).collect()
    )
    terms = _select_terms(candidates, base_rate, min_llr)
    exceptions = (
        _find_exception_words(counts, terms, base_rate).limit(max_terms).collect()
    )
    lexicon = replace(
        start,
        terms={**start.terms, **terms},
        exceptions=(*start.exceptions, *(row.word for row in exceptions)),
    )
    labelled_densities = sample.select(
        term_density(F.col("text"), lexicon), "label"
    ).collect()
    return _calibrate_lexicon(
        lexicon, sorted(row for row in labelled_densities if row[0] > 0)
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Normalize the sample and drop near duplicates of earlier texts with the same label.

    Otherwise, a heavily duplicated toxic text would make all its rare words appear toxic.
    """

    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [" ".join(normalize_words(text)) for text in texts.to_pylist()], pa.string()
        )

    texts = working_table(
        sample.withColumn(
            "text", map_arrow_slices(F.col("text"), lambda: normalize_texts, "string")
        ),
        "folded",
    )
    duplicates = working_table(find_near_duplicates(texts), "copies")
    # Safe to broadcast because the sample limit caps the number of duplicates.
    return texts.join(F.broadcast(duplicates), "place", "left_anti")


def _find_candidate_terms(
    counts: DataFrame, base_rate: float, min_llr: float
) -> DataFrame:
    """Return qualifying stems and space-terminated words, most significant first, then longest."""
    stem_ends = F.sequence(F.lit(_SHORTEST_STEM), F.lit(_LONGEST_STEM))
    stems = F.transform(
        F.filter(stem_ends, lambda end: end < F.length("word")),
        lambda end: F.left("word", end),
    )
    patterns = F.array_append(stems, F.concat("word", F.lit(" ")))
    toxic, clean = F.col("toxic"), F.col("clean")
    return (
        counts.select(F.explode(patterns).alias("pattern"), toxic, clean)
        .groupBy("pattern")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(_rate_ratio(toxic, clean, base_rate) >= _MIN_RATE_RATIO)
        .filter(_log_likelihood_ratio(toxic, clean, base_rate, F.log) >= min_llr)
        .orderBy(
            -_log_likelihood_ratio(toxic, clean, base_rate, F.log),
            -F.length("pattern"),
            "pattern",
        )
    )


def _select_terms(
    candidates: list[Row], base_rate: float, min_llr: float
) -> dict[str, float]:
    """Greedily select candidates that still qualify without the words matched by earlier terms."""
    terms: dict[str, float] = {}
    covered_counts: dict[str, np.ndarray] = {}
    for pattern, *counts in candidates:
        stems = [pattern[:end] for end in range(_SHORTEST_STEM, _LONGEST_STEM + 1)]
        residual = np.array(counts) - covered_counts.get(pattern, 0)
        if any(stem + STEM_WILDCARD in terms for stem in stems):
            continue
        ratio = _rate_ratio(*residual, base_rate)
        if (
            ratio >= _MIN_RATE_RATIO
            and _log_likelihood_ratio(*residual, base_rate, math.log) >= min_llr
        ):
            term = (
                pattern.rstrip() if pattern.endswith(" ") else pattern + STEM_WILDCARD
            )
            terms[term] = math.log(ratio, _UNIT_RATE_RATIO)
            covered_counts |= {
                stem: covered_counts.get(stem, 0) + residual for stem in stems
            }
    return terms


def _find_exception_words(
    counts: DataFrame, terms: dict[str, float], base_rate: float
) -> DataFrame:
    """Find words with a learned stem and a low rate ratio that occur in at least 3 clean texts."""
    stems = [
        term.removesuffix(STEM_WILDCARD)
        for term in terms
        if term.endswith(STEM_WILDCARD)
    ]
    matches_stem = F.lit(False)
    for end in set(map(len, stems)):
        matches_stem |= F.left("word", F.lit(end)).isin(stems)
    toxic, clean = F.col("toxic"), F.col("clean")
    is_benign = (clean >= 3) & (
        _rate_ratio(toxic, clean, base_rate) < math.sqrt(_MIN_RATE_RATIO)
    )
    return counts.filter(matches_stem & is_benign).orderBy(-clean, "word")


def _rate_ratio(toxic, clean, base_rate: float):
    """Return the smoothed toxic-to-clean rate ratio, given the toxic fraction of all counts."""
    return (toxic / base_rate + 0.5) / (clean / (1 - base_rate) + 0.5)


def _log_likelihood_ratio(toxic, clean, base_rate: float, log):
    """Return the log-likelihood ratio (LLR) of scalar or column counts against ``base_rate``."""
    observed_rate = (toxic + 1e-9) / (toxic + clean + 2e-9)
    return toxic * log(observed_rate / base_rate) + clean * log(
        (1 - observed_rate) / (1 - base_rate)
    )


def _calibrate_lexicon(
    lexicon: Lexicon, labelled_densities: list[tuple[float, int]]
) -> Lexicon:
    """Calibrate the score on texts with a match, regularizing towards the current parameters.

    This is a logistic regression on the log density, fitted by grid search over its two parameters.
    """
    density, label = np.array(labelled_densities).reshape(-1, 2).T
    signed_labels = (2 * label - 1)[:, None]
    shifts = np.linspace(-3, 3, 121)

    def compute_losses(log_scale: float) -> np.ndarray:
        distance = np.log(density / lexicon.threshold)[:, None] - shifts
        log_odds = lexicon.steepness * math.exp(log_scale) * distance
        return np.logaddexp(0, -signed_labels * log_odds).sum(axis=0) + 2 * (
            shifts**2 + log_scale**2
        )

    best_log_scale = min(
        np.linspace(-1, 1, 21), key=lambda log_scale: compute_losses(log_scale).min()
    )
    return replace(
        lexicon,
        threshold=lexicon.threshold
        * math.exp(shifts[compute_losses(best_log_scale).argmin()]),
        steepness=lexicon.steepness * math.exp(best_log_scale),
    )
