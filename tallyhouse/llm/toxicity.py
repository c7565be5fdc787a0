"""Toxicity scoring with a weighted lexicon, in one pass without a shuffle."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Converter, map_arrow_slices
from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.lexicon import Lexicon, LexiconMatcher

TOXICITY_THRESHOLD = 0.5


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 that increases with the density of lexicon terms in the text.

    Text that is null, empty or has no matches scores 0. Long text is not truncated. The score
    depends only on the text, so duplicate rows get the same score. An existing ``score`` column is
    replaced and other columns are preserved. Empty input gives empty output.
    """
    return docs.withColumn("score", _compute_score(sanitize_text(text_col), lexicon))


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    toxic_from: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that score at or above ``toxic_from`` and return the rest unchanged."""
    return docs.filter(_compute_score(sanitize_text(text_col), lexicon) < toxic_from)


def term_density(text: Column, lexicon: Lexicon) -> Column:
    """Apply ``LexiconMatcher.density`` to a non-null text column."""

    def make_converter() -> Converter:
        matcher = LexiconMatcher(lexicon)
        return lambda texts: pa.array(
            map(matcher.density, texts.to_pylist()), pa.float64()
        )

    return map_arrow_slices(text, make_converter, "double")


def _compute_score(text: Column, lexicon: Lexicon) -> Column:
    density = F.greatest(term_density(text, lexicon), F.lit(0.0))
    return 1 - 1 / (1 + F.pow(density / lexicon.threshold, lexicon.steepness))
