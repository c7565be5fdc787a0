"""Attention-based quality classifier trained on document-level labels.

Each document is a bag of passages (multiple-instance learning), so one low-quality passage can
determine the score of a long text instead of being averaged out. The network is trained on a
bounded sample; scoring processes every passage of every document in one pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.attention import AttentionNetwork, train_network, init_network
from tallyhouse.llm.batches import map_arrow_slices
from tallyhouse.llm.columns import pack_columns, sanitize_text, unpack_columns
from tallyhouse.llm.passages import N_FEATURES, extract_passage_features
from tallyhouse.llm.training import SampleLimit, sample_labelled_documents

# At this limit, features take about 40 MB for prose and under 130 MB in the worst case.
TRAINING_SAMPLE_LIMIT = SampleLimit(documents=8_000, characters=24_000_000)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> AttentionNetwork:
    """Train the classifier on a ``sample_labelled_documents`` sample capped at ``sample_limit``.

    If there are no usable labels, the returned network scores every text 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels, label_col, sample_limit, id_col, text_col
    )
    feature_bag = map_arrow_slices(
        F.col("text"), lambda: _serialize_feature_bags, "binary"
    )
    rows = sorted(sample.select("place", "label", feature_bag.alias("bag")).collect())
    rng = np.random.default_rng(seed)
    if not rows:
        return init_network(np.zeros(N_FEATURES), rng)
    bags = [np.frombuffer(row.bag, np.float16).reshape(-1, N_FEATURES) for row in rows]
    return train_network(bags, np.array([row.label for row in rows]), rng)


def score_quality(
    docs: DataFrame, network: AttentionNetwork, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and the per-passage ``attention`` weights.

    The score depends only on the text, so duplicate rows get the same score. Null text is treated
    as empty and scored as one empty passage. Long texts are not truncated. Other columns pass
    through unless they share a name with an output column. Empty input yields empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, n_passages = extract_passage_features(texts)
        result = network.forward(features, n_passages)
        offsets = pa.array(np.cumsum([0, *n_passages]), pa.int32())
        attention = pa.ListArray.from_arrays(
            offsets, result.attention.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [result.scores, attention], ["score", "attention"]
        )

    prediction = map_arrow_slices(
        sanitize_text(text_col),
        lambda: score_batch,
        "score double, attention array<float>",
    )
    return unpack_columns(
        pack_columns(docs, found=prediction),
        score=F.col("found.score"),
        attention=F.col("found.attention"),
    )


def _serialize_feature_bags(texts: pa.Array) -> pa.Array:
    features, n_passages = extract_passage_features(texts)
    bags = np.split(features.astype(np.float16), np.cumsum(n_passages)[:-1])
    return pa.array([bag.tobytes() for bag in bags], pa.binary())
