"""Holdout splitting and sampling of labelled documents for model training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import named, sanitize_text
from tallyhouse.sources.workspace import working_table

_FOLDS = 5


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a training sample, regardless of corpus size."""

    documents: int
    characters: int


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % _FOLDS).eqNullSafe(0)


def filter_training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels of documents that are not held out."""
    return labels.filter(~is_held_out(F.col("doc_id")))


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: SampleLimit,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample whole documents in id hash order up to ``limit``, as ``(place, text, label)`` rows.

    Sampling is deterministic. Labels other than 0 and 1, conflicting labels and null ids are
    ignored. Documents are deduplicated by id, keeping the text that sorts first. Any text longer
    than a tenth of the character limit is skipped.
    """
    texts = docs.select(
        named(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    sort_keys = [F.xxhash64("id"), F.col("id")]
    sampled_labels = (
        labels.select(
            named(id_col).alias("id"), named(label_col).cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(*sort_keys)
        .limit(limit.documents)
    )
    # At most ``limit.documents`` rows remain, so broadcasts and an unpartitioned window are safe.
    sampled_docs = working_table(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("length", F.length("text")),
        "training-sample",
    )
    cumulative_window = Window.orderBy(*sort_keys)
    within_limit = (
        sampled_docs.filter(F.col("length") <= limit.characters / 10)
        .select(
            "id",
            F.row_number().over(cumulative_window).alias("place"),
            F.sum("length").over(cumulative_window).alias("filled"),
        )
        .filter(F.col("filled") <= limit.characters)
    )
    return sampled_docs.join(F.broadcast(within_limit), "id").select(
        "place", "text", "label"
    )
