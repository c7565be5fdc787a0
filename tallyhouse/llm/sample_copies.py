"""Detect near-duplicates in a training sample.

MinHash LSH over five-word shingles only generates candidate pairs. Each pair is verified with exact
Jaccard similarity, so sharing a phrase or a footer does not make a text a duplicate.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_arrow_slices
from tallyhouse.sources.workspace import working_table

NEAR_DUPLICATE_THRESHOLD = 0.8

_SHINGLE_WORDS = 5
# A pair at the similarity threshold has about a 1 in 5,000 chance of matching in no band.
_BANDS, _HASHES_PER_BAND = 16, 4


def find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return the ``place`` of each near-duplicate of the first text in one of its LSH buckets.

    ``sample`` must be a materialized ``(place, text, label)`` table without nulls; its size limit
    also bounds the broadcasts. Texts with different labels are never treated as duplicates, since
    their differences are what the model needs to learn. A text under five words is one shingle.
    """
    sketch = map_arrow_slices(
        F.col("text"), lambda: _compute_minhash_sketches, "array<bigint>"
    )
    sketches = working_table(
        sample.select("place", "label", sketch.alias("sketch")), "sketches"
    )
    bucket_members = sketches.select(
        F.struct("place", F.col("sketch")[0].alias("size")).alias("own"),
        "label",
        F.posexplode(F.slice("sketch", 2, _BANDS)).alias("band", "key"),
    )
    bucket_keys = ["label", "band", "key"]
    representatives = (
        bucket_members.groupBy(*bucket_keys)
        .agg(F.min("own").alias("first"), F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") > 1)
    )
    shingle_counts = F.col("own.size"), F.col("first.size")
    candidate_pairs = working_table(
        bucket_members.join(F.broadcast(representatives), bucket_keys).filter(
            F.col("own.place") != F.col("first.place")
        )
        # The ratio of set sizes is an upper bound on Jaccard similarity.
        .filter(
            F.least(*shingle_counts) / F.greatest(*shingle_counts)
            >= NEAR_DUPLICATE_THRESHOLD
        )
        .select("own.place", F.col("first.place").alias("first"))
        .distinct(),
        "possible-copies",
    )
    originals = sample.select(
        F.col("place").alias("first"), F.col("text").alias("original")
    )
    similarity = map_arrow_slices(
        F.array("text", "original"), lambda: _compute_jaccard_similarities, "double"
    )
    return (
        sample.join(F.broadcast(candidate_pairs), "place", "left_semi")
        .join(originals.join(F.broadcast(candidate_pairs), "first"), "place")
        .filter(similarity >= NEAR_DUPLICATE_THRESHOLD)
        .select("place")
        .distinct()
    )


def _hash_shingles(text: str) -> np.ndarray:
    """Return the distinct shingle hashes of a text."""
    words = text.encode().split()
    starts = range(max(1, len(words) - _SHINGLE_WORDS + 1))
    shingles = (b" ".join(words[start : start + _SHINGLE_WORDS]) for start in starts)
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64))


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return each text's distinct shingle count, followed by its hash key for each LSH band."""
    seeds = range(_BANDS * _HASHES_PER_BAND)
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in seeds], np.uint64
    )
    bands = multipliers.reshape(_BANDS, _HASHES_PER_BAND, 1)

    def compute_sketch(text: str) -> list[int]:
        shingles = _hash_shingles(text)
        min_hashes = np.array([(band * shingles).min(axis=1) for band in bands])
        return [len(shingles), *min_hashes.sum(axis=1).view(np.int64).tolist()]

    return pa.array(map(compute_sketch, texts.to_pylist()), pa.list_(pa.int64()))


def _compute_jaccard_similarities(pairs: pa.Array) -> pa.Array:
    def compute_jaccard(pair: list[str]) -> float:
        left, right = map(_hash_shingles, pair)
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return n_common / (len(left) + len(right) - n_common)

    return pa.array(map(compute_jaccard, pairs.to_pylist()), pa.float64())
