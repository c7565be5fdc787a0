"""SimHash near-duplicate detection using covering LSH, with no false negatives (Pagh, 2016).

Each hash table buckets fingerprints by the bits selected by one mask. The masks are built so that,
for any ``max_distance`` bits in which two fingerprints differ, at least one mask excludes them all.

Exact duplicates share a fingerprint and are indexed once. Oversized buckets are split recursively
rather than truncated or compared pairwise: their members already agree on the masked bits, so new
covering masks are built over the remaining bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_arrow_slices
from tallyhouse.llm.classes import union_sets, with_component_ids
from tallyhouse.llm.columns import named, pack_columns, sanitize_text, unpack_columns
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.sources.workspace import working_table

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# The number of hash tables doubles with each extra bit of Hamming distance.
_MAX_HAMMING_DISTANCE = 5


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash matching settings. ``bucket_size`` limits per-task work and never affects results."""

    shingle_words: int = 3
    max_distance: int = 2
    bucket_size: int = 512
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance <= _MAX_HAMMING_DISTANCE
        ):
            raise ValueError(
                f"Shingles need a word; distances go from 0 to {_MAX_HAMMING_DISTANCE}"
            )
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "A bucket must hold at least 2 ** max_distance fingerprints"
            )


def cluster_by_simhash(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id`` (its cluster's minimum id).

    Null or blank text has fingerprint zero and is clustered normally. Text shorter than a shingle
    is treated as one shingle, and long text is not truncated. A bit set in exactly half the hashes
    is 0. Duplicate rows are preserved. ``component_id`` is null only if all ids in the cluster are
    null. Extra columns are ignored, and empty input gives empty output.
    """
    clusters = _assign_clusters(docs, named(settings.id_col), settings)
    return clusters.select(
        F.col("id").alias(settings.id_col),
        F.lower(F.lpad(F.hex("node"), _FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, unchanged.

    Different texts that share an id are treated as separate documents. Ties on both id and text
    are broken arbitrarily. Texts are shuffled only if there are such ties, or if the keys to drop
    are too large to broadcast.
    """
    doc_id = named(settings.id_col)
    # Flat join keys let dropDuplicates reuse the join's partitioning.
    keys = {
        "id_hash": F.xxhash64(doc_id),
        "text_hash": F.xxhash64(sanitize_text(settings.text_col)),
    }
    sort_key = F.struct(
        doc_id.isNull(), doc_id.alias("id"), *[c.alias(n) for n, c in keys.items()]
    )
    is_representative = (F.col("id") == F.col("component_id")).alias("stays")
    flagged = _assign_clusters(docs, sort_key, settings).select(
        "id.*", is_representative
    )
    duplicates = working_table(
        flagged.groupBy(*keys, "stays").count().filter("NOT stays OR count > 1"),
        "surplus",
    )
    drop_keys = duplicates.filter("NOT stays")
    tied_keys = duplicates.filter("stays")
    rows = join_lookup(
        pack_columns(docs, **keys), drop_keys, list(keys), "left_anti", origin=flagged
    )
    return unpack_columns(
        rows if tied_keys.isEmpty() else rows.dropDuplicates(list(keys))
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of ASCII-lowercased UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def build_covering_masks(max_distance: int, fixed_mask: int = 0) -> list[int]:
    """Build signed covering masks that all include the bits of ``fixed_mask``.

    For any ``max_distance`` free bits, at least one mask excludes them all. Each free bit and each
    mask is assigned a non-zero binary vector of length ``max_distance + 1``. A mask includes the
    bits whose vector has an odd dot product with its own. Since ``max_distance`` vectors cannot
    span the whole space, some mask's vector is orthogonal to all of them.
    """
    n_vectors = 2 ** (max_distance + 1) - 1
    # Assign unit vectors first, so every mask gains a bit while over max_distance bits are free.
    vectors = sorted(range(1, n_vectors + 1), key=int.bit_count)
    free_bits = [
        1 << bit if bit < _FINGERPRINT_BITS - 1 else -1 << bit
        for bit in range(_FINGERPRINT_BITS)
        if ~fixed_mask >> bit & 1
    ]
    bit_vectors = [(bit, vectors[i % n_vectors]) for i, bit in enumerate(free_bits)]
    return [
        fixed_mask
        + sum(
            bit for bit, vector in bit_vectors if (vector & mask_vector).bit_count() % 2
        )
        for mask_vector in vectors
    ]


def find_near_duplicate_edges(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges ``(a, b)`` that span each cluster of near-duplicate fingerprints.

    ``node`` must hold distinct fingerprints. Each level fixes more than half of the free bits, so
    a few levels bring any bucket within the size limit.
    """
    bucket_cols = ["mask", "key"]
    entries, masks, levels = (
        nodes.select("node", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        child_masks = F.map_from_arrays(
            _to_long_array(masks),
            F.array(
                *[
                    _to_long_array(build_covering_masks(settings.max_distance, mask))
                    for mask in masks
                ]
            ),
        )
        bucketed = entries.select(
            "node", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.withColumn("key", F.col("node").bitwiseAND(F.col("mask")))
        sizes = bucketed.groupBy(*bucket_cols).count()
        oversized = working_table(
            sizes.filter(F.col("count") > settings.bucket_size), "crowded"
        )
        levels.append(join_lookup(bucketed, oversized, bucket_cols, "left_anti"))
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            entries = working_table(
                join_lookup(bucketed, oversized, bucket_cols, "left_semi"), "entries"
            )

    buckets = (
        reduce(DataFrame.unionByName, levels)
        .groupBy(*bucket_cols)
        .agg(F.collect_list("node").alias("members"))
        .filter(F.size("members") > 1)
    )
    find_edges = partial(_find_spanning_edges, max_distance=settings.max_distance)
    return buckets.select("members").mapInArrow(find_edges, "a bigint, b bigint")


def _assign_clusters(
    docs: DataFrame, doc_id: Column, settings: SimHashSettings
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        utf8_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [compute_simhash(text, settings.shingle_words) for text in utf8_texts],
            pa.int64(),
        )

    fingerprint = map_arrow_slices(
        sanitize_text(settings.text_col), lambda: compute_fingerprints, "bigint"
    )
    rows = working_table(
        docs.select(doc_id.alias("id"), fingerprint.alias("node")), "fingerprints"
    )
    nodes = working_table(
        rows.groupBy("node").agg(F.min("id").alias("first_id")), "distinct"
    )
    components = working_table(
        with_component_ids(nodes, find_near_duplicate_edges(nodes, settings)), "classes"
    )
    return join_lookup(rows, components, ["node"])


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each bucket and link each to the smallest in its component."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(diff_bits) <= max_distance]
            union_sets(roots, node_indices[matches], node_indices[matches + offset])
        has_parent = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _to_long_array(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")
