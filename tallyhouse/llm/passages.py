"""Split texts into passages and extract language-agnostic feature vectors."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

PASSAGE_WORDS = 48

# The first two classes are whitespace. Two implicit classes follow: other ASCII and non-ASCII.
_CHAR_CLASSES = (
    " \t\v\f\r",
    "\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    "!?",
    ",;:'\"()-",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_N_WORD_LENGTHS = 16
_N_WORD_BUCKETS = 128
N_FEATURES = _N_CHAR_CLASSES**2 + _N_WORD_LENGTHS + _N_WORD_BUCKETS + 4

# Odd multipliers derived from the golden ratio, for 32-bit and 64-bit hashing.
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage, in input order, and the passage count of each text.

    Each word belongs to exactly one passage. A text is split evenly into passages of about
    ``PASSAGE_WORDS`` words; a text with no words yields one all-zero row. Features are the relative
    frequencies of character class bigrams, word lengths, hashed words and three kinds of
    repetition, plus the passage length, all square-root transformed. They do not depend on the
    other texts in the batch.
    """
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"\n".join([*encoded_texts, b""]), np.uint8)
    char_classes = _build_char_class_table()[data]
    in_word = char_classes > 1
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    word_lengths = word_ends - word_starts

    text_ends = np.cumsum([len(text) + 1 for text in encoded_texts])
    n_words = np.diff(np.searchsorted(word_starts, text_ends), prepend=0)
    n_passages = np.maximum(1, np.rint(n_words / PASSAGE_WORDS).astype(np.int64))
    text_idx = np.repeat(np.arange(len(encoded_texts)), n_words)
    word_pos = np.arange(len(word_starts)) - get_start_offsets(n_words)[text_idx]
    passage_idx = (
        get_start_offsets(n_passages)[text_idx]
        + word_pos * n_passages[text_idx] // n_words[text_idx]
    )
    total_passages = n_passages.sum()

    def compute_frequencies(
        row_idx: np.ndarray, bin_idx: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * n_bins + bin_idx, minlength=total_passages * n_bins
        )
        counts = counts.reshape(total_passages, n_bins).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    class_bigrams = (char_classes[:-1] * _N_CHAR_CLASSES + char_classes[1:])[
        in_word[:-1]
    ]
    word_hashes = _hash_words(data, in_word, word_lengths)
    prev_hashes = np.roll(word_hashes, 1) * (word_pos >= 1)
    trigrams = (
        np.roll(word_hashes, 2) * (word_pos >= 2) * _MIX_64 + prev_hashes
    ) * _MIX_64 + word_hashes
    repeat_masks = [
        word_hashes == prev_hashes,
        _flag_duplicates(word_hashes, passage_idx),
        _flag_duplicates(trigrams, text_idx),
    ]
    features = [
        compute_frequencies(
            np.repeat(passage_idx, word_lengths), class_bigrams, _N_CHAR_CLASSES**2
        ),
        compute_frequencies(
            passage_idx, np.minimum(word_lengths, _N_WORD_LENGTHS) - 1, _N_WORD_LENGTHS
        ),
        compute_frequencies(
            passage_idx,
            (word_hashes >> 16).astype(np.int64) % _N_WORD_BUCKETS,
            _N_WORD_BUCKETS,
        ),
        *(compute_frequencies(passage_idx, mask, 2)[:, 1:] for mask in repeat_masks),
        np.bincount(passage_idx, minlength=total_passages)[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), n_passages


def get_start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes."""
    return np.cumsum(sizes) - sizes


def _build_char_class_table() -> np.ndarray:
    table = np.full(256, len(_CHAR_CLASSES), np.uint8)
    table[128:] += 1
    for class_id, chars in enumerate(_CHAR_CLASSES):
        table[list(chars.encode())] = class_id
    return table


def _hash_words(
    data: np.ndarray, in_word: np.ndarray, word_lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its byte bigrams."""
    bigrams = (data[:-1].astype(np.uint32) << 8 | data[1:] * in_word[1:])[in_word[:-1]]
    hashes = bigrams * _MIX_32
    hashes = (hashes ^ hashes >> 15) * _MIX_32
    return np.add.reduceat(hashes, get_start_offsets(word_lengths), dtype=np.uint64)


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return pd.Index(hashes * _MIX_64 + group_ids.astype(np.uint64)).duplicated()
