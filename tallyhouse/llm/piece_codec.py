"""Backtracking encoder and matching decoder for SentencePiece BPE models.

A token sequence is a valid BPE output if and only if re-encoding each adjacent pair from its
characters yields the same two tokens. The encoder therefore avoids running merges over the whole
text: it picks the longest piece compatible with the previous token, and backtracks if there is
none. Only one valid sequence reaches any position, so failed positions are never retried and
encoding takes linear time.

No merge can join two characters that are never adjacent in a piece, so texts are pre-tokenized at
those boundaries. The resulting words repeat, even in scripts without spaces, and each distinct
word is encoded once.
"""

import struct
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# These limits keep total cache memory below about 100 MB per task.
_CACHED_WORDS = 200_000
_CACHED_PAIRS = 150_000
_LONGEST_CACHED_WORD = 64

_CONTINUATION_BYTES = slice(0x80, 0xC0)
# This byte never occurs in valid UTF-8, so it is a safe sentinel for control tokens when decoding.
_CONTROL_BYTE = b"\xff"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDCFF), "�") | {0xDCFF: ""}


class PieceEncoder:
    """Encodes texts to the same ids as the SentencePiece library, without BOS or EOS tokens."""

    def __init__(self, model: PieceModel) -> None:
        ids_by_kind = {NORMAL: {}, BYTE: {}}
        for token_id, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
            ids_by_kind.get(kind, {})[piece] = token_id
        self._scores = {
            piece: model.scores[i] for piece, i in ids_by_kind[NORMAL].items()
        }
        self._ids = {
            piece: struct.pack("=i", i) for piece, i in ids_by_kind[NORMAL].items()
        }
        self._byte_ids = {
            _parse_byte_piece(piece): struct.pack("=i", i)
            for piece, i in ids_by_kind[BYTE].items()
        }
        self._shorter = {
            piece: self._longest_proper_prefix(piece) for piece in self._scores
        }
        self._prefix = " " if model.dummy_prefix else ""
        self._can_cut = _build_byte_split_table(self._scores)

        # Matching on reversed text finds the pieces that start at each position. Single characters
        # need no search, but the automaton cannot be empty, so a space is used as a fallback.
        self._automaton = ahocorasick.Automaton()
        for piece in [piece for piece in self._scores if len(piece) > 1] or [" "]:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_CACHED_PAIRS)(self._remerges_alike)
        self._known_words: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        words, text_offsets = self._words(texts)
        get_cached = self._known_words.get
        encoded = [
            get_cached(word) or self._word_ids(word)
            for word in words.dictionary.to_pylist()
        ]
        ids_by_word = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, encoded)]) // 4, pa.int32()),
            np.frombuffer(b"".join(encoded), np.int32),
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def tokens(self, word: str) -> list[str]:
        """Tokenize a non-empty string into BPE pieces and out-of-vocabulary characters."""
        is_compatible = self._compatible
        last_idx = len(word) - 1
        longest_matches = dict(reversed(list(self._automaton.iter(word[::-1]))))
        failed_bitset = bytearray(len(word) // 8 + 1)
        tokens = [""]
        start = 0
        candidate = longest_matches.get(last_idx) or word[0]
        while True:
            end = start + len(candidate)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                tokens[-1], candidate
            ):
                tokens.append(candidate)
                if end > last_idx:
                    return tokens[1:]
                start = end
                candidate = longest_matches.get(last_idx - end) or word[end]
            elif len(candidate) > 1:
                candidate = self._shorter[candidate]
            else:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                candidate = tokens.pop()
                start -= len(candidate)

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts into a flat word array and the word offsets of all text boundaries."""
        text_bytes = [
            (text and self._prefix + text.replace(SPACE_MARK, " ")).encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(text_bytes), np.uint8)
        text_starts = np.cumsum([0, *map(len, text_bytes)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1], data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, text_starts)

    def _word_ids(self, word: str) -> bytes:
        ids = b"".join(
            [self._ids.get(t) or self._spelled_in_bytes(t) for t in self.tokens(word)]
        )
        if len(word) <= _LONGEST_CACHED_WORD and len(self._known_words) < _CACHED_WORDS:
            self._known_words[word] = ids
        return ids

    def _spelled_in_bytes(self, character: str) -> bytes:
        return b"".join([self._byte_ids[byte] for byte in character.encode()])

    def _remerges_alike(self, left: str, right: str) -> bool:
        """Check whether BPE (highest score first, leftmost on ties) reproduces this token pair."""
        get_score = self._scores.get
        parts = list(left + right)
        merge_scores = [get_score(a + b, -inf) for a, b in pairwise(parts)]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            idx = merge_scores.index(best_score)
            merged = parts[idx] = parts[idx] + parts.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(parts[idx - 1] + merged, -inf)
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(merged + parts[idx + 1], -inf)
        return parts == ([left, right] if left else [right])

    def _longest_proper_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while len(prefix) > 1 and prefix not in self._scores:
            prefix = prefix[:-1]
        return prefix


class PieceDecoder:
    """Decodes token ids to the same text as the SentencePiece library."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(
            map(self._surface, model.pieces, model.kinds), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(id_lists.flatten())
        )
        text_bytes = pc.binary_join(surfaces, b"").to_pylist()
        return pa.array(map(self._text, text_bytes, id_lists), pa.string())

    def _text(self, data: bytes, ids: pa.ListScalar) -> str:
        kinds = (self._model.kinds[token_id.as_py()] for token_id in ids.values)
        if (
            self._model.dummy_prefix
            and next((k for k in kinds if k != CONTROL), None) == NORMAL
        ):
            data = data.lstrip(_CONTROL_BYTE).removeprefix(b" ")
        try:
            return data.decode()
        except UnicodeDecodeError:
            return data.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def _surface(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([_parse_byte_piece(piece)]).replace(
                _CONTROL_BYTE, "�".encode()
            )
        if kind == CONTROL:
            return _CONTROL_BYTE
        return (self._model.unknown_surface if kind == UNKNOWN else piece).encode()


def _build_byte_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Flag splittable byte pairs: the second starts a character and no piece contains the pair."""
    can_split = np.ones((256, 256), bool)
    can_split[:, _CONTINUATION_BYTES] = False
    for left, right in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[left, right] = False
    return can_split


def _parse_byte_piece(piece: str) -> int:
    """Parse a byte piece such as ``<0x0A>`` into its integer value."""
    return int(piece[1:-1], 16)
