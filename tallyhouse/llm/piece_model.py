"""Load a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Field numbers and constants from the SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
SPACE_MARK = "▁"

_VARINT, _DELIMITED = 0, 2
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by token id, with ``SPACE_MARK`` replaced by plain spaces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "


def load_piece_model(path: str) -> PieceModel:
    """Load a model on the driver; executors receive it with their tasks.

    Raises ``ValueError`` for models whose output cannot be reproduced exactly: non-BPE models, and
    those that normalise text, lack byte fallback, or have user-defined or unused pieces.
    """
    fields = list(_fields(Path(path).read_bytes()))
    entries = [
        dict(_fields(value)) for field_number, value in fields if field_number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "maps characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "removes spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"The model {path} {' and '.join(reasons)}")
    return PieceModel(
        pieces=tuple(
            entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries
        ),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        kinds=kinds,
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(
            _UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()
        ).decode(),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            is_delimited = wire_type == _DELIMITED
            size, pos = (
                _read_varint(message, pos)
                if is_delimited
                else (_WIRE_TYPE_WIDTHS[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] >= 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
