"""Minimal SentencePiece model protobuf parser for the fields needed to encode with offsets."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trailkeep.llm.normalizer import SPACE_MARK, CharacterMap, Normalizer

# Field numbers and enum values from the published model format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_IS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_USER_DEFINED, _BYTE = 4, 6
_BPE = 2
_VARINT, _FIXED_64, _SIZED = 0, 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A model split into a `normalizer` and a `segmenter` (the model with normalisation disabled).

    `piece_bytes` holds the normalised byte length of each token id. If `keeps_words_apart` is true,
    splitting a text before each run of space marks and encoding the parts gives the same ids.
    """

    original: bytes
    segmenter: bytes
    normalizer: Normalizer
    piece_bytes: np.ndarray
    keeps_words_apart: bool


def parse_model(proto: bytes) -> PieceModel:
    pieces = []
    specs = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, message in _fields(proto):
        if field_number == _PIECE:
            piece = dict(_fields(message))
            pieces.append((piece[_PIECE_TEXT], piece.get(_PIECE_TYPE)))
        elif field_number in specs:
            specs[field_number].update(_fields(message))
    trainer_spec = specs[_TRAINER]
    normalizer_spec = specs[_NORMALIZER]
    user_symbols = [text for text, kind in pieces if kind == _USER_DEFINED]
    normalizer = Normalizer(
        (
            CharacterMap(blob, user_symbols)
            if (blob := normalizer_spec.get(_CHARACTER_MAP))
            else None
        ),
        adds_space=bool(normalizer_spec.get(_ADDS_SPACE, True)),
        space_is_suffix=bool(trainer_spec.get(_SPACE_IS_SUFFIX)),
        squeezes_spaces=bool(normalizer_spec.get(_SQUEEZES_SPACES, True)),
        marks_spaces=bool(normalizer_spec.get(_MARKS_SPACES, True)),
    )
    sizes = np.array(
        [1 if kind == _BYTE else len(text) for text, kind in pieces], np.int32
    )
    spans_words = any(
        SPACE_MARK in text.decode().lstrip("▁").encode() for text, _ in pieces
    )
    can_split = (
        trainer_spec.get(_MODEL_TYPE) == _BPE
        and SPACE_MARK in dict(pieces)
        and not spans_words
    )
    return PieceModel(
        proto, proto + _identity_normalizer_fields(), normalizer, sizes, can_split
    )


def _identity_normalizer_fields() -> bytes:
    """Return fields that override the character map and whitespace rules if appended to a model."""
    spec = bytes(
        [_CHARACTER_MAP << 3 | _SIZED, 0, _ADDS_SPACE << 3, 0, _SQUEEZES_SPACES << 3, 0]
    )
    return bytes([_NORMALIZER << 3 | _SIZED, len(spec)]) + spec


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = 8 if tag & 7 == _FIXED_64 else 4
            if tag & 7 == _SIZED:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
