"""Parse a model file's protobuf for metadata that the ``sentencepiece`` library does not expose."""

from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER_SPEC = 1, 2
_PIECE_TEXT, _PIECE_TYPE, _MODEL_TYPE = 1, 3, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED = 4
# Score per byte of a user-defined symbol, excluding the first byte.
_SYMBOL_BONUS = 0.1

# The varint wire type, and the byte sizes of the fixed-width wire types.
_VARINT = 0
_FIXED_BYTES = {1: 8, 5: 4}


class ModelTraits(NamedTuple):
    is_bpe: bool
    # User-defined symbols (e.g. chat markers) mapped to the scores the library assigns them in a unigram model.
    symbols: dict[str, float]


def _read_varint(stream: BytesIO) -> int:
    [byte] = stream.read(1)
    return byte if byte < 128 else byte - 128 + 128 * _read_varint(stream)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_BYTES.get(wire_type) or _read_varint(stream)
            )


def parse_model_traits(model_proto: bytes) -> ModelTraits:
    """Parse the traits of a unigram or BPE model. Raise ``ValueError`` for word-level and character-level models."""
    model_type, symbols = _UNIGRAM, {}
    for field_number, message in _iter_protobuf_fields(model_proto):
        if field_number == _TRAINER_SPEC:
            model_type = dict(_iter_protobuf_fields(message)).get(
                _MODEL_TYPE, model_type
            )
        elif (
            field_number == _PIECES
            and (piece := dict(_iter_protobuf_fields(message))).get(_PIECE_TYPE)
            == _USER_DEFINED
        ):
            symbols[piece[_PIECE_TEXT].decode()] = _SYMBOL_BONUS * (
                len(piece[_PIECE_TEXT]) - 1
            )
    if model_type not in (_UNIGRAM, _BPE):
        raise ValueError("This model is neither a unigram nor a BPE model")
    return ModelTraits(model_type == _BPE, symbols)
