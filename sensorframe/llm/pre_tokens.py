"""Pre-tokenization: split text into spans that a subword tokenizer encodes independently.

Text is split before each space that does not follow whitespace, and between a letter and a punctuation mark if no token
spans the two. Most pre-tokens are therefore a space plus a word. The first in each text is prefixed with `TEXT_START`,
because tokenizers treat that position specially. Pre-tokens repeat so often that nearly all lookups are cache hits.
"""

import re
import string
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel byte that never occurs in valid UTF-8.
TEXT_START = b"\xff"
# Word boundary marker that represents a space in SentencePiece vocabularies.
WORD_MARK = "▁"
ID_BYTES = 4

Encoder = Callable[[list[bytes]], Sequence[Sequence[int]]]


def _build_whitespace_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end `TEXT_START`, `WORD_MARK` or a whitespace character."""
    endings = np.zeros((256, 256), bool)
    whitespace = [
        chr(code_point).encode()
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
    for separator in (TEXT_START, WORD_MARK.encode(), *whitespace):
        endings[separator[-2] if len(separator) > 1 else slice(None), separator[-1]] = (
            True
        )
    return endings


_WHITESPACE_ENDINGS = _build_whitespace_endings()


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets. Inverse of `binary_parts`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def separable_punctuation(vocabulary: Iterable[str]) -> bytes:
    """Return the ASCII punctuation characters that never directly follow an ASCII letter in any token."""
    chars_after_letter = set(re.findall("(?<=[A-Za-z]).", "\n".join(vocabulary)))
    return "".join(
        char for char in string.punctuation if char not in chars_after_letter
    ).encode()


def _isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def split_pre_tokens(texts: pa.Array, punctuation: bytes = b"") -> pa.LargeListArray:
    """Split texts into UTF-8 pre-tokens using a tokenizer's `separable_punctuation`. Empty text still yields one."""
    data, text_offsets = binary_parts(
        pc.binary_join_element_wise(TEXT_START, texts.cast(pa.binary()), b"")
    )
    positions = np.flatnonzero(_isin_bytes(data, TEXT_START + b" " + punctuation))
    prev2, prev, curr = (data.take(positions - lag, mode="clip") for lag in (2, 1, 0))
    is_boundary = np.where(
        curr == ord(" "),
        ~_WHITESPACE_ENDINGS[prev2, prev],
        _isin_bytes(prev, string.ascii_letters.encode()),
    )
    offsets = np.append(positions[is_boundary | (curr == TEXT_START[0])], len(data))
    return pa.LargeListArray.from_arrays(
        np.searchsorted(offsets, text_offsets), binary_array(data, offsets)
    )


class EncodingCache:
    """Cache of token ids for up to `capacity` short pre-tokens. Each distinct cache miss is encoded once per call.

    When full, it evicts the newest quarter of its entries, because pre-tokens first seen later tend to be rarer.
    """

    LONGEST_BYTES = 48

    def __init__(
        self, encode: Encoder, punctuation: bytes = b"", capacity: int = 600_000
    ):
        self._encode = encode
        self._marks = punctuation
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __len__(self) -> int:
        return len(self._known)

    def ids_of_pre_tokens(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each pre-token's ids."""
        dict_array = pre_tokens.dictionary_encode()
        packed = self._packed_ids(
            dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, offsets = binary_parts(
            pa.array(packed, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(np.int32), offsets // ID_BYTES

    def ids_of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text's ids."""
        pre_tokens = split_pre_tokens(texts, self._marks)
        ids, offsets = self.ids_of_pre_tokens(pre_tokens.values)
        return ids, offsets[pre_tokens.offsets.to_numpy()]

    def _packed_ids(self, unique_pre_tokens: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, unique_pre_tokens))
        miss_indices = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            miss_indices,
            self._encode([unique_pre_tokens[i] for i in miss_indices]),
            strict=True,
        ):
            packed[i] = array("i", ids).tobytes()
            if len(unique_pre_tokens[i]) <= self.LONGEST_BYTES:
                self._known[unique_pre_tokens[i]] = packed[i]
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        return packed
