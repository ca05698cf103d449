"""Load tokenizer files and encode text with the corresponding tokenizer library."""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers

from sensorframe.llm.pre_tokens import (
    TEXT_START,
    WORD_MARK,
    EncodingCache,
    separable_punctuation,
    split_pre_tokens,
)

MAX_FILE_BYTES = 64 * 1024 * 1024

# Pre-tokens per library call. Batching amortizes the call overhead, which costs as much as encoding a word.
_GROUP_SIZE = 512
# Placeholder for the context around a pre-token. It is a single token in most vocabularies and rare in other words.
_FILLER = b" why"
_PROBE_TEXT = (
    " It is one of the  best, isn't it ? In 2024 1 2 3\n\n de la \t naïve . . . x "
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of `name` in `tokenizer_dir`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, checking that it is small enough to broadcast. Executors never open the path."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return Path(path).read_bytes()


class LibraryTokenizer:
    """Wraps a ``tokenizers`` JSON file or ``sentencepiece`` model, with no added special tokens, truncation or padding.

    Tokenizers found to merge across word boundaries are rejected, since encoding by pre-token would give incorrect ids.
    """

    def __init__(self, content: bytes):
        self._is_json = content.lstrip().startswith(b"{")
        if self._is_json:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_buffer(content)
            self._library.no_truncation()
            self._library.no_padding()
            vocabulary = self._library.get_vocab()
        else:
            self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
            vocabulary = map(
                self._library.id_to_piece, range(self._library.get_piece_size())
            )
        if not self._splits_safely(b""):
            raise ValueError("This tokenizer has tokens that span words")
        punctuation = separable_punctuation(vocabulary)
        self.marks = punctuation if self._splits_safely(punctuation) else b""

    def encode(self, text: bytes) -> list[int]:
        if self._is_json:
            return self._library.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
        return self._library.encode(text.decode())

    def encode_pre_tokens(self, pre_tokens: Sequence[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each pre-token as it would be encoded in context."""
        for batch in batched(pre_tokens, _GROUP_SIZE):
            inner_pre_tokens = [
                pre_token for pre_token in batch if _is_inner_pre_token(pre_token)
            ]
            ids_by_pre_token = dict(
                zip(inner_pre_tokens, self._encode_together(inner_pre_tokens))
            )
            yield from (
                ids_by_pre_token.get(pre_token) or self._encode_alone(pre_token)
                for pre_token in batch
            )

    def cache(self) -> EncodingCache:
        return EncodingCache(self.encode_pre_tokens, self.marks)

    @cached_property
    def _leading_ids(self) -> int:
        return len(self.encode(_FILLER))

    def _encode_alone(self, pre_token: bytes) -> list[int]:
        if pre_token.startswith(TEXT_START):
            return self.encode(pre_token.removeprefix(TEXT_START))
        return self.encode(_FILLER + pre_token)[self._leading_ids :]

    def _encode_together(self, pre_tokens: list[bytes]) -> list[list[int]]:
        """Encode pre-tokens in one call, delimited by `_FILLER`. Return [] if the ids cannot be split unambiguously."""
        filler_ids = self._encode_alone(_FILLER)
        if len(filler_ids) != 1:
            return []
        ids = self._encode_alone(_FILLER.join([b"", *pre_tokens, b""]))
        bounds = [idx for idx, token in enumerate(ids) if token == filler_ids[0]]
        return (
            [ids[start + 1 : stop] for start, stop in pairwise(bounds)]
            if len(bounds) == len(pre_tokens) + 1
            else []
        )

    def _splits_safely(self, punctuation: bytes) -> bool:
        probe = _PROBE_TEXT + "".join(
            f" it{mark}s end{mark}{mark}\n" for mark in punctuation.decode()
        )
        pre_tokens = split_pre_tokens(pa.array([probe]), punctuation).values.to_pylist()
        return [
            token for pre_token in pre_tokens for token in self._encode_alone(pre_token)
        ] == self.encode(probe.encode())


def _is_inner_pre_token(pre_token: bytes) -> bool:
    """Return whether the pre-token keeps its boundaries when placed between two words."""
    if pre_token.startswith(TEXT_START):
        return False
    last_char = pre_token.decode()[-1]
    return not last_char.isspace() and last_char != WORD_MARK
