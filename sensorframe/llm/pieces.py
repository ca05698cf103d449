"""SentencePiece encoding and decoding without a shuffle.

Each task marks word boundaries in a batch of texts, then runs shared-prefix Viterbi on the distinct words missing from
its worker's cache. The ``sentencepiece`` library is only used to load the model and normalize text.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.piece_models import parse_model_traits
from sensorframe.llm.pre_tokens import (
    ID_BYTES,
    TEXT_START,
    WORD_MARK,
    EncodingCache,
    binary_array,
    binary_parts,
    separable_punctuation,
)
from sensorframe.llm.rows import with_struct_fields
from sensorframe.llm.tables import read_documents
from sensorframe.llm.viterbi import SharedPrefixViterbi
from sensorframe.llm.vocabularies import read_tokenizer_file, tokenizer_path
from sensorframe.llm.workers import PerWorker, map_texts, slice_by_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceCodec:
    """Codec for a unigram or BPE model whose pieces don't span words. Represents `WORD_MARK` as a space internally."""

    def __init__(self, model_file: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_file
        )
        self._ids: dict[str, tuple[int]] = {}
        self._byte_ids: dict[int, int] = {}
        surface_forms = []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(WORD_MARK, " ")
            if model.is_byte(piece_id):
                surface_forms.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surface_forms[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surface_forms.append(model.decode([piece_id]).encode())
            else:
                surface_forms.append(piece.encode())
                self._ids[piece] = (piece_id,)
        scores = {
            piece: model.get_score(piece_id) for piece, (piece_id,) in self._ids.items()
        }
        if any(re.search("[^ ] ", piece) for piece in scores):
            raise ValueError("This model has pieces that span words")
        traits = parse_model_traits(model_file)
        symbol_scores = {
            symbol.replace(WORD_MARK, " "): score
            for symbol, score in traits.symbols.items()
        }
        self._symbols = set(symbol_scores) if traits.is_bpe else set()
        symbol_pattern = "|".join(
            map(re.escape, sorted(self._symbols, key=len, reverse=True))
        )
        self._split_at_symbols = re.compile(f"({symbol_pattern})").split
        self._surfaces = pa.array(surface_forms, pa.large_binary())
        self._added_prefix = b" " if model.normalize("a").startswith(WORD_MARK) else b""
        self._viterbi = SharedPrefixViterbi(scores | symbol_scores, traits.is_bpe)
        self._cache = EncodingCache(
            self._encode_words, separable_punctuation(self._ids), capacity=300_000
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._model.normalize(text).replace(WORD_MARK, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._cache.ids_of_texts(pa.array(normalized, pa.string()))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, offsets = binary_parts(self._surfaces.take(ids))
        row_ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        raw_texts = binary_array(data, offsets[np.append(0, row_ends)]).to_pylist()
        texts = [
            text.removeprefix(self._added_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _segment(self, words: list[str]) -> Iterable[tuple[str, list[str]]]:
        """Return (word, pieces) pairs. BPE splits out user-defined symbols first; unigram scores them as candidates."""
        if not self._symbols:
            return self._viterbi.segment(words)
        splits = {word: self._split_at_symbols(word) for word in words}
        pieces = dict(
            self._viterbi.segment(set().union(*splits.values()) - self._symbols)
        )
        return (
            (word, [piece for part in parts for piece in pieces.get(part, [part])])
            for word, parts in splits.items()
        )

    def _encode_words(self, pre_tokens: list[bytes]) -> list[list[int]]:
        words = [
            pre_token.removeprefix(TEXT_START).decode() for pre_token in pre_tokens
        ]
        encoded = {
            word: [
                piece_id
                for piece in pieces
                for piece_id in self._ids.get(piece) or self._unknown_ids(piece)
            ]
            for word, pieces in self._segment(words)
        }
        return [
            encoded[word] if self._byte_ids else self._fuse_unknown(encoded[word])
            for word in words
        ]

    def _unknown_ids(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._model.unk_id()]
        )

    def _fuse_unknown(self, ids: list[int]) -> list[int]:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        return [
            curr
            for prev, curr in zip([None, *ids], ids)
            if not prev == curr == self._model.unk_id()
        ]


def _load_codec(spark: SparkSession, model_file: str) -> PerWorker:
    return PerWorker(spark, PieceCodec, read_tokenizer_file(model_file))


def encode_pieces(
    documents: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Add each text's ``piece_ids``, their count ``n_pieces``, and ``round_trip`` (whether decoding restores the text).

    No BOS or EOS id is added. The round trip fails only if the model's normalizer changes the text, or the text
    contains the word boundary marker U+2581 or characters the model cannot represent. Null and empty texts produce no
    ids, and texts and words are never truncated. Ties between paths resolve to the longer final piece. Rows are encoded
    independently, so duplicates and null ids are preserved, and empty input produces empty output. Other columns pass
    through unless an added column has the same name.
    """
    codec = _load_codec(documents.sparkSession, model_file)

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        fields = [
            ids,
            pc.list_value_length(ids).cast(pa.int64()),
            pc.equal(codec.get().decode(ids), texts),
        ]
        return pa.StructArray.from_arrays(
            fields, ["piece_ids", "n_pieces", "round_trip"]
        )

    encoded = map_texts(
        text_column, encode, "piece_ids array<int>, n_pieces long, round_trip boolean"
    )
    return with_struct_fields(documents, encoded)


def decode_pieces(
    df: DataFrame, model_file: str, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each row's ids into a ``decoded`` column, replacing any existing column with that name.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode to the model's unknown token, and byte pieces that are invalid UTF-8 become U+FFFD.
    """
    codec = _load_codec(df.sparkSession, model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        byte_sizes = (
            pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
            * ID_BYTES
        )
        return pa.concat_arrays(
            [
                codec.get().decode(batch)
                for batch in slice_by_bytes(id_lists, byte_sizes)
            ]
        )

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids_column))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), tokenizer_path(DEFAULT_MODEL, tokenizer_dir)
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "round_trip")
