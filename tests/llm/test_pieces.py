"""Tests for SentencePiece encoding against the reference library and brute force, and for round-trip decoding."""

import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from sensorframe.llm.pieces import (
    PieceCodec,
    decode_pieces,
    document_pieces,
    encode_pieces,
)
from sensorframe.llm.pre_tokens import WORD_MARK
from sensorframe.llm.viterbi import SharedPrefixViterbi
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import column, documents, generate_text
from tests.tables import create_dataframe

UNIGRAM, BPE, WHOLE_WORDS = 1, 2, 3
USER_DEFINED = 4


@pytest.fixture
def model_content(piece_model) -> bytes:
    """Return the model bytes with whitespace piece scores raised from -1e9 to avoid float32 precision loss in unigram sums."""
    return (
        Path(piece_model)
        .read_bytes()
        .replace(*(b"\x15" + struct.pack("<f", score) for score in (-1e9, -4e4)))
    )


def enumerate_segmentations(word: str, pieces) -> list[list[str]]:
    if not word:
        return [[]]
    prefixes = [piece for piece in pieces if word.startswith(piece)]
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :], pieces)
    ]


def encode_piece_field(piece: str, score: float, piece_type: int) -> bytes:
    """Serialise a piece as a field of the model protobuf."""
    entry = b"\x0a%c%s\x15%s\x18%c" % (
        len(piece.encode()),
        piece.encode(),
        struct.pack("<f", score),
        piece_type,
    )
    return b"\x0a%c%s" % (len(entry), entry)


def amended(model_proto: bytes, model_type: int, *symbols: str) -> bytes:
    """Return the model with appended protobuf fields that set its type and add user-defined symbols."""
    symbol_fields = (encode_piece_field(symbol, 0, USER_DEFINED) for symbol in symbols)
    return b"".join([model_proto, b"\x12\x02\x18%c" % model_type, *symbol_fields])


def test_ids_match_sentencepiece_and_round_trip(spark, hard_texts, piece_model):
    texts = [text or "" for text in hard_texts]
    expected = SentencePieceProcessor(model_file=piece_model).encode(texts)
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, hard_texts), piece_model), piece_model
    )
    assert collect_sorted_rows(
        decoded_df, "doc_id", "piece_ids", "n_pieces", "decoded", "round_trip"
    ) == [
        (doc_id, ids, len(ids), text.replace(WORD_MARK, " "), WORD_MARK not in text)
        for doc_id, (text, ids) in enumerate(zip(texts, expected))
    ]


def test_encodes_corpus_without_shuffle(spark, corpus, corpus_rows, piece_model):
    encoded_df = document_pieces(spark, corpus)
    expected = SentencePieceProcessor(model_file=piece_model).encode(
        [row["text"] for row in corpus_rows]
    )
    assert collect_sorted_rows(encoded_df) == [
        (row["doc_id"], ids, len(ids), True) for row, ids in zip(corpus_rows, expected)
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_unigram_viterbi_finds_highest_scoring_segmentation():
    rng = random.Random(0)
    candidate_pieces = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product("abc", repeat=size)
    ]
    scores = {
        piece: -rng.uniform(1, 9)
        for piece in [*"abc", *rng.sample(candidate_pieces, 40)]
    }
    words = ["".join(rng.choices("abc", k=rng.randint(0, 9))) for _ in range(400)]
    segmentations = dict(SharedPrefixViterbi(scores, is_bpe=False).segment(words))
    for word in words:
        best_score = max(
            sum(map(scores.get, pieces))
            for pieces in enumerate_segmentations(word, scores)
        )
        assert (
            "".join(segmentations[word]),
            sum(map(scores.get, segmentations[word])),
        ) == (word, pytest.approx(best_score))


def test_ties_prefer_longer_last_piece_and_unknown_characters_are_separate_pieces():
    viterbi = SharedPrefixViterbi({"a": -1.0, "b": -1.0, "ab": -2.0}, is_bpe=False)
    assert dict(viterbi.segment(["ab", "a??ab"])) == {
        "ab": ["ab"],
        "a??ab": ["a", "?", "?", "ab"],
    }


def test_each_trie_node_is_visited_once():
    words = generate_text(0, 2000).split()
    viterbi = SharedPrefixViterbi({"th": -1.0}, is_bpe=False)
    assert [word for word, _ in viterbi.segment(words)] == sorted(set(words))
    assert viterbi.visited_nodes == len(
        {word[: i + 1] for word in words for i in range(len(word))}
    )


def test_unigram_encoding_matches_sentencepiece(piece_model):
    model_proto = amended(Path(piece_model).read_bytes(), UNIGRAM)
    words = generate_text(0, 500, "de").split()
    expected = SentencePieceProcessor(model_proto=model_proto).encode(words)
    assert expected != SentencePieceProcessor(model_file=piece_model).encode(words)
    assert PieceCodec(model_proto).encode(pa.array(words)).to_pylist() == expected


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_user_defined_symbol_encoding_matches_sentencepiece(model_content, model_type):
    symbols = ["<tool>", "<tool>>", "</tool>", "\n\n", "zq"]
    model_proto = amended(model_content, model_type, *symbols)
    rng = random.Random(0)
    fragments = [*symbols, " ", " the", "<", "tool", "ing", "é", "😀"]
    texts = ["".join(rng.sample(fragments, rng.randint(0, 8))) for _ in range(1000)]
    codec = PieceCodec(model_proto)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    ("model_type", "symbol", "problem"),
    [(BPE, f"of{WORD_MARK}the", "span words"), (WHOLE_WORDS, "<tool>", "neither")],
)
def test_rejects_unsupported_models(model_content, model_type, symbol, problem):
    with pytest.raises(ValueError, match=problem):
        PieceCodec(amended(model_content, model_type, symbol))


def test_decode_handles_null_empty_control_and_invalid_ids(spark, piece_model):
    word_id, lead_byte_id = 272, 3 + 0xC3
    ids = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, -5, 10**6],
        [word_id, lead_byte_id],
    ]
    decoded_df = decode_pieces(
        create_dataframe(spark, "doc_id long, piece_ids array<int>", enumerate(ids)),
        piece_model,
    )
    assert column(decoded_df, "decoded") == [
        None,
        "",
        "the",
        "the" + " ⁇ " * 3,
        "the\ufffd",
    ]
