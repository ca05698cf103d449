"""Tests for the byte network's numerical correctness and for language identification on held-out texts."""

import zlib

import numpy as np
import pytest

from sensorframe.llm import language
from sensorframe.llm.byte_network import WINDOW_BYTES, ByteNetwork, split_windows
from sensorframe.llm.language import (
    LanguageModel,
    document_languages,
    identify_language,
    keep_languages,
    train_language_model,
)
from sensorframe.sources.tables import table_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, column, documents, generate_text

LANGS = [lang for lang in SYLLABLES for _ in range(40)]
TEXTS = [generate_text(seed, 80, lang) for seed, lang in enumerate(LANGS)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TEXTS, LANGS))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weight.astype(float) for weight in ByteNetwork.random(3, rng))
    )
    windows, classes, _ = split_windows(
        [generate_text(0, 40, lang).encode() for lang in SYLLABLES]
    )
    loss, gradient = network.loss_and_gradient(windows, classes)
    for name, weight in network._asdict().items():
        step = (
            1e-7
            * rng.normal(size=weight.shape)
            * (weight != 0 if name == "filters" else 1)
        )
        perturbed_loss, _ = network._replace(**{name: weight + step}).loss_and_gradient(
            windows, classes
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-3
        )


def test_windows_cover_every_byte_once():
    texts = [b"", b"a" * WINDOW_BYTES, generate_text(0, 100).encode()]
    windows, text_indices, sizes = split_windows(texts)
    reconstructed = [
        b"".join(
            bytes(w[:n])
            for w, n in zip(windows[text_indices == i], sizes[text_indices == i])
        )
        for i in (1, 2)
    ]
    assert reconstructed == texts[1:]


def test_identifies_language_of_held_out_documents(spark, corpus, corpus_rows):
    predictions = collect_sorted_rows(document_languages(spark, corpus))
    assert [row[:2] for row in predictions] == [
        (row["doc_id"], is_held_out(row["doc_id"])) for row in corpus_rows
    ]
    assert all(0 <= score <= 1 for *_, score in predictions)
    correct = [
        lang_pred == row["lang"]
        for (_, held_out, lang_pred, _), row in zip(predictions, corpus_rows)
        if held_out
    ]
    assert np.mean(correct) >= 0.98


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    results = []
    for name, langs in [
        ("true", LANGS),
        (
            "false",
            [
                "xx" if is_held_out(doc_id) else lang
                for doc_id, lang in enumerate(LANGS)
            ],
        ),
    ]:
        documents(spark, TEXTS, langs).write.parquet(
            table_path(str(tmp_path / name), "documents")
        )
        results.append(
            collect_sorted_rows(document_languages(spark, str(tmp_path / name)))
        )
    assert results[0] == results[1]


def test_prediction_uses_full_text_and_non_alphabetic_texts_are_undetermined(
    spark, model
):
    texts = [
        generate_text(900, 300, "en") + generate_text(901, 100_000, "de"),
        generate_text(902, 6, "es"),
        None,
        "",
        " 12 ½ ?! 😀",
    ]
    predictions_df = identify_language(documents(spark, texts), model)
    assert column(predictions_df, "lang_pred") == ["de", "es", "und", "und", "und"]
    assert column(predictions_df, "score")[2:] == [0.0] * 3


def test_json_round_trip_preserves_predictions(spark, model):
    docs_df = documents(spark, TEXTS[::20])
    loaded_model = LanguageModel.from_json(model.to_json())
    assert collect_sorted_rows(
        identify_language(docs_df, loaded_model)
    ) == collect_sorted_rows(identify_language(docs_df, model))


def test_filter_drops_noise_and_keeps_bilingual_texts(spark, model):
    bilingual_text = generate_text(900, 100, "en") + " " + generate_text(901, 60, "es")
    docs_df = documents(
        spark,
        [
            generate_text(902, 60, "de"),
            bilingual_text,
            "xqzk vbnm wjfp kkdl " * 20,
            "это другой язык " * 20,
            "123",
        ],
    )
    assert column(keep_languages(docs_df, model), "doc_id") == [0, 1]
    assert column(keep_languages(docs_df, model, ["de"]), "doc_id") == [0]
    assert keep_languages(
        documents(
            spark, [" ".join(generate_text(903, 60, lang) for lang in SYLLABLES)]
        ),
        model,
    ).isEmpty()


def test_training_sample_is_bounded_balanced_deduplicated_and_order_independent(
    spark, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        language,
        "train_network",
        lambda texts, classes, steps: samples.append((texts, list(classes))),
    )
    docs_df = documents(
        spark,
        [*TEXTS, *["un deux trois"] * 500, "123", "x"],
        [*LANGS, *["fr"] * 500, "zz", None],
    )
    for df in (docs_df, docs_df.repartition(7)):
        assert train_language_model(df, sample_size=50).languages == [
            "de",
            "en",
            "es",
            "fr",
        ]
    assert samples[0] == samples[1]
    assert np.bincount(samples[0][1]).tolist() == [10, 10, 10, 1]


def test_model_without_labels_predicts_undetermined_and_drops_only_non_alphabetic_texts(
    spark,
):
    docs_df = documents(spark, ["some words", "123"], [None, None])
    untrained_model = train_language_model(docs_df)
    assert (
        collect_sorted_rows(
            identify_language(docs_df, untrained_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert column(keep_languages(docs_df, untrained_model), "doc_id") == [0]
