"""Tests for the pipeline on a synthetic corpus with injected bad records, and for each stage on edge-case input."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sensorframe.llm.tables import read_documents
from sensorframe.sources.scratch import materialize
from sensorframe.sources.tables import table_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    SYLLABLES,
    benchmark,
    column,
    documents,
    create_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEM = "Maria buys 12 kg of flour and gives 3 kg to Ken. How much flour does Maria have left?"
VARIANT = "Omar buys nine pounds of flour and gives 4 pounds to Li. How much flour does Omar have left?"
CLEAN_DOCS = [
    (generate_text(seed, 1500, lang), lang) for lang in SYLLABLES for seed in range(10)
]
# Documents each stage is expected to drop, in stage order.
INJECTED_DOCS = [
    [
        (generate_text(50, 20), "en"),
        (generate_text(51, 200).replace(" ", " | "), "en"),
        (None, "en"),
    ],
    [
        (
            generate_text(52, 200).translate(
                {
                    codepoint: codepoint - ord("a") + ord("а")
                    for codepoint in range(97, 123)
                }
            ),
            None,
        )
    ],
    [CLEAN_DOCS[0], CLEAN_DOCS[0], (CLEAN_DOCS[12][0] + " fin", "es")],
    [
        (f"{generate_text(53, 100)} {BENCHMARK_ITEM}", "en"),
        (f"{VARIANT} {generate_text(54, 100)}", "en"),
    ],
    [],
]


@pytest.fixture(scope="module")
def planted_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, *zip(*CLEAN_DOCS, *sum(INJECTED_DOCS, []))).write.parquet(
        table_path(corpus_dir, "documents")
    )
    benchmark(spark, [BENCHMARK_ITEM]).write.parquet(
        table_path(corpus_dir, "benchmark")
    )
    return corpus_dir


def test_each_stage_drops_only_its_injected_documents(spark, planted_corpus):
    docs_df = read_documents(spark, planted_corpus)
    expected_ids = column(docs_df, "doc_id")
    for (_, stage), injected_docs in zip(
        corpus_pipeline.STAGES, INJECTED_DOCS, strict=True
    ):
        assert docs_df.schema == read_documents(spark, planted_corpus).schema
        docs_df = materialize(stage(spark, docs_df, planted_corpus))
        del expected_ids[len(CLEAN_DOCS) : len(CLEAN_DOCS) + len(injected_docs)]
        assert column(docs_df, "doc_id") == expected_ids


def test_pipeline_outputs_piece_ids_of_clean_documents(
    spark, planted_corpus, piece_model
):
    expected = SentencePieceProcessor(model_file=piece_model).encode(
        [text for text, _ in CLEAN_DOCS]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, planted_corpus), "doc_id", "piece_ids"
    ) == list(enumerate(expected))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 1, 1, 2, 5]),
        ("language_id", [None, 1, 1, 2, 5]),
        ("simhash_near_dedup", [None, 1, 2, 3, 5]),
        ("benchmark_decontamination", [None, None, 1, 1, 2, 3, 4, 5]),
        ("sentencepiece_encoding", [None, None, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, planted_corpus, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_df = create_edge_case_documents(spark).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("x"))
    )
    result_df = stage(spark, edge_case_df, planted_corpus)
    assert collect_sorted_rows(result_df, "doc_id", "KEY", "fields") == [
        (doc_id, "x", "x") for doc_id in kept
    ]
    assert result_df.columns == edge_case_df.columns or stage is corpus_pipeline.encode
    assert stage(spark, documents(spark, []), planted_corpus).isEmpty()
