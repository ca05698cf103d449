"""Edge-case tests for every document operator: empty input, nulls, duplicates and column name collisions."""

import pytest
from pyspark.sql import functions as F

from sensorframe.llm.decontamination import flag_contaminated
from sensorframe.llm.language import identify_language, train_language_model
from sensorframe.llm.licenses import scan_licenses
from sensorframe.llm.pieces import encode_pieces
from sensorframe.llm.quality import BASE_MEASURES, evaluate_quality
from sensorframe.llm.simhash import near_duplicate_groups
from sensorframe.llm.token_counts import count_tokens
from sensorframe.llm.token_store import read_token_store, write_token_store
from sensorframe.sources.scratch import new_scratch_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    benchmark,
    documents,
    create_edge_case_documents,
    generate_text,
)

# Expected row count on the edge-case table and output columns to check, per operator.
OUTPUTS = {
    "licenses": (6, ["doc_id", "license", "families"]),
    "token_counts": (8, ["doc_id", "n_tokens"]),
    "token_store": (8, ["id", "start", "token_ids"]),
    "decontamination": (6, ["doc_id", "contaminated"]),
    "simhash": (8, ["doc_id", "fingerprint", "component_id"]),
    "language": (8, ["doc_id", "lang_pred", "score"]),
    "quality": (8, ["doc_id", "n_words", "kept"]),
    "pieces": (8, ["doc_id", "piece_ids", "round_trip"]),
}


@pytest.fixture
def operators(spark, license_model, piece_model, byte_tokenizer) -> dict:
    def round_trip_token_store(df):
        path = new_scratch_path(spark, "tokens")
        write_token_store(df, path, byte_tokenizer)
        return read_token_store(spark, path)

    return {
        "licenses": lambda df: scan_licenses(df, license_model),
        "token_counts": lambda df: count_tokens(df, piece_model),
        "token_store": round_trip_token_store,
        "decontamination": lambda df: flag_contaminated(
            df, benchmark(spark, [generate_text(1, 20)])
        ),
        "simhash": near_duplicate_groups,
        "language": lambda df: identify_language(
            df, train_language_model(df, steps_per_language=20)
        ),
        "quality": lambda df: evaluate_quality(df, measures=BASE_MEASURES),
        "pieces": lambda df: encode_pieces(df, piece_model),
    }


@pytest.mark.parametrize("name", OUTPUTS)
def test_empty_input_returns_no_rows(spark, operators, name):
    assert (
        collect_sorted_rows(operators[name](documents(spark, [])), *OUTPUTS[name][1])
        == []
    )


@pytest.mark.parametrize("name", OUTPUTS)
def test_preserves_rows_when_all_texts_are_null_or_empty(spark, operators, name):
    blank_df = documents(spark, [None, ""], [None, None])
    assert [
        row[0]
        for row in collect_sorted_rows(operators[name](blank_df), *OUTPUTS[name][1])
    ] == [0, 1]


@pytest.mark.parametrize("name", OUTPUTS)
def test_handles_nulls_duplicates_and_column_name_collisions(spark, operators, name):
    n_rows, columns = OUTPUTS[name]
    edge_case_df = create_edge_case_documents(spark)
    baseline_rows = collect_sorted_rows(operators[name](edge_case_df), *columns)
    assert len(baseline_rows) == n_rows
    assert (
        collect_sorted_rows(
            operators[name](
                edge_case_df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("x")))
            ),
            *columns
        )
        == baseline_rows
    )


@pytest.mark.parametrize("name", ["token_counts", "quality", "pieces"])
def test_invalid_utf8_bytes_are_treated_as_replacement_characters(
    spark, operators, name
):
    valid_df = documents(spark, ["a\ufffd b"])
    invalid_df = valid_df.withColumn("text", F.unhex(F.lit("61FF2062")).cast("string"))
    assert collect_sorted_rows(
        operators[name](invalid_df), *OUTPUTS[name][1]
    ) == collect_sorted_rows(operators[name](valid_df), *OUTPUTS[name][1])
