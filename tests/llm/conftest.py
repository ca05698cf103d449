"""Shared tokenizer, text and model fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from sensorframe.llm.license_model import standard_license_model
from sensorframe.llm.vocabularies import tokenizer_path
from sensorframe.sources.tables import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, generate_fuzz_texts


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def hard_texts() -> list[str | None]:
    """Return edge-case and fuzzed texts, a duplicated text, and a text longer than a kernel's slice size."""
    return [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(1500),
        generate_text(1, 40, "de"),
        generate_text(1, 40, "de"),
        generate_text(2, 400_000, "es"),
    ]


@pytest.fixture(scope="session")
def corpus(fleet) -> str:
    return fleet


@pytest.fixture(scope="session")
def corpus_rows(corpus) -> list[dict]:
    return pq.read_table(table_path(corpus, "documents")).sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def license_model(spark):
    return standard_license_model(spark)
