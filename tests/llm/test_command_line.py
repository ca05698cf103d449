"""Tests for the corpus query CLI."""

import pytest

from sensorframe.llm import __main__ as command_line
from sensorframe.llm.token_store import read_token_store
from tests.compare import collect_sorted_rows


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert {query.__name__ for query in command_line.QUERIES} <= set(
        capsys.readouterr().out.split()
    )


def test_writes_token_store_and_matching_index(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "receipt")
    store_path = str(tmp_path / "token store")
    command_line.main(
        [
            "stored_token_ids",
            "--data",
            corpus,
            "--output",
            output_path,
            "--store",
            store_path,
        ]
    )
    doc_offsets = collect_sorted_rows(
        spark.read.parquet(output_path), "doc_id", "start"
    )
    assert (
        doc_offsets
        and collect_sorted_rows(read_token_store(spark, store_path), "id", "start")
        == doc_offsets
    )
