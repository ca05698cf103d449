"""Tests for quality metrics against a brute-force reference, and for rule ordering and short-circuiting."""

import re
import time
from collections import Counter

import duckdb
import pytest

from sensorframe.definitions import sql_definition
from sensorframe.llm.quality import (
    BASE_MEASURES,
    RULES,
    RuleProfile,
    Text,
    document_quality,
    drop_low_quality,
    evaluate_quality,
    profile_rules,
)
from sensorframe.llm.tables import read_corpus_table, read_documents
from sensorframe.sources.tables import table_path
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = [" ".join(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        sum(n - 1 for n in Counter(lines).values()),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark, hard_texts):
    texts = [*hard_texts, "a a a a", "a b c x a b c", "one\none\n \n \none\r\n"]
    quality_df = evaluate_quality(documents(spark, texts), measures=BASE_MEASURES)
    assert collect_sorted_rows(quality_df, "doc_id", *BASE_MEASURES) == [
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_corpus_quality_matches_full_rule_evaluation_and_labels(
    spark, corpus, corpus_rows
):
    def build_expected_row(row: dict) -> tuple:
        n_words, *_, n_repeat_words = metrics = compute_quality_metrics(row["text"])
        base_failed = n_words < 50 or 100 * n_repeat_words > 50 * n_words
        passes_rules = not any(
            predicate(Text(row["text"])) for predicate in RULES.values()
        )
        return row["doc_id"], *metrics, base_failed, passes_rules and not base_failed

    quality_df = document_quality(spark, corpus)
    assert collect_sorted_rows(quality_df) == list(map(build_expected_row, corpus_rows))
    assert "Exchange" not in get_physical_plan(quality_df)
    labelled_df = quality_df.filter("NOT base_failed").join(
        read_corpus_table(spark, corpus, "labels"), "doc_id"
    )
    correct = [
        prediction == label
        for prediction, label in collect_sorted_rows(labelled_df, "kept", "quality")
    ]
    assert sum(correct) >= 0.99 * len(correct) > 0


def test_query_matches_sql_definition(spark, corpus, tmp_path):
    edge_case_df = documents(
        spark, EDGE_CASE_TEXTS, ids=range(-len(EDGE_CASE_TEXTS), 0)
    )
    read_documents(spark, corpus).union(edge_case_df).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/*/*.parquet").create_view("documents")
        expected = connection.sql(sql_definition("document_quality")).to_arrow_table()
    assert_same_rows(document_quality(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("rule", "text"),
    [
        (None, generate_text(0, 50)),
        ("few_words", generate_text(0, 49)),
        ("repeated_windows", " ".join(generate_text(0, 40).split() * 2)),
        ("repeated_lines", generate_text(0, 96).replace("\n", "\nmenu\n")),
        ("repeated_word", generate_text(0, 60).replace(" ", " buy ")),
        ("word_length", " ".join(word * 4 for word in generate_text(0, 60).split())),
        ("symbols", generate_text(0, 60).replace(" ", "# ")),
        (
            "letterless_words",
            generate_text(0, 60) + "".join(f" {number}" for number in range(100, 120)),
        ),
        ("capitals", generate_text(0, 60).upper()),
    ],
)
def test_each_quality_issue_triggers_only_its_rule(rule, text):
    assert [name for name, predicate in RULES.items() if predicate(Text(text))] == (
        [rule] if rule else []
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    seconds_by_rule = {
        "slow": 10.0,
        "cheap": 1.0,
        "echo": 1.5,
        "rare": 2.0,
        "idle": 1.2,
    }
    outcome_counts = {
        frozenset({"cheap", "echo"}): 30,
        frozenset({"slow"}): 40,
        frozenset({"rare"}): 10,
        frozenset(): 20,
    }
    profile = RuleProfile(seconds_by_rule, outcome_counts)
    assert profile.selectivity("slow") == 0.4
    assert profile.cascade() == ["cheap", "rare", "slow", "idle", "echo"]


def test_profiling_puts_cheap_rule_first_without_changing_filter_results(spark):
    rules = {
        "slow": lambda text: time.sleep(0.01) or text.n_words < 6,
        "quick": lambda text: text.n_words < 4,
    }
    docs_df = documents(spark, ["word " * count for count in range(8)])
    assert profile_rules(docs_df, rules).selectivity("quick") == 0.5
    assert (
        column(evaluate_quality(docs_df, rules), "rejected_by")
        == ["quick"] * 4 + ["slow"] * 2 + [None] * 2
    )
    assert column(drop_low_quality(docs_df, rules, sample_size=0), "doc_id") == [6, 7]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {"first": lambda text: True, "failing": lambda text: 1 / 0}
    assert column(
        evaluate_quality(documents(spark, ["a"]), rules, sample_size=0), "rejected_by"
    ) == ["first"]
