"""Tests for detecting synthetic benchmark leaks: verbatim, reformatted, or with different numbers, names and units."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorframe.llm import decontamination
from sensorframe.llm.decontamination import (
    LeakRules,
    contaminated_documents,
    drop_contaminated,
    find_leaks,
)
from sensorframe.llm.templates import canonicalise
from sensorframe.sources.tables import table_path
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import benchmark, column, documents, generate_text

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and meets {1} there. Then {2} carries the basket for another {4} {6}. "
    "How far has {7} walked in total?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Maria", "Ken", "Maria", 12, 3, "miles", "miles", "Maria"
)
VARIANT = QUESTION_TEMPLATE.format(
    "Omar", "Li", "Omar", "seven", "1,250.5", "km", "km", "Omar"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Omar", "Li", "Ada", 7, 9, "km", "hours", "Bo"
)


def within_prose(passage: str, seed: int = 0, n_words: int = 60) -> str:
    return f"{generate_text(seed, n_words)} {passage} {generate_text(seed + 1, 30)}"


def test_templates_replace_numbers_names_and_units(spark):
    docs_df = documents(spark, ["If Zoë pays $4.50 for two KG, what's left?"])
    assert collect_sorted_rows(
        canonicalise(docs_df, F.col("doc_id"), F.col("text")), "template"
    ) == [
        (
            [
                "if",
                "<name>",
                "pays",
                "<number>",
                "<unit>",
                "for",
                "<number>",
                "<unit>",
                "what",
                "s",
                "left",
            ],
        )
    ]


def test_merges_adjacent_slots_of_same_type_but_not_repeated_words(spark):
    docs_df = documents(spark, ["Ann Lee had had twenty-five square feet", "", None])
    assert collect_sorted_rows(
        canonicalise(docs_df.fillna(""), F.col("doc_id"), F.col("text")),
        "key",
        "template",
        "starts",
    ) == [
        (0, ["<name>", "had", "had", "<number>", "<unit>"], [1, 3, 4, 5, 7, 9]),
        (1, [], [1]),
        (2, [], [1]),
    ]


def test_matches_slot_values_with_different_word_counts(spark):
    full_name = "Ann Marie Lee"
    long_variant = QUESTION_TEMPLATE.format(
        full_name,
        "Dr. Bo",
        full_name,
        "twenty-five",
        "two hundred",
        "square km",
        "square km",
        full_name,
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        full_name,
        "Dr. Bo",
        "Ann Ito",
        "twenty-five",
        9,
        "square km",
        "cubic km",
        "Marie Lee",
    )
    leaks_df = find_leaks(
        documents(spark, map(within_prose, [long_variant, inconsistent_variant])),
        benchmark(spark, [QUESTION]),
    )
    assert collect_sorted_rows(leaks_df) == [(0, 0, 27, 1.0, True)]
    leaks_df = find_leaks(
        documents(
            spark, map(within_prose, [QUESTION, INCONSISTENT_VARIANT, long_variant])
        ),
        benchmark(spark, [long_variant]),
    )
    assert collect_sorted_rows(leaks_df) == [
        (0, 0, 27, 1.0, True),
        (2, 0, 38, 1.0, False),
    ]


def test_matches_prices_with_currency_before_or_after_amount(spark):
    template = "A pen costs {} and a book costs {}, so what do both cost?"
    docs_df = documents(spark, [within_prose(template.format("two euros", "9 euros"))])
    assert collect_sorted_rows(
        find_leaks(docs_df, benchmark(spark, [template.format("$1.50", "$ 12")]))
    ) == [(0, 0, 16, 1.0, True)]


def test_long_list_in_item_does_not_inflate_prefix_match(spark):
    template = (
        "Take a look at the following numbers: {}. Which of them is the largest prime?"
    )
    passages = ["take a look at the following numbers: 7", template.format("4, 5, 6")]
    leaks_df = find_leaks(
        documents(spark, map(within_prose, passages)),
        benchmark(spark, [template.format([*range(60)])]),
    )
    assert collect_sorted_rows(leaks_df) == [(1, 0, 15, 1.0, True)]


@pytest.mark.parametrize("filter_bits", [1, 20])
def test_detects_variants_only_with_consistent_slots(spark, filter_bits):
    passages = [
        QUESTION,
        QUESTION.lower(),
        QUESTION.upper().replace(" ", " ,\n"),
        VARIANT,
        INCONSISTENT_VARIANT,
        "",
    ]
    docs_df = documents(spark, map(within_prose, passages))
    leaks_df = find_leaks(
        docs_df,
        benchmark(spark, [generate_text(7, 30), QUESTION]),
        LeakRules(filter_bits=filter_bits),
    )
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, 1, 27, 1.0, doc_id == 3) for doc_id in range(4)
    ]


def test_detects_variants_of_questions_that_are_mostly_slots(spark):
    race_template = (
        "{} runs {} in {} minutes and {} runs {} in {} minutes. Who is faster?"
    )
    weights_template = "{} has {} kg, {} has {} kg, {} has {} kg, {} has {} kg."
    debt_template = "{} owes {} {} euros, so {} pays {} {} euros in {} days."
    items = [
        race_template.format("Tom", "5 km", 30, "Ann", "8 km", 40),
        weights_template.format("Tom", 1, "Ann", 2, "Ken", 3, "Eva", 4),
        debt_template.format("Tom", "Ann", 5, "Tom", "Ann", 5, 3),
    ]
    passages = [
        race_template.format("Omar", "3 miles", 25, "Li", "7 miles", 50),
        race_template.format("Omar", "3 miles", 25, "then Li", "7 miles", 50),
        weights_template.format("Omar", 5, "Li", 6, "Ada", 7, "Bo", 8),
        debt_template.format("Omar", "Li", 7, "Omar", "Li", 7, 2),
        debt_template.format("Omar", "Li", 7, "Ada", "Bo", 9, 2),
        "Omar has 5 kg, Li has 6 kg.",
    ]
    leaks_df = find_leaks(
        documents(spark, map(within_prose, passages)), benchmark(spark, items)
    )
    assert collect_sorted_rows(leaks_df) == [
        (*leak, 1.0, True) for leak in [(0, 0, 18), (1, 0, 18), (2, 1, 16), (3, 2, 14)]
    ]


def test_numeric_table_matches_only_with_its_question_and_does_not_mask_leaks(spark):
    table, other_table, constant_table = (
        " ".join(f"{n} kg" for n in numbers)
        for numbers in (range(9), range(20, 29), [5] * 9)
    )
    prefix = "add up all the weights in this list:"
    template = "{} and {} weigh the {} boxes that {} left at the door and note down {}"
    items = [
        f"{prefix} {table}",
        f"{prefix} none",
        f"total {table}",
        template.format("Tom", "Ann", 9, "Ken", constant_table),
    ]
    passages = [
        f"{prefix} {other_table}",
        f"{prefix} {generate_text(3, 40)} {other_table}",
        f"total {other_table}",
        template.format("Omar", "Li", 11, "Bo", other_table),
    ]
    leaks_df = find_leaks(documents(spark, passages), benchmark(spark, items))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "matched_words") == [
        (0, 0, 26),
        (0, 1, 8),
        (1, 1, 8),
        (3, 3, 20),
    ]


def test_surrounding_words_do_not_cause_slot_conflicts(spark):
    apples_template = "{} has {} apples and gives some of them away. How many apples does {} have left?"
    pears_template = (
        "{} picks {} pears and sells most at the fair. How many remain for {}?"
    )
    eggs_template = (
        "{} eggs lie in a box that {} drops, so how many of the {} are whole?"
    )
    items = [
        apples_template.format("Maria", 12, "Maria"),
        pears_template.format("Task: Eva", 9, "Eva"),
        eggs_template.format(12, "Ken", 12),
    ]
    passages = [
        f"Question: {apples_template.format('Omar', 7, 'Omar')}",
        f"It was set in New York.\n{apples_template.format('Ann Lee', 7, 'Ann Lee')}",
        pears_template.format("Omar", 7, "Omar"),
        f"exercise 3. {eggs_template.format(20, 'Li', 20)}",
        f"Question: {apples_template.format('Omar', 7, 'Omar? Answer: none')}",
        f"Question: {apples_template.format('Omar', 7, 'Li')}",
        f"Question: {apples_template.format('Omar', 7, 'Mar')}",
        apples_template.format("Ann Lee", 7, "Bo Lee"),
    ]
    leaks_df = find_leaks(documents(spark, passages), benchmark(spark, items))
    expected = [(0, 0, 17), (1, 0, 17), (2, 1, 15), (3, 2, 17), (4, 0, 15)]
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "matched_words") == expected
    )


def test_two_variants_in_one_document_do_not_conflict(spark):
    other_variant = QUESTION_TEMPLATE.format(
        "Ada", "Bo", "Ada", 1, 2, "feet", "feet", "Ada"
    )
    leaks_df = find_leaks(
        documents(spark, [f"{VARIANT} {other_variant}"]), benchmark(spark, [QUESTION])
    )
    assert collect_sorted_rows(leaks_df, "coverage", "reparameterised") == [(1.0, True)]


def test_flags_long_excerpts_and_edited_copies_but_not_short_overlaps(spark):
    words = generate_text(7, 60, "de").split()
    excerpts = [words[10:22], words[10:23], [*words[:30], "inserted", *words[30:]]]
    texts = [
        *(within_prose(" ".join(excerpt)) for excerpt in excerpts),
        within_prose(" ".join(words), n_words=200_000),
    ]
    leaks_df = find_leaks(documents(spark, texts), benchmark(spark, [" ".join(words)]))
    assert collect_sorted_rows(leaks_df, "doc_id", "matched_words") == [
        (1, 13),
        (2, 60),
        (3, 60),
    ]


def test_short_items_match_in_full_and_numeric_lists_only_verbatim(spark):
    items = [
        "Who painted the blue horses?",
        "2 3 5 7 11 13 17 19 23",
        "Yes",
        None,
        "",
        "Who painted the blue horses?",
    ]
    passages = [
        "who painted the blue horses",
        "2, 3, 5, 7, 11, 13, 17, 19, 23",
        "1 2 3 4 5 6 7 8 9",
        "Yes",
    ]
    leaks_df = find_leaks(
        documents(spark, map(within_prose, passages)), benchmark(spark, items)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (0, 5),
        (1, 1),
    ]


def test_common_phrase_creates_no_candidate_pairs_but_counts_towards_coverage(
    spark, monkeypatch
):
    prefix = "which of the following is the most likely cause of"
    candidate_pairs = []
    original_runs = decontamination._runs

    def spy_runs(matches, rules):
        candidate_pairs.extend(
            collect_sorted_rows(
                matches.select(F.col("key.id").alias("doc_id"), "item.id").distinct()
            )
        )
        return original_runs(matches, rules)

    monkeypatch.setattr(decontamination, "_runs", spy_runs)
    items = [
        f"{prefix} x{'q' * item_id} {generate_text(item_id, 9, 'de')}"
        for item_id in range(200)
    ]
    texts = [items[7], *(within_prose(prefix, seed) for seed in range(200))]
    assert collect_sorted_rows(
        find_leaks(documents(spark, texts), benchmark(spark, items))
    ) == [(0, 7, 20, 1.0, False)]
    assert candidate_pairs == [(0, 7)]


def test_scripts_without_spaces_are_matched_by_character(spark):
    item = "小明有12个苹果，他给了朋友3个，请问他现在还剩下几个苹果？"
    docs_df = documents(
        spark,
        [
            f"练习题如下{item.replace('12', '40')}答案见后",
            "今天天气很好，我们去公园散步。",
        ],
    )
    assert collect_sorted_rows(
        find_leaks(docs_df, benchmark(spark, [item])), "doc_id", "reparameterised"
    ) == [(0, True)]


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(spark):
    docs_df = documents(
        spark,
        [VARIANT, "clean", VARIANT, "clean", "clean", None],
        ids=[1, 1, None, None, None, 2],
    )
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, [QUESTION]).withColumn("item_id", F.lit(None).cast("long")),
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (None, "clean"),
        (1, "clean"),
        (2, None),
    ]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 6


def test_corpus_contamination_matches_brute_force_search(spark, corpus, corpus_rows):
    def normalise(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = list(
        map(
            normalise,
            pq.read_table(table_path(corpus, "benchmark"))["text"].to_pylist(),
        )
    )
    expected = [
        sum(item in text for item in items)
        for text in (normalise(row["text"]) for row in corpus_rows)
    ]
    flagged_df = contaminated_documents(spark, corpus)
    assert any(expected) and column(flagged_df, "n_items") == expected
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(flagged_df)
    )
