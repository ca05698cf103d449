"""Tests for URL rules against a brute-force reference, and for host reputation on synthetic labelled hosts."""

import math
import re
from collections import Counter
from statistics import NormalDist

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorframe.llm.beta_quantiles import beta_quantiles
from sensorframe.llm.host_reputation import estimate_prior_strength, with_ancestors
from sensorframe.llm.tables import CORPUS_TABLES
from sensorframe.llm.urls import (
    ALLOW,
    BLOCK,
    SITE_RULES,
    UrlRule,
    classify_urls,
    page_url_verdicts,
    with_page_outcomes,
)
from sensorframe.sources.tables import table_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import column, documents
from tests.tables import create_dataframe


def pages(spark, rows):
    return create_dataframe(
        spark,
        "page_id long, url string, is_bad boolean",
        [(page_id, *row) for page_id, row in enumerate(rows)],
    )


def make_labelled_urls(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"https://{host}/", i < n_bad) for i in range(n_bad + n_good)]


def evaluate_url_rules(url: str | None) -> tuple:
    """Return the expected (host, path, rule, verdict), assuming the host is not blocked by reputation."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in SITE_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(
            matching_rules,
            key=lambda candidate: len(candidate[0]),
            default=(None, ALLOW),
        ),
    )


def test_edge_case_url_parsing_and_verdicts_match_reference(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?x=/en/",
        "a://com/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/x#y",
        "http://a.www.example.com/en/",
        "http://notexample.com/en/",
    ]
    urls += [
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://É.net/es/a\nb?u=http://x.org/",
    ]
    urls += [
        "x?y://internet/fr/",
        "http://[::1]:8080/",
        "http://a.net/fr/" + "x" * 100_000,
        "a://com/",
    ]
    verdicts_df = classify_urls(pages(spark, [(url, None) for url in urls]), SITE_RULES)
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == [(page_id, *evaluate_url_rules(url)) for page_id, url in enumerate(urls)]


def test_classifies_every_corpus_page(spark, corpus):
    input_pages = pq.read_table(
        table_path(corpus, "pages"), columns=["page_id", "url"]
    ).to_pylist()
    verdicts_df = page_url_verdicts(spark, corpus)
    expected = sorted(
        (page["page_id"], *evaluate_url_rules(page["url"])) for page in input_pages
    )
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )
    assert verdicts_df.filter("n_labelled > 0").count() > len(input_pages) / 2


def test_pages_join_document_labels_on_main_text(spark):
    documents_df = documents(
        spark, ["Fish & chips\nare fine", "spam", "spam", "unlabelled", " ", None]
    )
    labels_df = create_dataframe(
        spark,
        CORPUS_TABLES["labels"],
        [(0, 1, 0), (1, 1, 0), (2, None, 1), (4, 0, 0), (5, 0, 0)],
    )
    bodies = ["<p>Fish &amp; <b>chips</b></p><p>are fine", "spam", "unlabelled", ""]
    html = [
        *(
            f"<nav>menu</nav><article><h1>Title</h1>{body}</article>footer"
            for body in bodies
        ),
        None,
    ]
    pages_df = create_dataframe(
        spark,
        CORPUS_TABLES["pages"],
        [(page_id, None, page) for page_id, page in enumerate(html)],
    )
    assert column(
        with_page_outcomes(pages_df, documents_df, labels_df), "is_bad", "page_id"
    ) == [False, True, None, None, None]


def test_label_join_spreads_skewed_key_across_partitions(spark, many_tasks):
    pages_df = create_dataframe(
        spark, CORPUS_TABLES["pages"], [(None, None, "Not found")] * 2000
    )
    labels_df = create_dataframe(spark, CORPUS_TABLES["labels"], [(0, 0, 0)])
    documents_df = documents(spark, ["Not found"])
    labelled_df = with_page_outcomes(pages_df, documents_df, labels_df).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted_rows(labelled_df, "is_bad") == [(True,)] * 2000
    assert (
        max(Counter(collect_sorted_rows(labelled_df, "is_bad", "task")).values()) < 500
    )


def test_supports_multi_label_wildcard_and_exception_suffix_rules(spark):
    expected = [
        ("", "", ""),
        ("10.0.0.1", "10.0.0.1", ""),
        ("a.b.c.ck", "b.c.ck", "c.ck"),
        ("a.b.co.uk", "b.co.uk", "co.uk"),
        ("a.b.k12.ca.us", "b.k12.ca.us", "k12.ca.us"),
        ("a.b.org", "b.org", "org"),
        ("a.town.ca.us", "town.ca.us", "ca.us"),
        ("a.www.ck", "www.ck", "ck"),
        ("co.uk", "co.uk", "co.uk"),
    ]
    sites_df = create_dataframe(spark, "site string", [row[:1] for row in expected])
    ancestors_df = with_ancestors(
        sites_df, ["co.uk", "ca.us", "k12.ca.us", "*.ck", "!www.ck"]
    )
    assert collect_sorted_rows(ancestors_df, "site", "domain", "suffix") == expected
    assert collect_sorted_rows(
        with_ancestors(sites_df.filter("site = 'a.b.co.uk'"), []), "domain", "suffix"
    ) == [("co.uk", "uk")]


@pytest.mark.parametrize(
    ("alpha", "beta", "mass_below"),
    [
        (0.01, 1.0, lambda rate: rate**0.01),
        (1.0, 0.2, lambda rate: 1 - (1 - rate) ** 0.2),
        (1.0, 1e9, lambda rate: -math.expm1(1e9 * math.log1p(-rate))),
        (0.5, 0.5, lambda rate: 2 / math.pi * math.asin(math.sqrt(rate))),
        (
            3.0,
            18.0,
            lambda rate: sum(
                math.comb(20, k) * rate**k * (1 - rate) ** (20 - k)
                for k in range(3, 21)
            ),
        ),
        (1e10, 1e10, NormalDist(0.5, math.sqrt(0.25 / 2e10)).cdf),
    ],
)
def test_beta_quantiles_match_closed_forms(alpha, beta, mass_below):
    probabilities = [0.01, 0.05, 0.5, 0.95, 0.99]
    [quantiles] = beta_quantiles(np.array([alpha]), np.array([beta]), probabilities)
    assert list(map(mass_below, quantiles)) == pytest.approx(probabilities, abs=1e-4)


def test_host_with_few_labels_is_blocked_only_at_lower_credibility(spark):
    pages_df = pages(spark, make_labelled_urls("a.org", 4, 1))
    verdicts = [
        classify_urls(pages_df, credibility=credibility).first().verdict
        for credibility in (0.95, 0.6)
    ]
    assert verdicts == [ALLOW, BLOCK]


def test_host_inherits_domain_and_suffix_reputation_until_it_has_enough_labels(spark):
    rows = [
        row
        for i in range(30)
        for row in make_labelled_urls(f"h{i % 3}.good{i // 3}.org", 1, 19)
    ]
    rows += [
        row for i in range(60) for row in make_labelled_urls(f"h{i}.spam.co.uk", 19, 1)
    ]
    rows += [
        row
        for i in range(8)
        for row in make_labelled_urls(f"h{i % 2}.fine{i // 2}.co.uk", 1, 19)
    ]
    rows += [
        row for i in range(12) for row in make_labelled_urls(f"www.junk{i}.test", 19, 1)
    ]
    rows += make_labelled_urls("unlucky.good0.org", 1, 0) + make_labelled_urls(
        "hacked.good1.org", 3000, 0
    )
    rows += make_labelled_urls("honest.spam.co.uk", 0, 60) + make_labelled_urls(
        "pardoned.spam.co.uk", 20, 0
    )
    expected = {
        "unlucky.good0.org": ALLOW,
        "hacked.good1.org": BLOCK,
        "me@hacked.good1.org.:8080": BLOCK,
        "new.good1.org": ALLOW,
        "new.spam.co.uk": BLOCK,
        "honest.spam.co.uk": ALLOW,
        "pardoned.spam.co.uk": ALLOW,
        "new.co.uk": ALLOW,
        "www.unseen.test": BLOCK,
        "unseen.example": ALLOW,
    }
    rows += [(f"http://{host}/", None) for host in expected]
    verdicts_df = classify_urls(
        pages(spark, rows), [UrlRule(ALLOW, "pardoned.spam.co.uk", "/")]
    )
    assert (
        dict(
            collect_sorted_rows(
                verdicts_df.filter(F.col("host").isin(list(expected))),
                "host",
                "verdict",
            )
        )
        == expected
    )
    assert verdicts_df.filter(
        "NOT (0 <= bad_rate_low AND bad_rate_low < bad_rate AND bad_rate < bad_rate_high)"
    ).isEmpty()


def test_recovers_known_prior_strength_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 9, 1500)
    trials = rng.integers(1, 20, 1500)
    bad_counts = rng.binomial(trials, true_rates)
    counts_df = create_dataframe(
        spark,
        "parent int, n double, bad double",
        zip([0] * len(bad_counts), trials * 1.0, bad_counts * 1.0),
    )
    assert estimate_prior_strength(counts_df, "parent") == pytest.approx(12, rel=0.2)
    outlier_df = create_dataframe(
        spark, "parent int, n double, bad double", [(0, 1e6, 1e6)]
    )
    assert estimate_prior_strength(
        counts_df.union(outlier_df), "parent"
    ) == pytest.approx(12, rel=0.2)

    rows_per_host = [
        make_labelled_urls(f"h{i:04d}.one.org", k, n - k)
        for i, (k, n) in enumerate(zip(bad_counts, trials))
    ]
    verdicts_df = classify_urls(
        pages(spark, [row for host_rows in rows_per_host for row in host_rows])
    )
    _, mean, low, high = zip(
        *collect_sorted_rows(
            verdicts_df.select(
                "host", "bad_rate", "bad_rate_low", "bad_rate_high"
            ).distinct()
        )
    )
    assert np.mean((mean - true_rates) ** 2) < 0.4 * np.mean(
        (bad_counts / trials - true_rates) ** 2
    )
    assert np.mean((low < true_rates) & (true_rates < high)) == pytest.approx(
        0.9, abs=0.04
    )


def test_block_rule_wins_tie_with_null_ids_and_conflicting_column_names(spark):
    pages_df = pages(spark, [("http://a.org/x", None)] * 2).withColumns(
        {
            "page_id": F.lit(None).cast("long"),
            **dict.fromkeys(["host", "site", "verdict", "id", "n"], F.lit("x")),
        }
    )
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "a.org", "/")]
    assert (
        collect_sorted_rows(
            classify_urls(pages_df, rules), "page_id", "host", "verdict"
        )
        == [(None, "a.org", BLOCK)] * 2
    )


def test_empty_input_returns_no_verdicts(spark):
    assert collect_sorted_rows(classify_urls(pages(spark, []), SITE_RULES)) == []
