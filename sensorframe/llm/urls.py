"""URL filtering using explicit allow/block rules, falling back to learned host reputation."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm.host_reputation import (
    CREDIBILITY,
    TWO_LABEL_SUFFIXES,
    host_reputation,
    normalize_host,
)
from sensorframe.llm.rows import text_or_empty
from sensorframe.llm.tables import read_corpus_table
from sensorframe.operators.lookup import Lookup
from sensorframe.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"


class UrlRule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


SITE_RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]

# Number of salt values used to avoid join skew on very common page text, such as an error message.
_SALTS = 256

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"<[^<>]*+>|&#?\w++;"
_SPACE_AND_ESCAPED = r"[\s&<>\"']++"


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    match_exprs = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
    label_column: str = "is_bad",
    credibility: float = CREDIBILITY,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation.

    `label_column` indicates whether a page is bad, and is null for unlabelled pages. A page that matches no rule is
    blocked if its host's bad-page rate exceeds `max_bad_rate` with a posterior probability greater than `credibility`.
    If there are no labels, nothing is blocked by reputation. `suffixes` are public suffix rules.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path continues
    to ``?`` or ``#`` and is never truncated. Both are empty if the URL is null, empty or lacks ``://``. Every row gets
    a verdict and counts as evidence, including duplicates and null ids. Empty input produces empty output. Other
    columns are ignored, regardless of name.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        F.col(id_column).alias("id"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        F.col(label_column).cast("boolean").alias("is_bad"),
    ).withColumn("site", normalize_host(F.col("host")))
    reputation = host_reputation(parsed, credibility, suffixes)
    matched_rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    reputation_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    with_reputation = Lookup(reputation, ["site"]).attach_to(parsed)
    return with_reputation.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        *reputation.drop("site").columns,
    )


def with_page_outcomes(
    pages: DataFrame, documents: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``is_bad``, using the labels of documents that match its main text.

    The main text follows the headline in the ``article`` element and is compared without markup or whitespace. A page
    is bad if any matching document is toxic or low quality; ``is_bad`` is null if there is no conclusive label.
    """

    def hash_content(text: Column) -> Column:
        return F.xxhash64(F.regexp_replace(text, _SPACE_AND_ESCAPED, ""))

    article = F.substring_index(
        F.substring_index(text_or_empty("html"), "</article>", 1), "</h1>", -1
    )
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    doc_hashes = documents.filter(F.col("text").rlike(r"\S")).select(
        "doc_id", hash_content(F.col("text")).alias("content")
    )
    labelled = doc_hashes.join(
        labels.select("doc_id", is_bad.alias("is_bad")), "doc_id"
    )
    outcomes = labelled.groupBy("content").agg(F.bool_or("is_bad").alias("is_bad"))
    page_hashes = pages.select(
        "page_id",
        "url",
        hash_content(F.regexp_replace(article, _MARKUP, "")).alias("content"),
    )
    salted = materialize(
        page_hashes.withColumn(
            "salt", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(_SALTS))
        )
    )
    join_keys = ["content", "salt"]
    return salted.join(
        salted.select(join_keys).distinct().join(outcomes, "content"), join_keys, "left"
    ).drop(*join_keys)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and on labelled pages from the same or related hosts."""
    tables = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    return classify_urls(materialize(with_page_outcomes(*tables)), SITE_RULES)
