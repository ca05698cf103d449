"""Empirical Bayes estimates of each host's bad-page rate.

Hosts roll up to registered domains, and domains to public suffixes. Each node's rate is beta-distributed around its
parent's, with a prior strength estimated per level from the variance between siblings. Hosts with few labels shrink
towards their domain's rate, while hosts with many labels stay close to their observed rate.

Counts are discounted by the same strength when aggregated up the hierarchy, so a host with a third of all pages adds
only a few effective labels to its domain, not millions. When priors are propagated down, each node's own counts are
subtracted from its prior to avoid double counting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.columns import sum_or_zero
from sensorframe.functions.numbers import EPSILON
from sensorframe.llm.beta_quantiles import beta_bounds
from sensorframe.operators.lookup import Lookup
from sensorframe.sources.scratch import materialize

# Common two-label public suffixes. Every top-level domain is also a suffix.
TWO_LABEL_SUFFIXES = """
    ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn co.in co.jp co.kr com.mx co.nz com.tr co.za
    blogspot.com github.io wordpress.com
""".split()

# Bounds on the prior strength in pseudo-counts, and the fallback when it cannot be estimated from the data.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0

CREDIBILITY = 0.95

_FULL_WEIGHT_LABELS = 20.0
_HIERARCHY_LEVELS = ["site", "domain", "suffix", "web"]


def normalize_host(host: Column) -> Column:
    """Strip credentials, port and trailing dot from a host, since none of them identify a different site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _count_suffix_labels(site: Column, suffixes: Sequence[str]) -> Column:
    """Count the labels in a site's public suffix: one fewer than a matching exception rule, else the longest match."""
    wildcards = [rule.removeprefix("*.") for rule in suffixes if rule.startswith("*.")]
    exceptions = [rule.removeprefix("!") for rule in suffixes if rule.startswith("!")]
    n_labels = F.size(F.split(site, r"\."))
    exception_matches, rule_matches = [], []
    for size in range(
        max((rule.count(".") + 1 for rule in suffixes), default=1), 1, -1
    ):
        suffix, parent_suffix = (
            F.when(n_labels >= size, F.substring_index(site, ".", -n))
            for n in (size, size - 1)
        )
        exception_matches.append(F.when(suffix.isin(exceptions), size - 1))
        rule_matches.append(
            F.when(suffix.isin(list(suffixes)) | parent_suffix.isin(wildcards), size)
        )
    return F.coalesce(*exception_matches, *rule_matches, F.lit(1))


def with_ancestors(
    sites: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Add each ``site``'s registered ``domain``, its public ``suffix``, and the constant root level ``web``.

    `suffixes` uses Public Suffix List syntax: ``co.uk``, ``*.ck`` or ``!www.ck``. An IP address is its own
    domain, and all IP addresses share the empty suffix.
    """
    site = F.col("site")
    is_ip_address = site.rlike(r"\A(\[|[0-9.]*\z)")
    ancestors = {
        "domain": F.when(is_ip_address, site).otherwise(
            F.expr("substring_index(site, '.', -labels - 1)")
        ),
        "suffix": F.when(is_ip_address, "").otherwise(
            F.expr("substring_index(site, '.', -labels)")
        ),
        "web": F.lit(""),
    }
    return (
        sites.withColumn("labels", _count_suffix_labels(site, suffixes))
        .withColumns(ancestors)
        .drop("labels")
    )


def estimate_prior_strength(nodes: DataFrame, parent_column: str) -> float:
    """Estimate the beta prior's strength (a + b) from the variance of siblings' rates, ``bad`` out of ``n`` trials.

    Uses the weighted method of moments of Kleinman (1973). Weights are capped so that no single node dominates.
    """
    n = F.col("n")
    rate = F.col("bad") / F.col("n")
    weight = F.least("n", F.lit(_FULL_WEIGHT_LABELS))
    total_weight = F.sum(weight)
    group_stats = (
        nodes.filter(n > 0)
        .groupBy(parent_column)
        .agg(
            (
                F.sum(weight * rate * rate) - F.sum(weight * rate) ** 2 / total_weight
            ).alias("between"),
            (F.sum(weight / n) - F.sum(weight * weight / n) / total_weight).alias(
                "noise_factor"
            ),
            (total_weight - F.sum(weight * weight) / total_weight).alias(
                "spread_factor"
            ),
            F.sum(weight * rate * (1 - rate)).alias("within"),
            F.sum(weight * (n - 1) / n).alias("within_factor"),
        )
    )
    totals = group_stats.agg(
        *(sum_or_zero(name).alias(name) for name in group_stats.columns[1:])
    ).first()
    if (
        min(totals.spread_factor, totals.within_factor, totals.between + totals.within)
        < EPSILON
    ):
        return DEFAULT_STRENGTH
    within_var = totals.within / totals.within_factor
    between_var = (
        totals.between - within_var * totals.noise_factor
    ) / totals.spread_factor
    return (
        min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > 0
        else MAX_STRENGTH
    )


def _with_posteriors(nodes: DataFrame, levels: list[str]) -> DataFrame:
    """Add posterior ``alpha`` and ``beta`` to the nodes at ``levels[0]``. The other levels name ancestor columns."""
    n, bad = F.col("n"), F.col("bad")
    if len(levels) == 1:
        return nodes.withColumns({"alpha": 1 + bad, "beta": 1 + n - bad})
    nodes, parent = materialize(nodes), levels[1]
    strength = estimate_prior_strength(nodes, parent)
    # Labels within a node are correlated, so discount them to their effective sample size for the parent.
    weight = (strength + 1) / (strength + n)
    parents = nodes.groupBy(levels[1:]).agg(
        F.sum(n * weight).alias("n"), F.sum(bad * weight).alias("bad")
    )
    parent_lookup = Lookup(
        materialize(
            _with_posteriors(parents, levels[1:]).select(parent, "alpha", "beta")
        ),
        [parent],
    )
    prior_mean = (F.col("alpha") - bad * weight) / (
        F.col("alpha") + F.col("beta") - n * weight
    )
    posterior = {
        "alpha": strength * prior_mean + bad,
        "beta": strength * (1 - prior_mean) + n - bad,
    }
    return parent_lookup.attach_to(nodes).withColumns(posterior)


def host_reputation(
    outcomes: DataFrame,
    credibility: float = CREDIBILITY,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Build a materialized table with one row per site from page-level ``site`` and ``is_bad`` columns.

    ``site`` must be non-null, and ``is_bad`` is null for unlabelled pages. The result has ``n_labelled``, the posterior
    mean ``bad_rate``, and the posterior quantiles ``bad_rate_low`` and ``bad_rate_high``, each a one-sided credible
    bound at level `credibility`.
    """
    counts = outcomes.groupBy("site").agg(
        F.count("is_bad").cast("double").alias("n"),
        F.count_if("is_bad").cast("double").alias("bad"),
    )
    bounds = beta_bounds("alpha", "beta", credibility)
    return materialize(
        _with_posteriors(with_ancestors(counts, suffixes), _HIERARCHY_LEVELS).select(
            "site",
            F.col("n").cast("long").alias("n_labelled"),
            (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("bad_rate"),
            bounds["low"].alias("bad_rate_low"),
            bounds["high"].alias("bad_rate_high"),
        )
    )
