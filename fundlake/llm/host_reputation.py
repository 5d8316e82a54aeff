"""URL filtering with explicit rules and empirical-Bayes reputation, using only built-in functions.

Each host's bad-page rate has a beta prior centred on its registered domain's rate. Domains are in
turn centred on their public suffix, and suffixes on the whole crawl. The prior strength at each
level is estimated from the variance between its members. Hosts with few labelled pages therefore
shrink towards their parent's rate, while hosts with many are dominated by their own data.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from fundlake.operators.frames import lookup
from fundlake.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"
# Common multi-label public suffixes. Pass the full Public Suffix List for complete coverage.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.in",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_LEVELS = ("site", "domain", "suffix")
# Prior strength, as a pseudo-count of pages. The default applies when the variance between members
# cannot be estimated, and estimates are clamped to the range.
_DEFAULT_PRIOR_STRENGTH = 10.0
_STRENGTH_RANGE = (1.0, 1000.0)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


class _LevelStats(NamedTuple):
    """``bad`` and total ``pages`` counts per site, domain or suffix, plus the prior strength."""

    name: str
    counts: DataFrame
    strength: float


def read_suffixes(spark: SparkSession, path: str) -> list[str]:
    """Read the multi-label suffixes from a file in Public Suffix List format.

    Wildcard and exception rules are skipped.
    """
    rules = spark.read.text(path).select(regexp_extract("value", r"^[^\s/*!]+\.\S+", 0))
    return [rule for (rule,) in rules.distinct().collect() if rule]


def url_host(url: Column | str) -> Column:
    """Extract the host, between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``) using rules and ``labels``.

    The longest matching rule takes precedence, and ties resolve to block. If no rule matches, a
    page is blocked when the lower posterior bound on its host's bad-page rate exceeds
    ``max_bad_share``. Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the
    metrics from ``compute_host_reputations``.

    A URL that is null or lacks ``://`` gets an empty host and path, and the empty host is scored
    like any other. Null and duplicate ids pass through, other columns are ignored, and empty input
    returns no rows. If ``labels`` is empty, only rules block pages.
    """
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputations = compute_host_reputations(
        parsed_urls, labels, confidence, compound_suffixes
    )
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    enriched = lookup(parsed_urls, reputations, "host", "left").withColumn(
        "fit", _match_longest_rule(rules)
    )
    return enriched.select(
        *parsed_urls.columns,
        "fit.rule",
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        *reputations.columns[1:],
    )


def compute_host_reputations(
    hosts: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Score each distinct ``host`` in ``hosts`` from ``labels`` (``url`` and a boolean ``bad``).

    Returns ``labelled_pages``, the posterior mean ``bad_share``, and ``bad_share_bound``, the lower
    credible bound at the given confidence. Ports, user info and trailing dots are ignored when
    grouping hosts into sites. Labels with a null ``bad`` are skipped, and duplicates all count.
    """
    labels_by_host = labels.filter(col("bad").isNotNull()).groupBy(
        url_host("url").alias("host")
    )
    counts = labels_by_host.agg(
        count_if("bad").alias("bad"), F.count("*").alias("pages")
    )
    levels, bad_pages, total_pages = _fit_levels(
        _add_host_hierarchy(counts, compound_suffixes)
    )

    base_rate = (bad_pages + 0.5) / (total_pages + 1)
    posteriors = _add_host_hierarchy(
        hosts.select("host").distinct(), compound_suffixes
    ).withColumns(
        {
            "mean": lit(base_rate),
            "variance": lit(base_rate * (1 - base_rate) / (total_pages + 2)),
        }
    )
    for level in reversed(levels):
        evidence = level.counts.select(level.name, "bad", "pages")
        posteriors = posteriors.drop("bad", "pages").join(evidence, level.name, "left")
        posteriors = _update_posterior(
            posteriors.fillna(0, ["bad", "pages"]), level.strength
        )
    mean = col("mean")
    concentration = try_divide(mean * (1 - mean), "variance") - 1
    return posteriors.withColumns(
        {"alpha": mean * concentration, "beta": (1 - mean) * concentration}
    ).select(
        "host",
        col("pages").alias("labelled_pages"),
        mean.alias("bad_share"),
        _beta_lower_bound(col("alpha"), col("beta"), confidence).alias(
            "bad_share_bound"
        ),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}")
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _add_host_hierarchy(
    hosts: DataFrame, compound_suffixes: Collection[str]
) -> DataFrame:
    """Add each host's ``site``, registered ``domain`` and public ``suffix``.

    An IP address is treated as its own domain, with an empty suffix.
    """
    site = col("site")
    depths = sorted(
        {suffix.count(".") + 1 for suffix in compound_suffixes}, reverse=True
    )
    matched_depths = (
        when(substring_index(site, ".", -n).isin(*compound_suffixes), n) for n in depths
    )
    suffix_depth = coalesce(*matched_depths, lit(1))
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    sites = hosts.withColumn("site", regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", ""))
    return sites.withColumns(
        {
            "domain": when(is_ip_address, site).otherwise(
                get_last_labels(suffix_depth + 1)
            ),
            "suffix": when(is_ip_address, "").otherwise(get_last_labels(suffix_depth)),
        }
    )


def _fit_levels(evidence: DataFrame) -> tuple[list[_LevelStats], float, float]:
    """Return per-level statistics, from site to suffix, and the global bad and total page counts.

    Pages of the same member are correlated, so counts are scaled to their effective sample size
    before being rolled up. This prevents one very large host from dominating its domain.
    """
    levels = []
    sum_exprs = [F.sum(name).alias(name) for name in ("bad", "pages")]
    for depth, name in enumerate(_LEVELS):
        counts = checkpoint(evidence.groupBy(*_LEVELS[depth:]).agg(*sum_exprs))
        prior_strength = _estimate_prior_strength(counts, _LEVELS[depth + 1 :])
        levels.append(_LevelStats(name, counts, prior_strength))
        page_weight = (prior_strength + 1) / (prior_strength + col("pages"))
        evidence = counts.withColumns(
            {"bad": col("bad") * page_weight, "pages": col("pages") * page_weight}
        )
    bad_pages, total_pages = evidence.agg(*sum_exprs).first()
    return levels, bad_pages or 0.0, total_pages or 0.0


def _estimate_prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's ``alpha + beta`` by the method of moments within parent groups.

    The variance of the members' rates is the sampling variance plus an overdispersion term that
    grows with the intraclass correlation, ``1 / (alpha + beta + 1)``. Weights follow Kleinman
    (1973), so a very large member has only slightly more influence than a medium-sized one.
    """
    bad_share = col("bad") / col("pages")
    sampling_variance = 1 / col("pages")
    weight = 1 / (1 + _DEFAULT_PRIOR_STRENGTH * sampling_variance)
    mean = F.sum(weight * bad_share) / F.sum(weight)

    def expected_sum_of_squares(variance: Column) -> Column:
        """Return the expected weighted sum of squares for a variance relative to one page's."""
        mean_correction = F.sum(weight * weight * variance) / F.sum(weight)
        return mean * (1 - mean) * (F.sum(weight * variance) - mean_correction)

    sum_of_squares = F.sum(weight * bad_share * bad_share) - mean * F.sum(
        weight * bad_share
    )
    group_stats = counts.groupBy(*parent_keys).agg(
        (sum_of_squares - expected_sum_of_squares(sampling_variance)).alias("excess"),
        expected_sum_of_squares(1 - sampling_variance).alias("scale"),
    )
    excess, scale = group_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1e-9:
        return _DEFAULT_PRIOR_STRENGTH
    min_strength, max_strength = _STRENGTH_RANGE
    return (
        min(max(scale / excess - 1, min_strength), max_strength)
        if excess > 0
        else max_strength
    )


def _update_posterior(df: DataFrame, prior_strength: float) -> DataFrame:
    """Update the parent's ``mean`` and ``variance`` with the ``bad`` and ``pages`` counts.

    The parent's uncertainty propagates according to the prior's weight in the posterior.
    """
    total_weight = col("pages") + prior_strength
    mean = (col("bad") + prior_strength * col("mean")) / total_weight
    propagated_variance = (
        col("variance") * prior_strength**2 / (total_weight * (total_weight + 1))
    )
    return df.withColumns(
        {
            "mean": mean,
            "variance": mean * (1 - mean) / (total_weight + 1) + propagated_variance,
        }
    )


def _beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Compute a beta distribution's lower quantile with Paulson's (1942) cube-root approximation.

    The approximation fails for very small shape parameters, where the bound errs low instead.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.2))
    a = try_divide(lit(1 / 9), alpha)
    b = 1 / (9 * beta)
    numerator = (1 - a) ** 2 - z * z * a
    root = numerator / ((1 - a) * (1 - b) + z * sqrt(numerator * b + (1 - b) ** 2 * a))
    return when(
        (a < 1) & (numerator > 0), 1 - beta / (beta + alpha * root**3)
    ).otherwise(0.0)
