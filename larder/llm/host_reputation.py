"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical model. A host's bad-page rate is beta-distributed around that of its
registered domain, the domain's around that of its public suffix, and the suffix's around the global
rate. The prior strength at each level is estimated from the labelled pages (empirical Bayes), so
hosts with few labels shrink towards their parent, while those with many follow their observed rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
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

from larder.errors import SettingError, require_columns
from larder.functions.sql import exprs
from larder.llm.documents import with_struct_fields, join_results
from larder.operators.keyed import join_skewed_lookup
from larder.session import run_concurrently, enable_skew_join_optimization
from larder.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. A top-level domain is always treated as a suffix.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.kr",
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
    "go.kr",
    "gov.uk",
    "or.kr",
    "org.uk",
)

# Prior strength bounds, in pseudo-counts of pages. The default applies when labels are too sparse.
_WEAKEST_PRIOR = 1.0
_DEFAULT_PRIOR = 10.0
_STRONGEST_PRIOR = 1000.0

_HOST_LEVELS = ("everywhere", "suffix", "domain", "site")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds ``max_bad_rate`` with ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffixes: Sequence[str] = COMPOUND_SUFFIXES

    def __post_init__(self) -> None:
        if not 0 <= self.max_bad_rate <= 1 or not 0.5 <= self.confidence < 1:
            raise SettingError(
                "max_bad_rate must be in [0, 1] and confidence in [0.5, 1)"
            )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict`` to ``pages``.

    ``outcomes`` holds the ``url`` and ``bad`` flag of labelled pages. The longest matching rule
    applies, with ties broken by rule order. If none matches, the verdict is based on the columns
    from ``compute_host_reputations``, which are also added. A null URL, or one without ``://``, gets
    an empty host and path and is scored as that host. All rows are kept, and duplicates get the
    same verdict.
    """
    require_columns(pages, ["url"], "the table of pages")
    reputations = compute_host_reputations(pages, outcomes, settings).withColumnRenamed(
        "site", "doc"
    )
    parsed = pages.withColumns({"host": url_host(), "path": url_path()})
    with_reputation = join_results(
        parsed, materialize(reputations), _normalize_host(col("host"))
    )
    reputation_verdict = when(
        col("bad_rate_low") > settings.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    with_rule = with_struct_fields(with_reputation, _longest_matching_rule(rules))
    return with_rule.withColumn("verdict", coalesce("verdict", reputation_verdict))


def compute_host_reputations(
    pages: DataFrame,
    outcomes: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return one reputation row per ``site`` in either table.

    A site is a host without its userinfo, port and trailing dot. Each row has the registered
    ``domain``, the ``labelled_pages`` count, the posterior mean ``bad_rate`` and the lower credible
    bound ``bad_rate_low``. Null outcomes count as unlabelled, and outcomes are not deduplicated.
    If there are no labels at all, every rate is 0.5 with a lower bound near zero.
    """
    require_columns(outcomes, ["url", "bad"], "the table of outcomes")
    spark = pages.sparkSession
    enable_skew_join_optimization(spark)
    labelled_urls = outcomes.selectExpr("url", "CAST(bad AS boolean) AS bad")
    all_urls = pages.select("url").unionByName(labelled_urls, allowMissingColumns=True)
    site_counts = all_urls.groupBy(_normalize_host(url_host()).alias("site")).agg(
        *exprs(
            "CAST(count(bad) AS double) AS trials",
            "CAST(count_if(bad) AS double) AS bad",
        )
    )
    sites = materialize(_with_ancestors(site_counts, settings.public_suffixes))
    levels = [
        sites.groupBy(*_HOST_LEVELS[: depth + 1]).agg(
            *exprs("sum(trials) AS trials", "sum(bad) AS bad")
        )
        for depth in range(len(_HOST_LEVELS))
    ]
    parent_child_levels = list(zip(_HOST_LEVELS, levels[1:]))
    prior_strengths = run_concurrently(
        spark,
        *(
            partial(_estimate_prior_strength, nodes, parent)
            for parent, nodes in parent_child_levels
        ),
    )

    posterior = _with_posterior(
        levels[0].selectExpr("*", "0.5D AS prior", "0D AS prior_variance"), 1.0
    )
    for (parent, nodes), prior_strength in zip(parent_child_levels, prior_strengths):
        priors = posterior.selectExpr(
            parent, "bad_rate AS prior", "variance AS prior_variance"
        )
        posterior = _with_posterior(
            join_skewed_lookup(nodes, priors, [parent]), prior_strength
        )
    lower_bound = beta_lower_bound(
        col("bad_rate"), col("variance"), settings.confidence
    )
    labelled_count = col("trials").cast("long").alias("labelled_pages")
    return posterior.select(
        "site", "domain", labelled_count, "bad_rate", lower_bound.alias("bad_rate_low")
    )


def url_host() -> Column:
    """Extract the ASCII-lowercased host of ``url``, from the first ``://`` to ``/``, ``?`` or ``#``."""
    return translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)


def url_path() -> Column:
    """Extract the path of ``url``, from the end of the host to ``?`` or ``#``."""
    return _extract_url_part(2)


def _extract_url_part(group: int) -> Column:
    url = coalesce(col("url").cast("string"), lit(""))
    return regexp_extract(url, "://([^/?#]*)([^?#]*)", group)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_ancestors(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the hierarchy levels above ``site``. An IP address is its own domain, with an empty suffix."""
    site, suffix_label_count = col("site"), lit(1)
    for label_count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = substring_index(site, ".", -label_count).isin(list(suffixes))
        suffix_label_count = when(is_public_suffix, label_count).otherwise(
            suffix_label_count
        )
    is_ip_address = site.rlike(r"\A([0-9.]+|\[.*\])\z")
    return sites.withColumns(
        {"labels": suffix_label_count, "is_address": is_ip_address}
    ).selectExpr(
        *sites.columns,
        "if(is_address, site, substring_index(site, '.', -labels - 1)) AS domain",
        "if(is_address, '', substring_index(site, '.', -labels)) AS suffix",
        "true AS everywhere",
    )


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate the strength (alpha + beta) of the prior that ``nodes`` inherit from their parents.

    The strength is 1 / rho - 1, where rho is the intraclass correlation of pages within a node,
    estimated by ANOVA over all parents with two or more labelled children (Ridout et al., 1999).
    """
    parent_stats = (
        nodes.filter("trials > 0")
        .groupBy(parent)
        .agg(
            *exprs(
                "count(*) - 1 AS between_freedom",
                "sum(trials) - count(*) AS within_freedom",
                "sum(bad * bad / trials) - sum(bad) * sum(bad) / sum(trials) AS between_squares",
                "sum(bad) - sum(bad * bad / trials) AS within_squares",
                "sum(trials) - sum(trials * trials) / sum(trials) AS effective_pages",
            )
        )
    )
    ms_between, ms_within, effective_size = (
        parent_stats.filter("between_freedom > 0")
        .selectExpr(
            "try_divide(sum(between_squares), sum(between_freedom))",
            "try_divide(sum(within_squares), sum(within_freedom))",
            "try_divide(sum(effective_pages), sum(between_freedom))",
        )
        .first()
    )
    if ms_between is None or ms_within is None:
        return _DEFAULT_PRIOR
    if ms_between <= ms_within:
        return _STRONGEST_PRIOR
    return min(
        max(effective_size * ms_within / (ms_between - ms_within), _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def _with_posterior(nodes: DataFrame, prior_strength: float) -> DataFrame:
    """Add the posterior mean and variance. The variance includes uncertainty in the prior mean."""
    concentration = col("trials") + prior_strength
    rate = col("bad_rate")
    inherited_variance = (prior_strength / concentration) ** 2 * col("prior_variance")
    with_mean = nodes.withColumn(
        "bad_rate", (col("bad") + prior_strength * col("prior")) / concentration
    )
    return with_mean.withColumn(
        "variance",
        (rate * (1 - rate) + concentration * inherited_variance) / (concentration + 1),
    )


def beta_lower_bound(mean: Column, variance: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution with the given moments.

    The cube root of the scaled odds is approximately a ratio of normal variables (Paulson, 1942), so
    the quantile is the root of a quadratic. The error is within about 0.02 and usually far smaller.
    """
    concentration = try_divide(mean * (1 - mean), variance) - 1
    a, b = (
        try_divide(lit(1 / 9), proportion * concentration)
        for proportion in (mean, 1 - mean)
    )
    z = NormalDist().inv_cdf(confidence)
    numerator = when(a < 1, greatest((1 - a) ** 2 - z * z * a, lit(0.0)))
    denominator = greatest(
        (1 - a) * (1 - b) + z * sqrt(a * (1 - b) ** 2 + b * numerator), lit(0.0)
    )
    bad_weight = mean * numerator**3
    good_weight = (1 - mean) * denominator**3
    return coalesce(try_divide(bad_weight, bad_weight + good_weight), floor(mean))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` (host + path) and its ``verdict``, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise SettingError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    dot_prefixed_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dot_prefixed_host.endswith(f".{host.lower()}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
