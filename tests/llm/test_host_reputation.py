"""Tests for URL filtering rules and host reputation scoring. All URLs are synthetic."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from larder.llm import queries
from larder.llm.host_reputation import (
    beta_lower_bound,
    filter_urls,
    compute_host_reputations,
)
from tests.llm.corpus import collect_multiset

RULE_VERDICT_CASES = [
    (
        "HTTP://WWW.Example.ORG/es/X?a#b",
        "www.example.org",
        "/es/X",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    ("x://com/de/\ny://b.com/fr/", "com", "/de/\ny://b.com/fr/", "com/de/", "block"),
    ("://É.com/fr/#/de/", "É.com", "/fr/", "com/fr/", "allow"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"http://{'a.' * 50_000}org/", f"{'a.' * 50_000}org", "/", "org/", "allow"),
]


def make_pages_df(spark, urls):
    rows = [(url, "mine", "mine", "old") for url in urls]
    return spark.createDataFrame(
        rows, "url string, doc string, _doc string, Verdict string"
    )


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"https://{host}/{page}", page < num_bad)
        for host, (num_bad, num_labelled) in host_counts.items()
        for page in range(num_labelled)
    ]
    return spark.createDataFrame([*rows, (None, None)], "url string, bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = make_pages_df(spark, [url for url, *_ in RULE_VERDICT_CASES])
    verdicts_df = filter_urls(pages_df, make_outcomes_df(spark, {}), queries.URL_RULES)
    assert collect_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(RULE_VERDICT_CASES)


def test_hosts_with_few_labels_inherit_domain_reputation(spark):
    host_counts = {f"h{n}.good{n % 5}.co.uk": (n % 7, 40) for n in range(30)}
    host_counts |= {f"h{n}.spam.co.uk": (40 - n, 40) for n in range(6)}
    host_counts |= {
        "once.good0.co.uk": (1, 1),
        "rotten.good1.co.uk": (90, 100),
        "a.spam.org": (50, 50),
    }
    expected_verdicts = {
        "unseen.spam.co.uk": "block",
        "user@H1.spam.co.uk.:8080": "block",
        "rotten.good1.co.uk": "block",
        "once.good0.co.uk": "allow",
        "unseen.co.uk": "allow",
        "192.0.2.7": "allow",
        "a.spam.org": "allow",
    }
    pages_df = make_pages_df(spark, [f"http://{host}/" for host in expected_verdicts])
    actual = filter_urls(
        pages_df, make_outcomes_df(spark, host_counts), queries.URL_RULES
    ).collect()
    assert {row.url[7:-1]: row.verdict for row in actual} == expected_verdicts
    assert {"spam.co.uk", "unseen.co.uk", "192.0.2.7", "spam.org"} < {
        row.domain for row in actual
    }


def test_prior_is_fitted_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(12)
    domain_rates = np.repeat(rng.beta(3, 5, size=40), 25)
    hosts = [f"h{n}.d{n // 25}.test" for n in range(len(domain_rates))]
    true_rates = pd.Series(rng.beta(15 * domain_rates, 15 * (1 - domain_rates)), hosts)
    bad_counts = pd.Series(rng.binomial(10, true_rates), hosts)
    outcomes_df = make_outcomes_df(
        spark, {host: (count, 10) for host, count in bad_counts.items()}
    )

    actual = (
        compute_host_reputations(make_pages_df(spark, []), outcomes_df)
        .toPandas()
        .set_index("site")
        .loc[hosts]
    )

    # Within a domain, each extra bad page raises the posterior mean by 1 / (pages + prior strength).
    assert 1 / np.polyfit(bad_counts[:25], actual.bad_rate[:25], 1)[
        0
    ] - 10 == pytest.approx(15, rel=0.25)
    assert ((actual.bad_rate - true_rates) ** 2).mean() < 0.5 * (
        (bad_counts / 10 - true_rates) ** 2
    ).mean()
    assert (actual.bad_rate_low < true_rates).mean() == pytest.approx(0.95, abs=0.04)


def test_lower_bound_matches_beta_quantile(spark):
    shapes = [
        (0.01, 5),
        (0.5, 0.5),
        (2.8, 0.2),
        (5, 0.001),
        (2, 9),
        (40, 25),
        (3e6, 1e6),
    ]
    moments = [(a / (a + b), a * b / (a + b) ** 2 / (a + b + 1)) for a, b in shapes]
    df = spark.createDataFrame(
        [*moments, (0.0, 0.0), (1.0, 0.0)], "mean double, variance double"
    )
    bounds_df = df.select(beta_lower_bound(df.mean, df.variance, 0.95))
    actual = [bound for (bound,) in bounds_df.collect()]
    quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 200_000), 0.05)
        for shape in shapes
    ]
    assert actual == pytest.approx([*quantiles, 0, 1], abs=0.02)


def test_empty_input_returns_no_verdicts(spark):
    assert filter_urls(
        make_pages_df(spark, []), make_outcomes_df(spark, {}).limit(0)
    ).isEmpty()


def test_query_returns_one_verdict_per_page(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir).where(
        "verdict IN ('allow', 'block')"
    )
    assert collect_multiset(verdicts_df, "page_id") == collect_multiset(
        queries.read_table(spark, sample_dir, "pages"), "page_id"
    )
