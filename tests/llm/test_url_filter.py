"""URL filter tests. All hosts and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import URL_RULES
from starmart.llm.url_filter import beta_quantile, evaluate_urls
from tests.helpers import row_multiset, make_df

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def test_parses_raw_urls_and_applies_longest_matching_rule(spark, only_spark_sql):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/#/en/": ("net", "/", "net/", "block"),
        "http://a.net?q=http://b.org/fr/": ("a.net", "", None, "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://É.example.com/de/a\nb": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://u@example.com:80/de/": ("u@example.com:80", "/de/", None, "allow"),
        ":///fr/": ("", "/fr/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        *enumerate(cases),
        (None, None),
        (1, "http://magnet/"),
        (1, "http://magnet/"),
    ]
    pages_df = make_df(spark, rows, PAGES).selectExpr(
        "*", "1 AS host", "1 AS bad", "1 AS n"
    )
    verdicts_df = evaluate_urls(pages_df, make_df(spark, [], OUTCOMES), URL_RULES)
    assert row_multiset(verdicts_df.drop("bad_rate", "bad_rate_bound")) == row_multiset(
        (n, *cases[url]) for n, url in rows
    )


def test_hosts_with_few_labels_shrink_toward_registered_domain_rate(spark):
    counts = {f"h{n}.good{n % 4}.co.uk": (20, 1) for n in range(12)}
    counts |= {f"h{n}.spam.co.uk": (20, 18 + n % 2) for n in range(4)}
    counts |= {
        "hacked.good0.co.uk": (30, 27),
        "unlucky.good1.co.uk": (1, 1),
        "10.0.0.1": (9, 9),
    }
    outcomes = [
        (f"http://{host}/{page}", page < n_bad)
        for host, (n_labelled, n_bad) in counts.items()
        for page in range(n_labelled)
    ]
    expected = {
        "h0.good0.co.uk": "allow",
        "hacked.good0.co.uk": "block",
        "unlucky.good1.co.uk": "allow",
        "h0.spam.co.uk": "block",
        "new.good2.co.uk": "allow",
        "new.elsewhere.org": "allow",
    }
    hosts = [*expected, "new.spam.co.uk:8080", "99.0.0.1"]
    pages_df = make_df(
        spark, [(n, f"https://{host}/") for n, host in enumerate(hosts)], PAGES
    )
    verdicts_df = evaluate_urls(
        pages_df, make_df(spark, [*outcomes, (None, None)], OUTCOMES)
    )

    rows_by_host = {row.host: row for row in verdicts_df.collect()}
    assert {host: rows_by_host[host].verdict for host in expected} == expected
    assert (
        rows_by_host["new.spam.co.uk:8080"].bad_rate
        > 0.8
        > 0.1
        > rows_by_host["new.good2.co.uk"].bad_rate
    )
    assert all(
        0 < row.bad_rate_bound < max(row.bad_rate, 0.5) for row in rows_by_host.values()
    )


def test_beta_quantiles_approximate_empirical_quantiles(spark):
    shapes = [(1.0, 1.0), (1.2, 9.0), (6.0, 1.1), (30.0, 12.0), (400.0, 2000.0)]
    shapes_df = make_df(spark, shapes, "a double, b double")
    actual = shapes_df.select(beta_quantile(F.col("a"), F.col("b"), 0.05)).collect()
    empirical = [
        np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        for a, b in shapes
    ]
    assert [row[0] for row in actual] == pytest.approx(empirical, abs=0.02)
