"""URL filtering with explicit allow and block rules, falling back to host reputation.

Each host's bad-page rate has a beta prior centred on its registered domain's rate. Likewise, the
domain's prior is centred on its suffix's rate, and the suffix's on the global rate. The prior
strength at each level is estimated from the labelled pages (empirical Bayes). A host with few
labels is therefore shrunk towards its domain, and is blocked only if a lower quantile of its
posterior exceeds the threshold. Everything is implemented in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_skew_aware
from starmart.sources.scratch import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For other hosts, the suffix is assumed to be the last label.
TWO_LABEL_SUFFIXES = (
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
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Minimum and maximum prior strength, as a pseudo-count of pages.
_PRIOR_STRENGTH_BOUNDS = (1.0, 1000.0)


class Rule(NamedTuple):
    """A ``verdict`` for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``url`` and a boolean ``bad``, null if
    unknown. The longest matching rule applies, with ties broken by list order. A URL that is null
    or lacks ``://`` has an empty host and path, and the empty host is scored like any other.
    Rows with null or duplicate ids are preserved.
    """
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), _path().alias("path")
    )
    reputation = compute_host_reputation(pages, outcomes, policy)
    rule = _longest_matching_rule(rules)
    fallback_verdict = F.when(
        F.col("bad_rate_bound") > policy.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return join_skew_aware(parsed_urls, reputation, ["host"]).select(
        *parsed_urls.columns,
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], fallback_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def compute_host_reputation(
    pages: DataFrame, outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Return posterior ``bad_rate`` and lower ``bad_rate_bound`` per ``host`` in either input."""
    return materialize_result(
        pages.sparkSession, lambda: _compute_host_reputation(pages, outcomes, policy)
    )


def _compute_host_reputation(
    pages: DataFrame, outcomes: DataFrame, policy: ReputationPolicy
) -> DataFrame:
    hosts = materialize(
        outcomes.select("url", "bad")
        .unionByName(pages.select("url"), allowMissingColumns=True)
        .groupBy(_extract_host().alias("host"))
        .agg(F.expr("double(count(bad)) AS n"), F.expr("double(count_if(bad)) AS k"))
        .withColumns(_extract_domain_parts(policy.two_label_suffixes))
    )
    domains = materialize(_aggregate_by_parent(hosts, "domain", "suffix"))
    suffixes = materialize(_aggregate_by_parent(domains, "suffix"))
    totals = _aggregate_by_parent(suffixes)
    global_rate = totals.selectExpr(
        "(coalesce(k, 0) + 1) / (coalesce(n, 0) + 2)"
    ).first()[0]

    posteriors = _with_posterior(
        suffixes.withColumn("prior", F.lit(global_rate)),
        _estimate_prior_strength(totals),
    )
    for children, parents, join_key in (
        (domains, suffixes, "suffix"),
        (hosts, domains, "domain"),
    ):
        priors = posteriors.selectExpr(join_key, "a / (a + b) AS prior")
        posteriors = _with_posterior(
            join_skew_aware(children, priors, [join_key]),
            _estimate_prior_strength(parents),
        )
    # Add-one smoothing keeps the bound conservative when the prior is near 0 or 1.
    bound = beta_quantile(F.col("a") + 1, F.col("b") + 1, 1 - policy.confidence)
    return posteriors.select(
        "host", F.expr("a / (a + b) AS bad_rate"), bound.alias("bad_rate_bound")
    )


def _aggregate_by_parent(children: DataFrame, *parent_cols: str) -> DataFrame:
    """Aggregate ``n`` labelled pages, ``k`` bad pages and dispersion statistics per parent."""
    return children.groupBy(*parent_cols).agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(k) AS k"),
        F.expr("count_if(n > 0) AS members"),
        F.expr("sum(n * n) AS size_squares"),
        F.expr("sum(try_divide(k * k, n)) AS rate_squares"),
    )


def _estimate_prior_strength(parents: DataFrame) -> float:
    """Estimate the beta prior's strength, in pages, from the overdispersion of member rates.

    Uses the method-of-moments estimator of Kleinman (1973), pooled over all parents.
    """
    variance = "k / n * (1 - k / n)"
    excess, scale = (
        parents.filter("members > 1")
        .selectExpr(
            f"sum(rate_squares - k * k / n - {variance} * (members - 1))",
            f"sum({variance} * (n - size_squares / n - (members - 1)))",
        )
        .first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not scale:
        return min_strength
    return (
        min(max(scale / excess - 1, min_strength), max_strength)
        if excess > 0
        else max_strength
    )


def _with_posterior(counts: DataFrame, strength: float) -> DataFrame:
    """Add the beta posterior's parameters ``a`` and ``b``."""
    n = F.col("n")
    k = F.col("k")
    prior = F.col("prior")
    return counts.withColumns(
        {"a": k + strength * prior, "b": n - k + strength * (1 - prior)}
    )


def beta_quantile(a: Column, b: Column, probability: float) -> Column:
    """Approximate a lower beta quantile for ``a, b >= 1`` by Paulson's (1942) cube-root method."""
    z = NormalDist().inv_cdf(probability)
    var_a, var_b = 1 / (9 * a), 1 / (9 * b)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    constant_term = F.greatest(mean_a**2 - var_a * z**2, F.lit(0.0))
    root = constant_term / (
        mean_a * mean_b - z * F.sqrt(var_b * constant_term + var_a * mean_b**2)
    )
    return a * root**3 / (a * root**3 + b)


def _extract_host() -> Column:
    raw_host = F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1)
    return F.translate(raw_host, ascii_uppercase, ascii_lowercase)


def _path() -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _extract_domain_parts(two_label_suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract ``domain`` and ``suffix``, without user or port. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])$")
    has_two_label_suffix = F.substring_index(hostname, ".", -2).isin(
        *two_label_suffixes
    )

    def get_last_labels(count: int) -> Column:
        longer, shorter = (
            F.substring_index(hostname, ".", -n) for n in (count + 1, count)
        )
        return F.when(has_two_label_suffix, longer).otherwise(shorter)

    suffix = F.when(is_ip_address, "").otherwise(get_last_labels(1))
    domain = F.when(is_ip_address, hostname).otherwise(get_last_labels(2))
    # Include the suffix in the domain key so each domain has one suffix, even for malformed hosts.
    return {"domain": F.concat_ws(" ", domain, suffix), "suffix": suffix}


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dot_prefixed_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dot_prefixed_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
