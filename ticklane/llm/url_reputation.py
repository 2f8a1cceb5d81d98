"""Classify URLs with allow/block rules, falling back to host reputation when no rule matches.

Reputation is a hierarchical empirical Bayes estimate. A host's bad-page rate has a beta prior
centred on its registered domain's rate, which shrinks towards the suffix rate and in turn the
global rate. Each level's prior strength is estimated from the overdispersion of its rates. Hosts
with many labelled pages rely on their own counts; those with few or none rely on the parent levels.

Everything runs in the JVM, on counts aggregated by host.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklane.llm.beta import beta_quantile
from ticklane.llm.joins import lookup_join
from ticklane.sources import scratch

MAX_BAD_RATE = 0.3
CONFIDENCE = 0.95

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Common second-level public suffixes under country-code TLDs, such as "co.uk".
_COUNTRY_SUFFIX_PATTERN = r"(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}"
# Minimum prior pseudo-count, so that a single page cannot determine the estimate.
_MIN_PRIOR_STRENGTH = 2.0
_LEVELS = ("host", "domain", "suffix")
_RATE_COLUMNS = ("bad_rate", "least_bad_rate")


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Reputations:
    """A materialized ``table`` of ``level``, ``name``, ``bad_rate`` and ``least_bad_rate``.

    The level is host, domain or suffix. Hosts were parsed with the additional public ``suffixes``.
    """

    table: DataFrame
    suffixes: Collection[str] = ()

    def of_hosts(self, hosts: DataFrame) -> DataFrame:
        """Look up both rates per ``host``, falling back to its domain, then suffix, then null."""
        joined = _with_domain_and_suffix(hosts, self.suffixes)
        for level in _LEVELS:
            level_rates = self.table.filter(F.col("level") == level).select(
                "name", *_RATE_COLUMNS
            )
            level_rates = level_rates.toDF(
                level, *(f"{level}_{rate}" for rate in _RATE_COLUMNS)
            )
            joined = lookup_join(joined, level_rates, level)
        rates = (
            F.coalesce(*(f"{x}_{rate}" for x in _LEVELS)).alias(rate)
            for rate in _RATE_COLUMNS
        )
        return joined.select("host", *rates)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


def compute_host_reputations(
    pages: DataFrame, confidence: float = CONFIDENCE, suffixes: Collection[str] = ()
) -> Reputations:
    """Compute the posterior bad-page rate for each host, domain and suffix in the ``url`` column.

    ``bad`` is the page's label, or null if unlabelled. ``least_bad_rate`` is the rate's lower
    credible bound at the given confidence. ``suffixes`` lists additional multi-label public
    suffixes. Rows are not deduplicated, and URLs without a host are grouped under the host "".
    If no page is labelled, every rate is 0.5 and every lower bound is near zero.
    """
    counts = pages.groupBy(extract_host(F.col("url")).alias("host"))
    counts = counts.agg(F.count("bad").alias("n"), F.count_if("bad").alias("n_bad"))
    with scratch.workspace(pages.sparkSession) as materialize:
        hosts = materialize(_with_domain_and_suffix(counts, suffixes))
        n, n_bad = (
            total or 0 for total in hosts.agg(F.sum("n"), F.sum("n_bad")).first()
        )
        global_prior = {
            "prior": F.lit((n_bad + 0.5) / (n + 1)),
            "evidence": F.lit(n + 1.0),
        }

        def sum_counts(*keys: str) -> DataFrame:
            return hosts.groupBy(*keys).agg(
                F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
            )

        by_suffix = materialize(
            _compute_posteriors(
                sum_counts("suffix").withColumns(global_prior), "suffix"
            )
        )
        domains = lookup_join(sum_counts("domain", "suffix"), by_suffix, "suffix")
        by_domain = materialize(_compute_posteriors(domains, "domain"))
        by_host = _compute_posteriors(lookup_join(hosts, by_domain, "domain"), "host")

        shapes = F.expr("prior * evidence"), F.expr("(1 - prior) * evidence")
        level_dfs = (
            posteriors.select(
                F.lit(level), level, "prior", beta_quantile(*shapes, 1 - confidence)
            )
            for level, posteriors in zip(_LEVELS, (by_host, by_domain, by_suffix))
        )
        table = reduce(DataFrame.union, level_dfs).toDF("level", "name", *_RATE_COLUMNS)
        return Reputations(scratch.pin(table), suffixes)


def with_verdict(
    pages: DataFrame,
    reputations: Reputations,
    rules: Iterable[Rule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and the host's two rate columns.

    The longest matching rule applies, with block taking precedence on ties. If none matches,
    ``rule`` is null and the page is blocked if its host's ``least_bad_rate`` exceeds
    ``max_bad_rate``. An unseen host falls back to its domain's reputation, then its suffix's, and
    is allowed if both are also unseen. A URL that is null or has no ``://`` gets an empty host and
    path. All rows and other columns are preserved.
    """
    host = F.col("host")
    path = extract_path(F.col("page.url"))
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow")
    )
    matched_rule = F.coalesce(
        *(
            F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
            for rule in sorted_rules
        ),
        F.lit(None).cast("array<string>"),
    )
    fallback_verdict = F.when(
        F.col("least_bad_rate") > max_bad_rate, "block"
    ).otherwise("allow")
    verdict_struct = F.struct(
        host,
        path.alias("path"),
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], fallback_verdict).alias("verdict"),
        "bad_rate",
        "least_bad_rate",
    )
    nested = pages.select(
        F.struct("*").alias("page"), extract_host(F.col("url")).alias("host")
    )
    rates = scratch.pin(reputations.of_hosts(nested.select("host").distinct()))
    verdicts = lookup_join(nested, rates, "host").select(
        "page", verdict_struct.alias("judgement")
    )
    added_cols = verdicts.schema["judgement"].dataType.names
    other_cols = [name for name in pages.columns if name.lower() not in added_cols]
    return verdicts.select(
        *(F.col("page")[name].alias(name) for name in other_cols), "judgement.*"
    )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add each host's ``suffix`` and registered ``domain``. An IP address is its own domain."""
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    suffix_pattern = "|".join(
        [*map(re.escape, suffixes), _COUNTRY_SUFFIX_PATTERN, "[^.]*"]
    )
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*\])$")

    def extract_tail(pattern: str) -> Column:
        return F.regexp_extract(hostname, rf"(?:^|\.)({pattern})$", 1)

    suffix = F.when(is_ip_address, "").otherwise(extract_tail(suffix_pattern))
    has_domain = ~is_ip_address & (hostname != suffix)
    domain = F.when(
        has_domain, extract_tail(rf"[^.]*\.(?:{suffix_pattern})")
    ).otherwise(hostname)
    return hosts.withColumns({"suffix": suffix, "domain": domain})


def _compute_posteriors(level_df: DataFrame, key: str) -> DataFrame:
    """Update the parent's ``prior``, with pseudo-count ``evidence``, using each child's counts.

    The child's counts are first subtracted from its parent's to avoid double counting. The
    parent's remaining uncertainty is added to the dispersion of its children.
    """
    leave_one_out = _clip_rate(F.expr("(prior * evidence - n_bad) / (evidence - n)"))
    level_df = level_df.withColumns(
        {"prior": leave_one_out, "evidence": F.expr("evidence - n")}
    )
    dispersion = _estimate_dispersion(level_df) + 1 / (F.col("evidence") + 1)
    strength = F.greatest(
        1 / dispersion - 1, F.least("evidence", F.lit(_MIN_PRIOR_STRENGTH))
    )
    effective_n = F.col("n") + strength
    mean = (F.col("n_bad") + strength * F.col("prior")) / effective_n
    return level_df.select(
        key, _clip_rate(mean).alias("prior"), effective_n.alias("evidence")
    )


def _estimate_dispersion(level_df: DataFrame) -> float:
    """Estimate ``rho = 1 / (strength + 1)`` for one level's priors by the method of moments.

    Beta-binomial variance is ``1 + (n - 1) * rho`` times the binomial variance. Child weights
    differ by at most a factor of two, so the largest host cannot dominate the estimate.
    """
    weight = F.expr("1 - 1 / n")
    variance = F.expr("prior * (1 - prior)")
    sampling_variance = variance * (1 / F.col("n") + weight / (F.col("evidence") + 1))
    excess_variance = F.expr("pow(n_bad / n - prior, 2)") - sampling_variance
    estimate = F.try_divide(
        F.sum(weight * excess_variance), F.sum(weight * weight * variance)
    )
    (rho,) = level_df.filter("n > 1").select(estimate).first()
    return max(0.0, rho or 0.0)


def _clip_rate(rate: Column) -> Column:
    return F.least(F.greatest(rate, F.lit(1e-12)), F.lit(1 - 1e-12))
