"""The hosts here are made up for the tests."""

import random
import re

import pytest

from tests.llm.support import read_capture_rows
from tests.support import assert_same_rows, make_df, physical_plan, capture_dir
from ticklane.llm import queries, url_reputation

OUTCOME_SCHEMA = "url STRING, bad BOOLEAN"


def make_outcomes(host: str, n_bad: int, n_total: int) -> list[tuple]:
    return [(f"http://{host}/{i}", i < n_bad) for i in range(n_total)]


def test_hosts_with_few_samples_fall_back_to_parent_reputation(shuffling_spark):
    rng, rows = random.Random(1), []
    for site in range(12):
        for host in ("a", "b", "c"):
            rows += make_outcomes(f"{host}.site{site}.co.zz", rng.randrange(5), 40)
    for host in ("a", "b", "c"):
        rows += make_outcomes(f"{host}.farm.co.zz", 36, 40) + make_outcomes(
            f"{host}.spam", 57, 60
        )
    rows += make_outcomes("unlucky.site0.co.zz", 1, 1) + make_outcomes(
        "hacked.site1.co.zz", 30, 40
    )
    expected = {
        "unlucky.site0.co.zz": "allow",
        "hacked.site1.co.zz": "block",
        "a.site1.co.zz": "allow",
        "new.site2.co.zz": "allow",
        "new.farm.co.zz": "block",
        "me@new.farm.co.zz.:8080": "block",
        "new.spam": "block",
        "10.0.0.1": "allow",
    }
    pages = make_df(
        shuffling_spark,
        rows + [(f"ftp://{host}", None) for host in expected],
        OUTCOME_SCHEMA,
    )
    reputations = url_reputation.compute_host_reputations(pages)
    classified = url_reputation.with_verdict(pages, reputations).collect()
    assert len(classified) == pages.count()
    by_host = {row.host: row for row in classified}
    assert {host: by_host[host].verdict for host in expected} == expected
    assert all(0 <= row.least_bad_rate < row.bad_rate < 1 for row in classified)
    assert by_host["new.farm.co.zz"].bad_rate == pytest.approx(0.9, abs=0.05)


def test_unseen_hosts_inherit_domain_or_suffix_reputation(spark):
    rows = make_outcomes("a.farm.zz", 38, 40) + make_outcomes("clean.farm.zz", 0, 20)
    rows += make_outcomes("a.site.zz", 2, 400) + make_outcomes("a.spam", 57, 60)
    rows += make_outcomes("x.blogs.yy", 30, 30) + make_outcomes("y.blogs.yy", 0, 300)
    reputations = url_reputation.compute_host_reputations(
        make_df(spark, rows, OUTCOME_SCHEMA), suffixes=["blogs.yy"]
    )
    expected = {
        "new.farm.zz": "block",
        "clean.farm.zz": "allow",
        "new.site.zz": "allow",
        "www.other.zz": "allow",
        "www.other.spam": "block",
        "www.x.blogs.yy": "block",
        "z.blogs.yy": "allow",
        "never.heard": "allow",
    }
    new_pages = make_df(
        spark, [(f"http://{host}/",) for host in expected], "url STRING"
    )
    classified = url_reputation.with_verdict(new_pages, reputations).collect()
    assert sorted((row.host, row.verdict) for row in classified) == sorted(
        expected.items()
    )
    assert [row.host for row in classified if row.bad_rate is None] == ["never.heard"]


def test_lower_bounds_have_nominal_coverage_despite_host_skew(spark):
    rng = random.Random(2)
    rates = {f"h{i}.site{i % 20}.zz": rng.betavariate(2, 6) for i in range(600)}
    rows = make_outcomes("www.huge.zz", 1500, 6000)
    for host, rate in rates.items():
        rows += make_outcomes(host, sum(rng.random() < rate for _ in range(20)), 20)
    reputations = url_reputation.compute_host_reputations(
        make_df(spark, rows, OUTCOME_SCHEMA)
    )
    hosts = [row for row in reputations.table.collect() if row.name in rates]
    assert len(hosts) == len(rates)
    assert (
        0.02
        < sum(rates[row.name] < row.least_bad_rate for row in hosts) / len(hosts)
        < 0.08
    )


def test_longest_matching_rule_applies_to_edge_case_urls_without_outcomes(spark):
    expected = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?/en/", "example.com", "", None),
        ("://net/fr/a://b\n", "net", "/fr/a://b\n", "net/fr/"),
        ("http://É.planet/fr/" + "x" * 99_999, "É.planet", "/fr/" + "x" * 99_999, None),
        ("example.com/en/", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages = make_df(spark, [(url, None) for url, *_ in expected], OUTCOME_SCHEMA)
    pages = pages.selectExpr("*", "1 AS host", "2 AS page")
    reputations = url_reputation.compute_host_reputations(pages.limit(0))
    classified = url_reputation.with_verdict(pages, reputations, queries.URL_RULES)
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict", "page"),
        [(*row, verdicts.get(row[-1], "allow"), 2) for row in expected],
    )


def test_classifies_all_recorded_pages_without_python_udfs(spark):
    classified = queries.url_verdicts(spark, capture_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas", physical_plan(classified))
    by_page_id = {row.page_id: row for row in classified.collect()}
    for page in read_capture_rows("pages"):
        row = by_page_id.pop(page["page_id"])
        assert f"://{row.host}{row.path}" in page["url"] and 0 < row.bad_rate < 0.5
        blocked = re.search(r"(?<!www)\.example\.com/en/|\.net/(es|fr)/", page["url"])
        assert row.verdict == ("block" if blocked else "allow")
    assert not by_page_id
