"""Tests for URL filtering and site reputation. All URLs are synthetic."""

import math
import random
import re
from collections import defaultdict
from statistics import NormalDist, fmean

import numpy as np
import pytest

from tests.llm.corpus import frame, sorted_rows, table, with_extra_columns
from trailmill.llm import jobs, reputation
from trailmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    compute_site_reputations,
)
from trailmill.plans import skew

OUTCOMES_SCHEMA = "url STRING, is_bad BOOLEAN"
RULES_SCHEMA = "verdict STRING, host STRING, path STRING"


def make_labelled_urls(site: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"http://{site}/{n}", n < n_bad) for n in range(n_bad + n_good)]


def reference_dispersion(sibling_groups: list[list[tuple]]) -> float:
    sibling_groups = [
        [group for group in siblings if group[0]] for siblings in sibling_groups
    ]
    between = within = size = dof_between = dof_within = 0
    for siblings in (siblings for siblings in sibling_groups if len(siblings) > 1):
        total = sum(n for n, _ in siblings)
        mean = sum(bad for _, bad in siblings) / total
        between += sum(n * (bad / n - mean) ** 2 for n, bad in siblings)
        within += sum(bad * (n - bad) / n for n, bad in siblings)
        size += total - sum(n * n for n, _ in siblings) / total
        dof_between = dof_between + len(siblings) - 1
        dof_within = dof_within + total - len(siblings)
    between = between / dof_between
    within = within / dof_within
    size = size / dof_between
    return np.clip(
        (between - within) / (between + (size - 1) * within),
        reputation.MIN_SCATTER,
        reputation.MAX_SCATTER,
    )


def reference_posteriors(groups: dict[tuple, tuple]) -> dict[tuple, tuple]:
    """Compute `(alpha, beta)` posteriors from `(n, n_bad)` counts, both keyed by DNS labels from left to right."""
    if () in groups:
        n, bad = groups[()]
        return {(): (bad + 0.5, n - bad + 0.5)}
    counts_by_parent = defaultdict(list)
    for name, counts in groups.items():
        counts_by_parent[name[1:]].append(counts)
    dispersion = reference_dispersion(list(counts_by_parent.values()))

    def compute_effective_counts(n: float, bad: float) -> np.ndarray:
        return np.array([n, bad]) / (1 + (n - 1) * dispersion)

    parent_posteriors = reference_posteriors(
        {
            name: tuple(sum(compute_effective_counts(*child) for child in children))
            for name, children in counts_by_parent.items()
        }
    )
    posteriors = {}
    for name, (n, bad) in groups.items():
        alpha, beta = parent_posteriors[name[1:]]
        total, total_bad = np.array([alpha + beta, alpha]) - compute_effective_counts(
            n, bad
        )
        prior_strength = 1 / (dispersion + (1 - dispersion) / (total + 1)) - 1
        posteriors[name] = (
            prior_strength * total_bad / total + bad,
            prior_strength * (1 - total_bad / total) + n - bad,
        )
    return posteriors


def reference_rule_match(url: str | None, rules) -> tuple:
    rest = url.partition("://")[2] if url else ""
    rest = re.split("[?#]", rest)[0]
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule.name), rule.verdict, len(rule.host)),
        default=None,
    )
    return host, path, best and best.name, best.verdict if best else ALLOW


@pytest.fixture(scope="module")
def web() -> dict[str, tuple[float, int, int]]:
    """Return `(true_bad_rate, n_bad, n_good)` per site, sampled from the assumed hierarchical model."""
    rng, sites = random.Random(3), {}

    def sample_rate(mean: float, concentration: float) -> float:
        return min(
            max(
                rng.betavariate(concentration * mean, concentration * (1 - mean)), 0.001
            ),
            0.999,
        )

    for suffix, suffix_rate in {"test": 0.1, "example": 0.3, "invalid": 0.6}.items():
        for domain in range(25):
            domain_rate = sample_rate(suffix_rate, 3)
            for site in range(8):
                rate = sample_rate(domain_rate, 19)
                n = rng.choice([0, 1, 2, 5, 30])
                n_bad = rng.binomialvariate(n, rate)
                sites[f"s{site}.d{domain}.{suffix}"] = (rate, n_bad, n - n_bad)
    return sites


def test_posteriors_match_reference_and_outperform_raw_rates(spark, web, tiny_limits):
    rows = [
        row
        for site, (_, *counts) in web.items()
        for row in [*make_labelled_urls(site, *counts), (f"x://{site}", None)]
    ]
    actual = {
        row.site: row
        for row in compute_site_reputations(
            frame(spark, rows, OUTCOMES_SCHEMA)
        ).collect()
    }
    expected = reference_posteriors(
        {
            tuple(site.split(".")): (bad + good, bad)
            for site, (_, bad, good) in web.items()
        }
    )
    alpha, beta = np.array([expected[tuple(site.split("."))] for site in web]).T
    assert [actual[site].bad_rate for site in web] == pytest.approx(
        alpha / (alpha + beta)
    )
    lower_bounds = reputation.beta_quantile(alpha, beta, 0.05)
    assert [actual[site].min_bad_rate for site in web] == pytest.approx(
        lower_bounds, abs=1e-8
    )

    labelled_sites = [
        (rate, actual[site]) for site, (rate, bad, good) in web.items() if bad + good
    ]
    raw_mse = fmean(
        (row.n_bad / row.n_labelled - rate) ** 2 for rate, row in labelled_sites
    )
    assert (
        fmean((row.bad_rate - rate) ** 2 for rate, row in labelled_sites) < raw_mse / 4
    )
    assert (
        0.9
        < fmean(actual[site].min_bad_rate < rate for site, (rate, *_) in web.items())
        < 0.99
    )
    blocked = [
        rate for site, (rate, *_) in web.items() if actual[site].min_bad_rate > 0.5
    ]
    assert fmean(rate > 0.5 for rate in blocked) > 0.95
    rates, n_bad, n_good = np.array(list(web.values())).T
    blocked_unpooled = rates[
        reputation.beta_quantile(n_bad + 0.5, n_good + 0.5, 0.05) > 0.5
    ]
    assert sum(rate > 0.5 for rate in blocked) > 2 * sum(blocked_unpooled > 0.5)


def test_reputation_sets_verdict_unless_overridden_by_rule(spark):
    rows = [
        row
        for n in range(12)
        for row in make_labelled_urls(f"s{n}.farm.test", 9, 1)
        + make_labelled_urls(f"www.d{n}.test", 1, 19)
    ]
    rows += [
        row
        for n in range(12)
        for row in make_labelled_urls(f"s{n}.blogs.test", n % 3, 20)
    ]
    rows += make_labelled_urls("huge.blogs.test", 300, 3) + make_labelled_urls(
        "once.blogs.test", 1, 0
    )
    verdicts = {
        "s1.farm.test/": BLOCK,
        "me@S1.farm.test.:8080/": BLOCK,
        "s1.farm.test/about": ALLOW,
        "huge.blogs.test/": BLOCK,
        "once.blogs.test/": ALLOW,
        "new.blogs.test/": ALLOW,
        "www.d1.test/": ALLOW,
        "www.d2.test/": BLOCK,
        "unheard.invalid/": ALLOW,
    }
    pages = frame(
        spark, [(f"https://{url}", url) for url in verdicts], "url STRING, name STRING"
    )
    rules = [UrlRule(ALLOW, "farm.test", "/about"), UrlRule(BLOCK, "d2.test")]
    assert (
        dict(
            classify_urls(pages, frame(spark, rows, OUTCOMES_SCHEMA), rules)
            .select("name", "verdict")
            .collect()
        )
        == verdicts
    )


def test_blocks_unseen_subdomain_of_spam_farm(spark):
    rows = [
        row
        for n in range(12)
        for row in make_labelled_urls(f"s{n}.farm.test", 9, 1)
        + make_labelled_urls(f"s{n}.fine.test", 1, 9)
    ]
    pages = frame(
        spark,
        [("http://new.farm.test",), ("http://new.fine.test",), ("http://new.test",)],
        "url STRING",
    )
    blocked = classify_urls(pages, frame(spark, rows, OUTCOMES_SCHEMA)).where(
        f"verdict = '{BLOCK}'"
    )
    assert sorted_rows(blocked.select("host")) == [("new.farm.test",)]


def test_handles_edge_case_urls_duplicates_and_column_collisions_without_labels(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "a://b://c/d",
        "http://example.org",
        "http://example.org?x=/es/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/1#a?b",
        "http://É.example.org/ES/",
        "http://badexample.org/es/",
        "x://org/",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://a.com/de",
        "http://a.com/de/\n2",
        *["http://a.test/b/c"] * 2,
    ]
    urls += [
        "http://example.org/en/1" + "9" * 300_000,
        f"http://{'a.' * 100_000}com/fr/",
    ]
    rules = [
        *jobs.URL_RULES,
        UrlRule(ALLOW, "a.test", "/b"),
        UrlRule(BLOCK, "test", "/b/c"),
    ]
    pages = frame(spark, [(url,) for url in urls], "url STRING")
    pages = with_extra_columns(pages, "verdict", "host", "site", "page", "n_rows")
    classified = classify_urls(
        pages.selectExpr("*", "map(1, 2) AS tags"),
        frame(spark, [], OUTCOMES_SCHEMA),
        rules,
    )
    assert classified.columns[:5] == ["url", "site", "page", "n_rows", "tags"]
    expected = [(url, *reference_rule_match(url, rules)) for url in urls]
    assert sorted_rows(
        classified.select("url", "host", "path", "rule", "verdict")
    ) == sorted_rows(expected)
    assert classify_urls(pages.limit(0), frame(spark, [], OUTCOMES_SCHEMA)).isEmpty()


def test_rules_table_matches_brute_force_reference(spark, tiny_limits, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 20)
    rng = random.Random(5)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars: int) -> str:
        return ("/" + "".join(rng.choices("/x😀", k=max_chars)))[
            : rng.randint(0, max_chars)
        ]

    rows = [
        (rng.choice([ALLOW, BLOCK]), generate_host(3), generate_path(4))
        for _ in range(80)
    ]
    rules = [*(UrlRule(*row) for row in rows), UrlRule(BLOCK, "shout.test")]
    rows += [rows[0], (BLOCK, "SHOUT.test", None), (None, None, "/")]
    urls = [f"http://{generate_host(5)}{generate_path(6)}" for _ in range(400)] + [
        "x://shout.test/a"
    ] * 200
    urls += [None, "", f"http://{'a.' * 100_000}shout.test/{'x' * 300_000}"]
    pages = with_extra_columns(
        frame(spark, [(url,) for url in urls], "url STRING"),
        "address",
        "decisive",
        "name",
    )
    classified = classify_urls(
        pages,
        frame(spark, [], OUTCOMES_SCHEMA),
        with_extra_columns(frame(spark, rows, RULES_SCHEMA), "blocks"),
    )
    expected = [(url, *reference_rule_match(url, rules)) for url in urls]
    assert sorted_rows(
        classified.select("url", "host", "path", "rule", "verdict")
    ) == sorted_rows(expected)
    assert len({row[3] for row in expected}) > 20


def test_empty_rules_table_matches_nothing_and_invalid_verdict_raises(spark):
    pages = frame(spark, [("http://a.test/",)], "url STRING")
    outcomes = frame(spark, [], OUTCOMES_SCHEMA)
    assert sorted_rows(
        classify_urls(pages, outcomes, frame(spark, [], RULES_SCHEMA)).select(
            "rule", "verdict"
        )
    ) == [(None, ALLOW)]
    with pytest.raises(ValueError, match="a.test has the unknown verdict None"):
        classify_urls(
            pages, outcomes, frame(spark, [(None, "a.test", "/")], RULES_SCHEMA)
        )


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "co.uk": ("co.uk", "co.uk"),
        "www.shop.uk": ("shop.uk", "uk"),
        "a.b.c.wild.test": ("b.c.wild.test", "c.wild.test"),
        "a.city.wild.test": ("city.wild.test", "wild.test"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.1": ("192.0.2.1", ""),
        "[2001:db8::1]": ("[2001:db8::1]", ""),
        "": ("", ""),
    }
    outcomes = frame(
        spark, [(f"http://{site}:80/", True) for site in expected], OUTCOMES_SCHEMA
    )
    sites = compute_site_reputations(
        outcomes, suffixes=["co.uk", "*.wild.test", "!city.wild.test"]
    ).collect()
    assert {row.site: (row.domain, row.suffix) for row in sites} == expected


def test_beta_quantiles_match_closed_forms():
    integer_params = [(a, b) for a in (1, 2, 7, 150) for b in (1, 3, 40, 600)]
    for (a, b), x in zip(
        integer_params,
        reputation.beta_quantile(*np.array(integer_params, float).T, 0.05),
    ):
        n = a + b - 1
        binomial_tail = sum(
            math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1)
        )
        assert binomial_tail == pytest.approx(0.05, abs=1e-6)
    actual = reputation.beta_quantile(
        np.array([0.5, 0.3, 1e-12, 1, 3e8]), np.array([0.5, 1, 5, 1e-12, 7e8]), 0.1
    )
    normal_approx = NormalDist(0.3, math.sqrt(0.21 / 1e9)).inv_cdf(0.1)
    assert actual == pytest.approx(
        [math.sin(math.pi / 20) ** 2, 0.1 ** (1 / 0.3), 0, 1, normal_approx], abs=1e-8
    )


def test_sample_pages_match_rules_and_inherit_document_labels(spark, sample):
    pages = table(sample, "pages")
    classified = jobs.url_verdicts(spark, sample).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert sorted_rows(classified) == sorted_rows(
        [
            (page["page_id"], *reference_rule_match(page["url"], jobs.URL_RULES))
            for page in pages
        ]
    )
    is_bad = {
        str(row["doc_id"]): row["quality"] == 0 or row["toxic"] == 1
        for row in table(sample, "labels")
    }
    doc_id_by_url = {
        page["url"]: re.search("/([0-9]+)", page["url"])[1] for page in pages
    }
    outcomes = jobs.page_outcomes(
        jobs.read(spark, sample, "pages"), jobs.read(spark, sample, "labels")
    )
    assert sorted_rows(outcomes) == sorted_rows(
        [
            (url, is_bad[doc_id])
            for url, doc_id in doc_id_by_url.items()
            if doc_id in is_bad
        ]
    )
