"""Tests for URL rules and host reputation scoring on synthetic crawl data."""

from collections import defaultdict

import numpy as np
import pytest

from fundlake.llm import host_reputation
from fundlake.llm.host_reputation import ALLOW, BLOCK, UrlRule
from fundlake.llm.queries import CRAWL_RULES
from tests.comparing import tuples

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def make_labelled_pages(host, bad_count, page_count):
    return [(f"https://{host}/{i}", i < bad_count) for i in range(page_count)]


def test_parses_urls_and_applies_longest_matching_rule(frame, cluttered):
    expected = {
        "http://Blog.EXAMPLE.com/en/A?x=/#y": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "://net/es/x://y": ("net", "/es/x://y", "net/es/", BLOCK),
        "x://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None, ALLOW),
        f"x://{'a.' * 50_000}net/fr/": (
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            BLOCK,
        ),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = cluttered(list(enumerate(expected)), PAGES)
    classified_df = host_reputation.classify_urls(
        pages_df, frame([], OUTCOMES), CRAWL_RULES
    )
    assert tuples(classified_df, "host", "path", "rule", "verdict") == list(
        expected.values()
    )


def test_hosts_with_little_history_inherit_domain_reputation(frame):
    outcomes = [
        row
        for n in range(12)
        for row in make_labelled_pages(f"h{n}.spam.co.uk", 18 + n % 3, 20)
    ]
    outcomes += [
        row
        for n in range(40)
        for row in make_labelled_pages(f"h{n}.good{n % 8}.co.uk", n % 3, 20)
    ]
    outcomes += make_labelled_pages("decent.spam.co.uk", 0, 300) + make_labelled_pages(
        "unlucky.good1.co.uk", 2, 2
    )
    outcomes += make_labelled_pages("new.spam.co.uk", 2, 2)
    outcomes += make_labelled_pages("hacked.good2.co.uk", 2900, 3000) + [
        (None, True),
        ("x://y", None),
    ]
    expected = {
        "new.spam.co.uk": BLOCK,
        "user@h1.spam.co.uk.:8080": BLOCK,
        "decent.spam.co.uk": ALLOW,
        "unlucky.good1.co.uk": ALLOW,
        "hacked.good2.co.uk": BLOCK,
        "new.good2.co.uk": ALLOW,
        "unheard.of.test": ALLOW,
        "192.0.2.1": ALLOW,
        "h2.spam.co.uk": ALLOW,
        "disputed.test": BLOCK,
    }
    rules = [
        UrlRule(ALLOW, "h2.spam.co.uk"),
        UrlRule(ALLOW, "disputed.test"),
        UrlRule(BLOCK, "disputed.test"),
    ]
    pages_df = frame([(None, f"http://{host}/") for host in expected] * 2, PAGES)
    classified_df = host_reputation.classify_urls(
        pages_df, frame(outcomes, OUTCOMES), rules
    )
    assert tuples(classified_df.select("host", "verdict")) == sorted(
        [*expected.items()] * 2
    )


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(frame):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 6, 1500)
    page_counts = rng.integers(1, 20, 1500)
    bad_counts = rng.binomial(page_counts, true_rates)
    hosts = [f"h{n:04}.example.test" for n in range(1500)]
    outcomes = [
        row
        for record in zip(hosts, bad_counts.tolist(), page_counts)
        for row in make_labelled_pages(*record)
    ]
    reputations_df = host_reputation.compute_host_reputations(
        frame([(h,) for h in hosts], "host string"), frame(outcomes, OUTCOMES)
    )
    actual_counts, estimates, lower_bounds = np.array(
        tuples(reputations_df, *reputations_df.columns[1:])
    ).T
    assert np.array_equal(actual_counts, page_counts)
    assert estimates == pytest.approx((bad_counts + 2) / (page_counts + 8), abs=0.03)
    assert np.mean((estimates - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / page_counts - true_rates) ** 2
    )
    assert 0.93 < np.mean(true_rates > lower_bounds) < 0.97


def test_empty_input_returns_no_rows(frame):
    assert host_reputation.classify_urls(
        frame([], PAGES), frame(make_labelled_pages("a.test", 1, 2), OUTCOMES)
    ).isEmpty()


def test_posteriors_match_three_level_reference_model(
    spark, frame, tmp_path, monkeypatch
):
    prior_strength = 6.0
    monkeypatch.setattr(
        host_reputation, "_STRENGTH_RANGE", (prior_strength, prior_strength)
    )
    (tmp_path / "list.dat").write_text(
        "// made.up\n\nio\npages.io  a note\n*.ck\n!www.ck\n"
    )
    suffixes = host_reputation.read_suffixes(spark, str(tmp_path / "list.dat"))
    host_counts = {
        (suffix, f"d{n % 3}", f"h{n}"): np.array(
            [n * n % 7, 7 + 40 * (n % 4) + len(suffix)]
        )
        for suffix in ("pages.io", "io", "org")
        for n in range(8)
    }
    effective_counts = defaultdict(float, host_counts)
    for depth in (3, 2, 1):
        for node in [node for node in effective_counts if len(node) == depth]:
            discount = (prior_strength + 1) / (
                prior_strength + effective_counts[node][1]
            )
            effective_counts[node[:-1]] += discount * effective_counts[node]

    def posterior_mean(node):
        bad_count, page_count = effective_counts[node]
        prior, weight = (
            (posterior_mean(node[:-1]), prior_strength) if node else (0.5, 1)
        )
        return (bad_count + weight * prior) / (page_count + weight)

    host_nodes = {".".join(reversed(node)): node for node in host_counts}
    outcomes = [
        row
        for host, node in host_nodes.items()
        for row in make_labelled_pages(host, *host_counts[node])
    ]
    reputations_df = host_reputation.compute_host_reputations(
        frame([(host,) for host in host_nodes], "host string"),
        frame(outcomes, OUTCOMES),
        0.95,
        suffixes,
    )
    assert suffixes == ["pages.io"]
    assert dict(tuples(reputations_df, "host", "bad_share")) == pytest.approx(
        {host: posterior_mean(node) for host, node in host_nodes.items()}
    )
