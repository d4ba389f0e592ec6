"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import assert_no_python_udfs, with_extra_columns
from tests.support import row_counts
from trailkeep.llm.jobs import URL_RULES
from trailkeep.llm.urls import compute_host_reputation, classify_urls
from trailkeep.session import create_local_dataframe

URL_CASES = {
    None: ("", "", None, "allow"),
    "no scheme.net/": ("", "", None, "allow"),
    "http://A.Example.NET/en/X?q=/de/#f": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "://net/a://b/": ("net", "/a://b/", "net/", "block"),
    "http://É.example.com/de/\n": (
        "É.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    f"x://{'a.' * 50_000}org/fr/": (f"{'a.' * 50_000}org", "/fr/", "org/fr/", "allow"),
    "http://h0.junk.org/fr/": ("h0.junk.org", "/fr/", "org/fr/", "allow"),
    "http://h0.junk.org/": ("h0.junk.org", "/", None, "block"),
    "http://me@h1.junk.org.:80/": ("me@h1.junk.org.:80", "/", None, "block"),
    "http://unseen.junk.org/": ("unseen.junk.org", "/", None, "block"),
    "http://unlucky.fine0.org/": ("unlucky.fine0.org", "/", None, "allow"),
    "http://unseen.example/": ("unseen.example", "/", None, "allow"),
}


def make_labelled_pages(spark, host_counts):
    """Build a DataFrame of labelled pages from a mapping of host to (bad, good) page counts."""
    rows = [
        (f"http://{host}/", label)
        for host, (bad_count, good_count) in host_counts.items()
        for label in [True] * bad_count + [False] * good_count + [None]
    ]
    return create_local_dataframe(
        spark, [*rows, (None, True)], "url string, bad boolean"
    )


def test_rules_take_precedence_over_reputation(spark):
    host_counts = {
        f"h{host}.fine{domain}.org": (1, 19)
        for host, domain in product(range(4), range(8))
    }
    host_counts |= {f"h{host}.junk.org": (9, 1) for host in range(6)} | {
        "unlucky.fine0.org": (2, 0)
    }
    rows = [*enumerate(URL_CASES), (0, None), (None, "http://h0.junk.org/")]
    pages_df = create_local_dataframe(spark, rows, "page_id long, url string")
    pages_df = with_extra_columns(pages_df, "host path rule verdict site bad")
    classified_df = classify_urls(
        pages_df, make_labelled_pages(spark, host_counts), URL_RULES
    )
    assert_no_python_udfs(classified_df)
    assert row_counts(classified_df) == Counter(
        (page_id, *URL_CASES[url]) for page_id, url in rows
    )


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(1)
    rate_by_host = {}
    host_counts = {}
    for domain in range(40):
        domain_mean = rng.beta(2, 4)
        for host_index in range(25):
            host = f"h{host_index}.d{domain}.co.uk"
            page_count = rng.integers(1, 9)
            rate_by_host[host] = rng.beta(12 * domain_mean, 12 * (1 - domain_mean))
            bad_count = rng.binomial(page_count, rate_by_host[host])
            host_counts[host] = bad_count, page_count - bad_count
    reputation_df = compute_host_reputation(
        make_labelled_pages(spark, host_counts | {"192.0.2.1": (1, 1)})
    )
    estimates = reputation_df.toArrow().to_pandas().set_index("site")
    assert estimates.domain[["h0.d0.co.uk", "192.0.2.1"]].tolist() == [
        "d0.co.uk",
        "192.0.2.1",
    ]
    estimates = estimates.loc[list(rate_by_host)]
    true_rates = np.array(list(rate_by_host.values()))
    raw_mse = ((estimates.bad / estimates.labelled - true_rates) ** 2).mean()
    assert ((estimates.bad_rate - true_rates) ** 2).mean() < 0.35 * raw_mse
    assert 0.02 < (estimates.lower_bound > true_rates).mean() < 0.09


def test_blocks_only_sites_with_lower_bound_above_threshold(spark):
    labelled_df = make_labelled_pages(
        spark, {f"d{bad}.org": (bad, 40 - bad) for bad in range(41)}
    )
    pages_df = labelled_df.select(F.lit(1).alias("page_id"), "url").distinct()
    blocked_df = classify_urls(pages_df, labelled_df, max_bad_rate=0.4).where(
        "verdict = 'block'"
    )
    expected_sites = row_counts(
        compute_host_reputation(labelled_df).where("lower_bound > 0.4"), "site"
    )
    assert 15 < len(expected_sites) < 24
    assert row_counts(blocked_df, "host") == expected_sites
