"""Allowing and blocking URLs, by hand-written rules and by the reputation of their hosts.

Most hosts have few labelled pages or none, so their own share of bad pages says little. It is
shrunk through beta-binomial priors: a host towards its registered domain, that towards its public
suffix, and that towards the whole crawl. How strongly is estimated per level, from how much the
siblings really differ. A host is blocked once even the lower bound of its posterior is too high.

Everything is made of built-in functions. Pages are counted per host before any shuffle.
"""

import string
from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.llm.beta import beta_cdf, beta_quantile
from trailkeep.operators.joins import join_by_key
from trailkeep.session import materialize, materialize_measuring

# Common public suffixes of more than one label. Any last label is a suffix too.
PUBLIC_SUFFIXES = tuple("""
    ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx
    com.tr edu.au github.io gov.uk net.au org.au org.uk
    """.split())

_LEVELS = ("suffix", "domain", "site")

# A prior counts as at least and at most so many pages, so a host's own pages can always prevail.
_PRIOR_STRENGTH_RANGE = (1.0, 100.0)


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, where the URL's path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """What follows the first `://` up to `/`, `?` or `#` with A-Z lower-cased, and the path.

    Both are empty for a URL that is null or has no `://`.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """The posterior share of bad pages on each `site`: its `bad_rate` and `lower_bound`.

    `pages` has a `url`, and as `bad` its outcome, which is null if unknown. Each row counts. A site
    is a host without user, port and final dot. One without outcomes gets its domain's reputation,
    and URLs without a host take no part.
    """
    site = F.col("site")
    counted = (
        pages.select(
            _normalize_host(extract_host_and_path("url")[0]).alias("site"), "bad"
        )
        .filter(site != "")
        .groupBy("site")
        .agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
        .withColumns(_extract_suffix_and_domain(site, suffixes))
    )
    sites, totals = materialize_measuring(
        counted, F.array(F.sum("labelled"), F.sum("bad"))
    )
    labelled, bad = (total or 0 for total in totals)
    nodes = _aggregate_label_counts(sites, _LEVELS[:1]).withColumns(
        {"alpha": F.lit(bad + 1.0), "beta": F.lit(labelled - bad + 1.0)}
    )
    for depth in range(1, len(_LEVELS)):
        parents = _compute_posteriors(nodes).drop("labelled", "bad")
        nodes = join_by_key(
            _aggregate_label_counts(sites, _LEVELS[: depth + 1]),
            parents,
            _LEVELS[:depth],
        )
    alpha, beta = F.col("alpha"), F.col("beta")
    lower_bound = beta_quantile(alpha, beta, 1 - confidence)
    return _compute_posteriors(nodes).withColumns(
        {"bad_rate": alpha / (alpha + beta), "lower_bound": lower_bound}
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.35,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Each row's `page_id`, its `url`'s `host` and `path`, the `rule` that fits and the `verdict`.

    The longest rule that fits decides, or the first of equally long ones. Without one, a page is
    blocked if its site is known, with that `confidence`, to exceed `max_bad_rate`. `outcomes` has
    the `url` and `bad` of labelled pages. Without evidence, and without a host, a page is allowed.
    Repeated rows stay, and other columns are ignored.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean"))
    evidence = outcomes.select("url", "bad").union(unlabelled)
    reputation = compute_host_reputation(evidence, confidence, suffixes)
    # This is `lower_bound > max_bad_rate`, without the search for the bound.
    within_limit = beta_cdf(F.lit(float(max_bad_rate)), F.col("alpha"), F.col("beta"))
    blocked = reputation.filter(within_limit < 1 - confidence)
    blocked = materialize(blocked.select("site", F.lit("block").alias("verdict")))

    parsed = pages.select("page_id", *extract_host_and_path("url")).toDF(
        "page_id", "host", "path"
    )
    host, path = F.col("host"), F.col("path")
    judged = join_by_key(
        parsed.withColumn("site", _normalize_host(host)), blocked, ["site"], "left"
    )
    return judged.withColumn("fitting", _match_rule(host, path, rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", "verdict", F.lit("allow")).alias("verdict"),
    )


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _extract_suffix_and_domain(
    site: Column, suffixes: Collection[str]
) -> dict[str, Column]:
    """A site's longest public `suffix` and registered `domain`. An IP address is its own domain."""
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for labels in sorted({name.count(".") + 1 for name in suffixes}):
        ending = F.substring_index(site, ".", -labels)
        listed = ending.isin(
            [name for name in suffixes if name.count(".") + 1 == labels]
        )
        suffix = F.when(listed, ending).otherwise(suffix)
        domain = F.when(listed, F.substring_index(site, ".", -labels - 1)).otherwise(
            domain
        )
    is_address = site.rlike(r"^([0-9.]+|\[.*\])\z")
    return {
        "suffix": F.when(is_address, "").otherwise(suffix),
        "domain": F.when(is_address, site).otherwise(domain),
    }


def _aggregate_label_counts(sites: DataFrame, key: Sequence[str]) -> DataFrame:
    return sites.groupBy(*key).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _compute_posteriors(nodes: DataFrame) -> DataFrame:
    """Replace the `alpha` and `beta` of each node's parent by the node's own.

    The prior mean is the parent's without the node's pages, which would otherwise count twice. The
    prior's strength follows, by the method of moments, from how two pages of a node correlate.
    """
    pages = F.col("labelled")
    bad = F.col("bad")
    mean = F.col("mean")
    others = (F.col("alpha") - bad) / (F.col("alpha") + F.col("beta") - pages)
    nodes = nodes.withColumn(
        "mean", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), others))
    )
    pair_products = (
        (bad - pages * mean) ** 2 - bad * (1 - mean) ** 2 - (pages - bad) * mean**2
    )
    covariance = F.sum(F.when(pages > 1, pair_products / (pages - 1)))
    variance = F.sum(F.when(pages > 1, pages * mean * (1 - mean)))
    nodes, correlation = materialize_measuring(
        nodes, F.try_divide(covariance, variance)
    )
    weakest, strongest = _PRIOR_STRENGTH_RANGE
    estimate = 1 / correlation - 1 if (correlation or 0) > 0 else strongest
    strength = round(min(max(estimate, weakest), strongest), 3)
    own = {"alpha": bad + strength * mean, "beta": pages - bad + strength * (1 - mean)}
    return nodes.withColumns(own).drop("mean")


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    chosen = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        chosen = chosen.when(
            fits, F.struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return chosen
