"""Tests for the beta distribution against closed forms, binomial sums and random samples."""

import math
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailkeep.llm.beta import beta_cdf, beta_quantile
from trailkeep.session import create_local_dataframe


def binomial_tail(x, alpha, beta):
    """Return P(at least `alpha` successes in `alpha + beta - 1` trials) for integer shapes."""
    (numer, denom), n = Fraction(str(x)).as_integer_ratio(), alpha + beta - 1
    terms = (
        math.comb(n, k) * numer**k * (denom - numer) ** (n - k)
        for k in range(alpha, n + 1)
    )
    return sum(terms) / denom**n


def test_cdf_is_accurate_to_six_decimals(spark):
    expected = {(0.5, 1e7, 1e7): 0.5}
    for x in (0.0, 1e-7, 3e-7, 0.01, 0.35, 0.5, 0.51, 0.9, 0.999, 1.0):
        expected[x, 0.5, 0.5] = 2 * math.asin(math.sqrt(x)) / math.pi
        for shape in (1e-6, 0.3, 40.0, 1e7):
            expected[x, shape, 1.0], expected[x, 1.0, shape] = (
                x**shape,
                1 - (1 - x) ** shape,
            )
        for alpha, beta in product([2, 35, 400], [3, 65, 400]):
            expected[x, float(alpha), float(beta)] = binomial_tail(x, alpha, beta)
    cases_df = create_local_dataframe(
        spark, expected, "x double, alpha double, beta double"
    )
    actual = cases_df.select(beta_cdf(*map(F.col, cases_df.columns))).collect()
    assert [value for (value,) in actual] == pytest.approx(
        list(expected.values()), abs=1e-6
    )


def test_quantiles_match_monte_carlo_estimates(spark):
    shapes = list(
        product([0.001, 0.3, 1.0, 5.0, 80.0, 1e7], [0.001, 0.5, 1.0, 7.0, 300.0, 1e7])
    )
    quantile = beta_quantile(F.col("alpha"), F.col("beta"), 0.05)
    actual = (
        create_local_dataframe(spark, shapes, "alpha double, beta double")
        .select(quantile)
        .collect()
    )
    rng = np.random.default_rng(2)
    expected = [np.quantile(rng.beta(*shape, 200_000), 0.05) for shape in shapes]
    assert [value for (value,) in actual] == pytest.approx(expected, abs=0.004)
