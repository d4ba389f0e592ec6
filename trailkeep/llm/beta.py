"""Beta distribution CDF and quantile function, using only built-in Spark functions.

Formula numbers refer to Abramowitz and Stegun, "Handbook of Mathematical Functions".
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailkeep.llm.columns import bind

# Stirling's series is accurate to nine decimal places for arguments at least this large.
_STIRLING_SHIFT = 8

# Minimum number of term pairs in the continued fraction. The depth grows with min(alpha, beta).
_MIN_FRACTION_DEPTH = 24

_BISECTIONS = 20


def beta_cdf(x: Column, alpha: Column, beta: Column) -> Column:
    """Evaluate the CDF at `x` to about six decimal places. `alpha` and `beta` must be positive."""

    def pack_args(x: Column, alpha: Column, beta: Column) -> Column:
        return F.struct(x.alias("x"), alpha.alias("alpha"), beta.alias("beta"))

    # The continued fraction converges quickly only below the mean, so use symmetry above it.
    is_lower = x < (alpha + 1) / (alpha + beta + 2)
    tail_args = F.when(is_lower, pack_args(x, alpha, beta)).otherwise(
        pack_args(1 - x, beta, alpha)
    )
    tail_prob = bind(
        tail_args, lambda args: _lower_tail(args["x"], args["alpha"], args["beta"])
    )
    return bind(tail_prob, lambda p: F.when(is_lower, p).otherwise(1 - p))


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Compute the quantile at `probability` by bisection, underestimating by at most 1e-6."""

    def bisect(low: Column, step: Column) -> Column:
        mid = low + F.pow(0.5, step)
        return F.when(beta_cdf(mid, alpha, beta) <= probability, mid).otherwise(low)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_BISECTIONS)), F.lit(0.0), bisect)


def _lower_tail(x: Column, alpha: Column, beta: Column) -> Column:
    """Compute the lower tail probability by backward evaluation of continued fraction 26.5.8."""

    def add_term_pair(acc: Column, m: Column) -> Column:
        base = alpha + 2 * m
        odd = -(alpha + m) * (alpha + beta + m) * x / (base * (base + 1))
        even = (m + 1) * (beta - m - 1) * x / ((base + 1) * (base + 2))
        return 1 + odd / (1 + even / acc)

    depth = _MIN_FRACTION_DEPTH + F.ceil(F.sqrt(F.least(alpha, beta)))
    fraction = F.aggregate(F.sequence(depth, F.lit(0)), F.lit(1.0), add_term_pair)
    log_norm = _log_gamma(alpha) + _log_gamma(beta) - _log_gamma(alpha + beta)
    prefactor = F.exp(alpha * F.log(x) + beta * F.log1p(-x) - log_norm)
    return F.when(x <= 0, 0.0).otherwise(prefactor / (alpha * fraction))


def _log_gamma(z: Column) -> Column:
    """Compute log-gamma by Stirling's series 6.1.41 at a shifted argument, then undo the shift."""
    w = z + _STIRLING_SHIFT
    series = 1 / (12 * w) - 1 / (360 * w**3) + 1 / (1260 * w**5)
    log_gamma_w = (w - 0.5) * F.log(w) - w + math.log(2 * math.pi) / 2 + series
    return log_gamma_w - F.log(math.prod(z + step for step in range(_STIRLING_SHIFT)))
