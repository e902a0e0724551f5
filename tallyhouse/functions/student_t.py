"""Student's t critical values for computing confidence intervals from standard errors.

Formulas 26.7.3 to 26.7.5 of Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import ColumnLike, column

# Above this many degrees of freedom, the expansion in 1 / degrees is accurate to ten digits.
MAX_EXACT_DEGREES = 150


def t_multiplier(degrees: ColumnLike, confidence: float = 0.95) -> Column:
    """Return the two-sided Student's t critical value, or null below one degree of freedom.

    Fractional degrees of freedom are rounded down, giving a wider, conservative interval.
    """
    degrees = F.floor(column(degrees))
    quantiles = (t_quantile(dof, confidence) for dof in range(1, MAX_EXACT_DEGREES + 1))
    lookup = F.expr(f"array({', '.join(f'{value!r}D' for value in quantiles)})")
    return F.when(
        degrees > MAX_EXACT_DEGREES, _large_sample_quantile(degrees, confidence)
    ).when(degrees >= 1, F.get(lookup, degrees.try_cast("int") - 1))


@cache
def t_quantile(degrees: int, confidence: float) -> float:
    """Solve P(-t < T < t) = ``confidence`` for t by bisection."""
    low, high = 0.0, math.pi / 2
    while low < (angle := (low + high) / 2) < high:
        if _central_probability(angle, degrees) < confidence:
            low = angle
        else:
            high = angle
    return math.sqrt(degrees) * math.tan(angle)


def _central_probability(angle: float, degrees: int) -> float:
    """Compute P(|T| < sqrt(degrees) * tan(angle)) as a finite power series in cos(angle)."""
    cosine, odd = math.cos(angle), degrees % 2
    total, term = 0.0, cosine**odd
    for power in range(odd, degrees - 1, 2):
        total += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    total *= math.sin(angle)
    return (angle + total) * 2 / math.pi if odd else total


def _large_sample_quantile(degrees: Column, confidence: float) -> Column:
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    corrections = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
    series = F.lit(0.0)
    for correction in reversed(corrections):
        series = (series + correction) / degrees
    return series + z
