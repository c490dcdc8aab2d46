"""Column helpers that score speeds against contracted limits.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkaudit.config import CRITICAL, FAIR, GOOD, NO, YES

# Nearness labels: meets the limit, within 10 % of it, or neither; and the
# combined labels for both directions.
MEETS = "CUMPLE"
NEAR = "SI"
NOT_NEAR = "NO"
BOTH_NEAR = "AMBOS"
UP_NEAR = "SUBE"
DOWN_NEAR = "BAJA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def speed_margin(up, down, up_limit, down_limit) -> Column:
    """Mean surplus of upload and download over contract, in kbps."""
    return ((_col(up) - _col(up_limit)) + (_col(down) - _col(down_limit))) / 2


def at_least(value, limit) -> Column:
    """``'SI'`` when ``value >= limit``; a NULL on either side gives ``'NO'``."""
    return F.when(_col(value) >= _col(limit), F.lit(YES)).otherwise(F.lit(NO))


def both_yes(a, b) -> Column:
    """``'SI'`` when both flags are ``'SI'``."""
    return F.when((_col(a) == YES) & (_col(b) == YES), F.lit(YES)).otherwise(F.lit(NO))


def attainment_ratio(speed, limit) -> Column:
    """``speed / limit``; NULL when the limit is zero or missing."""
    limit = _col(limit)
    return F.when(limit != 0, _col(speed) / limit)


def nearness(ratio) -> Column:
    """Above 1 meets the limit, above 0.9 is near; exactly 1 is only near."""
    ratio = _col(ratio)
    return (
        F.when(ratio > 1, F.lit(MEETS))
        .when(ratio > 0.9, F.lit(NEAR))
        .otherwise(F.lit(NOT_NEAR))
    )


def combined_nearness(near_down, near_up) -> Column:
    """One label for both directions."""
    d, u = _col(near_down), _col(near_up)
    return (
        F.when((d == MEETS) & (u == MEETS), F.lit(MEETS))
        .when((d == NEAR) & (u == NEAR), F.lit(BOTH_NEAR))
        .when((d == MEETS) & (u == NEAR), F.lit(UP_NEAR))
        .when((d == NEAR) & (u == MEETS), F.lit(DOWN_NEAR))
        .otherwise(F.lit(NOT_NEAR))
    )


def health_class(pass_rate) -> Column:
    """1 is good, 0 or no successful test is critical, anything else fair."""
    r = _col(pass_rate)
    return (
        F.when(r == 1, F.lit(GOOD))
        .when(r.isNull() | (r == 0), F.lit(CRITICAL))
        .otherwise(F.lit(FAIR))
    )


def share(part, whole) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is zero."""
    whole = _col(whole)
    return F.when(whole != 0, _col(part).cast("double") / whole)


def int_div(numerator, denominator) -> Column:
    """Integer division of two integral columns or values (SQL ``div``)."""
    n = _col(numerator).cast("long")
    d = denominator if isinstance(denominator, Column) else F.lit(int(denominator))
    return F.call_function("div", n, d.cast("long"))


def exact_ceil(count, fraction: Fraction) -> Column:
    """``ceil(fraction x count)`` in integer arithmetic, with no binary rounding."""
    fraction = Fraction(fraction)
    num, den = fraction.numerator, fraction.denominator
    return int_div(_col(count).cast("long") * num + (den - 1), den)


def exact_floor_plus_one(count, fraction: Fraction) -> Column:
    """``floor(fraction x count) + 1`` in integer arithmetic."""
    fraction = Fraction(fraction)
    num, den = fraction.numerator, fraction.denominator
    return int_div(_col(count).cast("long") * num, den) + 1


def rounded_share(count, fraction: Fraction, rounding: str) -> Column:
    """Quota of ``count`` sites under one of the two rounding rules."""
    if rounding == "ceil":
        return exact_ceil(count, fraction)
    if rounding == "floor_plus_one":
        return exact_floor_plus_one(count, fraction)
    raise ValueError(f"unknown rounding {rounding!r}")


def quantile_by_count(values_count, quantiles_array) -> Column:
    """Pick the adaptive quantile from ``percentile(x, array(0.5, 0.2, 0.1))``.

    Few values make low quantiles meaningless, so at most 5 values use the
    median, 6 to 10 the 0.2 quantile and more the 0.1 quantile.
    """
    n, q = _col(values_count), _col(quantiles_array)
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(n <= 5, F.get(q, 0))
        .when(n <= 10, F.get(q, 1))
        .otherwise(F.get(q, 2))
    )


ADAPTIVE_QUANTILES = (0.5, 0.2, 0.1)
