"""Rounding, tolerance and correlation expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailflow.functions.parsing import as_column


def round_half_even(c, places: int = 2) -> Column:
    """Scales, rounds half to even, and scales back (the array-library rounding)."""
    scale = 10.0**places
    return F.rint(as_column(c) * scale) / scale


def round_half_away(c, places: int = 2) -> Column:
    """Rounds the exact decimal value half away from zero (the SQL numeric rounding)."""
    return F.round(as_column(c).cast("decimal(38,10)"), places).cast("double")


def approx_equal(a, b, atol: float = 1e-8, rtol: float = 1e-5) -> Column:
    """abs(a - b) <= atol + rtol * abs(b)."""
    a, b = as_column(a), as_column(b)
    return F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b)


def pearson(a, b) -> Column:
    """Aggregate Pearson correlation over rows where both are non-null.

    Null instead of an error when either side is constant or fewer than two rows remain.
    """
    a, b = as_column(a), as_column(b)
    both = a.isNotNull() & b.isNotNull()
    x = F.when(both, a.cast("double"))
    y = F.when(both, b.cast("double"))
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), F.try_divide(sxy, denom))
