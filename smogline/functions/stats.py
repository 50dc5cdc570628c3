"""Aggregate expressions for distribution statistics.

Percentiles are exact: ``percentile`` interpolates linearly at rank
``p * (n - 1)`` of the sorted values, which is NumPy's default.  Its buffer
holds each group's distinct values, so it is used only where the group key
bounds the group by the calendar (one station, one parameter, at most a year
of hours).  Groups that pool a whole network go through
:mod:`smogline.operators.quantiles` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Percentile fractions of the statistics tables and their column names.
STAT_PERCENTILES = [
    ("p05", 0.05),
    ("p25", 0.25),
    ("p50", 0.50),
    ("p75", 0.75),
    ("p90", 0.90),
    ("p95", 0.95),
    ("p99", 0.99),
]

STAT_COLUMNS = ["min", "max", "mean", "std", "n"] + [name for name, _ in STAT_PERCENTILES]


def distribution_aggs(value: str = "value") -> list[Column]:
    """min, max, mean, sample std, n and an array of the seven percentiles.

    Missing values are ignored by every aggregate; ``stddev_samp`` is NULL for
    a single value.
    """
    v = F.col(value)
    return [
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.count(v).alias("n"),
        F.percentile(v, F.array(*[F.lit(p) for _, p in STAT_PERCENTILES])).alias("_pct"),
    ]


def explode_percentiles(df, names=None, array_col: str = "_pct"):
    """Turn the percentile array of :func:`distribution_aggs` into columns."""
    names = names or [name for name, _ in STAT_PERCENTILES]
    cols = [F.col(array_col)[i].alias(name) for i, name in enumerate(names)]
    keep = [c for c in df.columns if c != array_col]
    return df.select(*keep, *cols)


def pct_share(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double") * F.lit(100.0), w.cast("double"))


#: Measured values have a few decimals at most. In millionths of their unit,
#: their sums are exact integers, which settles whether a mean equals a limit.
MICRO_UNITS = 1_000_000
MOST_EXACT = 1e9


def _col(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def micro_units(value: str | Column) -> Column:
    """A value in millionths of its unit; NULL if it isn't a whole number of them, or too large."""
    v = _col(value)
    units = F.when(F.abs(v) < MOST_EXACT, F.round(v * F.lit(MICRO_UNITS)).cast("long"))
    return F.when(units / F.lit(MICRO_UNITS) == v, units)


def exact_sum(value: str = "value") -> Column:
    """Sum of the non-missing values in millionths; NULL if one of them has no exact form."""
    units = micro_units(value)
    return F.when(F.count(units) == F.count(value), F.try_sum(units))


def mean_margin(mean: str | Column, sum_units: str | Column, n: str | Column, threshold: str | Column) -> Column:
    """How far a mean lies above ``threshold``; exactly 0 where it equals it.

    Floating-point summation order can move a mean that equals a threshold
    just above or below it; the exact sum tells. Values without an exact form
    are compared as they are.
    """
    equal = _col(sum_units) == F.try_multiply(micro_units(threshold), _col(n))
    return F.when(equal, 0.0).otherwise(_col(mean) - _col(threshold))


def mean_above(mean: str | Column, sum_units: str | Column, n: str | Column, threshold: str | Column) -> Column:
    """Whether a mean is strictly above ``threshold``; NULL without a value or threshold."""
    return mean_margin(mean, sum_units, n, threshold) > 0
