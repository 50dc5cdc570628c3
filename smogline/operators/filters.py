"""Row selections of readings: dates, years, one period, chosen series.

Date ranges are also expressed on the raw ``zeit`` instants, which the
Parquet scan can use to skip row groups; the local-calendar predicate then
makes the selection exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import calendar as cal

_DAY = 86_400_000_000
_HOUR = 3_600_000_000


def _instant_of_local_midnight(date: str, offset_hours: int) -> F.Column:
    micros = F.unix_date(F.lit(date).cast("date")).cast("long") * F.lit(_DAY) - F.lit(offset_hours * _HOUR)
    return F.timestamp_micros(micros)


def filter_dates(
    readings: DataFrame, first: str, last: str, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Readings of local dates ``first`` to ``last``, both included."""
    start = _instant_of_local_midnight(first, offset_hours)
    end = F.timestamp_micros(
        F.unix_micros(_instant_of_local_midnight(last, offset_hours)) + F.lit(_DAY)
    )
    return readings.where((F.col("zeit") >= start) & (F.col("zeit") < end))


def filter_years(
    readings: DataFrame, first: int, last: int, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Readings of local years ``first`` to ``last``, both included."""
    return filter_dates(readings, f"{first:04d}-01-01", f"{last:04d}-12-31", offset_hours)


def filter_period(
    readings: DataFrame, year: int | None = None, month: int | None = None, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Readings of one local year, one month of one year, or one month of every year."""
    d = cal.local_date("zeit", offset_hours)
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.year(d) == year)
    if month is not None:
        cond = cond & (F.month(d) == month)
    return readings.where(cond)


def select_series(
    readings: DataFrame, parameters: list[str] | None = None, stations: list[int] | None = None
) -> DataFrame:
    """Readings of the chosen parameters (any case) and stations; None keeps all."""
    cond = F.lit(True)
    if parameters is not None:
        cond = cond & F.col("parameter").isin([p.strip().lower() for p in parameters])
    if stations is not None:
        cond = cond & F.col("station_id").isin(list(stations))
    return readings.where(cond)
