"""Calendar column expressions for hourly readings.

A monitoring network keeps its calendar in local standard time: a fixed offset
from UTC all year, with no daylight saving.  Every expression here works on the
instant's epoch microseconds, so the results do not depend on the Spark
session time zone, and every one is a built-in Spark expression that stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The network's standard-time offset from UTC, in hours.
DEFAULT_OFFSET_HOURS = 1

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

#: German month abbreviations used as chart labels, January to December.
MONTH_LABELS = ["Jan", "Feb", "Mrz", "Apr", "Mai", "Jun", "Jul", "Aug", "Sep", "Okt", "Nov", "Dez"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts: str | Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Epoch microseconds of the local wall time of an instant."""
    return F.unix_micros(_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)


def local_date(ts: str | Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Local calendar date of an instant."""
    days = F.floor(local_micros(ts, offset_hours) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: str | Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Local hour of day, 0-23."""
    hours = F.floor(local_micros(ts, offset_hours) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def wall_time(ts: str | Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Local wall time of an instant as a zone-less timestamp."""
    of_day = F.pmod(local_micros(ts, offset_hours), F.lit(_MICROS_PER_DAY))
    return F.timestamp_add("MICROSECOND", of_day, local_date(ts, offset_hours).cast("timestamp_ntz"))


def wall_hour(ts: str | Column, offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Local wall time truncated to the hour, as a zone-less timestamp."""
    return F.timestamp_add(
        "HOUR", local_hour(ts, offset_hours), local_date(ts, offset_hours).cast("timestamp_ntz")
    )


def hour_floor(ts: str | Column) -> Column:
    """An instant truncated to the start of its hour, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(diff / F.lit(_MICROS_PER_HOUR)).cast("long")


def week_anchor(d: str | Column) -> Column:
    """Wednesday of the Monday-to-Sunday week of a date."""
    # weekday(): Monday = 0 ... Sunday = 6
    return F.date_add(_col(d), F.lit(2) - F.weekday(_col(d)))


def month_anchor(d: str | Column) -> Column:
    """The 15th of the date's month."""
    return F.date_add(F.trunc(_col(d), "MM"), 14)


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "MM")


def year_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "YEAR")


def year_anchor(d: str | Column) -> Column:
    """1 January plus 181 days: 1 July, or 30 June in a leap year."""
    return F.date_add(F.trunc(_col(d), "YEAR"), 181)


def iso_week(d: str | Column) -> Column:
    return F.weekofyear(_col(d))


def iso_year(d: str | Column) -> Column:
    """Week-based year of ISO 8601: the year of the week's Thursday."""
    return F.year(F.date_add(_col(d), F.lit(3) - F.weekday(_col(d))))


def month_bit(d: str | Column) -> Column:
    """2^(month - 1): OR-ing these bits over a group and counting the set bits
    gives the number of distinct months with no distinct aggregation."""
    return F.pow(F.lit(2), F.month(_col(d)) - 1).cast("int")


def month_label(month: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), _col(month))


def anchor_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date year-month-day, or NULL where it does not exist (29 February)."""
    first = F.make_date(_col(year), _col(month), F.lit(1))
    candidate = F.date_add(first, _col(day) - 1)
    return F.when(F.month(candidate) == _col(month), candidate)


def with_local_calendar(df, ts: str = "zeit", offset_hours: int = DEFAULT_OFFSET_HOURS):
    """Add ``date``, ``year``, ``month`` and ``hour`` in local time."""
    d = local_date(ts, offset_hours)
    return (
        df.withColumn("date", d)
        .withColumn("year", F.year("date"))
        .withColumn("month", F.month("date"))
        .withColumn("hour", local_hour(ts, offset_hours))
    )
