"""Reshaping and lookups: pivots, calendar attributes, slices, newest rows.

None of these collects data to the driver except :func:`drop_empty_columns`,
which fetches the single row of per-column counts it needs to choose the
output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators.buckets import by_series_year
from smogline.sources.readings import mask_invalid
from smogline.sources.tables import STORE_PARAMETERS, nan_to_null


def pivot_daily_means(readings: DataFrame, parameters: list[str], offset_hours: int = cal.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """One row per station and local date; one column per parameter holding
    the mean of its non-missing readings that day.

    With the parameter list given, the pivot is one aggregation of
    conditional means, with no extra pass to discover the values.
    """
    sent = by_series_year(readings, offset_hours, series=["station_id"])
    days = sent.groupBy("station_id", "year", "date").pivot("parameter", parameters).agg(F.avg("value"))
    return days.select("station_id", "date", *[F.col(f"`{p}`") for p in parameters])


def calendar_columns(zeit: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Local calendar attributes of every distinct instant in ``zeit``."""
    d = cal.local_date("zeit", offset_hours)
    base = zeit.select("zeit").distinct().withColumn("date", d)
    return base.select(
        "zeit",
        "date",
        cal.iso_week("date").alias("iso_week"),
        cal.iso_year("date").alias("iso_year"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        cal.local_hour("zeit", offset_hours).alias("hour"),
        cal.week_anchor("date").alias("week_anchor"),
        cal.month_anchor("date").alias("month_anchor"),
        cal.year_anchor("date").alias("year_anchor"),
        cal.month_label(F.month("date")).alias("month_label"),
    )


def series_slice(
    readings: DataFrame,
    parameters: list[str],
    first_date: str,
    last_date: str,
    offset_hours: int = cal.DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """Readings of the chosen parameters between two local dates, both included."""
    wanted = [p.strip().lower() for p in parameters]
    d = cal.local_date("zeit", offset_hours)
    return readings.where(
        F.col("parameter").isin(wanted) & d.between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    ).select("station_id", "parameter", "zeit", "value")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove the columns that hold no value at all (NULL or NaN everywhere)."""
    def filled(c: str, dtype: str) -> F.Column:
        col = F.col(c)
        if dtype in ("double", "float"):
            col = F.when(~F.isnan(col), col)
        return F.count(col).alias(c)

    counts = df.agg(*[filled(c, t) for c, t in df.dtypes]).first()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*keep)


def _newest_rows(measurements: DataFrame) -> DataFrame:
    """Each station's row with the latest ``zeit``; among several rows of that
    hour, the greatest by pm10, pm2_5, o3, nox with missing values lowest."""
    values = [nan_to_null(p).alias(p) for p in STORE_PARAMETERS]
    rows = measurements.select("station", "zeit", *values)
    order = F.struct("zeit", *STORE_PARAMETERS)
    newest = rows.groupBy("station").agg(F.max_by(F.struct("zeit", *STORE_PARAMETERS), order).alias("r"))
    return newest.select("station", "r.*")


def latest_readings(measurements: DataFrame, pollutants: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Newest stored hour per station with every parameter's value, masked for
    invalid periods; a missing newest value stays missing."""
    newest = _newest_rows(measurements)
    long = newest.unpivot(["station", "zeit"], list(STORE_PARAMETERS), "parameter", "value")
    masked = mask_invalid(long, pollutants, offset_hours)
    return masked.groupBy("station", "zeit").pivot("parameter", list(STORE_PARAMETERS)).agg(F.max("value"))


def shortest_decimal(v: F.Column) -> F.Column:
    """A double as its shortest round-trip decimal in positional notation,
    with at least one digit after the point (40.0, 0.05, -1.5).

    The text of a double is that already, but for very small and large values,
    which have an exponent; their digits are moved to its place.
    """
    text = v.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(text, "E.*$|[-.]", ""), "(?<=.)0+$", "")
    exponent = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, exponent + 1, "0")
    rest = F.substring(digits, exponent + 2, F.lit(20))
    large = F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    moved = F.concat(sign, F.when(exponent < 0, small).otherwise(large))
    return F.when(v.isNotNull() & ~F.isnan(v), F.when(exponent.isNull(), text).otherwise(moved))


def record_to_fields(measurements: DataFrame) -> DataFrame:
    """Newest stored row of each station as (field, text value) pairs.

    Numbers print as the shortest decimal that reads back as the same double,
    with at least one digit after the point.
    """
    newest = _newest_rows(measurements)
    ts_text = F.date_format(cal.wall_time("zeit", 0), "yyyy-MM-dd HH:mm:ss")
    pairs = F.array(
        F.struct(F.lit("station").alias("field"), F.col("station").cast("string").alias("value")),
        F.struct(F.lit("zeit").alias("field"), ts_text.alias("value")),
        *[F.struct(F.lit(p).alias("field"), shortest_decimal(F.col(p)).alias("value")) for p in STORE_PARAMETERS],
    )
    return newest.select("station", F.inline(pairs))
