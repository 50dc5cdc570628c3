"""Recurring occasions compared across years (fireworks, fairs, holidays).

For each occasion and year Y the window is the anchor date Y-month-day plus
or minus a half-width h, where h is 1 for a window of at most one day and
``(window_days - 1) // 2`` otherwise.  A window keeps the anchor's year as its
event year even where it reaches into the previous calendar year.

The range condition "date within h days of the anchor" is turned into an
equi-join: the windows table lists every (occasion, year, date) explicitly,
so readings join it on the date with a hash join instead of a nested loop.
That table has at most occasions x years x window length rows; no hint is
given, so the planner broadcasts it behind its size threshold and falls back
to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.functions.stats import exact_sum, mean_above
from smogline.sources.catalog import broadcast_checked, daily_limit

#: All years are rebased onto this leap year, so 29 February has a place.
AXIS_YEAR = 2000


def half_width(window_days: F.Column) -> F.Column:
    return F.when(window_days <= 1, F.lit(1)).otherwise(F.floor((window_days - 1) / 2).cast("int"))


def event_windows(occasions: DataFrame, first_year: F.Column, last_year: F.Column) -> DataFrame:
    """Window dates per occasion and event year.

    ``first_year`` and ``last_year`` are scalar columns (literals or scalar
    subqueries); every occasion gets its windows for each year in between.
    """
    per_year = occasions.select(
        "event_name", "month", "day", "window_days",
        F.explode(F.sequence(first_year, last_year)).alias("event_year"),
    )
    anchored = (
        per_year.withColumn("anchor", cal.anchor_date(F.col("event_year"), F.col("month"), F.col("day")))
        .where(F.col("anchor").isNotNull())
        .withColumn("_h", half_width(F.col("window_days")))
        .withColumn("anchor_axis", cal.anchor_date(F.lit(AXIS_YEAR), F.col("month"), F.col("day")))
    )
    dated = anchored.select(
        "event_name",
        "event_year",
        "anchor",
        "anchor_axis",
        F.explode(F.sequence(-F.col("_h"), F.col("_h"))).alias("offset_days"),
    )
    return dated.select(
        "event_name",
        F.col("event_year").cast("int").alias("event_year"),
        F.date_add("anchor", F.col("offset_days")).alias("date"),
        F.col("offset_days").cast("int").alias("offset_days"),
        "anchor",
        F.datediff("anchor", "anchor_axis").alias("shift_days"),
    )


def windows_for(rows: DataFrame, occasions: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Windows for every year from the earliest to the latest local year of
    the given timestamped rows (two scalar subqueries over ``zeit``)."""
    first = rows.select(F.year(cal.local_date(F.min("zeit"), offset_hours))).scalar()
    last = rows.select(F.year(cal.local_date(F.max("zeit"), offset_hours))).scalar()
    return event_windows(occasions, first, last)


def event_hourly(
    readings: DataFrame, windows: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Every reading (missing ones included) in each window containing its
    local date, shifted onto the shared year axis; overlaps repeat it."""
    d = cal.local_date("zeit", offset_hours)
    dates = windows.select("date").distinct()
    rows = readings.withColumn("date", d).join(dates, "date", "left_semi").join(windows, "date")
    wall = cal.wall_time("zeit", offset_hours)
    norm = F.timestamp_add("DAY", -F.col("shift_days"), wall)
    # hours from the anchor's local midnight, both taken as wall-clock micros
    since_anchor = cal.local_micros("zeit", offset_hours) - F.unix_date("anchor").cast("long") * F.lit(86_400_000_000)
    offset_hours_col = F.floor(since_anchor / F.lit(3_600_000_000))
    return rows.select(
        "station_id", "parameter", "event_name", "event_year", "zeit",
        norm.alias("norm_time"),
        offset_hours_col.cast("int").alias("offset_hours"),
        "value",
    )


def event_daily(
    readings: DataFrame,
    windows: DataFrame,
    pollutants: DataFrame,
    offset_hours: int = cal.DEFAULT_OFFSET_HOURS,
) -> DataFrame:
    """Daily means of each window date with a reading, on the shared axis,
    compared with the parameter's strictest daily limit.

    Readings are first cut to the window dates (semi join), then
    aggregated per day, and only the daily means are joined to the windows.
    """
    d = cal.local_date("zeit", offset_hours)
    dates = windows.select("date").distinct()
    in_windows = readings.withColumn("date", d).join(dates, "date", "left_semi")
    means = in_windows.groupBy("station_id", "parameter", "date").agg(
        F.avg("value").alias("mean"), exact_sum().alias("_sum_u"), F.count("value").alias("_n")
    )
    limit = broadcast_checked(daily_limit(pollutants))
    out = means.join(windows, "date").join(limit, "parameter", "left")
    return out.select(
        "station_id", "parameter", "event_name", "event_year", "date",
        F.date_sub("date", F.col("shift_days")).alias("norm_date"),
        "offset_days", "mean", "daily_limit",
        mean_above("mean", "_sum_u", "_n", "daily_limit").alias("above"),
    )


def event_year_summary(daily: DataFrame) -> DataFrame:
    """Per occasion year: days with a mean, mean of the daily means, worst day
    and days above the daily limit (NULL without a limit)."""
    agg = daily.groupBy("station_id", "parameter", "event_name", "event_year").agg(
        F.count("mean").alias("n_days"),
        F.avg("mean").alias("mean_of_days"),
        F.max("mean").alias("max_day"),
        F.count_if(F.col("above")).alias("_above"),
        F.max(F.col("daily_limit").isNotNull()).alias("_has_limit"),
    )
    return agg.select(
        "station_id", "parameter", "event_name", "event_year", "n_days", "mean_of_days", "max_day",
        F.when(F.col("_has_limit"), F.col("_above")).alias("days_above"),
    )


def event_exposure(hourly: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Per occasion year: the peak, and how long and how far hours were above the daily limit.

    Several values in one hour count as their mean; a missing hour ends a run.
    Among the hours above, ``offset_hours - row_number`` is constant in a run.
    """
    keys = ["station_id", "parameter", "event_name", "event_year"]
    hours = hourly.where(F.col("value").isNotNull()).groupBy(*keys, "offset_hours").agg(F.avg("value").alias("value"))
    hours = hours.join(broadcast_checked(daily_limit(pollutants)), "parameter")
    above = F.col("value") > F.col("daily_limit")
    order = Window.partitionBy(*keys, "above").orderBy("offset_hours")
    runs = hours.withColumn("above", above).withColumn("run", F.when(F.col("above"), F.col("offset_hours") - F.row_number().over(order)))
    runs = runs.groupBy(*keys, "above", "run").agg(
        F.max(F.struct("value", (-F.col("offset_hours")).alias("before"))).alias("peak"),
        F.count_if("above").alias("hours"),
        F.sum(F.when(F.col("above"), F.col("value") - F.col("daily_limit")).otherwise(0.0)).alias("area"),
    )
    found = runs.groupBy(*keys).agg(
        F.max("peak").alias("top"), F.sum("hours").alias("hours_above"), F.max("hours").alias("longest_run"), F.sum("area").alias("area_above")
    )
    return found.select(
        *keys, F.col("top.value").alias("peak"), (-F.col("top.before")).alias("peak_offset_hours"), "hours_above", "longest_run", "area_above"
    )
