"""Compliance with legal limits: annual means, daily means, hourly values.

An exceedance is always strictly above the threshold.  Readings are
aggregated first (per hour, day or year of a series) and only then joined to
the broadcast limits table, so the join sees one row per series-period.
Days or hours with only missing values count as "not above" and are also
reported as ``n_missing``, so a caller can correct the share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.functions.stats import exact_sum, mean_above, mean_margin, pct_share
from smogline.operators.buckets import by_series_year
from smogline.sources.catalog import broadcast_checked, limits_catalog, limits_on

_COUNT_COLUMNS = ["n_above", "n_not_above", "n_missing", "pct_above", "breached"]


def _limits(pollutants: DataFrame, basis: str) -> DataFrame:
    return broadcast_checked(limits_on(pollutants, basis))


def _for_limited(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings of parameters that have a limit on this basis (broadcast semi join)."""
    params = limits.select("parameter").distinct()
    return readings.join(F.broadcast(params), "parameter", "left_semi")


def annual_exceedances(
    readings: DataFrame, pollutants: DataFrame, min_months: int = 9, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Covered station-years per annual limit: mean and count of the hourly
    values, margin over the threshold and the breach flag.

    The mean weights every hour equally, never a mean of daily means.  A year
    is covered with at least ``min_months`` months holding a value; the
    allowance of annual limits is ignored.
    """
    limits = _limits(pollutants, "year")
    rows = _for_limited(readings, limits)
    d = cal.local_date("zeit", offset_hours)
    bit = F.when(F.col("value").isNotNull(), cal.month_bit(d)).otherwise(F.lit(0))
    per_year = rows.groupBy("station_id", "parameter", F.year(d).alias("year")).agg(
        F.avg("value").alias("mean"),
        F.count("value").alias("n"),
        exact_sum().alias("_sum_u"),
        F.bit_count(F.bit_or(bit)).alias("n_months"),
    )
    covered = per_year.where(F.col("n_months") >= min_months)
    out = covered.join(limits, "parameter").withColumn("margin", mean_margin("mean", "_sum_u", "n", "threshold"))
    return out.select(
        "station_id", "parameter", "limit_name", "year", "mean", "n", "margin",
        (F.col("margin") > 0).alias("breached"), "threshold", "allowed",
    )


def _counts(grouped_above: F.Column, grouped_missing: F.Column) -> list[F.Column]:
    return [
        F.count_if(grouped_above).alias("n_above"),
        F.count(F.lit(1)).alias("_total"),
        F.count_if(grouped_missing).alias("n_missing"),
    ]


def _finish_counts(df: DataFrame) -> DataFrame:
    breached = F.when(F.col("allowed").isNotNull(), F.col("n_above") > F.col("allowed"))
    return (
        df.withColumn("n_not_above", F.col("_total") - F.col("n_above"))
        .withColumn("pct_above", pct_share("n_above", "_total"))
        .withColumn("breached", breached)
    )


def daily_means(readings: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """One mean per station, parameter and local date with a reading; NULL
    when all of the day's readings are missing.  ``year`` is the date's;
    ``_sum_u`` and ``_n`` carry the exact sum (in millionths) and count for
    threshold tests."""
    return by_series_year(readings, offset_hours).groupBy("station_id", "parameter", "year", "date").agg(
        F.avg("value").alias("mean"), exact_sum().alias("_sum_u"), F.count("value").alias("_n")
    )


def daily_exceedances(
    readings: DataFrame, pollutants: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Days above, not above and missing per station, daily limit and year.

    No coverage test: every year with a day is listed.  ``breached`` is NULL
    when the limit has no allowance.
    """
    limits = _limits(pollutants, "day")
    days = daily_means(_for_limited(readings, limits), offset_hours)
    joined = days.join(limits, "parameter")
    agg = joined.groupBy("station_id", "parameter", "limit_name", "year", "threshold", "allowed").agg(
        *_counts(mean_above("mean", "_sum_u", "_n", "threshold"), F.col("mean").isNull())
    )
    return _finish_counts(agg).select(
        "station_id", "parameter", "limit_name", "year", *_COUNT_COLUMNS, "_total", "threshold", "allowed"
    )


def hourly_exceedances(
    readings: DataFrame, pollutants: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Hours above, not above and missing per station, hourly limit and year.

    Every year with readings is listed, missing readings included.
    """
    limits = _limits(pollutants, "hour")
    rows = _for_limited(readings, limits).join(limits, "parameter")
    agg = rows.groupBy(
        "station_id", "parameter", "limit_name",
        F.year(cal.local_date("zeit", offset_hours)).alias("year"), "threshold", "allowed",
    ).agg(*_counts(F.col("value") > F.col("threshold"), F.col("value").isNull()))
    return _finish_counts(agg).select(
        "station_id", "parameter", "limit_name", "year", *_COUNT_COLUMNS, "_total", "threshold", "allowed"
    )


def annual_summary(annual: DataFrame) -> DataFrame:
    """Covered-year span and years in breach per station and annual limit."""
    return annual.groupBy("station_id", "parameter", "limit_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if(F.col("breached")).alias("years_breached"),
    )


def daily_summary(daily: DataFrame) -> DataFrame:
    """Year span, years in breach and the worst year (earliest on a tie)."""
    worst = F.min_by(F.struct("year", "n_above"), F.struct(-F.col("n_above"), F.col("year")))
    agg = daily.groupBy("station_id", "parameter", "limit_name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if(F.col("breached")).alias("years_breached"),
        worst.alias("_w"),
    )
    return agg.select(
        "station_id", "parameter", "limit_name", "first_year", "last_year",
        (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("year_span"),
        "years_breached",
        F.col("_w.year").alias("worst_year"),
        F.col("_w.n_above").alias("worst_n"),
    )


def hourly_summary(hourly: DataFrame) -> DataFrame:
    """Total hours above, years in breach and years listed per station and limit."""
    return hourly.groupBy("station_id", "parameter", "limit_name").agg(
        F.sum("n_above").cast("long").alias("hours_above"),
        F.count_if(F.col("breached")).alias("years_breached"),
        F.count(F.lit(1)).alias("years_listed"),
    )


def compliance_report(
    readings: DataFrame,
    pollutants: DataFrame,
    min_months: int = 9,
    offset_hours: int = cal.DEFAULT_OFFSET_HOURS,
    period: tuple[str, str] | None = None,
) -> DataFrame:
    """Every limit of every parameter on its own basis, one table.

    ``mean`` is set for annual rows only; ``n`` counts hours with a value
    (annual), days (daily) or readings (hourly).  The readings are aggregated
    once, per station, parameter and day; all limits are judged on that table.
    A day counts its hours above each of its parameter's hourly thresholds.

    With ``period``, the first and last local date, only its days count, but
    whether a year is covered is still judged on all readings given.
    """
    limits = limits_catalog(pollutants).where(F.col("basis").isNotNull()).drop("legend")
    hourly_limits = limits.where(F.col("basis") == "hour").groupBy("parameter").agg(
        F.array_sort(F.collect_set("threshold")).alias("_hourly")
    )
    most = hourly_limits.agg(F.max(F.size("_hourly"))).first()[0] or 0
    thresholds = broadcast_checked(hourly_limits)
    limits = broadcast_checked(limits.join(thresholds, "parameter", "left"))
    sent = by_series_year(_for_limited(readings, limits), offset_hours)
    days = sent.join(thresholds, "parameter", "left").groupBy("station_id", "parameter", "year", "date").agg(
        F.avg("value").alias("_mean"), F.sum("value").alias("_sum"), exact_sum().alias("_sum_u"),
        F.count("value").alias("_n"), F.count(F.lit(1)).alias("_readings"),
        *[F.count_if(F.col("value") > F.get("_hourly", F.lit(i))).alias(f"_above_{i}") for i in range(most)],
    )
    hourly, has_value = F.col("basis") == "hour", F.col("_n") > 0
    day_above = F.coalesce(mean_above("_mean", "_sum_u", "_n", "threshold"), F.lit(False)).cast("int")
    above_each = F.array(*[F.col(f"_above_{i}") for i in range(most)]).cast("array<bigint>")
    place = F.array_position("_hourly", F.col("threshold")).cast("int") - 1
    hours_above = F.coalesce(F.get(above_each, place), F.lit(0))
    # Worked out anew, the year has the few rows of years shuffled to tasks that hold no table of days.
    judged = days.join(limits, "parameter").select(
        "station_id", "parameter", "limit_name", "basis", F.year("date").alias("year"), "threshold", "allowed",
        (F.lit(True) if period is None else F.col("date").between(*(F.lit(d).cast("date") for d in period))).alias("_chosen"),
        F.when(has_value, cal.month_bit("date")).otherwise(0).alias("_month"),
        "_sum", "_n", F.when(has_value, F.col("_sum_u")).otherwise(0).alias("_sum_u"),
        F.when(hourly, F.col("_readings")).otherwise(1).alias("_total"),
        F.when(hourly, hours_above).otherwise(day_above).alias("_above"),
        F.when(hourly, F.col("_readings") - F.col("_n")).otherwise((~has_value).cast("int")).alias("_missing"),
    )

    def chosen(name: str) -> F.Column:
        return F.when(F.col("_chosen"), F.col(name))

    years = judged.groupBy("station_id", "parameter", "limit_name", "basis", "year", "threshold", "allowed").agg(
        F.bit_count(F.bit_or("_month")).alias("_months"),
        F.sum(chosen("_sum")).alias("_sum"),
        F.sum(chosen("_n")).alias("_n"),
        F.when(F.count(chosen("_sum_u")) == F.count_if("_chosen"), F.try_sum(chosen("_sum_u"))).alias("_sum_u"),
        *[F.sum(chosen(f"_{c}")).alias(c) for c in ("total", "above", "missing")],
    )
    annual = F.col("basis") == "year"
    mean = F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
    years = years.where((F.col("total") > 0) & (~annual | (F.col("_n") > 0) & (F.col("_months") >= min_months)))
    over = F.when(annual, mean_margin(mean, "_sum_u", "_n", "threshold") > 0).otherwise(F.col("above") > F.col("allowed"))
    return years.select(
        "station_id", "parameter", "limit_name", "basis", "year", "threshold", "allowed",
        F.when(annual, mean).alias("mean"),
        F.when(annual, F.col("_n")).otherwise(F.col("total")).alias("n"),
        F.when(~annual, F.col("above")).alias("n_above"),
        F.when(~annual, F.col("total") - F.col("above")).alias("n_not_above"),
        F.when(~annual, F.col("missing")).alias("n_missing"),
        F.when(~annual, pct_share("above", "total")).alias("pct_above"),
        over.alias("breached"),
    )


def reportable_means(
    readings: DataFrame, min_months: int = 9, min_capture: int = 90, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Annual means with two validity tests: months with a value, and the share of the year's hours with one.

    Hours are bits of their day's mask, so several values in one hour count
    once; the share is that of the whole calendar year.
    """
    hour = F.call_function("shiftleft", F.lit(1), cal.local_hour("zeit", offset_hours))
    days = by_series_year(readings.where(F.col("value").isNotNull()), offset_hours).groupBy(
        "station_id", "parameter", "year", "date"
    ).agg(F.sum("value").alias("sum"), F.count("value").alias("n"), F.bit_count(F.bit_or(hour)).alias("hours"))
    years = days.groupBy("station_id", "parameter", "year").agg(
        (F.sum("sum") / F.sum("n")).alias("mean"), F.sum("n").alias("n"), F.sum("hours").alias("hours"),
        F.bit_count(F.bit_or(cal.month_bit("date"))).alias("n_months"),
    )
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    in_year = F.datediff(F.add_months(first, 12), first) * 24
    return years.select(
        "station_id", "parameter", "year", "mean", "n", "n_months",
        (F.col("n_months") >= min_months).alias("covered"),
        pct_share("hours", in_year).alias("capture_pct"),
        (100 * F.col("hours") >= min_capture * in_year).alias("reportable"),
    )


def network_compliance_matrix(report: DataFrame) -> DataFrame:
    """Per limit and year: stations evaluated, stations in breach and the share."""
    agg = report.groupBy("parameter", "limit_name", "year").agg(
        F.count(F.lit(1)).alias("stations_evaluated"),
        F.count_if(F.col("breached")).alias("stations_breached"),
    )
    return agg.withColumn("share_breached", pct_share("stations_breached", "stations_evaluated"))


def station_breach_ranking(counted: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` station-years per limit by number of exceedances.

    Order: n_above descending, then station and year ascending.  Spark plans
    the rank filter as a partial group limit before the shuffle, so each task
    sends at most ``k`` rows per limit.
    """
    order = Window.partitionBy("parameter", "limit_name").orderBy(
        F.col("n_above").desc(), F.col("station_id").asc(), F.col("year").asc()
    )
    ranked = counted.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "parameter", "limit_name", F.col("rank").cast("int").alias("rank"), "station_id", "year", "n_above"
    )


def data_capture(readings: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Share of a local year's hours that hold a value, per station and parameter.

    An hour counts once even when it holds several distinct values.  The
    year's length is that of the calendar year (8,760 or 8,784 hours).
    """
    hours = (
        readings.where(F.col("value").isNotNull())
        .select("station_id", "parameter", "zeit")
        .distinct()
        .groupBy("station_id", "parameter", F.year(cal.local_date("zeit", offset_hours)).alias("year"))
        .agg(F.count(F.lit(1)).alias("hours_with_value"))
    )
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    in_year = (F.datediff(F.add_months(first, 12), first) * 24).cast("int")
    return hours.select(
        "station_id", "parameter", "year", "hours_with_value", in_year.alias("hours_in_year"),
        pct_share("hours_with_value", in_year).alias("capture_pct"),
    )


def exceedance_episodes(
    readings: DataFrame, pollutants: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Runs of consecutive local dates whose daily mean is above a daily limit.

    Gaps and islands: among the days above, ``date - row_number`` is constant
    within a run.  The window covers one series and limit, bounded by the days
    of the record.
    """
    limits = _limits(pollutants, "day")
    days = daily_means(_for_limited(readings, limits), offset_hours).join(limits, "parameter")
    above = days.where(mean_above("mean", "_sum_u", "_n", "threshold"))
    order = Window.partitionBy("station_id", "parameter", "limit_name").orderBy("date")
    islands = above.withColumn("_run", F.date_sub("date", F.row_number().over(order).cast("int")))
    return islands.groupBy("station_id", "parameter", "limit_name", "_run").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.max("mean").alias("max_mean"),
    ).drop("_run")


def episode_summary(episodes: DataFrame) -> DataFrame:
    """Per station, daily limit and local year of an episode's first day: the
    number of episodes, the longest one and the days they cover."""
    return episodes.groupBy(
        "station_id", "parameter", "limit_name", F.year("first_date").alias("year")
    ).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.max("n_days").alias("longest_days"),
        F.sum("n_days").cast("long").alias("days_in_episodes"),
    )


def zone_compliance(report: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station zone, limit and year: stations evaluated and in breach.

    Zones are compared trimmed and lower-cased; stations missing from the
    catalogue fall under an unknown (NULL) zone.
    """
    zones = broadcast_checked(stations.select("station_id", F.lower(F.trim("zone")).alias("zone")))
    agg = report.join(zones, "station_id", "left").groupBy("zone", "parameter", "limit_name", "year").agg(
        F.count(F.lit(1)).alias("stations_evaluated"),
        F.count_if(F.col("breached")).alias("stations_breached"),
    )
    return agg.withColumn("share_breached", pct_share("stations_breached", "stations_evaluated"))
