"""Occasion jobs: windows, hourly and daily readings around recurring dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.operators import events as ev
from smogline.plans.common import conform, network_readings, pollutants
from smogline.sources.tables import load

EVENT_WINDOWS = "event_name string, event_year int, date date, offset_days int"
EVENT_HOURLY = (
    "station_id bigint, parameter string, event_name string, event_year int, zeit timestamp, "
    "norm_time timestamp_ntz, offset_hours int, value double"
)
EVENT_DAILY = (
    "station_id bigint, parameter string, event_name string, event_year int, date date, norm_date date, "
    "offset_days int, mean double, daily_limit double, above boolean"
)
EVENT_YEAR_SUMMARY = (
    "station_id bigint, parameter string, event_name string, event_year int, n_days bigint, "
    "mean_of_days double, max_day double, days_above bigint"
)

EVENT_EXPOSURE = (
    "station_id bigint, parameter string, event_name string, event_year int, peak double, peak_offset_hours int, "
    "hours_above bigint, longest_run bigint, area_above double"
)


def _windows(spark: SparkSession, base: str) -> DataFrame:
    return ev.windows_for(load(spark, base, "observations"), load(spark, base, "occasions"))


def event_windows(spark: SparkSession, base: str) -> DataFrame:
    """Dates compared around each occasion in every year of the observations."""
    return conform(_windows(spark, base), EVENT_WINDOWS)


def event_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly readings around each occasion on a shared year-2000 axis."""
    return conform(ev.event_hourly(network_readings(spark, base), _windows(spark, base)), EVENT_HOURLY)


def _event_daily(spark: SparkSession, base: str) -> DataFrame:
    return ev.event_daily(network_readings(spark, base), _windows(spark, base), pollutants(spark, base))


def event_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily means around each occasion, compared with the daily limit."""
    return conform(_event_daily(spark, base), EVENT_DAILY)


def event_year_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per occasion year: mean of days, worst day and days above the limit."""
    return conform(ev.event_year_summary(_event_daily(spark, base)), EVENT_YEAR_SUMMARY)


def event_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per occasion year: peak, hours above the daily limit and the area above it."""
    hourly = ev.event_hourly(network_readings(spark, base), _windows(spark, base))
    return conform(ev.event_exposure(hourly, pollutants(spark, base)), EVENT_EXPOSURE)
