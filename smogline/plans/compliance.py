"""Limit-compliance jobs: per-basis tables, summaries, reports, network views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.operators import compliance as co
from smogline.operators.filters import filter_years
from smogline.plans.common import conform, network_readings, pollutants, stored_readings
from smogline.sources.tables import load

ANNUAL = (
    "station_id bigint, parameter string, limit_name string, year int, mean double, n bigint, "
    "margin double, breached boolean"
)
COUNTED = (
    "station_id bigint, parameter string, limit_name string, year int, n_above bigint, "
    "n_not_above bigint, n_missing bigint, pct_above double, breached boolean"
)
ANNUAL_SUMMARY = (
    "station_id bigint, parameter string, limit_name string, first_year int, last_year int, "
    "years_breached bigint"
)
DAILY_SUMMARY = (
    "station_id bigint, parameter string, limit_name string, first_year int, last_year int, "
    "year_span int, years_breached bigint, worst_year int, worst_n bigint"
)
HOURLY_SUMMARY = (
    "station_id bigint, parameter string, limit_name string, hours_above bigint, years_breached bigint, "
    "years_listed bigint"
)
REPORT = (
    "station_id bigint, parameter string, limit_name string, basis string, year int, threshold double, "
    "allowed int, mean double, n bigint, n_above bigint, n_not_above bigint, n_missing bigint, "
    "pct_above double, breached boolean"
)
MATRIX = (
    "parameter string, limit_name string, year int, stations_evaluated bigint, stations_breached bigint, "
    "share_breached double"
)
RANKING = "parameter string, limit_name string, rank int, station_id bigint, year int, n_above bigint"


def _annual(spark, base):
    return co.annual_exceedances(network_readings(spark, base), pollutants(spark, base))


def _daily(spark, base):
    return co.daily_exceedances(network_readings(spark, base), pollutants(spark, base))


def _hourly(spark, base):
    return co.hourly_exceedances(network_readings(spark, base), pollutants(spark, base))


def annual_exceedances(spark: SparkSession, base: str) -> DataFrame:
    """Annual-mean compliance per station and covered year."""
    return conform(_annual(spark, base), ANNUAL)


def daily_exceedances(spark: SparkSession, base: str) -> DataFrame:
    """Daily-mean compliance per station and year."""
    return conform(_daily(spark, base), COUNTED)


def hourly_exceedances(spark: SparkSession, base: str) -> DataFrame:
    """Hourly-value compliance per station and year."""
    return conform(_hourly(spark, base), COUNTED)


def annual_summary(spark: SparkSession, base: str) -> DataFrame:
    """Covered-year span and years in breach per station and annual limit."""
    return conform(co.annual_summary(_annual(spark, base)), ANNUAL_SUMMARY)


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Year span, years in breach and worst year per station and daily limit."""
    return conform(co.daily_summary(_daily(spark, base)), DAILY_SUMMARY)


def hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Hours above and years in breach per station and hourly limit."""
    return conform(co.hourly_summary(_hourly(spark, base)), HOURLY_SUMMARY)


def compliance_report(spark: SparkSession, base: str) -> DataFrame:
    """Every limit of every parameter on its own basis, per station and year."""
    return conform(co.compliance_report(network_readings(spark, base), pollutants(spark, base)), REPORT)


def store_compliance_report(spark: SparkSession, base: str) -> DataFrame:
    """The compliance report on the stored table's four parameters."""
    return conform(co.compliance_report(stored_readings(spark, base), pollutants(spark, base)), REPORT)


def network_compliance_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Per limit and year: stations evaluated and stations in breach."""
    report = co.compliance_report(network_readings(spark, base), pollutants(spark, base))
    return conform(co.network_compliance_matrix(report), MATRIX)


def station_breach_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 station-years per daily or hourly limit by exceedances."""
    report = co.compliance_report(network_readings(spark, base), pollutants(spark, base))
    return conform(co.station_breach_ranking(report.where(F.col("basis") != "year")), RANKING)


DATA_CAPTURE = (
    "station_id bigint, parameter string, year int, hours_with_value bigint, hours_in_year int, capture_pct double"
)
EPISODES = (
    "station_id bigint, parameter string, limit_name string, first_date date, last_date date, n_days bigint, "
    "max_mean double"
)


def data_capture(spark: SparkSession, base: str) -> DataFrame:
    """Share of each local year's hours with a valid value, per series."""
    return conform(co.data_capture(network_readings(spark, base)), DATA_CAPTURE)


def exceedance_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive days above each daily limit, per station."""
    return conform(co.exceedance_episodes(network_readings(spark, base), pollutants(spark, base)), EPISODES)


EPISODE_SUMMARY = (
    "station_id bigint, parameter string, limit_name string, year int, n_episodes bigint, longest_days bigint, "
    "days_in_episodes bigint"
)
ZONE_COMPLIANCE = (
    "zone string, parameter string, limit_name string, year int, stations_evaluated bigint, "
    "stations_breached bigint, share_breached double"
)


def episode_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number and longest run of days above each daily limit per station and year."""
    episodes = co.exceedance_episodes(network_readings(spark, base), pollutants(spark, base))
    return conform(co.episode_summary(episodes), EPISODE_SUMMARY)


def zone_compliance(spark: SparkSession, base: str) -> DataFrame:
    """Compliance per station zone (urban, traffic, ...), limit and year."""
    report = co.compliance_report(network_readings(spark, base), pollutants(spark, base))
    return conform(co.zone_compliance(report, load(spark, base, "stations")), ZONE_COMPLIANCE)


REPORTABLE = (
    "station_id bigint, parameter string, year int, mean double, n bigint, n_months int, covered boolean, "
    "capture_pct double, reportable boolean"
)


def compliance_for_period(
    spark: SparkSession, base: str, first: str = "2016-07-01", last: str = "2020-06-30"
) -> DataFrame:
    """The compliance report for a range of local dates; coverage is judged on whole years."""
    years = filter_years(network_readings(spark, base), int(first[:4]), int(last[:4]))
    return conform(co.compliance_report(years, pollutants(spark, base), period=(first, last)), REPORT)


def annual_means_reportable(spark: SparkSession, base: str) -> DataFrame:
    """Annual means, and whether enough of the year was measured to report them."""
    return conform(co.reportable_means(network_readings(spark, base)), REPORTABLE)
