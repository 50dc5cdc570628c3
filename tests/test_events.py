"""Recurring occasion windows and the shared year axis."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from smogline.operators import events as ev

from .helpers import local, pollutants, readings


def _occasions(spark, rows):
    return spark.createDataFrame(rows, "event_name string, month int, day int, window_days int, comment string")


def test_window_lengths(spark):
    occ = _occasions(spark, [(f"w{n}", 8, 1, n, None) for n in (1, 2, 3, 4, 21)])
    out = ev.event_windows(occ, F.lit(2020), F.lit(2020)).groupBy("event_name").count().collect()
    assert {r.event_name: r["count"] for r in out} == {"w1": 3, "w2": 1, "w3": 3, "w4": 3, "w21": 21}


def test_leap_day_only_in_leap_years(spark):
    occ = _occasions(spark, [("leap", 2, 29, 1, None)])
    years = {r.event_year for r in ev.event_windows(occ, F.lit(2019), F.lit(2021)).collect()}
    assert years == {2020}


def test_new_year_window_keeps_its_event_year(spark):
    occ = _occasions(spark, [("new_year", 1, 1, 21, None)])
    windows = ev.event_windows(occ, F.lit(2021), F.lit(2021))
    dates = sorted(r.date for r in windows.collect())
    assert (dates[0], dates[-1]) == (dt.date(2020, 12, 22), dt.date(2021, 1, 11))
    rows = [(1, "p", local(2020, 12, 31, 23), 7.0)]
    out = ev.event_hourly(readings(spark, rows), windows).collect()
    assert [(r.event_year, r.norm_time, r.offset_hours) for r in out] == [(2021, dt.datetime(1999, 12, 31, 23), -1)]


def test_event_daily_compares_with_the_daily_limit(spark):
    occ = _occasions(spark, [("national_day", 8, 1, 3, None)])
    windows = ev.event_windows(occ, F.lit(2019), F.lit(2019))
    cat = pollutants(spark, [("p", "d1", "datum", 3, 50.0), ("p", "d2", "datum", 3, 40.0)])
    rows = [(1, "p", local(2019, 8, 1, 12), 45.0), (1, "p", local(2019, 8, 2, 12), None), (1, "q", local(2019, 8, 1, 1), 1.0)]
    daily = ev.event_daily(readings(spark, rows), windows, cat)
    got = {(r.parameter, r.date): (r.norm_date, r.mean, r.daily_limit, r.above) for r in daily.collect()}
    assert got[("p", dt.date(2019, 8, 1))] == (dt.date(2000, 8, 1), 45.0, 40.0, True)
    assert got[("p", dt.date(2019, 8, 2))] == (dt.date(2000, 8, 2), None, 40.0, None)
    assert got[("q", dt.date(2019, 8, 1))][2:] == (None, None)
    summary = {r.parameter: r for r in ev.event_year_summary(daily).collect()}
    assert (summary["p"].n_days, summary["p"].days_above) == (1, 1)
    assert summary["q"].days_above is None


def test_exposure_runs_end_at_missing_hours(spark):
    cat = pollutants(spark, [("p", "daily", "datum", 3, 50.0)])
    schema = "station_id bigint, parameter string, event_name string, event_year int, offset_hours int, value double"
    rows = [(1, "p", "fair", 2020, h, v) for h, v in enumerate([40.0, 60.0, 70.0, None, 55.0])]
    rows += [(2, "p", "fair", 2020, 0, 30.0), (2, "p", "fair", 2020, 0, 50.0), (2, "p", "fair", 2020, 3, 40.0)]
    out = {r.station_id: r for r in ev.event_exposure(spark.createDataFrame(rows, schema), cat).collect()}
    assert out[1][4:] == (70.0, 2, 3, 2, 35.0)
    assert out[2][4:] == (40.0, 0, 0, 0, 0.0)
