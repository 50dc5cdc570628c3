"""Results worked out by hand for a few rows, independent of any SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from smogline.operators import compliance as co, reshape, validation

from .helpers import local, pollutants, readings, utc

D = dt.date


@pytest.fixture(scope="module")
def new_year(spark):
    """Three hours around New Year, in a week (Wednesday 30 December) that two years share."""
    return readings(
        spark,
        [
            (1, "p", local(2020, 12, 31, 0), 0.0),
            (1, "p", local(2020, 12, 31, 1), 100.0),
            (1, "p", local(2021, 1, 1, 0), 20.0),
            (1, "p", local(2021, 1, 1, 1), None),
        ],
    )


def test_pivot_daily_means(spark):
    rows = [
        (1, "p", local(2020, 5, 1, 0), 1.0), (1, "p", local(2020, 5, 1, 9), 3.0),
        (1, "q", local(2020, 5, 2, 0), 5.0), (1, "q", local(2020, 5, 2, 1), None),
    ]
    got = sorted(tuple(r) for r in reshape.pivot_daily_means(readings(spark, rows), ["p", "q"]).collect())
    assert got == [(1, D(2020, 5, 1), 2.0, None), (1, D(2020, 5, 2), None, 5.0)]


def test_summaries_and_matrix(spark):
    years = spark.createDataFrame(
        [(1, "p", "l", 2018, 5, True), (1, "p", "l", 2020, 2, False), (2, "p", "l", 2020, 9, True), (3, "p", "l", 2020, 0, None)],
        "station_id bigint, parameter string, limit_name string, year int, n_above bigint, breached boolean",
    )
    annual = {r.station_id: (r.first_year, r.last_year, r.years_breached) for r in co.annual_summary(years).collect()}
    assert annual == {1: (2018, 2020, 1), 2: (2020, 2020, 1), 3: (2020, 2020, 0)}
    hourly = {r.station_id: (r.hours_above, r.years_breached, r.years_listed) for r in co.hourly_summary(years).collect()}
    assert hourly == {1: (7, 1, 2), 2: (9, 1, 1), 3: (0, 0, 1)}
    matrix = {r.year: (r.stations_evaluated, r.stations_breached) for r in co.network_compliance_matrix(years).collect()}
    assert matrix == {2018: (1, 1), 2020: (3, 1)}


def test_report_counts_hours_above_each_hourly_limit(spark):
    cat = pollutants(
        spark,
        [("p", "alarm", "stunde", 0, 400.0), ("p", "hourly", "stunde", 2, 200.0), ("p", "open", "stunde", None, None),
         ("p", "daily", "datum", 0, 150.0), ("q", "daily", "datum", 0, 1.0)],
    )
    values = [100.0, 200.0, 201.0, 400.0, 401.0, None]
    rows = [(1, "p", local(2020, 5, 1 + h % 2, h), v) for h, v in enumerate(values)] + [(1, "q", local(2020, 5, 1, 0), 2.0)]
    out = co.compliance_report(readings(spark, rows), cat).collect()
    got = {(r.parameter, r.limit_name): (r.n, r.n_above, r.n_not_above, r.n_missing, r.breached) for r in out}
    assert got == {
        ("p", "alarm"): (6, 1, 5, 1, True),
        ("p", "hourly"): (6, 3, 3, 1, True),
        ("p", "open"): (6, 0, 6, 1, None),
        ("p", "daily"): (2, 2, 0, 0, True),
        ("q", "daily"): (1, 1, 0, 0, True),
    }


def test_conflicts_and_quality(spark):
    hour = [local(2020, 5, 1, h) for h in range(5)]
    rows = readings(spark, [(1, "p", hour[0], 1.0), (1, "p", hour[0], 3.0), (1, "p", hour[0], None), (1, "p", hour[1], 1.0)])
    conflicts = [(r.n_values, r.min_value, r.max_value) for r in validation.reading_conflicts(rows).collect()]
    assert conflicts == [(3, 1.0, 3.0)]

    raw = readings(
        spark,
        [(1, "p", hour[0], 5.0), (1, " P", hour[0], 5.0), (1, "p", hour[1], float("nan")), (1, "p", hour[2], None),
         (1, "p", hour[3], -1.0), (1, "p", local(2019, 12, 31, 9), -7.0), (1, "x", hour[0], 1.0)],
    )
    cat = pollutants(spark, valid_from={"p": D(2020, 1, 1)})
    got = {r.parameter: tuple(r)[2:] for r in validation.reading_quality_report(raw, cat).collect()}
    assert got == {"p": (6, 1, 1, 1, 1, 1, 2, True), "x": (1, 0, 0, 0, 0, 0, 1, False)}
