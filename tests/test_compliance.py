"""Limit compliance on small hand-built readings."""

from __future__ import annotations

import datetime as dt

import pytest

from smogline.operators import compliance as co

from .helpers import local, pollutants, readings


def _daily_rows(means):
    rows = []
    for day, mean in enumerate(means, start=1):
        rows.append((1, "p", local(2020, 5, day, 10), mean))
    return rows


def test_daily_exceedances_counts_and_missing_days(spark):
    cat = pollutants(spark, [("p", "daily", "datum", 3, 50.0)])
    rows = _daily_rows([50.0, 51.0, 60.0, 70.0, 80.0, None])
    r = co.daily_exceedances(readings(spark, rows), cat).collect()[0]
    assert (r.n_above, r.n_not_above, r.n_missing) == (4, 2, 1)
    assert r.pct_above == pytest.approx(66.6666667)
    assert r.breached is True

    rows = _daily_rows([50.0, 51.0, 60.0, 70.0, None])
    r = co.daily_exceedances(readings(spark, rows), cat).collect()[0]
    assert (r.n_above, r.breached) == (3, False)


def test_daily_mean_uses_every_hour_of_the_local_day(spark):
    cat = pollutants(spark, [("p", "daily", "datum", 0, 50.0)])
    # 23:30 UTC on 4 May belongs to local 5 May
    rows = [(1, "p", local(2020, 5, 5, 0, 30), 100.0), (1, "p", local(2020, 5, 5, 12), 0.0)]
    r = co.daily_exceedances(readings(spark, rows), cat).collect()[0]
    assert (r.n_above, r.n_not_above) == (0, 1)


def test_hourly_exceedances(spark):
    cat = pollutants(spark, [("p", "hourly", "stunde", 1, 120.0)])
    rows = [(1, "p", local(2020, 5, 1, h), v) for h, v in enumerate([119.0, 120.0, 121.0, None])]
    r = co.hourly_exceedances(readings(spark, rows), cat).collect()[0]
    assert (r.n_above, r.n_not_above, r.n_missing, r.pct_above, r.breached) == (1, 3, 1, 25.0, False)


def test_allowance_without_value_gives_no_verdict(spark):
    cat = pollutants(spark, [("p", "hourly", "stunde", None, 1.0)])
    rows = [(1, "p", local(2020, 5, 1, 0), 5.0)]
    assert co.hourly_exceedances(readings(spark, rows), cat).collect()[0].breached is None


def test_annual_exceedances_need_nine_months(spark):
    cat = pollutants(spark, [("p", "annual", "jahr", None, 10.0)])
    rows = [(1, "p", local(2018, m, 2, 0), 50.0) for m in range(1, 9)]
    rows += [(1, "p", local(2019, m, 2, 0), 50.0) for m in range(1, 10)]
    out = co.annual_exceedances(readings(spark, rows), cat).collect()
    assert [(r.year, r.n, r.margin, r.breached) for r in out] == [(2019, 9, 40.0, True)]


def test_worst_year_prefers_the_earliest_on_a_tie(spark):
    cat = pollutants(spark, [("p", "daily", "datum", 3, 0.0)])
    rows = [(1, "p", local(y, 3, d, 0), 1.0) for y in (2018, 2019) for d in range(1, 6)]
    summary = co.daily_summary(co.daily_exceedances(readings(spark, rows), cat)).collect()[0]
    assert (summary.worst_year, summary.worst_n, summary.year_span, summary.years_breached) == (2018, 5, 2, 2)


def test_compliance_report_unions_the_three_bases(spark):
    cat = pollutants(
        spark,
        [("p", "annual", "jahr", None, 10.0), ("p", "daily", "datum", 3, 10.0), ("q", "hourly", "stunde", 1, 1.0)],
    )
    rows = [(1, "p", local(2019, m, 2, 0), 50.0) for m in range(1, 10)] + [(1, "q", local(2019, 1, 1, 0), 2.0)]
    report = co.compliance_report(readings(spark, rows), cat)
    by_basis = {r.basis: r for r in report.collect()}
    assert set(by_basis) == {"year", "day", "hour"}
    assert by_basis["year"].n == 9 and by_basis["year"].n_above is None
    assert by_basis["day"].n == 9 and by_basis["day"].mean is None
    assert by_basis["hour"].n == 1 and by_basis["hour"].n_above == 1


def test_breach_ranking_keeps_ten_per_limit(spark):
    rows = [("p", "l", s, 2020, s % 4) for s in range(25)]
    df = spark.createDataFrame(rows, "parameter string, limit_name string, station_id bigint, year int, n_above bigint")
    out = co.station_breach_ranking(df).orderBy("rank").collect()
    assert [r.rank for r in out] == list(range(1, 11))
    assert [(r.station_id, r.n_above) for r in out[:3]] == [(3, 3), (7, 3), (11, 3)]


def test_data_capture_counts_hours_once(spark):
    rows = [(1, "p", local(2020, 1, 1, 0), 1.0), (1, "p", local(2020, 1, 1, 0), 2.0),
            (1, "p", local(2020, 1, 1, 1), None), (1, "p", local(2021, 5, 1, 1), 3.0)]
    out = {r.year: r for r in co.data_capture(readings(spark, rows)).collect()}
    assert (out[2020].hours_with_value, out[2020].hours_in_year) == (1, 8784)
    assert out[2021].hours_in_year == 8760
    assert out[2020].capture_pct == pytest.approx(100 / 8784)


def test_exceedance_episodes_split_at_gaps(spark):
    cat = pollutants(spark, [("p", "daily", "datum", 3, 50.0)])
    means = {1: 60.0, 2: 70.0, 3: 40.0, 4: 55.0, 5: None, 6: 80.0, 7: 90.0, 8: 51.0}
    rows = [(1, "p", local(2020, 5, day, 12), v) for day, v in means.items()]
    out = sorted(
        (r.first_date.day, r.last_date.day, r.n_days, r.max_mean)
        for r in co.exceedance_episodes(readings(spark, rows), cat).collect()
    )
    assert out == [(1, 2, 2, 70.0), (4, 4, 1, 55.0), (6, 8, 3, 90.0)]


def test_a_mean_equal_to_the_threshold_is_not_above(spark):
    # eight hours whose exact mean is 75.0, though float sums may drift above it
    values = [53.6, 51.9, 66.0, 131.7, 88.4, 55.9, 76.7, 75.8]
    cat = pollutants(spark, [("p", "daily", "datum", 0, 75.0), ("p", "annual", "jahr", None, 75.0)])
    rows = [(1, "p", local(2017, 2, 6, h), v) for h, v in enumerate(values)]
    for order in (rows, rows[::-1]):
        df = readings(spark, order).repartition(3)
        daily = co.daily_exceedances(df, cat).collect()[0]
        assert (daily.n_above, daily.n_not_above, daily.breached) == (0, 1, False)
    episodes = co.exceedance_episodes(readings(spark, rows), cat)
    assert episodes.count() == 0


def test_episode_summary_counts_runs_per_year(spark):
    cat = pollutants(spark, [("p", "daily", "datum", 3, 50.0)])
    means = {(2020, 12, 30): 60.0, (2020, 12, 31): 60.0, (2021, 1, 1): 60.0, (2021, 1, 5): 70.0, (2021, 1, 9): 10.0}
    rows = [(1, "p", local(y, m, d, 12), v) for (y, m, d), v in means.items()]
    episodes = co.exceedance_episodes(readings(spark, rows), cat)
    out = {r.year: (r.n_episodes, r.longest_days, r.days_in_episodes) for r in co.episode_summary(episodes).collect()}
    assert out == {2020: (1, 3, 3), 2021: (1, 1, 1)}


def test_zone_compliance_normalises_zone_names(spark):
    report = spark.createDataFrame(
        [(1, "p", "l", 2020, True), (2, "p", "l", 2020, False), (3, "p", "l", 2020, True)],
        "station_id bigint, parameter string, limit_name string, year int, breached boolean",
    )
    stations = spark.createDataFrame([(1, " Urban"), (2, "urban"), (4, "rural")], "station_id bigint, zone string")
    out = {r.zone: (r.stations_evaluated, r.stations_breached, r.share_breached)
           for r in co.zone_compliance(report, stations).collect()}
    assert out == {"urban": (2, 1, 50.0), None: (1, 1, 100.0)}


def test_report_for_a_period_judges_coverage_on_the_whole_year(spark):
    cat = pollutants(spark, [("p", "annual", "jahr", None, 10.0), ("p", "daily", "datum", 0, 10.0), ("p", "hourly", "stunde", 1, 60.0)])
    rows = [(1, "p", local(2019, m, 2, h), 10.0 * m) for m in range(1, 10) for h in (0, 1)]
    out = {r.basis: r for r in co.compliance_report(readings(spark, rows), cat, period=("2019-07-01", "2019-12-31")).collect()}
    assert (out["year"].mean, out["year"].n, out["year"].breached) == (80.0, 6, True)
    assert (out["day"].n, out["day"].n_above, out["day"].breached) == (3, 3, True)
    assert (out["hour"].n, out["hour"].n_above, out["hour"].breached) == (6, 6, True)


def test_report_aggregates_the_readings_once(spark):
    cat = pollutants(spark, [("p", "annual", "jahr", None, 10.0), ("p", "daily", "datum", 0, 10.0), ("p", "hourly", "stunde", 1, 60.0)])
    rows = readings(spark, [(1, "p", local(2019, 1, 2, 0), 1.0)])
    plan = co.compliance_report(rows.distinct(), cat)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD [station_id") == 1


def test_reportable_means_need_nine_tenths_of_the_hours(spark):
    def hours(year, n):
        first = local(year, 1, 1)
        return [(1, "p", first + dt.timedelta(hours=h), 2.0) for h in range(n)]

    rows = hours(2021, 7884) + hours(2020, 7905) + [(1, "p", local(2021, 1, 1), 4.0)]
    out = {r.year: r for r in co.reportable_means(readings(spark, rows)).collect()}
    assert (out[2021].reportable, out[2021].n, out[2021].covered) == (True, 7885, True)
    assert (out[2020].reportable, out[2020].covered) == (False, True)
