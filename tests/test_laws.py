"""Laws that hold for any input: round trips, orderings, partition independence."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators import reshape as rs
from smogline.sources.readings import mask_invalid, unpivot_store

from .helpers import local, pollutants, readings, utc


def test_newest_missing_value_stays_missing(spark):
    rows = [(utc(2021, 1, 1, 0), 10.0, 5.0, 30.0, 40.0, 1, None), (utc(2021, 1, 1, 1), 11.0, 6.0, None, 41.0, 1, None)]
    m = spark.createDataFrame(
        rows, "zeit timestamp, pm10 double, pm2_5 double, o3 double, nox double, station bigint, jahr double"
    )
    cat = spark.createDataFrame(
        [(p, p, "ug", p, None, None, None) for p in ("pm10", "pm2_5", "o3", "nox")], pollutants(spark).schema
    )
    row = rs.latest_readings(m, cat).collect()[0]
    assert (row.zeit.hour, row.pm10, row.o3) == (1, 11.0, None)


def test_validity_starts_at_local_midnight(spark):
    cat = pollutants(spark, valid_from={"p": dt.date(2017, 1, 1)})
    rows = [(1, "p", local(2016, 12, 31, 23), 1.0), (1, "p", local(2017, 1, 1, 0), 2.0)]
    out = sorted((r.zeit, r.value) for r in mask_invalid(readings(spark, rows), cat).collect())
    assert [v for _, v in out] == [None, 2.0]


def test_pivot_restores_the_unpivoted_store(spark, tiny):
    stored = spark.read.parquet(os.path.join(tiny, "measurements.parquet"))
    # key every stored row uniquely, so pivoting back has exactly one value per cell
    keyed = stored.withColumn("station", F.monotonically_increasing_id())
    long = unpivot_store(keyed)
    assert long.count() == 4 * stored.count()
    params = ["pm10", "pm2_5", "o3", "nox"]
    back = long.groupBy("station_id", "zeit").pivot("parameter", params).agg(F.first("value"))
    expected = keyed.select(
        F.col("station").alias("station_id"), "zeit",
        *[F.when(~F.isnan(p), F.col(p)).alias(p) for p in params],
    )
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


@settings(max_examples=25, deadline=None)
@given(hs.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)))
def test_calendar_anchors_match_python_dates(spark, instant):
    aware = instant.replace(tzinfo=dt.timezone.utc)
    wall = instant + dt.timedelta(hours=1)
    day = wall.date()
    row = spark.createDataFrame([(aware,)], "zeit timestamp").select(
        cal.local_date("zeit").alias("d"), cal.local_hour("zeit").alias("h"),
        cal.week_anchor(cal.local_date("zeit")).alias("w"), cal.iso_year(cal.local_date("zeit")).alias("y"),
        cal.iso_week(cal.local_date("zeit")).alias("k"), cal.year_anchor(cal.local_date("zeit")).alias("a"),
    ).collect()[0]
    iso = day.isocalendar()
    assert row.d == day and row.h == wall.hour
    assert row.w == day - dt.timedelta(days=day.weekday()) + dt.timedelta(days=2)
    assert (row.y, row.k) == (iso[0], iso[1])
    assert row.a == dt.date(day.year, 1, 1) + dt.timedelta(days=181)
