"""Local calendar columns and text formatting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators.reshape import shortest_decimal

CASES = [
    # date, ISO week, ISO year, week anchor, month anchor, year anchor
    ("2019-12-30", 1, 2020, "2020-01-01", "2019-12-15", "2019-07-01"),
    ("2020-02-29", 9, 2020, "2020-02-26", "2020-02-15", "2020-06-30"),
    ("2021-01-01", 53, 2020, "2020-12-30", "2021-01-15", "2021-07-01"),
    ("2021-03-01", 9, 2021, "2021-03-03", "2021-03-15", "2021-07-01"),
    ("2021-08-01", 30, 2021, "2021-07-28", "2021-08-15", "2021-07-01"),
]


@pytest.mark.parametrize("case", CASES)
def test_calendar_parts(spark, case):
    d, week, wyear, wa, ma, ya = case
    row = spark.createDataFrame([(dt.date.fromisoformat(d),)], "d date").select(
        cal.iso_week("d").alias("w"), cal.iso_year("d").alias("y"), cal.week_anchor("d").alias("wa"),
        cal.month_anchor("d").alias("ma"), cal.year_anchor("d").alias("ya"),
    ).collect()[0]
    assert (row.w, row.y, str(row.wa), str(row.ma), str(row.ya)) == (week, wyear, wa, ma, ya)


def test_local_time_ignores_the_session_zone(spark):
    instant = dt.datetime(2020, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "zeit timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(cal.local_date("zeit").alias("d"), cal.local_hour("zeit").alias("h"),
                          cal.wall_time("zeit").alias("w")).collect()[0]
            results.append((r.d, r.h, r.w))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results == [(dt.date(2021, 1, 1), 0, dt.datetime(2021, 1, 1, 0, 30))] * 3


def test_anchor_date_skips_missing_days(spark):
    r = spark.range(1).select(
        cal.anchor_date(F.lit(2021), F.lit(2), F.lit(29)).alias("a"),
        cal.anchor_date(F.lit(2020), F.lit(2), F.lit(29)).alias("b"),
    ).collect()[0]
    assert (r.a, r.b) == (None, dt.date(2020, 2, 29))


def test_shortest_decimal_text(spark):
    values = [40.0, 0.1 + 0.2, 2.5e-05, -1.5, 123456789.25, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(shortest_decimal(F.col("v")).alias("t")).collect()]
    assert got == ["40.0", "0.30000000000000004", "0.000025", "-1.5", "123456789.25", None, None]
