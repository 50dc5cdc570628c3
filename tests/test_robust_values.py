"""Huge values, unusual spellings and repeated loads. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogline.functions.stats import exact_sum, mean_above, mean_margin
from smogline.operators.quantiles import approx_percentiles
from smogline.operators.reshape import shortest_decimal
from smogline.sources.feed import parse_iso_instant
from smogline.sources.shared_store import EXPORT, add_rows, current_rows
from smogline.sources.sinks import write_by_year


@pytest.mark.parametrize(
    ("values", "limit", "above"),
    [
        ([1e13], 50.0, True),
        ([9.97e36, 1.0], 50.0, True),
        ([float("inf")], 50.0, True),
        ([50.0000004], 50.0, True),
        ([74.9, 75.1, 75.0], 75.0, False),
        ([0.1, 0.2, 0.3], 0.2, False),
        ([49.0], 50.0, False),
        ([None], 50.0, None),
    ],
)
def test_means_against_limits(spark, values, limit, above):
    rows = spark.createDataFrame([(v,) for v in values], "value double")
    sums = rows.agg(F.avg("value").alias("mean"), exact_sum().alias("s"), F.count("value").alias("n"))
    got = sums.select(mean_above("mean", "s", "n", F.lit(limit)).alias("a"), mean_margin("mean", "s", "n", F.lit(limit)).alias("m")).first()
    assert got.a is above
    assert above is None or (got.m > 0) == above


def test_iso_times_with_every_offset(spark):
    good = ["2021-01-01T00:00:00.000Z", "2021-01-01T00:00Z", "2021-01-01T01:00:00+0100", "2021-01-01T01:00:00+01", "2020-12-31T23:00:00-01:00"]
    bad = ["2021-01-01 00:00:00Z", "2021-01-01T00:00:00", "2021-02-30T00:00:00Z", "", "Z"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = [r.s for r in rows.select(F.unix_seconds(parse_iso_instant(F.col("t"))).alias("s")).collect()]
    assert got == [1609459200] * len(good) + [None] * len(bad)


def test_decimals_read_back_as_the_same_double(spark):
    rng = random.Random(3)
    values = [0.0012345678901234567, 1e-20, 40.0, 0.05, -1.5, 0.0, 1e7, 1.25e10, -3e-5] + [rng.uniform(-1, 1) * 10 ** rng.randint(-25, 15) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_decimal(F.col("v")).alias("t")).collect()
    assert all(float(r.t) == r.v and "E" not in r.t and "." in r.t for r in rows)
    assert [r.t for r in rows[1:5]] == ["0.00000000000000000001", "40.0", "0.05", "-1.5"]


@pytest.mark.parametrize("n", [1, 3, 100, 999, 1_001, 20_000])
def test_sketched_percentiles_stay_within_a_hundredth(spark, n):
    values = np.random.default_rng(n).lognormal(size=n)
    rows = spark.createDataFrame([(1, float(v)) for v in values], "k int, v double").repartition(4)
    got = approx_percentiles(rows, ["k"], "v", [("a05", 0.05), ("a50", 0.5), ("a99", 0.99)]).first()
    assert got.n == n
    for name, p in (("a05", 0.05), ("a50", 0.5), ("a99", 0.99)):
        low, high = np.percentile(values, [100 * max(0, p - 0.01), 100 * min(1, p + 0.01)])
        assert low - 1e-9 <= got[name] <= high + 1e-9


def test_a_load_keeps_other_stations_rows(spark, scratch):
    store = os.path.join(scratch, "store")
    for station in (5, 6, 5):
        rows = [(station, dt.datetime(2020, 1, 1 + d, 12), 1.0 * d) for d in range(3)]
        add_rows(spark.createDataFrame(rows, "station long, zeit timestamp, pm10 double"), store, EXPORT)
    got = current_rows(spark, store).groupBy("station").count().collect()
    assert sorted((r.station, r["count"]) for r in got) == [(5, 3), (6, 3)]


def test_files_per_year_do_not_follow_the_number_of_tasks(spark, scratch):
    store = os.path.join(scratch, "years")
    rows = spark.range(8_000).select(F.timestamp_seconds(F.lit(1577880000) + F.col("id") * 3600).alias("zeit"), "id").repartition(30)
    write_by_year(rows, store)
    assert len([f for f in os.listdir(f"{store}/year=2020") if f.endswith(".parquet")]) <= 8
    assert spark.read.parquet(store).count() == 8_000
