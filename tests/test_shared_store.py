"""Loads that share a store, repaired gaps, and limit alerts of a stopped and restarted stream."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from smogline.operators.gaps import store_gaps
from smogline.plans import ingest
from smogline.sources import shared_store as store
from smogline.sources import sinks
from smogline.streaming import repair_gaps
from smogline.streaming.alerts import LimitAlerts, judge_allowances, read_alerts
from smogline.streaming.ingest import IngestPaths, run_ingest

from .helpers import pollutants, utc
from .test_feed import PAGES_SCHEMA, page, rec

WIDE = "station bigint, zeit timestamp, pm10 double, pm2_5 double, o3 double, nox double"


def hour(h: int) -> dt.datetime:
    return utc(2021, 1, 1) + dt.timedelta(hours=h)


def wide(spark, rows):
    return spark.createDataFrame([(s, hour(h), v, None, None, None) for s, h, v in rows], WIDE)


def held(spark, root) -> set:
    return {(r.station, r.zeit.hour, r.pm10, r.source) for r in store.current_rows(spark, root).collect()}


@pytest.mark.parametrize("order", list(itertools.permutations(["store", "export", "feed"])))
def test_loads_in_any_order_give_the_same_store(spark, scratch, order):
    loads = {
        "store": wide(spark, [(1, 0, 1.0), (1, 0, 1.0), (1, 2, float("nan")), (1, 2, 5.0)]),
        "export": wide(spark, [(1, 0, 1.0), (1, 3, 3.0), (2, 1, 2.0)]).drop("nox"),
        "feed": wide(spark, [(1, 3, 9.0), (1, 4, 4.0), (2, 0, 7.0), (2, 2, 8.0), (3, 0, 6.0)]),
    }
    for kind in (*order, *order[::-1]):  # each load twice
        store.add_rows(loads[kind], scratch, kind)
    want = {(1, 0, 1.0, "store"), (1, 2, None, "store"), (1, 2, 5.0, "store"), (1, 3, 3.0, "export"), (2, 1, 2.0, "export")}
    assert held(spark, scratch) == want | {(1, 4, 4.0, "feed"), (2, 2, 8.0, "feed"), (3, 0, 6.0, "feed")}
    assert store.current_rows(spark, scratch).count() == 8
    assert store.stored_loads(spark, scratch).count() == 4 - 1 + 3 + 5


def test_a_load_that_broke_off_leaves_nothing(spark, scratch):
    part = sinks.with_local_year(wide(spark, [(1, 0, 1.0)])).write.partitionBy("year")
    part.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/load=feed/part=broken")
    assert held(spark, scratch) == set()
    store.add_rows(wide(spark, [(1, 0, 1.0)]), scratch, store.FEED)
    assert held(spark, scratch) == {(1, 0, 1.0, "feed")}


def test_jobs_share_a_store(spark, tiny, scratch):
    quarantine = os.path.join(scratch, "quarantine")
    want = ingest.shared_store_loads(spark, tiny)
    root = os.path.join(scratch, "store")
    for _ in range(2):
        ingest.feed_load_job(spark, tiny, root, quarantine)
        ingest.export_load_job(spark, tiny, root, quarantine)
        ingest.measurements_load_job(spark, tiny, root)
    got = store.current_rows(spark, root).select(want.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_gaps_are_filled_once(spark, scratch):
    stored = wide(spark, [(1, h, 1.0) for h in (1, 2, 2, 6, 7, 9)] + [(2, 0, None), (2, 1, None)])
    feed = wide(spark, [(1, h, 2.0) for h in (0, 3, 5, 6, 12)] + [(2, 5, 2.0)])
    got = {(r.station, r.gap_from.hour, r.gap_to.hour, r.n_hours, r.n_fillable) for r in repair_gaps(stored, feed, scratch).collect()}
    assert got == {(1, 3, 5, 3, 2), (1, 8, 8, 1, 0)}
    repaired = stored.unionByName(store.current_rows(spark, scratch).drop("source"))
    assert repaired.count() == stored.count() + 2
    assert {(r.gap_from.hour, r.gap_to.hour, r.n_fillable) for r in store_gaps(repaired, feed).collect()} == {(4, 4, 0), (8, 8, 0)}


def test_the_day_that_overruns_an_allowance(spark):
    catalog = pollutants(spark, [("p", "two days", "datum", 2, 10.0), ("p", "none", "datum", 0, 12.0), ("p", "no allowance", "datum", None, 1.0)])
    days = [(1, "p", dt.date(2021, 3, d), v, round(v * 1e6), 1) for d, v in ((4, 11.0), (1, 11.0), (2, 10.0), (3, 13.0), (9, 10.5))]
    sums = spark.createDataFrame(days, "station_id bigint, parameter string, date date, total double, sum_u bigint, n bigint")
    got = {r.limit_name: (r.n_above, r.n_left, r.breached, r.breach_date) for r in judge_allowances(sums, catalog).collect()}
    assert got == {"two days": (4, 0, True, dt.date(2021, 3, 4)), "none": (1, 0, True, dt.date(2021, 3, 3))}


def test_alerts_after_a_stop_and_restart(spark, tiny, scratch):
    catalog = spark.read.parquet(os.path.join(tiny, "pollutants.parquet"))
    landing = os.path.join(scratch, "landing")
    for day in range(1, 5):  # made-up pages, a day each, all far above any limit
        body = page(*[rec(f"2021-03-{day:02}T{h:02}:00:00Z", 900, pm10=900) for h in range(23)])
        spark.createDataFrame([(day, 9, utc(2021, 3, day + 1), body)], PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    stored = spark.createDataFrame([(9, utc(2021, 2, 1), 900.0, None, None, None)], WIDE)
    results = []
    for name, stops in (("whole", [None]), ("stopped", [1, None])):
        paths = IngestPaths(os.path.join(scratch, name))
        for stop in stops:
            run_ingest(spark, landing, stored, paths, max_files_per_trigger=1, max_batches=stop, writer=LimitAlerts(stored, paths, catalog))
        results.append(sorted(map(tuple, read_alerts(spark, paths).collect())))
    assert results[0] == results[1]
    assert {r[4] for r in results[0] if r[1] == "pm10"} == {5}  # the stored day counts too
