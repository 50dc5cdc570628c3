"""Feed pages: parsing, validation, sync against the store, streaming ingest."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from smogline.sources import feed as fd
from smogline.streaming.ingest import (
    IngestPaths,
    appended_rows,
    dropped_records,
    initial_marks,
    read_daily_means,
    read_store,
    run_ingest,
)

from .helpers import utc

PAGES_SCHEMA = "page_id bigint, station_id bigint, fetched_at timestamp, body string"


def page(*records) -> str:
    """A made-up feed response holding the given records."""
    return json.dumps({"nhits": len(records), "records": [{"recordid": str(i), "fields": r} for i, r in enumerate(records)]})


def rec(when: str, pm25=None, pm10=None, no2=None) -> dict:
    fields = {"datum_zeit": when}
    if pm25 is not None:
        fields["pm2_5_stundenmittelwerte_ug_m3"] = pm25
    if pm10 is not None:
        fields["pm10_stundenmittelwerte_ug_m3"] = pm10
    if no2 is not None:
        fields["no2_stundenmittelwerte_ug_m3"] = no2
    return fields


def test_gate_on_positive_pm25(spark):
    body = page(rec("2021-01-01T00:00:00Z", 0), rec("2021-01-01T01:00:00Z", -1), rec("2021-01-01T02:00:00Z"),
                rec("2021-01-01T03:00:00+02:00", 5, no2=7.5), rec("2021-01-01T03:00:00+02:00", 5, no2=7.5))
    pages = spark.createDataFrame([(1, 9, utc(2021, 1, 2), body)], PAGES_SCHEMA)
    rows = fd.feed_normalized(pages).collect()
    assert [(r.station, r.zeit, r.pm2_5, r.nox) for r in rows] == [(9, utc(2021, 1, 1, 1).replace(tzinfo=None), 5.0, 7.5)]


def test_unparsable_and_empty_pages(spark):
    # made-up bodies: a truncated response, an empty page, an array, an object without records
    bodies = [(1, '{"records": [{"fields"'), (2, '{"records": []}'), (3, "[1, 2]"), (4, '{"nhits": 0}')]
    pages = spark.createDataFrame([(i, 9, utc(2021, 1, 2), b) for i, b in bodies], PAGES_SCHEMA)
    assert sorted(r.page_id for r in fd.page_rejects(pages).collect()) == [1, 3, 4]
    assert fd.feed_records(pages).count() == 0


def test_newer_than_stored(spark):
    stored = spark.createDataFrame([(1, utc(2021, 1, 1, 10))], "station bigint, zeit timestamp")
    rows = spark.createDataFrame(
        [(1, utc(2021, 1, 1, h)) for h in (9, 10, 11)] + [(2, utc(2021, 1, 1, 3))], "station bigint, zeit timestamp"
    )
    out = sorted((r.station, r.zeit.hour) for r in fd.newer_than_stored(rows, stored).collect())
    assert out == [(1, 11), (2, 3)]


def _pages(spark):
    # made-up pages of station 1: page 3 is fetched late and repeats stale hours
    specs = [
        (1, utc(2021, 1, 2, 0), page(rec("2021-01-01T10:00:00Z", 1), rec("2021-01-01T11:00:00Z", 2))),
        (2, utc(2021, 1, 2, 1), page(rec("2021-01-01T12:00:00Z", 3), rec("2021-01-01T12:00:00Z", 3))),
        (3, utc(2021, 1, 2, 2), page(rec("2021-01-01T11:30:00Z", 4), rec("2021-01-01T13:00:00Z", 5))),
        (4, utc(2021, 1, 2, 3), '{"records": [trunc'),
        (5, utc(2021, 1, 2, 4), page(rec("2021-01-01T14:00:00Z", 0), rec("2021-01-01T14:00:00Z", 6))),
    ]
    return spark.createDataFrame([(i, 1, t, b) for i, t, b in specs], PAGES_SCHEMA)


def _expected_hours():
    return [(11, 1), (12, 2), (13, 3), (14, 5)]


def test_appended_rows_follow_fetch_order(spark):
    stored = spark.createDataFrame([(1, utc(2021, 1, 1, 10))], "station bigint, zeit timestamp")
    out = appended_rows(_pages(spark), initial_marks(stored)).collect()
    assert sorted((r.zeit.hour, r.page_id) for r in out) == _expected_hours()


def test_stream_restart_loses_and_repeats_nothing(spark, scratch):
    stored = spark.createDataFrame(
        [(1, utc(2021, 1, 1, 10), 1.0, 1.0, 1.0, 1.0)],
        "station bigint, zeit timestamp, pm10 double, pm2_5 double, o3 double, nox double",
    )
    landing = os.path.join(scratch, "landing")
    pages = _pages(spark)
    # land one file per page, in fetch order
    for pid in (1, 2, 3, 4, 5):
        pages.where(F.col("page_id") == pid).coalesce(1).write.parquet(os.path.join(landing, f"p{pid}"))
    source = os.path.join(landing, "*")
    paths = IngestPaths(os.path.join(scratch, "ingest"))
    run_ingest(spark, source, stored, paths, max_files_per_trigger=1, max_batches=2)
    first = read_store(spark, paths).count()
    assert 0 < first < 4
    run_ingest(spark, source, stored, paths, max_files_per_trigger=1)
    out = read_store(spark, paths).collect()
    assert sorted((r.zeit.hour, r.page_id) for r in out) == _expected_hours()
    # a third run finds nothing new
    run_ingest(spark, source, stored, paths, max_files_per_trigger=1)
    assert read_store(spark, paths).count() == 4
    means = {(r.parameter, r.date.isoformat()): (r.mean, r.n) for r in read_daily_means(spark, paths).collect()}
    assert means[("pm2_5", "2021-01-01")] == ((2 + 3 + 5 + 6) / 4, 4)
    dropped = dropped_records(pages, read_store(spark, paths)).collect()[0]
    assert dropped.unparsable_pages == 1
    assert (dropped.n_records, dropped.n_gated, dropped.n_repeated, dropped.n_stale, dropped.n_appended) == (8, 1, 1, 2, 4)


def test_freshness_stream_restarts_from_its_checkpoint(spark, scratch):
    from smogline.streaming.ingest import freshness_stream

    pages = _pages(spark)
    landing = os.path.join(scratch, "landing")
    for pid in (1, 2):
        pages.where(F.col("page_id") == pid).coalesce(1).write.parquet(os.path.join(landing, f"p{pid}"))
    ckpt, snap = os.path.join(scratch, "ckpt"), os.path.join(scratch, "snap")
    source = os.path.join(landing, "*")
    freshness_stream(spark, source, ckpt, snap)
    assert spark.read.parquet(snap).collect()[0].feed_latest.hour == 12
    for pid in (3, 4, 5):
        pages.where(F.col("page_id") == pid).coalesce(1).write.parquet(os.path.join(landing, f"p{pid}"))
    freshness_stream(spark, source, ckpt, snap)
    resumed = spark.read.parquet(snap).collect()
    fresh_snap = os.path.join(scratch, "snap_all")
    freshness_stream(spark, source, os.path.join(scratch, "ckpt_all"), fresh_snap)
    assert [tuple(r) for r in resumed] == [tuple(r) for r in spark.read.parquet(fresh_snap).collect()]
    assert resumed[0].feed_latest.hour == 14


def test_text_after_a_page_rejects_it_and_a_bare_record_does_not(spark):
    good = page(rec("2021-01-01T00:00:00Z", 5))
    mixed = good.replace('"records": [', '"records": ["bare", ')
    rows = [(n, 9, utc(2021, 1, 2), body) for n, body in enumerate([good, mixed, good + " trailing", good + ", " + good, good + "\n"])]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    assert mixed != good
    assert {r.page_id for r in fd.page_rejects(pages).collect()} == {2, 3}
    assert [(r.page_id, r.record_index) for r in fd.feed_records(pages).where("ts is not null").orderBy("page_id").collect()] == [(0, 0), (1, 1), (4, 0)]
