"""Round trips through the store and CSV export; plan properties."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from smogline.plans import ingest


def test_partitioned_store_round_trip_and_rerun(spark, tiny, scratch):
    out = os.path.join(scratch, "readings")
    ingest.write_readings_job(spark, tiny, out)
    ingest.write_readings_job(spark, tiny, out)
    back = spark.read.parquet(out)
    original = ingest.write_readings(spark, tiny)
    assert back.count() == original.count()
    cols = ["station_id", "zeit", "parameter", "value", "year"]
    assert back.select(*cols).exceptAll(original.select(*cols)).count() == 0


def test_sync_store_rerun_appends_nothing(spark, tiny, scratch):
    store = os.path.join(scratch, "store")
    quarantine = os.path.join(scratch, "quarantine")
    ingest.sync_store_job(spark, tiny, store, quarantine)
    first = spark.read.parquet(store).count()
    assert first == ingest.feed_sync_batch(spark, tiny).count()
    ingest.sync_store_job(spark, tiny, store, quarantine)
    assert spark.read.parquet(store).count() == first


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_load_and_onboard_jobs(spark, tiny, scratch):
    store = os.path.join(scratch, "export_store")
    quarantine = os.path.join(scratch, "export_rejects")
    ingest.export_load_job(spark, tiny, store, quarantine)
    ingest.export_load_job(spark, tiny, store, quarantine)
    loaded = spark.read.parquet(store)
    assert loaded.count() == ingest.export_initial_load(spark, tiny).count()
    assert spark.read.parquet(quarantine).count() == ingest.export_rejects(spark, tiny).count()
    years = {r.year for r in loaded.select("year").distinct().collect()}
    assert years == {r.y for r in ingest.export_initial_load(spark, tiny).select(
        F.year(F.from_utc_timestamp("zeit", "+01:00")).alias("y")).distinct().collect()}

    onboard = os.path.join(scratch, "onboard")
    ingest.onboard_job(spark, tiny, onboard, os.path.join(scratch, "onboard_q"))
    assert spark.read.parquet(onboard).count() == ingest.onboard_station_history(spark, tiny).count()


def test_load_and_sync_job_records_freshness_first(spark, tiny, scratch):
    import datetime as dt

    store = os.path.join(scratch, "sync_store")
    fresh_dir = os.path.join(scratch, "fresh")
    as_of = dt.datetime(2025, 7, 1, 0, 30, tzinfo=dt.timezone.utc)
    out = ingest.load_and_sync_job(spark, tiny, store, os.path.join(scratch, "q"), fresh_dir, as_of)
    fresh = spark.read.parquet(fresh_dir)
    assert fresh.exceptAll(ingest.freshness(spark, tiny, as_of)).count() == 0
    assert out.count() == ingest.load_and_sync(spark, tiny).count()
    # a second run finds the store in step: nothing new is appended
    appended = spark.read.parquet(store).count()
    ingest.load_and_sync_job(spark, tiny, store, os.path.join(scratch, "q"), fresh_dir, as_of)
    assert spark.read.parquet(store).count() == appended


def test_readings_store_loads_back_clean_and_pruned(spark, tiny, scratch):
    from smogline.sources.readings import load_readings_store

    out = os.path.join(scratch, "clean")
    ingest.write_readings_job(spark, tiny, out)
    back = load_readings_store(spark, out, 2015, 2016)
    assert "PartitionFilters: [isnotnull(year" in _plan(back)
    expected = ingest.write_readings(spark, tiny).where("year between 2015 and 2016").select(*back.columns)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
