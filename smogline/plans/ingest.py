"""Ingest jobs: feed pages, CSV exports, the stored table and its sync.

The query functions return DataFrames and write no results; some run a few jobs
while building them, to count small sides of joins.  The ``*_job``
functions below them perform the side effects (store appends, quarantines,
partitioned writes) and take every output path as an argument.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.checkpoints import checkpoint_root
from smogline.functions.calendar import with_local_calendar
from smogline.operators.sync import freshness as freshness_op
from smogline.plans.common import conform, network_readings, pollutants
from smogline.sources import export as ex
from smogline.sources import feed as fd
from smogline.sources import shared_store, sinks
from smogline.sources.readings import clean_readings, unpivot_store
from smogline.sources.tables import STORE_PARAMETERS, load

FEED_RECORDS = (
    "page_id bigint, record_index int, station_id bigint, fetched_at timestamp, recordid string, "
    "datum_zeit string, ts timestamp, pm10 double, pm2_5 double, o3 double, no2 double"
)
PAGE_REJECTS = "page_id bigint, station_id bigint, fetched_at timestamp, reason string"
FEED_ROWS = "station bigint, zeit timestamp, pm10 double, pm2_5 double, o3 double, nox double"
EXPORT_ROWS = "station bigint, zeit timestamp, pm10 double, pm2_5 double, o3 double"
EXPORT_REJECTS = "file_name string, line_no bigint, station_id bigint, reason string"
LOAD_AND_SYNC = (
    "station bigint, zeit timestamp, parameter string, value double, date date, year int, month int, hour int"
)
FRESHNESS = (
    "station bigint, latest_ts timestamp, hours_behind bigint, fresh boolean, backfill_from timestamp, "
    "backfill_to timestamp"
)
SHARED_STORE = FEED_ROWS + ", source string"
WRITE_READINGS = "station_id bigint, zeit timestamp, parameter string, value double, year int"

#: Run time of the default freshness check: the end of the data span plus 30 minutes.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 30, tzinfo=dt.timezone.utc)


def feed_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every parsable feed page, as delivered."""
    return conform(fd.feed_records(load(spark, base, "feed_pages")), FEED_RECORDS)


def feed_page_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Feed pages whose body cannot be read."""
    return conform(fd.page_rejects(load(spark, base, "feed_pages")), PAGE_REJECTS)


def feed_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Distinct validated hourly rows of the feed."""
    return conform(fd.feed_normalized(load(spark, base, "feed_pages")), FEED_ROWS)


def _store(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """The stored wide table, plus rows appended under ``store_dir`` if given."""
    stored = load(spark, base, "measurements").select("station", "zeit", *STORE_PARAMETERS)
    if store_dir is None:
        return stored
    return stored.unionByName(shared_store.current_rows(spark, store_dir).drop("source"))


def feed_sync_batch(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Feed rows strictly later than their station's latest stored hour."""
    rows = fd.feed_normalized(load(spark, base, "feed_pages"))
    return conform(fd.newer_than_stored(rows, _store(spark, base, store_dir)), FEED_ROWS)


def freshness(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of each station's newest stored hour, and the hours to request."""
    return conform(freshness_op(load(spark, base, "measurements"), as_of), FRESHNESS)


def load_and_sync(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """Stored rows plus newer feed rows, as masked long-form readings with
    the local calendar; values are stored raw and masked only here."""
    store = _store(spark, base, store_dir)
    new_rows = fd.newer_than_stored(fd.feed_normalized(load(spark, base, "feed_pages")), store)
    wide = store.unionByName(new_rows)
    readings = clean_readings(unpivot_store(wide), pollutants(spark, base))
    out = with_local_calendar(readings.withColumnRenamed("station_id", "station"))
    return conform(out, LOAD_AND_SYNC)


def export_initial_load(spark: SparkSession, base: str) -> DataFrame:
    """Stored hourly rows from the raw CSV export lines."""
    return conform(ex.export_rows(load(spark, base, "export_lines")), EXPORT_ROWS)


def export_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Export lines that cannot be loaded, with the reason."""
    return conform(ex.export_rejects(load(spark, base, "export_lines")), EXPORT_REJECTS)


def onboard_station_history(spark: SparkSession, base: str) -> DataFrame:
    """A new station's full history: its export, then newer feed rows."""
    lines = load(spark, base, "export_lines")
    exported = ex.export_rows(lines).withColumn("nox", F.lit(None).cast("double"))
    stations = lines.select(F.col("station_id").alias("station")).distinct()
    feed = fd.feed_normalized(load(spark, base, "feed_pages")).join(stations, "station", "left_semi")
    newer = fd.newer_than_stored(feed, exported)
    return conform(exported.unionByName(newer), FEED_ROWS)


def shared_store_loads(spark: SparkSession, base: str, store_dir: str | None = None) -> DataFrame:
    """What a shared store holds after the stored table, the exports and the feed were loaded into it."""
    store_dir = store_dir or f"{checkpoint_root(spark)}/shared-store-{uuid.uuid4().hex}"
    measurements_load_job(spark, base, store_dir)
    export_load_job(spark, base, store_dir, f"{store_dir}-rejects/export_lines")
    feed_load_job(spark, base, store_dir, f"{store_dir}-rejects/feed_pages")
    return conform(shared_store.current_rows(spark, store_dir), SHARED_STORE)


def write_readings(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned long-form readings of the network with their local year."""
    return conform(sinks.with_local_year(network_readings(spark, base)), WRITE_READINGS)


# ---------------------------------------------------------------- jobs with side effects


def write_readings_job(spark: SparkSession, base: str, out_dir: str) -> None:
    """Store the cleaned readings partitioned by local year; reruns replace."""
    sinks.write_by_year(write_readings(spark, base), out_dir)


def measurements_load_job(spark: SparkSession, base: str, store_dir: str) -> None:
    """Load the stored table into a shared store; a rerun adds only what is new."""
    shared_store.add_rows(load(spark, base, "measurements"), store_dir, shared_store.STORE)


def export_load_job(spark: SparkSession, base: str, store_dir: str, quarantine_dir: str) -> None:
    """Load the CSV export lines into a shared store, and quarantine those that
    cannot be loaded. A rerun adds nothing, and the rows of other loads stay."""
    sinks.write_table(export_rejects(spark, base), quarantine_dir)
    shared_store.add_rows(export_initial_load(spark, base), store_dir, shared_store.EXPORT)


def feed_load_job(spark: SparkSession, base: str, store_dir: str, quarantine_dir: str) -> None:
    """Load feed rows later than their station's last hour from the stored table and
    the exports into a shared store; unparsable pages go to ``quarantine_dir``."""
    sinks.write_table(feed_page_rejects(spark, base), quarantine_dir)
    new_rows = fd.newer_than_stored(feed_normalized(spark, base), shared_store.base_rows(spark, store_dir))
    shared_store.add_rows(new_rows, store_dir, shared_store.FEED)


def sync_store_job(spark: SparkSession, base: str, store_dir: str, quarantine_dir: str) -> DataFrame:
    """Add feed rows newer than the stored table and the store to ``store_dir``.

    A rerun after a successful run appends nothing, because the appended rows
    raise every station's high-water mark.  Unparsable pages go to
    ``quarantine_dir``.  Returns the store's rows after the sync.
    """
    sinks.write_table(feed_page_rejects(spark, base), quarantine_dir)
    shared_store.add_rows(feed_sync_batch(spark, base, store_dir), store_dir, shared_store.FEED)
    return _store(spark, base, store_dir)


def onboard_job(spark: SparkSession, base: str, store_dir: str, quarantine_dir: str) -> None:
    """On-board export stations: quarantine bad lines and pages, then add each
    station's export and the feed rows after it to the store."""
    export_load_job(spark, base, store_dir, f"{quarantine_dir.rstrip('/')}/export_lines")
    sinks.write_table(feed_page_rejects(spark, base), f"{quarantine_dir.rstrip('/')}/feed_pages")
    stations = load(spark, base, "export_lines").select(F.col("station_id").alias("station")).distinct()
    feed = feed_normalized(spark, base).join(stations, "station", "left_semi")
    shared_store.add_rows(fd.newer_than_stored(feed, shared_store.base_rows(spark, store_dir)), store_dir, shared_store.FEED)


def load_and_sync_job(
    spark: SparkSession, base: str, store_dir: str, quarantine_dir: str, freshness_dir: str, as_of: dt.datetime
) -> DataFrame:
    """One application run: record each station's freshness at ``as_of``,
    append newer feed rows to the store (raw values), then return the masked
    readings with the local calendar.

    The freshness table is written before the sync changes the store.
    """
    sinks.write_table(conform(freshness_op(_store(spark, base, store_dir), as_of), FRESHNESS), freshness_dir)
    sync_store_job(spark, base, store_dir, quarantine_dir)
    return load_and_sync(spark, base, store_dir)
