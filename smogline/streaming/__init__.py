"""Structured Streaming jobs over feed pages.

Each query function runs its stream to completion over every page available
(``trigger(availableNow=True)``) under a fresh folder below the session's
checkpoint directory, then returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.checkpoints import materialize
from smogline.operators.gaps import gap_fillers, store_gaps
from smogline.plans.common import conform
from smogline.sources import shared_store
from smogline.sources.feed import feed_normalized
from smogline.sources.tables import load
from smogline.streaming.alerts import ALERTS, LimitAlerts, read_alerts
from smogline.streaming.ingest import (
    IngestPaths,
    dropped_records,
    freshness_stream,
    pages_source,
    read_daily_means,
    read_store,
    run_ingest,
    stored_rows,
)

STREAM_INGEST = "station bigint, zeit timestamp, pm10 double, pm2_5 double, o3 double, nox double, page_id bigint"
DROPPED = (
    "station_id bigint, unparsable_pages bigint, n_records bigint, n_gated bigint, n_repeated bigint, "
    "n_stale bigint, n_appended bigint"
)
DAILY_MEANS = "station_id bigint, parameter string, date date, mean double, n bigint"
GAPS = "station bigint, gap_from timestamp, gap_to timestamp, n_hours bigint, n_fillable bigint"
FRESHNESS_STREAM = "station_id bigint, latest_ts timestamp, hours_behind bigint, fresh boolean"

#: Run time of the default freshness state: the end of the data span plus 30 minutes.
DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 30, tzinfo=dt.timezone.utc)


def _ingest(spark: SparkSession, base: str, name: str) -> IngestPaths:
    paths = IngestPaths.fresh(spark, name)
    run_ingest(spark, pages_source(base), stored_rows(spark, base), paths)
    return paths


def feed_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Rows the streaming ingest appends to the store over the whole stream."""
    paths = _ingest(spark, base, "feed_stream_ingest")
    return conform(read_store(spark, paths), STREAM_INGEST)


def feed_dropped_records(spark: SparkSession, base: str) -> DataFrame:
    """Per station: feed records kept and dropped by the streaming ingest, and why."""
    paths = _ingest(spark, base, "feed_dropped_records")
    out = dropped_records(load(spark, base, "feed_pages"), read_store(spark, paths))
    return conform(out, DROPPED)


def feed_daily_means_stream(spark: SparkSession, base: str) -> DataFrame:
    """Daily means of the ingested feed rows, maintained batch by batch."""
    paths = _ingest(spark, base, "feed_daily_means_stream")
    return conform(read_daily_means(spark, paths), DAILY_MEANS)


def limit_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    """How much of each daily limit's yearly allowance the stations have used after the whole
    page stream, and when it was overrun."""
    paths, stored = IngestPaths.fresh(spark, "limit_alerts_stream"), stored_rows(spark, base)
    run_ingest(spark, pages_source(base), stored, paths, writer=LimitAlerts(stored, paths, load(spark, base, "pollutants")))
    return conform(read_alerts(spark, paths), ALERTS)


def repair_gaps(stored: DataFrame, feed: DataFrame, store_dir: str) -> DataFrame:
    """Add the feed rows of all hours that are missing between stored ones to the shared store
    ``store_dir``; returns the gaps as they were. ``stored`` must not include what this run adds."""
    gaps = materialize(store_gaps(stored, feed))
    shared_store.add_rows(gap_fillers(stored, feed), store_dir, shared_store.REPAIR)
    return gaps


def store_gap_repair(spark: SparkSession, base: str) -> DataFrame:
    """The gaps in each station's stored and streamed hours, which late feed pages then fill."""
    paths = _ingest(spark, base, "store_gap_repair")
    stored = stored_rows(spark, base).unionByName(read_store(spark, paths).drop("page_id"))
    return conform(repair_gaps(stored, feed_normalized(load(spark, base, "feed_pages")), f"{paths.root}/repaired"), GAPS)
