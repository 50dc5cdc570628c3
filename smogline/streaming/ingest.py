"""Streaming ingest of feed pages into the store.

Pages are read as a file stream and processed in micro-batches with
``foreachBatch``.  Within a batch, pages are ordered by (fetched_at, page_id)
per station; a feed row of page P is appended when it is strictly later than
both the station's stored high-water mark and every feed row of the pages
before P.  That prefix maximum is a window over one row per page, never over
the rows themselves.

Every side effect of batch N is written to a partition ``batch_id=N`` with
dynamic partition overwrite, so a replayed batch replaces its own output
instead of adding to it:

* ``store/``        appended rows, partitioned by batch and local year;
* ``hwm/``          per-station high-water marks after the batch (the state
                    the next batch starts from);
* ``daily/``        per (station, parameter, local date) sums and counts of
                    the appended values - the running daily means;
* ``quarantine/``   unparsable pages.

The stream's own checkpoint records which files each batch consumed, so a
restart resumes after the last committed batch, losing and repeating nothing.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.checkpoints import checkpoint_root
from smogline.functions.calendar import local_date
from smogline.sources import feed as fd
from smogline.sources.tables import SCHEMAS, STORE_PARAMETERS, load

FEED_VALUES = ["pm10", "pm2_5", "o3", "nox"]


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest pipeline: its stream checkpoint and its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def hwm(self) -> str:
        return f"{self.root}/hwm"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "IngestPaths":
        return cls(f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")


def _write_batch(df: DataFrame, path: str, batch_id: int, by_year: bool = False) -> None:
    out = df.withColumn("batch_id", F.lit(batch_id))
    parts = ["batch_id"]
    if by_year:
        out = out.withColumn("year", F.year(local_date("zeit")))
        parts.append("year")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path, fs = _fs(spark, path)
    return fs.exists(jvm_path)


def _latest_batch_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The largest committed ``batch_id=K`` partition under ``path`` with K < batch_id."""
    if not _exists(spark, path):
        return None
    jvm_path, fs = _fs(spark, path)
    found = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            k = int(name.split("=", 1)[1])
            if k < batch_id:
                found.append(k)
    return max(found) if found else None


def initial_marks(stored: DataFrame) -> DataFrame:
    """Per-station high-water marks of the store: (station, hwm)."""
    return stored.groupBy("station").agg(F.max("zeit").alias("hwm"))


def appended_rows(pages: DataFrame, marks: DataFrame) -> DataFrame:
    """Feed rows of ``pages`` that the ingest appends, given prior ``marks``.

    Columns: station, zeit, pm10, pm2_5, o3, nox, page_id.  Rows identical
    within a page count once; a row repeated by a later page is never
    appended twice, since the earlier page already raised the bound.
    """
    rows = fd.feed_rows(fd.feed_records(pages), keep=("page_id", "fetched_at")).distinct()
    per_page = rows.groupBy("station", "page_id", "fetched_at").agg(F.max("zeit").alias("_page_max"))
    earlier = Window.partitionBy("station").orderBy("fetched_at", "page_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = per_page.withColumn("_before", F.max("_page_max").over(earlier)).join(marks, "station", "left")
    bounds = bounds.select("station", "page_id", F.greatest("_before", "hwm").alias("_bound"))
    kept = rows.join(bounds, ["station", "page_id"]).where(
        F.col("_bound").isNull() | (F.col("zeit") > F.col("_bound"))
    )
    return kept.select("station", "zeit", *FEED_VALUES, "page_id")


def advance_marks(marks: DataFrame, appended: DataFrame) -> DataFrame:
    """High-water marks after appending ``appended``."""
    latest = appended.groupBy("station").agg(F.max("zeit").alias("hwm"))
    return marks.unionByName(latest).groupBy("station").agg(F.max("hwm").alias("hwm"))


def daily_partials(appended: DataFrame) -> DataFrame:
    """Sums and counts of the appended values per station, parameter and local date."""
    long = appended.select(
        F.col("station").alias("station_id"), local_date("zeit").alias("date"), *FEED_VALUES
    ).unpivot(["station_id", "date"], FEED_VALUES, "parameter", "value")
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("station_id", "parameter", "date")
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    )


class FeedIngest:
    """The micro-batch function of the streaming ingest."""

    def __init__(self, stored: DataFrame, paths: IngestPaths):
        self.stored = stored
        self.paths = paths

    def _marks_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        previous = _latest_batch_before(spark, self.paths.hwm, batch_id)
        if previous is not None:
            return spark.read.parquet(f"{self.paths.hwm}/batch_id={previous}")
        return initial_marks(self.stored.select("station", "zeit"))

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        spark = pages.sparkSession
        pages = pages.persist()
        try:
            marks = self._marks_before(spark, batch_id)
            appended = appended_rows(pages, marks).persist()
            _write_batch(fd.page_rejects(pages), self.paths.quarantine, batch_id)
            _write_batch(appended, self.paths.store, batch_id, by_year=True)
            _write_batch(daily_partials(appended), self.paths.daily, batch_id)
            _write_batch(advance_marks(marks, appended), self.paths.hwm, batch_id)
            appended.unpersist()
        finally:
            pages.unpersist()


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed pages landed as Parquet files: a folder, a glob, or one file.

    A single file is read through a glob matching only itself, since the file
    source takes a plain path as the base folder of its partitions.
    """
    reader = spark.readStream.schema(SCHEMAS["feed_pages"])
    jvm_path, fs = _fs(spark, source)
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        source = source[:-1] + "[" + source[-1] + "]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_ingest(
    spark: SparkSession,
    source: str,
    stored: DataFrame,
    paths: IngestPaths,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
    writer: FeedIngest | None = None,
) -> None:
    """Consume every page available under ``source`` and stop.

    ``max_batches`` stops the stream early after that many committed batches
    (a controlled stop for restart tests); a later call resumes from the
    checkpoint. ``writer`` replaces the plain micro-batch function.
    """
    writer = writer or FeedIngest(stored, paths)
    query = (
        page_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if max_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        progress = query.recentProgress
        if len(progress) >= max_batches:
            query.stop()
            break
        query.awaitTermination(0.2)


def read_store(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rows appended by the ingest so far."""
    if not _exists(spark, paths.store):
        schema = "station bigint, zeit timestamp, pm10 double, pm2_5 double, o3 double, nox double, page_id bigint"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(paths.store).select("station", "zeit", *FEED_VALUES, "page_id")


def read_daily_means(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Running daily means: the per-batch partial sums combined."""
    if not _exists(spark, paths.daily):
        return spark.createDataFrame([], "station_id bigint, parameter string, date date, mean double, n bigint")
    partials = spark.read.parquet(paths.daily)
    return partials.groupBy("station_id", "parameter", "date").agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.sum("n").cast("long").alias("n")
    )


def dropped_records(pages: DataFrame, appended: DataFrame) -> DataFrame:
    """Per station with a page: how many feed records the ingest keeps, and why
    it drops the others.  n_records = n_gated + n_repeated + n_stale + n_appended."""
    parsed = fd.parse_pages(pages)
    per_page = parsed.groupBy("station_id").agg(F.count_if(F.col("records").isNull()).alias("unparsable_pages"))
    records = fd.feed_records(pages)
    usable = fd.gate(records)
    counts = records.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(~F.coalesce(usable, F.lit(False))).alias("n_gated"),
    )
    distinct_rows = (
        fd.feed_rows(records).distinct().groupBy(F.col("station").alias("station_id")).agg(
            F.count(F.lit(1)).alias("n_distinct")
        )
    )
    kept = appended.groupBy(F.col("station").alias("station_id")).agg(F.count(F.lit(1)).alias("n_appended"))
    out = (
        per_page.join(counts, "station_id", "left")
        .join(distinct_rows, "station_id", "left")
        .join(kept, "station_id", "left")
        .fillna(0, ["n_records", "n_gated", "n_distinct", "n_appended"])
    )
    return out.select(
        "station_id",
        "unparsable_pages",
        "n_records",
        "n_gated",
        (F.col("n_records") - F.col("n_gated") - F.col("n_distinct")).alias("n_repeated"),
        (F.col("n_distinct") - F.col("n_appended")).alias("n_stale"),
        "n_appended",
    )


def freshness_stream(
    spark: SparkSession, source: str, checkpoint: str, snapshot_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Running per-station maximum of the usable feed hours, as a stateful
    streaming aggregation in complete mode; each batch overwrites the snapshot.

    The latest stored-or-appended hour of a station is the larger of its
    stored maximum and this running maximum: a feed row the ingest does not
    append is never later than what came before it.
    """
    records = fd.parse_pages(page_stream(spark, source, max_files_per_trigger)).select(
        "station_id", F.explode_outer("records").alias("r")
    )
    usable = (F.col("r.fields.pm2_5_stundenmittelwerte_ug_m3") > 0) & fd.parse_iso_instant(
        F.col("r.fields.datum_zeit")
    ).isNotNull()
    hours = records.select(
        "station_id", F.when(usable, fd.parse_iso_instant(F.col("r.fields.datum_zeit"))).alias("zeit")
    )
    running = hours.groupBy("station_id").agg(F.max("zeit").alias("feed_latest"))

    def snapshot(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(snapshot_dir)

    (
        running.writeStream.outputMode("complete")
        .foreachBatch(snapshot)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def pages_source(base: str) -> str:
    """The stored feed-page table as a stream source path."""
    return os.path.join(base.rstrip("/"), "feed_pages.parquet")


def stored_rows(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "measurements").select("station", "zeit", *STORE_PARAMETERS)
