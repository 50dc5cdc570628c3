"""One store of hourly rows that several loads fill, in any order and repeatedly.

Each kind of load owns its rows: below the store, ``load=<kind>/part=<id>/year=<local
year>`` holds what one run of it added. A run adds only rows that its kind hasn't
stored yet, and counts once Spark has marked its part as complete, so a run that
fails leaves nothing behind and a repeated one adds nothing. No load ever changes
the rows of another.

What holds is decided on reading: all rows of the stored table, of the exports and of
repaired gaps, and feed rows that are later than their station's last hour in those. An export
that is loaded after the feed thus takes over up to its own last hour. Run one load
of a kind at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.sources.feed import FEED_ROW_COLUMNS, newer_than_stored
from smogline.sources.sinks import write_by_year
from smogline.sources.tables import STORE_PARAMETERS, nan_to_null

STORE, EXPORT, FEED, REPAIR = "store", "export", "feed", "repair"
SCHEMA = "station bigint, zeit timestamp, pm10 double, pm2_5 double, o3 double, nox double, year int, load string, part string"


def hourly_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows with the store's columns. Absent columns and NaN are missing values."""
    values = [nan_to_null(p).cast("double").alias(p) if p in rows.columns else F.lit(None).cast("double").alias(p) for p in STORE_PARAMETERS]
    return rows.select(F.col("station").cast("long").alias("station"), "zeit", *values).distinct()


def stored_loads(spark: SparkSession, root: str) -> DataFrame:
    """Every row that a complete load has added, with its ``load``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/load=*/part=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    parts = [status.getPath().getParent().toString() for status in found]
    if not parts:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).option("basePath", root).parquet(*parts)


def equal_rows(a: DataFrame, b: DataFrame) -> F.Column:
    """Whether two rows agree in all columns of the store, missing values included."""
    return reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in FEED_ROW_COLUMNS))


def add_rows(rows: DataFrame, root: str, load: str) -> None:
    """Add those rows that loads of this kind haven't stored yet."""
    new, held = hourly_rows(rows), stored_loads(rows.sparkSession, root).where(F.col("load") == load).select(*FEED_ROW_COLUMNS)
    write_by_year(new.join(held, equal_rows(new, held), "left_anti"), f"{root}/load={load}/part={uuid.uuid4().hex}", mode="append")


def base_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of all loads but the feed's, with the first kind that has them as ``source``."""
    rows = stored_loads(spark, root).where(F.col("load") != FEED)
    return rows.groupBy(*FEED_ROW_COLUMNS).agg(F.max("load").alias("source"))  # 'store' comes last by name


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows that hold after all loads so far, with their ``source``."""
    base = base_rows(spark, root)
    feed = stored_loads(spark, root).where(F.col("load") == FEED).select(*FEED_ROW_COLUMNS)
    return base.unionByName(newer_than_stored(feed, base).withColumn("source", F.lit(FEED)))
