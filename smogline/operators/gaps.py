"""Gaps in the stations' stored hours, and which feed hours could fill them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.calendar import hour_floor

HOUR = dt.timedelta(hours=1)


def _placed(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Every hour of either table with the stored hours around it; a window holds the hours of one station."""
    hours = stored.select("station", hour_floor("zeit").alias("hour"), F.lit(True).alias("held"))
    hours = hours.unionByName(feed.select("station", hour_floor("zeit").alias("hour"), F.lit(False).alias("held")))
    hours = hours.groupBy("station", "hour").agg(F.max("held").alias("held"))
    order, mine = Window.partitionBy("station").orderBy("hour"), F.when(F.col("held"), F.col("hour"))
    before = F.max(mine).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(mine).over(Window.partitionBy("station").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1))
    return hours.select("station", "hour", "held", before.alias("before"), after.alias("after"))


def store_gaps(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Each run of hours without a stored row between a station's first and last one, and how many of them the feed has."""
    gaps = _placed(stored, feed).where(F.col("after") > F.col("before") + HOUR).groupBy("station", "before", "after").agg(F.count_if(~F.col("held")).alias("n_fillable"))
    n_hours = (F.unix_seconds("after") - F.unix_seconds("before")) / 3600 - 1
    return gaps.select(
        "station", (F.col("before") + HOUR).alias("gap_from"), (F.col("after") - HOUR).alias("gap_to"),
        n_hours.cast("long").alias("n_hours"), "n_fillable",
    )


def gap_fillers(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """The feed rows whose hour lies in a gap."""
    missing = _placed(stored, feed).where(~F.col("held") & F.col("before").isNotNull() & F.col("after").isNotNull()).select("station", "hour")
    return feed.withColumn("hour", hour_floor("zeit")).join(missing, ["station", "hour"], "left_semi").select(feed.columns)
