"""Which task gets which readings before they are grouped.

An exact percentile needs all values of its bucket in one place, so a partial
aggregate saves nothing, and a reading expanded to its year, month, week and
day would cross the network four times.  Every bucket lies in one year, though:
readings are sent once to the task of their station, parameter and year, and
are expanded there.  Only in a week that two years share do some readings go to
both.

Means need less: their partial aggregates shrink the readings of a station,
parameter and year to a few rows, once those are in one task.  De-duplicated
readings are spread by their values, so each task would hold a few readings of
almost every group, and its table of groups beside that of the de-duplication.
Groups of days or hours name the year too, so that they are finished in that
task.  By date alone they would be shuffled once more, and Spark merges parts
of few bytes until one task holds millions of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from smogline.functions import calendar as cal


#: A table of this many distinct readings takes a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, *keys: str | Column, n_rows: int = 0) -> DataFrame:
    """Rows with equal ``keys`` in one task, in ``spark.sql.shuffle.partitions`` parts or more.

    Naming the number keeps Spark from merging small parts: a part of few
    bytes can hold millions of readings, and a table of groups needs many
    times their shuffled size.  Where a task keeps every row it gets, ``n_rows``
    tells how many there are, and parts have about ``ROWS_PER_TASK`` at most.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(parts, -(-n_rows // ROWS_PER_TASK)), *keys)


def by_series_year(
    readings: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS, series=("station_id", "parameter")
) -> DataFrame:
    """Readings with their local ``date`` and ``year``, those of one series and year in one task.

    Groups by ``series``, ``year`` and any other columns need no further shuffle.
    """
    dated = readings.withColumn("date", cal.local_date("zeit", offset_hours)).withColumn("year", F.year("date"))
    return spread(dated, *series, "year")


def group_by_buckets(readings: DataFrame, buckets: Column) -> GroupedData:
    """Readings with a value, grouped by station, parameter, ``grain`` and ``bucket``.

    ``buckets`` gives a reading's array of (grain, bucket) structs, computed
    from ``zeit``; a bucket is a date or time that fixes its year.  The groups
    also carry that year as ``bucket_year``.
    """
    years = F.array_distinct(F.transform(buckets, lambda b: F.year(b.bucket)))
    sent = (
        readings.where(F.col("value").isNotNull())
        .select("station_id", "parameter", "zeit", "value", F.explode(years).alias("bucket_year"))
        .repartition("station_id", "parameter", "bucket_year")
    )
    of_year = F.filter(buckets, lambda b: F.year(b.bucket) == F.col("bucket_year"))
    return sent.select("station_id", "parameter", "bucket_year", "value", F.inline(of_year)).groupBy(
        "station_id", "parameter", "bucket_year", "grain", "bucket"
    )


def group_whole_buckets(readings: DataFrame, buckets: list[Column]) -> GroupedData:
    """Like :func:`group_by_buckets`, for all readings given and a fixed list of (grain, bucket) structs.

    No group needs another shuffle, whose parts Spark would merge until one
    task held the means of millions of hours.  Readings without a time form
    groups without a bucket.
    """
    years = F.array_distinct(F.array(*[F.year(b["bucket"]) for b in buckets]))
    keyed = readings.select("station_id", "parameter", "zeit", "value", F.explode(years).alias("bucket_year"))
    sent = spread(keyed, "station_id", "parameter", "bucket_year")
    expanded = sent.select("station_id", "parameter", "bucket_year", "value", F.inline(F.array(*buckets)))
    return expanded.where(F.year("bucket").eqNullSafe(F.col("bucket_year"))).groupBy(
        "station_id", "parameter", "bucket_year", "grain", "bucket"
    )
