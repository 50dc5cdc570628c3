"""Sinks: the year-partitioned store, quarantines and CSV exports.

Writes that may be repeated use dynamic partition overwrite, so a rerun
replaces the partitions it wrote instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.calendar import DEFAULT_OFFSET_HOURS, local_date


def with_local_year(df: DataFrame, ts: str = "zeit", offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    return df.withColumn("year", F.year(local_date(ts, offset_hours)))


def write_by_year(df: DataFrame, path: str, mode: str = "overwrite", ts: str = "zeit") -> None:
    """Write ``df`` partitioned by local year.

    With ``mode='overwrite'`` only the years present in ``df`` are replaced, so
    rerunning the same write never duplicates rows. The rows are dealt out by year,
    and a large year is split further, so that files have about the size that
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` names, however large a year is.
    """
    out = df if "year" in df.columns else with_local_year(df, ts)
    out.hint("rebalance", "year").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a quarantine or result table."""
    df.write.mode("overwrite").parquet(path)


def export_csv(df: DataFrame, path: str, sort_by: list[str]) -> None:
    """CSV with a header and no index column, rows sorted by ``sort_by``.

    The global sort range-partitions the rows, so the part files read in name
    order give the sorted table without funnelling it through one task.
    """
    df.orderBy(*sort_by).write.mode("overwrite").option("header", True).csv(path)
