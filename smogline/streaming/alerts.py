"""Use of the daily limits' yearly allowances, kept up to date while feed pages stream in.

The running state is a table of daily sums: first those of the stored readings, then
those of each micro-batch's appended ones. After each batch, the limits are judged anew
for the stations and years it touched. Both tables have a partition per batch that a
replayed batch replaces, so a stopped stream that goes on later ends in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.calendar import local_date
from smogline.functions.stats import exact_sum, mean_above
from smogline.sources.catalog import broadcast_checked, limits_on
from smogline.sources.readings import clean_readings, unpivot_store
from smogline.streaming.ingest import FeedIngest, IngestPaths, _exists, _write_batch

APPENDED = "station bigint, zeit timestamp, pm10 double, pm2_5 double, o3 double, nox double, batch_id int"
STORED = -1  # the batch of what was stored before the stream
ALERTS = "station_id bigint, parameter string, limit_name string, year int, n_above bigint, n_left bigint, breached boolean, breach_date date"


def daily_sums(rows: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Sum, exact sum and number of the non-missing values per station, parameter and local date."""
    readings = clean_readings(unpivot_store(rows), pollutants).where(F.col("value").isNotNull())
    return readings.groupBy("station_id", "parameter", local_date("zeit").alias("date")).agg(
        F.sum("value").alias("total"), exact_sum().alias("sum_u"), F.count("value").alias("n")
    )


def judge_allowances(sums: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Days above each daily limit that has an allowance, what is left of it, and the day that went beyond."""
    limits = broadcast_checked(limits_on(pollutants, "day").where(F.col("allowed").isNotNull()))
    days = sums.groupBy("station_id", "parameter", "date").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"),
        F.when(F.count("sum_u") == F.count(F.lit(1)), F.try_sum("sum_u")).alias("sum_u"),
    )
    above = F.coalesce(mean_above(F.col("total") / F.col("n"), "sum_u", "n", "threshold"), F.lit(False))
    days = days.join(limits, "parameter").select("station_id", "parameter", "limit_name", F.year("date").alias("year"), "allowed", F.when(above, F.col("date")).alias("above"))
    years = days.groupBy("station_id", "parameter", "limit_name", "year", "allowed").agg(F.array_sort(F.collect_list("above")).alias("above"))
    n_above = F.size("above").cast("long")
    return years.select(
        "station_id", "parameter", "limit_name", "year", n_above.alias("n_above"),
        F.greatest(F.col("allowed") - n_above, F.lit(0)).cast("long").alias("n_left"),
        (n_above > F.col("allowed")).alias("breached"),
        F.get("above", F.greatest(F.col("allowed"), F.lit(0))).alias("breach_date"),
    )


class LimitAlerts(FeedIngest):
    """The ingest's micro-batch function, which also keeps the use of the allowances."""

    def __init__(self, stored: DataFrame, paths: IngestPaths, pollutants: DataFrame):
        super().__init__(stored, paths)
        self.pollutants = pollutants

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        spark, sums = pages.sparkSession, f"{self.paths.root}/daily_sums"
        if not _exists(spark, f"{sums}/batch_id={STORED}/_SUCCESS"):
            daily_sums(self.stored, self.pollutants).write.mode("overwrite").parquet(f"{sums}/batch_id={STORED}")
        super().__call__(pages, batch_id)
        appended = spark.read.schema(APPENDED).parquet(self.paths.store).where(F.col("batch_id") == batch_id)
        _write_batch(daily_sums(appended, self.pollutants), sums, batch_id)
        touched = appended.select(F.col("station").alias("station_id"), F.year(local_date("zeit")).alias("year")).distinct()
        known = spark.read.parquet(sums).where(F.col("batch_id") <= batch_id).withColumn("year", F.year("date"))
        _write_batch(judge_allowances(known.join(touched, ["station_id", "year"], "left_semi"), self.pollutants), f"{self.paths.root}/alerts", batch_id)


def read_alerts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The latest state of each station, limit and year that the stream has touched."""
    if not _exists(spark, f"{paths.root}/alerts"):
        return spark.createDataFrame([], ALERTS)
    rows = spark.read.schema(f"{ALERTS}, batch_id int").parquet(f"{paths.root}/alerts")
    latest = Window.partitionBy("station_id", "parameter", "limit_name", "year").orderBy(F.desc("batch_id"))
    return rows.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", "batch_id")
