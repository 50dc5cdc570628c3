"""Data-quality checks of the long-form readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions import calendar as cal
from smogline.operators.buckets import spread
from smogline.sources.catalog import broadcast_checked, normalize_parameter, validity
from smogline.sources.tables import nan_to_null


def reading_conflicts(readings: DataFrame) -> DataFrame:
    """Hours where one station reports one parameter with two or more distinct
    values (a missing value counts as one); extremes over the present ones."""
    hours = spread(readings, "station_id", "parameter", "zeit")
    agg = hours.groupBy("station_id", "parameter", "zeit").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return agg.where(F.col("n_values") >= 2)


def reading_quality_report(
    observations: DataFrame, pollutants: DataFrame, offset_hours: int = cal.DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Per station and normalised parameter: rows, repeats, NaN, NULL, values
    masked by ``valid_from``, other negative values, raw code variants, and
    whether the catalogue knows the parameter.

    Stage one counts equal rows, so that repeated copies collapse in the
    map-side partial aggregate; all else follows from a row's own columns and
    is worked out on the distinct rows.
    """
    valid = broadcast_checked(validity(pollutants).withColumn("known", F.lit(True)))
    value, v = F.col("value"), F.col("v")
    copies = observations.groupBy("station_id", F.col("parameter").alias("raw"), "zeit", "value").agg(
        F.count(F.lit(1)).alias("c")
    )
    rows = copies.select(
        "station_id", normalize_parameter("raw").alias("parameter"), "zeit", nan_to_null("value").alias("v"), "c",
        F.when(F.isnan(value), F.col("c")).otherwise(0).alias("c_nan"),
        F.when(value.isNull(), F.col("c")).otherwise(0).alias("c_null"),
    )
    per_row = spread(rows, "station_id", "parameter", "zeit").groupBy("station_id", "parameter", "zeit", "v").agg(
        *[F.sum(c).alias(c) for c in ("c", "c_nan", "c_null")]
    ).join(valid, "parameter", "left")
    masked = v.isNotNull() & F.coalesce(cal.local_date("zeit", offset_hours) < F.col("valid_from"), F.lit(False))
    totals = per_row.groupBy("station_id", "parameter").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("c_nan").alias("n_nan"),
        F.sum("c_null").alias("n_null"),
        F.sum(F.when(masked, F.col("c")).otherwise(0)).alias("n_masked"),
        F.sum(F.when(~masked & (v < 0), F.col("c")).otherwise(0)).alias("n_negative"),
        F.max(F.coalesce("known", F.lit(False))).alias("known"),
    )
    codes = (
        observations.select("station_id", normalize_parameter("parameter").alias("parameter"), F.col("parameter").alias("raw"))
        .distinct()
        .groupBy("station_id", "parameter")
        .agg(F.count(F.lit(1)).alias("n_raw_codes"))
    )
    return totals.join(codes, ["station_id", "parameter"]).select(
        "station_id", "parameter", "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        "n_nan", "n_null", "n_masked", "n_negative", "n_raw_codes", "known",
    )
