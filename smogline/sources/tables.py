"""Declared schemas and loaders for the network's stored tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  Declaring the
schema avoids inference and pins the types the operators rely on; Catalyst
prunes the columns each query reads and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GUIDELINE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("time_agg_field", T.StringType()),
        T.StructField("max_exceedances", T.IntegerType()),
        T.StructField("unit_max_exceedances", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("legend", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("code", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("altitude_m", T.IntegerType()),
            T.StructField("zone", T.StringType()),
            T.StructField("opened", T.DateType()),
            T.StructField("closed", T.DateType()),
        ]
    ),
    "pollutants": T.StructType(
        [
            T.StructField("parameter", T.StringType()),
            T.StructField("name_short", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("name_long", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("valid_from", T.DateType()),
            T.StructField("guidelines", T.ArrayType(GUIDELINE)),
        ]
    ),
    "occasions": T.StructType(
        [
            T.StructField("event_name", T.StringType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("day", T.IntegerType()),
            T.StructField("window_days", T.IntegerType()),
            T.StructField("comment", T.StringType()),
        ]
    ),
    "measurements": T.StructType(
        [
            T.StructField("zeit", T.TimestampType()),
            T.StructField("pm10", T.DoubleType()),
            T.StructField("pm2_5", T.DoubleType()),
            T.StructField("o3", T.DoubleType()),
            T.StructField("nox", T.DoubleType()),
            T.StructField("station", T.LongType()),
            T.StructField("jahr", T.DoubleType()),
        ]
    ),
    "observations": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("parameter", T.StringType()),
            T.StructField("zeit", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "feed_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("station_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "export_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
            T.StructField("station_id", T.LongType()),
        ]
    ),
}

#: The four pollutant columns of the stored wide table, as the feed names them.
STORE_PARAMETERS = ["pm10", "pm2_5", "o3", "nox"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def nan_to_null(c: str) -> F.Column:
    """NaN marks a missing value in the sources; Spark would let it win every
    comparison and poison every mean, so it becomes NULL at the source."""
    return F.when(~F.isnan(F.col(c)), F.col(c))
