"""Readers of the network's landed files: JSON catalogues, feed pages, CSV exports.

Each turns files into the table shape the rest of the library reads, so a
landing folder can feed the same jobs as the stored Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.sources.catalog import broadcast_checked, broadcast_counted
from smogline.sources.tables import GUIDELINE, SCHEMAS


def read_stations_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array of stations ``{id, name, beschreibung, laenge, Breite}``.

    Descriptions hold raw line breaks, so the reader accepts unescaped
    control characters inside strings.
    """
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("beschreibung", T.StringType()),
            T.StructField("laenge", T.DoubleType()),
            T.StructField("Breite", T.DoubleType()),
        ]
    )
    raw = spark.read.schema(schema).option("multiLine", True).option("allowUnquotedControlChars", True).json(path)
    return raw.select(
        F.col("id").alias("station_id"),
        "name",
        F.col("beschreibung").alias("description"),
        F.col("laenge").alias("longitude"),
        F.col("Breite").alias("latitude"),
    )


_PARAMETER_ENTRY = T.StructType(
    [
        T.StructField("name_short", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("name_long", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("valid_from", T.StringType()),
        T.StructField("guidelines", T.ArrayType(GUIDELINE)),
    ]
)


def read_parameters_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON object keyed by parameter code, each entry with names, unit and
    nested guidelines, as the ``pollutants`` table."""
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.explode(F.from_json("value", T.MapType(T.StringType(), _PARAMETER_ENTRY))))
    return entries.select(
        F.col("key").alias("parameter"),
        "value.name_short",
        "value.unit",
        "value.name_long",
        "value.description",
        F.to_date("value.valid_from").alias("valid_from"),
        "value.guidelines",
    )


def _parent_folder(path_col: F.Column) -> F.Column:
    return F.element_at(F.split(path_col, "/"), -2)


def read_feed_files(spark: SparkSession, path: str, stations: DataFrame) -> DataFrame:
    """Feed responses saved one per file under a folder per station code, as
    the ``feed_pages`` table.  The page id is a hash of the file path and
    ``fetched_at`` the file's modification time."""
    files = spark.read.format("binaryFile").load(path)
    codes = broadcast_checked(stations.select("station_id", "code"))
    pages = files.select(
        F.col("path"),
        F.col("modificationTime").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("body"),
        _parent_folder(F.col("path")).alias("code"),
    ).join(codes, "code")
    return pages.select(
        F.xxhash64("path").alias("page_id"), "station_id", "fetched_at", "body"
    ).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["feed_pages"].fields])


def read_export_files(spark: SparkSession, path: str, stations: DataFrame) -> DataFrame:
    """CSV exports saved under a folder per station code, as ``export_lines``
    rows (file_name, line_no, line, station_id).

    Large files are read by many tasks, each a block of the file. A line's number
    is its place in its block plus the lines of the file's earlier blocks.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file_name", "block")
        .agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
        .select("file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    codes = broadcast_checked(stations.select("station_id", "code"))
    numbered = lines.join(broadcast_counted(blocks), ["file_name", "block"])
    return numbered.withColumn("code", _parent_folder(F.col("file_name"))).join(codes, "code").select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line", "station_id"
    )
