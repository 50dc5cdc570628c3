"""Pages of the open-data feed: parse, flatten, validate.

A page is one JSON response ``{"nhits", "parameters", "records": [{"recordid",
"fields": {...}, "record_timestamp"}]}`` saved with the station whose landing
folder it came from.  Parsing is ``from_json`` against a declared schema; a
body that is not one object with a ``records`` array (a truncated response, or
text after the object, for instance) parses to NULL records and is quarantined.
A record that isn't an object has only NULL fields and costs the others nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.sources.catalog import broadcast_counted

#: Feed field names of the four pollutants, and the stored column each fills.
FEED_FIELDS = [
    ("pm10_stundenmittelwerte_ug_m3", "pm10"),
    ("pm2_5_stundenmittelwerte_ug_m3", "pm2_5"),
    ("o3_stundenmittelwerte_ug_m3", "o3"),
    ("no2_stundenmittelwerte_ug_m3", "no2"),
]

#: ISO 8601 time with an offset: seconds and their fraction may be missing,
#: and the offset is 'Z', '+02:00', '+0200' or '+02'.
ISO_WITH_OFFSET = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(?:(Z)|([+-]\d{2}):?(\d{2})?)$"

RECORD = T.StructType(
    [
        T.StructField("recordid", T.StringType()),
        T.StructField(
            "fields",
            T.StructType(
                [T.StructField("datum_zeit", T.StringType())]
                + [T.StructField(name, T.DoubleType()) for name, _ in FEED_FIELDS]
            ),
        ),
    ]
)
#: Records are read as text first, so that one of another kind doesn't spoil its page.
PAGES = T.ArrayType(T.StructType([T.StructField("records", T.ArrayType(T.StringType()))]))

FEED_ROW_COLUMNS = ["station", "zeit", "pm10", "pm2_5", "o3", "nox"]


def parse_iso_instant(text: F.Column) -> F.Column:
    """Instant of an ISO 8601 text with offset; NULL if it does not parse."""

    def part(n: int) -> F.Column:
        return F.regexp_extract(text, ISO_WITH_OFFSET, n)

    def default(n: int, value: str) -> F.Column:
        return F.when(part(n) == "", F.lit(value)).otherwise(part(n))

    zone = F.when(part(3) == "Z", F.lit("Z")).otherwise(F.concat(part(4), F.lit(":"), default(5, "00")))
    return F.when(text.rlike(ISO_WITH_OFFSET), F.concat(part(1), default(2, ":00"), zone)).try_cast("timestamp")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed into ``records`` (NULL if unreadable).

    The parser stops after the first object. As the only element of an array,
    a body with anything after it is no valid JSON, or more than one element.
    """
    parsed = pages.withColumn("_pages", F.from_json(F.concat(F.lit("["), "body", F.lit("]")), PAGES))
    texts = F.when(F.size("_pages") == 1, F.get("_pages", F.lit(0)).getField("records"))
    return parsed.withColumn("records", F.transform(texts, lambda r: F.from_json(r, RECORD))).drop("body", "_pages")


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON object with a records array."""
    return parse_pages(pages).where(F.col("records").isNull()).select(
        "page_id", "station_id", "fetched_at", F.lit("unparsable").alias("reason")
    )


def feed_records(pages: DataFrame) -> DataFrame:
    """Every record of every parsable page, as delivered, with its position."""
    parsed = parse_pages(pages).where(F.col("records").isNotNull())
    exploded = parsed.select(
        "page_id", "station_id", "fetched_at", F.posexplode("records").alias("record_index", "r")
    )
    return exploded.select(
        "page_id",
        F.col("record_index").cast("int").alias("record_index"),
        "station_id",
        "fetched_at",
        F.col("r.recordid").alias("recordid"),
        F.col("r.fields.datum_zeit").alias("datum_zeit"),
        parse_iso_instant(F.col("r.fields.datum_zeit")).alias("ts"),
        *[F.col(f"r.fields.{name}").alias(col) for name, col in FEED_FIELDS],
    )


def gate(records: DataFrame, gate_column: str = "pm2_5") -> F.Column:
    """A record is usable if its gate value is above 0 and its time parses."""
    return (F.col(gate_column) > 0) & F.col("ts").isNotNull()


def feed_rows(records: DataFrame, gate_column: str = "pm2_5", keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable records renamed to stored columns (no2 fills nox)."""
    return records.where(gate(records, gate_column)).select(
        *keep,
        F.col("station_id").alias("station"),
        F.col("ts").alias("zeit"),
        "pm10",
        "pm2_5",
        "o3",
        F.col("no2").alias("nox"),
    )


def feed_normalized(pages: DataFrame, gate_column: str = "pm2_5") -> DataFrame:
    """Distinct validated feed rows: positive gate value, parsed time, station
    from the landing folder.  A page lacking the gate field yields nothing."""
    return feed_rows(feed_records(pages), gate_column).distinct()


def newer_than_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows strictly later than their station's latest stored ``zeit``; all
    rows of stations without stored rows.

    The high-water marks form one row per station: they are stored once and
    broadcast behind a row count, so the rows are never shuffled by station.
    """
    hwm = broadcast_counted(stored.groupBy("station").agg(F.max("zeit").alias("_hwm")))
    joined = rows.join(hwm, "station", "left")
    return joined.where(F.col("_hwm").isNull() | (F.col("zeit") > F.col("_hwm"))).drop("_hwm")
