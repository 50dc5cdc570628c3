"""Raw lines of ';'-separated CSV exports of stations being on-boarded.

Lines arrive as rows ``(file_name, line_no, line, station_id)``; line 1 of a
file is its header and columns are found by header name, since the column
order differs between export layouts.  The header of each file is joined to
its lines, so files of any layout parse in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.sources.catalog import broadcast_counted
from smogline.sources.feed import parse_iso_instant

#: Export header names of the time column and of the three loaded values.
TIME_HEADER = "Datum/Zeit"
VALUE_HEADERS = [
    ("PM10 (Stundenmittelwerte)", "pm10"),
    ("PM2.5 (Stundenmittelwerte)", "pm2_5"),
    ("O3 (Stundenmittelwerte)", "o3"),
]

#: A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

EXPORT_ROW_COLUMNS = ["station", "zeit", "pm10", "pm2_5", "o3"]


def _clean(line: F.Column) -> F.Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r$", "")


def _fields(text: F.Column) -> F.Column:
    return F.transform(F.split(text, ";", -1), lambda x: F.trim(x))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its fields located by header name and a verdict.

    Columns: file_name, line_no, station_id, kind ('blank', 'header',
    'reject' or 'data'), reason (for rejects), zeit, pm10, pm2_5, o3.
    Copies of one (file_name, line_no) count once.
    """
    unique = lines.dropDuplicates(["file_name", "line_no"])
    text = _clean(F.col("line"))
    headers = broadcast_counted(
        unique.where(F.col("line_no") == 1).select("file_name", _fields(text).alias("header"))
    )
    body = unique.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "station_id", text.alias("text"), _fields(text).alias("fields")
    )
    rows = body.join(headers, "file_name", "left")

    def field(name: str) -> F.Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))

    time_text = field(TIME_HEADER)
    zeit = parse_iso_instant(time_text)
    values = {col: field(name) for name, col in VALUE_HEADERS}
    bad_value = F.lit(False)
    for v in values.values():
        bad_value = bad_value | ((F.coalesce(v, F.lit("")) != "") & ~v.rlike(DECIMAL))
    wrong_count = F.col("header").isNull() | (F.size("fields") != F.size("header"))

    reason = (
        F.when(wrong_count, F.lit("field_count"))
        .when(zeit.isNull(), F.lit("bad_time"))
        .when(bad_value, F.lit("bad_value"))
    )
    kind = (
        F.when(F.trim(F.col("text")) == "", F.lit("blank"))
        .when(F.col("fields") == F.col("header"), F.lit("header"))
        .when(reason.isNotNull(), F.lit("reject"))
        .otherwise(F.lit("data"))
    )
    number = {col: F.when(v != "", v.cast("double")) for col, v in values.items()}
    return rows.select(
        "file_name", "line_no", "station_id",
        kind.alias("kind"),
        F.when(kind == "reject", reason).alias("reason"),
        zeit.alias("zeit"),
        *[number[col].alias(col) for _, col in VALUE_HEADERS],
    )


def export_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with the first failed test as reason."""
    return classify_lines(lines).where(F.col("kind") == "reject").select(
        "file_name", "line_no", "station_id", "reason"
    )


def export_rows(lines: DataFrame) -> DataFrame:
    """Stored hourly rows of the exports: every valid data line with a PM10
    value, values raw; rows are kept as often as lines give them."""
    data = classify_lines(lines).where((F.col("kind") == "data") & F.col("pm10").isNotNull())
    return data.select(F.col("station_id").alias("station"), "zeit", "pm10", "pm2_5", "o3")
