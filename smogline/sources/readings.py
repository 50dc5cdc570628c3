"""The canonical long-form ``readings`` table.

``readings(station_id bigint, parameter string, zeit timestamp, value double)``
holds one row per distinct reading.  Two sources feed it:

* the long-form observations of the network, whose parameter codes vary in
  case and surrounding blanks, and
* the stored wide table of the feed-connected stations, unpivoted.

Both get the same cleaning: NaN becomes NULL, a value dated (local date)
before its parameter's ``valid_from`` becomes NULL while the reading stays,
and identical rows count once.  The copies of a row meet in one task, which
keeps a single one of them in memory however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.calendar import DEFAULT_OFFSET_HOURS, local_date
from smogline.operators.buckets import spread
from smogline.sources.catalog import broadcast_checked, normalize_parameter, validity
from smogline.sources.tables import STORE_PARAMETERS, nan_to_null

READING_COLUMNS = ["station_id", "parameter", "zeit", "value"]


def mask_invalid(df: DataFrame, pollutants: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Blank values dated before their parameter's ``valid_from``; rows stay.

    Unknown parameters have no validity start, and a row without a time is
    not known to be early; both keep their values.
    """
    valid = broadcast_checked(validity(pollutants))
    joined = df.join(valid, "parameter", "left")
    before = F.coalesce(local_date("zeit", offset_hours) < F.col("valid_from"), F.lit(False))
    return joined.withColumn("value", F.when(~before, F.col("value"))).drop("valid_from")


def distinct_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """Each of ``n_rows`` rows once, with tables of rows that don't grow with their number.

    A scan task can read tens of millions of readings from one file, and few
    shuffled bytes hold as many, so rows are dealt out by their values before
    any task builds a table of them, to more tasks the more rows there are.
    """
    return spread(rows, *rows.columns, n_rows=n_rows).distinct()


def clean_readings(
    raw: DataFrame,
    pollutants: DataFrame,
    offset_hours: int = DEFAULT_OFFSET_HOURS,
    station_col: str = "station_id",
) -> DataFrame:
    """Normalise codes, NULL out NaN and invalid periods, drop identical rows.

    The rows are counted first; for stored tables that reads no column.
    """
    normalized = raw.select(
        F.col(station_col).alias("station_id"),
        normalize_parameter("parameter").alias("parameter"),
        "zeit",
        nan_to_null("value").alias("value"),
    )
    return distinct_rows(mask_invalid(normalized, pollutants, offset_hours), raw.count())


def observation_readings(
    observations: DataFrame, pollutants: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Readings of the long-form observations."""
    return clean_readings(observations, pollutants, offset_hours)


def unpivot_store(measurements: DataFrame, parameters=STORE_PARAMETERS) -> DataFrame:
    """Wide stored rows to long form: four rows per input row, NULLs and repeats kept.

    ``station`` becomes ``station_id``; the stale ``jahr`` column is dropped;
    NaN becomes NULL.  No validity mask is applied.
    """
    long = measurements.select(
        F.col("station").alias("station_id"),
        "zeit",
        *[F.col(p).cast("double") for p in parameters],
    ).unpivot(["station_id", "zeit"], list(parameters), "parameter", "value")
    return long.select("station_id", "zeit", "parameter", nan_to_null("value").alias("value"))


def store_readings(
    measurements: DataFrame, pollutants: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS
) -> DataFrame:
    """Readings of the stored wide table, cleaned like the observations."""
    long = unpivot_store(measurements)
    return clean_readings(long, pollutants, offset_hours)


def load_readings_store(spark, path: str, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Cleaned readings written by the readings store job, optionally limited
    to local years (partition pruning skips the other years' folders).

    The store is already cleaned and de-duplicated, so operators can run on it
    directly without another de-duplication shuffle.
    """
    df = spark.read.parquet(path)
    if first_year is not None:
        df = df.where(F.col("year") >= first_year)
    if last_year is not None:
        df = df.where(F.col("year") <= last_year)
    return df.select(*READING_COLUMNS)
