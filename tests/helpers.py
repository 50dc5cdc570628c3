"""Small builders of readings and catalogues for edge-case tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from smogline.sources.tables import GUIDELINE

UTC = dt.timezone.utc


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def local(*args) -> dt.datetime:
    """A local (UTC+01:00) wall time as an aware instant."""
    return dt.datetime(*args, tzinfo=dt.timezone(dt.timedelta(hours=1)))


def readings(spark: SparkSession, rows) -> DataFrame:
    """rows: (station_id, parameter, zeit, value)."""
    return spark.createDataFrame(rows, "station_id bigint, parameter string, zeit timestamp, value double")


def pollutants(spark: SparkSession, limits=(), valid_from=None) -> DataFrame:
    """A catalogue of parameter 'p' (and 'q') with the given guidelines.

    limits: (parameter, name, time_agg_field, allowed, threshold).
    """
    by_param: dict[str, list] = {"p": [], "q": []}
    for parameter, name, field, allowed, threshold in limits:
        by_param.setdefault(parameter, []).append((name, field, allowed, "num", threshold, name, None, None))
    rows = [
        (p, p.upper(), "ug", p, None, (valid_from or {}).get(p), g or None) for p, g in by_param.items()
    ]
    schema = (
        "parameter string, name_short string, unit string, name_long string, description string, "
        f"valid_from date, guidelines array<{GUIDELINE.simpleString()}>"
    )
    return spark.createDataFrame(rows, schema)
