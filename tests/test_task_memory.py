"""Readings are dealt out by series and year before they are grouped. All rows are made up for the tests."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from smogline.operators import  reshape
from smogline.operators.buckets import by_series_year
from smogline.sources.readings import clean_readings
from tests.helpers import pollutants, readings, utc
COUNTED = ["station_breach_ranking", "zone_compliance"]


def made_up(spark):
    return readings(spark, [(s, p, utc(y, 3, d), float(d)) for s in (1, 2) for p in "pq" for y in (2019, 2020) for d in range(1, 29)])


def test_a_year_of_a_series_is_in_one_of_many_parts(spark):
    sent = by_series_year(made_up(spark).distinct())
    parts = sent.select("station_id", "parameter", F.year("zeit"), F.spark_partition_id()).distinct().collect()
    assert len(parts) == 8
    assert len({r[3] for r in parts}) > 1


def merged_shuffles(rows, column: str) -> list[str]:
    """Shuffles by this column whose parts Spark may merge into few large ones."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        rows.explain()
    return [line for line in plan.getvalue().splitlines() if "ENSURE_REQUIREMENTS" in line and column in line]


def test_copies_from_many_parts_count_once(spark):
    raw = readings(spark, [(1, p, utc(2020, 1, 1), v) for p in ("p", " P") for v in (0.0, -0.0, 5.0, None, float("nan"))] * 20)
    rows = clean_readings(raw.repartition(7), pollutants(spark)).collect()
    assert sorted((r.value is not None, r.value or 0.0) for r in rows) == [(False, 0.0), (True, 0.0), (True, 5.0)]
