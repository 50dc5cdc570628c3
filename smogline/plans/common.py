"""Shared pieces of the jobs: table loading and output schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.sources.readings import observation_readings, store_readings
from smogline.sources.tables import load


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema`` ("name type, ...") in order."""
    cols = []
    for part in schema.split(","):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype.strip()).alias(name))
    return df.select(*cols)


def network_readings(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned long-form readings of the network's observations."""
    return observation_readings(load(spark, base, "observations"), load(spark, base, "pollutants"))


def stored_readings(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned long-form readings of the stored wide table."""
    return store_readings(load(spark, base, "measurements"), load(spark, base, "pollutants"))


def pollutants(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "pollutants")
