"""Metadata catalogues: stations, parameters with their limits, recurring occasions.

Catalogues are tiny next to the readings.  Joins against them are broadcast,
but only after :func:`broadcast_checked` has counted the rows; beyond the
bound the planner is left to pick a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest catalogue that is broadcast to every task, by rows and by the
#: optimizer's size estimate.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

#: Customary order of the network's parameters in wide tables.
PARAMETER_ORDER = [
    "pm10", "pm2_5", "pm1", "o3", "no2", "no", "nox", "so2", "co", "benzene", "toluene", "xylene",
    "nh3", "bc", "pn", "temp", "rh", "ws",
]

#: Limit basis per aggregation field of the parameter catalogue:
#: annual mean (jahr), daily mean (datum), hourly value (stunde).
BASIS_BY_FIELD = {"jahr": "year", "datum": "day", "stunde": "hour"}


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``, or None when it has none.

    File sources report their size on disk; a source without statistics
    reports Spark's default, which is treated as unknown.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    default = int(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    return None if size >= default else size


def broadcast_checked(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Broadcast ``df`` only behind a size check, else leave the join strategy
    to the planner (sort-merge or shuffled hash join).

    The check uses the optimizer's estimate when there is one, which costs no
    job; otherwise it counts the rows.
    """
    size = estimated_bytes(df)
    if size is not None:
        return F.broadcast(df) if size <= max_bytes else df
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_counted(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Store a small derived table once and broadcast it if its row count is
    within ``max_rows``; beyond that the planner picks a shuffle join.

    For one-row-per-key tables derived from large inputs (a station's latest
    hour, a file's header), whose size estimate is the input's: counting the
    stored rows proves the bound, and the join never shuffles the large side
    by a key that may hold a large share of its rows.
    """
    from smogline.checkpoints import materialize

    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def station_catalog(stations: DataFrame) -> DataFrame:
    """Stations in canonical form for lookups; names lose surrounding blanks."""
    return stations.select(
        "station_id",
        F.trim("name").alias("name"),
        "description",
        "longitude",
        "latitude",
    )


def normalize_parameter(c: str = "parameter") -> F.Column:
    """Parameter codes compare ignoring case and surrounding white space."""
    return F.lower(F.trim(F.col(c)))


def parameter_catalog(pollutants: DataFrame) -> DataFrame:
    """One row per parameter with its validity start, names and unit."""
    return pollutants.select(
        normalize_parameter("parameter").alias("parameter"),
        "name_short",
        "name_long",
        "unit",
        "valid_from",
    )


def validity(pollutants: DataFrame) -> DataFrame:
    """(parameter, valid_from): values dated before valid_from are invalid."""
    return pollutants.select(normalize_parameter("parameter").alias("parameter"), "valid_from")


def _basis(field: F.Column) -> F.Column:
    expr = F.lit(None).cast("string")
    for fld, basis in BASIS_BY_FIELD.items():
        expr = F.when(field == fld, F.lit(basis)).otherwise(expr)
    return expr


def guidelines(pollutants: DataFrame) -> DataFrame:
    """Every limit nested in the parameter catalogue, one row each, with the raw
    aggregation field kept for grain matching."""
    flat = pollutants.select(
        normalize_parameter("parameter").alias("parameter"),
        F.explode("guidelines").alias("g"),
    )
    return flat.select(
        "parameter",
        F.col("g.name").alias("limit_name"),
        F.col("g.time_agg_field").alias("time_agg_field"),
        _basis(F.col("g.time_agg_field")).alias("basis"),
        F.col("g.value").alias("threshold"),
        F.col("g.max_exceedances").alias("allowed"),
        F.col("g.legend").alias("legend"),
    )


def limits_catalog(pollutants: DataFrame) -> DataFrame:
    """Limits flattened to (parameter, limit_name, basis, threshold, allowed, legend)."""
    return guidelines(pollutants).select(
        "parameter", "limit_name", "basis", "threshold", "allowed", "legend"
    )


def limits_on(pollutants: DataFrame, basis: str) -> DataFrame:
    """The limits evaluated on one basis: 'year', 'day' or 'hour'."""
    return (
        guidelines(pollutants)
        .where(F.col("basis") == basis)
        .select("parameter", "limit_name", "basis", "threshold", "allowed")
    )


def daily_limit(pollutants: DataFrame) -> DataFrame:
    """(parameter, daily_limit): the strictest daily-mean limit of each parameter."""
    return (
        limits_on(pollutants, "day")
        .groupBy("parameter")
        .agg(F.min("threshold").alias("daily_limit"))
    )
