"""Percentiles of groups too large for one task.

Spark's exact ``percentile`` merges each group's value counts in a single
task.  That is fine for a station-year (bounded by the hours of a year) but
not for a pool of the whole network, where one parameter can hold a large
share of all rows.  :func:`exact_distribution` finds the same interpolated
values by selection:

1. count rows per (group, value) - the partial aggregate collapses repeats
   before the shuffle;
2. deal these counts to ranges of (group, value). Spark takes the borders from
   a sample of them, so ranges hold about equally many distinct values, however
   densely a group's values lie. The dealt table is stored once in the
   checkpoint folder with each row's range;
3. add up each range of a group: the running totals tell which range holds
   each wanted rank, ``floor(p * (n - 1))`` and the next one;
4. order the values of those ranges only, pick the values at the wanted ranks,
   and interpolate as ``percentile`` does.

Every step after the second is a deterministic function of the stored table,
so a branch recomputed after a lost executor gives the same ranks.

:func:`approx_percentiles` is the one-pass alternative: it interpolates between
the values of a mergeable sketch of bounded size per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.checkpoints import materialize
from smogline.sources.catalog import broadcast_counted


def _value_counts(df: DataFrame, keys: list[str], value: str, bins: int | None) -> DataFrame:
    """How often each group holds each value (``_c``), and the value's range (``_bin``)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    order = [*keys, value]
    dealt = counts.repartitionByRange(bins, *order) if bins else counts.repartitionByRange(*order)
    return materialize(dealt.withColumn("_bin", F.spark_partition_id()))


def exact_distribution(
    df: DataFrame,
    keys: list[str],
    value: str,
    fractions: list[tuple[str, float]],
    bins: int | None = None,
) -> DataFrame:
    """n, mean, min, max and exact percentiles per group.

    Percentiles follow ``percentile``: linear interpolation at rank
    ``p * (n - 1)`` of the sorted non-NULL values.  ``bins`` is the number of
    value ranges; by default there are as many as shuffle partitions, fewer
    for small tables.
    """
    counts = _value_counts(df, keys, value, bins)
    ranges = counts.groupBy(*keys, "_bin").agg(
        F.sum("_c").alias("_n"),
        F.sum(F.col(value) * F.col("_c")).alias("_total"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    groups = ranges.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        (F.sum("_total") / F.sum("_n")).alias("mean"),
        F.min("_min").alias("min"),
        F.max("_max").alias("max"),
    )

    # each percentile is a weighted sum of the values at one or two ranks, counted from 0
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = ranges.select(
        *keys, "_bin", "_n", F.sum("_n").over(group).alias("_all"), (F.sum("_n").over(upto) - F.col("_n")).alias("_before")
    )
    picks = []
    for name, p in fractions:
        at = F.lit(float(p)) * (F.col("_all") - 1)
        low = F.floor(at)
        for rank, weight in ((low, low + 1 - at), (low + 1, at - low)):
            picks.append(F.struct(F.lit(name).alias("name"), rank.alias("rank"), weight.alias("weight")))
    here = F.filter(
        F.array(*picks),
        lambda p: (p.weight > 0) & (p.rank >= F.col("_before")) & (p.rank < F.col("_before") + F.col("_n")),
    )
    wanted = located.select(*keys, "_bin", "_before", here.alias("_picks")).where(F.size("_picks") > 0)

    running = Window.partitionBy(*keys, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_before") + F.col("_upto")
    found = (
        counts.join(broadcast_counted(wanted), [*keys, "_bin"])
        .withColumn("_upto", F.sum("_c").over(running))
        .select(
            *keys, value, F.inline(F.filter("_picks", lambda p: (p.rank >= end - F.col("_c")) & (p.rank < end)))
        )
    )
    percentiles = found.groupBy(*keys).agg(
        *[F.sum(F.when(F.col("name") == name, F.col("weight") * F.col(value))).alias(name) for name, _ in fractions]
    )
    return groups.join(percentiles, keys)


def exact_percentiles(
    df: DataFrame, keys: list[str], value: str, fractions: list[tuple[str, float]], bins: int | None = None
) -> DataFrame:
    """Exact percentiles per group, as columns named by ``fractions``."""
    out = exact_distribution(df, keys, value, fractions, bins)
    return out.select(*keys, *[name for name, _ in fractions])


def approx_percentiles(
    df: DataFrame, keys: list[str], value: str, fractions: list[tuple[str, float]], accuracy: int = 10_000, steps: int = 1_000
) -> DataFrame:
    """``n`` and approximate percentiles per group, from one sketch pass.

    The sketch gives the values at ``steps`` even ranks; each percentile is
    interpolated between the two next to rank ``p * (n - 1)``. That is exact for
    groups of up to ``steps / 2`` values, and off by at most about
    ``1.5 / steps + 1 / accuracy`` in rank for larger ones.
    """
    grid = F.array(*[F.lit((i - 0.25) / steps) for i in range(1, steps + 1)])
    found = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, grid, accuracy).alias("_grid")
    )

    def percentile(p: float) -> F.Column:
        rank = F.lit(float(p)) * (F.col("n") - 1)
        below = F.floor(rank)

        def at(k: F.Column) -> F.Column:
            step = F.floor(F.least(k + 1, F.col("n")) * steps / F.col("n"))
            return F.get("_grid", F.greatest(step, F.lit(1)).cast("int") - 1)

        return at(below) + (rank - below) * (at(below + 1) - at(below))

    return found.select(*keys, "n", *[percentile(p).alias(name) for name, p in fractions])
