"""Distribution statistics and percentile operators."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from smogline.operators import quantiles


@pytest.mark.parametrize("bins", [1, 3, 1024])
def test_exact_percentiles_match_percentile_with_a_hot_group(spark, bins):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 300)) / 10) for _ in range(4000)]
    rows += [("cold", float(rng.randint(0, 50))) for _ in range(7)]
    rows += [("one", 4.25), ("tied", 2.0), ("tied", 2.0), ("tied", 2.0), ("nulls", None), ("nulls", 1.0)]
    rows += [("tail", v) for v in (-3.5, -0.0, 0.0, 0.4, 1e-300, 2.0, 2.0, 7.5, 1e6, 3.2e9)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    fr = [("p05", 0.05), ("p50", 0.5), ("p95", 0.95), ("p99", 0.99), ("p00", 0.0), ("p100", 1.0)]
    got = {r.g: r for r in quantiles.exact_percentiles(df, ["g"], "value", fr, bins=bins).collect()}
    brute = df.groupBy("g").agg(F.percentile("value", F.array(*[F.lit(p) for _, p in fr])).alias("q")).collect()
    assert set(got) == {r.g for r in brute}
    for r in brute:
        for i, (name, _) in enumerate(fr):
            assert got[r.g][name] == pytest.approx(r.q[i], rel=1e-12, abs=1e-12), (r.g, name)


def test_approx_percentiles_stay_within_the_rank_band(spark):
    rng = random.Random(11)
    rows = [("big", rng.gauss(30, 10)) for _ in range(20000)] + [("small", float(v)) for v in (1, 2, 3)]
    df = spark.createDataFrame(rows, "g string, value double")
    fr = [("a05", 0.05), ("a50", 0.5), ("a95", 0.95), ("a99", 0.99)]
    approx = {r.g: r for r in quantiles.approx_percentiles(df, ["g"], "value", fr).collect()}
    for g in ("big", "small"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)

        def exact(f):
            f = min(max(f, 0.0), 1.0)
            pos = f * (n - 1)
            lo, hi = int(pos), min(int(pos) + 1, n - 1)
            return values[lo] + (values[hi] - values[lo]) * (pos - lo)

        assert approx[g].n == n
        for name, p in fr:
            assert exact(p - 0.01) - 1e-9 <= approx[g][name] <= exact(p + 0.01) + 1e-9, (g, name)


def test_approx_percentiles_of_large_groups_only(spark):
    rng = random.Random(5)
    rows = [("a", rng.uniform(0, 100)) for _ in range(5000)] + [("b", rng.expovariate(0.1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, value double")
    out = {r.g: r for r in quantiles.approx_percentiles(df, ["g"], "value", [("a50", 0.5)]).collect()}
    for g in ("a", "b"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        lo, hi = values[int(0.49 * (n - 1))], values[int(0.51 * (n - 1)) + 1]
        assert out[g].n == n and lo <= out[g].a50 <= hi


@settings(max_examples=15, deadline=None)
@given(
    hs.lists(
        hs.tuples(
            hs.sampled_from(["a", "b", "c"]),
            hs.one_of(
                hs.floats(min_value=-1e3, max_value=1e3, allow_nan=False),
                hs.sampled_from([0.0, 1.5, 1.5, 2.0, 1e9, -1e9]),
            ),
        ),
        min_size=1,
        max_size=60,
    ),
    hs.sampled_from([1, 2, 16, 1024]),
)
def test_exact_distribution_matches_numpy(spark, rows, bins):
    df = spark.createDataFrame(rows, "g string, value double")
    fr = [("p05", 0.05), ("p50", 0.5), ("p99", 0.99)]
    got = {r.g: r for r in quantiles.exact_distribution(df, ["g"], "value", fr, bins=bins).collect()}
    for g in {k for k, _ in rows}:
        values = np.array([v for k, v in rows if k == g])
        assert got[g].n == len(values)
        assert got[g].min == values.min() and got[g].max == values.max()
        for name, p in fr:
            assert got[g][name] == pytest.approx(np.percentile(values, p * 100), rel=1e-9, abs=1e-6)


def test_ranges_of_a_dense_group_hold_equally_many_values(spark):
    # nearly all values lie within a thousandth, a few far away
    dense = spark.range(40_000).select(F.lit("g").alias("g"), (1 + F.col("id") / 4e7).alias("v"))
    far = spark.range(100).select(F.lit("g").alias("g"), (F.col("id") * 1e6).alias("v"))
    sizes = [r["count"] for r in quantiles._value_counts(dense.union(far), ["g"], "v", 16).groupBy("_bin").count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 2 * np.median(sizes)
