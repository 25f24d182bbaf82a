"""Distribution statistics against direct computations on small groups."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from runcost.operators.stats import box_statistics, density_curves, summary_statistics, value_range


def frame(spark, groups):
    rows = [(g, None if v is None else float(v)) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "g string, v double")


def test_summary_statistics_exact(spark):
    df = frame(spark, {"a": [3, 4, 4, 15], "b": [7], "c": [None, 2.0, float("nan"), 2.0]})
    got = {r.g: r for r in summary_statistics(df, ["g"], "v").collect()}
    a = got["a"]
    assert (a.mean, a.median, a.q1, a.q3, a.iqr, a.min, a.max) == (6.5, 4.0, 3.75, 6.75, 3.0, 3.0, 15.0)
    assert a.std == pytest.approx(5.686241, abs=1e-6)
    assert got["b"].std is None and got["b"].median == 7.0
    assert got["c"].mean == 2.0 and got["c"].std == 0.0


def test_summary_statistics_match_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {f"g{i}": list(np.round(rng.gamma(2.0, 30.0, size=int(rng.integers(1, 60))), 1)) for i in range(12)}
    got = {r.g: r for r in summary_statistics(frame(spark, groups), ["g"], "v").collect()}
    for g, values in groups.items():
        arr = np.array(values)
        q1, med, q3 = np.quantile(arr, [0.25, 0.5, 0.75])
        assert got[g].median == pytest.approx(med) and got[g].q1 == pytest.approx(q1) and got[g].q3 == pytest.approx(q3)
        assert got[g].mean == pytest.approx(arr.mean())
        if len(arr) > 1:
            assert got[g].std == pytest.approx(arr.std(ddof=1))


def test_approximate_quartiles_stay_within_rank_bound(spark):
    rng = np.random.default_rng(3)
    values = list(rng.integers(0, 5000, size=4000).astype(float))
    got = summary_statistics(frame(spark, {"a": values}), ["g"], "v", approximate=True).first()
    ordered = sorted(values)
    n = len(ordered)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        value = getattr(got, name)
        ranks = [i for i, x in enumerate(ordered) if x == value]
        assert ranks and min(abs(r - p * (n - 1)) for r in ranks) <= 0.01 * n
    assert got.iqr == got.q3 - got.q1
    assert got.mean == pytest.approx(np.mean(values))


def test_box_statistics(spark):
    df = frame(spark, {"a": [3, 4, 4, 5, 15], "b": [1, 1, 1]})
    got = {r.g: r for r in box_statistics(df, ["g"], "v").collect()}
    a = got["a"]
    assert (a.q1, a.median, a.q3, a.whisker_low, a.whisker_high, list(a.outliers)) == (4.0, 4.0, 5.0, 3.0, 5.0, [15.0])
    assert list(got["b"].outliers) == []


def test_density_curves(spark):
    values = [1.0, 2.0, 2.0, 5.0]
    got = sorted(density_curves(frame(spark, {"a": values, "flat": [0, 0, 0], "one": [4]}), ["g"], "v").collect(), key=lambda r: r.point)
    assert {r.g for r in got} == {"a"}
    assert len(got) == 100
    arr = np.array(values)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    for r in (got[0], got[37], got[99]):
        x = arr.min() - 2 * h + r.point * (arr.max() - arr.min() + 4 * h) / 99
        expected = np.exp(-(((x - arr) / h) ** 2) / 2).sum() / (len(arr) * h * math.sqrt(2 * math.pi))
        assert r.x == pytest.approx(x) and r.density == pytest.approx(expected)


def test_equal_values_have_zero_spread(spark):
    # 0.1 * 3 / 3 is not exactly 0.1 in binary floating point, so the mean alone would leave a
    # tiny spread; equal values must still give a standard deviation of exactly 0 and no curve.
    df = frame(spark, {"tenth": [0.1, 0.1, 0.1], "pair": [1.0, 3.0]})
    got = {r.g: r for r in summary_statistics(df, ["g"], "v").collect()}
    assert got["tenth"].std == 0.0 and got["tenth"].iqr == 0.0
    assert got["pair"].std == pytest.approx(math.sqrt(2.0))
    assert {r.g for r in density_curves(df, ["g"], "v").collect()} == {"pair"}


def test_box_statistics_keep_a_null_group(spark):
    df = frame(spark, {None: [1, 2, 2, 3, 40], "x": [5, 5]})
    got = {r.g: r for r in box_statistics(df, ["g"], "v").collect()}
    assert set(got) == {None, "x"}
    assert (got[None].q1, got[None].median, got[None].q3, list(got[None].outliers)) == (2.0, 2.0, 3.0, [40.0])
    assert got[None].whisker_low == 1.0 and got[None].whisker_high == 3.0
    assert list(got["x"].outliers) == [] and got["x"].whisker_low == 5.0


def test_value_ranges_never_fall_and_split_a_group(spark):
    """A label whose 20,000 runtimes all differ is ranked in many ranges, none with a large share of it."""
    rng = np.random.default_rng(5)
    ends = [0.0, 1e-9, -1e-9, 1e300, -1e300, *(2.0**k * (1 + e) for k in range(-8, 9) for e in (-1e-16, 0, 1e-15))]
    values = sorted([*rng.lognormal(4, 1, 20_000), *(-rng.lognormal(0, 2, 100)), *ends])
    df = frame(spark, {"a": values})
    ranges = [r.at for r in df.orderBy("v").select(value_range(F.col("v")).alias("at")).collect()]
    assert ranges == sorted(ranges)
    assert max(np.unique(ranges, return_counts=True)[1]) < 60
    got = summary_statistics(df, ["g"], "v").first()
    assert [got.q1, got.median, got.q3] == pytest.approx(list(np.quantile(values, [0.25, 0.5, 0.75])))
