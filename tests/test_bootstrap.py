"""Bootstrap bands: the point curve against a direct product-limit computation,
replicate spread against Greenwood's formula, and repeatability."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelflife.operators.bootstrap import survival_bands
from shelflife.plans import queries as q


def direct_survival(rows, horizon):
    """Product-limit survival at ``horizon`` and its Greenwood standard error, one subject at a time."""
    s, var_sum = 1.0, 0.0
    for t in sorted({a for a, e in rows if e and a <= horizon}):
        n = sum(1 for a, _ in rows if a >= t)
        d = sum(1 for a, e in rows if e and a == t)
        s *= 1 - d / n
        if n > d:
            var_sum += d / (n * (n - d))
    return s, s * math.sqrt(var_sum)


def make_rows(seed=1, n=400):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else "cold"  # two thirds of the rows in one group
        life, cut = int(rng.exponential(45 if g == "hot" else 80)), int(rng.integers(10, 150))
        rows.append((g, min(life, cut), life <= cut))
    rows += [(None, 3, True), (None, 40, False), (None, 40, True)]  # a null group with a tie
    return rows


def bands(spark, rows, **kw):
    df = spark.createDataFrame(rows, "g string, last_age int, is_event boolean")
    return survival_bands(df, "g", **kw).collect()


def test_point_survival_matches_direct_product_limit(spark):
    rows = make_rows()
    got = bands(spark, rows, replicates=50)
    assert [r["g"] for r in got][-4:] == [None] * 4
    for r in got:
        of = [(a, e) for g, a, e in rows if g == r["g"]]
        assert r["survival"] == pytest.approx(direct_survival(of, r["horizon"])[0], rel=1e-12)
        assert r["lower"] <= r["upper"]
        assert r["replicates"] == 50


def test_bootstrap_spread_is_close_to_greenwood(spark):
    rows = make_rows(seed=4, n=1500)
    for r in bands(spark, rows, replicates=2000, horizons=(30, 60)):
        if r["g"] is None:
            continue
        of = [(a, e) for g, a, e in rows if g == r["g"]]
        _, se = direct_survival(of, r["horizon"])
        assert r["boot_se"] == pytest.approx(se, rel=0.15)
        assert r["lower"] < r["survival"] < r["upper"]


def test_bands_are_repeatable(spark):
    rows = make_rows(seed=9, n=200)
    assert bands(spark, rows, replicates=100) == bands(spark, rows[::-1], replicates=100)


def test_bootstrap_survival_ci_on_tables(spark, data_dir):
    got = q.bootstrap_survival_ci(spark, str(data_dir / "sf0.001")).collect()
    assert {r["horizon"] for r in got} == {30, 60, 90, 120}
    by_key = {}
    for r in got:
        assert 0.0 <= r["lower"] <= r["upper"] <= 1.0
        by_key.setdefault(r["category_key"], []).append(r["survival"])
    for curve in by_key.values():
        assert curve == sorted(curve, reverse=True)
