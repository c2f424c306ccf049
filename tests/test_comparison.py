"""The log-rank test against a direct per-age computation over the subjects."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelflife.operators.comparison import chi2_upper_tail, log_rank_test
from shelflife.plans import queries as q


def brute_log_rank(rows):
    """rows: (group, age, is_event). Groups ordered ascending, None last."""
    groups = sorted({g for g, _, _ in rows}, key=lambda g: (g is None, g))
    times = sorted({t for _, t, e in rows if e})
    k = len(groups) - 1
    u = np.zeros(len(groups))
    v = np.zeros((len(groups), len(groups)))
    for t in times:
        n = np.array([sum(1 for g2, a, _ in rows if g2 == g and a >= t) for g in groups], float)
        d = np.array([sum(1 for g2, a, e in rows if g2 == g and a == t and e) for g in groups], float)
        big_n, big_d = n.sum(), d.sum()
        u += d - n * big_d / big_n
        if big_n > 1:
            c = big_d * (big_n - big_d) / (big_n - 1)
            v += c * (np.diag(n / big_n) - np.outer(n / big_n, n / big_n))
    if k < 1:
        return len(groups), float("nan"), k
    stat = float(u[:k] @ np.linalg.pinv(v[:k, :k]) @ u[:k])
    return len(groups), stat, k


def check(spark, rows):
    df = spark.createDataFrame(rows, "g string, last_age int, is_event boolean")
    got = log_rank_test(df, "g").collect()
    assert len(got) == 1
    n_groups, stat, k = brute_log_rank(rows)
    assert got[0]["n_groups"] == n_groups
    assert got[0]["df"] == k
    assert got[0]["statistic"] == pytest.approx(stat, rel=1e-9, abs=1e-12)
    assert got[0]["p_value"] == pytest.approx(chi2_upper_tail(stat, k), rel=1e-9)


def test_chi2_tail_known_quantiles():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(5.991464547107979, 2) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(0.5, 3) == pytest.approx(0.918891411654, rel=1e-9)
    assert chi2_upper_tail(40.0, 4) == pytest.approx(math.exp(-20.0) * (1 + 20.0), rel=1e-9)


def test_log_rank_small_groups_with_ties_nulls_and_no_events(spark):
    rows = [
        ("a", 0, True), ("a", 3, True), ("a", 3, True), ("a", 5, False), ("a", 9, True),
        ("b", 1, False), ("b", 3, True), ("b", 7, True), ("b", 7, False), ("b", 12, False),
        (None, 2, True), (None, 3, False), (None, 20, True),
        ("c", 4, False), ("c", 6, False),  # a group with no event still counts
    ]
    check(spark, rows)


def test_log_rank_two_groups(spark):
    rng = np.random.default_rng(7)
    rows = [(("x", "y")[i % 2], int(rng.integers(0, 30)), bool(rng.random() < 0.7)) for i in range(200)]
    check(spark, rows)


def test_log_rank_single_group_has_no_statistic(spark):
    got = log_rank_test(spark.createDataFrame([("a", 1, True)], "g string, last_age int, is_event boolean"),
                        "g").collect()
    assert got[0]["n_groups"] == 1 and got[0]["df"] == 0
    assert got[0]["statistic"] is None or math.isnan(got[0]["statistic"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_log_rank_by_category_matches_direct_computation(spark, data_dir, scale):
    from pyspark.sql import functions as F

    from shelflife.functions.columns import category_key

    folder = str(data_dir / scale)
    subjects = (q._subjects(spark, folder).filter(F.col("status").isin("sold", "inshelf"))
                .select(category_key("category").alias("g"), "last_age", (F.col("status") == "sold").alias("e")))
    rows = [(r["g"], r["last_age"], r["e"]) for r in subjects.collect()]
    got = q.log_rank_by_category(spark, folder).collect()[0]
    n_groups, stat, k = brute_log_rank(rows)
    assert (got["n_groups"], got["df"]) == (n_groups, k)
    assert got["statistic"] == pytest.approx(stat, rel=1e-7)
