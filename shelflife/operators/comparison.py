"""Comparing survival between groups: the log-rank test.

For groups g with at-risk counts n_g(t) and event counts d_g(t) at each age t
(N, D their sums), the test compares observed events O_g with those expected
under one common hazard, E_g = sum_t n_g D / N, using the hypergeometric
covariance V_gh = sum_t D (N - D) / (N - 1) (n_g / N) ([g = h] - n_h / N).

Plan shape: subjects are reduced map-side to an exit profile per (group, age),
whose size is bounded by groups x ages, never by subjects. The at-risk counts
need every group at every event age, so each group's age range is generated
with ``sequence`` and filled by a suffix sum per group. The grid at event ages
(groups x ages numbers) then goes to one pandas task, which sums the score
and covariance over ages and solves the (G-1)-square system.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG_RANK_SCHEMA = "n_groups bigint, statistic double, df int, p_value double"


def chi2_upper_tail(x: float, df: int) -> float:
    """P(X > x) for a chi-square variable with ``df`` degrees of freedom.

    The regularized upper incomplete gamma Q(df/2, x/2): a power series below
    a + 1 and a continued fraction (modified Lentz) above.
    """
    if df <= 0 or x is None or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    a, z = df / 2.0, x / 2.0
    log_front = a * math.log(z) - z - math.lgamma(a)
    if z < a + 1.0:
        term = total = 1.0 / a
        k = a
        for _ in range(10_000):
            k += 1.0
            term *= z / k
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = z + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(log_front) * h)


def _group_order(col: str) -> list:
    return [F.col(col).asc_nulls_last()]


def group_risk_sets(subjects: DataFrame, group: str, age: str = "last_age",
                    event: str = "is_event") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-group risk sets on a shared age axis.

    ``subjects`` has one row per subject with ``group``, the exit ``age`` and a
    boolean ``event``. Returns ``(spans, at_risk, totals)``: ``spans`` has
    (g, rank, lo, hi, first) with ``rank`` the 1-based position of g in
    ascending order, nulls last; ``at_risk`` has (rank, t, m, d, n): exits,
    events and the number still at risk (age >= t) of each group at each age
    from the youngest exit overall to the group's oldest; ``totals`` has
    (t, n_all, d_all) at every age with at least one event.
    """
    exits = (subjects
             .groupBy(F.col(group).alias("g"), F.col(age).alias("t"))
             .agg(F.count(F.lit(1)).alias("m"),
                  F.sum(F.col(event).cast("long")).alias("d")))
    spans = (exits.groupBy("g").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
             .withColumn("first", F.min("lo").over(Window.partitionBy()))
             .withColumn("rank", F.row_number().over(Window.orderBy(*_group_order("g")))))
    # Groups are referred to by rank from here on; the null group joins null-safely.
    profile = (exits.alias("x").join(spans.alias("s"), F.col("x.g").eqNullSafe(F.col("s.g")))
               .select("s.rank", "x.t", "x.m", "x.d"))
    # Every group at every age from the youngest exit overall to its own oldest exit.
    grid = spans.select("rank", F.explode(F.sequence(F.col("first"), F.col("hi"))).alias("t"))
    at_risk = (grid.join(profile, ["rank", "t"], "left")
               .na.fill(0, ["m", "d"])
               .withColumn("n", F.sum("m").over(
                   Window.partitionBy("rank").orderBy(F.col("t").desc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    totals = (at_risk.groupBy("t")
              .agg(F.sum("n").alias("n_all"), F.sum("d").alias("d_all"))
              .filter(F.col("d_all") > 0))
    return spans, at_risk, totals


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    groups = int(pdf["groups"].iloc[0])
    k = groups - 1
    cells = pdf.dropna(subset=["t"])
    if k < 1:
        return pd.DataFrame({"n_groups": [groups], "statistic": [float("nan")], "df": [max(k, 0)],
                             "p_value": [float("nan")]})
    ages = np.sort(cells["t"].unique())
    row = np.searchsorted(ages, cells["t"].to_numpy())
    col = cells["rank"].to_numpy(int) - 1
    n = np.zeros((len(ages), groups))
    d = np.zeros((len(ages), groups))
    n[row, col] = cells["n"].to_numpy(float)
    d[row, col] = cells["d"].to_numpy(float)
    n_all, d_all = n.sum(axis=1), d.sum(axis=1)
    share = n / n_all[:, None]
    u = (d - share * d_all[:, None]).sum(axis=0)
    spread = np.divide(d_all * (n_all - d_all), n_all - 1, out=np.zeros_like(n_all), where=n_all > 1)
    v = np.diag(spread @ share) - (share * spread[:, None]).T @ share
    statistic = float(u[:k] @ np.linalg.pinv(v[:k, :k]) @ u[:k])
    return pd.DataFrame({"n_groups": [groups], "statistic": [statistic], "df": [k],
                         "p_value": [chi2_upper_tail(statistic, k)]})


def log_rank_test(subjects: DataFrame, group: str, age: str = "last_age",
                  event: str = "is_event") -> DataFrame:
    """One row: number of groups, chi-square statistic, degrees of freedom, p-value.

    The statistic is (O - E)' V^-1 (O - E) over all groups but the last in
    ascending order (nulls last); groups without any event still count.
    Spark builds the at-risk and event counts of every group at every event
    age (``group_risk_sets``); the sums over ages and the (G-1)-square solve
    run in one pandas task over those G x ages numbers.
    """
    spans, at_risk, totals = group_risk_sets(subjects, group, age, event)
    n_groups = spans.agg(F.count(F.lit(1)).alias("groups"))
    cells = (at_risk.join(totals.select("t"), "t")
             .filter(F.col("n") > 0)
             .select("rank", "t", "n", "d", n_groups.scalar().alias("groups")))
    # A global aggregate always yields one row, so the test answers even with no subjects.
    anchor = n_groups.select(F.lit(None).cast("int").alias("rank"), F.lit(None).cast("int").alias("t"),
                             F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("d"),
                             "groups")
    return (cells.unionByName(anchor)
            .groupBy(F.lit(1).alias("one"))
            .applyInPandas(_solve, LOG_RANK_SCHEMA))
