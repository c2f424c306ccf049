"""Regression models of time to sale with category effects.

``cox_hazard_ratios``: proportional-hazards model with one 0/1 indicator per
group but the first, fit by Newton-Raphson on Breslow's partial likelihood.
With only categorical covariates the partial likelihood depends on the data
through the at-risk and event counts of each group at each event age, so
Spark reduces subjects to that grid (``group_risk_sets``) and the Newton
iterations run on it in one Arrow-fed pandas task.

``weibull_aft``: Weibull accelerated-failure-time model
ln(time) = b0 + b_g + sigma W, W standard minimum extreme-value, fit by
maximum likelihood with right censoring. Durations are whole days, so the
counts of events and censorings per (group, time) are sufficient statistics;
Spark reduces subjects to them. For a given sigma each group's location has
a closed form, mu_g = sigma ln(sum_i t_i^(1/sigma) / d_g), so the fit is a
one-dimensional search over ln sigma on the profile likelihood.

Both task inputs are sized by groups times ages, never by subjects.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.operators.comparison import group_risk_sets

COX_FIT_SCHEMA = "rank int, coef double, se double"
WEIBULL_FIT_SCHEMA = "rank int, estimate double"
NEWTON_MAX_ITER = 100
NEWTON_TOL = 1e-12


def _cox_newton(pdf: pd.DataFrame) -> pd.DataFrame:
    groups = int(pdf["groups"].iloc[0])
    cells = pdf.dropna(subset=["t"])
    if groups < 2 or cells.empty:
        return pd.DataFrame({"rank": pd.Series(range(2, groups + 1), dtype="int32"),
                             "coef": np.nan, "se": np.nan})
    ages = np.sort(cells["t"].unique())
    row = np.searchsorted(ages, cells["t"].to_numpy())
    col = cells["rank"].to_numpy(int) - 1
    n = np.zeros((len(ages), groups))
    d = np.zeros((len(ages), groups))
    n[row, col] = cells["n"].to_numpy(float)
    d[row, col] = cells["d"].to_numpy(float)
    events_at = d.sum(axis=1)
    events_of = d.sum(axis=0)

    def score_info(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        # Scale by the largest coefficient so exp() cannot overflow; it cancels in p.
        shift = beta.max()
        risk = n * np.exp(beta - shift)
        total = risk.sum(axis=1)
        loglik = float(events_of @ beta - events_at @ (np.log(total) + shift))
        p = risk / total[:, None]
        expected = events_at @ p
        info = np.diag(expected) - (p * events_at[:, None]).T @ p
        return loglik, (events_of - expected)[1:], info[1:, 1:]

    beta = np.zeros(groups)
    loglik, score, info = score_info(beta)
    for _ in range(NEWTON_MAX_ITER):
        step = np.linalg.lstsq(info, score, rcond=None)[0]
        size = 1.0
        while True:
            trial = beta.copy()
            trial[1:] += size * step
            new_loglik, new_score, new_info = score_info(trial)
            if new_loglik >= loglik - 1e-12 * abs(loglik) or size < 1e-8:
                break
            size /= 2.0
        improved = new_loglik - loglik
        beta, loglik, score, info = trial, new_loglik, new_score, new_info
        if abs(improved) <= NEWTON_TOL * max(1.0, abs(loglik)) and np.max(np.abs(size * step)) < 1e-9:
            break
    se = np.sqrt(np.diag(np.linalg.pinv(info)))
    return pd.DataFrame({"rank": np.arange(2, groups + 1, dtype="int32"), "coef": beta[1:], "se": se})


def cox_hazard_ratios(subjects: DataFrame, group: str, age: str = "last_age",
                      event: str = "is_event") -> DataFrame:
    """Hazard ratio of each group against the first group in ascending order.

    ``subjects``: one row per subject with ``group`` (not null), exit ``age``
    and boolean ``event``. Returns one row per non-baseline group: the group,
    coef, hazard_ratio = exp(coef), se from the inverse observed information,
    n_subjects and n_events.
    """
    spans, at_risk, totals = group_risk_sets(subjects, group, age, event)
    n_groups = spans.agg(F.count(F.lit(1)).alias("groups"))
    cells = (at_risk.join(totals.select("t"), "t")
             .filter(F.col("n") > 0)
             .select("rank", "t", "n", "d", n_groups.scalar().alias("groups")))
    # One anchor row per run, so the fit task exists even without any event.
    anchor = n_groups.select(F.lit(None).cast("int").alias("rank"), F.lit(None).cast("int").alias("t"),
                             F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("d"),
                             "groups")
    fit = (cells.unionByName(anchor)
           .groupBy(F.lit(1).alias("one"))
           .applyInPandas(_cox_newton, COX_FIT_SCHEMA))
    counts = subjects.groupBy(F.col(group).alias("g")).agg(
        F.count(F.lit(1)).alias("n_subjects"), F.count_if(F.col(event)).alias("n_events"))
    return (fit.join(spans.select("g", "rank"), "rank")
            .join(counts, "g")
            .select(F.col("g").alias(group), "coef", F.exp("coef").alias("hazard_ratio"), "se",
                    "n_subjects", "n_events")
            .orderBy(group))


def _log_sum_exp(a: np.ndarray, weights: np.ndarray) -> float:
    top = a.max()
    return float(top + np.log(np.sum(weights * np.exp(a - top))))


def weibull_profile(times: list[np.ndarray], weights: list[np.ndarray], events: list[np.ndarray],
                    log_sigma: float) -> tuple[float, np.ndarray]:
    """Profile log-likelihood at ``log_sigma`` and each group's location mu_g.

    Per group: positive times, their weights (subject counts) and event flags.
    Groups without events have no finite location (nan) and add nothing.
    The constant -sum(ln t) over events is left out.
    """
    sigma = math.exp(log_sigma)
    loglik = 0.0
    mus = np.full(len(times), np.nan)
    for i, (t, w, e) in enumerate(zip(times, weights, events)):
        d = float(np.sum(w * e))
        if d <= 0:
            continue
        log_t = np.log(t)
        log_a = _log_sum_exp(log_t / sigma, w)
        mus[i] = sigma * (log_a - math.log(d))
        loglik += float(np.sum(w * e * log_t)) / sigma - d * (log_a - math.log(d)) - d * log_sigma - d
    return loglik, mus


def _weibull_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["rank"])
    ranks = sorted(pdf["rank"].astype(int).unique())
    if not ranks:
        return pd.DataFrame({"rank": pd.Series([], dtype="int32"), "estimate": pd.Series([], dtype=float)})
    times, weights, events = [], [], []
    for r in ranks:
        part = pdf[pdf["rank"] == r]
        times.append(part["time"].to_numpy(float))
        weights.append(part["m"].to_numpy(float))
        events.append(part["is_event"].to_numpy(bool).astype(float))

    def objective(s: float) -> float:
        return weibull_profile(times, weights, events, s)[0]

    # Golden-section search for the maximum over ln sigma on a wide bracket.
    lo, hi = -10.0, 10.0
    ratio = (math.sqrt(5.0) - 1.0) / 2.0
    a, b = hi - ratio * (hi - lo), lo + ratio * (hi - lo)
    fa, fb = objective(a), objective(b)
    while hi - lo > 1e-11:
        if fa < fb:
            lo, a, fa = a, b, fb
            b = lo + ratio * (hi - lo)
            fb = objective(b)
        else:
            hi, b, fb = b, a, fa
            a = hi - ratio * (hi - lo)
            fa = objective(a)
    log_sigma = (lo + hi) / 2.0
    mus = weibull_profile(times, weights, events, log_sigma)[1]
    rows = [(0, mus[0]), (-1, log_sigma)] + [(r, mus[i] - mus[0]) for i, r in enumerate(ranks) if i > 0]
    return pd.DataFrame({"rank": pd.Series([r for r, _ in rows], dtype="int32"),
                         "estimate": [v for _, v in rows]})


def weibull_aft(subjects: DataFrame, group: str, age: str = "last_age", event: str = "is_event",
                offset: int = 1) -> DataFrame:
    """Weibull AFT fit with time = ``age`` + ``offset``; one row per term.

    Terms: 'intercept' (b0, the first group's location), 'log_sigma', and
    each later group's name (its shift b_g from the first group). A group
    without events has no finite estimate and gets null.
    """
    cells = (subjects
             .groupBy(F.col(group).alias("g"), (F.col(age) + offset).alias("time"), F.col(event).alias("is_event"))
             .agg(F.count(F.lit(1)).alias("m")))
    ranks = (cells.select("g").distinct()
             .withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("g").asc_nulls_last()))))
    ranked = cells.join(ranks, "g").select("rank", "time", "is_event", "m")
    anchor = ranks.agg(F.lit(None).cast("int").alias("rank")).select(
        "rank", F.lit(None).cast("int").alias("time"), F.lit(None).cast("boolean").alias("is_event"),
        F.lit(None).cast("long").alias("m"))
    fit = (ranked.unionByName(anchor)
           .groupBy(F.lit(1).alias("one"))
           .applyInPandas(_weibull_fit, WEIBULL_FIT_SCHEMA))
    term = (F.when(F.col("rank") == 0, F.lit("intercept"))
            .when(F.col("rank") == -1, F.lit("log_sigma"))
            .otherwise(F.col("g")))
    estimate = F.when(F.isnan("estimate"), F.lit(None)).otherwise(F.col("estimate"))
    return (fit.join(ranks, "rank", "left")
            .select(term.alias("term"), estimate.alias("estimate"), "rank")
            .orderBy(F.when(F.col("rank") <= 0, -F.col("rank") - 2).otherwise(F.col("rank")))
            .drop("rank"))

