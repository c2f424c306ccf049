"""Cox and Weibull fits against direct maximisation of the subject-level likelihoods.

The direct fits use generic Newton steps with finite-difference derivatives
on one row per subject, so they share nothing with the count-based fits.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflife.functions.columns import category_key
from shelflife.operators.models import cox_hazard_ratios, weibull_aft
from shelflife.plans import queries as q


def numeric_newton(f, x0, iters=60, h=1e-5, hh=1e-3):
    x = np.array(x0, float)
    k = len(x)
    for _ in range(iters):
        g = np.array([(f(x + h * e) - f(x - h * e)) / (2 * h) for e in np.eye(k)])
        hess = np.array([[(f(x + hh * a + hh * b) - f(x + hh * a - hh * b) - f(x - hh * a + hh * b)
                           + f(x - hh * a - hh * b)) / (4 * hh * hh) for b in np.eye(k)] for a in np.eye(k)])
        step = -np.linalg.solve(hess, g)
        if np.any(np.linalg.eigvalsh(hess) >= 0):
            step = g  # not concave here: climb the gradient instead
        size, now = 1.0, f(x)
        while not f(x + size * step) >= now and size > 1e-12:
            size /= 2
        x = x + size * step
        if np.max(np.abs(size * step)) < 1e-10:
            break
    return x, hess


def design(rows):
    groups = sorted({g for g, _, _ in rows})
    x = np.array([[1.0 if g == level else 0.0 for level in groups[1:]] for g, _, _ in rows])
    t = np.array([a for _, a, _ in rows], float)
    e = np.array([ev for _, _, ev in rows], bool)
    return groups, x, t, e


def breslow_loglik(beta, x, t, e):
    eta = x @ beta
    total = 0.0
    for time in np.unique(t[e]):
        at = e & (t == time)
        total += eta[at].sum() - at.sum() * np.log(np.exp(eta[t >= time]).sum())
    return total


def weibull_loglik(params, x, t, e, offset=1):
    b0, rest, log_sigma = params[0], params[1:-1], params[-1]
    w = (np.log(t + offset) - b0 - x @ rest) / np.exp(log_sigma)
    return float(np.sum(np.where(e, w - log_sigma - np.exp(w), -np.exp(w))))


def make_rows(seed=3, n=300):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        g = ("alpha", "beta", "gamma")[i % 3]
        scale = {"alpha": 20.0, "beta": 35.0, "gamma": 50.0}[g]
        life = int(rng.weibull(1.4) * scale)
        cut = int(rng.integers(5, 90))
        rows.append((g, min(life, cut), life <= cut))
    rows += [("alpha", 0, True), ("beta", 0, False), ("gamma", 7, True), ("gamma", 7, True)]  # ties at 0 and 7
    return rows


def subjects_of(spark, rows):
    return spark.createDataFrame(rows, "g string, last_age int, is_event boolean")


def check_cox(got, rows):
    groups, x, t, e = design(rows)
    beta, hess = numeric_newton(lambda b: breslow_loglik(b, x, t, e), np.zeros(len(groups) - 1))
    se = np.sqrt(np.diag(np.linalg.inv(-hess)))
    got = sorted(got, key=lambda r: r[0])
    assert [r[0] for r in got] == groups[1:]
    for r, b, s, level in zip(got, beta, se, groups[1:]):
        assert r["coef"] == pytest.approx(b, abs=1e-6)
        assert r["hazard_ratio"] == pytest.approx(np.exp(b), rel=1e-6)
        assert r["se"] == pytest.approx(s, rel=1e-4)
        of = [row for row in rows if row[0] == level]
        assert r["n_subjects"] == len(of)
        assert r["n_events"] == sum(1 for row in of if row[2])


def check_weibull(got, rows):
    groups, x, t, e = design(rows)
    start = np.r_[np.log(t + 1).mean(), np.zeros(len(groups) - 1), 0.0]
    params, _ = numeric_newton(lambda p: weibull_loglik(p, x, t, e), start)
    est = {r["term"]: r["estimate"] for r in got}
    assert list(est) == ["intercept", "log_sigma", *groups[1:]]
    assert est["intercept"] == pytest.approx(params[0], abs=1e-6)
    assert est["log_sigma"] == pytest.approx(params[-1], abs=1e-6)
    for level, b in zip(groups[1:], params[1:-1]):
        assert est[level] == pytest.approx(b, abs=1e-6)


def test_cox_matches_direct_fit(spark):
    rows = make_rows()
    check_cox(cox_hazard_ratios(subjects_of(spark, rows), "g").collect(), rows)


def test_weibull_matches_direct_fit(spark):
    rows = make_rows(seed=11)
    check_weibull(weibull_aft(subjects_of(spark, rows), "g").collect(), rows)


def test_weibull_group_without_events_has_no_estimate(spark):
    rows = make_rows(seed=5, n=60) + [("zeta", 4, False), ("zeta", 9, False)]
    got = {r["term"]: r["estimate"] for r in weibull_aft(subjects_of(spark, rows), "g").collect()}
    assert got["zeta"] is None
    assert got["intercept"] is not None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_category_models_match_direct_fits(spark, data_dir, scale):
    folder = str(data_dir / scale)
    rows = [(r["g"], r["last_age"], r["e"]) for r in
            q._subjects(spark, folder).filter(F.col("status").isin("sold", "inshelf"))
            .select(category_key("category").alias("g"), "last_age", (F.col("status") == "sold").alias("e"))
            .filter(F.col("g").isNotNull()).collect()]
    check_cox(q.cox_hazard_ratios(spark, folder).collect(), rows)
    check_weibull(q.weibull_aft_fit(spark, folder).collect(), rows)
