"""Kaplan-Meier, Nelson-Aalen and actuarial life-table estimates over risk tables.

Every function adds columns to a risk table (``n_at_risk``, ``n_events``,
``n_censored`` per ordered row) with running windows partitioned by the
grouping columns. Risk tables are aggregated data (one row per age or bin
and group), so these windows never see subject-level rows.

``method="compat"`` reproduces the source analysis's formulas, including its
three departures from the textbook (survival pinned to 1 on the first row,
a log-log standard error not divided by S, a life-table variance built on
the proportion q instead of the count d, with fixed-point rounding).
``method="standard"`` uses the textbook formulas; prefer it for inference.

Arithmetic is IEEE double: an overflowing ``exp`` gives infinity or zero, and
the logarithm of a non-positive number is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.columns import div0, round_half_away

Z95 = 1.96
KM_EPS = 1e-10        # added to the at-risk count in the compat survival factor
LOGLOG_EPS = 1e-8     # compat log-log transform of the Kaplan-Meier curve
LIFE_LOGLOG_EPS = 1e-13  # compat log-log transform of the life-table curve

COMPAT = "compat"
STANDARD = "standard"


def _running(by: Sequence[str], order: str = "row_num"):
    return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _d(name: str) -> Column:
    return F.col(name).cast("double")


# ---------------------------------------------------------------- Kaplan-Meier

def kaplan_meier(risk: DataFrame, by: Sequence[str] = (), method: str = COMPAT) -> DataFrame:
    """Survival per row as a running product.

    compat: 1 on row 1 whatever its events, then ``(n - d) / (n + 1e-10)``.
    standard: ``1 - d/n`` from row 1, no epsilon.
    """
    n, d = _d("n_at_risk"), _d("n_events")
    if method == COMPAT:
        factor = F.when(F.col("row_num") == 1, F.lit(1.0)).otherwise((n - d) / (n + KM_EPS))
    else:
        factor = F.lit(1.0) - div0(d, n)
    return risk.withColumn("survival", F.product(factor).over(_running(by)))


def with_greenwood(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Greenwood variance ``S^2 * sum d / (n (n - d))`` and its square root."""
    n, d = _d("n_at_risk"), _d("n_events")
    acc = F.sum(div0(d, n * (n - d))).over(_running(by))
    return (curve.withColumn("survival_var", F.pow(F.col("survival"), 2) * acc)
            .withColumn("survival_se", F.sqrt("survival_var")))


def with_linear_ci(curve: DataFrame, z: float = Z95) -> DataFrame:
    """Margin ``z * se`` and limits clamped to [0, 1]."""
    margin = F.lit(z) * F.col("survival_se")
    return (curve.withColumn("linear_margin", margin)
            .withColumn("linear_upper", F.least(F.lit(1.0), F.col("survival") + F.col("linear_margin")))
            .withColumn("linear_lower", F.greatest(F.lit(0.0), F.col("survival") - F.col("linear_margin"))))


def with_loglog_ci(curve: DataFrame, z: float = Z95, method: str = COMPAT, age: str = "aging_days") -> DataFrame:
    """Log-log limits of the Kaplan-Meier survival.

    compat: ``L = ln(-ln(S + 1e-8) + 1e-8)``, standard error ``se / ln(S + 1e-8)``
    (0 for a zero divisor, not divided by S), margin 0 at age 0.
    standard: ``L = ln(-ln S)``, ``se / (S ln S)``; null unless 0 < S < 1.
    """
    s = F.col("survival")
    if method == COMPAT:
        loglog = F.log(-F.log(s + LOGLOG_EPS) + LOGLOG_EPS)
        loglog_se = div0(F.col("survival_se"), F.log(s + LOGLOG_EPS))
    else:
        inside = (s > 0) & (s < 1)
        loglog = F.when(inside, F.log(-F.log(s)))
        loglog_se = F.when(inside, F.col("survival_se") / (s * F.log(s)))
    out = (curve.withColumn("loglog", loglog)
           .withColumn("loglog_se", loglog_se)
           .withColumn("loglog_plus", F.col("loglog") + F.lit(z) * F.col("loglog_se"))
           .withColumn("loglog_minus", F.col("loglog") - F.lit(z) * F.col("loglog_se"))
           .withColumn("loglog_upper", F.exp(-F.exp("loglog_plus")))
           .withColumn("loglog_lower", F.exp(-F.exp("loglog_minus"))))
    margin = (F.col("loglog_upper") - F.col("loglog_lower")) / 2
    if method == COMPAT:
        margin = F.when(F.col(age) == 0, F.lit(0.0)).otherwise(margin)
    return out.withColumn("loglog_margin", margin)


# ---------------------------------------------------------------- Nelson-Aalen

def nelson_aalen(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cumulative hazard ``sum d / n``, row 1 included."""
    return risk.withColumn("cum_hazard", F.sum(div0(_d("n_events"), _d("n_at_risk"))).over(_running(by)))


def with_hazard_variance(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Variance ``sum (n - d) d / ((n - 1) n^2)``, in doubles (no integer overflow)."""
    n, d = _d("n_at_risk"), _d("n_events")
    term = div0((n - d) * d, (n - 1) * n * n)
    return curve.withColumn("hazard_var", F.sum(term).over(_running(by)))


def with_hazard_linear_ci(curve: DataFrame, z: float = Z95) -> DataFrame:
    """Large-sample limits ``H +/- z sqrt(VH)``, not clamped."""
    half = F.lit(z) * F.sqrt("hazard_var")
    return (curve.withColumn("hazard_upper", F.col("cum_hazard") + half)
            .withColumn("hazard_lower", F.col("cum_hazard") - half))


def with_hazard_log_ci(curve: DataFrame, z: float = Z95) -> DataFrame:
    """Log-transformed limits ``H exp(+/- z sqrt(VH) / H)``; 0 while H is 0."""
    r = div0(F.sqrt("hazard_var"), F.col("cum_hazard"))
    return (curve.withColumn("hazard_log_upper", F.col("cum_hazard") * F.exp(F.lit(z) * r))
            .withColumn("hazard_log_lower", F.col("cum_hazard") * F.exp(F.lit(-z) * r)))


def with_hazard_survival(curve: DataFrame) -> DataFrame:
    """Survival from the cumulative hazard, ``exp(-H)``."""
    return curve.withColumn("hazard_survival", F.exp(-F.col("cum_hazard")))


# ---------------------------------------------------------------- life table

def with_actuarial_rates(risk: DataFrame, method: str = COMPAT) -> DataFrame:
    """Effective number at risk ``n - c/2`` and the proportions completing and surviving.

    compat rounds q to 6 decimals, halves away from zero, exactly in integer
    arithmetic (``q = 2d / (2n - c)``), and takes ``p = 1 - q``.
    """
    n, d, c = _d("n_at_risk"), _d("n_events"), _d("n_censored")
    m = n - c / 2
    out = risk.withColumn("n_effective", F.greatest(F.lit(0.0), m))
    if method == COMPAT:
        m2 = F.col("n_at_risk") * 2 - F.col("n_censored")
        # round(2d / m2, 6) half up == (4e6 d + m2) div (2 m2) / 1e6, exactly
        micro = F.expr("(n_events * 4000000 + (n_at_risk * 2 - n_censored)) div ((n_at_risk * 2 - n_censored) * 2)")
        q = F.when(m2 == 0, F.lit(0.0)).otherwise(micro.cast("double") / 1e6)
        return (out.withColumn("q_event", F.greatest(F.lit(0.0), q))
                .withColumn("p_survive", F.lit(1.0) - F.col("q_event")))
    return (out.withColumn("q_event", F.greatest(F.lit(0.0), div0(d, m)))
            .withColumn("p_survive", F.lit(1.0) - div0(d, m)))


def actuarial_survival(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Survival as the running product of ``p``; the first row's events count."""
    return rates.withColumn("survival", F.product("p_survive").over(_running(by)))


def with_actuarial_variance(curve: DataFrame, by: Sequence[str] = (), method: str = COMPAT) -> DataFrame:
    """Life-table variance and standard error.

    compat: ``S^2 * sum q / (N* (N* - q))``, each term rounded to 12 decimals.
    standard (Greenwood over bins): ``S^2 * sum q / (p N*)``.
    """
    q, p, ne = F.col("q_event"), F.col("p_survive"), F.col("n_effective")
    if method == COMPAT:
        term = round_half_away(div0(q, ne * (ne - q)), 12)
    else:
        term = div0(q, p * ne)
    acc = F.sum(term).over(_running(by))
    return (curve.withColumn("survival_var", F.pow(F.col("survival"), 2) * acc)
            .withColumn("survival_se", F.sqrt("survival_var")))


def with_actuarial_loglog_ci(curve: DataFrame, z: float = Z95, method: str = COMPAT) -> DataFrame:
    """Log-log limits of the life-table survival; null where S is 0.

    compat: ``L = ln(-ln S + 1e-13)``, ``s = se / ln S`` (0 for a zero divisor).
    standard: ``L = ln(-ln S)``, ``s = se / (S ln S)``; null unless 0 < S < 1.
    """
    s = F.col("survival")
    if method == COMPAT:
        ok = s > 0
        loglog = F.when(ok, F.log(-F.log(s) + LIFE_LOGLOG_EPS))
        se = F.when(ok, div0(F.col("survival_se"), F.log(s)))
    else:
        ok = (s > 0) & (s < 1)
        loglog = F.when(ok, F.log(-F.log(s)))
        se = F.when(ok, F.col("survival_se") / (s * F.log(s)))
    upper = F.exp(-F.exp(loglog + F.lit(z) * se))
    lower = F.exp(-F.exp(loglog - F.lit(z) * se))
    return (curve.withColumn("loglog_upper", upper)
            .withColumn("loglog_lower", lower)
            .withColumn("loglog_margin", (F.col("loglog_upper") - F.col("loglog_lower")) / 2))
