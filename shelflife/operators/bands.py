"""Hall-Wellner bands, which hold for a whole survival curve at once."""

from __future__ import annotations

from functools import lru_cache
from statistics import NormalDist

from math import exp, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.columns import div0


def share_inside(limit: float, until: float, terms: int = 50) -> float:
    """Probability that a Brownian bridge on [0, 1] stays within ``limit`` of zero up to ``until``.

    Every path that leaves is mirrored at the limits, which gives a sum over mirror images of where the bridge is at ``until``.
    """
    if until >= 1:
        return 1 + 2 * sum((-1) ** k * exp(-2 * (k * limit) ** 2) for k in range(1, terms))
    spread, normal = sqrt(until * (1 - until)), NormalDist().cdf
    return sum((-1) ** k * exp(-2 * (k * limit) ** 2) * (
        normal((limit - 2 * k * limit * (1 - until)) / spread) - normal((-limit - 2 * k * limit * (1 - until)) / spread)) for k in range(-terms, terms + 1))


@lru_cache(maxsize=64)
def critical_value(until: float, level: float = 0.95) -> float:
    """The limit within which the bridge stays up to ``until`` with probability ``level``."""
    low, high = 1e-6, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share_inside(middle, until) < level else (low, middle)
    return high


def simultaneous_band(report: DataFrame, level: float = 0.95) -> DataFrame:
    """The band around the survival of a daily report by textbook formulas, from its first to its last sale before survival ends.

    The report has a row for each age. Its one figure that reaches the driver says how far the
    curve goes on the bridge's time scale.
    """
    n, d, s = F.col("n_at_risk"), F.col("n_events"), F.col("survival")
    usable = F.when((d > 0) & (s > 0), F.col("row_num"))
    first = report.agg(F.min(usable).alias("first"), F.max(usable).alias("last"), F.max(F.when(F.col("row_num") == 1, n)).alias("n"))
    so_far = Window.orderBy("row_num").rowsBetween(Window.unboundedPreceding, 0)
    scaled = report.crossJoin(F.broadcast(first)).where(F.col("row_num").between(F.col("first"), F.col("last"))).withColumn(
        "g", F.col("n") * F.sum(div0(d, n * (n - d))).over(so_far)).persist()
    furthest = scaled.agg(F.max(F.col("g") / (1 + F.col("g")))).first()[0]
    critical = F.lit(critical_value(furthest, level) if furthest else None).cast("double")
    half = critical * (1 + F.col("g")) * s / F.sqrt(F.col("n").cast("double"))
    return scaled.select("row_num", "aging_days", "survival", critical.alias("critical_value"),
                         F.greatest(F.lit(0.0), s - half).alias("band_lower"), F.least(F.lit(1.0), s + half).alias("band_upper"))
