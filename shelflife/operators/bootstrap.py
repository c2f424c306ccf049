"""Bootstrap confidence bands of Kaplan-Meier survival at fixed horizons.

Resampling is the Poisson bootstrap: in every replicate each subject gets an
independent Poisson(1) weight, which approximates drawing n subjects with
replacement and needs no knowledge of n. Subjects with the same group, exit
age and outcome are interchangeable, and a sum of m independent Poisson(1)
weights is Poisson(m), so drawing one Poisson(m) weight per (group, age,
outcome) cell gives the same replicate distribution as weighting subjects one
by one. Spark reduces subjects to those cells (map-side combined), and each
group's replicates are drawn and evaluated in one pandas task whose size is
replicates x cells, bounded by the age range and not by the number of subjects.

The estimator is the product-limit curve on exit ages: at age t the number at
risk is the weight of subjects with exit age >= t, and S(t) is the product of
(1 - events / at risk) over ages <= t. Survival at a horizon h is S at the
last exit age <= h (1 before the first exit).

Each group's random stream is seeded from a hash of the group and ``seed``,
so results do not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZONS = (30, 60, 90, 120)


def product_limit(ages: np.ndarray, exits: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Survival after each age; ``exits`` and ``events`` are (replicates, ages) weights."""
    at_risk = np.cumsum(exits[:, ::-1], axis=1)[:, ::-1]
    hazard = np.divide(events, at_risk, out=np.zeros_like(events, dtype=float), where=at_risk > 0)
    return np.cumprod(1.0 - hazard, axis=1)


def at_horizons(ages: np.ndarray, curve: np.ndarray, horizons: Sequence[int]) -> np.ndarray:
    """Curve values (replicates, horizons) at the last age <= each horizon, 1 before any age."""
    idx = np.searchsorted(ages, np.asarray(horizons), side="right") - 1
    padded = np.concatenate([np.ones((curve.shape[0], 1)), curve], axis=1)
    return padded[:, idx + 1]


def _band_task(group: str, horizons: Sequence[int], replicates: int, level: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        # Weights are drawn in row order, so the order must not depend on how the rows arrived.
        pdf = pdf.sort_values(["t", "is_event"], ignore_index=True)
        ages, age_idx = np.unique(pdf["t"].to_numpy(), return_inverse=True)
        counts = pdf["m"].to_numpy(np.int64)
        is_event = pdf["is_event"].to_numpy(bool)
        seed = int(pdf["seed"].iloc[0]) & 0xFFFFFFFFFFFFFFFF
        weights = np.random.default_rng(seed).poisson(counts, size=(replicates, len(counts)))

        def curve(w: np.ndarray) -> np.ndarray:
            exits = np.zeros((w.shape[0], len(ages)))
            events = np.zeros((w.shape[0], len(ages)))
            np.add.at(exits, (slice(None), age_idx), w)
            np.add.at(events, (slice(None), age_idx), w * is_event)
            return at_horizons(ages, product_limit(ages, exits, events), horizons)

        point = curve(counts[None, :].astype(float))[0]
        boot = curve(weights.astype(float))
        tail = (1.0 - level) / 2.0
        return pd.DataFrame({
            group: [pdf[group].iloc[0]] * len(horizons),
            "horizon": np.asarray(horizons, dtype="int32"),
            "survival": point,
            "boot_se": boot.std(axis=0, ddof=1) if replicates > 1 else np.nan,
            "lower": np.quantile(boot, tail, axis=0),
            "upper": np.quantile(boot, 1.0 - tail, axis=0),
            "replicates": np.full(len(horizons), replicates, dtype="int32"),
        })

    return run


def survival_bands(subjects: DataFrame, group: str, age: str = "last_age", event: str = "is_event",
                   horizons: Sequence[int] = HORIZONS, replicates: int = 500, level: float = 0.95,
                   seed: int = 20240930) -> DataFrame:
    """Per group and horizon: product-limit survival, bootstrap standard error and
    percentile limits at ``level``, from ``replicates`` Poisson-bootstrap replicates.

    ``subjects``: one row per subject with ``group``, exit ``age`` and boolean
    ``event``. A null group is a group of its own.
    """
    key_type = subjects.schema[group].dataType.simpleString()
    schema = (f"{group} {key_type}, horizon int, survival double, boot_se double, lower double, "
              f"upper double, replicates int")
    cells = (subjects
             .groupBy(group, F.col(age).alias("t"), F.col(event).alias("is_event"))
             .agg(F.count(F.lit(1)).alias("m"))
             .withColumn("seed", F.xxhash64(F.col(group).cast("string"), F.lit(seed))))
    return (cells.groupBy(group)
            .applyInPandas(_band_task(group, horizons, replicates, level), schema)
            .orderBy(F.col(group).asc_nulls_last(), "horizon"))
