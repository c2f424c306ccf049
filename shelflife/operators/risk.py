"""Durations, exit counts, age axes and risk tables.

Everything downstream of the subjects works on an *exit profile*: subjects
counted by ``(*by, first_age, last_age)`` with their events and censorings.
That aggregation is combined map-side, so its output is bounded by the
number of groups times the number of distinct age pairs, however many
subjects there are. Windows (row numbers, running sums) only ever run on
tables of that size, partitioned by the grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.operators.spells import INSHELF, SOLD

# Fifteen-day age bins of the life table as (lower, upper, label), both ends
# inclusive, in the source analysis's form: ages 90-104 carry the label
# '90-105' and ages above 1000 fall in no bin (a null label).
BINS_COMPAT: list[tuple[int, int | None, str]] = [
    (0, 14, "0-14"), (15, 29, "15-29"), (30, 44, "30-44"), (45, 59, "45-59"),
    (60, 74, "60-74"), (75, 89, "75-89"), (90, 104, "90-105"), (105, 119, "105-119"),
    (120, 1000, "120-1000"),
]

# Textbook bins: labels match their ranges, and the last bin is open-ended.
BINS_STANDARD: list[tuple[int, int | None, str]] = [
    (0, 14, "0-14"), (15, 29, "15-29"), (30, 44, "30-44"), (45, 59, "45-59"),
    (60, 74, "60-74"), (75, 89, "75-89"), (90, 104, "90-104"), (105, 119, "105-119"),
    (120, None, "120+"),
]


def _join_by(left: DataFrame, right: DataFrame, by: Sequence[str], extra: Sequence[tuple[str, str]] = (),
             how: str = "inner", null_safe_extra: bool = False) -> DataFrame:
    """Join on the grouping columns (null-safe) plus ``extra`` (left, right) column pairs."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in by]
    for lc, rc in extra:
        cond.append(left[lc].eqNullSafe(r[f"_r_{rc}"]) if null_safe_extra else left[lc] == r[f"_r_{rc}"])
    cond_expr = cond[0]
    for c in cond[1:]:
        cond_expr = cond_expr & c
    joined = left.join(r, cond_expr, how)
    keep = [f"_r_{c}" for c in right.columns if c not in set(by) | {rc for _, rc in extra}]
    return joined.select(*left.columns, *[F.col(k).alias(k[3:]) for k in keep])


# ---------------------------------------------------------------- durations

def event_durations(durations: DataFrame) -> DataFrame:
    """Duration of every sold subject (status compared trimmed and lower-cased)."""
    return durations.filter(F.lower(F.trim("status")) == SOLD).select(
        "product_id", F.col("last_age").alias("aging_days"))


def censored_durations(durations: DataFrame) -> DataFrame:
    """Duration of every subject still on the shelf, censored at its last observed age."""
    return durations.filter(F.lower(F.trim("status")) == INSHELF).select(
        "product_id", F.col("last_age").alias("aging_days"))


def population(durations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of distinct subjects, whatever their status."""
    return durations.groupBy(*by).agg(F.countDistinct("product_id").alias("n_subjects"))


def count_exits(exits: DataFrame, name: str, axis: str = "aging_days") -> DataFrame:
    """Distinct subjects per age, from ``event_durations`` or ``censored_durations``."""
    return exits.groupBy(axis).agg(F.countDistinct("product_id").alias(name))


# ---------------------------------------------------------------- exit profile

def exit_profile(durations: DataFrame, by: Sequence[str] = (), first: str = "first_age",
                 last: str = "last_age") -> DataFrame:
    """Subjects counted per group and (first, last) age, with events and censorings.

    Subject rows are unique per product, so plain counts equal distinct counts.
    """
    status = F.col("status")
    return durations.groupBy(*by, F.col(first).alias("first_age"), F.col(last).alias("last_age")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(status == SOLD).alias("d"),
        F.count_if(status == INSHELF).alias("c"),
    )


def profile_population(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return profile.groupBy(*by).agg(F.sum("n").alias("population"))


def age_axis(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every age any subject passed through, once per group.

    Only distinct first ages are expanded, each to the largest last age
    starting there, so the work is bounded by groups times ages.
    """
    spans = profile.groupBy(*by, "first_age").agg(F.max("last_age").alias("_to"))
    return spans.select(*by, F.explode(F.sequence("first_age", "_to")).alias("age")).distinct()


def daily_observations(profile: DataFrame, by: Sequence[str] = (), age: str = "aging_days") -> DataFrame:
    """One numbered row per axis age: exit counts (0 where none) and, on row 1, the population."""
    exits = profile.groupBy(*by, F.col("last_age").alias("age")).agg(
        F.sum("d").alias("n_events"), F.sum("c").alias("n_censored"))
    axis = age_axis(profile, by)
    obs = _join_by(axis, exits, by, [("age", "age")], "left")
    pop = profile_population(profile, by)
    w = Window.partitionBy(*by).orderBy("age")
    numbered = obs.select(
        *by,
        F.row_number().over(w).cast("bigint").alias("row_num"),
        F.col("age").cast("int").alias(age),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("n_censored", F.lit(0)).cast("bigint").alias("n_censored"),
    )
    with_pop = (_join_by(numbered, pop, by, how="left") if by
                else numbered.withColumn("population", pop.select("population").scalar()))
    return with_pop.select(
        *by, "row_num", age, "n_events", "n_censored",
        F.when(F.col("row_num") == 1, F.col("population").cast("bigint")).alias("population"),
    )


def risk_table(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number at risk: the population on row 1, then less the previous rows' exits.

    A subject censored at age t is still at risk at t; a subject with unknown
    status never leaves. Written as a prefix sum rather than a recursion.
    """
    order = Window.partitionBy(*by).orderBy("row_num")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    pop = F.max("population").over(whole)
    gone = F.coalesce(F.sum(F.col("n_events") + F.col("n_censored")).over(before), F.lit(0))
    cols = [c for c in observations.columns if c != "population"]
    out = observations.withColumn("n_at_risk", (pop - gone).cast("bigint"))
    lead = [c for c in cols if c not in ("n_events", "n_censored")]
    return out.select(*lead, "n_at_risk", "n_events", "n_censored")


# ---------------------------------------------------------------- bins

def bin_of(age: Column, bins: Sequence[tuple[int, int | None, str]]) -> tuple[Column, Column]:
    """(label, lower bound) of the bin holding ``age``; both null outside every bin."""
    label = lo = None
    for b_lo, b_hi, b_label in bins:
        cond = age >= b_lo if b_hi is None else age.between(b_lo, b_hi)
        label = (F.when if label is None else label.when)(cond, F.lit(b_label))
        lo = (F.when if lo is None else lo.when)(cond, F.lit(b_lo))
    return label, lo


def interval_exit_counts(profile: DataFrame, bins=BINS_COMPAT, by: Sequence[str] = ()) -> DataFrame:
    """Sold and censored subjects per age bin, for bins holding at least one duration."""
    label, lo = bin_of(F.col("last_age"), bins)
    return (
        profile.filter((F.col("d") + F.col("c")) > 0)
        .groupBy(*by, label.alias("interval_label"), lo.cast("int").alias("interval_lo"))
        .agg(F.sum("d").cast("bigint").alias("n_events"), F.sum("c").cast("bigint").alias("n_censored"))
    )


def interval_observations(profile: DataFrame, bins=BINS_COMPAT, by: Sequence[str] = ()) -> DataFrame:
    """One numbered row per bin any subject passed through, exit counts zero-filled,
    the population on every row. The null bin (ages beyond every bin) sorts
    last and never matches a count.
    """
    axis_ages = age_axis(profile, by)
    label, lo = bin_of(F.col("age"), bins)
    axis = axis_ages.select(*by, label.alias("interval_label"), lo.cast("int").alias("interval_lo")).distinct()
    counts = interval_exit_counts(profile, bins, by)
    obs = _join_by(axis, counts.drop("interval_lo"), by, [("interval_label", "interval_label")], "left")
    pop = profile_population(profile, by)
    obs = (_join_by(obs, pop, by, how="left") if by
           else obs.withColumn("population", pop.select("population").scalar()))
    w = Window.partitionBy(*by).orderBy(F.col("interval_lo").asc_nulls_last())
    return obs.select(
        *by,
        F.row_number().over(w).cast("bigint").alias("row_num"),
        "interval_label",
        "interval_lo",
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce("n_censored", F.lit(0)).cast("bigint").alias("n_censored"),
        F.col("population").cast("bigint").alias("population"),
    )
