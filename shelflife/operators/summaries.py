"""Summaries read off finished curves, and descriptive counts over the typed tables.

The curve summaries take the rows of a (grouped) Kaplan-Meier report, which
hold one row per group and age: everything here aggregates tables whose
size is bounded by groups times ages.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.columns import category_key, date_lit, month_start, state_key, utc_date
from shelflife.operators.risk import _join_by
from shelflife.operators.spells import AS_OF, SOLD, day_table

# Age buckets of items still on the shelf, as (lower, upper, label), inclusive;
# the last bucket is open-ended.
SHELF_AGE_BUCKETS: list[tuple[int, int | None, str]] = [
    (0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180"), (181, None, "181+"),
]


# ---------------------------------------------------------------- curve summaries

def median_time(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: subjects, events, and the first age where survival is at most 0.5."""
    return report.groupBy(*by).agg(
        F.max(F.when(F.col("row_num") == 1, F.col("n_at_risk"))).cast("bigint").alias("n_subjects"),
        F.sum("n_events").cast("bigint").alias("n_events"),
        F.min(F.when(F.col("survival") <= 0.5, F.col("aging_days"))).cast("int").alias("median_days"),
    ).orderBy(*by)


def survival_at(report: DataFrame, by: Sequence[str], horizons: Sequence[int]) -> DataFrame:
    """Survival and cumulative hazard of each group at fixed ages; null off the axis."""
    groups = report.select(*by).distinct()
    grid = groups.select(*by, F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon_days"))
    points = report.select(*by, F.col("aging_days").alias("horizon_days"), "survival", "cum_hazard")
    out = _join_by(grid, points, by, [("horizon_days", "horizon_days")], "left")
    return out.select(*by, "horizon_days", "survival", "cum_hazard").orderBy(*by, "horizon_days")


def restricted_mean(report: DataFrame, by: Sequence[str], tau: int) -> DataFrame:
    """Area under each group's step survival curve over ages 0 to ``tau - 1``.

    Ages missing from a group's axis take the survival of the nearest lower
    axis age, or 1 before the first one.
    """
    grid = report.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(0), F.lit(tau - 1))).alias("age"))
    points = report.select(*by, F.col("aging_days").alias("age"), "survival")
    filled = _join_by(grid, points, by, [("age", "age")], "left")
    w = Window.partitionBy(*by).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.coalesce(F.last("survival", ignorenulls=True).over(w), F.lit(1.0))
    return (filled.select(*by, step.alias("s"))
            .groupBy(*by).agg(F.sum("s").alias(f"rmst_{tau}")).orderBy(*by))


# ---------------------------------------------------------------- descriptive counts

def returns_by_state_month(returns: DataFrame) -> DataFrame:
    """Distinct returns and returned products per normalised state and month of return."""
    return (
        returns.filter(F.col("return_date").isNotNull())
        .groupBy(state_key("state").alias("state_key"), month_start("return_date").alias("return_month"))
        .agg(F.countDistinct("return_id").alias("n_returns"), F.countDistinct("product_id").alias("n_products"))
    )


def late_returns_by_lag(returns: DataFrame) -> DataFrame:
    """Rows per delay in days between the return date and the UTC day the record arrived."""
    lag = F.datediff(utc_date("ingested_at"), F.col("return_date"))
    return (returns.filter(F.col("return_date").isNotNull())
            .groupBy(lag.cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("n_returns")))


def approx_distinct_products_by_state(returns: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Returns and approximate distinct products per normalised state.

    One theta sketch per state, merged from partial sketches, keeps up to
    ``2 ** log2_entries`` hashed ids: exact below that number, and with a relative
    error of about 1% beyond.
    """
    distinct = F.theta_sketch_estimate(F.theta_sketch_agg("product_id", log2_entries))
    return returns.groupBy(state_key("state").alias("state_key")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(distinct, F.lit(0)).cast("bigint").alias("approx_products"))


def approx_duration_quantiles(subjects: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of last observed age per category and outcome.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    (rank error at most n / accuracy) and merges partial summaries map-side.
    """
    q = F.percentile_approx("last_age", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        subjects.filter(F.col("status").isin("sold", "inshelf"))
        .groupBy(category_key("category").alias("category_key"), "status")
        .agg(F.count(F.lit(1)).alias("n_subjects"), q.alias("_q"))
        .select("category_key", "status", "n_subjects",
                *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])
    )


def _bucket(age, buckets):
    label = None
    for lo, hi, name in buckets:
        cond = age >= lo if hi is None else age.between(lo, hi)
        label = (F.when if label is None else label.when)(cond, F.lit(name))
    return label


def open_items(returns: DataFrame, statuses: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Items still on the shelf at the cut-off, with ``age_days`` since their return.

    An item is a typed return dated on or before the cut-off with at least one
    status row, all of them exactly 'Open'.
    """
    open_ids = statuses.groupBy("return_id").agg(
        F.bool_and(F.coalesce(F.col("status") == "Open", F.lit(False))).alias("all_open"))
    return (returns.filter(F.col("return_date") <= date_lit(as_of))
            .join(open_ids.filter("all_open").select("return_id"), "return_id", "left_semi")
            .select("return_id", "product_id", "state", "return_date",
                    F.datediff(date_lit(as_of), F.col("return_date")).alias("age_days")))


def agreed_keys(products: DataFrame, column: str, name: str) -> DataFrame:
    """``product_id`` and the grouping key of ``column`` as ``name``: null unless all rows of the product agree on one."""
    key = category_key(column)
    return products.groupBy("product_id").agg(
        F.when((F.min(key) == F.max(key)) & (F.count(key) == F.count(F.lit(1))), F.min(key)).alias(name))


def open_shelf_aging(products: DataFrame, returns: DataFrame, statuses: DataFrame,
                     as_of: dt.date | str = AS_OF) -> DataFrame:
    """Items still on the shelf at the cut-off, by normalised category and age bucket."""
    counted = open_items(returns, statuses, as_of).groupBy(
        "product_id", _bucket(F.col("age_days"), SHELF_AGE_BUCKETS).alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("n_items"), F.min("return_date").alias("oldest_return_date"))
    return counted.join(agreed_keys(products, "category", "category_key"), "product_id", "left").groupBy("category_key", "age_bucket").agg(
        F.sum("n_items").alias("n_items"), F.min("oldest_return_date").alias("oldest_return_date"))


def overdue_items(items: DataFrame, report: DataFrame, key: str) -> DataFrame:
    """Items older than the median time to sale of their group, candidates for a markdown.

    ``items`` come from ``open_items`` with the grouping column ``key``, ``report`` is the
    Kaplan-Meier report by ``key``. ``share_unsold`` is the group's survival at the item's
    age, or at the nearest lower age of the report. Groups that never fall to half have no median.

    The curve is read once per group and age that occurs, so the windows hold ages, not items.
    """
    asked = items.select(key, "age_days").distinct().select("*", F.lit(None).cast("double").alias("survival"), F.lit(True).alias("asked"))
    curve = report.select(key, F.col("aging_days").alias("age_days"), "survival", F.lit(False).alias("asked"))
    group = Window.partitionBy(key)
    until = group.orderBy("age_days").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    limits = asked.unionByName(curve).select(
        F.col(key).alias("_key"), F.col("age_days").alias("_age"), "asked",
        F.min(F.when(F.col("survival") <= 0.5, F.col("age_days"))).over(group).alias("median_days"),
        F.last("survival", ignorenulls=True).over(until).alias("share_unsold"),
    ).filter("asked AND _age > median_days")
    return items.join(limits, items[key].eqNullSafe(limits["_key"]) & (items["age_days"] == limits["_age"])).select(
        "return_id", "product_id", "state", key, "return_date", "age_days", "median_days", "share_unsold")


def daily_shelf_census(subjects: DataFrame, calendar: DataFrame) -> DataFrame:
    """Subjects on the shelf on each calendar day of the panel, and those sold that day.

    Equal to counting daily panel rows per day, but computed from each
    subject's first and last observed day: arrivals and departures are
    counted per day and accumulated over the day table, so the work grows
    with subjects, not with subject-days.
    """
    days = day_table(calendar).select("day", "in_calendar")
    arrive = subjects.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("_in"))
    leave = subjects.groupBy(F.date_add("last_day", 1).alias("day")).agg(F.count(F.lit(1)).alias("_out"))
    sold_on_day = (F.col("status") == SOLD) & F.col("completion_date").between(F.col("first_day"), F.col("last_day"))
    sold = subjects.filter(sold_on_day).groupBy(F.col("completion_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_sold"))
    joined = days.join(arrive, "day", "left").join(leave, "day", "left").join(sold, "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_shelf = F.sum(F.coalesce("_in", F.lit(0)) - F.coalesce("_out", F.lit(0))).over(w)
    return (
        joined.select("day", "in_calendar", on_shelf.alias("n_on_shelf"), F.coalesce("_sold", F.lit(0)).alias("_sold"))
        .filter(F.col("in_calendar") & (F.col("n_on_shelf") > 0))
        .select(F.col("day").alias("cal_day"), F.col("n_on_shelf").cast("bigint"),
                F.col("_sold").cast("bigint").alias("n_sold_today"))
    )
