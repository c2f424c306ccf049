"""Spell preparation: from typed tables to subjects, ages and the daily panel.

A *spell* is one return: it starts on the return date and ends on the sale
date, or is still open. A *subject* is a product with exactly one joined
row (one product row, one return, at most one status row).

Two routes lead from the tables to per-subject durations:

* ``daily_panel`` expands every subject to one row per calendar day, as the
  reports are defined. It is needed only when the panel itself is the output.
* ``subject_durations`` computes the first and last observed age of every
  subject directly, with lookups into a small day table built from the
  calendar. It gives the same ages as the panel, also for a calendar with
  gaps, without expanding anything; the reports use it.

Neither route uses a window over subjects, so no task ever holds one hot
product's rows: the per-product counts are aggregated map-side first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.columns import date_lit
from shelflife.session import bounded_broadcast

AS_OF = dt.date(2024, 9, 30)

# The raw status texts of the source system and what they mean for the analysis.
STATUS_CODES: Mapping[str, str] = {"Open": "inshelf", "Closed": "sold"}
SOLD = "sold"
INSHELF = "inshelf"

SPELL_COLUMNS = [
    "product_id", "return_id", "return_date", "state",
    "category", "sub_category", "status", "completion_date",
]

# The calendar spans years, not data: a day table above this size means the
# input is not a calendar, and is joined without broadcasting.
MAX_CALENDAR_DAYS = 200_000


# ---------------------------------------------------------------- joins

def join_returns(products: DataFrame, returns: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left-join products to returns (exact product_id) and returns to statuses.

    One row per product row, matching return and matching status row. A
    product without returns keeps one row with null return columns and a
    null ``product_id``, which comes from the return side.

    The left join is planned as an inner join of returns to products plus the
    never-returned products. The inner form lets adaptive execution split a
    hot product's partition on the returns side, and keeps the null keys of
    never-returned products out of the status join.
    """
    r = returns.filter(F.col("product_id").isNotNull()).select(
        "product_id", "return_id", "return_date", "state")
    s = statuses.select("return_id", "status", "completion_date")
    p = products.select("product_id", "category", "sub_category")
    matched = (
        r.join(s, "return_id", "left")
        .join(p, "product_id", "inner")
        .select(*SPELL_COLUMNS)
    )
    returned_ids = r.select("product_id").distinct()
    never = p.join(returned_ids, "product_id", "left_anti").select(
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("bigint").alias("return_id"),
        F.lit(None).cast("date").alias("return_date"),
        F.lit(None).cast("string").alias("state"),
        "category",
        "sub_category",
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("date").alias("completion_date"),
    )
    return matched.unionByName(never)


def _single_version(df: DataFrame, key: str, cols: list[str], prefix: str) -> DataFrame:
    """Per key, whether all rows are one distinct row, and that row's columns.

    Exact repeats do not count as versions: the smallest and the largest row
    agree exactly when the key has one distinct row.
    """
    row = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(key)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .select(
            key,
            F.col("_lo").eqNullSafe(F.col("_hi")).alias(f"{prefix}_single"),
            *[F.col(f"_lo.{c}").alias(c) for c in cols],
        )
    )


def build_subjects(products: DataFrame, returns: DataFrame, statuses: DataFrame) -> DataFrame:
    """Subjects straight from typed (or screened) tables; equals
    keeping the products with one joined row, without materialising the join.

    A product id yields exactly one joined row when it has one distinct
    product row, one distinct return and at most one distinct status row.
    Each table is reduced to one row per key first (repeats and hot keys
    collapse map-side), so the two joins only see unique keys.
    """
    ret = _single_version(
        returns.filter(F.col("product_id").isNotNull()),
        "product_id", ["return_id", "return_date", "state"], "r",
    ).filter("r_single")
    prod = _single_version(products, "product_id", ["category", "sub_category"], "p").filter("p_single")
    stat = _single_version(statuses, "return_id", ["status", "completion_date", "updated_at"], "s")
    return (
        ret.join(prod, "product_id", "inner")
        .join(stat, "return_id", "left")
        .filter(F.coalesce(F.col("s_single"), F.lit(True)))
        .select(*SPELL_COLUMNS)
    )


# ---------------------------------------------------------------- recode and window

def recode_status(df: DataFrame, mapping: Mapping[str, str] = STATUS_CODES, col: str = "status") -> DataFrame:
    """Map raw status text exactly (case and spaces matter); anything else becomes null."""
    expr = None
    for raw, code in mapping.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == raw, F.lit(code))
    return df.withColumn(col, expr)


def close_spells(df: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Observation ends on the completion date, or on the cut-off when there is none."""
    return df.withColumn("end_date", F.coalesce(F.col("completion_date"), date_lit(as_of)))


# ---------------------------------------------------------------- calendar

def day_table(calendar: DataFrame) -> DataFrame:
    """Every day from the first to the last calendar day, with lookup columns.

    ``in_calendar`` tells whether the day has a calendar row; ``w_before``
    counts working calendar days strictly before it; ``next_day`` and
    ``prev_day`` are the nearest calendar days at or after and at or before
    it. Its size is the calendar's span, independent of the data, so the
    windows here run over a bounded row count.
    """
    bounds = calendar.agg(F.min("cal_day").alias("lo"), F.max("cal_day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    cal = calendar.select("cal_day", "is_holiday", "is_weekend")
    joined = days.join(cal, days["day"] == cal["cal_day"], "left")
    working = (
        F.col("cal_day").isNotNull() & (F.col("is_holiday") == 0) & (F.col("is_weekend") == 0)
    ).cast("int")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return joined.select(
        "day",
        F.col("cal_day").isNotNull().alias("in_calendar"),
        "is_holiday",
        "is_weekend",
        F.coalesce(F.sum(working).over(before), F.lit(0)).cast("int").alias("w_before"),
        F.min("cal_day").over(after).alias("next_day"),
        F.max("cal_day").over(upto).alias("prev_day"),
    )


def _clip(spells: DataFrame, days: DataFrame) -> DataFrame:
    """Attach ``lo``/``hi``: the spell clipped to the calendar's span; drop empty spells."""
    # The calendar's span enters as scalar subqueries, computed once per query.
    cal_lo, cal_hi = days.agg(F.min("day")).scalar(), days.agg(F.max("day")).scalar()
    return (
        spells.filter(F.col("return_date").isNotNull())
        .withColumn("lo", F.greatest(F.col("return_date"), cal_lo))
        .withColumn("hi", F.least(F.col("end_date"), cal_hi))
        .filter(F.col("lo") <= F.col("hi"))
    )


def subject_ages(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per subject: first and last calendar day observed, their ages, and the
    working-day age of the last day.

    Input: spells with ``return_date`` and ``end_date`` (``close_spells``).
    The result equals the extremes of the daily panel for every subject with
    at least one panel row, gaps in the calendar included; subjects without
    panel rows are dropped. Two lookups into the day table, which is
    broadcast behind a size check; no expansion.
    """
    days = bounded_broadcast(day_table(calendar), MAX_CALENDAR_DAYS)
    at_lo = days.select(
        F.col("day").alias("lo"), F.col("next_day").alias("first_day"), F.col("w_before").alias("w_first"))
    at_hi = days.select(F.col("day").alias("hi"), F.col("prev_day").alias("last_day"))
    at_last = days.select(F.col("day").alias("last_day"), F.col("w_before").alias("w_last"))
    return (
        _clip(spells, days)
        .join(at_lo, "lo")
        .join(at_hi, "hi")
        .filter(F.col("first_day") <= F.col("last_day"))
        .join(at_last, "last_day")
        .withColumn("first_age", F.datediff("first_day", "return_date"))
        .withColumn("last_age", F.datediff("last_day", "return_date"))
        .withColumn("business_first_age", F.lit(0))
        .withColumn("business_last_age", (F.col("w_last") - F.col("w_first")).cast("int"))
        .drop("lo", "hi", "w_first", "w_last")
    )


def subject_durations(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per subject: status and first and last observed calendar age."""
    return subject_ages(spells, calendar).select("product_id", "status", "first_age", "last_age")


def _day_rows(days: DataFrame) -> Column:
    """One array for the whole query: for every day of the day table, in order, its calendar rows (none in a gap)."""
    row = F.struct(F.col("day").alias("cal_day"), "is_holiday", "is_weekend", F.col("w_before").alias("_w_day"))
    of_day = days.groupBy("day").agg(F.collect_list(F.when(F.col("in_calendar"), row)).alias("rows"))
    return of_day.agg(F.transform(F.sort_array(F.collect_list(F.struct("day", "rows"))), lambda d: d["rows"])).scalar()


def expand_days(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per spell and calendar day in ``[return_date, end_date]``, with the day's flags.

    The days of a clipped spell lie side by side in the calendar, so they are one slice of it, and no day is
    looked up on its own. A spell becomes many rows: spells are first dealt to as many tasks as a shuffle has
    partitions, as adaptive execution would merge them by their size before they grow.
    """
    days = bounded_broadcast(day_table(calendar), MAX_CALENDAR_DAYS)
    first = days.select(F.col("day").alias("lo"), F.col("w_before").alias("_w_first"))
    cal_lo = days.agg(F.min("day")).scalar()
    own_days = F.slice(_day_rows(days), F.datediff("lo", cal_lo) + 1, F.datediff("hi", "lo") + 1)
    n_tasks = int(spells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _clip(spells, days)
        .repartition(n_tasks, "product_id", "return_date")
        .join(first, "lo")
        .withColumn("_day", F.explode(F.flatten(own_days)))
        .select(*spells.columns, "_w_first", "_day.*")
    )


def with_age(panel: DataFrame) -> DataFrame:
    """Calendar days since the return: 0 on the return day."""
    return panel.withColumn("aging_days", F.datediff("cal_day", "return_date"))


def with_business_age(panel: DataFrame) -> DataFrame:
    """Working days among the subject's own rows dated strictly before this one.

    Equal to a running sum of working-day flags per subject, but computed
    from the day table's prefix counts, so the panel needs no window (and no
    shuffle or sort by subject).
    """
    return panel.withColumn(
        "aging_days_exclude_holidays", (F.col("_w_day") - F.col("_w_first")).cast("int"))


PANEL_COLUMNS = [
    "cal_day", "return_date", "completion_date", "is_holiday", "is_weekend", "aging_days",
    "aging_days_exclude_holidays", "product_id", "return_id", "state", "category",
    "sub_category", "status",
]


def prepare_spells(products: DataFrame, returns: DataFrame, statuses: DataFrame,
                   as_of: dt.date | str = AS_OF) -> DataFrame:
    """Subjects with recoded status and closed observation windows."""
    return close_spells(recode_status(build_subjects(products, returns, statuses)), as_of)


def daily_panel(spells: DataFrame, calendar: DataFrame) -> DataFrame:
    """The unified daily aging dataset: one row per subject per calendar day on the shelf."""
    return with_business_age(with_age(expand_days(spells, calendar))).select(*PANEL_COLUMNS)
