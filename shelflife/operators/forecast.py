"""Forecasts of sales from the shelf, checked against what was sold.

At each past cut-off the subjects are taken as they stood that day. Their Kaplan-Meier
curve says how likely an item of a given age sells within the horizon, and the sum over
the items on the shelf is the forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.operators.spells import INSHELF, SOLD


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day of every month from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def backtest_sales(spells: DataFrame, key: str, cut_offs: Sequence[dt.date], known_until: dt.date, days: int = 30) -> DataFrame:
    """Expected and actual sales within ``days`` after each cut-off, per ``key``.

    ``spells`` are closed spells of subjects. Actual sales are null where the horizon
    ends after ``known_until``, the last day whose sales are complete.

    Subjects are counted per pair of dates before they meet the cut-offs, and per age after,
    so the curves are computed over ages.
    """
    dated = (spells.filter(F.col("status").isin(SOLD, INSHELF) & (F.col("return_date") <= F.col("end_date")))
             .groupBy(key, "return_date", "end_date", "completion_date", "status").agg(F.count("*").alias("n")))
    stood = dated.withColumn("cut_off", F.explode(F.array(*map(F.lit, cut_offs)))).filter("return_date <= cut_off")
    sold = (F.col("status") == SOLD) & (F.col("end_date") <= F.col("cut_off"))
    soon = (F.col("status") == SOLD) & (F.col("completion_date") <= F.date_add("cut_off", days))
    ages = stood.withColumn("sold", sold).groupBy(
        "cut_off", key, F.datediff(F.when(F.col("sold"), F.col("end_date")).otherwise(F.col("cut_off")), "return_date").alias("age")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("sold"), F.col("n")).otherwise(0)).alias("n_sold"),
        F.sum(F.when(~F.col("sold") & soon, F.col("n")).otherwise(0)).alias("n_soon"))

    by_age = Window.partitionBy("cut_off", key).orderBy("age")
    at_risk = F.sum("n").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survival = F.product(1 - F.col("n_sold") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.last("survival").over(by_age.rangeBetween(Window.currentRow, days))
    curves = ages.withColumn("at_risk", at_risk).withColumn("survival", survival).withColumn("later", later)
    on_shelf = F.col("n") - F.col("n_sold")
    expected = F.when(on_shelf > 0, on_shelf * (1 - F.col("later") / F.col("survival"))).otherwise(0.0)
    return curves.groupBy("cut_off", key).agg(
        F.sum(on_shelf).alias("n_on_shelf"), F.sum(expected).alias("expected_sales"),
        F.when(F.date_add("cut_off", days) <= F.lit(known_until), F.sum("n_soon")).alias("actual_sales"))
