"""How far later records change a time-to-sale curve.

Returns and sales reach the records late. The curve published at a cut-off rests on what was
recorded by then; the revised one has everything known today about the same day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.operators.spells import INSHELF, SOLD

PUBLISHED = "published"
REVISED = "revised"


def compare_revisions(spells: DataFrame, cut_offs: Sequence[dt.date], horizons: Sequence[int]) -> DataFrame:
    """Subjects and survival at each horizon in the published and the revised curve of every cut-off.

    ``spells`` are closed spells of subjects with ``return_recorded`` and ``status_recorded``, the days on which
    the return and its status were recorded; what has no such day was never published. Survival is null where no
    subject of the curve has reached the horizon. Every cut-off has its rows, also without subjects.

    Each task counts its subjects by age before anything is shuffled.
    """
    cut_off = F.col("cut_off")
    stood = spells.where(F.col("status").isin(SOLD, INSHELF) & (F.col("return_date") <= F.col("end_date"))).withColumn(
        "cut_off", F.explode(F.array(*map(F.lit, cut_offs)))).where(F.col("return_date") <= cut_off)
    sold = (F.col("status") == SOLD) & (F.col("end_date") <= cut_off)
    known = F.coalesce(F.col("status_recorded") <= cut_off, F.lit(False))
    revised = F.struct(F.lit(REVISED).alias("curve"), sold.alias("sold"))
    published = F.struct(F.lit(PUBLISHED).alias("curve"), (sold & known).alias("sold"))
    curves = F.when(F.col("return_recorded") <= cut_off, F.array(revised, published)).otherwise(F.array(revised))
    ages = stood.select("cut_off", "return_date", "end_date", F.inline(curves)).groupBy(
        "cut_off", "curve", F.datediff(F.when(F.col("sold"), F.col("end_date")).otherwise(cut_off), "return_date").alias("age")).agg(
        F.count("*").alias("n"), F.count_if("sold").alias("n_sold"))
    as_old = Window.partitionBy("cut_off", "curve").orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    steps = ages.withColumn("stays", 1 - F.col("n_sold") / F.sum("n").over(as_old))

    def of(curve: str, value: str):
        return F.when(F.col("curve") == curve, F.col(value))

    def survival(curve: str):
        until = F.product(F.when(F.col("age") <= F.col("horizon_days"), of(curve, "stays")))
        return F.when(F.max(of(curve, "age")) >= F.col("horizon_days"), F.coalesce(until, F.lit(1.0)))

    horizon = F.explode(F.array(*map(F.lit, horizons))).alias("horizon_days")
    found = steps.select("*", horizon).groupBy("cut_off", "horizon_days").agg(
        *(F.sum(of(c, "n")).alias(f"n_{c}") for c in (PUBLISHED, REVISED)), *(survival(c).alias(f"survival_{c}") for c in (PUBLISHED, REVISED)))
    every = spells.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cut_offs))).alias("cut_off")).select("cut_off", horizon)
    return every.join(found, ["cut_off", "horizon_days"], "left").fillna(0, [f"n_{PUBLISHED}", f"n_{REVISED}"])
