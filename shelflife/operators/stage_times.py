"""How long returned items take to reach the shelf, and then to be sold.

Both stages are read from an item's status history: its first period begins when it is put
on the shelf, the first 'Closed' one when it is sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.columns import utc_date

REFURBISHMENT = "refurbishment"
SHELF = "shelf"


def item_stages(returns: DataFrame, history: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``stage, duration_days, completed`` of both stages of every item put on the shelf from ``first_day`` to ``last_day``.

    The stage on the shelf is cut off at ``last_day`` without a sale by then; a sale undone later counts. Items
    whose first status is not 'Open', or that were on the shelf before their return date, are left out.
    """
    opened = F.min(F.struct("valid_from", "status"))
    sold_at = F.min(F.when(F.col("status") == "Closed", F.col("valid_from")))
    days = history.groupBy("return_id").agg(opened.alias("first"), sold_at.alias("sold_at")).where("first.status = 'Open'").select(
        "return_id", utc_date("first.valid_from").alias("shelf_day"), utc_date("sold_at").alias("sale_day"))
    items = returns.join(days.where(F.col("shelf_day").between(F.lit(first_day), F.lit(last_day))), "return_id").where("shelf_day >= return_date")
    sold = F.coalesce(F.col("sale_day") <= F.lit(last_day), F.lit(False))
    until = F.when(sold, F.col("sale_day")).otherwise(F.lit(last_day))
    return items.select(F.inline(F.array(*(
        F.struct(F.lit(stage).alias("stage"), F.datediff(end, start).alias("duration_days"), completed.alias("completed"))
        for stage, start, end, completed in ((REFURBISHMENT, "return_date", "shelf_day", F.lit(True)), (SHELF, "shelf_day", until, sold))))))


def waiting_shares(stages: DataFrame) -> DataFrame:
    """Per stage and duration: items that last so long, those completed at it, and the estimated share that lasts longer.

    Items are counted per duration first, so the windows run over days.
    """
    counts = stages.groupBy("stage", "duration_days").agg(F.count("*").alias("n"), F.count_if("completed").alias("n_events"))
    in_order = Window.partitionBy("stage").orderBy("duration_days")
    at_risk = F.sum("n").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("n_at_risk", at_risk).select("stage", "duration_days", "n_at_risk", "n_events", share.alias("share_waiting"))
