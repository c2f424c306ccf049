"""Repeated returns of the same product: the mean cumulative function."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.columns import date_lit
from shelflife.operators.spells import AS_OF


def mean_cumulative_returns(returns: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Expected further returns of a product by the days since its first one, with a robust variance.

    ``returns`` are typed. A product is observed from its first return to ``as_of``; one return of the first day
    does not count as a repeat. The variance adds up the squared deviation ``V`` of every product, so it holds
    also if some products return much more often than others. ``V`` is what the product's own repeats add up to, less the mean's
    share for as long as it was observed. Its square falls apart into sums that only change when the product returns and sums
    that only depend on when its observation ends, so products are reduced to totals by age. A
    product's returns are counted by day first, so one with very many of them has a row a day at most.
    """
    by_day = returns.where(F.col("product_id").isNotNull() & (F.col("return_date") <= date_lit(as_of))).groupBy("product_id", "return_date").agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    aged = by_day.withColumn("first", F.min("return_date").over(product)).select(
        "product_id", F.datediff("return_date", "first").alias("age"), F.datediff(date_lit(as_of), "first").alias("observed"),
        (F.col("n") - F.when(F.col("return_date") == F.col("first"), 1).otherwise(0)).alias("n"))
    # From here on ages: one row a day of the calendar span, whatever the number of products.
    ends = aged.where("age = 0").groupBy(F.col("observed").alias("age")).agg(F.count("*").alias("n_ends"))
    repeats = aged.groupBy("age").agg(F.sum("n").alias("n_repeats"))
    axis = ends.agg(F.max("age").alias("last")).where("last is not null").select(F.explode(F.sequence(F.lit(0), "last")).alias("age"))
    later, so_far, earlier = (Window.orderBy("age").rowsBetween(*span) for span in (
        (0, Window.unboundedFollowing), (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)))
    ages = axis.join(ends, "age", "left").join(repeats, "age", "left").fillna(0)
    ages = ages.withColumn("n_at_risk", F.sum("n_ends").over(later)).withColumn(
        "share", F.sum(F.col("n_repeats") / F.col("n_at_risk") / F.col("n_at_risk")).over(so_far))
    own = Window.partitionBy("product_id").orderBy("age")
    sums = aged.join(ages.select("age", "n_at_risk"), "age").withColumn("added", F.col("n") / F.col("n_at_risk")).withColumn(
        "sum", F.sum("added").over(own)).withColumn("is_last", F.lead("age").over(own).isNull())
    # The square of a product's own sum grows by this at each of its returns.
    grown = sums.groupBy("age").agg(F.sum("added").alias("added"), F.sum(F.col("added") * (2 * F.col("sum") - F.col("added"))).alias("squares"))
    final = sums.where("is_last").groupBy(F.col("observed").alias("age")).agg(F.sum("sum").alias("final"))
    total = ages.join(grown, "age", "left").join(final, "age", "left").fillna(0.0)

    def before(column: Column) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0.0))

    share = F.col("share")
    open_sum = F.sum("added").over(so_far) - before(F.col("final"))
    variance = (F.sum("squares").over(so_far) - 2 * (share * open_sum + before(share * F.col("final")))
                + F.col("n_at_risk") * share * share + before(F.col("n_ends") * share * share))
    return total.select(
        F.col("age").alias("age_days"), "n_at_risk", "n_repeats", F.sum(F.col("n_repeats") / F.col("n_at_risk")).over(so_far).alias("mean_repeats"),
        F.greatest(variance, F.lit(0.0)).alias("variance")).where("n_repeats > 0")
