"""Data-quality checks over the raw and typed tables.

Each table is grouped once, by the key or the whole row that the checks need, and all of
its counts come from that one aggregate. Keys with many rows (a hot product) are combined
map-side before any join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.columns import date_text_is_invalid, parse_mdy, utc_date
from shelflife.operators import spells as sp
from shelflife.sources import tables as tb


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)))


def _count_rows(groups: DataFrame, name: str, **counts: Column) -> DataFrame:
    """One row ``name, n_rows`` for each of the aggregates ``counts`` over ``groups``; sums of nothing are 0."""
    one_row = groups.agg(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(k) for k, c in counts.items()))
    return one_row.unpivot([], [*counts], name, "n_rows")


def repeat_return_products(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Products with two or more distinct returns, with their return dates and
    whether the id names a catalogue product exactly."""
    counted = (
        returns.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.countDistinct("return_id").alias("n_returns"),
             F.min("return_date").alias("first_return_date"),
             F.max("return_date").alias("last_return_date"))
        .filter(F.col("n_returns") >= 2)
    )
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    return counted.join(known, "product_id", "left").select(
        "product_id", "n_returns", "first_return_date", "last_return_date",
        F.coalesce("_known", F.lit(False)).alias("known_product"))


def orphan_references(returns: DataFrame, statuses: DataFrame, products: DataFrame,
                      updates: DataFrame) -> DataFrame:
    """Counts of references that point to nothing, one row per check."""
    catalogue = products.groupBy("product_id").agg(F.count("*").alias("n_products"))
    by_product = returns.groupBy("product_id").agg(F.count("*").alias("n")).join(catalogue, "product_id", "left")
    by_return = returns.groupBy("return_id").agg(F.count("*").alias("n_returns"))
    by_status = statuses.groupBy("return_id").agg(F.count("*").alias("n_statuses"))
    dangling = updates.select("return_id", "update_id").join(by_return, "return_id", "left").filter("n_returns IS NULL")
    no_product = F.col("product_id").isNull()
    return _count_rows(
        by_product, "check_name",
        return_unknown_product=_sum_if(~no_product & F.col("n_products").isNull(), "n"),
        return_null_product=_sum_if(no_product, "n"),
    ).unionByName(_count_rows(
        by_return.join(by_status, "return_id", "full"), "check_name",
        return_without_status=_sum_if(F.col("n_statuses").isNull(), "n_returns"),
        status_unknown_return=_sum_if(F.col("n_returns").isNull(), "n_statuses"),
    )).unionByName(_count_rows(dangling, "check_name", update_unknown_return=F.count_distinct("update_id")))


def status_conflicts(statuses: DataFrame) -> DataFrame:
    """Returns whose typed status snapshot holds two or more distinct rows,
    with the sorted distinct status texts."""
    return (
        statuses.groupBy("return_id")
        .agg(F.count(F.lit(1)).alias("n_versions"), F.sort_array(F.collect_set("status")).alias("statuses"))
        .filter(F.col("n_versions") >= 2)
    )


def data_quality_summary(raw_products: DataFrame, raw_returns: DataFrame, raw_statuses: DataFrame) -> DataFrame:
    """Count of each kind of dirty row per raw table, zero counts included."""
    def distinct_rows(raw: DataFrame, date: str) -> DataFrame:
        bad = F.col("return_id").isNull() | date_text_is_invalid(date)
        return raw.withColumn("rejected", bad).withColumn(date, parse_mdy(date)).groupBy("rejected", *raw.columns).agg(
            F.count("*").alias("n")).withColumn("repeats", F.col("n") - 1)

    kept = ~F.col("rejected")
    late = F.datediff(utc_date("ingested_at"), F.col("return_date")) > 7
    returns = _count_rows(
        distinct_rows(raw_returns, "return_date"), "issue",
        rejected=_sum_if(F.col("rejected"), "n"),
        exact_repeat=_sum_if(kept, "repeats"),
        null_product=_sum_if(kept & F.col("product_id").isNull(), "n"),
        late_arrival=_sum_if(kept & late, "n"))

    starts = tb.screen_returns(raw_returns).groupBy("return_id").agg(F.min("return_date").alias("start"))
    is_open, is_closed = F.col("status") == "Open", F.col("status") == "Closed"
    undated = F.col("completion_date").isNull()
    statuses = _count_rows(
        distinct_rows(raw_statuses, "completion_date").join(starts, "return_id", "left"), "issue",
        rejected=_sum_if(F.col("rejected"), "n"),
        exact_repeat=_sum_if(kept, "repeats"),
        status_not_open_closed=_sum_if(kept & ~F.coalesce(is_open | is_closed, F.lit(False)), "n"),
        closed_without_date=_sum_if(kept & is_closed & undated, "n"),
        open_with_date=_sum_if(kept & is_open & ~undated, "n"),
        ends_before_start=_sum_if(kept & (F.col("completion_date") < F.col("start")), "n"))

    versions = raw_products.groupBy(*raw_products.columns).agg(F.count("*").alias("n"))
    by_product = versions.groupBy("product_id").agg(
        F.count("*").alias("versions"), F.sum(F.col("n") - 1).alias("repeats"), _sum_if(F.col("category").isNull(), "n").alias("uncategorised"))
    products = _count_rows(
        by_product, "issue",
        exact_repeat=F.sum("repeats"),
        conflicting_versions=F.count_if(F.col("versions") >= 2),
        null_category=F.sum("uncategorised"))

    named = [rows.select(F.lit(table).alias("table_name"), "issue", "n_rows") for table, rows in (
        (tb.RETURNS, returns), (tb.STATUSES, statuses), (tb.PRODUCTS, products))]
    return reduce(DataFrame.unionByName, named)


def calendar_check(calendar: DataFrame) -> DataFrame:
    """One row: span, missing and repeated days, and flag counts of the calendar."""
    hol, wkd = F.col("is_holiday") == 1, F.col("is_weekend") == 1
    return calendar.agg(
        F.min("cal_day").alias("first_day"),
        F.max("cal_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.countDistinct("cal_day").alias("_distinct"),
        F.count_if(hol).alias("n_holidays"),
        F.count_if(wkd).alias("n_weekend_days"),
        F.count_if(hol & wkd).alias("n_both"),
        F.count_if((F.col("is_holiday") == 0) & (F.col("is_weekend") == 0)).alias("n_working_days"),
    ).select(
        "first_day", "last_day", "n_days",
        (F.coalesce(F.datediff("last_day", "first_day") + 1, F.lit(0)) - F.col("_distinct"))
        .cast("bigint").alias("n_missing_days"),
        (F.col("n_days") - F.col("_distinct")).cast("bigint").alias("n_repeated_days"),
        "n_holidays", "n_weekend_days", "n_both", "n_working_days",
    )


EXCLUSION_REASONS = ["never_returned", "several_rows", "no_return_date", "outside_calendar", "subject"]


def subject_exclusions(raw_products: DataFrame, raw_returns: DataFrame, raw_statuses: DataFrame,
                       calendar: DataFrame, as_of: dt.date | str = sp.AS_OF) -> DataFrame:
    """Catalogue products counted by the first reason they are, or are not, subjects."""
    returns = tb.screen_returns(raw_returns)
    statuses = tb.screen_statuses(raw_statuses)
    ids = raw_products.select("product_id").distinct()
    returned = returns.filter(F.col("product_id").isNotNull()).select("product_id").distinct() \
        .withColumn("_returned", F.lit(True))
    spells = sp.close_spells(sp.recode_status(sp.build_subjects(raw_products, returns, statuses)), as_of)
    single = spells.select("product_id", F.col("return_date").isNull().alias("_no_date"))
    observed = sp.subject_ages(spells, calendar).select("product_id").withColumn("_observed", F.lit(True))
    flagged = ids.join(returned, "product_id", "left").join(single, "product_id", "left") \
        .join(observed, "product_id", "left")
    reason = (
        F.when(F.col("_returned").isNull(), F.lit("never_returned"))
        .when(F.col("_no_date").isNull(), F.lit("several_rows"))
        .when(F.col("_no_date"), F.lit("no_return_date"))
        .when(F.col("_observed").isNull(), F.lit("outside_calendar"))
        .otherwise(F.lit("subject"))
    )
    counts = flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_products"))
    spark = raw_products.sparkSession
    all_reasons = spark.createDataFrame([(r,) for r in EXCLUSION_REASONS], "reason string")
    return all_reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"))
