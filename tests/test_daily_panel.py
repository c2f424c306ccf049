"""How the daily panel grows out of its spells: by slices of the calendar, in many tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelflife.operators import spells as sp

DAY = dt.date(2024, 3, 1)


def _calendar(spark):
    """Ten days, of which the fifth is missing and the third is a holiday."""
    days = [(DAY + dt.timedelta(k), int(k == 2), 0) for k in range(10) if k != 4]
    return spark.createDataFrame(days, "cal_day date, is_holiday int, is_weekend int")


def _spells(spark, n=200):
    rows = [(f"P{k}", DAY + dt.timedelta(k % 12 - 1), DAY + dt.timedelta(k % 12 + k % 7)) for k in range(n)]
    return spark.createDataFrame(rows, "product_id string, return_date date, end_date date")


def test_days_come_with_their_flags_and_without_a_lookup_each(spark):
    days = sp.with_business_age(sp.expand_days(_spells(spark), _calendar(spark)))
    got = sorted(tuple(r) for r in days.select("product_id", "cal_day", "is_holiday", "aging_days_exclude_holidays").collect())
    calendar = [tuple(r) for r in _calendar(spark).collect()]
    want = []
    for product, first, last in _spells(spark).collect():
        own = [(day, holiday) for day, holiday, _ in calendar if first <= day <= last]
        want += [(product, day, holiday, sum(not h for _, h in own[:k])) for k, (day, holiday) in enumerate(own)]
    assert got == sorted(want)
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan[:plan.index("Generate")]


def test_days_are_made_in_as_many_tasks_as_a_shuffle_has_partitions(spark):
    merged = _spells(spark).groupBy("product_id").agg(F.min("return_date").alias("return_date"), F.max("end_date").alias("end_date"))
    days = sp.expand_days(merged, _calendar(spark))
    assert days.select(F.spark_partition_id().alias("task")).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
