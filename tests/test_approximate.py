"""Approximate counts and quantiles within their stated error against exact answers,
and the exclusion counts' laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelflife.functions.columns import category_key, state_key
from shelflife.plans import queries as q


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_approx_distinct_products_within_error(spark, data_dir, scale):
    folder = str(data_dir / scale)
    exact = {r[0]: (r[1], r[2]) for r in q.typed_returns(spark, folder)
             .groupBy(state_key("state").alias("k"))
             .agg(F.count(F.lit(1)), F.countDistinct("product_id")).collect()}
    got = q.approx_distinct_products_by_state(spark, folder).collect()
    assert {r["state_key"] for r in got} == set(exact)
    for r in got:
        n_rows, n_products = exact[r["state_key"]]
        assert r["n_rows"] == n_rows
        if n_products <= 1000:
            assert r["approx_products"] == n_products
        else:
            assert abs(r["approx_products"] - n_products) <= 0.05 * n_products


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_approx_quantiles_within_rank_error(spark, data_dir, scale):
    folder = str(data_dir / scale)
    subjects = (q._subjects(spark, folder).filter(F.col("status").isin("sold", "inshelf"))
                .select(category_key("category").alias("k"), "status", "last_age"))
    ages = {}
    for r in subjects.collect():
        ages.setdefault((r["k"], r["status"]), []).append(r["last_age"])
    got = q.approx_duration_quantiles(spark, folder).collect()
    assert {(r["category_key"], r["status"]) for r in got} == set(ages)
    for r in got:
        values = sorted(ages[(r["category_key"], r["status"])])
        n = len(values)
        assert r["n_subjects"] == n
        assert r["q25"] <= r["q50"] <= r["q75"] <= r["q90"]
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            target = max(1, math.ceil(p * n))
            # Ranks (1-based) the reported value occupies among the group's values.
            lo = sum(1 for v in values if v < r[name]) + 1
            hi = sum(1 for v in values if v <= r[name])
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack, (name, r[name], target, lo, hi)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_subject_exclusions_laws(spark, data_dir, scale):
    folder = str(data_dir / scale)
    got = {r["reason"]: r["n_products"] for r in q.subject_exclusions(spark, folder).collect()}
    assert list(got) == ["never_returned", "several_rows", "no_return_date", "outside_calendar", "subject"] \
        or set(got) == {"never_returned", "several_rows", "no_return_date", "outside_calendar", "subject"}
    n_products = q.typed_products(spark, folder).select("product_id").distinct().count()
    assert sum(got.values()) == n_products
    assert got["subject"] == q.initial_population(spark, folder).first()["n_subjects"]
