"""The 30-day sale model: labelling rule, split, and held-out accuracy on items
whose outcome depends on their category."""

from __future__ import annotations

import datetime as dt

import numpy as np

from shelflife.operators.classifier import labelled_items, sale_within_days_report, split_items

SCHEMA = "product_id string, category string, sub_category string, state string, return_date date, " \
         "status string, last_age int"


def test_labels_follow_the_thirty_day_rule(spark):
    day = dt.date(2024, 3, 5)
    rows = [
        ("p1", "Toys", "Cars", "CA", day, "sold", 30),      # sold on day 30: within
        ("p2", "Toys", "Cars", "CA", day, "sold", 31),      # sold later
        ("p3", "Toys", None, " ca ", day, "inshelf", 30),   # unsold through day 30
        ("p4", "Toys", "Cars", "CA", dt.date(2024, 9, 1), "inshelf", 29),  # too recent, unsold
        ("p7", "Toys", "Cars", "CA", dt.date(2024, 9, 1), "sold", 3),      # too recent, sold
        ("p5", None, "Cars", None, day, "sold", 0),         # missing features
        ("p6", "Toys", "Cars", "CA", day, None, 50),        # unknown status
    ]
    got = {r["product_id"]: r for r in labelled_items(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: v["label"] for k, v in got.items()} == {"p1": 1.0, "p2": 0.0, "p3": 0.0, "p5": 1.0}
    assert got["p3"]["state_key"] == "ca" and got["p3"]["sub_category_key"] == "(missing)"
    assert got["p5"]["state_key"] == "(missing)" and got["p1"]["return_month"] == "03"


def make_items(spark, n=3000, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        cat = ("fast", "slow", "mixed")[i % 3]
        p = {"fast": 0.95, "slow": 0.05, "mixed": 0.5}[cat]
        sold_fast = rng.random() < p
        rows.append((f"id{i}", cat, f"sub{i % 7}", ("CA", "NY", "TX")[i % 3 - 1 if i % 2 else 0],
                     dt.date(2024, 1 + i % 8, 1), "sold" if sold_fast else "inshelf",
                     int(rng.integers(0, 31)) if sold_fast else int(rng.integers(30, 200))))
    return spark.createDataFrame(rows, SCHEMA)


def test_split_is_disjoint_and_complete(spark):
    items = labelled_items(make_items(spark, n=500))
    train, held = split_items(items)
    a = {r[0] for r in train.select("product_id").collect()}
    b = {r[0] for r in held.select("product_id").collect()}
    assert not a & b and len(a | b) == 500
    assert 0.7 < len(a) / 500 < 0.9


def test_held_out_accuracy_beats_majority(spark):
    got = {r["split"]: r for r in sale_within_days_report(make_items(spark)).collect()}
    held = got["held_out"]
    assert got["train"]["n_rows"] + held["n_rows"] == 3000
    # The best possible accuracy here is (0.95 + 0.95 + 0.5) / 3 = 0.80.
    assert held["accuracy"] > 0.76
    assert held["accuracy"] > held["majority_accuracy"] + 0.2
    assert held["auc"] > 0.85
