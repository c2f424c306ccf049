"""Products with conflicting versions and missing categories."""

from __future__ import annotations

from shelflife.operators.catalogue import settle_products


def test_versions_are_settled_and_categories_filled(spark):
    rows = [("a", "Home", "Pans"), ("a", " home ", "Pans"), ("b", None, "pans"), ("c", "Toys", "Pans"), ("c", "Home", "Pans"),
            ("d", "Toys", "Dolls"), ("d", None, "Kites"), ("e", None, "Kites"), ("f", None, None), ("g", "Toys", "Games"), ("h", "Arts", "Games"), ("i", None, "Games")]
    found = settle_products(spark.createDataFrame(rows, "product_id string, category string, sub_category string"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "home", "pans", "own", 2), ("b", "home", "pans", "sub_category", 1), ("c", "home", "pans", "sub_category", 2),
        ("d", "toys", None, "own", 2), ("e", None, "kites", "none", 1), ("f", None, None, "none", 1),
        ("g", "toys", "games", "own", 1), ("h", "arts", "games", "own", 1), ("i", "arts", "games", "sub_category", 1)}
