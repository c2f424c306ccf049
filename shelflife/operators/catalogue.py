"""One clean row per catalogue product from rows that disagree or lack a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.columns import category_key


def _agreed(key: str) -> Column:
    """The only non-null value of ``key`` in the group, or null."""
    return F.when(F.min(key) == F.max(key), F.min(key)).alias(key)


def settle_products(products: DataFrame) -> DataFrame:
    """``product_id, category_key, sub_category_key, category_source, n_versions``, one row per ``product_id``.

    ``products`` holds the distinct versions of each product. A key on which all versions that have one agree is
    the product's ``own``. A missing category is that of most rows of its ``sub_category``, ties going to the
    first in code point order; failing that, the source is ``none``.
    """
    keyed = products.select("product_id", category_key("category").alias("category_key"), category_key("sub_category").alias("sub_category_key"))
    settled = keyed.groupBy("product_id").agg(_agreed("category_key"), _agreed("sub_category_key"), F.count("*").alias("n_versions"))
    usual = (keyed.where("category_key is not null and sub_category_key is not null")
             .groupBy("sub_category_key", "category_key").agg(F.count("*").alias("n"))
             .groupBy("sub_category_key").agg(F.min(F.struct(-F.col("n"), "category_key"))["category_key"].alias("usual_category")))
    return settled.join(usual, "sub_category_key", "left").select(
        "product_id", F.coalesce("category_key", "usual_category").alias("category_key"), "sub_category_key",
        F.when(F.col("category_key").isNotNull(), "own").when(F.col("usual_category").isNotNull(), "sub_category").otherwise("none").alias("category_source"),
        "n_versions")
