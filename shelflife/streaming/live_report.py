"""The daily report kept current by changes.

Returns and statuses may arrive in any order. What is stored is enough to tell, for every product, whether it is
a subject of the analysis and at which ages it was observed: of its returns, and of the statuses of each return, only the
least and the greatest row are kept, as a product with two different ones is not a subject. A batch takes the products it
touches out of the counts by age as they were, and puts them back as they are now. The report comes from these
counts, so its cost follows the batch and not what has arrived before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.risk import exit_profile
from shelflife.plans import reports as rp
from shelflife.sources import tables as tb
from shelflife.streaming.buckets import BucketStore

_CATALOGUE = ["product_id", "category", "sub_category"]
_RETURNS = ["product_id", "return_id", "return_date", "state"]
_STATUSES = ["return_id", "status", "completion_date", "updated_at"]
_COUNTED = ["product_id", "status", "first_age", "last_age"]
_ONE = "_one"


def extremes(rows: DataFrame, key: str) -> DataFrame:
    """The least and the greatest row of each key, once if they are equal."""
    row = F.struct(*(c for c in rows.columns if c != key))
    found = rows.groupBy(key).agg(F.array_distinct(F.array(F.min(row), F.max(row))).alias("rows"))
    return found.select(key, F.explode("rows").alias("row")).select(*(key if c == key else F.col(f"row.{c}") for c in rows.columns))


class LiveReport:
    """The counts behind the report, in a store under ``path``, for a fixed catalogue and calendar."""

    def __init__(self, path: str, products: DataFrame, calendar: DataFrame, n_buckets: int = 32) -> None:
        self.store = BucketStore(products.sparkSession, path, n_buckets)
        self.calendar = calendar
        self.products = products.select(*_CATALOGUE)
        if "catalogue" not in self.store.state["tables"]:
            self.store.write("catalogue", extremes(self.products, "product_id"), "product_id", [])
            self.store.commit()

    def take_returns(self, batch: DataFrame) -> None:
        rows = tb.screen_returns(batch).where("product_id is not null")
        self.store.upsert("returns", rows.select(*_RETURNS), "product_id", lambda df: extremes(df, "product_id"))
        self.store.upsert("owners", rows.select("return_id", "product_id"), "return_id", DataFrame.distinct)
        self._recount(rows.select("product_id").distinct())

    def take_statuses(self, batch: DataFrame) -> None:
        rows = tb.screen_statuses(batch).select(*_STATUSES)
        buckets = self.store.upsert("statuses", rows, "return_id", lambda df: extremes(df, "return_id"))
        owners = self.store.read("owners", "return_id long, product_id string", buckets)
        self._recount(owners.join(rows.select("return_id").distinct(), "return_id", "left_semi").select("product_id").distinct())

    def _recount(self, touched: DataFrame) -> None:
        """Count the touched products anew."""
        store, spark = self.store, self.store.spark
        touched = touched.persist()
        buckets = store.buckets_of(touched, "product_id")
        types = {c: t for df in (self.products, tb.screen_returns(tb.empty(spark, tb.RETURNS)), tb.screen_statuses(tb.empty(spark, tb.STATUSES))) for c, t in df.dtypes}
        types |= {"first_age": "int", "last_age": "int"}

        def rows(table: str, columns: list[str], own: list[int]) -> DataFrame:
            return store.read(table, ", ".join(f"{c} {types[c]}" for c in columns), own)

        returns = rows("returns", _RETURNS, buckets).join(touched, "product_id", "left_semi")
        statuses = rows("statuses", _STATUSES, store.buckets_of(returns, "return_id"))
        catalogue = rows("catalogue", _CATALOGUE, buckets).join(touched, "product_id", "left_semi")
        counted = rows("counted", _COUNTED, buckets)
        now = rp.subjects_from_typed(catalogue, returns, statuses, self.calendar).select(*_COUNTED).persist()
        before = exit_profile(counted.join(touched, "product_id", "left_semi"))
        numbers = ("n", "d", "c")
        profile = self.profile().union(exit_profile(now)).union(before.select("first_age", "last_age", *((-F.col(c)).alias(c) for c in numbers)))
        total = profile.groupBy("first_age", "last_age").agg(*(F.sum(c).alias(c) for c in numbers)).where("n != 0")
        # The counts by age are few: one bucket, under a constant key.
        store.write("profile", total.withColumn(_ONE, F.lit(1)), _ONE, [*range(store.state["n_buckets"])])
        store.write("counted", counted.join(touched, "product_id", "left_anti").union(now), "product_id", buckets)
        for df in (touched, now):
            df.unpersist()

    def profile(self) -> DataFrame:
        return self.store.read("profile", "first_age int, last_age int, n long, d long, c long")

    def report(self) -> DataFrame:
        return rp.km_report_of_profile(self.profile())
