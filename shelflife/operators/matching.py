"""Products that returns with an unknown code most likely mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.columns import state_key


def _neighbours(code: Column) -> Column:
    """A code and all that is left of it without one of its characters."""
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.length(code), F.lit(1))), lambda k: F.concat(F.substring(code, F.lit(1), k - 1), F.substring(code, k + 1, F.length(code))))
    return F.array_distinct(F.concat(F.array(code), cut))


def _halves(code: Column, length: Column) -> Column:
    """Hashes of the first and the last half of a code, as they are in a code of ``length`` characters.

    A single edit leaves one half of the other code as it is, so codes at most one edit apart agree in one of these
    for the length of either.
    """
    half = F.floor(length / 2).cast("int")
    return F.array(F.xxhash64(length, F.lit("first"), F.substring(code, F.lit(1), half)),
                   F.xxhash64(length, F.lit("last"), F.substring(code, F.length(code) - half + 1, half)))


def sharing_half(known: DataFrame, known_code: str, codes: DataFrame, code: str) -> DataFrame:
    """The distinct rows of ``known`` whose code may be at most one edit apart from one in ``codes``: all that are, and few others."""
    lengths = F.transform(F.array(*(F.lit(k) for k in (-1, 0, 1))), lambda k: F.length(code) + k)
    wanted = codes.select(F.explode(F.flatten(F.transform(lengths, lambda n: _halves(F.col(code), n)))).alias("half")).distinct()
    halves = known.withColumn("half", F.explode(_halves(F.col(known_code), F.length(known_code))))
    return halves.join(wanted, "half", "left_semi").select(*known.columns).distinct()


def match_lost_returns(returns: DataFrame, products: DataFrame) -> DataFrame:
    """For each return whose product is not in the catalogue, the products with the same code but for case, outer white space and one character.

    Codes that are at most one insertion, deletion or replacement apart have a neighbour in common, so they are found
    by an equality join of neighbours, and only these pairs are compared. A code has more neighbours than characters, so
    products that share no half of their code with a lost one are left out before. Returns ``return_id, product_id, matched_product_id`` (null
    unless there is exactly one candidate at the least distance), ``distance`` and ``n_candidates``.
    """
    catalogue = products.select("product_id").distinct()
    lost = returns.where("product_id is not null").join(catalogue, "product_id", "left_anti").select("return_id", "product_id")
    codes = lost.select("product_id").distinct().withColumn("code", state_key("product_id"))
    known = catalogue.select(F.col("product_id").alias("candidate"), state_key("product_id").alias("candidate_code"))
    known = sharing_half(known, "candidate_code", codes, "code")
    pairs = codes.withColumn("part", F.explode(_neighbours(F.col("code")))).join(
        known.withColumn("part", F.explode(_neighbours(F.col("candidate_code")))), "part").select("product_id", "candidate", F.levenshtein("code", "candidate_code").alias("distance")).where(
        "distance <= 1")
    # The distinct candidates at each distance, reduced to their number and least one.
    counted = pairs.distinct().groupBy("product_id", "distance").agg(F.count("*").alias("n"), F.min("candidate").alias("candidate"))
    best = counted.groupBy("product_id").agg(F.min(F.struct("distance", "n", "candidate")).alias("best"))
    return lost.join(best, "product_id", "left").select(
        "return_id", "product_id", F.when(F.col("best.n") == 1, F.col("best.candidate")).alias("matched_product_id"), "best.distance",
        F.coalesce("best.n", F.lit(0)).cast("long").alias("n_candidates"))
