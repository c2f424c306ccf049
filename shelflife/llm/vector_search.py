"""Exact search for the vectors with the highest inner products.

Vectors are sorted by length into blocks, longest first. Every query first meets the
longest vectors, which gives it a score to beat; a block, or a run of vectors within one,
is skipped when the product of the lengths cannot reach that score. Queries that need vectors
of about the same length are searched together, and a block goes only to those it may matter to. What remains is
bounded more tightly in the axes of greatest spread: the products along the first few
axes plus the lengths of the rests. Only vectors that may still matter are scored in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.storage import small_batches, stored

LONG_MAX = 2**63 - 1
RUN = 2048


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, v, norm``: components times ``scale`` rounded down, padded with zeros to one width.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rounded = F.transform("v", lambda x: F.when(F.abs(x) < 2.0**40, F.floor(x * scale).cast("double")).otherwise(x * scale))
    found = vectors.select("vec_id", number.alias("v")).where("v is not null").where(usable).select("vec_id", rounded.alias("v"))
    width = found.agg(F.max(F.size("v")).alias("width")).scalar()
    padded = F.concat("v", F.array_repeat(F.lit(0.0), (width - F.size("v")).cast("int")))
    return found.select("vec_id", padded.alias("v")).withColumn(
        "norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)))


def spread_axes(vectors: DataFrame, adders: int = 16) -> np.ndarray:
    """Orthonormal axes, those of greatest spread first, from the sum of outer products of all vectors.

    Each task adds up its own vectors to one matrix; ``adders`` tasks add up these, and one more theirs.
    """

    def products(batches):
        total = None
        for v in (np.stack(batch["v"].to_numpy()) for batch in batches if len(batch)):
            v = v / max(1.0, np.abs(v).max(initial=0.0))
            total = v.T @ v if total is None else total + v.T @ v
        if total is not None:
            yield pd.DataFrame({"matrix": [total.tobytes()]})

    def added(batches):
        total = None
        for matrix in (np.frombuffer(m) for batch in batches for m in batch["matrix"]):
            total = matrix if total is None else total + matrix
        if total is not None:
            yield pd.DataFrame({"matrix": [total.tobytes()]})

    sums = stored(vectors.select("v").mapInPandas(products, "matrix binary"), "outer-products")
    with small_batches(vectors.sparkSession, 8):
        rows = sums.repartition(adders).mapInPandas(added, "matrix binary").repartition(1).mapInPandas(added, "matrix binary").collect()
    if not rows:
        return np.zeros((0, 0))
    gram = np.frombuffer(rows[0].matrix)
    gram = gram.reshape(int(len(gram) ** 0.5), -1)
    return np.linalg.eigh((gram + gram.T) / 2)[1][:, ::-1]


def exact_products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact; beyond the range of a long they stop at its ends."""
    largest = np.abs(q).max(initial=0) * np.abs(c).max(initial=0) * max(1, q.shape[1])
    if largest < 2**53:
        return (q @ c.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(q).dot(whole(c).T), -LONG_MAX - 1, LONG_MAX).astype(np.int64)


def best_in_block(queries: pd.DataFrame, block: pd.DataFrame, k: int, axes: np.ndarray, first_axes: int) -> pd.DataFrame:
    """The ``k`` best vectors of the block for each query, without those that cannot reach its ``bar``."""
    block = block.sort_values(["norm", "vec_id"], ascending=[False, True])
    q, c = np.stack(queries["v"].to_numpy()), np.stack(block["v"].to_numpy())
    ids, norms = block["vec_id"].to_numpy(), block["norm"].to_numpy()
    own, lengths = queries["vec_id"].to_numpy(), queries["norm"].to_numpy()
    bar = queries["bar"].to_numpy(float).copy()
    near_q, near_c = q @ axes[:, :first_axes], c @ axes[:, :first_axes]
    rest_q = np.sqrt(np.maximum(0, lengths**2 - (near_q**2).sum(1)))
    rest_c = np.sqrt(np.maximum(0, norms**2 - (near_c**2).sum(1)))
    best_score = np.empty((len(q), 0), np.int64)
    best_id = np.empty((len(q), 0), np.int64)
    for start in range(0, len(c), RUN):
        run = slice(start, start + RUN)
        slack = 1 + 1e-9 * lengths * norms[start]
        rows = np.flatnonzero(lengths * norms[start] + slack >= bar)
        if not len(rows):
            break
        reach = near_q[rows] @ near_c[run].T + np.outer(rest_q[rows], rest_c[run]) + slack[rows, None]
        columns = np.flatnonzero((reach >= bar[rows, None]).any(0))
        if not len(columns):
            continue
        found = exact_products(q[rows], c[run][columns])
        names = np.broadcast_to(ids[run][columns], found.shape)
        # One's own vector, and empty places, sort behind every score.
        absent = names == own[rows, None]
        scores = np.full((len(q), found.shape[1] + best_score.shape[1]), -LONG_MAX - 1, np.int64)
        labels = np.full(scores.shape, LONG_MAX, np.int64)
        scores[:, found.shape[1]:], labels[:, found.shape[1]:] = best_score, best_id
        scores[rows, :found.shape[1]] = np.where(absent, -LONG_MAX - 1, found)
        labels[rows, :found.shape[1]] = np.where(absent, LONG_MAX, names)
        order = np.lexsort((labels, -np.maximum(scores, -LONG_MAX)), axis=1)[:, :k]
        best_score, best_id = np.take_along_axis(scores, order, 1), np.take_along_axis(labels, order, 1)
        if best_score.shape[1] == k:
            full = best_id[:, -1] != LONG_MAX
            bar[full] = np.maximum(bar[full], best_score[full, -1])
    row, place = np.nonzero(best_id != LONG_MAX)
    return pd.DataFrame({"query_id": own[row], "vec_id": best_id[row, place], "score": best_score[row, place]})


def parts_by_reach(queries: DataFrame, parts: int) -> DataFrame:
    """Deal queries to a ``part`` each, so that those of a part need vectors of about the same length to beat their ``bar``."""
    return queries.repartitionByRange(parts, F.try_divide("bar", "norm"), "vec_id").withColumn("part", F.spark_partition_id())


def blocks_in_reach(queries: DataFrame, heads: DataFrame) -> DataFrame:
    """Each query once for every ``block`` of ``heads`` whose ``longest`` vector may reach its ``bar``."""
    lengths = heads.agg(F.collect_list(F.struct("block", "longest"))).scalar()
    return queries.select("*", F.inline(lengths)).where(F.col("longest") * F.col("norm") * (1 + 1e-9) + 1 >= F.col("bar")).drop("longest")


def sent_blocks(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """The vectors of each block once for every ``part`` with a query that the block may matter to."""
    wanted = queries.select("block", "part").distinct().groupBy("block").agg(F.collect_list("part").alias("parts"))
    return blocks.join(wanted, "block").withColumn("part", F.explode("parts")).drop("parts")


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10, block_rows: int = 16_384,
                       query_rows: int = 1_024, first_axes: int = 16) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``vec_id, v, norm`` (see `whole_vectors`); queries are the rows for which the
    SQL condition ``is_query`` holds, candidates all rows but those with the query's own id.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go by smaller ``vec_id``.
    Fewer than ``k`` candidates are all returned. No query, or no candidate, gives no rows.
    """
    vectors = stored(vectors, "vectors")
    n = vectors.count()
    blocks = stored(vectors.repartitionByRange(max(1, -(-n // block_rows)), F.desc("norm"), "vec_id").withColumn(
        "block", F.spark_partition_id()), "vector-blocks")
    axes = spread_axes(vectors)
    heads = stored(blocks.groupBy("block").agg(F.max("norm").alias("longest")), "block-lengths")
    asked = vectors.where(is_query)
    parts = max(1, -(-asked.count() // query_rows))
    first = heads.agg(F.min("block")).scalar()
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def search(queries: DataFrame, among: DataFrame) -> DataFrame:
        def run(key, left, right):
            if not len(left) or not len(right):
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
            return best_in_block(left, right, k, axes, first_axes)

        return queries.groupBy("block", "part").cogroup(among.groupBy("block", "part")).applyInPandas(
            run, "query_id long, vec_id long, score long")

    opening = stored(search(
        asked.select("*", F.lit(float("-inf")).alias("bar"), first.alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")),
        blocks.where(F.col("block") == first).withColumn("part", every_part)), "first-scores")
    bars = opening.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("bar"))
    barred = asked.join(bars, asked["vec_id"] == bars["query_id"], "left").drop("query_id").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    later = blocks_in_reach(stored(parts_by_reach(barred, parts), "query-parts"), heads.where(F.col("block") != first))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = opening.unionByName(search(later, sent_blocks(blocks, later)))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
