"""A training mix whose sources have set shares of all words.

A source's target is met with whole documents. Every document is taken as many times
as the target holds the source; what is left of the budget is a subset-sum problem over
document lengths: most of it is filled in proportion to the number of documents of each
length, and the last words by bounded-knapsack dynamic programming. Which documents of a
length are taken depends on a seeded hash only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
HASH_BUCKETS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` (one row per source).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the words of
    all sources. A target stops at ``max_repeats`` times its source; the others share the
    excess by weight. Sources fill up in order of their limit per unit of weight, so one
    running sum over them finds the level at which no more do.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    limit = max_repeats * F.col("source_size")
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(before), F.lit(0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full[0]) / (F.sum("weight").over(everything) - full[1])
    return (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
            .withColumn("limit", limit).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def nearest_subset(lengths: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many items of each length to take so that their sum is as near to ``budget`` as can be.

    Bounded knapsack over the set of reachable sums, kept as the bits of a whole number; a sum
    above the budget is taken only if it is nearer than any below.
    """
    taken = [0] * len(lengths)
    within, reach, steps = (1 << (2 * budget + 1)) - 1, 1, []
    for i, (length, count) in enumerate(zip(lengths, counts, strict=True)):
        count, times = min(count, 2 * budget // length), 1
        while count > 0 and not reach >> budget & 1:
            times = min(times, count)
            new = (reach << times * length) & within & ~reach
            if new:
                steps.append((new, i, times))
                reach |= new
            count, times = count - times, 2 * times
    below = (reach & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reach >> (budget + 1)
    total = below
    if above and (gap := (above & -above).bit_length()) < budget - below:
        total = budget + gap
    for new, i, times in reversed(steps):
        if new >> total & 1:
            taken[i] += times
            total -= times * lengths[i]
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: float, knapsack_budget: int = 10_000) -> np.ndarray:
    """How many documents of each length to take for about ``budget`` words, at most ``counts``.

    An even share of every length comes first, then the longest documents that still fit, until at
    most ``knapsack_budget`` words are left for the dynamic programme.
    """
    order = np.argsort(-lengths, kind="stable")
    size, n = lengths[order].astype(object), counts[order].astype(object)
    whole = int((size * n).sum())
    goal = min(int(round(budget)), whole)
    take = n * goal // whole if whole else n * 0
    left = goal - int((size * take).sum())
    for i in range(len(size)):
        if left <= knapsack_budget:
            break
        if size[i]:
            more = min(n[i] - take[i], (left - knapsack_budget + size[i] - 1) // size[i], left // size[i])
            take[i] += more
            left -= more * size[i]
    spare = [i for i in range(len(size)) if 0 < size[i] and take[i] < n[i]]
    if left > knapsack_budget:
        # Only longer documents remain: the shortest of them, if that comes nearer than none.
        if spare and size[spare[-1]] < 2 * left:
            take[spare[-1]] += 1
    elif left:
        spare = [i for i in spare if size[i] <= 2 * left]
        for i, more in zip(spare, nearest_subset([size[i] for i in spare], [n[i] - take[i] for i in spare], left), strict=True):
            take[i] += more
    result = np.empty(len(order), np.int64)
    result[order] = take.astype(np.int64)
    return result


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, size`` (its words; 0 for a null text), ``source_size``, ``target`` (its
    source's share of words) and ``taken``, its size times the number of its copies in the mix,
    and ``copies``. Empty documents add no words and are taken as often as the rest of their
    source without the last copy. The same documents give the same mix at every run. No
    documents give no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # The last bits of a seeded hash deal the documents of a length into buckets, so that no length is ranked in one task.
    sized = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")), "document-sizes")
    n = sized.count()
    bucketed = sized.withColumn("bucket", F.pmod("draw", F.lit(HASH_BUCKETS)))
    buckets = stored(bucketed.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")), "size-buckets", most_rows=n)
    lengths = buckets.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = stored(source_targets(
        lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, max_repeats), "source-targets", most_rows=n)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        whole = int(target // total) if total else 1
        rows["whole"] = whole
        rows["extra"] = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), target - whole * total)
        return rows[["source", "size", "source_size", "target", "whole", "extra"]]

    plan = lengths.alias("l").join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source"))).select(
        "l.source", "l.size", "l.n", "t.source_size", "t.target").groupBy("source").applyInPandas(
        fit, "source string, size long, source_size long, target double, whole long, extra long")
    earlier = F.sum("n").over(Window.partitionBy("source", "size").orderBy("bucket")) - F.col("n")
    shares = buckets.select("source", "size", "bucket", earlier.alias("earlier")).alias("b").join(
        stored(plan, "mix-plan", most_rows=n).alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")) & (F.col("b.size") == F.col("p.size"))).select(
        "b.source", "b.size", "b.bucket", "b.earlier", "p.source_size", "p.target", "p.whole", "p.extra")
    number = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id"))
    copies = F.col("whole") + (F.col("earlier") + F.col("number") <= F.col("extra")).cast("long")
    return bucketed.withColumn("number", number).alias("d").join(
        shares.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.size") == F.col("s.size"))
        & (F.col("d.bucket") == F.col("s.bucket"))).select(
        "d.doc_id", "d.size", "s.source_size", "s.target", (F.col("d.size") * copies).alias("taken"), copies.alias("copies"))
