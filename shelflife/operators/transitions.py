"""Shares of items in each state by age, with moves in any direction: the Aalen-Johansen estimator."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.columns import date_lit, utc_date

STATES = ("shelf", "sold", "other")


def moves_by_age(subjects: DataFrame, history: DataFrame, until: dt.date | str) -> DataFrame:
    """``age, old, new, n``: how many subjects move from state to state at each age; ``new`` is null where observation ends.

    ``subjects`` have ``return_id, return_date``, and ``history`` the periods of `status_history`. All start on the shelf;
    of the periods that begin at one age only the last counts.
    """
    status = F.when(F.col("status") == "Open", 0).when(F.col("status") == "Closed", 1).otherwise(2)
    observed = F.datediff(date_lit(until), "return_date")
    rows = subjects.where(F.col("return_date") <= date_lit(until)).select("return_id", "return_date", observed.alias("observed")).join(history, "return_id")
    steps = rows.groupBy("return_id", "observed", F.greatest(F.datediff(utc_date("valid_from"), "return_date"), F.lit(0)).alias("age")).agg(
        F.max(F.struct("valid_from", status.alias("state"))).alias("last"))
    in_order = Window.partitionBy("return_id").orderBy("age")
    seen = F.col("age") <= F.col("observed")
    moved = steps.select("return_id", "observed", "age", seen.alias("seen"), F.col("last.state").alias("new"), F.coalesce(F.lag("last.state").over(in_order), F.lit(0)).alias("old"))
    final = moved.groupBy("return_id", "observed").agg(F.coalesce(F.max(F.when(F.col("seen"), F.struct("age", "new")))["new"], F.lit(0)).alias("old"))
    return moved.where("seen").groupBy("age", "old", "new").agg(F.count("*").alias("n")).union(
        final.groupBy(F.col("observed").alias("age"), "old", F.lit(None).cast("int").alias("new")).agg(F.count("*").alias("n")))


def state_shares(moves: DataFrame) -> DataFrame:
    """``aging_days, n_observed`` and the share of each of `STATES` after the moves of each age, from `moves_by_age`.

    The shares are passed on by one matrix of moving shares after the other. The moves have at most twelve rows an age.
    """
    names = ["aging_days", "n_observed", *(f"share_{s}" for s in STATES)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).to_pandas() if (batches := [*batches]) else None
        if table is None or table.empty:
            return
        flows = np.zeros((int(table["age"].max()) + 1, 3, 4))
        np.add.at(flows, (table["age"], table["old"], table["new"].fillna(3).astype(int)), table["n"])
        held, shares, rows = np.array([flows[:, :, 3].sum(), 0, 0]), np.array([1.0, 0, 0]), []
        for age, flow in enumerate(flows):
            moving, ending = flow[:, :3], flow[:, 3]
            observed, part = held.sum(), moving / np.maximum(held, 1)[:, None]
            shares = shares * (1 - part.sum(axis=1)) + shares @ part
            held = held - moving.sum(axis=1) + moving.sum(axis=0) - ending
            rows.append((age, int(observed), *shares.tolist()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), *[pa.float64()] * 3), strict=True)], names=names)

    return moves.repartition(1).mapInArrow(run, "aging_days int, n_observed long, " + ", ".join(f"{n} double" for n in names[2:]))
