"""Intermediate tables in the cluster's shared folder, and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelflife.session import run_dir

BATCH_ROWS = 1000
CHUNK_BYTES = 2_000_000
#: A table of up to so many short rows is written as one file.
SMALL_ROWS = 300_000


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Send at most ``rows`` rows at a time to Python in plans made inside the block."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS, most_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new shared folder and return it read back.

    This cuts the lineage: later steps survive lost executors without
    recomputing the earlier ones, and see the same rows at every read.

    ``most_rows`` says about how many rows there are at most, where that is known. Grouped and joined
    rows lie in as many partitions as a shuffle has, each of which would become a file however few
    rows it holds; up to `SMALL_ROWS` they are gathered into one.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    if most_rows is not None and most_rows <= SMALL_ROWS:
        df = df.repartition(1)
    with small_batches(spark, batch_rows):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows whose texts hold about ``max_bytes`` (one row at least).

    Yields each run with its texts as bytes; a null text counts as empty.
    """
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        start = held = 0
        for i, text in enumerate(texts):
            if held and held + len(text) > max_bytes:
                yield batch.slice(start, i - start), texts[start:i]
                start, held = i, 0
            held += len(text) + 1
        if start < len(texts):
            yield batch.slice(start), texts[start:]
