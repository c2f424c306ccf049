"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept, and its result is written to
the shared folder and read back, so a lost executor never repeats an earlier stage. A document
needs a ``doc_id``: the first stage drops rows without one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.line_dedup import remove_repeated_lines
from shelflife.llm.mixing import mix_documents
from shelflife.llm.near_dedup import near_duplicates
from shelflife.llm.packing import pack_documents
from shelflife.llm.quality_rules import fails_limits, judge_documents
from shelflife.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return docs.join(judge_documents(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs, and documents of which too little is left to pass the limits of the quality rules."""
    return remove_repeated_lines(docs, spoilt=fails_limits).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows with the same ``doc_id`` are one document."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target shares of their sources ask; repeated ones are repeated rows."""
    copies = mix_documents(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = copies.select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc_id")
    return docs.join(taken, "doc_id").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, sf_dir), "corpus-stage"), STAGES,
                  spark.read.parquet(f"{sf_dir}/documents.parquet"))
