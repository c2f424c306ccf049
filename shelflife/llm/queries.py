"""Jobs over stored tables of documents, pages, vectors and labels: each takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm import (
    host_reputation,
    lexical_search,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeated_text,
    token_alignment,
    vector_search,
)
from shelflife.llm.storage import stored

URL_RULES = [
    host_reputation.Rule("block", "net"),
    host_reputation.Rule("allow", "example.net", "/en/"),
    host_reputation.Rule("block", "example.com", "/de/"),
    host_reputation.Rule("allow", "org", "/fr/"),
]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without line runs that stand earlier in the corpus."""
    return line_dedup.remove_repeated_lines(table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, source_dir, "documents"), words=3, percent=85)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with set source shares takes."""
    return mixing.mix_documents(table(spark, source_dir, "documents"))


def best_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = vector_search.whole_vectors(table(spark, source_dir, "embeddings"))
    return vector_search.top_inner_products(vectors, "vec_id % 100 = 0")


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages allowed or blocked by address rules and host reputation.

    The address of a page ends in the number of the document that was extracted from it; the
    quality labels of these documents are the known outcomes.
    """
    pages = table(spark, source_dir, "pages")
    _, path = host_reputation.url_parts(F.col("url"))
    number = F.regexp_extract(path, r"/([0-9]{1,18})(?:\.html?)?/?$", 1).try_cast("bigint")
    outcomes = pages.select("page_id", number.alias("doc_id")).join(table(spark, source_dir, "labels"), "doc_id").select(
        "page_id", (F.col("quality") == 1).alias("good"))
    return host_reputation.judge_pages(pages, outcomes, URL_RULES)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document from its text, source and language section."""
    return quality_classifier.score_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    return quality_rules.judge_documents(table(spark, source_dir, "documents"))


def licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document."""
    return license_scan.scan_licences(table(spark, source_dir, "documents"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers group over every document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(table(spark, source_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return token_alignment.count_links(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"))


def text_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that stand elsewhere too, with a digest of the rest."""
    found = repeated_text.remove_repeated_text(table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", F.expr("aggregate(removed.length, 0L, (n, x) -> n + x)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty best documents for the words of every benchmark item."""
    return lexical_search.top_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
