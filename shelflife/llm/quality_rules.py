"""Quality rules: fixed limits, then robust outliers among the statistics of a language and source.

Every whole text is reduced to counts. Texts that are too short or repeat
themselves fail outright. The others are compared with their peers: a
minimum-covariance-determinant estimate of the statistic vectors of each language
and source says what is normal there, and a text too far from it by Mahalanobis
distance is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.storage import small_batches, stored, text_chunks
from shelflife.llm.words import Texts, mixed, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_echoes")
WINDOW = 8
#: Spread that counts as noise in each entry of `vector`, so that an entry which is the same in nearly all texts
#: does not turn a trifle into an outlier.
NOISE = (0.05, 0.04, 0.15, 0.12, 0.04, 0.025, 0.05)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
CENTRAL_SHARE = 0.75


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts named in `COUNTS` for each text."""
    found = Texts(texts)
    raw, n_texts = found.raw, len(texts)
    owner = np.repeat(np.arange(n_texts), found.n_words)

    line_starts, line_ends, line_owner = found.lines()
    word_at = np.searchsorted(found.word_starts, np.append(line_starts, len(raw)))
    filled = np.diff(word_at) > 0
    line_names = mixed(found.span_hashes(line_starts, line_ends)[filled] + line_owner[filled].astype(np.uint64))
    _, firsts = np.unique(line_names, return_index=True)
    n_filled = np.bincount(line_owner[filled], minlength=n_texts)

    names = found.word_hashes()
    echoes = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
    runs = windows(names, WINDOW)
    inside = owner[:len(runs)] == owner[WINDOW - 1:]
    at = np.flatnonzero(inside)
    _, group, sizes = np.unique(mixed(runs[at] + owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    twice = at[sizes[group] > 1]
    covered = np.cumsum(np.bincount(twice, minlength=len(owner) + 1)
                        - np.bincount(twice + WINDOW, minlength=len(owner) + 1)[:len(owner) + 1])[:len(owner)] > 0
    return {
        "n_words": found.n_words,
        "word_chars": found.per_text(~found.white & ((raw & 0xC0) != 0x80)),
        "n_symbols": found.per_text(np.isin(raw, list(b"#*$%&|<>"))),
        "n_dup_lines": n_filled - np.bincount(line_owner[filled][firsts], minlength=n_texts),
        "n_repeat_words": np.bincount(owner[covered], minlength=n_texts),
        "n_lines": n_filled,
        "n_upper": found.per_text((raw >= 65) & (raw <= 90)),
        "n_marks": found.per_text(((raw > 32) & (raw < 48)) | ((raw > 57) & (raw < 65))
                                  | ((raw > 90) & (raw < 97)) | ((raw > 122) & (raw < 127))),
        "n_echoes": np.bincount(owner[1:][echoes], minlength=n_texts),  # words equal to the one before them
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of each document; a null text counts as empty."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            counts = text_counts(texts)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                names=["doc_id", "lang", "source", *COUNTS])

    with small_batches(docs.sparkSession):
        return docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
            count, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _fails_limits(n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray, min_words: int, max_repeat_percent: int) -> Column | np.ndarray:
    return (n_words < min_words) | (100 * n_repeat_words > max_repeat_percent * n_words)


def fails_limits(texts: list[bytes], min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT) -> np.ndarray:
    """Which texts by themselves fail the limits of `judge_documents`."""
    counts = text_counts(texts)
    return _fails_limits(counts["n_words"], counts["n_repeat_words"], min_words, max_repeat_percent)


def vector() -> list[Column]:
    """The transformed statistics that are compared: shares on a square-root scale, so that their spread is even."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / chars),
        F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_upper") / chars),
        F.sqrt(F.col("n_marks") / chars),
        F.sqrt(F.col("n_echoes") / words),
    ]


def _squared_distance(n: int) -> Column:
    """Of the vector ``x`` from ``center``, after the lower-triangular ``whiten`` (rows one after the other)."""
    off = [F.col("x")[i] - F.col("center")[i] for i in range(n)]
    return sum(((sum((F.col("whiten")[i * n + j] * off[j] for j in range(i + 1)), F.lit(0.0)) ** 2) for i in range(n)), F.lit(0.0))


def _chi2_share(x: float, freedom: int) -> float:
    """Share of a chi-square distribution below ``x``."""
    odd = freedom % 2 / 2
    return (math.erf(math.sqrt(x / 2)) if odd else 1) - math.exp(-x / 2) * sum(
        (x / 2) ** (i + odd) / math.gamma(i + odd + 1) for i in range(freedom // 2))


def _central_correction(n: int, share: float = CENTRAL_SHARE) -> float:
    """How much larger the covariance of normal vectors is than that of their central share."""
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_share(middle, n) < share else (low, middle)
    return share / _chi2_share(low, n + 2)


def peer_distances(vectors: DataFrame, noise: tuple[float, ...], min_peers: int, steps: int = 3) -> DataFrame:
    """Add ``distance`` of the array ``x`` from the robust centre of its peers.

    ``vectors`` has ``lang, source, x`` and any other columns. Peers share language and source; where
    these have fewer than ``min_peers`` rows, all such small sources of the language are
    pooled, and languages that are still too small are pooled together. From medians and
    quartiles on, each step takes the nearest three quarters of the peers and computes
    their mean and covariance anew, which never enlarges the determinant. All steps are
    grouped aggregates over all rows, so a large source is summed in parts.
    """
    n = len(noise)
    by_source = stored(vectors.groupBy("lang", "source").agg(F.count("*").alias("n")), "source-sizes", most_rows=vectors.count())
    n_sources = by_source.count()
    small = F.col("n") < min_peers
    pools = by_source.where(small).groupBy("lang").agg(F.sum("n").alias("pooled"))
    named = stored(by_source.alias("s").join(pools.alias("p"), F.col("s.lang").eqNullSafe(F.col("p.lang")), "left").select(
        F.col("s.lang").alias("lang"), F.col("s.source").alias("source"),
        F.when(~small, F.to_json(F.struct("s.lang", "s.source"), {"ignoreNullFields": "false"}))
        .when(F.col("pooled") >= min_peers, F.to_json(F.struct("s.lang"), {"ignoreNullFields": "false"}))
        .otherwise("").alias("peers")), "peer-names", most_rows=n_sources)
    n_peers = named.count()
    rows = stored(vectors.alias("v").join(
        named.alias("g"), F.col("v.lang").eqNullSafe(F.col("g.lang")) & F.col("v.source").eqNullSafe(F.col("g.source")))
        .select("v.*", "g.peers"), "peer-vectors")

    floor = np.diag(np.square(noise))
    correction = _central_correction(n)

    @F.pandas_udf("array<double>")
    def whitening(covariance: pd.Series) -> pd.Series:
        return covariance.map(lambda c: np.linalg.inv(np.linalg.cholesky(
            np.asarray(c, float).reshape(n, n) * correction + floor)).ravel())

    quartiles = rows.groupBy("peers").agg(
        *(F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(n)))
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(noise[i])) for i in range(n)]
    model = stored(quartiles.select(
        "peers", F.array(*(F.col(f"q{i}")[1] for i in range(n))).alias("center"),
        F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i in range(n) for j in range(n))).alias("whiten")), "peer-model", most_rows=n_peers)
    for _ in range(steps):
        measured = rows.join(model, "peers").select("peers", "x", _squared_distance(n).alias("d"))
        limits = stored(measured.groupBy("peers").agg(F.percentile_approx("d", CENTRAL_SHARE, 1000).alias("limit")), "peer-limits", most_rows=n_peers)
        central = measured.join(limits, "peers").where("d <= limit")
        sums = central.groupBy("peers").agg(
            *(F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(n)),
            *(F.covar_pop(F.col("x")[i], F.col("x")[j]).alias(f"c{i}_{j}") for i in range(n) for j in range(i + 1)))
        model = stored(sums.select(
            "peers", F.array(*(F.col(f"m{i}") for i in range(n))).alias("center"),
            whitening(F.array(*(F.col(f"c{max(i, j)}_{min(i, j)}") for i in range(n) for j in range(n)))).alias("whiten")),
            "peer-model", most_rows=n_peers)
    return rows.join(model, "peers").select(*vectors.columns, F.sqrt(_squared_distance(n)).alias("distance"))


def judge_documents(docs: DataFrame, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                    max_distance: float = 7.0, min_peers: int = 200) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id, text, lang, source``; other columns are ignored).

    Returns one row per document: ``doc_id``, the counts of its whole text,
    ``base_failed`` (fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them in repeated windows), ``distance`` from its peers (null if base_failed) and
    ``kept``. A null text counts as empty and so fails; null languages and sources are
    peers of each other. No documents give no rows.
    """
    failed = _fails_limits(F.col("n_words"), F.col("n_repeat_words"), min_words, max_repeat_percent)
    counts = stored(text_statistics(docs).withColumn("base_failed", failed), "text-statistics")
    others = counts.where(~F.col("base_failed")).withColumn("x", F.array(*vector()))
    judged = peer_distances(others, NOISE, min_peers).withColumn("kept", F.col("distance") <= max_distance)
    columns = ["doc_id", *COUNTS, "base_failed", "distance", "kept"]
    return judged.select(*columns).union(counts.where("base_failed").select(
        *columns[:-2], F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
