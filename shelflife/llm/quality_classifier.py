"""Quality of documents from their text, their site and their section of it.

A logistic model turns the statistics of a whole text into a probability that the
document is good. The documents of a site, and of each section of it, are then
pooled: known labels count as they are, other documents by their probability. Sparse
sites are shrunk towards the corpus and sparse sections towards their site, and
what a section says beyond the corpus is added to the evidence of each text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.host_reputation import prior_strength
from shelflife.llm.quality_rules import text_statistics, vector
from shelflife.llm.storage import stored

MAX_TRAINING_ROWS = 20_000
_EDGE = 1e-4


def training_rows(vectors: DataFrame, limit: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` labelled vectors, the same at every run, and their labels.

    Where more are labelled, those with the lowest hashes are taken; a first cut at twice the
    share needed keeps the rows that reach the driver near the limit, however many tasks there are.
    """
    labelled, draw = vectors.where("label is not null"), F.xxhash64("doc_id")
    share = min(1.0, 2 * limit / max(1, labelled.count()))
    highest = int((2 * share - 1) * (2**63 - 1)) if share < 1 else 2**63 - 1
    rows = labelled.where(draw <= highest).orderBy(draw, "doc_id").limit(limit).select("x", "label").collect()
    return np.array([r.x for r in rows], float), np.array([r.label for r in rows], float)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    """Intercept and weights of a ridge-penalised logistic model, by Newton's method.

    With labels of one kind or none the weights are zero and the intercept follows their share.
    """
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return np.array([np.log(share / (1 - share)), *np.zeros(x.shape[1] if x.ndim == 2 else 0)])
    mean, spread = x.mean(0), x.std(0) + 1e-6
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    ridge = np.diag([1e-6, *np.full(x.shape[1], penalty)]) * len(x) / 100
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        change = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += change
        if np.abs(change).max() < 1e-8:
            break
    return np.array([w[0] - (w[1:] * mean / spread).sum(), *(w[1:] / spread)])


def _logit(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(_EDGE)), F.lit(1 - _EDGE))
    return F.log(inside / (1 - inside))


def score_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                    min_quality: float = 0.5) -> DataFrame:
    """Score every document of ``docs`` (``doc_id, text, lang, source``).

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad) for some documents; nulls and unknown
    documents are ignored. Returns ``doc_id, text_quality, site_quality, section_quality,
    quality`` (all 0 to 1) and ``kept`` (quality of at least ``min_quality``). Null texts
    count as empty, null sites and sections are groups of their own. Without labels every
    text has an even chance. How many documents a prior counts for follows from how much
    sites, and sections, differ beyond chance.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    squares = [v * v for v in vector()]
    shape = [F.log1p(F.col("n_words")), F.col("n_lines") / F.greatest(F.col("n_words"), F.lit(1))]
    vectors = stored(text_statistics(docs).join(known, "doc_id", "left").select(
        "doc_id", F.col(site).alias("site"), F.col(section).alias("section"), "label",
        F.array(*(F.coalesce(c.cast("double"), F.lit(0.0)) for c in (*vector(), *squares, *shape))).alias("x")), "document-vectors")

    weights = [float(w) for w in fit_logistic(*training_rows(vectors))]
    score = sum((w * F.col("x")[i] for i, w in enumerate(weights[1:])), F.lit(weights[0]))
    scored = vectors.withColumn("text_quality", 1 / (1 + F.exp(-score)))

    evidence = F.coalesce(F.col("label").cast("double"), F.col("text_quality"))
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(evidence).alias("good"))
    sections = stored(sections, "section-evidence")
    overall = sections.agg((F.sum("good") / F.sum("n")).alias("share")).scalar()
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    site_weight, section_weight = prior_strength(sites).scalar(), prior_strength(sections).scalar()
    sites = sites.select("site", ((F.col("good") + site_weight * overall) / (F.col("n") + site_weight)).alias("site_quality"))
    pooled = stored(sections.alias("a").join(sites.alias("b"), F.col("a.site").eqNullSafe(F.col("b.site"))).select(
        "a.site", "a.section", "b.site_quality",
        ((F.col("good") + section_weight * F.col("site_quality")) / (F.col("n") + section_weight)).alias("section_quality"),
        overall.alias("overall")), "section-quality")
    joined = scored.alias("d").join(
        pooled.alias("p"), F.col("d.site").eqNullSafe(F.col("p.site")) & F.col("d.section").eqNullSafe(F.col("p.section")))
    total = _logit(F.col("text_quality")) + _logit(F.col("section_quality")) - _logit(F.col("overall"))
    return joined.select("doc_id", "text_quality", "site_quality", "section_quality",
                         (1 / (1 + F.exp(-total))).alias("quality")).withColumn("kept", F.col("quality") >= min_quality)
