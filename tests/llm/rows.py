"""Small tables for the operators' tests, with odd rows and column names that operators use themselves.

The texts are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

CLEAN = "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which one"
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, n string, size string, bucket string, "
          "component string, block string, number string, runs string")


def sentence(seed: int, n: int = 60) -> str:
    """``n`` words, some of them unlikely to stand in another text."""
    draw = random.Random(seed)
    return " ".join(draw.choice([*CLEAN.split(), f"word{draw.randrange(10**6)}"]) for _ in range(n)) + "."


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en" if i % 5 else None, s, len(t or ""), *["x"] * 7) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, non-ASCII and very long texts."""
    return [None, "", " \n\t\n", "one", "One", sentence(1), sentence(1), "Ünder\u00a0the MIT\nLicense  \n\n é\x1c!",
            " ".join(sentence(k) for k in range(3000)), "same line\n" * 400, None]
