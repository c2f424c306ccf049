"""Packing of tokenised documents into sequences of one length with little padding.

Documents are cut at full windows. The rest of each document is one shorter piece,
and the pieces are combined by their lengths alone: combinations of two or three
lengths that fill a window are enumerated, non-negative least squares says how often
to repeat each so that the histogram of lengths is used up, and what rounding leaves
over is packed greedily. A piece then finds its sequence from its length and its number
among the pieces of that length.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shelflife.llm.storage import small_batches, stored, text_chunks

END_ID = 1
_ENDING_MARKS = frozenset(".,!?;:")


class WordIds(dict):
    """The token ids of strings without spaces, as little-endian 32-bit numbers.

    Tokens never cross white space, so a text's ids are those of its parts. Common strings
    are looked up; at most ``limit`` are kept.
    """

    def __init__(self, tokenizer_file: str, limit: int = 1_500_000) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.limit = limit

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        # The lower case of some letters ends in a mark, which would join the one after it.
        if len(part) > 1 and part[-1] in _ENDING_MARKS and part[-2].lower().isalpha():
            ids = self[part[:-1]] + self[part[-1]]
        elif part.isalpha() and max(part) < "İ":
            # Letters of western languages: one word, whose normal form is its lower case.
            lower = part.lower()
            # ASCII letters stand for their own bytes.
            ids = self[lower] if lower != part else self._packed(t.id for t in self.tokenizer.model.tokenize(
                part if part.isascii() else self.bytes_as_letters.pre_tokenize_str(part)[0][0]))
        else:
            ids = self._packed(self.tokenizer.encode(part, add_special_tokens=False).ids)
        self[part] = ids
        return ids

    @staticmethod
    def _packed(ids: Iterable[int]) -> bytes:
        return np.fromiter(ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int) -> DataFrame:
    """Cut every document into pieces of ``window`` ids and a shorter rest.

    ``part`` and ``number`` tell apart the pieces of one length: the task that cut them and
    their order in it.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = _word_ids(tokenizer_file), TaskContext.get().partitionId()
        seen = [0] * (window + 1)
        end = END_ID.to_bytes(4, "little")
        for batch, texts in text_chunks(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = words.of(text.decode("utf-8", "replace")) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, crc32(piece), total, part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "number"]
    with small_batches(docs.sparkSession):
        return docs.select("doc_id", "text").mapInArrow(cut, ", ".join(f"{n} bigint" for n in names))


def filling_combinations(counts: np.ndarray, window: int, partners: int = 12) -> list[tuple[int, ...]]:
    """Two or three present lengths that sum to ``window``.

    All pairs are listed, and for each length the triples with its ``partners`` most common
    second lengths, which bounds the list by the window and not by the data.
    """
    present = np.flatnonzero(counts)
    common = present[np.argsort(-counts[present], kind="stable")][:partners].tolist()
    found = {(a, window - a) for a in present.tolist() if window > a >= window - a and counts[window - a]}
    for a in present.tolist():
        for b in common:
            c = window - a - b
            if c > 0 and counts[c]:
                found.add(tuple(sorted((a, b, c), reverse=True)))
    return sorted(found)


def repeat_counts(combinations: list[tuple[int, ...]], counts: np.ndarray, sweeps: int = 25) -> np.ndarray:
    """Non-negative least squares by coordinate descent: how often to use each combination.

    Minimises the squared difference between the lengths used and their histogram.
    """
    left = counts.astype(float).tolist()
    repeats = [0.0] * len(combinations)
    columns = [(c, [(n, c.count(n)) for n in set(c)]) for c in combinations]
    squares = [sum(m * m for _, m in column) for _, column in columns]
    for _ in range(sweeps):
        moved = 0.0
        for i, (_, column) in enumerate(columns):
            step = sum(m * left[n] for n, m in column) / squares[i]
            step = max(step, -repeats[i])
            if step:
                repeats[i] += step
                for n, m in column:
                    left[n] -= m * step
                moved = max(moved, abs(step))
        if moved < 0.01:
            break
    return np.array(repeats)


def plan_sequences(counts: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths (each within ``window``) and how many sequences follow each.

    ``counts[n]`` is the number of pieces of length ``n``; the patterns use up all of them.
    """
    left = counts.astype(np.int64).copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combinations = filling_combinations(left, window)
    repeats = repeat_counts(combinations, left)
    for i in np.argsort(-repeats, kind="stable").tolist():
        pattern = combinations[i]
        n = min(int(repeats[i]), *(int(left[k]) // pattern.count(k) for k in pattern))
        if n:
            plan.append((pattern, n))
            for k in pattern:
                left[k] -= n
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        pattern, space, at = [], window, len(lengths)
        while at and (at := bisect_right(lengths, space, 0, at)):
            length = lengths[at - 1]
            fits = min(space // length, int(left[length]))
            pattern += [length] * fits
            space -= fits * length
            at -= 1
        n = min(int(left[k]) // pattern.count(k) for k in set(pattern))
        plan.append((tuple(pattern), n))
        for k in pattern:
            left[k] -= n
        lengths = [k for k in lengths if left[k]]
    return plan


def places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """The plan as rows ``length, first number, first sequence, offset``, sorted.

    The pieces of a length are handed out by number; those from one row's first number to
    the next row's go to consecutive sequences, each at the row's offset.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = 2048) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id, text``) into sequences of at most ``window`` ids.

    Each document is its ids by the tokenizer in ``tokenizer_file`` (by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names), then id 1. Returns a row
    per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. A null or
    empty text is id 1 alone; a ``doc_id`` that comes twice is packed twice. No documents give
    no rows. Only the histogram of at most ``window`` lengths reaches the driver.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(cut_documents(docs, tokenizer_file, window), "pieces")
    shares = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths", most_rows=pieces.count())
    counts = np.zeros(window + 1, np.int64)
    for row in shares.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    table = places(plan_sequences(counts, window))
    lengths, firsts, sequences, offsets = (np.ascontiguousarray(c) for c in table.T)
    starts = np.searchsorted(lengths, np.arange(window + 2))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = np.empty(len(length), np.int64)
            for k in np.unique(length):
                own, (a, b) = length == k, starts[k:k + 2]
                row[own] = a + np.searchsorted(firsts[a:b], number[own], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequences[row] + number - firsts[row]), pa.array(offsets[row])],
                names=[*kept, "sequence_id", "offset"])

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = pieces.join(shares.select("length", "part", earlier.alias("earlier")), ["length", "part"]).select(
        *kept, (F.col("number") + F.col("earlier")).alias("number"))
    return numbered.mapInArrow(place, ", ".join(f"{c} bigint" for c in (*kept, "sequence_id", "offset")))
