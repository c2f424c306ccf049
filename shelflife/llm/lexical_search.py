"""Ranked search for whole texts: the best documents for the words of each query.

Documents are indexed in shards. A shard holds, for every word that a query asks for, the
documents with it in compressed blocks, and for every block the most that it can add to a score.
A shard is searched with the MaxScore method: words are taken by the most that they can add,
until the rest together cannot lift a document among the best found so far. The words taken are
essential, as every possible result holds one of them. The others only add to the documents
found, and the bounds of their blocks reject most of these before a block is unpacked. Every task
keeps one list of best documents for each query over all of its shards, and the lists are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.storage import small_batches, stored, text_chunks
from shelflife.llm.words import Texts

BLOCK = 128
SHARD_BYTES = 64_000_000
QUERY_BLOCK = 2000
_NO_ID = np.iinfo(np.int64).max
#: Words are runs of digits, letters and bytes of other alphabets; only A-Z are folded.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SHARD = ("doc_ids array<bigint>, lengths array<bigint>, words array<int>, frequencies array<bigint>, first_block array<int>, "
          "last_docs array<int>, peak_of array<int>, peak_times array<bigint>, peak_lengths array<bigint>, blocks array<binary>")


def words_of(texts: list[bytes]) -> Texts:
    return Texts([text.translate(_FOLDED) for text in texts])


# ---------------------------------------------------------------- index

def packed(docs: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending document numbers and how often each holds the word, in as few bytes as their size allows."""
    gaps = np.diff(docs, prepend=0)
    kinds = [np.min_scalar_type(int(x.max())) for x in (gaps, times)]
    return bytes([len(docs) - 1, *(k.itemsize for k in kinds)]) + gaps.astype(kinds[0]).tobytes() + times.astype(kinds[1]).tobytes()


def unpacked(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    n, size = block[0] + 1, block[1]
    gaps = np.frombuffer(block, f"<u{size}", n, 3)
    return np.cumsum(gaps.astype(np.int64)), np.frombuffer(block, f"<u{block[2]}", n, 3 + n * size).astype(np.int64)


def _peaks(block_of: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Postings that no other one of their block beats by holding the word more often in a text as short."""
    order = np.lexsort((-times, lengths, block_of))
    # A number that grows with the block, then with the frequency, so that one running maximum serves all blocks.
    rising = block_of[order] * (int(times.max(initial=0)) + 1) + times[order]
    before = np.concatenate(([-1], np.maximum.accumulate(rising)[:-1]))
    return order[rising > before]


def _shard(doc_ids: list, lengths: np.ndarray, postings: np.ndarray, times: np.ndarray) -> dict[str, list]:
    """One row of the index. ``postings`` are word numbers and document numbers in one, ascending."""
    word, doc = postings >> 32, postings & 0xFFFFFFFF
    first = np.flatnonzero(np.diff(word, prepend=-1))
    frequencies = np.diff(np.append(first, len(word)))
    n_blocks = -(-frequencies // BLOCK)
    first_block = np.cumsum(n_blocks) - n_blocks
    block_of = np.repeat(first_block, frequencies) + (np.arange(len(word)) - np.repeat(first, frequencies)) // BLOCK
    starts = np.flatnonzero(np.diff(block_of, prepend=-1))
    ends = np.append(starts, len(word))[1:]
    peaks = _peaks(block_of, times, lengths[doc])
    return {"doc_ids": doc_ids, "lengths": lengths, "words": word[first], "frequencies": frequencies,
            "first_block": np.append(first_block, len(starts)), "last_docs": doc[ends - 1], "peak_of": block_of[peaks],
            "peak_times": times[peaks], "peak_lengths": lengths[doc[peaks]],
            "blocks": [packed(doc[a:b], times[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]}


def build_index(docs: DataFrame, vocabulary: np.ndarray, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The documents with a word, in shards of about ``shard_bytes`` of text.

    ``vocabulary`` holds the sorted hashes of the words to index; a word's number is its place there.
    """
    schema = docs.sparkSession.createDataFrame([], _SHARD).schema

    def row(doc_ids: list, lengths: list, postings: list, times: list) -> pa.RecordBatch:
        order = np.argsort(keys := np.concatenate(postings), kind="stable")
        found = _shard(doc_ids, np.concatenate(lengths), keys[order], np.concatenate(times)[order])
        kinds = {"array<int>": pa.int32(), "array<bigint>": pa.int64(), "array<binary>": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array([found[f.name]], pa.list_(kinds[f.dataType.simpleString()])) for f in schema], names=schema.names)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, ...] = ([], [], [], [])
        size = 0
        for part, texts in text_chunks(batches, "text"):
            found = words_of(texts)
            own = np.searchsorted(vocabulary, hashes := found.word_hashes())
            asked = np.flatnonzero(vocabulary[np.minimum(own, len(vocabulary) - 1)] == hashes) if len(vocabulary) else own[:0]
            doc = len(held[0]) + np.searchsorted(found.first_word, asked, side="right") - 1
            keys, times = np.unique(own[asked] << 32 | doc, return_counts=True)
            held[0].extend(part.column("doc_id").to_pylist())
            for parts, new in zip(held[1:], (found.n_words, keys, times), strict=True):
                parts.append(new)
            size += len(found.raw)
            if size >= shard_bytes:
                yield row(*held)
                held, size = ([], [], [], []), 0
        if held[0]:
            yield row(*held)

    with small_batches(docs.sparkSession):
        return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(index, schema)


# ---------------------------------------------------------------- search

def worth(times: np.ndarray, lengths: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What holding a word so often adds to the score of a text of that length, before the word's weight."""
    return (1_000_000_000 * times) // (1000 * times + 12 * (75 + (25 * lengths * n_docs) // n_words))


class Shard:
    """A shard that is being searched: unpacked blocks are kept, as queries share words."""

    def __init__(self, row: dict, n_docs: int, n_words: int) -> None:
        arrays = {name: np.asarray(values, np.int64) for name, values in row.items() if name not in ("blocks", "doc_ids")}
        self.doc_ids = np.array([_NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
        self.lengths, self.last_docs, self.blocks = arrays["lengths"], arrays["last_docs"], row["blocks"]
        self.totals = n_docs, n_words
        self.bounds = np.zeros(len(self.blocks), np.int64)
        np.maximum.at(self.bounds, arrays["peak_of"], worth(arrays["peak_times"], arrays["peak_lengths"], *self.totals))
        borders = arrays["first_block"].tolist()
        self.places = {word: (a, b, int(self.bounds[a:b].max())) for word, a, b in zip(arrays["words"].tolist(), borders, borders[1:], strict=False)}
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block, and what the word adds to each."""
        if k not in self.open:
            docs, times = unpacked(self.blocks[k])
            self.open[k] = docs, worth(times, self.lengths[docs], *self.totals)
        return self.open[k]

    def best(self, weights: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and numbers of the documents that may be among the ``k`` best, given that ``least`` is needed.

        ``weights`` has the weight of each word times its repeats in the query. Documents with the same
        score as the last of the best are returned too.
        """
        words = sorted(((w * self.places[word][2], w, *self.places[word][:2]) for word, w in weights.items() if word in self.places), reverse=True)
        left = sum(bound for bound, *_ in words)
        scores, at = np.zeros(len(self.doc_ids), np.int64), 0
        # Essential words: every document with one of them is a candidate.
        while at < len(words) and left >= max(least, 1):
            bound, weight, first, last = words[at]
            for b in range(first, last):
                docs, adds = self.block(b)
                scores[docs] += weight * adds
            left -= bound
            at += 1
            if len(scores) > k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        found = np.flatnonzero((scores > 0) & (scores + left >= least))
        for bound, weight, first, last in words[at:]:
            left -= bound
            own = first + np.searchsorted(self.last_docs[first:last], found)
            ahead = own < last
            may = np.where(ahead, weight * self.bounds[np.minimum(own, last - 1)], 0)
            keep = scores[found] + may + left >= least
            found, own = found[keep], own[keep]
            for b in np.unique(own[own < last]).tolist():
                docs, adds = self.block(b)
                inside = found[own == b]
                place = np.minimum(np.searchsorted(docs, inside), len(docs) - 1)
                scores[inside] += np.where(docs[place] == inside, weight * adds[place], 0)
        keep = scores[found] >= max(least, 1)
        return scores[found[keep]], found[keep]


def _search(index: DataFrame, queries: list[dict[int, int]], k: int, n_docs: int, n_words: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of every task."""
    asked = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked.value)
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, n_docs, n_words)
                for q, weights in enumerate(asked.value):
                    scores, ids = best[q]
                    new, docs = shard.best(weights, k, int(scores[-1]) if len(scores) == k else 0)
                    if len(new):
                        scores, ids = np.concatenate((scores, new)), np.concatenate((ids, shard.doc_ids[docs]))
                        order = np.lexsort((ids, -scores))[:k]
                        best[q] = scores[order], ids[order]
        for q, (scores, ids) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), q, np.int32)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

    with small_batches(index.sparkSession, 1):
        return index.mapInArrow(search, "query int, doc_id long, score long")


def _answer(docs: DataFrame, queries: list[tuple[int | None, bytes]], k: int) -> DataFrame:
    """Search for one block of queries."""
    spark = docs.sparkSession
    found = words_of([text for _, text in queries])
    vocabulary, numbers = np.unique(found.word_hashes(), return_inverse=True)
    index = stored(build_index(docs, vocabulary), "search-index", batch_rows=1)
    total = index.select(F.expr("aggregate(lengths, 0L, (n, x) -> n + if(x > 0, 1, 0))").alias("docs"),
                         F.expr("aggregate(lengths, 0L, (n, x) -> n + x)").alias("words")).agg(F.sum("docs"), F.sum("words")).first()
    n_docs, n_words = total[0] or 0, total[1] or 1
    frequencies = index.select(F.explode(F.arrays_zip("words", "frequencies")).alias("w")).groupBy("w.words").agg(F.sum("w.frequencies"))
    weights = {word: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for word, n in frequencies.collect()}
    borders = found.first_word.tolist()
    asked = [{word: weights[word] * n for word, n in Counter(numbers[a:b].tolist()).items() if word in weights} for a, b in zip(borders, borders[1:], strict=False)]
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    # Ids are null-last here as in the tasks.
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = _search(index, asked, k, n_docs, n_words).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 20, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` documents of ``docs`` (``doc_id, text``) with the highest scores for each of ``queries`` (``item_id, text``).

    Returns ``item_id, rank`` (from 1), ``doc_id, score``, for scores above 0; equal scores rank by ``doc_id``,
    null last. Words count as often as a query repeats them and are weighted by how few documents hold them; longer
    texts need them more often. Queries without words, null texts and words that no document holds give no rows.
    Equal rows of ``queries`` count once, and different texts with one ``item_id`` are ranked each on their own; every
    row of ``docs`` is a document. Queries are read in blocks of ``query_block``, each with an index of its own words.
    """
    rows = queries.select(F.col("item_id").cast("bigint"), "text").where("text is not null").distinct().orderBy("item_id", "text").toLocalIterator()
    answers, block = [], []
    for item_id, text in rows:
        block.append((item_id, text.encode()))
        if len(block) == query_block:
            answers.append(stored(_answer(docs, block, k), "search-results"))
            block = []
    if block or not answers:
        answers.append(_answer(docs, block, k))
    return reduce(DataFrame.union, answers)
