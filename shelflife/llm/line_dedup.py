"""Removal of passages that repeat across a corpus.

Texts are cut into pieces at the ends of lines and sentences, so that a passage is found
whatever stands around it in its line. The corpus is one sequence of pieces, in the order of
documents and places. A suffix array over it is built by prefix doubling: each round ranks the
runs of twice as many pieces by the pairs of ranks of their halves, and keeps only places whose
run occurs again. Two ranks that overlap name a run of any length, so the places that begin with
the same run, an interval of the suffix array with that common prefix, are found by grouping. The
first place of an interval is the original and the others are copies. Doubling ends when the ranks
cover the longest run that is needed to reach the word limit; longer repeats are unions of such runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.storage import small_batches, stored, text_chunks
from shelflife.llm.words import Texts
from shelflife.session import bounded_broadcast


#: Short stock lines and licence lines, also two of them in a row, repeat by chance in texts that are otherwise
#: different; runs of so many words hardly do.
MIN_WORDS = 25
TO_THE_END = 2**31
#: This many copied documents (24 MB) are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_COPIES = 1_000_000
#: Rows of pieces sent to Python at a time.
PIECE_ROWS = 50_000
_MARK = np.isin(np.arange(256), list(b".!?"))
_CLOSING = np.isin(np.arange(256), list(b"\"')]"))


def first_number(text: bytes) -> int:
    """The number of a text's first piece: far apart for different texts, which may share a ``doc_id``."""
    return crc32(text) << 31


def _pieces(found: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and words of each piece, without the white space around it.

    A piece ends with its line, or with a word that ends in a full stop, question or exclamation
    mark, also before a closing quote or bracket.
    """
    starts, ends, raw = found.word_starts, found.word_ends, found.raw
    line = np.searchsorted(np.flatnonzero(raw == 10), starts)
    closed = _MARK[raw[ends - 1]] | (_CLOSING[raw[ends - 1]] & _MARK[raw[ends - 2]])
    last = np.flatnonzero(closed | (np.diff(line, append=-1) != 0))
    first = np.concatenate(([0], last[:-1] + 1)) if len(last) else last
    owner = np.searchsorted(found.ends, starts[first], side="right")
    return starts[first], ends[last], owner, last + 1 - first


def _run_lengths(owner: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest and most pieces of the runs to compare from each piece on; 0 where its text ends before ``min_words`` words.

    The shortest run just reaches the limit. Longer ones are needed while the run without its first piece stays
    below it: any repeat is a union of such runs.
    """
    total = np.concatenate(([0], np.cumsum(words)))
    at = np.arange(len(words))
    last = np.searchsorted(owner, owner, side="right")
    end = np.searchsorted(total, total + min_words)
    shortest = np.where(end[:-1] <= last, end[:-1] - at, 0)
    return shortest, np.where(shortest > 0, np.maximum(shortest, np.minimum(end[1:] - 1, last) - at), 0)


def corpus_pieces(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, piece, rank`` (names the piece's text) and ``shortest, longest`` of every piece.

    Pieces are numbered from `first_number` on. The last two are run lengths as `_run_lengths` gives them.
    Texts with fewer words than the limit have no pieces here.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            found = Texts(texts)
            starts, ends, owner, words = _pieces(found)
            shortest, longest = _run_lengths(owner, words, min_words)
            numbers = np.fromiter(map(first_number, texts), np.int64, len(texts))
            first = np.searchsorted(owner, owner)
            piece = np.arange(len(owner)) - first + numbers[owner]
            enough = shortest[first] > 0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner[enough])), *(pa.array(x[enough]) for x in (
                    piece, found.span_hashes(starts, ends).view(np.int64), shortest.astype(np.int32), longest.astype(np.int32)))],
                names=["doc_id", "piece", "rank", "shortest", "longest"])

    with small_batches(docs.sparkSession):
        return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
            run, "doc_id long, piece long, rank long, shortest int, longest int")


def _whole_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of rows sorted by ``doc_id``, cut only between documents."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        docs = batch.column("doc_id").to_numpy()
        if held and held[-1].column("doc_id")[-1].as_py() != docs[0]:
            yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]
            held = []
        cut = int(np.searchsorted(docs, docs[-1]))
        if cut:
            yield [c.to_numpy() for c in pa.Table.from_batches([*held, batch.slice(0, cut)]).columns]
            held = []
        held.append(batch.slice(cut))
    if held:
        yield [c.to_numpy() for c in pa.Table.from_batches(held).columns]


def named_runs(ranks: DataFrame, half: int) -> DataFrame:
    """Name the runs of ``half`` up to ``2 * half - 1`` pieces, and pair the ranks that longer runs need.

    ``ranks`` (``doc_id, piece, rank, shortest, longest``) has the places whose run of ``half`` pieces occurs twice. A
    longer run can only occur twice if it has a rank at each of its places. Returns ``doc_id, piece, n, head, tail``: the ranks of
    the first and last ``half`` of the ``n`` pieces. Rows with ``n`` 0 are the pairs that name runs of ``2 * half``
    pieces, with the lengths of their place.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _whole_documents(batches):
            doc, piece = columns[:2]
            fresh = np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(piece) != 0)))
            doc, piece, rank, shortest, longest = (c[fresh] for c in columns)
            at = np.arange(len(doc))
            breaks = np.flatnonzero((np.diff(doc) != 0) | (np.diff(piece) != 1))
            stretch_end = np.append(breaks, len(doc) - 1)[np.searchsorted(breaks, at)]
            reach = np.where(shortest > 0, np.minimum(longest, stretch_end - at + half), 0)
            low = np.maximum(shortest, half)
            count = np.maximum(np.minimum(reach, 2 * half - 1) - low + 1, 0)
            start = np.repeat(at, count)
            n = low[start] + np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
            longer = np.flatnonzero(reach >= np.maximum(shortest, 2 * half))
            change = np.bincount(longer, minlength=len(doc) + 1) - np.bincount(longer + reach[longer] - 2 * half + 1, minlength=len(doc) + 1)
            needed = np.flatnonzero(np.cumsum(change)[:-1] > 0)
            rows = np.concatenate((start, needed))
            none = np.zeros(len(start), np.int32)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (
                doc[rows], piece[rows], np.concatenate((n, np.zeros(len(needed), np.int64))).astype(np.int32), rank[rows],
                rank[np.concatenate((start + n - half, needed + half))],
                np.concatenate((none, shortest[needed])), np.concatenate((none, longest[needed]))))],
                names=["doc_id", "piece", "n", "head", "tail", "shortest", "longest"])

    with small_batches(ranks.sparkSession, PIECE_ROWS):
        return ranks.select("doc_id", "piece", "rank", "shortest", "longest").repartition("doc_id").sortWithinPartitions(
            "doc_id", "piece").mapInArrow(run, "doc_id long, piece long, n int, head long, tail long, shortest int, longest int")


def doubled_runs(ranks: DataFrame, longest: int, places: int) -> DataFrame:
    """``doc_id, piece, n, head, tail`` of all runs to compare, by prefix doubling.

    ``ranks`` holds the ``places`` of pieces that occur twice, with ``rank`` giving any order of their texts. Each round ranks
    the runs of twice as many pieces that occur twice, where a longer run still needs them.
    """
    half, named = 1, None
    while True:
        found = stored(named_runs(ranks, half), "run-names", PIECE_ROWS, 2 * places)
        runs = found.where("n > 0").select("doc_id", "piece", "n", "head", "tail")
        named = runs if named is None else named.union(runs)
        half *= 2
        if half > longest:
            return named
        pairs = found.where("n = 0")
        twice = pairs.groupBy("head", "tail").agg(F.count("*").alias("places")).where("places > 1")
        # Ids grow with the sorted order of pairs, over all partitions.
        order = stored(twice.orderBy("head", "tail").select("head", "tail", "places", F.monotonically_increasing_id().alias("rank")),
                       "pair-order", most_rows=places)
        places = order.agg(F.sum("places")).first()[0]
        if not places:
            return named
        ranks = pairs.join(order, ["head", "tail"])


def whole_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, text_crc`` of the documents whose whole text is that of one with a lower ``doc_id``."""
    texts = docs.where("text is not null").select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"), F.crc32(F.col("text").cast("binary")).alias("text_crc"))
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return texts.join(first, "digest").where("doc_id > first").select("doc_id", "text_crc").distinct()


def copied_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, runs``: the runs (``piece, n``) of each document that stand earlier in the corpus; ``n`` may go past the text's end."""
    # All of a copied text goes if it has enough words, so only one of equal texts is compared with others.
    whole = bounded_broadcast(stored(whole_copies(docs), "whole-copies", most_rows=docs.count()).withColumn("copied", F.lit(True)), MAX_BROADCAST_COPIES)
    first = F.col("piece") % 2**31 == 0
    found = stored(corpus_pieces(docs, min_words).withColumn("text_crc", F.shiftright("piece", 31)).join(whole, ["doc_id", "text_crc"], "left").where(
        F.col("copied").isNull() | first).drop("text_crc"), "corpus-pieces")
    emptied = found.where("copied").select("doc_id", "piece", F.lit(TO_THE_END).alias("n"))
    pieces = found.where("copied is null").drop("copied")
    twice = stored(pieces.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1"), "repeated-pieces")
    places = twice.agg(F.sum("n")).first()[0] or 0
    # A piece has one word at least, so no run needs more pieces than words.
    named = doubled_runs(pieces.join(twice, "rank"), min_words, places)
    intervals = stored(named.groupBy("n", "head", "tail").agg(
        F.min(F.struct("doc_id", "piece")).alias("original"), F.count("*").alias("places")).where("places > 1"), "prefix-intervals", most_rows=places)
    copies = named.join(intervals, ["n", "head", "tail"]).where(F.struct("doc_id", "piece") > F.col("original"))
    return copies.select("doc_id", "piece", "n").union(emptied).groupBy("doc_id").agg(F.collect_set(F.struct("piece", "n")).alias("runs"))


def _without_pieces(text: bytes, starts: list[int], gone: list[bool]) -> tuple[bytes, int]:
    """``text`` without the pieces that are gone, and how many of its lines lost words.

    Lines of which nothing is left go, and so do empty lines between pieces that are gone.
    """
    kept, changed, at, place = [], 0, 0, 0
    for line in text.split(b"\n"):
        first, end = at, place + len(line)
        while at < len(starts) and starts[at] < end:
            at += 1
        if first == at:
            if not (0 < at < len(gone) and gone[at - 1] and gone[at]):
                kept.append(line)
        elif not any(gone[first:at]):
            kept.append(line)
        else:
            changed += 1
            borders = [place, *starts[first + 1:at], end]
            left = b"".join(text[a:b] for a, b, lost in zip(borders, borders[1:], gone[first:at], strict=False) if not lost)
            if left:
                kept.append(left.rstrip() if gone[at - 1] else left)
        place = end + 1
    return b"\n".join(kept), changed


def without_runs(texts: list[bytes], runs: list[list[dict]]) -> Iterator[tuple[bytes, int]]:
    """Each text without its runs, and how many of its lines lost words.

    Runs of other texts with the same ``doc_id`` are passed over.
    """
    found = Texts(texts)
    starts, _, owner, _ = _pieces(found)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    for text, own, offset, first, last in zip(texts, runs, found.starts, bounds, bounds[1:], strict=False):
        number = first_number(text)
        change = np.zeros(last - first + 1, np.int64)
        for run in own:
            start = run["piece"] - number
            if 0 <= start < last - first:
                change[start] += 1
                change[min(start + run["n"], last - first)] -= 1
        yield _without_pieces(text, (starts[first:last] - offset).tolist(), (np.cumsum(change)[:-1] > 0).tolist())


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS,
                          spoilt: Callable[[list[bytes]], np.ndarray] | None = None) -> DataFrame:
    """Delete later copies of repeated passages from the texts of ``docs`` (``doc_id, text`` and any others).

    A run of whole sentences or lines with ``min_words`` words or more is kept where it first stands, by
    ``doc_id`` and place, and deleted everywhere else, also within a line or one document. Returns all
    columns of ``docs``, with ``text`` changed, and ``removed_lines``, the number of lines that lost words, which
    replaces a column of that name. Texts without a ``doc_id`` are left as they are and not compared.
    Sentences are compared exactly, lines without words are passed over, null texts stay null and a text
    of which all was copied becomes empty. Equal rows count as one place and do not displace each other;
    different texts with the same ``doc_id`` do.

    ``spoilt`` says which of the texts that lost words are to be dropped. It sees them where they are cut: a
    second step in Python would keep another process with its own buffers busy for every task.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    joined = docs.select(*names).join(copied_runs(docs, min_words).withColumnRenamed("runs", "removed_lines"), "doc_id", "left").select(
        *names, "removed_lines")
    schema = docs.select(*names, F.lit(0).cast("long").alias("removed_lines")).schema

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, old in text_chunks(batches, "text"):
            runs = part.column("removed_lines").to_pylist()
            texts, counts = part.column("text").to_pylist(), [0] * len(runs)
            changed = [i for i, own in enumerate(runs) if own and old[i]]
            for i, (text, n) in zip(changed, without_runs([old[i] for i in changed], [runs[i] for i in changed]), strict=True):
                texts[i], counts[i] = text.decode(), n
            columns = {c: part.column(c) for c in names} | {"text": pa.array(texts, pa.string()), "removed_lines": pa.array(counts, pa.int64())}
            cleaned = pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])
            shorter = [i for i in changed if counts[i]]
            if spoilt and shorter:
                kept = np.ones(len(texts), bool)
                kept[shorter] = ~spoilt([texts[i].encode() for i in shorter])
                cleaned = cleaned.filter(pa.array(kept))
            yield cleaned

    with small_batches(docs.sparkSession):
        return joined.mapInArrow(clean, schema)
