"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences of a text end at rising byte offsets. Merging the two lists of ends shows
where both tokenizers close a token; the tokens between two such places form a group. The merge
is cut by merge-path partitioning: a binary search on each diagonal of the two lists finds where
a merge of both has taken so many ends, which gives pieces of equal work that need nothing from each
other. All pieces of many texts are merged in step. A piece numbers its groups from zero, and the sum
of the groups closed before it joins a group that runs over its border.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflife.llm.storage import small_batches, stored, text_chunks

PIECE_WORK = 512
#: This many id pairs, the commonest ones, are looked up in memory; all others are joined.
COMMON_PAIRS = 1_000_000
CHUNK_BYTES = 1_000_000
_FAR = np.iinfo(np.int64).max
#: Neither tokenizer joins a letter, digit or mark to a following single space or line end.
_BORDER = re.compile(r"(?<=[!-~\w])(?=[ \n][!-~\w])")


# ---------------------------------------------------------------- tokens

def _bytes_of_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves, the others for the code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenPair:
    """Token ids of strings by a byte-level tokenizer (A) and a piece tokenizer (B), and the bytes of each token.

    Texts are cut where neither tokenizer joins characters, and common parts are looked up;
    at most ``limit`` are kept.
    """

    def __init__(self, file_a: str, file_b: str, limit: int = 400_000) -> None:
        self.a = Tokenizer.from_file(file_a)
        self.a.encode_special_tokens = True
        self.word_a = self.a.model.tokenize
        self.b = sentencepiece.SentencePieceProcessor(model_file=file_b)
        letters = _bytes_of_letters()
        self.letter_of = {byte: letter for letter, byte in letters.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        names = {i: token for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.bytes_a = [bytes(letters[c] for c in names[i]) if i in names and all(c in letters for c in names[i]) else b"" for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.lengths = [np.array([*map(len, names)], np.int64) for names in (self.bytes_a, self.bytes_b)]
        self.limit = limit
        self.ids_a: dict[str, bytes] = {}
        self.ids_b: dict[str, bytes] = {}
        self.unspelled: set[str] = set()

    def _ids_a(self, parts: list[str]) -> list[list[int]]:
        """Ids by A. A word of western letters, also with a comma or full stop behind it, skips the search for words."""
        found: list[list[int]] = []
        others = []
        for part in parts:
            mark = part[-1] if part[-1] in ",." else ""
            word = part[1:-1] if mark else part[1:]
            if part[0] == " " and word.isalpha() and max(word) < "İ":
                letters = f" {word}".encode().decode("latin-1").translate(self.letter_of)
                found.append([t.id for own in ((letters, mark) if mark else (letters,)) for t in self.word_a(own)])
            else:
                others.append((len(found), part))
                found.append([])
        for (k, _), own in zip(others, self.a.encode_batch_fast([p for _, p in others], add_special_tokens=False), strict=True):
            found[k] = own.ids
        return found

    def _learn(self, parts: list[str]) -> None:
        """Encode parts, each of which begins with a space or a line end."""
        # B puts a space before every text; before a line end it is a token of its own, which goes.
        all_b = self.b.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
        for part, a, b in zip(parts, self._ids_a(parts), all_b, strict=True):
            b = b if part[0] == " " else b[1:]
            self.ids_a[part], self.ids_b[part] = array("i", a).tobytes(), array("i", b).tobytes()
            if not b"".join(map(self.bytes_a.__getitem__, a)) == part.encode() == b"".join(map(self.bytes_b.__getitem__, b)):
                self.unspelled.add(part)

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of a space and each text by A and B; none if the tokens do not spell the text, or if it is empty."""
        parts = [_BORDER.split(" " + text) if text else [] for text in texts]
        held = set().union(*parts)
        new = held - self.ids_a.keys()
        if len(self.ids_a) + len(new) > self.limit:
            for known in (self.ids_a, self.ids_b, self.unspelled):
                known.clear()
            new = held
        self._learn([*new])
        return [(b"".join(map(self.ids_a.__getitem__, own)), b"".join(map(self.ids_b.__getitem__, own)))
                if self.unspelled.isdisjoint(own) else (b"", b"") for own in parts]


@lru_cache(maxsize=1)
def _token_pair(file_a: str, file_b: str) -> TokenPair:
    return TokenPair(file_a, file_b)


# ---------------------------------------------------------------- merge

def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of ``a`` are among the first so many ends of a merge with ``b``, in which ``a`` goes first if equal."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        own = np.minimum(middle, len(a) - 1)
        taken = open_ & (a[own] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low


def token_groups(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two sequences, given by their rising ends; both close with the same end."""
    if not len(a):
        return a, b
    borders = np.arange(0, len(a) + len(b), work)
    first = crossings(a, b, borders)
    i, j = first.copy(), borders - first
    starts = i.copy(), j.copy()
    ends_a, ends_b = np.append(a, _FAR), np.append(b, _FAR)
    before_a = np.concatenate(([-1], a))
    group_a, group_b = np.zeros(len(a) + 1, np.int64), np.zeros(len(b) + 1, np.int64)
    closed = np.zeros(len(borders), np.int64)
    for _ in range(work):
        end = ends_b[j]
        from_a = ends_a[i] <= end
        group_a[np.where(from_a, i, len(a))] = closed
        group_b[np.where(from_a, len(b), j)] = closed
        closed += ~from_a & (before_a[i] == end)
        i = np.minimum(i + from_a, len(a))
        j += ~from_a
    earlier = np.cumsum(closed) - closed
    return tuple(group[:-1] + np.repeat(earlier, np.diff(np.append(start, len(ends))))
                 for group, start, ends in zip((group_a, group_b), starts, (a, b), strict=True))


def _tallied(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of their ``times``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def linked_pairs(groups: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray], size_b: int,
                 text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids (``a * size_b + b``) and number of links of every pair that shares a group.

    Equal tokens of a group are counted before they are paired, so a long group of few
    different tokens stays small. ``text_of`` is the text of each group.
    """
    held = [_tallied(group << 32 | own, np.ones(len(own), np.int64)) for group, own in zip(groups, ids, strict=True)]
    (a, times_a), (b, times_b) = held
    first_b = np.searchsorted(b >> 32, np.arange(len(text_of) + 1))
    group = a >> 32
    partners = np.diff(first_b)[group]
    own = np.repeat(np.arange(len(a)), partners)
    other = np.arange(len(own)) - np.repeat(np.cumsum(partners) - partners - first_b[group], partners)
    pairs, times = _tallied(text_of[group[own]] << 40 | (a[own] & 0xFFFFFFFF) * size_b + (b[other] & 0xFFFFFFFF), times_a[own] * times_b[other])
    return pairs >> 40, pairs & ((1 << 40) - 1), times


@lru_cache(maxsize=2)
def _names(size: int) -> list[str]:
    """An id with each of the marks that can follow it."""
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def written_groups(groups: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray], ends: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2``: the ids of A and of B in every group, text by text. ``ends`` counts the tokens up to each text's end."""
    (ga, gb), (a, b) = groups, ids
    order = np.empty(len(a) + len(b), np.int64)
    last = [np.diff(g, append=-1) != 0 for g in groups]
    order[np.arange(len(a)) + np.searchsorted(gb, ga)] = 3 * a + last[0]
    order[np.arange(len(b)) + np.searchsorted(ga, gb, side="right")] = 3 * b + 2 * last[1]
    names, codes = _names(int(max(a.max(initial=0), b.max(initial=0))) // 10_000 * 10_000 + 10_000), order.tolist()
    borders = [0, *ends.tolist()]
    return ["".join(map(names.__getitem__, codes[x:y]))[:-1] for x, y in zip(borders, borders[1:], strict=False)]


# ---------------------------------------------------------------- documents

def default_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align_tokens(docs: DataFrame, file_a: str | None = None, file_b: str | None = None) -> DataFrame:
    """Align the tokens of every text of ``docs`` (``doc_id, text``) by two tokenizers.

    ``file_a`` is a byte-level tokenizer, ``file_b`` a piece model with byte fallback; `default_files` names the
    defaults. Returns a row per document: ``doc_id, row`` (its own number), ``n_a, n_b`` tokens, ``n_groups,
    groups`` (as `written_groups` gives them), ``n_links`` (pairs of tokens that share a group), and the different
    pairs of ids among them: ``pairs`` (``a`` times the size of B's vocabulary plus ``b``) and ``times``. A null or
    empty text has no tokens, nor has one that either tokenizer does not spell byte for byte.
    """
    default_a, default_b = default_files() if not (file_a and file_b) else ("", "")
    files = file_a or default_a, file_b or default_b
    schema = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, done = _token_pair(*files), TaskContext.get().partitionId() << 40
        for part, texts in text_chunks(batches, "text", CHUNK_BYTES):
            encoded = tokens.encode([t.decode() for t in texts])
            ids = tuple(np.frombuffer(b"".join(own), np.int32).astype(np.int64) for own in zip(*encoded, strict=True))
            counts = tuple(np.array([len(x) // 4 for x in own], np.int64) for own in zip(*encoded, strict=True))
            groups = token_groups(*(np.cumsum(lengths[own]) for lengths, own in zip(tokens.lengths, ids, strict=True)))
            first = np.flatnonzero(np.diff(groups[0], prepend=-1))
            text_of = np.searchsorted(np.cumsum(counts[0]), first, side="right")
            owner, pairs, times = linked_pairs(groups, ids, len(tokens.bytes_b), text_of)
            borders = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32())
            links = np.bincount(owner, times, len(texts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, (np.arange(done, done + len(texts)), *counts, np.bincount(text_of, minlength=len(texts)), links)),
                 pa.array(written_groups(groups, ids, np.cumsum(sum(counts)))), *(pa.ListArray.from_arrays(borders, pa.array(x)) for x in (pairs, times))],
                names=["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
            done += len(texts)

    with small_batches(docs.sparkSession):
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def count_links(aligned: DataFrame, size_b: int = 32_000, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to documents with ``row, pairs, times``, and drop these three.

    A pair's count is the number of documents that hold it. ``count_sum`` adds it up over a document's links, and
    ``n_best`` counts the links whose pair no other one of the same A id exceeds. ``size_b`` is the size of B's
    vocabulary. The commonest pairs, at most ``common_pairs``, are sent to every task; the rest is joined.
    """
    spark = aligned.sparkSession
    kept = [c for c in aligned.columns if c not in ("row", "pairs", "times")]
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    a = F.floor(F.col("pair") / size_b)
    highest = counts.groupBy(a.alias("a")).agg(F.max("n").alias("highest"))
    counts = stored(counts.withColumn("a", a).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "ranked-pairs")
    # The least count from which on there are few enough pairs, as a power of two.
    sizes = {r.bits: r.pairs for r in counts.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("pairs")).collect()}
    least = max(sizes, default=0) + 1
    while least > 1 and sum(n for bits, n in sizes.items() if bits >= least - 1) <= common_pairs:
        least -= 1
    is_common = F.length(F.bin("n")) >= least
    table = counts.where(is_common).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    def looked_up(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """The text, pair, links, count and mark of every pair; a count of 0 where the pair is not common."""
        pair, n, best = known.value
        lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
        own, text = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        if not len(pair):
            return text, own, times, np.zeros(len(own), np.int64), np.zeros(len(own), bool)
        place = np.minimum(np.searchsorted(pair, own), len(pair) - 1)
        found = pair[place] == own
        return text, own, times, np.where(found, n[place], 0), found & best[place]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, _, times, n, best = looked_up(batch)
            sums = [np.array([*map(int, np.bincount(text, x, batch.num_rows))], np.int64) for x in (times * best, times * n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*kept, "row")), *map(pa.array, sums)], names=[*kept, "row", "n_best", "count_sum"])

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, pair, times, n, _ = looked_up(batch)
            left = n == 0
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(text[left])), pa.array(pair[left]), pa.array(times[left])], names=["row", "pair", "times"])

    schema = aligned.select(*kept, "row", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    with small_batches(spark):
        found = aligned.mapInArrow(add, schema)
        if least == 1:
            return found.drop("row")
        more = aligned.mapInArrow(rare, "row long, pair long, times long").join(counts.where(~is_common), "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
        return found.join(more, "row", "left").select(
            *kept, *((F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", "more_best"), ("count_sum", "more_sum"))))
