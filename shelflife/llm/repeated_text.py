"""Removal of every byte that lies in a long string which stands anywhere else too.

A string of ``length`` bytes is named by its anchor: of the shorter grams in it, the first one with the
least hash. Equal strings have equal anchors at the same place, so they only have to be looked for among
stretches of text with the same anchor, and a stretch with an anchor that no other one has holds no
repeat. Stretches that are equal as a whole are repeated as a whole. The others with a shared anchor, around
the borders of copied passages, are compared byte by byte with a suffix array (see `suffix_order`): its
symbols are the stretches' words of eight bytes, counted from the anchor, and strings that are equal stand side by side
in it. An anchor with very many different stretches, such as a stock phrase in thousands of documents, would fill a
task; its strings are counted by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.storage import small_batches, stored
from shelflife.llm.suffix_order import suffix_order
from shelflife.llm.words import mixed

GRAM = 64
#: Texts are scanned in stretches of this many bytes, so that the arrays for one stay in the processor's cache.
SCAN_BYTES = 250_000
SORTED_BYTES = 1_000_000
#: A task can sort so many stretches (5 MB) at once; an anchor with more is left to hashes.
MANY = 20_000
_NO_ID = -(2**63)
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 20) - 1)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes."""
    x = (a * _FIRST + b) * _SECOND
    x ^= x >> np.uint64(32)
    return x


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each byte on."""
    found = mixed(np.ndarray((max(0, len(raw) - 7),), "<u8", np.ascontiguousarray(raw).data if len(raw) else b"", 0, (1,)).copy())
    size = 8
    while size < GRAM:
        found = _joined(found[:-size], found[size:])
        size *= 2
    return found


def _string_hashes(grams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each start on."""
    found = grams[starts]
    for k in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
        found = _joined(found, grams[starts + k])
    return found


def stretches(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The strings of ``length`` bytes in some texts, those in a row with the same anchor together.

    ``starts`` and ``ends`` say where the texts lie in ``raw``. Returns the first string of each stretch, the number of strings,
    how far behind the first the anchor is, and hashes of the anchor and of the whole stretch.
    """
    grams = gram_hashes(raw)
    # The least hash of each string, with the place of its gram in the last bits.
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    size, width = 1, length - GRAM + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    anchor = (least & _PLACE).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int64)
    whole = ends - starts >= length
    np.add.at(inside, starts[whole], 1)
    np.add.at(inside, ends[whole] - length + 1, -1)
    anchor = np.where(np.cumsum(inside)[:-1] > 0, anchor, -1)
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    n = np.diff(np.append(first, len(anchor)))
    own = anchor[first] >= 0
    first, n = first[own], n[own]
    lead = anchor[first] - first
    text = _joined(_string_hashes(grams, first, length), _string_hashes(grams, first + n - 1, length) + (n << 32 | lead).astype(np.uint64))
    return first, n, lead, grams[anchor[first]].view(np.int64), text.view(np.int64)


def text_number(text: bytes) -> int:
    """Where the places of a text begin: far apart for different texts, which may share a ``doc_id``."""
    return crc32(text) << 31


def _scanned(ids: list[int], texts: list[bytes], length: int) -> list[np.ndarray]:
    """``anchor, text, doc, at, n, lead`` of all stretches in some texts. Long texts are cut, and the cuts overlap by a string less a byte."""
    cuts = [(doc, text_number(text) + at, text[at:at + SCAN_BYTES + length - 1])
            for doc, text in zip(ids, texts, strict=True) for at in range(0, max(1, len(text) - length + 1), SCAN_BYTES) if len(text) >= length]
    found, start = [], 0
    while start < len(cuts):
        end, size = start, 0
        while end < len(cuts) and (end == start or size + len(cuts[end][2]) <= SCAN_BYTES):
            size += len(cuts[end][2])
            end += 1
        docs, places, parts = zip(*cuts[start:end], strict=True)
        ends = np.cumsum([*map(len, parts)])
        starts = np.concatenate(([0], ends[:-1]))
        first, n, lead, anchor, text = stretches(np.frombuffer(b"".join(parts), np.uint8), starts, ends, length)
        own = np.searchsorted(ends, first, side="right")
        found.append((anchor, text, np.array(docs, np.int64)[own], np.array(places, np.int64)[own] + first - starts[own], n, lead))
        start = end
    return [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 6


_STRETCH = ["anchor", "text", "doc", "at", "n", "lead", "known"]
_STRETCH_TYPES = "anchor long, text long, doc long, at long, n int, lead int, known boolean"


def _thinned(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Stretches with only the first of equal ones under its anchor.

    The others are known to be repeated and get anchors of their own, so that a passage with
    many copies does not gather in one task.
    """
    order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
    anchor, text, doc, at, n, lead = (c[order] for c in columns)
    follows = np.concatenate(([False], (anchor[1:] == anchor[:-1]) & (text[1:] == text[:-1])))[:len(anchor)]
    same_place = follows & np.concatenate(([False], (doc[1:] == doc[:-1]) & (at[1:] == at[:-1])))[:len(anchor)]
    anchor, text, doc, at, n, lead, follows = (c[~same_place] for c in (anchor, text, doc, at, n, lead, follows))
    known = follows | np.append(follows[1:], False)[:len(follows)]
    apart = mixed((at ^ (doc << 20)).view(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, (np.where(follows, apart, anchor), text, doc, at)), pa.array(n, pa.int32()), pa.array(lead, pa.int32()), pa.array(known)], names=_STRETCH)


def corpus_stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of ``docs`` (``doc, text``), a row each; ``known`` ones are repeated for sure."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield _thinned(_scanned(batch.column("doc").to_pylist(), texts, length))

    with small_batches(docs.sparkSession):
        return docs.mapInArrow(run, _STRETCH_TYPES)


def _judged(rows: list[np.ndarray], first_text: int | None, follows: bool, last: bool) -> tuple[pa.RecordBatch, int, bool]:
    """Judge all rows, sorted as `shared_stretches` says, but the last one unless it is the ``last`` of all.

    ``follows`` says whether the first row had an equal one before it, and ``first_text`` is the first text with its anchor.
    Returns these two for the row left over.
    """
    anchor, text = rows[0], rows[1]
    same_anchor = np.concatenate(([False], anchor[1:] == anchor[:-1], [False]))
    same_text = np.concatenate(([follows], (text[1:] == text[:-1]) & same_anchor[1:-1], [False]))
    group = np.maximum.accumulate(np.where(same_anchor[:-1], 0, np.arange(len(anchor))))
    first = np.where(group == 0, text[0] if first_text is None else first_text, text[group])
    repeated = rows[6] | same_text[:-1] | same_text[1:]
    # The last of equal stretches stands for them, if there are others with the anchor.
    compared = ~same_text[1:] & ((text != first) | same_anchor[1:])
    own = repeated | compared
    if not last:
        own[-1] = False
    batch = pa.RecordBatch.from_arrays(
        [*(pa.array(c[own]) for c in rows[2:6]), pa.array(anchor[own], mask=~compared[own]), pa.array(repeated[own])], names=["doc", "at", "n", "lead", "anchor", "repeated"])
    return batch, int(first[-1]), bool(same_text[-2])


def shared_stretches(found: DataFrame) -> DataFrame:
    """The stretches that are repeated as a whole, and those to compare with others of their anchor, which keep the ``anchor``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first_text, follows = None, None, False
        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in _STRETCH]
            if held:
                rows = [np.concatenate(pair) for pair in zip(held, rows, strict=True)]
            new = np.append(True, np.any([c[1:] != c[:-1] for c in rows[:4]], axis=0)) if len(rows[0]) else np.zeros(0, bool)
            rows = [c[new] for c in rows]
            if len(rows[0]) > 1:
                judged, first_text, follows = _judged(rows, first_text, follows, last=False)
                yield judged
            held = [c[-1:] for c in rows]
        if held and len(held[0]):
            yield _judged(held, first_text, follows, last=True)[0]

    order = [*_STRETCH[:4], F.desc("known")]
    return found.repartition("anchor").sortWithinPartitions(*order).mapInArrow(run, "doc long, at long, n int, lead int, anchor long, repeated boolean")


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    """``doc`` and the other columns of all its rows: a table of 64-bit numbers in one binary column."""
    fields = [c for c in rows.columns if c != "doc"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, len(fields) + 1), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate((held, np.column_stack([c.to_numpy() for c in batch.columns])))
            borders = np.flatnonzero(np.diff(held[:, 0]) != 0) + 1
            # The rows of the last document may go on in the next batch.
            ends = borders if batch is not None else np.append(borders, len(held)) if len(held) else borders
            if len(ends):
                done, held = held[:ends[-1]], held[ends[-1]:]
                starts = np.append(0, ends)
                yield pa.RecordBatch.from_arrays([pa.array(done[starts[:-1], 0]), pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer((starts * 8 * len(fields)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(done[:, 1:]))])], names=["doc", name])

    numbers = rows.select(*(F.col(c).cast("long") for c in ("doc", *fields)))
    return numbers.repartition("doc").sortWithinPartitions("doc").mapInArrow(run, f"doc long, {name} binary")


def _with_bytes(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``anchor, doc, at, n, lead, repeated`` of stretches, with their ``bytes``."""
    names = ["anchor", "at", "n", "lead", "repeated"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owners, parts = [], [], []
            for doc, text, own in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "wanted")), strict=True):
                text = (text or "").encode()
                table, number = np.frombuffer(own, np.int64).reshape(-1, len(names)), text_number(text)
                table = table[table[:, 1] >> 31 == number >> 31]
                starts = table[:, 1] - number
                parts += [text[a:b] for a, b in zip(starts.tolist(), (starts + table[:, 2] - 1 + length).tolist(), strict=True)]
                rows.append(table)
                owners.append(np.full(len(table), doc, np.int64))
            if parts:
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*np.concatenate(rows).T, np.concatenate(owners))), pa.array(parts, pa.binary())], names=[*names, "doc", "bytes"])

    found = docs.join(_by_document(wanted.select("doc", *names), "wanted"), "doc")
    return found.mapInArrow(run, ", ".join(f"{c} long" for c in (*names, "doc")) + ", bytes binary")


def repeats_between(parts: list[bytes], leads: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings of ``length`` bytes that stand at two places of some stretches: the stretch and the place in it.

    The anchor is ``leads`` bytes into each stretch, and its first ``counts`` strings are looked at.
    """
    pads = -leads % 8
    raw = b"".join(b"\0" * pad + part + b"\0" * (-(pad + len(part)) % 8) for pad, part in zip(pads.tolist(), parts, strict=True))
    sizes = (pads + np.array([*map(len, parts)]) + 7) // 8
    total = int(sizes.sum()) + len(parts) + 1
    ends = np.cumsum(sizes + 1) - 1
    is_word = np.ones(total, bool)
    is_word[ends] = is_word[-1] = False
    words, symbols = np.zeros(total + length // 8 + 1, np.uint64), np.ones(total, np.int64)
    words[:total][is_word] = np.frombuffer(raw, ">u8")
    symbols[is_word] = np.unique(words[:total][is_word], return_inverse=True)[1] + 2
    symbols[-1] = 0
    order = suffix_order(symbols)
    # How many bytes each suffix shares with the one before it in the order.
    a, b = order[:-1], order[1:]
    equal, shared = np.ones(len(a), bool), np.zeros(len(order), np.int64)
    for k in range(length // 8 + 1):
        apart = words[a + k] ^ words[b + k]
        for byte in range(8):
            shared[1:] += equal & (apart >> np.uint64(56 - 8 * byte) == 0)
        equal &= apart == 0
    part = np.searchsorted(ends, order)
    inside = part < len(parts)
    part = np.minimum(part, len(parts) - 1)
    place = 8 * (order - (ends - sizes)[part]) - pads[part]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    # A string begins up to seven bytes before a word; these and what follows must both be equal.
    for before in range(8):
        run = np.cumsum(shared < length - before)
        own = np.flatnonzero(inside & (place >= before) & (place - before < counts[part]))
        left = words[order[own] - 1] & np.uint64((1 << 8 * before) - 1)
        sorted_ = np.lexsort((left, run[own]))
        own, left = own[sorted_], left[sorted_]
        same = np.concatenate(([False], (run[own][1:] == run[own][:-1]) & (left[1:] == left[:-1]), [False]))
        own = own[(same[:-1] | same[1:])[:len(own)]]
        found.append((part[own], place[own] - before))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _runs(part: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in a row of the same part as one: the part, the first place and their number."""
    order = np.lexsort((place, part))
    part, place = part[order], place[order]
    first = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    return part[first], place[first], np.diff(np.append(first, len(part)))


def _compared_by_order(pieces: DataFrame, length: int) -> DataFrame:
    """``doc, at, n``: the repeated strings of stretches, found with suffix arrays over all stretches of some anchors."""

    def compare(tables: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(tables)
        part, place, n = _runs(*repeats_between(rows.column("bytes").to_pylist(), *(rows.column(c).to_numpy() for c in ("lead", "n")), length))
        own = rows.column("repeated").to_numpy()[part] == 0
        return pa.RecordBatch.from_arrays([pa.array(c[own]) for c in (
            rows.column("doc").to_numpy()[part], rows.column("at").to_numpy()[part] + place, n)], names=["doc", "at", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if not len(rows):
                continue
            anchors = rows.column("anchor").to_numpy()
            if size >= SORTED_BYTES:
                # All stretches of an anchor stay together.
                last = held[-1].column("anchor")[-1].as_py()
                rest = int(np.searchsorted(anchors, last, side="right"))
                if rest < len(rows):
                    yield compare([*held, rows.slice(0, rest)])
                    held, size, rows = [], 0, rows.slice(rest)
            held.append(rows)
            size += rows.nbytes
        if held:
            yield compare(held)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc long, at long, n long")


def _compared_by_hash(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many stretches: every string becomes a stretch with an anchor of its own."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, doc, at, n = (batch.column(c).to_numpy() for c in ("anchor", "doc", "at", "n"))
            own = np.repeat(np.arange(len(n)), n)
            place = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
            found = [_string_hashes(gram_hashes(np.frombuffer(part, np.uint8)), np.arange(k), length)
                     for part, k in zip(batch.column("bytes").to_pylist(), n.tolist(), strict=True)]
            string = _joined(np.concatenate(found), anchor[own].view(np.uint64)).view(np.int64) if found else own
            yield _thinned([string, string, doc[own], at[own] + place, np.ones_like(own), np.zeros_like(own)])

    return shared_stretches(pieces.mapInArrow(run, _STRETCH_TYPES)).select("doc", "at", F.col("n").cast("long"))


def repeated_strings(docs: DataFrame, length: int, many: int = MANY) -> DataFrame:
    """``doc, at, n``: runs of ``n`` strings of ``length`` bytes in ``docs`` (``doc, text``) that also start elsewhere.

    Places count from `text_number` on.
    """
    shared = stored(shared_stretches(corpus_stretches(docs, length)), "shared-stretches")
    pieces = stored(_with_bytes(docs, shared.where("anchor is not null"), length), "stretches-to-compare")
    frequent = stored(pieces.groupBy("anchor").agg(F.count("*").alias("stretches")).where(F.col("stretches") > many).select("anchor"), "frequent-anchors")
    found = shared.where("repeated").select("doc", "at", F.col("n").cast("long")).union(
        _compared_by_order(pieces.join(frequent, "anchor", "left_anti"), length))
    return found if frequent.isEmpty() else found.union(_compared_by_hash(pieces.join(frequent, "anchor", "left_semi"), length))


def remove_repeated_text(docs: DataFrame, length: int = 200, many: int = MANY) -> DataFrame:
    """Remove from the texts of ``docs`` (``doc_id, text``) every byte of a ``length``-byte string that also starts elsewhere.

    All copies go, the first one too, within a text and between texts; strings are compared in the texts as they came.
    Returns per document ``doc_id, n_bytes, kept`` (the bytes that stay, which may start or end inside a character) and
    ``removed`` (``start, length`` of every run that went). A null text counts as empty. Equal rows are one
    document and do not repeat each other; different texts with one ``doc_id`` do. ``length`` is 128 at least. Anchors
    with more than ``many`` different stretches are compared by hash.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings of {2 * GRAM} bytes or more can be found")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), "text")
    runs = stored(repeated_strings(docs, length, many), "repeated-strings")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            kept, removed = [], []
            for text, found in zip(texts, batch.column("runs").to_pylist(), strict=True):
                spans = _removed_spans(text, np.frombuffer(found, np.int64).reshape(-1, 2), length) if found else []
                borders = [0, *(x for start, size in spans for x in (start, start + size)), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)) if spans else text)
                removed.append([{"start": start, "length": size} for start, size in spans])
            doc = batch.column("doc").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, mask=doc == _NO_ID), pa.array([*map(len, texts)], pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))], names=["doc_id", "n_bytes", "kept", "removed"])

    with small_batches(docs.sparkSession):
        return docs.join(_by_document(runs, "runs"), "doc", "left").mapInArrow(remove, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, length: long>>")


def _removed_spans(text: bytes, runs: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Start and size of every longest run of bytes that some of the strings cover. Those of other texts with the same id are passed over."""
    starts, n = runs.T
    number = text_number(text)
    own = starts >> 31 == number >> 31
    starts, ends = starts[own] - number, starts[own] - number + n[own] - 1 + length
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])[:len(starts)])
    last = np.append(first[1:], len(starts)) - 1
    return [*zip(starts[first].tolist(), (ends[last] - starts[first]).tolist(), strict=True)] if len(starts) else []
