"""Near-duplicate documents by MinHash, odd sketches and an exact check.

The word shingles of a document give MinHash samples. Samples in bands name buckets, in which
similar documents meet. All samples together are folded into one bitmap, in which each flips
a bit: the bits in which two bitmaps differ estimate how many samples differ, most precisely
where few do. Documents whose estimate allows a link form candidate clusters, and links are
confirmed within these on the full shingle sets.

Documents with equal sets are one node. Neither large buckets nor large clusters are gathered:
the members of a large bucket all become candidates, and a large cluster is compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.components import connected_components
from shelflife.llm.storage import small_batches, stored, text_chunks
from shelflife.llm.words import Texts, mixed, shingle_sets

SAMPLES = 120
BITMAP_BITS = 256
BLOCK_NODES = 256
BLOCK_SHINGLES = 300_000
_SEEDED = np.random.Generator(np.random.PCG64(41))
_FACTORS = _SEEDED.integers(1, 2**63, SAMPLES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _SEEDED.integers(1, 2**63, SAMPLES, dtype=np.uint64)
_ORDER = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def band_rows(percent: int, missed: float = 1e-5) -> int:
    """The longest bands (they divide the samples) that part a pair at the limit with a chance under ``missed``."""
    similarity = percent / 100
    return max(r for r in (1, 2, 3, 4, 5, 6, 8, 10) if r == 1 or (1 - similarity**r) ** (SAMPLES // r) < missed)


def most_differing_bits(percent: int, deviations: float = 5.0) -> int:
    """Bits in which the bitmaps of a pair at the limit may differ, with room for the samples' chance deviations."""
    similarity = percent / 100
    lowest = similarity - deviations * math.sqrt(similarity * (1 - similarity) / SAMPLES) - 0.03
    differing = 2 * SAMPLES * (1 - lowest)
    return math.ceil(BITMAP_BITS / 2 * (1 - math.exp(-2 * differing / BITMAP_BITS)))


def sketch(texts: list[bytes], words: int, rows: int) -> dict[str, list | np.ndarray]:
    """Size and fingerprint of each text's shingle set, the names of its buckets and its bitmap."""
    sets = shingle_sets(Texts([t.lower() for t in texts]), words)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    filled = np.flatnonzero(sizes)
    count, prints = len(sets), np.zeros((2, len(sets)), np.uint64)
    samples = np.zeros((len(filled), SAMPLES), np.uint64)
    if len(filled):
        shingles = np.concatenate(sets)
        starts = np.cumsum(sizes[filled]) - sizes[filled]
        for i, factor in enumerate((1, 0xD6E8FEB86659FD93)):
            prints[i, filled] = np.add.reduceat(mixed(shingles * np.uint64(factor)), starts)
        for k in range(SAMPLES):
            samples[:, k] = np.minimum.reduceat(shingles * _FACTORS[k] + _SHIFTS[k], starts)
    named = mixed(samples + _ORDER)
    bands = mixed(named.reshape(len(filled), SAMPLES // rows, rows).sum(2, dtype=np.uint64))
    flips = np.zeros((len(filled), BITMAP_BITS), np.uint8)
    np.add.at(flips, (np.arange(len(filled))[:, None], (named % np.uint64(BITMAP_BITS)).astype(np.int64)), 1)
    buckets, bitmaps = [None] * count, [None] * count
    for i, band, bitmap in zip(filled.tolist(), bands.view(np.int64), np.packbits(flips & 1, axis=1), strict=True):
        buckets[i], bitmaps[i] = band, bitmap.tobytes()
    return {"n_shingles": sizes, "print_a": prints[0].view(np.int64), "print_b": prints[1].view(np.int64),
            "buckets": buckets, "bitmap": bitmaps}


def sketched(docs: DataFrame, words: int, rows: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            found = sketch(texts, words, rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in ("n_shingles", "print_a", "print_b")),
                 pa.array(found["buckets"], pa.list_(pa.int64())), pa.array(found["bitmap"], pa.binary())],
                names=["doc_id", "n_shingles", "print_a", "print_b", "buckets", "bitmap"])

    with small_batches(docs.sparkSession):
        return docs.select("doc_id", "text").mapInArrow(
            run, "doc_id long, n_shingles long, print_a long, print_b long, buckets array<long>, bitmap binary")


def _joined(neighbours, nodes: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected, at most one fewer than the nodes.

    ``neighbours(i, rest)`` says which of the positions ``rest`` are linked with position ``i``.
    """
    rest = list(range(len(nodes)))
    while rest:
        waiting = [rest.pop()]
        while waiting and rest:
            i = waiting.pop()
            near = neighbours(i, rest)
            if near:
                yield from ((nodes[i], nodes[j]) for j in near)
                waiting += near
                gone = set(near)
                rest = [j for j in rest if j not in gone]


def bucket_links(members: list[dict], most_bits: int) -> Iterator[tuple[int, int]]:
    """Candidate links within a bucket, by the estimate from bitmaps."""
    bitmaps = [int.from_bytes(m["bitmap"], "little") for m in members]
    return _joined(lambda i, rest: [j for j in rest if (bitmaps[i] ^ bitmaps[j]).bit_count() <= most_bits],
                   [m["node"] for m in members])


def set_links(members: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Confirmed links within a group: ``100 * intersection >= percent * union``."""
    sets = [np.frombuffer(m["shingles"], np.uint64) for m in members]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    names, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(names), bool)

    def neighbours(i: int, rest: list[int]) -> list[int]:
        held[:] = False
        held[numbers[starts[i]:starts[i] + sizes[i]]] = True
        if len(rest) < len(sets) // 4:
            shared = np.array([np.count_nonzero(held[numbers[starts[j]:starts[j] + sizes[j]]]) for j in rest])
        else:
            shared = np.add.reduceat(held[numbers], starts, dtype=np.int64)[rest]
        return np.array(rest)[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)].tolist()

    return _joined(neighbours, [m["node"] for m in members])


def _links_in(groups: DataFrame, find, most_rows: int | None = None) -> DataFrame:
    """Links (about ``most_rows`` at most) found by ``find`` among the ``members`` of each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for members in batch.column("members") for link in find(members.as_py())]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    with small_batches(groups.sparkSession, 64):
        return stored(groups.select("members").mapInArrow(run, "a long, b long"), "found-links", 64, most_rows)


def candidate_clusters(nodes: DataFrame, most_bits: int) -> DataFrame:
    """``node, component`` of all nodes that may have a link (``nodes`` has ``node, buckets, bitmap``)."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = stored(entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("first")).where("n > 1"), "shared-buckets")
    n_entries = shared.agg(F.sum("n")).first()[0] or 0
    entries = stored(entries.join(shared, "bucket"), "bucket-entries", most_rows=n_entries)
    small = entries.where(F.col("n") <= BLOCK_NODES).join(nodes.select("node", "bitmap"), "node").groupBy("bucket").agg(
        F.collect_list(F.struct("node", "bitmap")).alias("members"))
    large = entries.where(F.col("n") > BLOCK_NODES).select(F.col("first").alias("a"), F.col("node").alias("b"))
    return connected_components(_links_in(small, lambda m: bucket_links(m, most_bits), n_entries).union(large))


def confirmed_components(docs: DataFrame, clusters: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component`` of the nodes with a confirmed link.

    A cluster is dealt into blocks of bounded size. Each block is first compared within itself and
    with the first block. What is then outside the cluster's largest component is compared with all
    of its blocks, so no link is lost, and the work beyond the first comparison follows the number
    of such outsiders.
    """
    known, n = clusters.join(sizes, "node"), clusters.count()
    totals = known.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_NODES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = stored(clusters.join(stored(totals, "cluster-blocks", most_rows=n), "component").select(
        "node", F.col("component").alias("cluster"), "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")), "dealt-nodes", most_rows=n)

    def to_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            sets = shingle_sets(Texts([t.lower() for t in texts]), words)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in kept), pa.array([s.tobytes() for s in sets], pa.binary())], names=[*kept, "shingles"])

    kept = ["node", "cluster", "blocks", "block"]
    with small_batches(docs.sparkSession):
        sets = stored(docs.select(F.col("doc_id").alias("node"), "text").join(dealt, "node").select(*kept, "text").mapInArrow(
            to_sets, "node long, cluster long, blocks long, block long, shingles binary"), "shingle-sets")

    def compared(rows: DataFrame, *keys: str, most_rows: int | None = None) -> DataFrame:
        groups = rows.groupBy("cluster", *keys).agg(F.collect_list(F.struct("node", "shingles")).alias("members"))
        return _links_in(groups, lambda m: set_links(m, percent), most_rows)

    every_block = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    with_first = sets.withColumn("block", F.explode(F.when(F.col("block") == 0, every_block).otherwise(F.array("block"))))
    links = compared(with_first, "block", most_rows=2 * n)

    divided = dealt.where("blocks > 1")
    if not divided.isEmpty():
        placed = stored(divided.join(connected_components(links), "node", "left").select(
            "node", "cluster", "blocks", F.coalesce("component", "node").alias("component")), "placed-nodes", most_rows=n)
        largest = placed.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster").agg(
            F.max_by("component", F.struct("n", "component")).alias("largest"))
        outside = placed.join(stored(largest, "largest-components", most_rows=n), "cluster").where("component <> largest")
        rounds = stored(outside.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("rounds")), "outsider-rounds", most_rows=n)
        outside = stored(outside.join(rounds, "cluster").select(
            "node", F.pmod(F.xxhash64("node", F.lit(1)), "rounds").alias("round")), "outsiders", most_rows=n)
        every_round = F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)
        columns = ["node", "cluster", "block", "round", "shingles"]
        rows = sets.join(outside, "node").withColumn("block", F.explode(every_block)).select(*columns).union(
            sets.join(rounds, "cluster").withColumn("round", F.explode(every_round)).select(*columns))
        links = links.union(compared(rows, "round", "block"))
    return connected_components(links)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id, text``) by similarity of their texts.

    Two documents are linked if their sets of ``words``-word shingles (``A-Z`` lower-cased) share at
    least ``percent`` of their union. Returns one row per document: ``doc_id, n_shingles,
    component_id`` (the smallest ``doc_id`` reachable by links, its own included) and ``kept`` (the
    document has that id). A text with fewer words has its whole sequence as its one shingle. Null
    texts and texts without words have no shingles and are linked with nothing. No documents give no
    rows.
    """
    rows = stored(sketched(docs, words, band_rows(percent)), "sketches")
    n = rows.count()
    filled = rows.where("n_shingles > 0")
    equal = stored(filled.groupBy("n_shingles", "print_a", "print_b").agg(F.min("doc_id").alias("node")), "equal-sets", most_rows=n)
    member = stored(filled.select("doc_id", "n_shingles", "print_a", "print_b").join(
        equal, ["n_shingles", "print_a", "print_b"]).select("doc_id", "n_shingles", "node"), "set-members", most_rows=n)
    sizes = equal.select("node", "n_shingles")
    nodes = filled.join(sizes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").withColumnRenamed("doc_id", "node")
    clusters = candidate_clusters(nodes, most_differing_bits(percent))
    components = confirmed_components(docs, clusters, sizes, words, percent)
    grouped = member.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
