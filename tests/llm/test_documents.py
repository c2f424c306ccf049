"""Operators on documents against direct computations, and on odd and missing rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflife.llm.components import connected_components
from shelflife.llm.license_scan import detect, scan, scan_licences, signatures
from shelflife.llm.line_dedup import remove_repeated_lines
from shelflife.llm.mixing import mix_documents, nearest_subset
from shelflife.llm.near_dedup import near_duplicates
from shelflife.llm.packing import pack_documents, plan_sequences
from shelflife.llm.quality_classifier import score_documents
from shelflife.llm.quality_rules import judge_documents, peer_distances
from tests.llm.rows import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def operators(docs):
    labels = docs.sparkSession.createDataFrame([(3, 0), (5, 1), (5, None), (99, 1)], "doc_id long, quality int")
    return {"quality": judge_documents(docs), "lines": remove_repeated_lines(docs), "near": near_duplicates(docs), "mix": mix_documents(docs),
            "pack": pack_documents(docs), "licences": scan_licences(docs), "classifier": score_documents(docs, labels)}


def test_odd_rows_are_all_answered(spark):
    docs = documents(spark, odd_texts())
    for name, found in operators(docs).items():
        assert {r.doc_id for r in found.select("doc_id").collect()} == set(range(len(odd_texts()))), name


def test_no_documents_give_no_rows(spark):
    for name, found in operators(documents(spark, [])).items():
        assert found.count() == 0, name


def test_repeated_rows_are_answered_each(spark):
    docs = documents(spark, [sentence(1), sentence(2), None])
    for name, found in operators(docs.union(docs)).items():
        assert found.select("doc_id").count() == 6, name


def test_counts_and_base_verdict(spark):
    texts = [sentence(4, 25), "a b c d e f g h " * 3, "x #$ |<\n\nx #$ |<\nÉté à", *odd_texts()[:8]]
    for row in judge_documents(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_outliers_among_peers_are_rejected(spark):
    # Made-up junk: capitals and symbols among plain sentences.
    junk = {150: sentence(900).upper().replace(" ", "!! "), 200: sentence(901).replace(" ", " %%% ")}
    docs = documents(spark, [junk.get(i, sentence(i, 40 + i % 90)) for i in range(400)])
    assert {r.doc_id for r in judge_documents(docs).where("not kept").collect()} == set(junk)


def test_words_said_several_times_in_a_row_are_rejected(spark):
    # Made-up junk: each word of a plain sentence three times, so that no window of eight words repeats.
    junk = {k: " ".join(w for w in sentence(900 + k, 25).split() for _ in range(3)) for k in (150, 200)}
    found = judge_documents(documents(spark, [junk.get(i, sentence(i, 40 + i % 90)) for i in range(400)])).collect()
    assert {r.doc_id for r in found if not r.kept} == set(junk)
    assert {r.n_echoes >= 50 and not r.base_failed for r in found if r.doc_id in junk} == {True}


def direct_distances(x, noise):
    """Distance of each row of two numbers from the mean of the nearest three quarters, found in three steps."""
    def at(values, share):
        return np.sort(values)[int(np.ceil(share * len(values))) - 1]

    # The covariance of the central three quarters of a normal plane is that much smaller than the whole one.
    correction = 0.75 / (1 - 0.25 * (1 + np.log(4)))
    center = np.array([at(v, 0.5) for v in x.T])
    covariance = np.diag([max((at(v, 0.75) - at(v, 0.25)) / 1.349, noise[i]) ** 2 for i, v in enumerate(x.T)])
    for _ in range(3):
        off = x - center
        squared = np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance), off)
        central = x[squared <= at(squared, 0.75)]
        center, covariance = central.mean(0), np.cov(central.T, bias=True) * correction + np.diag(np.square(noise))
    off = x - center
    return np.sqrt(np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance), off))


def test_distances_from_peers_match_a_direct_computation(spark):
    draw, noise = np.random.default_rng(11), (0.05, 0.1)
    # Two small sources of one language are peers of each other; a language with few texts has its own ones only.
    peers = [[("en", "a")] * 300, [("en", "b")] * 20 + [("en", None)] * 25, [(None, "c")] * 12]
    rows, want = [], {}
    for k, group in enumerate(peers):
        x = draw.normal(size=(len(group), 2)) @ draw.normal(size=(2, 2)) + k
        x[:len(x) // 10] += 30
        for (lang, source), own, distance in zip(group, x, direct_distances(x, noise), strict=True):
            want[len(rows)] = distance
            rows.append((len(rows), lang, source, own.tolist()))
    vectors = spark.createDataFrame(rows, "doc_id long, lang string, source string, x array<double>")
    found = {r.doc_id: r.distance for r in peer_distances(vectors, noise, min_peers=40).collect()}
    assert found == pytest.approx(want, rel=1e-6)
    assert min(found[i] for i in range(30)) > 7


def direct_line_removal(texts, min_words):
    """Every run of lines with enough words, by comparing all of them."""
    lines = {i: [x for x in (t or "").split("\n") if WORD.search(x)] for i, t in enumerate(texts)}
    places = defaultdict(list)
    for i, own in lines.items():
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(WORD.findall(x)) for x in own[a:b]) >= min_words:
                    places[tuple(own[a:b])].append((i, a, b))
    gone = {(i, k) for found in places.values() for i, a, b in sorted(found)[1:] for k in range(a, b)}
    return {i: [x for k, x in enumerate(own) if (i, k) not in gone] for i, own in lines.items()}


def test_repeated_runs_are_removed_once(spark):
    a, b, c, d = (sentence(k, n) for k, n in ((1, 6), (2, 5), (3, 12), (4, 3)))
    texts = [f"{a}\n{b}\n{d}", f"{d}\n{a}\n\n{b}\n{d}\n{c}", f"{b}\n{a}", c, "x y\n" * 9, None, f"{d}\n{c}\n{d}", "tail\nx y\nx y", ""]
    found = {r.doc_id: r for r in remove_repeated_lines(documents(spark, texts), min_words=10).collect()}
    want = direct_line_removal(texts, 10)
    assert {i: [x for x in (r.text or "").split("\n") if WORD.search(x)] for i, r in found.items()} == want
    assert found[5].text is None and found[0].text == texts[0] and found[0].n == "x"


def test_passages_inside_lines_are_removed_once(spark):
    passage = " ".join(sentence(k, 20) for k in range(10, 13))
    before, after, last = (sentence(k, 15) for k in range(20, 23))
    texts = [f"{sentence(1, 30)} {passage} {sentence(2, 9)}\n{last}", f"{before}  {passage} {after}\n\n{last}", f"(an end.) {passage}\n{last} x", passage]
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: (f"{before}  {after}\n\n{last}", 1), 2: (f"(an end.)\n{last} x", 1), 3: ("", 1)}


def direct_sentence_removal(texts, min_words):
    """The sentences left in each text, by comparing all runs of sentences and lines."""
    pieces = [[x for line in t.split("\n") for x in re.findall(r"[^.]+\.|[^.]+$", line)] for t in texts]
    own = [[x.strip() for x in found] for found in pieces]
    places = defaultdict(list)
    for i, found in enumerate(own):
        for a in range(len(found)):
            for b in range(a + 1, len(found) + 1):
                if sum(len(x.split()) for x in found[a:b]) >= min_words:
                    places[tuple(found[a:b])].append((i, a, b))
    gone = {(i, k) for found in places.values() for i, a, b in sorted(found)[1:] for k in range(a, b)}
    return [" ".join(x for k, x in enumerate(found) if (i, k) not in gone).split() for i, found in enumerate(own)]


@pytest.mark.parametrize("min_words", [1, 7, 12, 25])
def test_runs_of_sentences_match_a_direct_comparison(spark, min_words):
    draw = random.Random(min_words)
    stock = [" ".join(f"w{draw.randrange(99)}" for _ in range(draw.choice((1, 1, 2, 5, 9)))) + "." for _ in range(14)]
    texts = ["".join(draw.choice(stock) + draw.choice((" ", " ", "\n")) for _ in range(draw.randrange(1, 45))).strip() for _ in range(40)]
    found = {r.doc_id: r.text.split() for r in remove_repeated_lines(documents(spark, texts), min_words).collect()}
    assert [found[i] for i in range(len(texts))] == direct_sentence_removal(texts, min_words)


def test_short_passages_go_and_licence_lines_stay(spark):
    passage, stock = sentence(5, 26), sentence(6, 9)
    licence = f"{stock}\nThis work is licensed under the GNU General Public License, version 3."
    texts = [f"{sentence(k, 30)}\n{passage}\n{sentence(k + 10, 30)}\n{licence}" for k in range(20, 23)]
    found = {r.doc_id: r.text for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0]} | {k: texts[k].replace(passage + "\n", "") for k in (1, 2)}


def test_different_texts_with_one_id_are_separate_places(spark):
    a, b, c = (sentence(k, 50) for k in range(3))
    rows = [(0, f"{a}\n{b}"), (1, f"{c}\n{a}\nown line"), (1, "short"), (1, b), (2, c), (2, c), (2, None)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(
        [(0, f"{a}\n{b}"), (1, f"{c}\nown line"), (1, "short"), (1, ""), (2, ""), (2, ""), (2, None)])


def direct_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append(frozenset([tuple(words)] if 0 < len(words) < size else zip(*(words[k:] for k in range(size)), strict=False)))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_similar_texts_are_grouped(spark):
    base = sentence(7, 200).split()
    # A chain: each text changes one more stretch of the base, so that only neighbours are similar.
    chain = [" ".join("new" + w if 12 * k <= 12 * i and j // 12 < k and j % 12 == 0 else w for j, w in enumerate(base))
             for i, k in enumerate(range(14))]
    texts = [*chain, *odd_texts(), *(sentence(50 + k % 4, 80) for k in range(12))]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), 3, 85).collect()}
    assert [got[i] for i in range(len(texts))] == direct_groups(texts, 3, 85)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    from shelflife.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 6)
    base = sentence(8, 150).split()
    texts = [" ".join(f"edit{k}x{j}" if (j * 7 + k) % 150 < k % 12 else w for j, w in enumerate(base)) for k in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), 3, 85).collect()}
    assert [got[i] for i in range(len(texts))] == direct_groups(texts, 3, 85)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 95), (7, 7), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90}


def test_mix_meets_targets_and_repeats(spark):
    texts = [sentence(i, 1 + i * 7 % 90) for i in range(300)]
    sources = [("a", "b", "c", None, "tiny")[i % 5 if i > 5 else 4] if i % 5 != 4 or i < 6 else "c" for i in range(300)]
    docs = documents(spark, texts, sources)
    rows = mix_documents(docs).collect()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and r.taken in {k * r.size for k in range(4)}
        sizes[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        targets[sources[r.doc_id]] = r.target
    weights = dict(zip(sorted(s for s in sizes if s), (5, 2, 1, 5), strict=True)) | {None: 2}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    level = {targets[s] / weights[s] for s in sizes if targets[s] < 3 * sizes[s] - 1e-6}
    assert max(level) == pytest.approx(min(level))
    assert targets["tiny"] == 3 * sizes["tiny"]
    assert all(abs(taken[s] - targets[s]) <= 3 for s in sizes)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_documents(docs.repartition(7)).collect()))


def test_nearest_subset_matches_enumeration():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.choice(np.arange(1, 40), 4, replace=False).tolist()
        counts, budget = rng.integers(0, 4, 4).tolist(), int(rng.integers(1, 120))
        sums = {0}
        for length, n in zip(lengths, counts, strict=True):
            sums = {s + k * length for s in sums for k in range(n + 1)}
        take = nearest_subset(lengths, counts, budget)
        assert all(t <= n for t, n in zip(take, counts, strict=True))
        assert abs(sum(t * x for t, x in zip(take, lengths, strict=True)) - budget) == min(abs(s - budget) for s in sums)


def test_pieces_hold_each_token_once(spark):
    from tokenizers import Tokenizer

    texts = [*odd_texts(), *(sentence(i, 5 + i * 13 % 400) for i in range(80)), "Don't stop—ΣΑΣ 12 <|endoftext|> x.,! İstanbul Lİ. e\u0301"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(documents(spark, texts), window=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in rows) / (256 * len(sequences)) > 0.97


def test_plan_uses_every_piece():
    counts = np.zeros(129, np.int64)
    counts[[1, 3, 50, 60, 64, 68, 78, 128]] = [5, 90000, 400, 70000, 333, 70010, 390, 12]
    used = Counter()
    for pattern, n in plan_sequences(counts, 128):
        assert sum(pattern) <= 128 and n > 0
        used.update({k: n * pattern.count(k) for k in set(pattern)})
    assert used == {i: n for i, n in enumerate(counts.tolist()) if n}


def test_licence_phrases_and_rules(spark):
    texts = ["Use it under the MIT-License! under the mit license", "Licensed under CC BY-NC-SA 4.0", None,
             "mit freundlichen Grüßen", "apache LICENSE, version 2.0; cc by/nc", "Released under the GNU General Public License, version 3."]
    got = {r.doc_id: tuple(r)[1:7] for r in scan_licences(documents(spark, texts)).collect()}
    assert got == {0: (10, 2, 2, 6, "mit", "mit"), 1: (8, 1, 2, 2, "cc-by-nc", "cc-by-nc,cc-by-nc-sa"), 2: (0, 0, None, None, "", ""),
                   3: (3, 0, None, None, "", ""), 4: (8, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), 5: (9, 0, None, None, "", "gpl-3")}
    assert len(signatures()) > 200
    line = b" released under the bsd 3 clause license "
    assert [rule.label for *_, rule in detect(line, set(line.split()))] == ["bsd-3-clause"]


@pytest.mark.parametrize(("text", "label"), [
    ("Released under GPLv3.", "gpl-3"), ("Released under the GPLv2 license", "gpl-2"), ("licensed under LGPLv3", "lgpl-3"),
    ("Licensed under AGPLv3", "agpl-3"), ("Licensed under the GNU Affero General Public License version 3", "agpl-3"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that", "bsd-2-clause"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that: 3. Neither the name "
     "of X may be used to endorse or promote products derived from this software without", "bsd-3-clause"),
    ("This is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation, either version 3 of the License", "gpl-3"),
    ("Licensed under the BSD license", "bsd"), ("Licensed under the BSD 3-Clause license", "bsd-3-clause"), ("Text: CC BY 4.0", "cc-by"),
    ("Photos CC BY-NC-SA 3.0", "cc-by-nc-sa"), ("Use it under the Apache 2 or MIT licenses", "apache-2,mit"), ("cc by the way", ""),
])
def test_joined_versions_and_licence_texts(text, label):
    assert scan(text.encode(), {})[5] == label


def test_of_overlapping_licence_detections_the_surest_and_longest_stays():
    draw = random.Random(2)
    phrases = ("licensed under the", "under the", "subject to", "spdx license identifier", "license", "licenses", "see the license file", "or", "and",
               "mit", "apache 2 0", "cc by nc sa 4 0", "cc by", "gnu general public license", "gpl v3", "lgplv3", "bsd 3 clause", "new bsd", "version 2")
    seen = 0
    for _ in range(300):
        line = f" {' '.join(draw.choices(phrases, k=20))} ".encode()
        left = [(m.start(), m.end(), rule) for rule in signatures() for m in rule.pattern.finditer(line)]
        want = []
        while left:
            best = min(left, key=lambda h: (-h[2].confidence, h[0] - h[1], h[2].rank, h[0]))
            want.append(best)
            seen += len(left) - 1
            left = [h for h in left if h[1] <= best[0] or h[0] >= best[1]]
            seen -= len(left)
        assert detect(line, set(line.split())) == want
    assert seen > 100


def test_sites_weigh_by_how_much_they_differ(spark):
    texts = [sentence(k, 40) for k in range(400)]
    docs = documents(spark, texts, [f"s{k % 4}" for k in range(400)]).withColumn("lang", F.lit("en"))
    rates = {"apart": (0.05, 0.35, 0.65, 0.95), "alike": (0.5,) * 4}
    spread = {}
    for name, shares in rates.items():
        labels = spark.createDataFrame([(k, int(k // 4 < 100 * shares[k % 4])) for k in range(400)], "doc_id long, quality int")
        found = {r.site_quality for r in score_documents(docs, labels).select("site_quality").distinct().collect()}
        spread[name] = max(found) - min(found)
    assert spread["apart"] > 0.8 and spread["alike"] < 0.01


def test_classifier_on_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet"))
    held_out = "doc_id % 4 = 0"
    found = score_documents(docs, labels.where(f"not {held_out}")).join(labels.where(held_out).withColumnRenamed("quality", "good"), "doc_id")
    rows = found.select("good", "kept").collect()
    assert np.mean([r.good == r.kept for r in rows]) > 0.97 > np.mean([r.good for r in rows])
