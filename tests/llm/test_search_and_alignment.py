"""Ranked search, token alignment and removal of repeated text against direct computations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelflife.llm import lexical_search, repeated_text, token_alignment
from shelflife.llm.suffix_order import suffix_order
from tests.llm.rows import documents, odd_texts, sentence

FOLDED = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEARCHED = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


# ---------------------------------------------------------------- ranked search

def direct_ranking(texts, queries, k):
    words = {i: Counter(SEARCHED.findall((t or "").encode().translate(FOLDED))) for i, t in enumerate(texts)}
    words = {i: own for i, own in words.items() if own}
    total, held = sum(sum(own.values()) for own in words.values()), Counter(w for own in words.values() for w in own)
    ranked = []
    for item, text in queries:
        scores = defaultdict(int)
        for word, n in Counter(SEARCHED.findall((text or "").encode().translate(FOLDED))).items():
            weight = math.floor(1000 * math.log((2 * len(words) + 2) / (2 * held[word] + 1)))
            for i, own in words.items():
                if own[word]:
                    length = 75 + 25 * sum(own.values()) * len(words) // total
                    scores[i] += n * weight * (10**9 * own[word] // (1000 * own[word] + 12 * length))
        best = sorted((-s, i) for i, s in scores.items() if s)[:k]
        ranked += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(ranked)


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    draw = random.Random(3)
    # Short texts of few words, many of them equal, so that scores tie.
    texts = [" ".join(draw.choice("the of Été 12 rare1 rare2 x y".split()) for _ in range(draw.randrange(1, 9))) for _ in range(300)]
    texts += [*odd_texts(), *(sentence(k, 90) for k in range(40))]
    queries = [(1, "the RARE1, rare1 été"), (2, sentence(3, 50)), (3, None), (4, "!?"), (5, "unknown"), (6, "x the the"), (7, "of x y 12 rare2")]
    items = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    docs = documents(spark, texts)
    for found in (lexical_search.top_documents(docs, items, 20), lexical_search.top_documents(docs.repartition(5), items, 20, query_block=2)):
        assert sorted(map(tuple, found.collect())) == direct_ranking(texts, queries, 20)


def test_later_shards_skip_blocks(spark):
    """Once good documents are known, most blocks of common words stay packed."""
    words = lexical_search.words_of([b"common rare"])
    vocabulary = np.unique(words.word_hashes())
    texts = [f"common {sentence(k, 30)}" for k in range(2000)]
    texts[1700] = "rare common"
    row = lexical_search.build_index(documents(spark, texts).coalesce(1), vocabulary).first().asDict()
    common, rare = (int(np.searchsorted(vocabulary, h)) for h in words.word_hashes())
    shard = lexical_search.Shard(row, 2000, 62_000)
    scores, docs = shard.best({common: 1, rare: 7000}, 1, 0)
    assert docs.tolist() == [1700] and len(shard.open) < len(shard.blocks) / 4


def test_search_without_documents_or_queries(spark):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.top_documents(documents(spark, []), items).count() == 0
    assert lexical_search.top_documents(documents(spark, ["the"]), items.where("item_id > 1")).count() == 0


# ---------------------------------------------------------------- token alignment

@pytest.fixture(scope="module")
def tokenizers():
    file_a, file_b = token_alignment.default_files()
    a = Tokenizer.from_file(file_a)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=file_b), token_alignment.TokenPair(file_a, file_b)


def whole_tokens(tokenizers, text):
    a, b, pair = tokenizers
    ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    spelled = [b"".join(names[i] for i in own) for names, own in zip((pair.bytes_a, pair.bytes_b), ids, strict=True)]
    return ids if not text or spelled == [f" {text}".encode()] * 2 else ([], [])


def test_parts_give_the_tokens_of_whole_texts(tokenizers):
    draw = random.Random(1)
    parts = ["a", "Zé", "  ", " ", "\n", "'s", "'", "1", "²", "x_", "中", "😀", "▁", "\t", "<|endoftext|>", "<s>", "\x1c", "\r\n", "\x85", "!", "<0x0A>", "﻿", "\x00"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(30))) for _ in range(3000)]
    found = [tuple(np.frombuffer(ids, np.int32).tolist() for ids in own) for own in tokenizers[2].encode(texts)]
    assert found == [tuple(map(list, whole_tokens(tokenizers, t))) for t in texts]


def test_pieces_of_a_merge_give_the_groups_of_all():
    rng = np.random.default_rng(4)
    for _ in range(300):
        size = int(rng.integers(1, 60))
        a, b = (np.unique(np.append(rng.integers(1, size + 1, int(rng.integers(1, 50))), size)) for _ in range(2))
        both = np.intersect1d(a, b)
        for got, ends in zip(token_alignment.token_groups(a, b, int(rng.integers(1, 20))), (a, b), strict=True):
            assert got.tolist() == np.searchsorted(both, ends).tolist()


def direct_links(tokenizers, texts):
    rows, links = {}, {}
    for i, text in enumerate(texts):
        ids = whole_tokens(tokenizers, text or "")
        ends = [np.cumsum([len(names[t]) for t in own]).astype(int).tolist() for names, own in zip((tokenizers[2].bytes_a, tokenizers[2].bytes_b), ids, strict=True)]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[t for t, e in zip(own, at, strict=True) if start < e <= end] for own, at in zip(ids, ends, strict=True)])
            start = end
        links[i] = Counter((a, b) for own in groups for a in own[0] for b in own[1])
        rows[i] = (*map(len, ids), len(groups), sum(links[i].values()), ";".join("|".join(",".join(map(str, side)) for side in own) for own in groups))
    held = Counter(pair for own in links.values() for pair in own)
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    return {i: (*rows[i], sum(n for p, n in own.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in own.items())) for i, own in links.items()}


def test_links_equal_a_direct_count(spark, tokenizers):
    texts = [*(sentence(k, 40) for k in range(12)), "aaaaaaaab" * 9, " " * 50 + "x", "▁", "日本語 テキスト", *odd_texts()[:8]]
    aligned = token_alignment.align_tokens(documents(spark, texts).repartition(3))
    want = direct_links(tokenizers, texts)
    for common in (10**6, 20, 0):
        found = token_alignment.count_links(aligned, common_pairs=common).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found} == want


def test_no_documents_have_no_tokens(spark):
    assert token_alignment.count_links(token_alignment.align_tokens(documents(spark, []))).count() == 0


# ---------------------------------------------------------------- repeated text

def test_suffixes_are_in_order():
    draw = random.Random(5)
    for _ in range(2000):
        symbols = [draw.randrange(1, draw.choice([2, 3, 6])) for _ in range(draw.randrange(25))] + [0]
        assert suffix_order(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def direct_removal(texts, length):
    places = defaultdict(list)
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((i, at))
    gone = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i].update(range(at, at + length))
    return [(len(text), bytes(c for k, c in enumerate(text) if k not in own), sum(k - 1 not in own for k in own)) for text, own in zip(texts, gone, strict=True)]


@pytest.mark.parametrize("many", [repeated_text.MANY, 2])
def test_repeated_strings_go_everywhere(spark, monkeypatch, many):
    monkeypatch.setattr(repeated_text, "SCAN_BYTES", 700)
    passage, stock = sentence(50, 45), sentence(51, 16)
    draw = random.Random(2)
    near = [" ".join(w if draw.random() > 0.02 else "edit" for w in sentence(60, 150).split()) for _ in range(12)]
    texts = [*near, *(f"{sentence(k, 5 + k)} {passage[k:200 + 3 * k]} {sentence(k + 40, 9)}" for k in range(12)), *(f"{sentence(k, 20)} {stock} {sentence(k + 70, 20)}" for k in range(9)),
             "é" * 101, "é" * 99, "ab" * 400, sentence(70, 30)[:200], "x" + sentence(70, 30)[:200], sentence(71, 30)[:199], *odd_texts()[:8]]
    found = sorted(repeated_text.remove_repeated_text(documents(spark, texts).repartition(4), many=many).collect())
    assert [(r.n_bytes, bytes(r.kept), len(r.removed)) for r in found] == direct_removal([(t or "").encode() for t in texts], 200)


def test_equal_rows_do_not_repeat_each_other(spark):
    a, b, c = (sentence(k, 60) for k in range(3))
    rows = [(1, a), (1, a), (2, b), (2, f"{b} more"), (None, c), (3, c), (None, None)]
    found = repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in found) == Counter([(1, a), (1, a), (2, ""), (2, " more"), (None, ""), (3, ""), (None, "")])


def test_repeats_of_no_documents(spark):
    assert repeated_text.remove_repeated_text(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="128"):
        repeated_text.remove_repeated_text(documents(spark, []), length=100)
