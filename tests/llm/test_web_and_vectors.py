"""Address judgement, archive records and vector search against direct computations."""

from __future__ import annotations

import gzip
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflife.llm.host_reputation import Rule, host_reputations, judge_pages, registered_domain
from shelflife.llm.storage import stored
from shelflife.llm.vector_search import blocks_in_reach, parts_by_reach, sent_blocks, spread_axes, top_inner_products, whole_vectors
from shelflife.llm.warc import decoded, derive_records, derived_records, digest, links, parsed, plain_text

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/")]


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, good string")


def test_addresses_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://example.net/de", "ftp://badnet", None, "no scheme", "http://x.net", "http://h.org?q=/a", "a://b://c/d#e",
            "http://n\new.net/\n?"]
    got = {r.page_id: tuple(r)[1:5] for r in judge_pages(pages(spark, urls), pages(spark, []).select("page_id", F.lit(True).alias("good")), RULES).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("example.net", "/de", "net/", "block"), 2: ("badnet", "", None, "allow"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("x.net", "", None, "allow"), 6: ("h.org", "", None, "allow"),
                   7: ("b:", "//c/d", None, "allow"), 8: ("n\new.net", "/\n", "net/", "block")}
    assert judge_pages(pages(spark, []), pages(spark, []).select("page_id", F.lit(True).alias("good")), RULES).count() == 0


def test_bad_hosts_are_blocked_and_sparse_ones_follow_their_domain(spark):
    urls = ["http://bad.spam.com/"] * 40 + ["http://good.fine.com/"] * 200 + ["http://new.spam.com/", "http://new.fine.com/", "http://one.fine.com/"]
    outcomes = spark.createDataFrame([(i, i >= 40) for i in range(240)] + [(242, False), (5, None)], "page_id long, good boolean")
    got = {r.page_id: r for r in judge_pages(pages(spark, urls), outcomes, []).collect()}
    assert got[0].verdict == "block" and got[50].verdict == "allow" and got[242].verdict == "allow"
    assert got[0].good_share < got[240].good_share < got[242].good_share < got[50].good_share


def direct_strength(groups):
    """Weight of a prior in pages, from how much the shares of ``(n, good)`` differ beyond chance."""
    n, good = np.array([g for g in groups if g[0]], float).T
    p = good.sum() / n.sum()
    chance, free = p * (1 - p), len(n) - 1
    alike = ((n * (good / n - p) ** 2).sum() - chance * free) / (chance * (n.sum() - (n ** 2).sum() / n.sum() - free)) if free else 0
    return min(max(1 / max(alike, 1e-9) - 1, 1.0), 1000.0)


def test_posterior_means_and_bounds_match_a_direct_computation(spark):
    draw = np.random.default_rng(9)
    hosts = {}
    for suffix, rate in (("com", 0.9), ("org", 0.6), ("io", 0.3)):
        for d in range(6):
            share = np.clip(rate + draw.normal(0, 0.1), 0, 1)
            for h in range(5):
                n = int(draw.integers(0, 40))
                hosts[f"h{h}.d{d}.{suffix}"] = n, int(draw.binomial(n, share))
    totals = [hosts]
    for _ in range(2):  # hosts to domains, domains to suffixes
        above = {}
        for name, (n, good) in totals[-1].items():
            key = name.split(".", 1)[1]
            above[key] = above.get(key, (0, 0))[0] + n, above.get(key, (0, 0))[1] + good
        totals.append(above)
    n, good = map(sum, zip(*hosts.values(), strict=True))
    shares = {"": (good + 1) / (n + 2)}
    for level in reversed(totals):
        strength = direct_strength(level.values())
        for name, (n, good) in level.items():
            shares[name] = (good + strength * shares[name.split(".", 1)[1] if "." in name else ""]) / (n + strength)
    rows = spark.createDataFrame([(h, *counts) for h, counts in hosts.items()], "host string, n long, good long")
    found = {r.host: r for r in host_reputations(rows).collect()}
    assert found.keys() == hosts.keys()
    for host, (n, _) in hosts.items():
        mean = shares[host]
        assert found[host].good_share == pytest.approx(mean)
        assert found[host].upper_bound == pytest.approx(min(1, mean + 2 * (mean * (1 - mean) / (n + strength + 1)) ** 0.5))


def test_registered_domains(spark):
    hosts = {"a.b.example.com": "example.com", "x.shop.co.uk": "shop.co.uk", "10.0.0.1": "10.0.0.1", "localhost": "localhost", "u@w.org:80": "w.org", "": ""}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", registered_domain(F.col("host")).alias("d")).collect()
    assert {r.host: r.d for r in rows} == hosts


def test_page_text():
    page = "<html><head><title>T</title></head><body><h1>A &amp;\n b</h1><script>if (a<b) '</p>'</script><p>c<b>d</b><br>e</p><!-- <p>x --> <ul><li>f<li>g"
    assert plain_text(page) == "A & b\ncd\ne\nf\ng"
    assert plain_text("1 < 2 <<<< <" + "<" * 50_000) and plain_text("<script>" * 20_000) == ""


def test_hidden_elements_without_end_tags_hide_no_text():
    assert plain_text("<html><head><meta charset=utf-8><title>t</title><script>'<p>'</script><body><p>seen</p>") == "seen"
    assert plain_text("<head><title>t</title><p>seen") == "seen"
    assert plain_text("<p>a<svg class='icon' />b</p><svg><text>c</text></svg>d") == "ab\nd"


def test_records_refer_to_their_response(spark):
    body = "<p>Grüße</p><a href='/x?a=1&amp;b=2'>l</a>".encode("latin-1")
    packed = zlib.compress(body)
    blocks = [b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nContent-Encoding: deflate\r\n\r\n" + packed, b"", None, b"<p>bare"]
    rows = [(i, f"<urn:{i}>", "http://h.org/a", "2024-01-01T00:00:00Z", b, "x") for i, b in enumerate(blocks)] + [(9, None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "page_id long, record_id string, target_uri string, date string, block binary, text string")
    got = {(r.page_id, r.warc_type): r for r in derive_records(responses, "page_id").collect()}
    assert len(got) == 10 and derive_records(responses.where("false"), "page_id").count() == 0
    text, about = got[0, "conversion"], got[0, "metadata"]
    assert text.text == "Grüße\nl" and text.source_payload_digest == digest(packed)
    assert f"conversion-record-id: {text.record_id}" in about.text and "outlink: http://h.org/x?a=1&b=2" in about.text
    assert "http-header-content-encoding: deflate" in about.text
    for row in got.values():
        headers, block = parsed(bytes(row.record))
        named = dict(headers)
        assert block.decode() == row.text and named["WARC-Block-Digest"] == digest(block)
        assert named["WARC-Refers-To"] == (row.refers_to or "") and named["WARC-Record-ID"] == row.record_id


@pytest.mark.parametrize("block_rows", [10_000, 37])
def test_best_products_match_all_products(spark, block_rows):
    rng = np.random.default_rng(5)
    data = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 5])).tolist()) for i in range(300)]
    data += [(300 + i, data[20][1]) for i in range(60)]
    odd = [(1000, None), (1010, [1.0, None]), (1020, [float("nan")]), (1030, [float("inf")]), (1040, []), (1050, [1.0, -1.0])]
    vectors = spark.createDataFrame([(i, v, "x", "y") for i, v in data + odd], "vec_id long, embedding array<double>, norm string, block string")
    got = sorted(map(tuple, top_inner_products(whole_vectors(vectors), "vec_id % 10 = 0", block_rows=block_rows).collect()))
    usable = {i: np.floor(1024 * np.array([*v, *[0.0] * (6 - len(v))])).astype(int) for i, v in data + odd[4:]}
    want = []
    for q in (i for i in usable if i % 10 == 0):
        order = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:10]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    assert got == sorted(want)


def test_blocks_go_only_to_queries_they_may_matter_to(spark):
    blocks = spark.range(80).selectExpr("id as vec_id", "cast(id div 10 as int) as block", "100D / (1 + id div 10) as norm")
    heads = blocks.groupBy("block").agg(F.max("norm").alias("longest"))
    queries = spark.range(64).selectExpr("id as vec_id", "10D as norm", "10D * (10 + id) as bar")
    later = blocks_in_reach(stored(parts_by_reach(queries, 8), "query-parts"), heads)
    # A query needs vectors of length 10 and more, up to 73; the 8 blocks have lengths 100, 50, 33 and so on.
    want = {(q, b) for q in range(64) for b in range(8) if 10 * 100 / (1 + b) + 1 >= 10 * (10 + q)}
    assert {(r.vec_id, r.block) for r in later.collect()} == want
    sent = [(r.vec_id, r.part) for r in sent_blocks(blocks, later).collect()]
    assert len(sent) == len(set(sent)) < 80 * 8 / 2
    part_of = {r.vec_id: r.part for r in later.collect()}
    assert {(10 * b + i, part_of[q]) for q, b in want for i in range(10)} == set(sent)


def test_axes_of_greatest_spread(spark):
    data = np.random.default_rng(3).normal(size=(500, 4)) @ np.diag([0.01, 0.2, 0.03, 0.1]) @ np.linalg.qr(np.arange(16).reshape(4, 4) ** 2 % 7 + np.eye(4))[0]
    vectors = spark.createDataFrame([(v.tolist(),) for v in data], "v array<double>")
    want = np.linalg.eigh(data.T @ data)[1][:, ::-1]
    np.testing.assert_allclose(np.abs(spread_axes(vectors.repartition(30)).T @ want), np.eye(4), atol=1e-9)
    assert spread_axes(vectors.where("false")).shape == (0, 0)


def test_few_and_huge_vectors(spark):
    rows = [(0, [1e18, 1.0]), (1, [1e18, -1.0]), (2, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id): r.score for r in top_inner_products(whole_vectors(vectors), "vec_id % 2 = 0").collect()}
    assert got.keys() == {(0, 1), (0, 2), (2, 0), (2, 1)} and got[0, 1] == 2**63 - 1
    assert top_inner_products(whole_vectors(vectors.where("false")), "true").count() == 0
    assert top_inner_products(whole_vectors(vectors.where("vec_id = 0")), "true").count() == 0


def test_unfinished_tags_take_little_time():
    start = time.perf_counter()
    for page in ("<a " * 350_000, "<a href=" * 120_000, "<p x='" * 170_000, '<p x="' * 170_001, "<svg " * 200_000):
        assert links(page[:-1], "http://a.example/") is not None
        plain_text(page)
    assert time.perf_counter() - start < 10


def test_quoted_values_may_hold_brackets():
    assert plain_text("""<p data-x='a>b' y="<i>">text</p><p it's>more</p><p z="open>last""") == "text\nmore\nlast"


def raw_deflate(data):
    stream = zlib.compressobj(wbits=-15)
    return stream.compress(data) + stream.flush()


@pytest.mark.parametrize(("encoding", "body", "text"), [
    ("gzip", gzip.compress(b"one ") + gzip.compress(b"two"), "one two"), ("deflate", zlib.compress(b"whole"), "whole"),
    ("deflate", raw_deflate(b"raw " * 50), "raw " * 50), ("gzip", b"<p>stored plain</p>", "<p>stored plain</p>"),
    ("gzip, gzip", gzip.compress(gzip.compress(b"twice")), "twice"), ("identity", b"same", "same"), ("br", b"\x0b\x02\x80abc\x03", ""),
    ("gzip", b"\x1f\x8b damaged", ""), ("gzip", b"", ""),
])
def test_encoded_payloads(encoding, body, text):
    assert decoded([("Content-Encoding", encoding)], body) == text
    chunks = b"".join(b"%x\r\n%b\r\n" % (len(body[k:k + 3]), body[k:k + 3]) for k in range(0, len(body), 3)) + b"0\r\n\r\n"
    assert decoded([("Transfer-Encoding", "chunked"), ("Content-Encoding", encoding)], chunks) == text or not body


def test_unknown_encodings_are_named():
    block = b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n\x0b\x02\x80abc\x03"
    metadata, conversion = derived_records("<urn:x>", "http://a.example/", "2024-01-01T00:00:00Z", block)
    assert "unknown-content-encoding: br\r\n" in metadata[6] and conversion[6] == ""
