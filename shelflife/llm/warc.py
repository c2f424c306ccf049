"""Metadata and plain-text records derived from archived web responses.

Each response of a web archive gives two records that refer to it: one with the
source's headers, status, digests and links as fields, and one with the text of the
page. Both carry digests of their own, and the records name each other.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

from shelflife.llm.storage import small_batches, text_chunks

# The head is not among them: its end tag may be left out, and of what it holds only these have text.
_HIDDEN = "script|style|noscript|template|title|svg"
_BREAKING = frozenset("address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                      "hr li main nav ol p pre section table td th tr ul".split())
# What stands inside a tag; a quoted value may hold ">".
_ATTRIBUTES = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|</?([a-z][a-z0-9]*){_ATTRIBUTES}(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
# Ends at the next "<", so that unfinished tags are not read again and again.
_LINK = re.compile(r"""<a\s[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
_DEFLATED = frozenset(("gzip", "x-gzip", "deflate"))
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


def digest(data: bytes) -> str:
    """A digest as web archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block of it."""
    text = html.unescape(_MARKUP.sub(lambda m: "\n" if (m[2] or "").lower() in _BREAKING else "", re.sub(r"\s+", " ", page)))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def links(page: str, base: str) -> list[str]:
    """Absolute addresses that a page links to, in order, once each."""
    found = {}
    for match in _LINK.finditer(page):
        try:
            found[urljoin(base, html.unescape(next(g for g in match.groups() if g is not None)).strip())] = None
        except ValueError:
            continue
    return list(found)


def http_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in their order, and payload of an HTTP response; without headers all is payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not block.startswith(b"HTTP/") or not gap:
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [(name.strip(), value.strip()) for name, colon, value in pairs if colon], payload


def content_encodings(headers: list[tuple[str, str]]) -> list[str]:
    """The encodings of a payload, in the order in which to undo them."""
    names = [part.strip().lower() for name, value in headers if name.lower() == "content-encoding" for part in value.split(",")]
    return [name for name in reversed(names) if name not in ("", "identity")]


def inflated(data: bytes) -> bytes:
    """Unpacked gzip (all members), zlib or raw deflate data; what is none of these is taken to be plain.

    A stream that breaks off gives what it holds up to there, a damaged one nothing.
    """
    members, rest = [], data
    try:
        while rest:
            stream = zlib.decompressobj(47)
            members.append(stream.decompress(rest))
            rest = stream.unused_data
    except zlib.error:
        pass
    if members or data.startswith(b"\x1f\x8b"):
        return b"".join(members)
    try:
        stream = zlib.decompressobj(-zlib.MAX_WBITS)
        plain = stream.decompress(data)
        return plain if stream.eof else data
    except zlib.error:
        return data


def decoded(headers: list[tuple[str, str]], payload: bytes) -> str:
    """The payload as text: chunks joined, unpacked and decoded by the declared character set.

    A payload in an encoding other than gzip or deflate has no text.
    """
    named = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        joined, at = [], 0
        while (size := _CHUNK.match(payload, at)) and (n := int(size[1], 16)):
            joined.append(payload[size.end():size.end() + n])
            at = size.end() + n + 2
        payload = b"".join(joined) or payload
    for encoding in content_encodings(headers):
        if encoding not in _DEFLATED:
            return ""
        payload = inflated(payload)
    declared = _CHARSET.search(named.get("content-type", "").encode()) or _CHARSET.search(payload[:2048])
    try:
        return payload.decode(declared[1].decode() if declared else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def serialised(headers: Iterable[tuple[str, str]], block: bytes) -> bytes:
    """A whole WARC record, ready to be written after others."""
    lines = "".join(f"{name}: {' '.join(str(value).split())}\r\n" for name, value in headers)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(record: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Headers and block of one whole WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    pairs = [line.partition(": ") for line in head.decode().split("\r\n")[1:]]
    headers = [(name, value) for name, _, value in pairs]
    return headers, rest[:int(dict(headers)["Content-Length"])]


def derived_records(record_id: str, uri: str, date: str, block: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    status, headers, payload = http_message(block)
    page = decoded(headers, payload)
    names = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id}')}>" for kind in ("metadata", "conversion")}
    fields = [("source-block-digest", digest(block)), ("source-payload-digest", digest(payload)), ("http-status", status),
              *((f"http-header-{name.lower()}", value) for name, value in headers),
              *(("unknown-content-encoding", name) for name in content_encodings(headers) if name not in _DEFLATED),
              ("conversion-record-id", names["conversion"]), *(("outlink", link) for link in links(page, uri))]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{n}: {' '.join(v.split())}\r\n" for n, v in fields)),
              "conversion": ("text/plain; charset=utf-8", plain_text(page))}
    rows = []
    for kind, (content_type, text) in blocks.items():
        data = text.encode("utf-8", "replace")
        head = [("WARC-Type", kind), ("WARC-Record-ID", names[kind]), ("WARC-Refers-To", record_id), ("WARC-Target-URI", uri),
                ("WARC-Date", date), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", len(data))]
        rows.append((kind, names[kind], record_id, uri, digest(data), digest(payload), data.decode(), serialised(head, data)))
    return rows


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """Two records for each response: ``metadata`` and ``conversion``.

    ``responses`` has ``record_id, target_uri, date`` (strings) and ``block`` (the HTTP response as
    archived, binary), and a whole-number column ``key`` that is carried along. Returns ``key,
    warc_type, record_id, refers_to, target_uri, block_digest, source_payload_digest, text`` (the
    record's block) and ``record`` (the whole WARC record). Nulls count as empty; a response without
    text still gives both records, and repeated responses give repeated records with the same ids.
    """
    names = ["warc_type", "record_id", "refers_to", "target_uri", "block_digest", "source_payload_digest", "text", "record"]

    def derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, blocks in text_chunks(batches, "block"):
            about = zip(*(part.column(c).to_pylist() for c in (key, "record_id", "target_uri", "date")), strict=True)
            rows = [(k, *row) for (k, name, uri, date), block in zip(about, blocks, strict=True)
                    for row in derived_records(name or "", uri or "", date or "", block)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.string()] * 7, pa.binary()), strict=True)],
                names=[key, *names])

    with small_batches(responses.sparkSession):
        return responses.select(key, "record_id", "target_uri", "date", "block").mapInArrow(
            derive, f"{key} long, " + ", ".join(f"{n} string" for n in names[:-1]) + ", record binary")
