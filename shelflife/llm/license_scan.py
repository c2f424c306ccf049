"""Licences named in texts, found by phrases and by ordered signature rules.

Words are compared without case and punctuation. Base phrases are looked up as they
stand. Signature rules are regular expressions, each tried only on texts that hold
all of its keywords; where detections overlap, the rule of higher priority wins and
what lies inside an accepted detection is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from shelflife.llm.storage import small_batches, text_chunks

#: Phrases that name a licence, with its label.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label of each licence: its names as a regular expression over lower-case words, and words of which each name has one.
LICENCES = {
    "agpl-3": ("(?:gnu )?(?:agpl|affero general public license)(?: ?v| version)? ?3(?: 0)?", "agpl agpl3 agplv3 affero"),
    "apache-1": ("apache(?: software)?(?: license)? (?:v|version )?1(?: [01])?", "apache"),
    "apache-2": ("apache(?: software)?(?: license)? ?(?:v|version )?2(?: 0)?", "apache"),
    "artistic-2": ("artistic(?: license)? (?:version )?2(?: 0)?", "artistic"),
    "bsd": ("bsd(?: style)?", "bsd"),
    "bsd-2-clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "bsd"),
    "bsd-3-clause": ("(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)", "bsd"),
    "bsl-1": ("(?:boost software|bsl)(?: license)? (?:version )?1(?: 0)?", "boost bsl"),
    "cc-by": ("(?:cc by|creative commons attribution)(?: [1-4] [05])?", "cc creative"),
    "cc-by-nc": ("(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?", "cc creative"),
    "cc-by-nc-nd": ("(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?", "cc creative"),
    "cc-by-nc-sa": ("(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?", "cc creative"),
    "cc-by-nd": ("(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?", "cc creative"),
    "cc-by-sa": ("(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?", "cc creative"),
    "cc0": ("(?:cc0|creative commons zero)(?: 1 0)?", "cc0 creative"),
    "cddl-1": ("(?:cddl|common development and distribution license)(?: version)? 1(?: [01])?", "cddl distribution"),
    "ecl-2": ("educational community license(?: version)? 2(?: 0)?", "educational"),
    "epl-1": ("(?:epl|eclipse public license)(?: v| version)? ?1(?: 0)?", "epl eclipse"),
    "epl-2": ("(?:epl|eclipse public license)(?: v| version)? ?2(?: 0)?", "epl eclipse"),
    "eupl": ("(?:eupl|european union public licen[cs]e)(?: v?1 [0-2])?", "eupl european"),
    "gfdl": ("(?:gfdl|gnu free documentation license)(?: 1 [1-3])?", "gfdl gnu"),
    "gpl": ("(?:gnu )?(?:gpl|general public license)", "gpl general"),
    "gpl-2": ("(?:gnu )?(?:gpl|general public license)(?: ?v| version)? ?2(?: 0)?", "gpl gpl2 gplv2 general"),
    "gpl-3": ("(?:gnu )?(?:gpl|general public license)(?: ?v| version)? ?3(?: 0)?", "gpl gpl3 gplv3 general"),
    "isc": ("isc(?: license)?", "isc"),
    "lgpl-2": ("(?:gnu )?(?:lgpl|(?:lesser|library) general public license)(?: ?v| version)? ?2(?: [01])?", "lgpl lgpl2 lgplv2 lesser library"),
    "lgpl-3": ("(?:gnu )?(?:lgpl|lesser general public license)(?: ?v| version)? ?3(?: 0)?", "lgpl lgpl3 lgplv3 lesser"),
    "mit": ("(?:mit|expat)(?: x11)?(?: license)?", "mit expat"),
    "mpl-1": ("(?:mpl|mozilla public license)(?: version)? 1(?: [01])?", "mpl mozilla"),
    "mpl-2": ("(?:mpl|mozilla public license)(?: version)? 2(?: 0)?", "mpl mozilla"),
    "ms-pl": ("(?:ms pl|microsoft public license)", "ms microsoft"),
    "odbl": ("(?:odbl|open database license)", "odbl database"),
    "ofl-1": ("(?:sil )?(?:ofl|open font license)(?: 1 1)?", "ofl font"),
    "openssl": ("openssl(?: license)?", "openssl"),
    "postgresql": ("postgresql license", "postgresql"),
    "psf": ("(?:psf|python software foundation)(?: license)?(?: version)?(?: 2)?", "psf python"),
    "unlicense": ("(?:the )?unlicense", "unlicense"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "zlib": ("zlib(?: libpng)?(?: license)?", "zlib"),
    "zpl-2": ("(?:zpl|zope public license)(?: version)? 2(?: [01])?", "zpl zope"),
}

#: How texts refer to a licence: the wording around its name, words of which one must occur, and how sure it is.
WORDINGS = (
    ("spdx license identifier {}", "spdx", 1.0),
    ("(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?{}",
     "licensed released distributed available published provided", 0.95),
    ("(?:subject to|governed by) (?:the )?(?:terms of (?:the )?)?{}", "subject governed", 0.9),
    ("under (?:the |an |a )?{} licen[cs]e", "license licence", 0.9),
    ("licen[cs]e (?:is )?(?:the )?{}", "license licence", 0.8),
    ("{} licen[cs]e[ds]?", "license licence licensed licenced licenses licences", 0.7),
    ("{}(?= (?:or|and) (?:the )?[^ ]+(?: [^ ]+){{0,3}} licen[cs]es )", "licenses licences", 0.7),
    ("{} see (?:the )?licen[cs]e file", "license licence", 0.7),
)

_GRANT = "free software you can redistribute it and or modify it under the terms of the gnu {}general public license as published by the free software foundation(?: either)? version {}"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"

#: Wording of the licences themselves, which often stands without their names, and words that it cannot lack.
TEXTS = (
    ("bsd-3-clause", _BSD + " .{0,1500}?may be used to endorse or promote products derived from this software", "redistribution", "endorse"),
    ("bsd-2-clause", _BSD, "redistribution", "binary"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     "permission", "associated"),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying "
              "documentation covered by this license", "permission", "accompanying"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted",
     "permission", "fee"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without "
                   "a written agreement is hereby granted", "permission", "agreement"),
    ("zlib", "the origin of this software must not be misrepresented", "misrepresented", "origin"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered", "domain"),
    ("agpl-3", _GRANT.format("affero ", 3), "redistribute", "affero"),
    ("lgpl-2", _GRANT.format("(?:lesser|library) ", 2), "redistribute", "lesser library"),
    ("lgpl-3", _GRANT.format("lesser ", 3), "redistribute", "lesser"),
    ("gpl-2", _GRANT.format("", 2), "redistribute", "gnu"),
    ("gpl-3", _GRANT.format("", 3), "redistribute", "gnu"),
)

#: Short names that say enough without any wording, if a version follows.
VERSIONED = tuple((f"cc-{terms.replace(' ', '-')}", f"cc {terms} [1-4] [05]", "cc", "by")
                  for terms in ("by", "by nc", "by nc nd", "by nc sa", "by nd", "by sa")) + (("cc0", "cc0 1 0", "cc0", "cc0"),)


@dataclass(frozen=True)
class Signature:
    """A rule that names a licence, with its place in the order of rules."""

    rank: int
    label: str
    pattern: re.Pattern
    keywords: tuple[frozenset[bytes], ...]
    confidence: float


@lru_cache(maxsize=1)
def signatures() -> tuple[Signature, ...]:
    """The texts of licences and versioned names, then every wording with every licence, the surer wordings first."""
    found = [Signature(rank, label, re.compile(rf"(?<= ){text}(?= )".encode()), tuple(frozenset(w.encode().split()) for w in words), 1.0)
             for rank, (label, text, *words) in enumerate(TEXTS + VERSIONED)]
    for wording, words, confidence in WORDINGS:
        for label, (name, names) in LICENCES.items():
            found.append(Signature(len(found), label, re.compile(rf"(?<= ){wording.format(name)}(?= )".encode()),
                                   (frozenset(words.encode().split()), frozenset(names.encode().split())), confidence))
    return tuple(found)


_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


@lru_cache(maxsize=1)
def _keywords() -> tuple[frozenset[bytes], frozenset[bytes]]:
    """Words of which every signature needs one, and all words that decide whether something can fit."""
    wordings = frozenset().union(*(s.keywords[0] for s in signatures()))
    return wordings, wordings.union(*(s.keywords[1] for s in signatures()), *(p.encode().split() for p in BASE_PHRASES))


def detect(text: bytes, present: set[bytes]) -> list[tuple[int, int, Signature]]:
    """Accepted detections in ``text`` (single-spaced words, a space at both ends), as byte spans.

    The surest wordings are taken first, and among them the longest detections, since
    `cc by nc sa` says more than `cc by nc`. One that overlaps an accepted detection is dropped.
    """
    hits = [(-s.confidence, m.start() - m.end(), s.rank, m.start(), m.end(), s)
            for s in signatures() if all(not k.isdisjoint(present) for k in s.keywords)
            for m in s.pattern.finditer(text)]
    accepted: list[tuple[int, int, Signature]] = []
    for *_, start, end, rule in sorted(hits, key=lambda h: h[:4]):
        if all(end <= a or start >= b for a, b, _ in accepted):
            accepted.append((start, end, rule))
    return accepted


def scan(text: bytes, phrases: dict[bytes, str]) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = text.translate(_TO_WORDS).split()
    wordings, known = _keywords()
    present = known.intersection(words)
    phrases = {p: label for p, label in phrases.items() if present.issuperset(p.split())}
    if not phrases and present.isdisjoint(wordings):
        return len(words), 0, None, None, "", "", 0.0
    line = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in phrases.items():
        at = line.find(phrase)
        while at >= 0:
            places.append(at)
            base.add(label)
            at = line.find(phrase, at + 1)
    found = detect(line, present)
    starts = [line.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None, None]
    labels = base | {rule.label for _, _, rule in found}
    score = 1.0 if base else max((rule.confidence for _, _, rule in found), default=0.0)
    return len(words), len(places), *starts, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licences(docs: DataFrame) -> DataFrame:
    """Scan the whole text of every document (``doc_id, text``; a null text counts as empty).

    Returns ``doc_id, n_words``, ``n_base`` (places where a base phrase stands), ``first_word``
    and ``last_word`` (word numbers of the first and last such place, null without one),
    ``base_labels`` and ``labels`` (sorted, joined by commas; the latter also from signature
    rules) and ``score``: 1 for a base phrase, else the confidence of the surest rule.
    """
    phrases = {b" " + p.encode() + b" ": label for p, label in BASE_PHRASES.items()}
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "text"):
            columns = zip(*(scan(t, phrases) for t in texts), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["doc_id", *names])

    with small_batches(docs.sparkSession):
        return docs.select("doc_id", "text").mapInArrow(
            run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                 "base_labels string, labels string, score double")
