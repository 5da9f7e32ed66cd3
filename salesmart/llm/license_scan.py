"""Licence notices in documents, exact and with small errors.

A text is read as words: ASCII letters in lower case, digits and everything
beyond ASCII; all else separates. Exact phrases are counted at every place.
Longer notices may differ by a few letters: a notice that allows ``k`` edits
is cut into ``k + 1`` parts, of which one must stand in the text unchanged, so
searching the parts finds every candidate; a bounded-error match then checks
the text around it and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import pieces

#: Exact phrases and the licence that each names.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices that may be misspelt, their licence and how many letters may be wrong, missing or added.
#: Words in brackets tell a licence from its relatives, so they must stand as they are.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", 6),
    ("released under the [mit] license", "mit", 2),
    ("licensed under the apache license version [1]", "apache-1", 3),
    ("licensed under the apache license version [2]", "apache-2", 3),
    ("licensed under the gnu general public license", "gpl", 4),
    ("gnu [lesser] general public license", "lgpl", 3),
    ("gnu [affero] general public license", "agpl", 3),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("permission to use copy modify and or distribute this software for any purpose", "isc", 6),
    ("mozilla public license", "mpl", 2),
    ("eclipse public license", "epl", 2),
    ("this is free and unencumbered software released into the public domain", "unlicense", 5),
    ("licensed under [cc] [by]", "cc-by", 1),
    ("licensed under [cc] [by] [sa]", "cc-by-sa", 1),
    ("licensed under [cc] [by] [nd]", "cc-by-nd", 1),
    ("licensed under [cc] [by] [nc]", "cc-by-nc", 1),
    ("all rights reserved", "all-rights-reserved", 1),
]

_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, notices array<struct<label: string, first_word: long, last_word: long, edits: int>>")


class Notice(NamedTuple):
    label: str
    length: int
    edits: int
    parts: list[tuple[int, bytes]]
    match: regex.Pattern


def with_errors(phrase: str, edits: int) -> regex.Pattern:
    """Whole words like ``phrase`` with the fewest errors; those in brackets without any."""
    stretches = [s.strip().encode() for s in regex.split(r"(\[\w+\])", phrase) if s.strip()]
    exact = lambda s: s[1:-1] if s.startswith(b"[") else b"(?:%s){e<=%d}" % (regex.escape(s, literal_spaces=True), edits)
    return regex.compile(b"(?b)(?<= )" + b" ".join(map(exact, stretches)) + b"(?= )")


def compiled(notices: list[tuple[str, str, int]]) -> list[Notice]:
    out = []
    for phrase, label, edits in notices:
        text = phrase.replace("[", "").replace("]", "").encode()
        cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
        parts = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
        out.append(Notice(label, len(text), edits, parts, with_errors(phrase, edits)))
    return out


def exact_places(text: bytes, phrase: bytes) -> Iterator[int]:
    """Starts of the phrase's words in a text of words that has a space at either end; places may overlap."""
    at = text.find(phrase)
    while at >= 0:
        yield at + 1
        at = text.find(phrase, at + 1)


def fuzzy_spans(text: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, edits) of the places where the notice stands with few enough errors, none overlapping."""
    windows = []
    reach = notice.length + 2 * notice.edits
    for offset, part in notice.parts:
        at = text.find(part)
        while at >= 0:
            windows.append((max(0, at - offset - notice.edits), at - offset + reach))
            at = text.find(part, at + 1)
    found: list[tuple[int, int, int]] = []
    for start, end in sorted(set(windows)):
        start = max(start, found[-1][1] if found else 0)
        m = notice.match.search(text, start, end) if end - start >= notice.length - notice.edits else None
        if m and sum(m.fuzzy_counts) <= notice.edits:
            found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
    return found


def outermost(spans: list[tuple[Notice, tuple[int, int, int]]]) -> list[tuple[Notice, tuple[int, int, int]]]:
    """Without the notices that are part of a longer one, such as "CC BY" in "CC BY-ND"."""
    out, last = [], (0, 0)
    for notice, span in sorted(spans, key=lambda s: (s[1][0], -s[1][1])):
        if span[1] > last[1] or span[:2] == last:
            out.append((notice, span))
            last = span[:2]
    return out


def scan_text(text: bytes, phrases: list[tuple[bytes, str]], notices: list[Notice]) -> tuple:
    words = text.translate(_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    word_at = lambda at: int(np.searchsorted(blanks, at)) - 1
    places = [(at, label) for phrase, label in phrases if phrase in line for at in exact_places(line, phrase)]
    spans = outermost([(n, s) for n in notices for s in fuzzy_spans(line, n)])
    base = {label for _, label in places}
    return (
        len(words), len(places),
        word_at(min(places)[0]) if places else None, word_at(max(places)[0]) if places else None,
        ",".join(sorted(base)), ",".join(sorted(base | {n.label for n, _ in spans})),
        1.0 if places else max((1 - s[2] / n.length for n, s in spans), default=0.0),
        [{"label": n.label, "first_word": word_at(s[0] + (line[s[0]] == 32)), "last_word": word_at(s[1] - (line[s[1] - 1] == 32)), "edits": s[2]}
         for n, s in spans],
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, int]] = NOTICES) -> DataFrame:
    """One row for each document (doc_id, text) with its licence labels and where they come from.

    ``n_base`` counts the places of exact phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word that one starts at.
    ``labels`` adds those of the notices found with errors, whose word spans
    are in ``notices``, by place. ``score`` is 1 with an exact phrase, else the best
    notice's share of right letters, else 0. A null text counts as empty: no
    words, empty labels, score 0. Repeated rows each give a row; columns
    besides doc_id and text are not read. Time and memory grow in proportion to
    a text's length.
    """
    exact = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]

    def scan(batches):
        fuzzy = compiled(notices)
        schema = None
        for batch in pieces(batches, "text"):
            rows = [scan_text(t or b"", exact, fuzzy) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            schema = schema or pa.schema(
                [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                 ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                 ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())])))])
            columns = [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SCHEMA)
