"""License notices in texts, found exactly or with a few errors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import as_bytes, read_table

#: License of each phrase that is looked for exactly.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: License of each notice that is looked for with errors, in lower case without punctuation.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Characters of a notice for each error that it may hold.
CHARACTERS_PER_ERROR = 16
BLOCK_BYTES = 1 << 20

#: Letters, digits and all beyond ASCII stay, A-Z are lower-cased, the rest separates words.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes) -> bytes:
    """The words of a text with one space before, between and after them."""
    text, parts, at = text.translate(PLAIN), [], 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        parts.append(b" ".join(text[at:end].split()))
        at = end
    return b" " + b"".join([p + b" " for p in parts if p])


class Notice:
    """One notice, its allowed errors, and the pieces of which one must survive them."""

    def __init__(self, wording: str, label: str):
        self.label, self.wording = label, wording.encode()
        self.errors = len(wording) // CHARACTERS_PER_ERROR
        cuts = [len(wording) * i // (self.errors + 1) for i in range(self.errors + 2)]
        self.seeds = [(a, self.wording[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.match = regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(self.wording, literal_spaces=True), self.errors)).search

    def find(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and errors of each place, from left to right for each seed."""
        for offset, seed in self.seeds:
            at = words.find(seed)
            while at >= 0:
                start = max(at - offset - self.errors - 1, 0)
                found = self.match(words, start, at - offset + len(self.wording) + self.errors + 1)
                if found:
                    yield found.start(), found.end(), sum(found.fuzzy_counts)
                at = words.find(seed, max(at + 1, found.end() if found else 0))


def scan(text: bytes, phrases: dict[bytes, str], notices: list[Notice]) -> tuple[int, list[dict]]:
    """Number of words, and every place of a phrase or notice in order of its start."""
    words = plain_words(text)
    places = set()
    for phrase, label in phrases.items():
        at = words.find(b" " + phrase + b" ")
        while at >= 0:
            places.add((at + 1, at + 1 + len(phrase), label, 0, True))
            at = words.find(b" " + phrase + b" ", at + 1)
    for notice in notices:
        places.update((start, end, notice.label, errors, False) for start, end, errors in notice.find(words))
    found, seen, spaces = [], 0, 0
    for start, end, label, errors, exact in sorted(places):
        spaces, seen = spaces + words.count(b" ", seen, start), start
        found.append(
            {"label": label, "first_word": spaces - 1, "n_words": words.count(b" ", start, end) + 1, "errors": errors, "is_phrase": exact, "wording": words[start:end].decode(errors="replace")}
        )
    return words.count(b" ") - 1, found


PLACES = "array<struct<label string, first_word long, n_words long, errors int, is_phrase boolean, wording string>>"


def find_notices(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Places of license phrases and notices in every whole text.

    Texts are compared as lower-case words without punctuation. ``phrases`` must
    stand word for word. A notice may differ in one character (byte) for every
    sixteen of its own: it is split into one piece more than it may have errors,
    so that one piece stands in the text unchanged; only around such pieces the
    whole notice is matched with errors.

    Returns the id, ``n_words`` and ``places``: label, first word (from 0), number
    of words, errors, whether a phrase or a notice matched, and the words found. A null
    or empty text has no words and no places. Each row is judged by itself, so
    repeated rows come back as often as they are given.
    """
    plain = {k.encode(): v for k, v in phrases.items()}
    wordings = list(notices.items())
    place = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int32()), ("is_phrase", pa.bool_()), ("wording", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Notice(*w) for w in wordings]
        for batch in batches:
            scanned = [scan(t, plain, known) for t in as_bytes(batch.column(1))]
            counts, places = pa.array([n for n, _ in scanned], pa.int64()), pa.array([p for _, p in scanned], pa.list_(place))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, places], names=["id", "n_words", "places"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_words long, places {PLACES}").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document, and how surely.

    ``score`` is 1 for an exact phrase or notice, less with each error, and 0 where nothing is found.
    """
    found = find_notices(read_table(spark, root, "documents"))
    exact = F.filter("places", lambda p: p["is_phrase"])
    starts = F.transform(exact, lambda p: p["first_word"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    sure = F.array_max(F.transform("places", lambda p: 1 - p["errors"] / F.length(p["wording"])))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"), F.coalesce(sure, F.lit(0.0)).alias("score"), "places",
    )
