"""Collocations, license notices and token alignments against plain Python.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import alignment, licenses, phrases
from quarry.llm.bpe import byte_characters

DOCS = "doc_id long, text string, lang string"
ODD = [None, "", " \n\t ", ".;!", "A a\x0ba A", "日本語。 ñandú É é 🎉", "x" * 70_000, "same text", "same text", "same text"]


def with_clashes(df):
    """The same rows with extra columns named like the working columns of the operators."""
    for name in ("w1", "n", "phrase", "words", "id", "text_key", "chunk", "part", "places", "group", "copies"):
        df = df.withColumn(name, F.lit("clash"))
    return df


def plain_collocations(rows, min_count, top, size=3):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, size + 1):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if not any(inside(q) and 100 * b >= 50 * a for q, b in candidates.items()):
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize("size,top", [(3, 2000), (4, 7)])
def test_collocations_equal_plain_counting(spark, size, top):
    rng = random.Random(1)
    text = lambda: "".join(rng.choice(["a", "B", "c", "of the", "new york city", "é", "É", "d e"]) + rng.choice([" ", "  ", " ", "\t", ". ", "\n"]) for _ in range(30))
    rows = [(text(), rng.choice(["en", "en", "en", "de", None])) for _ in range(60)] + [(t, "en") for t in ODD]
    docs = with_clashes(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], DOCS))
    got = phrases.collocations(docs, max_words=size, min_count=4, top=top).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_collocations(rows, 4, top, size)


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 3_000_000_019
    row = spark.sql(f"SELECT cast({n} as decimal(19,0)) AS a, cast({n + 1} as decimal(19,0)) AS l").selectExpr("(a * a * 1000000BD) div (l * l)").first()
    assert row[0] == 1_000_000 * n * n // (n + 1) ** 2


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_notices_are_found_with_errors_and_phrases_without(spark):
    texts = [
        "Mit-License, MIT license. The mit  licenses", "see the GNU General\nPublic License!", "Releazed under the MIT Licnse.", "LICENSED under the apache licence, version 2.0",
        "released under the river stone", "Licensed under CC BY-NC 4.0.", "a permit license", *ODD,
    ]
    found = licenses.find_notices(with_clashes(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)))
    got = {r.doc_id: r for r in found.collect()}
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    for i, text in enumerate(texts):
        words = split(text)
        assert got[i].n_words == len(words)
        exact = {(k, label) for k in range(len(words)) for phrase, label in licenses.PHRASES.items() if words[k : k + len(phrase.split())] == phrase.split()}
        assert {(p.first_word, p.label) for p in got[i].places if p.is_phrase} == exact
        near = {
            (label, edits(" ".join(words[a:b]), notice))
            for notice, label in licenses.NOTICES.items() if len(text or "") < 1000
            for a in range(len(words)) for b in range(a + 1, len(words) + 1)
            if edits(" ".join(words[a:b]), notice) <= len(notice) // licenses.CHARACTERS_PER_ERROR
        }
        fuzzy = [p for p in got[i].places if not p.is_phrase]
        assert {p.label for p in fuzzy} == {label for label, _ in near}
        for p in fuzzy:
            assert p.wording == " ".join(words[p.first_word : p.first_word + p.n_words]) and p.errors == min(e for label, e in near if label == p.label)
    assert [p.errors for p in got[3].places] == [1] and got[4].places == got[6].places == []


def test_notices_in_very_long_texts_keep_their_place(monkeypatch):
    known = [licenses.Notice(*w) for w in licenses.NOTICES.items()]
    text = b"some words here, " * 200_000 + b"Released under the MIT License."
    n_words, places = licenses.scan(text, {b"mit license": "mit"}, known)
    assert n_words == 600_005 and [(p["first_word"], p["is_phrase"]) for p in places] == [(600_000, False), (600_003, True)]


FOLDER = os.environ.get("TOKENIZER_DIR", "")
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.json")
FILES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=FILES[1])
    left.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    rows, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()) for i in (right.encode(text) if text else [])]
        if any(b"".join(t for _, t in side) != b" " + (text or "").encode() for side in (a, b)):
            a, b = [], []
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        counts.update(set(links))
        shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = [[[str(i) for i, _, e in side if start < e <= end] for side in spans] for start, end in zip([0, *shared], shared, strict=False)]
        rows.append((len(a), len(b), len(groups), links, ";".join("|".join(map(",".join, g)) for g in groups)))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(a, b, g, len(k), sum(counts[x] == best[x[0]] for x in k), sum(counts[x] for x in k), shown) for a, b, g, k, shown in rows]


@pytest.mark.skipif(not os.path.exists(FILES[0]), reason="no vocabulary files")
@pytest.mark.parametrize("chunk_bytes", [4 << 20, 300])
def test_alignments_equal_plain_overlaps(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(2)
    words = "river stone quiet Mississippi 12345 don't über naïve 日本 \n\n \t <|endoftext|> </s> <0x41> ▁ 🎉 é".split(" ")
    texts = [" ".join(rng.choices(words, k=20)) for _ in range(40)] + [" ".join(rng.choices(words[:8], k=25)) for _ in range(20)] + [t for t in ODD if t is None or len(t) < 1000] + ["a  b\x00 ", " lead", "ab" * 700]
    docs = with_clashes(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS))
    got = {r[0]: tuple(r)[1:] for r in alignment.align_texts(docs, *FILES).collect()}
    expect = plain_alignment(texts)
    assert [got[i] for i in range(len(texts))] == expect and len(got) == len(texts)
    assert any(not row[0] for row in expect[:40]) and any(row[0] for row in expect[:40])


@pytest.mark.skipif(not os.path.exists(FILES[0]), reason="no vocabulary files")
def test_document_queries_digest_what_the_operators_find(spark, tmp_path):
    rows = [(i, t, "en") for i, t in enumerate(["Released under the MIT License, mit license", "one two", "one two", None, ""])]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    expect = plain_alignment([t for _, t, _ in rows])
    got = {r.doc_id: r for r in alignment.document_alignments(spark, str(tmp_path)).collect()}
    for i, row in enumerate(expect):
        assert tuple(got[i])[1:7] == row[:6]
        assert got[i].groups_sha256 == (hashlib.sha256(row[6].encode()).hexdigest() if row[0] else "")
    found = {r.doc_id: tuple(r)[1:8] for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert found[0] == (7, 2, 3, 5, "mit", "mit", 1.0) and found[1] == (2, 0, None, None, "", "", 0.0) and found[3] == (0, 0, None, None, "", "", 0.0)
    assert phrases.document_collocations(spark, str(tmp_path)).count() == 0


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert phrases.collocations(docs).count() == licenses.find_notices(docs).count() == 0
    if os.path.exists(FILES[0]):
        assert alignment.align_texts(docs, *FILES).count() == 0
