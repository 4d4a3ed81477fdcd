"""Training-data operators against brute force, exact round trips and planted cases.

All texts here are made up for the tests.
"""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import bpe, language, lm_score, mixing, neighbours, quality, reputation, sharding, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone quiet window letter garden morning copper signal market winter yellow".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and clashing column names."""
    rng = random.Random(1)
    rows = [(i, prose(rng, 40 + i % 30), ("en", "de")[i % 2], f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, None, None, None, None), (101, "", "en", "s1", 0), (102, " \n\t ", "en", None, 3), (103, "x" * 70_000, "en", "s2", 1)]
    rows += [rows[5], rows[5], (None, rows[6][1], None, "s0", 2), (None, None, None, None, None), (104, "日本語 ñandú 🎉", "es", "s1", 9)]
    df = spark.createDataFrame(rows, DOCS)
    for name in ("row_no", "size", "id", "doc", "copies", "key", "print", "measures", "shard"):
        df = df.withColumn(name, F.lit("clash"))
    return df


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), None, rng.choice(["a", "a", "a", "b", None]), 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS).select("doc_id", "source", F.size(F.split("text", " ")).cast("long").alias("size"))
    plan = lambda d: {r.doc_id: r for r in mixing.mix(d, F.col("size")).select("doc.doc_id", "doc.source", "size", "target", "copies").collect()}
    first, again = plan(docs), plan(docs.repartition(7))
    assert {k: r.copies for k, r in first.items()} == {k: r.copies for k, r in again.items()}
    for source in ("a", "b", None):
        mine = [r for r in first.values() if r.source == source]
        assert abs(sum(r.copies * r.size for r in mine) - mine[0].target) <= 150
        assert max(r.copies for r in mine) <= 3


def test_source_targets_share_what_small_sources_cannot_give():
    assert mixing.source_targets({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 1}) == {"a": 30, "b": 90, "c": 90}
    assert mixing.source_targets({"a": 0}, {"a": 1}) == {"a": 0}


def test_mix_keeps_sources_whose_rate_is_a_rounding_error_above_one(spark):
    sizes = next(s for s in ({"a": a, "b": b, "c": 31} for a in range(1, 99) for b in range(1, 99)) if mixing.source_targets(s, {k: n / sum(s.values()) for k, n in s.items()})["a"] / s["a"] == 1.0000000000000002)
    docs = spark.createDataFrame([(f"{k}{i}", k, 1) for k, n in sizes.items() for i in range(n)], "doc_id string, source string, size long")
    weights = {k: n / sum(sizes.values()) for k, n in sizes.items()}
    got = mixing.mix(docs, F.col("size"), weights=weights).select("doc.source", "copies").collect()
    assert Counter(r.source for r in got) == sizes and {r.copies for r in got} == {1}


def test_flight_keeps_totals_and_probabilities():
    rng = np.random.default_rng(5)
    p, x = rng.random(400), rng.integers(0, 90, 400)
    out = mixing.flight(p, x, rng)
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert abs(out.sum() - p.sum()) < 1e-6 and abs((out * x).sum() - (p * x).sum()) < 1e-4
    drawn = np.mean([mixing.flight(p[:20], x[:20], rng, land=True) for _ in range(4000)], axis=0)
    assert np.abs(drawn - p[:20]).max() < 0.05


def ppm_log10(history: Counter, context: tuple, symbol: int, order: int) -> float:
    """Plain recursion over the contexts of one symbol."""
    gone, total = set(), 0.0
    for k in range(order, -1, -1):
        tail = context[len(context) - k :]
        seen = {s: n for (c, s), n in history[k].items() if c == tail and s not in gone}
        if symbol in seen:
            return total + np.log10((seen[symbol] - 0.5) / sum(seen.values()))
        if seen:
            total += np.log10(len(seen) / 2 / sum(seen.values()))
        gone |= seen.keys()
    return total - np.log10(257 - len(gone))


def test_scores_equal_plain_ppm_and_unigrams(spark):
    rng, order = random.Random(3), lm_score.ORDER
    texts = [prose(rng, 12) for _ in range(14)] + ["Über ñ", "", None, "zq!"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in lm_score.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    coded = [[256] * order + list((t or "").encode().lower()) + [256] for t in texts]
    history, tokens = [Counter() for _ in range(order + 1)], Counter()
    for i, s in enumerate(coded):
        if i % 3:
            tokens.update([*(texts[i] or "").encode().lower().split(), None])
            for at in range(order, len(s)):
                for k in range(order + 1):
                    history[k][tuple(s[at - k : at]), s[at]] += 1
    n, v = sum(tokens.values()), len(tokens)
    assert len(got) == len(texts)
    for i, s in enumerate(coded):
        mine = [*(texts[i] or "").encode().lower().split(), None]
        assert got[i].n_tokens == len(mine) and got[i].train_tokens == n
        assert got[i].n_known == sum(t in tokens for t in mine)
        assert got[i].base_score == pytest.approx(sum(np.log10((tokens[t] + 1) / (n + v + 1)) for t in mine))
        assert got[i].score == pytest.approx(sum(ppm_log10(history, tuple(s[:at]), s[at], order) for at in range(order, len(s))))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups_by_pairs(prints, bits=4):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_chains_reject_far_pairs_and_no_near_one():
    rng = random.Random(12)
    near = [sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(5000)]
    assert simhash.chain_holds(np.array(near, np.uint64), 4).all()
    spread, bunched = 0x0003_0003_0003_0003, 0x0001_0001_0001_FFFF
    assert simhash.chain_holds(np.array([spread, bunched], np.uint64), 4).tolist() == [False, True]
    far = np.array([rng.getrandbits(64) for _ in range(5000)], np.uint64)
    assert simhash.chain_holds(far, 4).mean() < 0.01
    assert simhash.near(np.array([*near, bunched], np.uint64), np.uint64(0), 4).tolist() == [True] * 5000 + [False]


@pytest.mark.parametrize("bucket", [20_000, 8])
def test_near_links_join_what_all_pairs_join(spark, bucket):
    rng, prints = random.Random(4), set()
    for _ in range(30):
        at = rng.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            for _ in range(rng.randint(1, 5)):
                at ^= 1 << rng.randrange(64)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"), bucket=bucket)
    got = {r.node: r.root for r in simhash.components(links).collect()}
    expect = groups_by_pairs({p & (1 << 64) - 1 for p in signed})
    partition = lambda of: {frozenset(p for p in signed if of(p) == r) for r in map(of, signed)}
    assert partition(lambda p: got.get(p, p)) == partition(lambda p: expect[p & (1 << 64) - 1])


def test_a_crowded_key_stays_crowded_over_all_its_batches():
    rows = [(0, 7, i) for i in range(45)] + [(0, 8, 1 << 20), (0, 8, 1 << 21), (0, 8, 1 << 22)]
    batches = [
        pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at : at + 10], strict=True), (pa.int8(), pa.int64(), pa.int64()), strict=True)], names=["side", "key", "print"])
        for at in range(0, len(rows), 10)
    ]
    got = [r for b in simhash._linker(2, 4, 12)(iter(batches)) for r in b.to_pylist()]
    assert sorted((r["key"], r["a"]) for r in got if r["crowded"]) == [(7, i) for i in range(45)]
    assert {r["a"] for r in got if not r["crowded"]} | {r["b"] for r in got if not r["crowded"]} == {1 << 20, 1 << 21, 1 << 22}


def test_fingerprints_and_survivors(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    for r in rows:
        assert simhash.fingerprint((r.text or "").encode()) & (1 << 64) - 1 == plain_fingerprint(r.text)
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    groups = groups_by_pairs({plain_fingerprint(r.text) for r in rows})
    kept = [r.doc_id for r in kept.collect()]
    assert len(kept) == len(set(groups.values())) == len(set(kept)) and None not in kept


def test_language_and_texts_without_letters(spark):
    rng = random.Random(6)
    pools = {"en": "the with this that from", "de": "und nicht einer schon über", "fr": "les était pour avec très", "es": "los pero también está muy", "ja": "これは 日本 です 言葉 とても"}
    rows = [(i, " ".join(rng.choices(pools[lang].split(), k=30)), lang) for i, lang in enumerate(list(pools) * 24)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 -- !", "en"), (None, "the with", None)], "doc_id long, text string, lang string")
    model = language.fit_language(docs, F.col("doc_id") % 2 == 0)
    got = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())


VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_encoding_equals_the_tokenizers_library(spark, odd_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    more = ["<|endoftext|>Hi<|startoftext|> x", "it's they'LL 12345 \x1c x\x85y", "ΣΑΣ İ ﬁ Ⅷ ½", "a\u00a0\u00a0b \u0301c", "<|endoftext don''t!!", "e\u0301a" * 40]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(500 + i, t) for i, t in enumerate(more)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}
    for r in bpe.encode_texts(docs, VOCABULARY).where("doc_id is not null").collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == " ".join(map(str, ids)) and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("shard_rows,query_block", [(20_000, 5_000), (60, 7)])
def test_nearest_equal_brute_force(spark, shard_rows, query_block):
    rng = np.random.default_rng(8)
    x = np.floor(256 * rng.normal(size=(400, 6)).round(1)).astype(int)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None)]
    got = neighbours.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 10 == 0, 5, shard_rows, query_block).collect()
    expect = {(q, n + 1, i, int(x[q] @ x[i])) for q in range(0, 400, 10) for n, i in enumerate(sorted((i for i in range(400) if i != q), key=lambda i: (-int(x[q] @ x[i]), i))[:5])}
    assert {tuple(r) for r in got} == expect


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [0.5, None]), (2, [float("nan")]), (3, [float("inf")]), (4, None), (5, [-0.001, 1.0])]
    got = spark.createDataFrame(rows, "id long, v array<float>").select("id", neighbours.scaled_components(F.col("v")).alias("s")).collect()
    assert {r.id: r.s for r in got} == {1: None, 2: None, 3: None, 4: None, 5: [-1, 256]}


def test_url_rules_and_shrinkage(spark):
    urls = {
        "http://A.Org": ("a.org", "", None), "x://b.org/q?/r": ("b.org", "/q", "org/"), "http://w.example.org/en/17#x": ("w.example.org", "/en/17", "example.org/en/1"),
        "http://w.example.org/es/": ("w.example.org", "/es/", "example.org/es/"), "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "https://c.com/de/1": ("c.com", "/de/1", "com/de/"), "c.com/de/1": ("", "", None), None: ("", "", None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(100 + i, "http://bad.com/de/x") for i in range(300)] + [(500, "http://bad.com/x")], "page_id int, url string")
    got = {r.page_id: r for r in reputation.judge_urls(pages).select("page.page_id", "host", "path", "rule", "verdict").collect()}
    assert [tuple(got[i])[1:4] for i in range(len(urls))] == list(urls.values())
    assert got[5].verdict == got[500].verdict == "block" and got[1].verdict == "allow"


def test_host_without_rules_is_blocked_through_its_domain(spark):
    urls = [f"http://h{i}.bad.com/de/x" for i in range(20) for _ in range(20)] + [f"http://h{i}.fine.org/x" for i in range(20) for _ in range(20)]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://new.bad.com/x", "http://new.other.net/x"]], "url string")
    got = {r.host: (r.rule, r.verdict) for r in reputation.judge_urls(pages).where("host like 'new.%'").collect()}
    assert got == {"new.bad.com": (None, "block"), "new.other.net": (None, "allow")}


def test_reputation_shrinks_towards_domain_and_suffix(spark):
    rows = [(f"h{i}.a.net", i < 9) for i in range(10) for _ in range(50)] + [("new.a.net", None), ("new.b.net", None), ("one.a.net", False)]
    got = {r.host: r.mean for r in reputation.host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert got["h9.a.net"] < 0.1 < got["one.a.net"] < got["new.a.net"] and 0.8 < got["new.a.net"] < 0.95


def test_toxic_words_are_found_when_spelled_out(spark):
    rng = random.Random(9)
    insults = ["grumpwit", "slobhead", "nincowomp"]
    texts = [(i, ". ".join(prose(rng, 8) for _ in range(6)) + (f" you {rng.choice(insults)} {prose(rng, 4)}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(500)]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(900, None), (901, "")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in texts], "doc_id long, toxic int"), (4, 2))
    score = lambda text: model.score(text.encode())
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [i for i, _, _ in texts if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all((got[i] >= 0.3) == (i % 5 == 0) for i in held_out)
    for spelled in ("g.r.u.m.p.w.i.t", "g r u m p w i t", "grumpxwit", "SLOB-HEAD", "nincowo*mp"):
        assert score("quiet river " + spelled + " garden") >= 0.3
    assert got[900] == got[901] < 0.3 and score("quiet river garden " * 9000) < 0.3


def test_toxicity_tells_letters_of_other_scripts_apart():
    """Made-up insults, one Cyrillic, each in a single sentence of an otherwise clean text."""
    rng = random.Random(12)
    cyrillic = "река камень тихий окно письмо сад утро медь сигнал рынок зима".split()
    insults = {"en": "grumpwit", "ru": "дурындас"}
    sample = []
    for i in range(400):
        lang, toxic = ("en", "ru")[i % 2], i % 8 < 2
        sentences = [prose(rng, 8) if lang == "en" else " ".join(rng.choice(cyrillic) for _ in range(8)) for _ in range(6)]
        if toxic:
            sentences[i % 6] += " " + insults[lang]
        sample.append((". ".join(sentences).encode(), int(toxic)))
    model = toxicity.ToxicityModel(sample)
    for text in ("quiet river grumpwit garden", "quiet river grumpxwit garden", "тихий сад дурындас зима", "тихий сад дурыxндас зима", "ДУРЫНДАС"):
        assert model.score(text.encode()) >= 0.3
    for text in ("quiet river garden", "тихий сад зима", "камень рынок", "", "42"):
        assert model.score(text.encode()) < 0.3


def test_quality_counts_equal_plain_python(spark, odd_docs):
    rng = random.Random(10)
    again = "one two three four five six seven"
    texts = [f"{again} {prose(rng, 9)}\n{again}\n\n{again}\nx #| &", "a a a a a a a", "a b c d", "\r\n \n q\nq\nq", prose(rng, 300) + " " + again + " | " + again]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(700 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    for r in quality.measure(docs).select("doc.text", "measures").collect():
        text = r.text or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        m = r.measures
        assert (m.n_words, m.word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert (m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_clean_text_passes_in_languages_without_stop_words(spark):
    russian = "Утром старый рыбак вышел к реке, проверил сети и медленно поплыл домой через густой туман"
    greek = "Το πρωί ο γέρος ψαράς κατέβηκε στο ποτάμι, κοίταξε τα δίχτυα του και γύρισε αργά στο σπίτι"
    finnish = "Vanha kalastaja lähti aamulla joelle, tarkisti verkkonsa ja souti hitaasti kotiin sakean sumun läpi"
    english = "In the morning the old fisherman went to the river and looked at his nets before rowing home"
    junk = "buy cheap shoes boots sandals sneakers heels loafers slippers clogs wedges pumps"
    numbers = " ".join(str(n) for n in range(1000, 1030))
    kept = [(russian, "ru"), (russian, None), (russian, "en"), (greek, "el"), (finnish, "fi"), (english, "en"), (english, None)]
    gone = [(junk, "en"), (junk, "en-GB"), (junk, None), (numbers, None), (numbers, "de"), (" ".join(russian.split()[:5]), "ru")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(kept + gone)], "doc_id int, text string, lang string")
    assert {r.doc_id for r in quality.keep_clean(docs).collect()} == set(range(len(kept)))
    assert {r.text for r in quality.keep_clean(docs.select("text")).collect()} == {russian, greek, english}


def test_clean_text_passes_in_scripts_without_spaces(spark):
    chinese = "清晨，老渔夫来到河边，检查了渔网，然后在浓雾中慢慢划船回家。他的孙子在门口等着他。"
    japanese = "朝早く、年老いた漁師は川へ行き、網を調べてから、深い霧の中をゆっくりと家へ帰りました。"
    thai = "ตอนเช้าชาวประมงชราเดินไปที่แม่น้ำตรวจดูอวนแล้วค่อยๆพายเรือกลับบ้านท่ามกลางหมอกหนา"
    kept = [(chinese, "zh"), (japanese, "ja"), (thai, "th"), (chinese, None), (chinese, "en")]
    gone = [("短い文です。", "ja"), ("清晨河边\n" * 9, "zh"), ("清晨河边渔夫回家雾" * 3 + "####$$$$&&&&", "zh"), ("x" * 60, "zh"), (chinese[:12] + "x" * 40, "zh")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(kept + gone)], "doc_id int, text string, lang string")
    assert {r.doc_id for r in quality.keep_clean(docs).collect()} == set(range(len(kept)))
    assert all(r.measures.n_words < 10 for r in quality.measure(docs.where("doc_id < 5")).collect())


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(11)
    rows = [(i, 5 if i % 3 else rng.randint(1, 400), "same" if i % 3 else str(i)) for i in range(6000)] + [(None, 5, "same")] * 500
    docs = spark.createDataFrame(rows, "id long, size long, text string")
    out = sharding.shard_by_bytes(docs, sharding.group_key(F.col("text"), F.col("id")), F.col("size"), 8, part_bytes=20_000).select("row.*", "shard", "slot").collect()
    assert Counter((r.id, r.size) for r in out) == Counter((i, s) for i, s, _ in rows)
    sizes = Counter()
    for r in out:
        sizes[r.shard] += r.size
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 2 * 400 + 0.004 * sum(sizes.values()) / 8
    for shard in sizes:
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sum(r.shard == shard for r in out)))


def test_splitters_of_a_hundred_terabytes_settle_in_few_rounds(monkeypatch):
    total, rounds = 100 << 40, []

    class Counted:
        """Made-up even counts in place of a table."""

        def agg(self, *_):
            return self

        def first(self):
            return total >> 12, total

    def below(_, probes):
        rounds.append(len(probes))
        share = (probes.astype(np.float64) + 2.0**63) / 2.0**64
        return (share * (total >> 12)).astype(np.int64), (share * total).astype(np.int64)

    monkeypatch.setattr(sharding, "_below", below)
    parts = total // (256 << 20)
    targets = np.arange(1, parts) * (256 << 20)
    cuts, rows = sharding.find_splitters(Counted(), targets, np.full(parts - 1, 10 << 20))
    assert len(rounds) <= 5 and max(rounds) <= 2 * sharding.PROBES
    assert np.abs(np.diff(below(None, cuts)[1]) - (256 << 20)).max() <= 20 << 20 and (np.diff(rows) > 0).all()


def test_repeated_vectors_and_null_sizes(spark):
    rows = [(i, [i, 1]) for i in range(9)] + [(8, [8, 1]), (8, [8, 1]), (7, [7, 1])]
    got = neighbours.top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") == 8, 5).collect()
    assert sorted((r.rank, r.id) for r in got) == [(1, 7), (2, 6), (3, 5), (4, 4), (5, 3)]
    docs = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", 5)], "doc_id long, source string, size long")
    assert {r.doc_id: (r.size, r.copies > 0) for r in mixing.mix(docs, F.col("size")).select("doc.doc_id", "size", "copies").collect()} == {1: (0, False), 2: (0, False), 3: (5, True)}


def test_every_operator_takes_odd_and_empty_tables(spark, odd_docs):
    n = odd_docs.count()
    for docs, rows in ((odd_docs, n), (odd_docs.limit(0), 0)):
        assert lm_score.score_texts(docs, F.lit(True)).count() == rows
        assert language.predict_language(docs, language.fit_language(docs, F.lit(True))).count() == rows
        assert mixing.mix(docs, F.length("text").cast("long")).count() == rows
        assert quality.measure(docs).count() == rows
        assert sharding.shard_by_bytes(docs, F.xxhash64("text"), F.lit(1), 4).count() == rows
        assert simhash.one_of_each_group(docs).count() <= rows
        labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
        assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).columns == docs.columns
        assert quality.keep_clean(docs).columns == mixing.mixed_documents(docs.withColumn("n", F.lit(1))).drop("n").columns == docs.columns
        kept = {r.doc_id for r in quality.keep_clean(docs).select("doc_id").collect()}
        assert kept <= set(range(60)) | {None} and not kept & {100, 101, 102}
        assert neighbours.top_k(docs.select(F.col("doc_id").alias("id"), F.array(F.lit(1).cast("long")).alias("vector")), F.lit(True), 2).count() <= 2 * rows
        assert reputation.judge_urls(docs.select("doc_id", F.col("text").alias("url"))).count() == rows
