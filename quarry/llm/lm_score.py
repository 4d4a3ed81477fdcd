"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts with escape method D and symbol
exclusion, learned from all training texts. Neither the trie nor the
vocabulary is ever held whole. Texts are dealt into chunks; each chunk lists the
distinct words and grams that its texts touch, in buckets by hash, and every
bucket answers with its counts or code lengths in the order of the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import in_fold, read_table
from quarry.session import materialize

ORDER = 5  # bytes of context
END = 256  # symbol before the first and after the last byte of a text
SYMBOLS = 257
BITS = 9
CHUNK_BYTES = 16 << 20
BLOCK_BYTES = 2 << 20


def grams(texts: list[bytes], order: int = ORDER) -> np.ndarray:
    """Each byte of the texts and each end with its context, packed nine bits a symbol."""
    gap = np.full(order, END, np.uint64)
    stream = np.concatenate([gap, *(part for t in texts for part in (np.frombuffer(t, np.uint8).astype(np.uint64), gap))])
    packed = stream[order:].copy()
    for back in range(1, order + 1):
        packed |= stream[order - back : -back] << np.uint64(BITS * back)
    coded = np.ones(len(packed), bool)
    ends = np.cumsum([len(t) + order for t in texts])
    for k in range(1, order):
        coded[ends - k] = False
    return packed[coded].view(np.int64)


def blocks(texts: list[bytes]) -> Iterator[slice]:
    """Runs of texts of about ``BLOCK_BYTES``, so that a long chunk needs little memory."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK_BYTES or at == len(texts) - 1:
            yield slice(start, at + 1)
            start, size = at + 1, 0


def tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Word numbers, the distinct words in order of appearance, and words per text."""
    words = pc.ascii_split_whitespace(texts)
    flat = words.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    owner = owner[real.to_numpy(zero_copy_only=False)]
    coded = flat.filter(real).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, np.bincount(owner, minlength=len(texts))


CHUNKS = "kind string, chunk long, at int, id string, text string, learn boolean, bucket int, words binary, word_n binary, grams binary, gram_n binary"
FIELDS = [("kind", pa.string()), ("chunk", pa.int64()), ("at", pa.int32()), ("id", pa.string()), ("text", pa.string()), ("learn", pa.bool_()), ("bucket", pa.int32()), ("words", pa.binary()), ("word_n", pa.binary()), ("grams", pa.binary()), ("gram_n", pa.binary())]


def word_buckets(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words by bucket, and where each bucket starts in it."""
    bucket = np.fromiter((crc32(w) % buckets for w in words), np.int64, len(words))
    return np.argsort(bucket, kind="stable"), np.searchsorted(np.sort(bucket), np.arange(buckets + 1))


def gram_bucket(gram: np.ndarray, buckets: int) -> np.ndarray:
    return ((gram.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % buckets


def gram_buckets(gram: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the grams by bucket, and where each bucket starts in it."""
    bucket = gram_bucket(gram, buckets)
    return np.argsort(bucket, kind="stable"), np.searchsorted(np.sort(bucket), np.arange(buckets + 1))


def distinct_grams(texts: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams of the texts and how often each occurs in texts of count one."""
    found = []
    for part in blocks(texts):
        for taught in (True, False):
            some = [t for t, c in zip(texts[part], counts[part], strict=True) if bool(c) == taught]
            if some:
                key, times = np.unique(grams(some), return_counts=True)
                found.append((key, times * taught))
    key, index = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return key, np.bincount(index, weights=np.concatenate([n for _, n in found])).astype(np.int64)


def _chunker(buckets: int):
    """Function that cuts texts into chunks and lists what each chunk's texts touch.

    A chunk gives its texts and, for every bucket, its distinct words and
    grams with their training counts, packed into one row.
    """

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, number = pa.schema(FIELDS), TaskContext.get().partitionId() << 32

        def rows(kind: str, count: int, **columns) -> pa.RecordBatch:
            given = {"kind": pa.repeat(kind, count), "chunk": pa.repeat(number, count)} | columns
            return pa.RecordBatch.from_arrays([given[n].cast(t) if n in given else pa.nulls(count, t) for n, t in FIELDS], schema=schema)

        def close(ids: pa.Array, texts: pa.Array, learn: pa.Array) -> Iterator[pa.RecordBatch]:
            yield rows("text", len(texts), at=pa.array(np.arange(len(texts))), id=ids, text=texts, learn=learn)
            counts = learn.to_numpy(zero_copy_only=False).astype(np.int64)
            index, words, lengths = tokens(texts)
            word_n = np.bincount(index, weights=np.repeat(counts, lengths), minlength=len(words)).astype(np.int64)
            words = words.cast(pa.binary()).to_pylist()
            order, cuts = word_buckets(words, buckets)
            word_lists = [b"\n".join([words[i] for i in order[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)]
            word_counts = [word_n[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
            gram, gram_n = distinct_grams(texts.cast(pa.binary()).to_pylist(), counts)
            order, cuts = gram_buckets(gram, buckets)
            packed = [[x[order[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for x in (gram, gram_n)]
            yield rows("list", buckets, bucket=pa.array(np.arange(buckets)), words=pa.array(word_lists), word_n=pa.array(word_counts), grams=pa.array(packed[0]), gram_n=pa.array(packed[1]))

        for batch in batches:
            texts = pc.ascii_lower(batch.column(1))
            size = np.cumsum(pc.binary_length(texts).to_numpy())
            starts = [0, *np.flatnonzero(np.diff(size // CHUNK_BYTES)) + 1, len(texts)]
            for a, b in zip(starts, starts[1:], strict=False):
                if b > a:
                    yield from close(batch.column(0).slice(a, b - a), texts.slice(a, b - a), batch.column(2).slice(a, b - a))
                    number += 1

    return chunked


VALUES = "chunk long, bucket int, kind string, found binary, total long, distinct long"


def _values(lists: pa.Table, kind: str, found: list[bytes], total: int = 0, distinct: int = 0) -> pa.Table:
    """One row for each chunk of a bucket; the bucket's own sums stand in the first."""
    n = len(found)
    first = lambda x: pa.array([x, *[0] * (n - 1)], pa.int64())
    return pa.table({"chunk": lists["chunk"], "bucket": lists["bucket"], "kind": pa.repeat(kind, n), "found": pa.array(found, pa.binary()), "total": first(total), "distinct": first(distinct)})


def _count_words(lists: pa.Table) -> pa.Table:
    """Training count of every word of a bucket, in each chunk's order."""
    parts = [np.frombuffer(b, np.int64) for b in lists["word_n"].to_pylist()]
    words = [w for blob in lists["words"].to_pylist() if blob for w in blob.split(b"\n")]
    index = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
    n = np.concatenate(parts)
    count = np.bincount(index, weights=n) if len(n) else n
    ends = np.cumsum([len(p) for p in parts])
    found = [x.astype(np.float64).tobytes() for x in np.split(count[index] if len(n) else n, ends[:-1])]
    return _values(lists, "word", found, int(n.sum()), int((count > 0).sum()))


def _count_grams(lists: pa.Table) -> pa.Table:
    """Distinct grams of a bucket with their training counts over all chunks."""
    gram, index = np.unique(np.concatenate([np.frombuffer(b, np.int64) for b in lists["grams"].to_pylist()]), return_inverse=True)
    n = np.concatenate([np.frombuffer(b, np.int64) for b in lists["gram_n"].to_pylist()])
    return pa.table({"gram": gram, "n": np.bincount(index, weights=n, minlength=len(gram)).astype(np.int64), "bucket": np.full(len(gram), lists["bucket"][0].as_py() if len(lists) else 0, np.int32)})


def _find_grams(lists: pa.Table, model: pa.Table) -> pa.Table:
    """Model value of every gram of a bucket, in each chunk's order."""
    gram, value = model["gram"].to_numpy(), model["value"].to_numpy()
    order = np.argsort(gram)
    gram, value = gram[order], value[order].astype(np.float32)
    found = [value[np.searchsorted(gram, np.frombuffer(b, np.int64))].tobytes() for b in lists["grams"].to_pylist()]
    return _values(lists, "gram", found)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values at the sorted ``keys``, zero where a wanted key is missing."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0) if len(keys) else np.zeros(len(wanted))


def gram_log10(gram: np.ndarray, n: np.ndarray, pairs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log10 probability of the last symbol of each gram after its context.

    ``gram`` holds all distinct grams, seen or asked for, whose contexts end in
    the same two symbols, with training counts ``n``. ``pairs`` counts each
    symbol after each single symbol over the whole corpus. From the longest
    context down, a symbol seen there has probability (n - 1/2) / t and the
    escape d / 2t, where t and d are the total and the number of distinct symbols
    that no longer context has excluded. Below order zero the unseen
    symbols are equally likely.
    """
    out, waiting = np.zeros(len(gram)), np.ones(len(gram), bool)
    taught = n > 0
    longer = None  # context, distinct symbols, and seen (context, symbol) pairs one order up
    singles = pairs.sum(0)
    for k in range(order, -1, -1):
        low = (1 << BITS * (k + 1)) - 1
        wanted = gram & low
        if k >= 2:
            key, index = np.unique(wanted[taught], return_inverse=True)
            count = np.bincount(index, weights=n[taught], minlength=len(key))
        else:
            table = pairs[int(gram[0] >> BITS) & 511] if k else singles
            symbol = np.flatnonzero(table)
            key, count = (symbol | (int(gram[0]) & low & ~511)).astype(np.int64), table[symbol].astype(float)
        context, index = np.unique(key >> BITS, return_inverse=True)
        total, distinct = np.bincount(index, weights=count, minlength=len(context)), np.bincount(index, minlength=len(context))
        t, d = _lookup(context, total, wanted >> BITS), _lookup(context, distinct, wanted >> BITS)
        if longer is not None:
            above, above_distinct, above_key = longer
            gone = np.bincount(np.searchsorted(above, above_key >> BITS), weights=_lookup(key, count, above_key & low), minlength=len(above))
            asked = (gram & ((low << BITS) | 511)) >> BITS
            t, d = t - _lookup(above, gone, asked), d - _lookup(above, above_distinct, asked)
        seen = _lookup(key, count, wanted)
        hit, escape = waiting & (seen > 0), waiting & (seen == 0) & (d > 0)
        out[hit] += np.log10((seen[hit] - 0.5) / t[hit])
        out[escape] += np.log10(d[escape] / (2 * t[escape]))
        waiting &= ~hit
        longer = context, distinct, key
    out[waiting] -= np.log10(SYMBOLS - np.count_nonzero(singles)) if waiting.any() else 0
    return out


def learn_grams(counts: DataFrame) -> DataFrame:
    """``gram``, ``bucket`` and ``value``, the log10 probability, from ``gram``, ``bucket`` and training count ``n``.

    Grams are grouped by the last two symbols of their context: all longer
    contexts of a gram lie in its group, and shorter ones in a table of single
    symbols that can't exceed 257 by 257 numbers.
    """
    low = (1 << 2 * BITS) - 1
    pairs = np.zeros((SYMBOLS, SYMBOLS), np.int64)
    for pair, n in counts.where("n > 0").groupBy(F.col("gram").bitwiseAND(F.lit(low))).agg(F.sum("n")).collect():
        pairs[pair >> BITS, pair & 511] = n

    def score(table: pa.Table) -> pa.Table:
        gram = table["gram"].to_numpy()
        return pa.table({"gram": gram, "bucket": table["bucket"], "value": gram_log10(gram, table["n"].to_numpy(), pairs)})

    ending = F.shiftright("gram", BITS).bitwiseAND(F.lit(low))
    return counts.groupBy(ending.alias("ending")).applyInArrow(score, "gram long, bucket int, value double")


def _scored(texts: pa.Table, entries: pa.Table) -> pa.Table:
    """Sum what the buckets found for a chunk over each of its texts."""
    texts, entries = texts.sort_by("at"), entries.sort_by("bucket")
    column, buckets = texts["text"].combine_chunks(), pc.max(entries["bucket"]).as_py() + 1
    found = {k: b"".join(entries.filter(pc.equal(entries["kind"], k))["found"].to_pylist()) for k in ("word", "gram")}
    index, words, lengths = tokens(column)
    count = np.zeros(len(words))
    count[word_buckets(words.cast(pa.binary()).to_pylist(), buckets)[0]] = np.frombuffer(found["word"], np.float64)
    count, owner = count[index], np.repeat(np.arange(len(column)), lengths)
    plain, score = column.cast(pa.binary()).to_pylist(), np.zeros(len(column))
    known = distinct_grams(plain, np.ones(len(plain)))[0]
    value = np.zeros(len(known))
    value[gram_buckets(known, buckets)[0]] = np.frombuffer(found["gram"], np.float32)
    for part in blocks(plain):
        key, where = np.unique(grams(plain[part]), return_inverse=True)
        each = value[np.searchsorted(known, key)][where]
        ends = np.cumsum([len(t) + 1 for t in plain[part]])
        score[part] = np.diff(np.concatenate([[0.0], np.cumsum(each)[ends - 1]]))
    sums = lambda weights: np.bincount(owner, weights=weights, minlength=len(column))
    return pa.table({"id": texts["id"], "learn": texts["learn"], "n_words": lengths.astype(np.int64), "n_known": sums(count > 0).astype(np.int64), "log_counts": sums(np.log10(count + 1)), "score": score})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text under a model learned from the rows where ``learn`` holds.

    A-Z are lower-cased. Returns the id, ``learn``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens found in the training texts), ``train_tokens``,
    ``base_score`` (unigram log10 probability with one added to each count)
    and ``score``, the log10 probability of the whole text and its end under
    the byte model. A null text counts as empty. Without training texts every
    symbol is equally likely. Words and grams are counted in as many buckets as
    the session has shuffle partitions.
    """
    source = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), learn.alias("learn"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = materialize(source.mapInArrow(_chunker(buckets), CHUNKS), "chunks", partition_by="kind", compression="zstd")
    texts = parts.where("kind = 'text'").select("chunk", "at", "id", "text", "learn")
    lists = parts.where("kind = 'list'")

    counted = lists.select("chunk", "bucket", "words", "word_n").groupBy("bucket").applyInArrow(_count_words, VALUES)
    counted = materialize(counted, "words")
    ends = texts.agg(F.count_if("learn")).first()[0]
    total, distinct = counted.agg(F.coalesce(F.sum("total"), F.lit(0)) + ends, F.coalesce(F.sum("distinct"), F.lit(0)) + int(ends > 0)).first()

    gram_counts = lists.select("bucket", "grams", "gram_n").groupBy("bucket").applyInArrow(_count_grams, "gram long, n long, bucket int")
    model = learn_grams(materialize(gram_counts, "grams"))
    valued = lists.select("chunk", "bucket", "grams").groupBy("bucket").cogroup(model.groupBy("bucket")).applyInArrow(_find_grams, VALUES)
    entries = counted.unionByName(valued).select("chunk", "bucket", "kind", "found")
    scored = texts.groupBy("chunk").cogroup(entries.groupBy("chunk")).applyInArrow(
        _scored, "id string, learn boolean, n_words long, n_known long, log_counts double, score double"
    )
    base = F.col("log_counts") + float(np.log10(ends + 1)) - (F.col("n_words") + 1) * float(np.log10(total + distinct + 1))
    return scored.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        "learn",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast(T.LongType()).alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model and unigram scores of every document; a seventh of them is held out of training."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
