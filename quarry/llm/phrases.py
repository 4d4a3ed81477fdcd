"""Collocations: phrases whose words occur together far more often than apart."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import as_bytes, read_table
from quarry.session import materialize

#: Punctuation and line ends that no phrase crosses.
PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")
#: Parts into which the windows of a first word of up to ``SHORT`` bytes are dealt.
PARTS, SHORT = 64, 4
BLOCK_BYTES = 8 << 20
#: Groups in which phrases are ranked before the last ranking of a language.
RANK_GROUPS = 1024


def count_windows(texts: list[bytes], size: int) -> pa.RecordBatch:
    """Windows of all words of the texts, packed by first word and part.

    The texts become one list of words with a full stop for each end of a
    piece. Lead columns, that list shifted by one place each, give a window for
    each word; past the end of its piece a window is padded with empty strings.
    ``rest`` has a line for each different window: its other words and its count.
    """
    words = pa.array(b" . ".join(PIECE_END.sub(b" . ", t.lower()) for t in texts).split(), pa.binary()).dictionary_encode()
    known, codes = words.dictionary.to_pylist(), words.indices.to_numpy()
    pad = len(known)
    end = known.index(b".") if b"." in known else pad
    lead = [np.where(codes == end, pad, codes)]
    for _ in range(1, size):
        after = np.append(lead[-1][1:], pad)
        lead.append(np.where(lead[-1] == pad, pad, after))
    names = [f"w{k}" for k in range(size)]
    counts = pa.table([x[lead[0] < pad] for x in lead], names=names).group_by(names).aggregate([([], "count_all")])
    second, first = counts["w1"].to_numpy(), counts["w0"].to_numpy()
    deal, short = np.array([crc32(w) % PARTS for w in [*known, b""]]), np.array([len(w) <= SHORT for w in [*known, b""]])
    part = np.where(short[first], deal[second], 0)
    order = np.lexsort((second, part, first))
    first, part, counts = first[order], part[order], counts.take(order)
    spelled = pa.array([*known, b""], pa.binary()).cast(pa.string())
    rest = pc.binary_join_element_wise(*[spelled.take(counts[w].combine_chunks()) for w in names[1:]], counts["count_all"].combine_chunks().cast(pa.string()), " ")
    starts = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(first)), pa.int32()), rest), "\n")
    return pa.RecordBatch.from_arrays([spelled.take(pa.array(first[starts])), pa.array(part[starts], pa.int32()), lines], names=["w0", "part", "rest"])


def word_windows(docs: DataFrame, lang_col: str, text_col: str, size: int) -> DataFrame:
    """Every word with up to ``size`` - 1 words after it: columns ``w0`` to ``w<size - 1>``, and ``n`` times.

    A-Z are lower-cased. Windows are counted within blocks of text and sent
    once, to the partition of ``lang``, ``w0`` and ``part``, where all windows that
    share two words meet. Frequent words are short, so the windows of a short
    first word are dealt into several parts by their second word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), as_bytes(batch.column(1))
            block = np.cumsum([0, *[len(t) for t in texts]])[:-1] // BLOCK_BYTES
            grouped = defaultdict(list)
            for key, text in zip(zip(block.tolist(), langs, strict=True), texts, strict=True):
                grouped[key].append(text)
            for (_, lang), some in grouped.items():
                packed = count_windows(some, size)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(packed), pa.string()), *packed.columns], names=["lang", *packed.schema.names])

    source = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    packed = source.mapInArrow(run, "lang string, w0 string, part int, rest string").repartition("lang", "w0", "part")
    rows = packed.select("lang", "w0", "part", F.explode(F.split("rest", "\n")).alias("rest")).withColumn("rest", F.split("rest", " "))
    return rows.select("lang", "part", "w0", *[F.get("rest", F.lit(k - 1)).alias(f"w{k}") for k in range(1, size)], F.get("rest", F.lit(size - 1)).cast("long").alias("n"))


def frequent_phrases(windows: DataFrame, size: int, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` (its words) and ``n`` for all phrases found at least ``min_count`` times.

    Only whole windows are counted. A shorter phrase is the start of all the
    windows that begin with it, so a rollup of their counts gives its own; the
    empty phrase of each language counts all its words. Before the rollup,
    windows give up the words by which they are too rare, so it moves few rows.
    """
    words = [f"w{k}" for k in range(size)]
    counts = windows.groupBy("lang", "part", *words).agg(F.sum("n").alias("n"))
    for k in range(size - 1, 0, -1):
        times = F.col("n") if k == size - 1 else F.sum("n").over(Window.partitionBy("lang", "part", *words[: k + 1]))
        counts = counts.withColumn(words[k], F.when(times >= min_count, F.col(words[k])).otherwise(""))
    folded = counts.groupBy("lang", "part", *words).agg(F.sum("n").alias("n"))
    sums = folded.rollup("lang", *words).agg(F.sum("n").alias("n")).where("lang is not null")
    sums = sums.select("lang", F.array_compact(F.array(*words)).alias("phrase"), "n")
    return sums.where((~F.array_contains("phrase", "") & (F.col("n") >= min_count)) | (F.size("phrase") == 0))


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_words: int = 3, min_count: int = 10, absorbed: int = 50, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase of 2 to ``max_words`` words is cut in two at each place; its score
    is a million times a * a / (l * r), rounded down, at the cut where that is
    lowest (the first such cut), with ``a``, ``l`` and ``r`` the counts of the
    phrase and both parts. Scores are exact up to 10**16 occurrences. A phrase
    that lies inside a longer one goes if the longer one makes up ``absorbed``
    percent of its occurrences or more.

    Returns ``lang`` (null as ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``. Null and empty texts hold no
    phrases; repeated rows count each time; an empty table gives no rows.
    """
    counts = materialize(frequent_phrases(word_windows(docs, lang_col, text_col, max_words), max_words, min_count), "phrases")
    phrases = counts.where(F.size("phrase") >= 2).withColumnRenamed("n", "a")

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cut = cut.select("*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.expr("slice(phrase, k + 1, size(phrase))").alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    wide = {name: F.col(name).cast("decimal(19,0)") for name in "alr"}
    parts = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumns({"wide_a": wide["a"], "wide_l": wide["l"], "wide_r": wide["r"]})
    score = F.expr("(wide_a * wide_a * 1000000BD) div (wide_l * wide_r)")
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.expr("flatten(transform(sequence(2, size(phrase) - 1), s -> transform(sequence(1, size(phrase) - s + 1), i -> slice(phrase, i, s))))")
    longer = phrases.where(F.size("phrase") > 2).select("lang", F.explode(inside).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    totals = counts.where(F.size("phrase") == 0).select("lang", "n")
    rows = kept.join(totals, "lang").select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))  # ranks most of a language apart, so that no task holds it whole
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*best))).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The firmest phrases of two and three words in each language of ``documents``."""
    return collocations(read_table(spark, root, "documents"))
