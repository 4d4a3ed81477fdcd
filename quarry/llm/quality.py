"""Quality rules over whole texts, evaluated as Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WORD, read_table

#: Languages whose function words ``STOP_WORDS`` holds.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of to and a in is it that was for on are as with his they be at this from or had by "
    "der die das und ist nicht ein eine zu den von mit sich auf für im dem auch es an "
    "le la les et un une des de du est dans que pour qui sur pas au par plus avec "
    "el los las y en del se por con para como más su al lo no"
).split()

#: Runs of anything but letters and marks of scripts other than Latin.
NOT_OTHER_SCRIPT = r"[\x00-\x{24F}\x{1E00}-\x{1EFF}[^\p{L}\p{M}]]+"

#: Runs of anything but scripts that put no spaces between words.
SPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]+"
#: Characters of such a script that count as one word.
CHARACTERS_PER_WORD = 2

#: Measure, least and greatest value that a clean text may have (None: open).
THRESHOLDS = (
    ("length_in_words", 10, None),
    ("mean_word_length", 2.0, 16.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.3),
    ("repeat_word_ratio", None, 0.2),
)


def in_listed_language(docs: DataFrame, lang_col: str) -> Column:
    """Whether a row's language code, such as ``en`` or ``en-GB``, has stop words; true if it has no code."""
    if lang_col not in docs.columns:
        return F.lit(True)
    code = F.lower(F.regexp_extract(F.col("doc")[lang_col].cast("string"), "^[A-Za-z]*", 0))
    return F.coalesce(code.isin("", "und", *STOP_WORD_LANGUAGES), F.lit(True))


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts behind the quality rules, added to each row as the struct ``measures``.

    ``n_repeat_words`` counts the words that lie in a window of five words
    found at least twice in the text. Windows are compared by 64-bit hashes:
    each is packed with its position into one long, the longs are sorted, and
    equal neighbours are repeats, so the cost is n log n in the words of a
    text; texts whose windows are all distinct skip the sort. ``n_dup_lines`` counts lines holding a word that equal an earlier
    line. ``has_stop_words`` tells whether stop words can be expected: not in a
    text whose ``lang_col``, if there is one, names a language without a list,
    nor in one written mostly in another script than Latin. ``n_unspaced`` counts
    the letters of scripts without spaces between words. A null text counts
    as empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = docs.select(F.struct("*").alias("doc"), text.alias("text"))
    row = row.select("doc", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    row = row.select(
        "doc",
        "words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.regexp_replace("text", NOT_OTHER_SCRIPT, "").alias("other_script"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    row = row.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (in_listed_language(docs, lang_col) & (2 * F.length("other_script") <= F.col("word_chars"))).alias("has_stop_words"),
        F.length(F.regexp_replace("other_script", SPACED, "")).cast("long").alias("n_unspaced"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.expr(
            """if(size(hashes) < 5, cast(array() as array<bigint>), transform(sequence(0, size(hashes) - 5),
               i -> xxhash64(get(hashes, i), get(hashes, i + 1), get(hashes, i + 2), get(hashes, i + 3), get(hashes, i + 4))))"""
        ).alias("windows"),
        F.expr("shiftleft(1L, length(bin(size(words)))) - 1").alias("low"),
    )
    row = row.select("*", F.expr(
            """if(size(array_distinct(windows)) = size(windows), cast(array() as array<bigint>),
               sort_array(transform(windows, (h, i) -> (h & ~low) | i)))"""
        ).alias("packed"))
    row = row.select(
        "*",
        F.expr(
            """sort_array(filter(transform(packed, (p, j) -> if(
                 get(windows, int(p & low)) = get(windows, int(get(packed, j - 1) & low))
                 or get(windows, int(p & low)) = get(windows, int(get(packed, j + 1) & low)), p & low, -1L)), p -> p >= 0))"""
        ).alias("starts"),
    )
    repeated = F.expr(
        """aggregate(starts, named_struct('n', 0L, 'until', 0L),
           (a, p) -> named_struct('n', a.n + p + 5 - greatest(a.until, p), 'until', p + 5), a -> a.n)"""
    )
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "has_stop_words", "n_unspaced")
    return row.select("doc", F.struct(*names, repeated.alias("n_repeat_words")).alias("measures"))


def rules(thresholds=THRESHOLDS) -> Column:
    """The threshold table as one boolean expression over ``measures``.

    A ratio with an empty denominator is zero, so it never divides by zero. The
    share of stop words is null, and passes, where none can be expected. A text
    mostly in a script without spaces is measured by its characters, and the
    length of its words is not judged.
    """
    m = F.col("measures")
    ratio = lambda a, b: F.coalesce(F.try_divide(m[a].cast("double"), m[b]), F.lit(0.0))
    unspaced = 2 * m["n_unspaced"] > m["word_chars"]
    values = {
        "length_in_words": F.when(unspaced, m["n_unspaced"] / CHARACTERS_PER_WORD).otherwise(m["n_words"]),
        "mean_word_length": F.when(~unspaced, ratio("word_chars", "n_words")),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": F.when(m["has_stop_words"], ratio("n_stop_words", "n_words")),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
    }
    passed = F.lit(True)
    for name, least, most in thresholds:
        if least is not None:
            passed = passed & F.coalesce(values[name] >= least, F.lit(True))
        if most is not None:
            passed = passed & F.coalesce(values[name] <= most, F.lit(True))
    return passed


def keep_clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes every rule, columns unchanged.

    The row mark keeps the optimizer from pushing the verdict below the
    measures, which would copy their expressions into every comparison.
    """
    judged = measure(docs, text_col).select("doc", rules().alias("passed"), F.monotonically_increasing_id().alias("mark"))
    return judged.where("passed and mark >= 0").select("doc.*")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document; null and empty texts fail."""
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return measure(docs).select(
        "doc.doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & rules()).alias("kept"),
    )
