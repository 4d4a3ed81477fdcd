"""Language identification in two steps: language family, then language."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import in_fold, labelled_sample, linear_svm, map_texts, read_table

#: Families of closely related languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bg"),
}
BINS = 4096
#: Bytes as lower-case letters; ASCII signs and digits become spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Texts per language that the classifier is fitted on.
SAMPLE = 1000
UNKNOWN = "und"


def features(text: bytes) -> np.ndarray:
    """Unit vector of square-rooted counts of hashed byte trigrams, signs and digits aside."""
    b = np.frombuffer(b" " + text.translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    packed = (b[:-2] << 16 | b[1:-1] << 8 | b[2:])[(b[1:-1] != 32)]
    counts = np.sqrt(np.bincount((packed * np.uint32(2654435761)) >> 20, minlength=BINS))
    return counts / max(np.linalg.norm(counts), 1e-9)


class LanguageModel:
    """One machine per family against the rest, one per pair of languages within a family."""

    def __init__(self, sample: list[tuple[bytes, str]], families: dict[str, tuple[str, ...]] = FAMILIES):
        family_of = {lang: name for name, group in families.items() for lang in group}
        x, lang = np.array([features(t) for t, _ in sample]).reshape(-1, BINS), np.array([v for _, v in sample], object)
        family = np.array([family_of.get(v, v) for v in lang], object)
        self.families = {f: sorted(set(lang[family == f])) for f in sorted(set(family))}
        fit = lambda rows, yes: linear_svm(x[rows], np.where(yes[rows], 1.0, -1.0), c=10.0)
        everything = np.ones(len(x), bool)
        machines = [fit(everything, family == f) for f in self.families] if len(self.families) > 1 else []
        self.pairs = [(a, b) for group in self.families.values() for a, b in combinations(group, 2)]
        machines += [fit((lang == a) | (lang == b), lang == a) for a, b in self.pairs]
        self.weights = np.array([w for w, _ in machines]).reshape(-1, BINS)
        self.bias = np.array([b for _, b in machines])

    def predict(self, text: bytes) -> tuple[str, float]:
        """Language and a confidence from 0 to 1."""
        chance = 1 / (1 + np.exp(-3 * np.clip(self.weights @ features(text) + self.bias, -50, 50)))
        names = list(self.families)
        families = dict(zip(names, chance, strict=False)) if len(names) > 1 else dict.fromkeys(names, 1.0)
        family = max(families, key=families.get)
        duels = dict(zip(self.pairs, chance[len(chance) - len(self.pairs) :], strict=True))
        rivals = self.families[family]
        worth = {a: [duels[a, b] if a < b else 1 - duels[b, a] for b in rivals if b != a] or [1.0] for a in rivals}
        best = max(rivals, key=lambda a: (sum(p > 0.5 for p in worth[a]), sum(worth[a])))
        return best, float(families[family] * min(worth[best]))


def predict_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` for each text; ``und`` and zero for a text without letters.

    Every text is read whole. Without a model (no labelled text) all are ``und``.
    """
    has_letter = regex.compile(r"\p{L}").search

    def predict(texts: list[bytes]) -> tuple[list, list]:
        found = [model.predict(t) if model and has_letter(t.decode()) else (UNKNOWN, 0.0) for t in texts]
        return [f[0] for f in found], [f[1] for f in found]

    return map_texts(docs, "lang_pred string, score double", predict, id_col, text_col)


def fit_language(docs: DataFrame, learn: Column, lang_col: str = "lang", per_language: int = SAMPLE) -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each language among the rows to learn from."""
    known = docs.where(learn & F.col("text").rlike(r"\p{L}")).select(F.col("doc_id").alias("id"), "text", F.col(lang_col).alias("label"))
    sample = labelled_sample(known, per_language, per_label=True)
    return LanguageModel(sample) if sample else None


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs, held_out = read_table(spark, root, "documents").select("doc_id", "text", "lang"), in_fold(F.col("doc_id"), 4, 2)
    found = predict_language(docs, fit_language(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
