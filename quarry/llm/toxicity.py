"""Toxicity by a support vector machine on a subsequence string kernel."""

from __future__ import annotations

from collections import Counter

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import in_fold, labelled_sample, linear_svm, map_texts, read_table

DECAY = 0.6  # weight of each further character that a subsequence spans
SPAN = 5  # most characters between the first and last letter of a subsequence
STEPS = [(a, b) for a in range(1, SPAN) for b in range(a + 1, SPAN + 1)]
OTHER = 13  # numbers that letters outside a to z share
LETTERS = 27 + OTHER
PASSED = 255


def letter_number(char: str) -> int:
    """0 for white space, 1 to 26 for a to z in any case, above for other letters, ``PASSED`` for the rest."""
    if char.isspace():
        return 0
    if not char.isalpha():
        return PASSED
    small = char.lower()[0]
    return ord(small) - 96 if "a" <= small <= "z" else 27 + ord(small) % OTHER


CODES = np.array([letter_number(chr(c)) for c in range(1 << 16)], np.uint8)
LANDMARKS = 256
#: Labelled texts that the machine is fitted on.
SAMPLE = 5000
THRESHOLD = 0.3
BLOCK_BYTES = 1 << 20


def letters(text: bytes) -> np.ndarray:
    """Letter numbers of a text with a 0 between words.

    Signs inside a word are passed over and single letters in a row are joined,
    so a word spelled with dots or spaces reads like the word.
    """
    padded = b" " + text + b" "
    codes = CODES[np.frombuffer(padded, np.uint8) if padded.isascii() else np.frombuffer(padded.decode().encode("utf-16-le"), np.uint16)]
    codes = codes[codes != PASSED]
    codes = codes[(codes != 0) | np.concatenate([[True], codes[:-1] != 0])]
    gaps = np.flatnonzero(codes == 0)
    single = np.diff(gaps) == 2
    drop = gaps[1:-1][single[:-1] & single[1:]]
    return np.delete(codes, drop) if len(drop) else codes


def subsequences(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-letter subsequences within the words: their numbers, weights and places."""
    gaps = np.flatnonzero(codes == 0)
    room = np.repeat(gaps[1:], np.diff(gaps)) - np.arange(gaps[0], gaps[-1])  # distance to the end of the word
    wide = codes.astype(np.int32)
    out = []
    for a, b in STEPS:
        at = np.flatnonzero((room > b) & (codes[: len(room)] != 0))
        out.append(((wide[at] * LETTERS + wide[at + a]) * LETTERS + wide[at + b], np.full(len(at), DECAY ** (b + 1)), at))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


#: Scale of a word's kernel values by its length, so that long words don't win by length.
SCALE = np.sqrt([max(sum(DECAY ** (2 * (b + 1)) * max(n - b, 0) for _, b in STEPS), DECAY**6) for n in range(64)])


def word_scores(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Value of each word under a linear function of its scaled subsequences."""
    gaps = np.flatnonzero(codes == 0)
    if len(gaps) < 2:
        return np.zeros(0)
    lengths = np.diff(gaps)
    room = np.repeat(gaps[1:], lengths) - np.arange(gaps[0], gaps[-1])
    first, total = codes[: len(room)] != 0, np.zeros(len(room))
    wide = np.concatenate([codes, np.zeros(SPAN, np.uint8)]).astype(np.int32)
    n = len(room)
    for a, b in STEPS:
        value = weights[(wide[:n] * LETTERS + wide[a : a + n]) * LETTERS + wide[b : b + n]]
        total += np.where(first & (room > b), DECAY ** (b + 1) * value, 0.0)
    return np.add.reduceat(total, gaps[:-1]) / SCALE[np.minimum(lengths - 1, 63)]


def kernel_rows(words: list[bytes]) -> np.ndarray:
    """Explicit kernel features of words, one row each."""
    out = np.zeros((len(words), LETTERS**3), np.float32)
    for row, word in zip(out, words, strict=True):
        codes = letters(word)
        number, weight, _ = subsequences(codes)
        np.add.at(row, number, weight / SCALE[min(len(codes) - 2, 63)])
    return out


class ToxicityModel:
    """Scores a text by its most suspicious word and the share of suspicious ones.

    Sentences take the label of their text; one that several texts share counts
    once, so copies of a text add nothing. Words found far more often in toxic
    sentences than chance allows stand for the toxic sentences, the words of
    clean ones for the rest. Both give the landmarks of a Nyström map of the
    kernel, on which the machine is trained; the clean words that it finds most
    suspicious are then added and it is trained again. As every landmark is a
    sum of subsequences, so is the machine: it ends as one weight for each.
    """

    def __init__(self, sample: list[tuple[bytes, int]]):
        split = regex.compile(rb"[.!?\n]+").split
        spread, toxic, clean = regex.compile(rb"[^a-z\x80-\xff ]+").sub, Counter(), Counter()
        n, known = Counter(), set()
        for text, label in sample:
            for sentence in set(split(text.decode().lower().encode())) - known:
                known.add(sentence)
                found = set(spread(b" ", sentence).split())
                n[bool(label)] += bool(found)
                (toxic if label else clean).update(found)
        share = n[True] / max(sum(n.values()), 1)
        spread_of = lambda k: np.sqrt(share * (1 - share) * k) + 1e-9
        excess = {w: (k - share * (k + clean[w])) / spread_of(k + clean[w]) for w, k in toxic.items() if 2 < len(w) < 40 and k >= 4}
        bad = sorted((w for w in excess if excess[w] > 5 and toxic[w] > 3 * clean[w]), key=lambda w: (-excess[w], w))[: LANDMARKS // 2]
        base = (sum(bool(y) for _, y in sample) + 0.5) / (len(sample) + 1)
        self.weights, self.bias, self.fit = np.zeros(LETTERS**3), -1.0, np.array([np.log(base / (1 - base)), 0.0, 0.0])
        if not bad:
            return
        fine = sorted((w for w in clean if len(w) < 40 and w not in bad), key=lambda w: (-clean[w], w))
        rng = np.random.default_rng(3)
        good = fine[:LANDMARKS] + [fine[i] for i in rng.permutation(len(fine))[: 4 * LANDMARKS]]
        landmarks = kernel_rows(bad + good[: LANDMARKS - len(bad)])
        held = np.flatnonzero(landmarks.any(axis=0))  # others add nothing to a kernel value
        landmarks = landmarks[:, held].astype(np.float64)
        value, vector = np.linalg.eigh(landmarks @ landmarks.T)
        keep = value > 1e-6 * value.max()
        project = (vector[:, keep] / np.sqrt(value[keep])).T @ landmarks
        every = letters(b" ".join(fine))
        for _ in range(3):
            words = bad + good
            x = np.vstack([kernel_rows(words[i : i + 64])[:, held] @ project.T for i in range(0, len(words), 64)])
            repeat = max(1, len(good) // (4 * len(bad)))
            rows = np.concatenate([np.tile(np.arange(len(bad)), repeat), np.arange(len(bad), len(x))])
            w, self.bias = linear_svm(x[rows], np.where(rows < len(bad), 1.0, -1.0), c=10.0)
            self.weights[held] = w @ project
            score = word_scores(every, self.weights)
            if len(score) != len(fine):
                break
            good = list(dict.fromkeys(good + [fine[i] for i in np.argsort(-score)[:LANDMARKS]]))
        x = np.array([self.signs(t) for t, _ in sample])
        label, fit = np.array([float(bool(y)) for _, y in sample]), self.fit
        for _ in range(50):  # Newton steps of a logistic fit from a text's signs to its label
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            fit = fit - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 0.1, 0.1]), x.T @ (p - label) + np.array([0, 0.1, 0.1]) * fit)
        self.fit = fit

    def signs(self, text: bytes) -> tuple[float, float, float]:
        """One, the value of the most suspicious word, and how many words in a hundred are suspicious.

        The counted share enters as a logarithm. A text without letters has
        the least value and no suspicious word.
        """
        best, marked, words = -2.0, 0, 0
        codes = letters(text)
        ends = np.flatnonzero(codes == 0)
        start = 0
        while start < len(codes) - 1:
            end = ends[min(np.searchsorted(ends, start + BLOCK_BYTES), len(ends) - 1)]
            scores = word_scores(codes[start : end + 1], self.weights) + self.bias
            best, marked, words = max(best, float(scores.max(initial=-2.0))), marked + int((scores > 0).sum()), words + len(scores)
            start = end
        return 1.0, min(best, 3.0), float(np.log1p(100 * marked / max(words, 1)))

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.signs(text), self.fit), -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: tuple[int, int] | None = None, most: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``most`` labelled texts, leaving out one fold of ids if ``folds`` names it."""
    held_out = in_fold(F.col("doc_id"), *folds) if folds else F.lit(False)
    marks = labels.where(F.col("toxic").isNotNull() & ~held_out).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    marks = marks.orderBy(F.xxhash64("id"), "id").limit(most)
    known = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(marks), "id")
    return ToxicityModel(labelled_sample(known, most))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` of every whole text, 0 to 1; a null or empty text scores as one without suspicion."""
    return map_texts(docs, "score double", lambda texts: [[model.score(t) for t in texts]], id_col, text_col)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them is held out of training."""
    docs, labels = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels, (4, 2)))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose text scores below ``threshold``, columns unchanged."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    return score_toxicity(rows, model, id_col="doc").where(F.col("score") < threshold).select("doc.*")
