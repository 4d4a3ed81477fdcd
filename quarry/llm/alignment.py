"""How the tokens of two tokenizers line up, text by text and over a whole corpus."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import as_bytes, read_table
from quarry.session import materialize

#: How a byte-level vocabulary splits text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned together; each such chunk lists its token pairs once.
CHUNK_BYTES = 4 << 20
#: A text is common if it makes up a thousandth of all rows, so at most a thousand texts are.
COMMON_SHARE = 1000
SPREAD = 256


class Aligner:
    """Tokens of a byte-level BPE vocabulary and of a sentence-piece model over the same bytes."""

    def __init__(self, byte_ranks: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_ranks, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.byte_level = Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        self.a_bytes = sorted(ranks, key=ranks.get)
        names = [(i, self.pieces.id_to_piece(i)) for i in range(self.pieces.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]
        self.a_length, self.b_length = (np.array([len(t) for t in names]) for names in (self.a_bytes, self.b_bytes))
        #: Token ids as text, followed by a comma or, for the last token of its side of a group, another mark.
        sides = [(len(self.a_bytes), b","), (len(self.a_bytes), b"|"), (len(self.b_bytes), b","), (len(self.b_bytes), b";")]
        self.digits = np.array([b"%d%s" % (i, mark) for size, mark in sides for i in range(size)], object)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers over all texts, and how many each text has.

        A text whose tokens do not spell a space and the text has none.
        """
        ids, counts = ([], []), ([], [])
        for text in texts:
            plain = text.decode()
            a = self.byte_level.encode_ordinary(" " + plain) if text else []
            b = self.pieces.encode(plain) if text else []
            spelled = b" " + text
            if b"".join([self.a_bytes[i] for i in a]) != spelled or b"".join([self.b_bytes[i] for i in b]) != spelled:
                a, b = [], []
            for side, found in enumerate((a, b)):
                ids[side].append(np.array(found, np.int64))
                counts[side].append(len(found))
        return np.concatenate(ids[0]), np.concatenate(ids[1]), np.array(counts[0]), np.array(counts[1])

    def align(self, texts: list[bytes]) -> tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]:
        """Measures and groups of each text; then the text, token pair and times of each link.

        Byte offsets at which tokens end cut the texts into stretches. Each
        stretch lies in one token of either side, so it is one link; an offset
        where both sides end closes a group.
        """
        a, b, n_a, n_b = self.encode(texts)
        ends_a, ends_b = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        marks = np.zeros((ends_a[-1] if len(a) else 0) + 1, np.int8)
        marks[ends_a] |= 1
        marks[ends_b] |= 2
        cuts = np.flatnonzero(marks)
        marks = marks[cuts]
        in_a, in_b, closes = marks & 1 > 0, marks & 2 > 0, marks == 3
        before = lambda flags: np.cumsum(flags) - flags
        pairs = (a[before(in_a)] << 32) | b[before(in_b)]
        group = before(closes)

        group_a, group_b, groups = group[in_a], group[in_b], int(closes.sum())
        upto_a, upto_b = np.cumsum(np.bincount(group_a, minlength=groups)), np.cumsum(np.bincount(group_b, minlength=groups))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]] = a + len(self.a_bytes) * closes[in_a]
        order[np.arange(len(b)) + upto_a[group_b]] = b + 2 * len(self.a_bytes) + len(self.b_bytes) * closes[in_b]
        names = self.digits[order].tolist()
        stops = np.cumsum(n_a + n_b).tolist()
        shown = [b"".join(names[start:stop])[:-1] for start, stop in zip([0, *stops], stops, strict=False)]

        size = np.array([len(t) + 1 if n else 0 for t, n in zip(texts, n_a, strict=True)])
        last = np.searchsorted(cuts, np.cumsum(size), "right")
        n_links = np.diff(last, prepend=0)
        closed = np.concatenate([[0], np.cumsum(closes)])[last]
        measures = {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(closed, prepend=0), "n_links": n_links, "groups": shown}
        distinct, which = np.unique(pairs, return_inverse=True)
        held, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * max(len(distinct), 1) + which, return_counts=True)
        return measures, distinct, held, times


MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups string"
ROWS = f"kind string, chunk long, text_key binary, copies long, {MEASURES}, links binary, times binary, pairs array<long>, pair_copies array<long>"


def _aligned(byte_ranks: str, piece_model: str, show: Callable[[bytes], str]):
    """Function from (key, text, copies) to a row for each text and one for each chunk's token pairs."""
    texts_of = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, chunk = Aligner(byte_ranks, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            keys, texts, copies = batch.column(0).to_pylist(), as_bytes(batch.column(1)), batch.column(2).to_numpy()
            place = np.cumsum([0, *[len(t) for t in texts]]) // CHUNK_BYTES
            bounds = np.flatnonzero(np.diff(place[:-1], prepend=-1)).tolist()
            for start, stop in zip(bounds, [*bounds[1:], len(texts)], strict=True):
                measures, distinct, held, times = aligner.align(texts[start:stop])
                owner, link = np.divmod(held, max(len(distinct), 1))
                weight = np.bincount(link, weights=copies[start:stop][owner], minlength=len(distinct)).astype(np.int64)
                split = np.searchsorted(owner, np.arange(1, stop - start))
                packed = [[part.tobytes() for part in np.split(x.astype(np.int32), split)] for x in (link, times)]
                n = stop - start
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(["text"] * n + ["pairs"]), pa.array([chunk] * (n + 1)), pa.array([*keys[start:stop], None], pa.binary()),
                        pa.array([*copies[start:stop].tolist(), None], pa.int64()), *[pa.array([*measures[k].tolist(), None], pa.int64()) for k in texts_of],
                        pa.array([*map(show, measures["groups"]), None], pa.string()), *[pa.array([*p, None], pa.binary()) for p in packed],
                        *[pa.array([None] * n + [x], pa.list_(pa.int64())) for x in (distinct, weight)],
                    ],
                    names=[field.split()[0] for field in ROWS.split(", ")],
                )
                chunk += 1

    return run


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n_docs`` that hold it linked, and whether its first token is linked in more documents to no other.

    A pair's code holds the byte-level id above its lower 32 bits and the piece id in them.
    """
    listed = aligned.where("kind = 'pairs'").select(F.inline(F.arrays_zip("pairs", "pair_copies")))
    counts = listed.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_copies").alias("n_docs"))
    first = F.shiftright("pair", 32)
    best = counts.groupBy(first.alias("first")).agg(F.max("n_docs").alias("most"))
    return counts.join(best, first == F.col("first")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _rated(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Corpus-wide counts of the links of one chunk, summed for each text."""
    pairs = pairs.sort_by("pair")
    counts, best = pairs["n_docs"].to_numpy(), pairs["best"].to_numpy()
    link, times = (np.frombuffer(b"".join(texts[k].to_pylist()), np.int32) for k in ("links", "times"))
    stops = np.cumsum([len(x) // 4 for x in texts["links"].to_pylist()])
    sums = [np.diff(np.concatenate([[0], np.cumsum(value[link] * times.astype(np.int64))])[stops], prepend=0) for value in (best.astype(np.int64), counts)]
    return texts.drop_columns(["chunk", "links", "times"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def align_texts(
    docs: DataFrame, byte_ranks: str, piece_model: str, show: Callable[[bytes], str] = bytes.decode, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Alignment of each text's byte-level BPE tokens with its sentence pieces.

    Equal texts are brought together by a shuffle on the whole text, encoded and
    aligned once, and counted as often as they occur. ``byte_ranks``, a
    file of tokens and ranks, and ``piece_model`` must be readable by every worker.

    Returns the id; ``n_a`` and ``n_b`` tokens; ``n_groups``, the stretches
    between offsets where tokens of both sides end; ``n_links``, the pairs of
    tokens that share bytes; ``groups``, the ids of each group as ``a1,a2|b1``
    joined by ``;`` and passed through ``show``; ``n_best``, the links whose
    pair is linked in no fewer documents than any other of its byte-level token;
    and ``count_sum``, the documents of each link's pair, summed over links.
    Null and empty texts, and texts that either tokenizer changes, have no
    tokens: zeros and an empty string. Repeated rows each count and come back.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    key = F.unhex(F.sha2("text", 256))
    texts = read.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select(key.alias("text_key"), "text", "copies")
    shown = lambda groups: show(groups) if groups else ""
    aligned = materialize(texts.mapInArrow(_aligned(byte_ranks, piece_model, shown), ROWS), "aligned", partition_by="kind", compression="zstd")

    rows = aligned.where("kind = 'text'")
    listed = aligned.where("kind = 'pairs'").select(F.col("chunk").alias("of"), F.explode("pairs").alias("pair")).join(pair_counts(aligned), "pair")
    chunks = rows.drop("kind", "pairs", "pair_copies").groupBy("chunk").cogroup(listed.groupBy("of"))
    measures = chunks.applyInArrow(_rated, f"text_key binary, copies long, {MEASURES}, n_best long, count_sum long")

    total = rows.agg(F.sum("copies")).first()[0] or 0
    common = rows.where(F.col("copies") * COMMON_SHARE >= total).select("text_key", F.lit(SPREAD).alias("spread"))
    keyed = read.select("id", key.alias("text_key")).join(F.broadcast(common), "text_key", "left")
    keyed = keyed.select("id", "text_key", F.coalesce(F.pmod(F.monotonically_increasing_id(), "spread"), F.lit(0)).cast("int").alias("part"))
    parts = F.when(F.col("copies") * COMMON_SHARE >= total, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    found = keyed.join(measures.withColumn("part", F.explode(parts)), ["text_key", "part"], "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return found.select(
        F.col("id").alias(id_col), *map(zero, ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), F.coalesce("groups", F.lit("")).alias("groups")
    )


def document_alignments(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Measures of every document's alignment, its groups as a SHA-256 digest.

    ``folder`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``; by default ``TOKENIZER_DIR`` names it.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    digest = lambda groups: hashlib.sha256(groups).hexdigest()
    files = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    return align_texts(read_table(spark, root, "documents"), *files, digest).withColumnRenamed("groups", "groups_sha256")
