"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import map_texts, number_rows, read_table
from quarry.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Segments of 16 bits in the ring of a fingerprint.
SEGMENTS = 4
#: Fingerprints of one key that a task compares directly.
BUCKET = 20_000

#: For each byte value, a 64-bit number with one 8-bit counter per bit, bit 0 lowest.
BIT_COUNTERS = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)
#: All 32-bit masks with no bit or one bit set.
NEAR_HALF = np.array([0, *(1 << i for i in range(32))], np.uint64)
#: All 32-bit masks with up to two bits set.
NEAR_TWO = np.array(sorted({(1 << i) | (1 << j) for i in range(32) for j in range(32)} | {0}), np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased. A bit is set if it is set in over half of the
    shingles' XXH64 hashes. A text shorter than one shingle is hashed whole; a
    text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, last = b" ".join(words), max(len(words) - shingle_words, 0)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:last].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)], np.uint64)
    lanes = BIT_COUNTERS[hashes.view(np.uint8).reshape(-1, 8)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(lanes), 255):
        counts += lanes[at : at + 255].sum(0, dtype=np.uint64).view(np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def chain_holds(differing: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether differing bits, as 64-bit numbers, leave a chain within its budgets.

    The bits form a ring of four segments. If at most ``max_bits`` differ in all,
    then from some segment on every chain of one, two or three consecutive
    segments holds no more than its share of them. Pairs without such a start
    are too far apart, whatever their whole difference is.
    """
    segments = np.bitwise_count(np.ascontiguousarray(differing).view(np.uint16)).reshape(-1, SEGMENTS)
    chain, within = segments.copy(), SEGMENTS * segments <= max_bits
    for length in range(2, SEGMENTS):
        chain += np.roll(segments, 1 - length, axis=1)
        within &= SEGMENTS * chain <= length * max_bits
    return within.any(1)


def near(a: np.ndarray, b, max_bits: int) -> np.ndarray:
    """Whether fingerprints are at most ``max_bits`` apart: first by their chains, then by all bits."""
    differing = a ^ b
    out = chain_holds(differing, max_bits)
    out[out] = np.bitwise_count(differing[out]) <= max_bits
    return out


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` do.

    Each fingerprint is compared only with those not yet reached, so a dense
    group costs little more than one pass and gives one link per member.
    """
    left, found = prints, []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = near(left, at, max_bits)
            if close.any():
                found.append((np.full(close.sum(), at), left[close]))
                queue.extend(left[close])
                left = left[~close]
    if not found:
        return np.array([], np.uint64), np.array([], np.uint64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys under which near fingerprints meet.

    Keys are taken from halves of 32 bits. Among fingerprints at most four bits
    apart one half differs in two bits at most, and two such values share a
    value at most one bit from either. So each half is keyed by its 33 nearest
    values.
    """
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for at in range(0, len(prints), 5000):
            part = prints[at : at + 5000]
            for side, half in ((0, part & np.uint64(0xFFFFFFFF)), (1, part >> np.uint64(32))):
                key = (half[:, None] ^ NEAR_HALF).ravel()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), side, np.int8)), pa.array(key.view(np.int64)), pa.array(np.repeat(part, 33).view(np.int64))],
                    names=["side", "key", "print"],
                )


def _rekeyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of crowded keys under a second key from the other segment.

    The other segment differs in up to four bits, so it is keyed by all values
    up to two bits away. At most 33 * 529 fingerprints can share both keys.
    """
    for batch in batches:
        side, key, prints = (batch.column(i).to_numpy() for i in range(3))
        other = np.where(side == 0, prints.view(np.uint64) >> np.uint64(32), prints.view(np.uint64) & np.uint64(0xFFFFFFFF))
        for at in range(0, len(prints), 1000):
            part = slice(at, at + 1000)
            second = (other[part][:, None] ^ NEAR_TWO).ravel()
            n = len(NEAR_TWO)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(side[part], n)), pa.array(np.repeat(key[part], n)), pa.array(second.view(np.int64)), pa.array(np.repeat(prints[part], n))],
                names=["side", "key", "second", "print"],
            )


def _linker(n_keys: int, max_bits: int, bucket: int):
    """Function over rows sorted by their first ``n_keys`` columns that links each run.

    Pairs under a key are candidates: they are first held to their chains of
    segments, and only those that pass are compared whole. Runs longer than
    ``bucket`` are passed on as rows marked ``crowded``, all of them, however
    many batches a run spans.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        overflowed: np.ndarray | None = None  # key of a crowded run that may go on in the next batch

        def output(a, b, side, key, crowded) -> pa.RecordBatch:
            n = len(a)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(n, side, np.int8)), pa.array(np.full(n, key, np.int64)), pa.array(np.full(n, crowded))],
                names=["a", "b", "side", "key", "crowded"],
            )

        def runs(table: np.ndarray, final: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, overflowed
            same = (table[1:, :n_keys] == table[:-1, :n_keys]).all(1)
            if not final and len(table):
                cut = int(np.flatnonzero(~same)[-1]) + 1 if (~same).any() else 0
                if len(table) - cut > bucket:
                    overflowed = table[-1, :n_keys]
                else:
                    held, table, same = [table[cut:]], table[:cut], same[: max(cut - 1, 0)]
            pair = same.copy()
            pair[1:] &= ~same[:-1]
            pair[:-1] &= ~same[1:]
            first = np.flatnonzero(pair)  # runs of two, by far the most, in one go
            a, b = table[first, -1].view(np.uint64), table[first + 1, -1].view(np.uint64)
            close = near(a, b, max_bits)
            if close.any():
                yield output(a[close], b[close], 0, 0, False)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], same & ~pair, [False]]).astype(np.int8)))
            for start, end in zip(edges[::2], edges[1::2] + 1, strict=True):
                members = np.unique(table[start:end, -1]).view(np.uint64)
                if end - start > bucket:
                    yield output(members, members, table[start, 0], table[start, 1], True)
                else:
                    a, b = spanning_links(members, max_bits)
                    if len(a):
                        yield output(a, b, 0, 0, False)

        for batch in batches:
            rows = np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            if overflowed is not None and len(rows):
                more = int((rows[:, :n_keys] == overflowed).all(1).sum())
                if more:
                    members = np.unique(rows[:more, -1]).view(np.uint64)
                    yield output(members, members, rows[0, 0], rows[0, 1], True)
                if more == len(rows):
                    continue
                rows, overflowed = rows[more:], None
            table, held = np.concatenate([*held, rows]), []
            yield from runs(table, final=False)
        if held:
            table, held = held[0], []
            yield from runs(table, final=True)

    return link


LINKS = "a long, b long, side byte, key long, crowded boolean"


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``max_bits`` (up to four) apart.

    The links span the same groups as all such pairs. Every key is one bounded
    comparison in one task: the members of a key with more than ``bucket``
    fingerprints are dealt again by a second key, under which no more than
    17,457 can meet.
    """
    if max_bits > MAX_BITS:
        raise ValueError("the keys reach no farther than four bits")
    keyed = prints.select("print").mapInArrow(_keyed, "side byte, key long, print long")
    sorted_rows = keyed.repartition("side", "key").sortWithinPartitions("side", "key")
    links = materialize(sorted_rows.mapInArrow(_linker(2, max_bits, bucket), LINKS), "links")
    crowded = links.where("crowded").select("side", "key", F.col("a").alias("print"))
    out = links.where("not crowded").select("a", "b")
    if not crowded.isEmpty():
        again = crowded.mapInArrow(_rekeyed, "side byte, key long, second long, print long")
        again = again.repartition("side", "key", "second").sortWithinPartitions("side", "key", "second")
        out = out.unionByName(again.mapInArrow(_linker(3, max_bits, 33 * len(NEAR_TWO)), LINKS).select("a", "b"))
    return out.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is linked to, for every linked node.

    Each round hangs all neighbours of a node on the least of them (large star,
    then small star) until every node hangs on its root. A round is written to
    shared storage; the driver sees only the sum that shows a change.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = materialize(small.select("e.a", "e.b").where("a <> b").distinct(), "edges")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``print`` and ``group`` for the distinct fingerprints of ``prints``.

    The group is the least fingerprint reachable over links of at most
    ``max_bits`` differing bits.
    """
    distinct = materialize(prints.select("print").distinct(), "prints")
    roots = components(near_links(distinct, max_bits))
    return distinct.join(roots, F.col("print") == F.col("node"), "left").select("print", F.coalesce("root", "print").alias("group"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies, columns unchanged.

    Of each group the row with the least id stays (null ids last; of rows that
    share the id, one). Texts without words form one group. The list of kept
    rows is hashed on its side of the join, so the texts are never sorted.
    """
    numbered = number_rows(docs)
    rows = numbered.select("row_no", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"))
    marked = materialize(map_texts(rows.select(F.struct("row_no", "id").alias("at"), "text"), "print long", lambda t: [[fingerprint(x) for x in t]], "at"), "marked")
    first = F.min(F.struct(F.col("at.id").isNull().alias("none"), F.col("at.id"), F.col("at.row_no"))).alias("first")
    per_print = marked.groupBy("print").agg(first)
    kept = per_print.join(near_groups(per_print), "print").groupBy("group").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.row_no").alias("row_no")).hint("shuffle_hash")
    return numbered.join(kept, "row_no", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, root, "documents")
    marked = materialize(map_texts(docs, "print long", lambda texts: [[fingerprint(t) for t in texts]]), "marked")
    per_print = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    grouped = materialize(per_print.join(near_groups(per_print), "print"), "grouped")
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    ids = grouped.join(least, "group").select("print", "component_id")
    return marked.join(ids, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
