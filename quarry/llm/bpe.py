"""Byte-pair encoding of whole texts, with a segment tree over the pairs of each word."""

from __future__ import annotations

import gc
import hashlib
import json
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.common import map_texts, read_table

NONE = np.iinfo(np.int64).max
#: Encoded words that a task keeps; the store starts anew beyond it.
KEPT_WORDS = 500_000
BLOCK_BYTES = 4 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encoder for a ``tokenizers`` BPE file with word ends and a split pattern."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split, self.split_or_space = regex.compile(pattern).findall, regex.compile(" |" + pattern).findall
        self.other_space = regex.compile(r"[^\S\n]").search
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_ids = {k.encode(): v for k, v in specials.items()}
        self.find_special = regex.compile(b"(" + b"|".join(map(regex.escape, self.special_ids)) + b")").split
        self.names = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
        for name, number in (vocab | specials).items():
            self.names[number] = name.encode()
        self.digits = [b"%d" % i for i in range(len(self.names))]
        end = spec["model"]["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in byte_characters()])
        self.final = np.array([vocab[c + end] for c in byte_characters()])
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        key = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs])
        order = np.argsort(key)
        self.keys, self.ranks = key[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.kept: dict[bytes, tuple[int, bytes, bytes]] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of adjacent tokens, ``NONE`` if they don't merge or one is missing."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0) & (left >= 0), self.ranks[at], NONE)

    def merge(self, words: list[bytes], width: int) -> list[list[int]]:
        """Token ids of words of at most ``width`` bytes, a power of two.

        Leaf i of a word's tree holds rank * width + i for the pair that starts
        at token i, and each node the least value below it, so the root names
        the leftmost pair of the lowest rank. A merge changes three leaves and
        their paths. All words take their next merge together until no root
        names a pair.
        """
        n = len(words)
        lengths = np.array([len(w) for w in words])
        symbols = np.full((n, width + 1), -1, np.int64)  # one more column, always empty, ends each word
        real = np.arange(width + 1) < lengths[:, None]
        symbols[real] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        symbols[np.arange(n), lengths - 1] = self.final[[w[-1] for w in words]]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int64)
        ranks = self.rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(ranks == NONE, NONE, ranks * width + np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] != NONE)

        def update(place: np.ndarray, value: np.ndarray) -> None:
            node = place + width
            tree[live, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])

        def pair(place: np.ndarray) -> np.ndarray:
            ranks = self.rank(symbols[live, place], symbols[live, after[live, place]])
            return np.where(ranks == NONE, NONE, ranks * width + place)

        while len(live):
            best = tree[live, 1]
            left = best % width
            right = after[live, left]
            symbols[live, left] = self.merged[best // width]
            symbols[live, right] = -1
            beyond = after[live, right]
            after[live, left] = beyond
            before[live, beyond] = left
            update(right, np.full(len(live), NONE))
            update(left, pair(left))
            ahead = before[live, left]
            update(np.maximum(ahead, 0), np.where(ahead >= 0, pair(np.maximum(ahead, 0)), pair(left)))
            live = live[tree[live, 1] != NONE]
        rows, columns = np.nonzero(symbols >= 0)
        flat, ends = symbols[rows, columns].tolist(), np.cumsum(np.bincount(rows, minlength=n)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def pieces(self, runs: list[bytes]) -> list[list[bytes]]:
        """The words of each run by normalization and the split pattern.

        Runs are joined by line ends and treated as one text. Where a run holds
        other white space, which could blur the joints, each is treated alone.
        """
        joined = b"\n".join(runs).decode()
        if self.other_space(joined):
            return [[w.encode() for w in self.split(self.normalize(run.decode()))] for run in runs]
        normal = joined.lower() if joined.isascii() else self.normalize(joined)
        found, out = [[]], self.split_or_space(normal.replace("\n", " "))
        for piece in out:
            if piece == " ":
                found.append([])
            else:
                found[-1].append(piece.encode())
        return found

    def learn(self, runs: list[bytes]) -> None:
        """Encode runs of characters between ASCII white space and keep the results."""
        marked = [r for r in runs if b"<" in r and len(self.find_special(r)) > 1]
        plain = [r for r in runs if r not in set(marked)] if marked else runs
        plan: list[list] = []
        for at in range(0, len(plain), 10_000):
            plan.extend(self.pieces(plain[at : at + 10_000]))
        for run in marked:
            parts = [p for p in self.find_special(run) if p]
            plan.append([w for p in parts for w in ([self.special_ids[p]] if p in self.special_ids else self.pieces([p])[0])])
        words = {w for pieces in plan for w in pieces}
        coded: dict = {w: (1, b"%d" % w, self.names[w]) for w in words if isinstance(w, int)}
        by_width: dict[int, list[bytes]] = {}
        for word in words - coded.keys():
            by_width.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(word)
        for width, group in by_width.items():
            step = max(1, (1 << 18) // width)
            for at in range(0, len(group), step):
                part = group[at : at + step]
                for word, ids in zip(part, self.merge(part, width), strict=True):
                    coded[word] = len(ids), b" ".join([self.digits[i] for i in ids]), b" ".join([self.names[i] for i in ids])
        for run, pieces in zip([*plain, *marked], plan, strict=True):
            if len(pieces) == 1:
                self.kept[run] = coded[pieces[0]]
            else:
                parts = [coded[p] for p in pieces]
                self.kept[run] = sum(p[0] for p in parts), b" ".join([p[1] for p in parts]), b" ".join([p[2] for p in parts])

    def encode(self, texts: list[bytes]) -> list[list[tuple[int, bytes, bytes]]]:
        """For each text its runs as (number of tokens, ids, tokens), runs without tokens left out."""
        runs = [t.split() for t in texts]
        new = {r for text in runs for r in text} - self.kept.keys()
        if len(self.kept) + len(new) > KEPT_WORDS:
            self.kept.clear()
            new = {r for text in runs for r in text}
        self.learn(list(new))
        kept = self.kept
        return [[x for x in map(kept.__getitem__, text) if x[0]] for text in runs]


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text and the text that they decode to.

    ``vocabulary`` is the path of a BPE file that every worker can read.
    Returns the id, ``n_tokens``, ``ids`` (decimal, joined by spaces) and
    ``decoded`` (tokens joined by spaces, as a vocabulary without a decoder
    gives them). A null or empty text has no tokens.
    """
    return _encoded(docs, vocabulary, "n_tokens long, ids string, decoded string", bytes.decode, id_col, text_col)


def encode_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like :func:`encode_texts`, with SHA-256 digests in place of ids and decoded text."""
    digest = lambda data: hashlib.sha256(data).hexdigest()
    return _encoded(docs, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest, id_col, text_col)


def _encoded(docs: DataFrame, vocabulary: str, fields: str, show, id_col: str, text_col: str) -> DataFrame:
    encoder: list[WordEncoder] = []  # made by the first batch of each task

    def encode(texts: list[bytes]) -> tuple[list, list, list]:
        if not encoder:
            encoder.append(WordEncoder(vocabulary))
            gc.disable()  # nothing here is cyclic, and scanning the kept words takes most of the time
        counts, ids, decoded, start, size = [], [], [], 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size >= BLOCK_BYTES or at == len(texts):
                for runs in encoder[0].encode(texts[start:at]):
                    counts.append(sum(r[0] for r in runs))
                    ids.append(show(b" ".join([r[1] for r in runs])))
                    decoded.append(show(b" ".join([r[2] for r in runs])))
                start, size = at, 0
        return counts, ids, decoded

    return map_texts(docs, fields, encode, id_col, text_col)


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    The vocabulary defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_digests(read_table(spark, root, "documents"), path)
