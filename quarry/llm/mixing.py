"""Mixing sources to target weights by balanced (cube) sampling."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import number_rows, read_table, word_count
from quarry.session import materialize

#: Units that one task balances at a time.
BLOCK = 10_000
NEAR = 1e-9


def source_targets(sizes: dict, weights: dict, most_repeats: float = 3.0) -> dict:
    """Words to take from each source.

    The total size is shared by weight. A source gives at most
    ``most_repeats`` times its own size; what it can't give is shared again by
    weight among the others until no source is above its limit.
    """
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if share * weights[s] > most_repeats * sizes[s]}
        if not full:
            return targets | {s: share * weights[s] for s in open_sources}
        targets |= {s: most_repeats * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool = False) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 while their totals stay put.

    Three open units at a time move along the direction in which neither the
    sum of probabilities nor the expected size changes, as far as one of them
    reaches 0 or 1; which end is drawn so that each keeps its probability.
    Probabilities within ``NEAR`` of 0 or 1 are settled there at once. Up to
    two units stay open. With ``land`` they are settled too: first against
    each other at a constant count, then the last one by a draw.
    """
    p, x = np.where(chance <= NEAR, 0.0, np.where(chance >= 1 - NEAR, 1.0, chance)).tolist(), size.tolist()
    draws = iter(rng.random(len(p) + 3).tolist())
    held: list[int] = []

    def move(units: list[int], direction: tuple[float, ...]) -> list[int]:
        up = min((1 - p[i]) / u if u > 0 else -p[i] / u for i, u in zip(units, direction, strict=True) if u)
        down = min(p[i] / u if u > 0 else (p[i] - 1) / u for i, u in zip(units, direction, strict=True) if u)
        step = up if next(draws) * (up + down) < down else -down
        still = []
        for i, u in zip(units, direction, strict=True):
            p[i] += step * u
            if p[i] < NEAR:
                p[i] = 0.0
            elif p[i] > 1 - NEAR:
                p[i] = 1.0
            else:
                still.append(i)
        return still

    for i in range(len(p)):
        if 0 < p[i] < 1:
            held.append(i)
        if len(held) == 3:
            a, b, c = (x[j] for j in held)
            most = max(abs(b - c), abs(c - a), abs(a - b))
            held = move(held, ((b - c) / most, (c - a) / most, (a - b) / most) if most else (1.0, -1.0, 0.0))
    if land:
        if len(held) == 2:
            held = move(held, (1.0, -1.0))
        for i in held:
            p[i] = float(next(draws) < p[i])
    return np.array(p)


def balanced_copies(units: DataFrame, block: int = BLOCK, seed: int = 1) -> DataFrame:
    """Whole copies of each unit whose totals meet the expected ones.

    ``units`` has ``row_no``, ``id``, ``stratum`` (int), ``size`` and ``rate``,
    the copies wanted on average. Every unit gets the whole part of its rate;
    one more copy is drawn by the cube method with the fractional part as
    probability. Blocks of a stratum are balanced side by side, and the two
    units that each leaves open meet again in fewer blocks, until one block per
    stratum is left to land. A hot stratum just has more blocks. Draws depend
    on the ids, so reruns agree. Returns ``row_no`` and ``copies``.
    """
    whole = F.floor(F.col("rate") + NEAR)
    rest = F.greatest(F.col("rate") - whole, F.lit(0.0))
    open_units = units.select("row_no", "id", "stratum", "size", whole.cast("int").alias("whole"), rest.alias("chance"))
    blocks = max((math.ceil(n / block) for (n,) in units.groupBy("stratum").agg(F.count("*")).select("count(1)").collect()), default=1)
    done = None
    while True:
        last = blocks == 1
        level_seed = seed * 1_000_003 + blocks

        def balance(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["order", "id", "size"], kind="stable")
            rng = np.random.default_rng([level_seed, int(key[0]), int(key[1])])
            rows["chance"] = flight(rows["chance"].to_numpy(), rows["size"].to_numpy(), rng, land=last)
            return rows[["row_no", "id", "stratum", "size", "whole", "chance"]]

        hashed = open_units.withColumn("order", F.xxhash64("id", F.lit(level_seed)))
        moved = hashed.groupBy("stratum", F.pmod("order", F.lit(blocks)).alias("block")).applyInPandas(
            balance, "row_no long, id string, stratum int, size long, whole int, chance double"
        )
        moved = materialize(moved, "balanced")
        settled = moved.where("chance in (0.0, 1.0)").select("row_no", (F.col("whole") + F.col("chance").cast("int")).alias("copies"))
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done
        open_units = moved.where("chance not in (0.0, 1.0)")
        blocks = math.ceil(2 * blocks / block)


def mix(docs: DataFrame, size: Column, source: str = "source", id_col: str = "doc_id", weights: dict | None = None) -> DataFrame:
    """Copies of each document in a mix of sources.

    ``size`` is a document's size in words. ``weights`` gives each source's
    weight; by default sources in code point order, null last, weigh 1, 2, 3,
    1, 2, 3 and so on. A null size counts as 0, and a source without words gives none. Returns every row as
    ``doc`` with ``size``, ``source_size``, ``target`` and ``copies``. The
    driver sees one row per source, as many as the recipe has weights. The
    numbers of copies are hashed on their side of the join, so the documents
    are never sorted.
    """
    numbered = number_rows(docs, id=F.col(id_col).cast("string"), source=F.col(source), size=F.coalesce(size, F.lit(0)))
    sizes = {r[0]: r[1] for r in numbered.groupBy("source").agg(F.sum("size")).collect()}
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = weights or {s: k % 3 + 1 for k, s in enumerate(order)}
    targets = source_targets(sizes, weights)
    table = [(s, k, sizes[s], float(targets[s]), targets[s] / sizes[s] if sizes[s] else 0.0) for k, s in enumerate(order)]
    recipe = docs.sparkSession.createDataFrame(table, "name string, stratum int, source_size long, target double, rate double")
    units = numbered.select("row_no", "id", "source", "size").join(recipe, F.col("source").eqNullSafe(F.col("name")))
    copies = balanced_copies(units)
    return numbered.select("doc", "row_no", "size", "source").join(copies.hint("shuffle_hash"), "row_no").join(
        recipe, F.col("source").eqNullSafe(F.col("name"))
    ).select("doc", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them, columns unchanged."""
    plan = mix(docs, word_count(F.col("text"))).where("copies > 0")
    return plan.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(docs, F.col("size")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
