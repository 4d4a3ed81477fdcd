"""Exact top-k search by inner product with one ball tree per shard."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_table
from quarry.session import materialize

LEAF = 128
SHARD_ROWS = 20_000
QUERY_BLOCK = 5_000


def scaled_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, or null if the vector can't be used.

    Null vectors and those holding a null, NaN or infinite component are out.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.ListArray) -> np.ndarray:
    """Rows of an Arrow list column as floats, short rows padded with zeros.

    Doubles hold these integers and their products exactly below 2**53.
    """
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(1, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def ball_tree(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, list[tuple]]:
    """Row order and nodes (start, end, centre, radius, children) of a ball tree.

    A node is halved along the direction between its two farthest ends.
    """
    order, nodes = np.arange(len(points)), []

    def build(start: int, end: int) -> int:
        x = points[order[start:end]]
        centre = x.mean(0)
        away = ((x - centre) ** 2).sum(1)
        at = len(nodes)
        nodes.append((start, end, centre, math.sqrt(away.max()) * (1 + 1e-9) + 1e-6, None))
        if end - start > leaf and away.max() > 0:
            one = x[away.argmax()]
            other = x[((x - one) ** 2).sum(1).argmax()]
            half = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(x @ (other - one), half)]
            nodes[at] = (*nodes[at][:4], (build(start, start + half), build(start + half, end)))
        return at

    build(0, len(points))
    return order, nodes


def search(tree, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``k`` points for each query, by branch and bound.

    Nodes are opened by their greatest upper bound, centre times query plus
    radius times the query's length. A query skips every node whose bound is
    below its current k-th score, which starts at ``floor``, the k-th score
    known from other shards. Ties go to the smaller id. Missing places hold
    minus infinity.
    """
    order, nodes = tree
    points, ids = points[order], ids[order]
    best = np.full((len(queries), k), -np.inf)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)
    length = np.sqrt((queries**2).sum(1))

    def bound(node: int) -> np.ndarray:
        return queries @ nodes[node][2] + length * nodes[node][3] + 1e-3

    first = bound(0)
    heap = [(-first.max(), 0, first)]
    while heap:
        _, node, limit = heapq.heappop(heap)
        live = np.flatnonzero(limit >= np.maximum(best[:, -1], floor))
        if not len(live):
            continue
        start, end, _, _, children = nodes[node]
        if children:
            for child in children:
                limit = bound(child)
                heapq.heappush(heap, (-limit[live].max(), child, limit))
            continue
        scores = queries[live] @ points[start:end].T
        scores[own[live][:, None] == ids[start:end]] = -np.inf
        hit = (scores >= np.maximum(best[live, -1], floor[live])[:, None]).any(1)
        live, scores = live[hit], scores[hit]
        both = np.hstack([best[live], scores])
        whose = np.hstack([names[live], np.broadcast_to(ids[start:end], scores.shape)])
        top = np.lexsort((whose, -both), axis=1)[:, :k]
        best[live], names[live] = np.take_along_axis(both, top, 1), np.take_along_axis(whose, top, 1)
    return best, names


def top_k(vectors: DataFrame, is_query: Column, k: int, shard_rows: int = SHARD_ROWS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` vectors of greatest inner product with each query vector.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long); rows with a
    null in either take no part, and of rows that share an id only the one with
    the least vector does. Vectors are dealt into shards, queries into blocks. First every
    block searches one shard; its k-th scores then bound the search of all the
    others, so most of their trees are cut near the root. No vector is its own
    neighbour; with fewer than ``k`` others all are returned. Vectors of
    unequal length are compared over the components both have. Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    known = vectors.where("vector is not null and id is not null").select("id", F.struct("vector", is_query.alias("asks")).alias("row"))
    vectors = materialize(known.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    n, asking = vectors.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(asking / query_block))
    data = vectors.select(F.col("id").alias("point_id"), F.col("vector").alias("point"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    queries = vectors.where("asks").select("id", "vector", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int").alias("block"))
    out_schema = "query_id long, id long, score long"

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        ask, own = matrix(left["vector"].combine_chunks()), left["id"].to_numpy()
        points, ids = matrix(right["point"].combine_chunks()), right["point_id"].to_numpy()
        found = []
        if len(own) and len(ids):
            width = min(ask.shape[1], points.shape[1])
            ask, points = ask[:, :width], points[:, :width]
            tree, floor = ball_tree(points), left["floor"].to_numpy()
            for at in range(0, len(own), 256):
                part = slice(at, at + 256)
                best, names = search(tree, points, ids, ask[part], own[part], floor[part], k)
                row, place = np.nonzero(best > -np.inf)
                found.append((own[part][row], names[row, place], best[row, place].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.array([], np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

    def search_pairs(asked: DataFrame, shard_of_block) -> DataFrame:
        """Search each query block in the shards that ``shard_of_block`` names."""
        copies = data.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).where(shard_of_block)
        return asked.groupBy("block", "shard").cogroup(copies.groupBy("block", "shard")).applyInArrow(find, out_schema)

    home = F.col("shard") == F.col("block") % shards
    first = queries.select("id", "vector", "block", (F.col("block") % shards).alias("shard"), F.lit(float("-inf")).alias("floor"))
    near = materialize(search_pairs(first, home), "near")
    if shards > 1:
        kth = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("kth"))
        bounded = queries.join(kth, queries["id"] == kth["query_id"], "left").select(
            "id", "vector", "block", F.coalesce("kth", F.lit(float("-inf"))).alias("floor")
        )
        rest = bounded.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(~home)
        near = near.unionByName(search_pairs(rest, ~home))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), scaled_components(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.coalesce(F.col("id") % 50 == 0, F.lit(False)), k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
