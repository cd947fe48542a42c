"""Exact search for the vectors with the highest inner products.

The vectors are dealt out to shards, and each shard is a KD-tree: nodes are split
at the median of their widest dimension and know the tight box around their
vectors. The box bounds the inner product that anything inside can have with a
query. A search opens the most promising node first and stops when no bound
reaches the k-th best product so far.

Each query first searches one shard. The k-th best product found there goes with
the query to all other shards, where it prunes from the start.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.sources.storage import materialize

#: Vectors in a shard and in a leaf, and queries in a block.
SHARD_VECTORS = 8192
LEAF_VECTORS = 256
QUERY_BLOCK = 1024


class KDTree:
    """Vectors of one dimension under boxes; ``lows`` and ``highs`` hold each node's box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_VECTORS) -> None:
        order = np.arange(len(ids))
        self.nodes: list[tuple[int, int, int]] = []
        lows, highs = [], []
        todo = [(0, len(ids), -1)]
        children: dict[int, list[int]] = {}
        while todo:
            start, stop, parent = todo.pop()
            inside = vectors[order[start:stop]]
            low, high = inside.min(axis=0), inside.max(axis=0)
            node = len(self.nodes)
            self.nodes.append((start, stop, 0))
            lows.append(low)
            highs.append(high)
            children.setdefault(parent, []).append(node)
            widest = int(np.argmax(high - low))
            if stop - start > leaf and high[widest] > low[widest]:
                middle = (stop - start) // 2
                part = np.argpartition(inside[:, widest], middle)
                order[start:stop] = order[start:stop][part]
                todo += [(start, start + middle, node), (start + middle, stop, node)]
        self.children = children
        self.ids, self.vectors = ids[order], vectors[order]
        self.lows, self.highs = np.array(lows), np.array(highs)

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """For each node, the largest inner product its box allows, with room for rounding."""
        terms = np.maximum(query * self.lows, query * self.highs)
        return terms.sum(axis=1) + 1e-9 * np.abs(terms).sum(axis=1)

    def search(self, own: int | None, query: np.ndarray, k: int, at_least: float) -> list[tuple[float, int]]:
        """The best ``k`` of the vectors but ``own`` whose product is at least ``at_least``.

        Returns products and ids, best first, ties by smaller id.
        """
        bounds = self.bounds(query)
        best: list[tuple[float, int]] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= at_least:
            _, node = heapq.heappop(heap)
            if node in self.children:
                for child in self.children[node]:
                    if bounds[child] >= at_least:
                        heapq.heappush(heap, (-bounds[child], child))
                continue
            start, stop, _ = self.nodes[node]
            products = self.vectors[start:stop] @ query
            good = np.flatnonzero(products >= at_least)
            ids = self.ids[start:stop][good]
            best += [(p, i) for p, i in zip(products[good].tolist(), ids.tolist()) if i != own]
            best = heapq.nsmallest(k, best, key=lambda x: (-x[0], x[1]))
            if len(best) == k:
                at_least = max(at_least, best[-1][0])
        return best


def _search_pairs(k: int) -> object:
    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, tree = None, None
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                if (row.dims, row.shard) != number:
                    ids = np.frombuffer(row.ids, dtype=np.int64)
                    number, tree = (row.dims, row.shard), KDTree(ids, np.frombuffer(row.vectors).reshape(len(ids), -1))
                queries = np.frombuffer(row.query_ids, dtype=np.int64)
                for query_id, floor, vector in zip(queries.tolist(), np.frombuffer(row.floors),
                                                   np.frombuffer(row.queries).reshape(len(queries), -1)):
                    found += [(query_id, i, p) for p, i in tree.search(query_id, vector, k, floor)]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
                {"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return search


def _packed(frame: pd.DataFrame) -> pd.DataFrame:
    vectors = np.array(frame["vector"].tolist(), dtype=np.float64)
    return pd.DataFrame({
        "dims": [vectors.shape[1]], "number": [frame["number"].iloc[0]],
        "ids": [frame["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
        "floors": [frame["floor"].to_numpy(np.float64).tobytes()]})


def _pack(rows: DataFrame, per_row: int) -> DataFrame:
    """``rows`` of id, vector and floor in groups of about ``per_row``, a row for each group."""
    groups = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"))
    numbered = rows.withColumn("dims", F.size("vector")).join(groups, "dims").withColumn(
        "number", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / per_row)).cast("int"))
    return numbered.groupBy("dims", "number").applyInPandas(
        _packed, "dims int, number int, ids binary, vectors binary, floors binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both frames have ``id_col`` and ``vector_col`` (an array of numbers). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; a query with fewer than
    ``k`` candidates gets them all. Ties go to the smaller id. A vector is never
    its own result: rows with the query's id are left out.

    Rows with a null id, a null vector, or a null or non-finite component take no
    part. Of rows that repeat an id, the one with the smallest vector counts. Only
    vectors with as many components as the query are compared. Products are exact
    for whole numbers below 2**53.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
        return (df.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & finite)
                .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
                .withColumn("floor", F.lit(-math.inf)))

    shards = materialize(_pack(usable(vectors), shard_vectors), spark, "vector-shards") \
        .select("dims", F.col("number").alias("shard"), "ids", "vectors")
    wanted = materialize(usable(queries), spark, "vector-queries")
    counts = shards.groupBy("dims").agg(F.count("*").alias("shards"))

    def searched(asked: DataFrame, others: bool) -> DataFrame:
        blocks = _pack(asked, QUERY_BLOCK).join(counts, "dims")
        home = F.pmod("number", "shards").cast("int")
        if others:
            targets = F.filter(F.sequence(F.lit(0), (F.col("shards") - 1).cast("int")), lambda s: s != home)
        else:
            targets = F.array(home)
        pairs = blocks.select("dims", F.explode(targets).alias("shard"), F.col("ids").alias("query_ids"),
                              F.col("vectors").alias("queries"), "floors")
        return pairs.join(shards, ["dims", "shard"]).mapInPandas(
            _search_pairs(k), "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = materialize(best(searched(wanted, others=False)), spark, "vector-first")
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reached"))
    asked = wanted.join(floors, "id", "left").select(
        "id", "vector", F.coalesce("reached", F.lit(-math.inf)).alias("floor"))
    found = first.drop("rank").unionByName(searched(asked, others=True))
    return best(found).select("query_id", "rank", "vec_id", "score")
