"""Nearest neighbours with a vantage-point tree for each shard of the vectors.

A tree's node splits its vectors by their distance to one of them, the vantage point. By the
triangle inequality a search can skip the side that holds nothing near enough. ``relaxation``
multiplies the gap to that side: above 1 more is skipped and some neighbours may be missed, at 1
the search is exact. All queries of a block go through a tree together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.vectors import matrix, usable
from ledgerline.sources.tables import shared_dir

#: Vectors in a shard, queries in a block and vectors in a leaf.
SHARD, QUERIES, LEAF = 8192, 1024, 128


class Leaf(NamedTuple):
    ids: np.ndarray
    points: np.ndarray


class Node(NamedTuple):
    """Vectors at most ``radius`` from ``vantage`` are inside; the vantage point is among them."""

    vantage: np.ndarray
    radius: float
    inside: Node | Leaf
    outside: Node | Leaf


def build_tree(ids: np.ndarray, points: np.ndarray) -> Node | Leaf:
    if len(ids) <= LEAF:
        return Leaf(ids, points)
    away = np.sqrt(((points - points[len(ids) // 2]) ** 2).sum(1))
    radius = float(np.median(away))
    inside = away <= radius
    if inside.all():  # half of the vectors or more are equally far: no radius parts them evenly
        radius = float(away[away < radius].max(initial=-1.0))
        inside = away <= radius
        if not inside.any():  # all of them are copies of one vector
            return Leaf(ids, points)
    return Node(points[len(ids) // 2], radius, build_tree(ids[inside], points[inside]),
                build_tree(ids[~inside], points[~inside]))


class Search:
    """The ``count`` nearest vectors of each query so far, nearest first, ties by id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, count: int, relaxation: float):
        self.ids, self.queries, self.relaxation = ids, queries, relaxation
        self.far = np.full((len(queries), count), np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)

    def visit(self, tree: Node | Leaf, at: np.ndarray) -> None:
        """Search ``tree`` for the queries ``at`` (indices)."""
        if not len(at):
            return
        if isinstance(tree, Leaf):
            self._compare(tree, at)
            return
        gap = np.sqrt(((self.queries[at] - tree.vantage) ** 2).sum(1)) - tree.radius
        inner = gap <= 0
        self.visit(tree.inside, at[inner])
        self.visit(tree.outside, at[~inner])
        # The slack keeps vectors whose distance only rounding puts beyond the gap.
        needed = np.abs(gap) * self.relaxation <= self.far[at, -1] * (1 + 1e-9) + 1e-12
        self.visit(tree.outside, at[inner & needed])
        self.visit(tree.inside, at[~inner & needed])

    def _compare(self, leaf: Leaf, at: np.ndarray) -> None:
        count = self.far.shape[1]
        for start in range(0, len(leaf.ids), LEAF):
            ids, points = leaf.ids[start:start + LEAF], leaf.points[start:start + LEAF]
            for some in np.array_split(at, -(-len(at) // 256)):
                away = np.sqrt(((self.queries[some, None] - points) ** 2).sum(2))
                away[self.ids[some, None] == ids] = np.inf
                better = (away <= self.far[some, -1:]).any(1)
                some, away = some[better], away[better]
                far = np.hstack([self.far[some], away])
                found = np.hstack([self.found[some], np.broadcast_to(ids, away.shape)])
                order = np.lexsort([found, far])[:, :count]
                self.far[some] = np.take_along_axis(far, order, 1)
                self.found[some] = np.take_along_axis(found, order, 1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 10,
                    relaxation: float = 1.25) -> DataFrame:
    """query_id, rank, vec_id and score: the ``count`` nearest of ``vectors`` to each of ``queries``.

    Both have (vec_id, embedding). The score is the Euclidean distance in double precision, and
    ties go to the smaller vec_id. A vector with a query's own vec_id isn't among its neighbours.
    Rows whose vec_id or vector is null, or whose vector is zero, not finite or of another length
    than most take no part, and repeated rows count once. With fewer than ``count`` candidates all
    are returned. Other columns are ignored.
    """
    spark = vectors.sparkSession
    shared_dir(spark)

    @F.udf("boolean", useArrow=True)
    def has_direction(vector: list) -> bool:
        return usable(vector)

    def rows(frame: DataFrame) -> DataFrame:
        known = frame.select("vec_id", F.col("embedding").cast("array<double>").alias("point"))
        return known.filter(F.col("vec_id").isNotNull() & has_direction("point")).distinct()

    vectors = rows(vectors).withColumn("size", F.size("point")).checkpoint()
    queries = rows(queries).withColumn("size", F.size("point")).checkpoint()
    shards = -(-vectors.count() // SHARD) or 1
    blocks = -(-queries.count() // QUERIES) or 1

    def plant(table: pa.Table) -> pa.Table:
        tree = build_tree(table["vec_id"].to_numpy(), matrix(table["point"]))
        return pa.table({"size": table["size"][:1], "shard": table["shard"][:1],
                         "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        ids, points = table["vec_id"].to_numpy(), matrix(table["point"])
        return pa.table({"size": table["size"][:1], "queries": pa.array([pickle.dumps((ids, points))], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, packed in zip(batch["tree"], batch["queries"], strict=True):
                ids, points = pickle.loads(packed.as_py())
                state = Search(ids, points, count, relaxation)
                state.visit(pickle.loads(tree.as_py()), np.arange(len(ids)))
                query, place = np.nonzero(np.isfinite(state.far))
                yield pa.RecordBatch.from_pydict({
                    "query_id": ids[query], "vec_id": state.found[query, place], "score": state.far[query, place]})

    trees = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy(
        "size", "shard").applyInArrow(plant, "size int, shard long, tree binary")
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy(
        "size", "block").applyInArrow(gather, "size int, queries binary")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    found = asked.join(trees, ["size", "shard"]).select("tree", "queries").mapInArrow(
        search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")
