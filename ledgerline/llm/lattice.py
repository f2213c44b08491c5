"""Near-duplicate vectors by lattice hashing.

In each of several tables a random projection takes a vector to a few groups of eight numbers,
and each group is decoded to the nearest point of the E8 lattice, the densest packing in eight
dimensions. The points name the vector's cell. Close vectors mostly share a cell or lie in
neighbouring ones, so each vector also visits the nearest neighbouring cells. The more vectors there
are, the smaller the cells and the more tables: a vector then meets few unrelated ones however many
there are, and close ones as surely as before. The cosine of vectors that meet is checked exactly. Equal vectors go through this as one that counts for all of
them, so work grows with the number of different vectors.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import add_columns
from ledgerline.llm.vectors import matrix, usable
from ledgerline.operators.components import linked_components
from ledgerline.sources.tables import shared_dir

GROUPS, VISITS = 2, 8
#: The share of pairs right at the least cosine that must meet in some table, and the most tables for it.
RECALL, MOST_TABLES = 0.975, 48
#: Vectors of one cell that a task compares at once; larger cells are dealt out in blocks.
BLOCK = 2000


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b
             for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) == 1]
    return np.array(pairs + halves)


NEIGHBOURS = _shortest()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    points = np.rint(x)
    errors, rows = x - points, np.flatnonzero(points.sum(1) % 2)
    worst = np.abs(errors[rows]).argmax(1)
    points[rows, worst] += np.where(errors[rows, worst] >= 0, 1, -1)
    return points


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(nearer[:, None], whole, half)


def cells(units: np.ndarray, table: int, scale: float) -> np.ndarray:
    """Each unit vector's own cell in a table, then the nearest neighbouring ones, as numbers.

    The greater the scale, the smaller the cells.
    """
    count, size = units.shape
    random = np.random.default_rng([table, size])
    directions = random.normal(size=(size, 8 * GROUPS)) * scale / np.sqrt(8 * GROUPS)
    x = (units @ directions).reshape(count, GROUPS, 8)
    points = np.stack([nearest_point(x[:, g]) for g in range(GROUPS)], 1)
    nearness = np.concatenate([(x[:, g] - points[:, g]) @ NEIGHBOURS.T for g in range(GROUPS)], 1)
    visited = np.argsort(-nearness, 1, kind="stable")[:, :VISITS]
    mixing = np.random.default_rng(size + 1).integers(1, 2**62, (GROUPS, 8), np.int64) | 1

    def number(at: np.ndarray) -> np.ndarray:
        return ((2 * at).astype(np.int64) * mixing).sum((1, 2))

    found = [number(points)]
    for step in visited.T:
        moved = points.copy()
        moved[np.arange(count), step // len(NEIGHBOURS)] += NEIGHBOURS[step % len(NEIGHBOURS)]
        found.append(number(moved))
    return np.stack(found, 1)


def choose_tables(count: int, least: float) -> tuple[int, float]:
    """How many tables, and of which scale, link ``count`` vectors of this cosine or more.

    A step of 0.4 in scale makes chance meetings in a table about ten times rarer. A step of 0.6 for ten
    times the vectors also makes up for the further tables, which are added until enough of 2,000 random
    pairs at the least cosine meet. Where too many would be needed, cells get larger.
    """
    random = np.random.default_rng(0)
    one, other = random.normal(size=(2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other *= np.sqrt(max(0.0, 1 - least**2)) / np.linalg.norm(other, axis=1, keepdims=True)
    other += least * one
    scale = 2 + 0.6 * np.log10(max(count, 2000) / 2000)
    while True:
        met = np.zeros(len(one), bool)
        for table in range(MOST_TABLES):
            a, b = cells(one, table, scale), cells(other, table, scale)
            met |= (a[:, :1] == b).any(1) | (b[:, :1] == a).any(1)
            if met.mean() >= RECALL:
                return table + 1, scale
        scale *= 0.9


def _meet_earlier(a: np.ndarray, b: np.ndarray, table: int) -> np.ndarray:
    """Which pairs of rows (their cells in all tables) meet in a table before this one."""
    met = np.zeros(len(a), bool)
    for t in range(table):
        met |= (a[:, t, :1] == b[:, t]).any(1) | (b[:, t, :1] == a[:, t]).any(1)
    return met


def link_cell(cell: int, table: int, rows: np.ndarray, units: np.ndarray, codes: np.ndarray,
              copies: np.ndarray, left: np.ndarray, right: np.ndarray,
              least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links found first in this cell: how many each row has, and a root of its linked rows.

    A link to a row counts once for each of its ``copies``. ``codes`` holds each row's cells by
    table, its own first. Pairs have one row of ``left`` and
    one of ``right`` (indices). A pair belongs to the first table where it meets; if each visits
    the other's cell there, to the cell of the smaller row.
    """
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    home = codes[:, table, 0] == cell

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for start in range(0, len(left), 256):
        some = left[start:start + 256]
        i, j = np.nonzero(units[some] @ units[right].T >= least)
        i, j = some[i], right[j]
        keep = (home[i] | home[j]) & ((rows[i] < rows[j]) if left is right else (rows[i] != rows[j]))
        i, j = i[keep], j[keep]
        # One is at home here, the other visits: does the host visit the guest's cell, too?
        host, guest = np.where(home[i], i, j), np.where(home[i], j, i)
        mutual = (codes[host, table] == codes[guest, table, :1]).any(1) & ~(home[i] & home[j])
        first = ~(mutual & (rows[guest] < rows[host])) & ~_meet_earlier(codes[i], codes[j], table)
        i, j = i[first], j[first]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        for a, b in zip(i.tolist(), j.tolist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return links, rows[[find(i) for i in range(len(rows))]]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    Rows are linked if they meet in a cell and their cosine, in double precision, is ``least`` or
    more; component_id is the least vec_id that links reach, and ``kept`` tells whether it is the
    row's own. Vectors that are null, zero or not finite, and vectors of different lengths, are
    never linked. Repeated rows count as vectors of their own. Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    different = vectors.agg(F.approx_count_distinct(F.xxhash64("embedding"))).first()[0]
    tables, scale = choose_tables(different, least)

    def prepare(embeddings: list):
        results: list[tuple] = [(None, None)] * len(embeddings)
        good = [i for i, vector in enumerate(embeddings) if usable(vector)]
        for size in {len(embeddings[i]) for i in good}:
            rows = [i for i in good if len(embeddings[i]) == size]
            units = np.array([embeddings[i] for i in rows], np.float64)
            units /= np.abs(units).max(1, keepdims=True)  # so that squares stay in range
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            for i, *row in zip(rows, units, np.hstack([cells(units, t, scale) for t in range(tables)]), strict=True):
                results[i] = tuple(row)
        return results

    # Two hashes of 64 bits name a vector; its size tells it from one that also holds nulls.
    key = [F.xxhash64(F.size("embedding"), "embedding").alias("key"),
           F.xxhash64("embedding", F.size("embedding")).alias("key2")]
    different = vectors.groupBy("embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    prepared = add_columns(
        different.select("embedding", "copies", "first", *key, F.monotonically_increasing_id().alias("row")),
        "unit array<double>, cells array<long>", prepare, "embedding", drop=("embedding",),
    ).filter("unit is not null").checkpoint()
    places = prepared.select("row", F.posexplode("cells").alias("place", "cell")).select(
        "row", "cell", F.floor(F.col("place") / (VISITS + 1)).cast("int").alias("table"),
        (F.col("place") % (VISITS + 1) == 0).cast("int").alias("home"))
    met = places.groupBy("cell", "table").agg(F.count("*").alias("n"), F.sum("home").alias("homes")).filter(
        "n > 1 and homes > 0").select("cell", "table", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # A row of block k takes part in every pair of blocks that has k.
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    dealt = places.join(met, ["cell", "table"]).withColumn("block", block).select(
        "row", "cell", "table", "block",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "row", "cell", "table", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        rows, units = table["row"].to_numpy(), matrix(table["unit"])
        codes = matrix(table["cells"], np.int64).reshape(len(rows), tables, -1)
        block, low, high = table["block"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        left = np.flatnonzero(block == low)
        right = left if low == high else np.flatnonzero(block == high)
        links, roots = link_cell(table["cell"][0].as_py(), table["table"][0].as_py(), rows, units,
                                 codes, table["copies"].to_numpy(), left, right, least)
        linked = links > 0
        return pa.table({"row": rows[linked], "links": links[linked], "root": roots[linked]})

    found = dealt.join(prepared.select("row", "copies", "unit", "cells"), "row").groupBy(
        "cell", "table", "low", "high").applyInArrow(compare, "row long, links long, root long").checkpoint()
    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    linked = linked_components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    groups = prepared.select("row", "key", "key2", "copies", "first").join(counts, "row", "left").join(
        linked, F.col("row") == F.col("node"), "left").select(
        "key", "key2", "first", F.coalesce("component", "row").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least_id = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(least_id, "component").select("key", "key2", "n_links", "component_id")
    return vectors.select("vec_id", *key).join(named, ["key", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
