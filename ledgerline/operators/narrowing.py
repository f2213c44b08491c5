"""Finding the few rows of a large table that matter, without moving the others.

A join or ``distinct`` sends whole rows over the network, although mostly few of them meet a partner.
Here 64-bit hashes of the keys that matter go to every task, which splits its rows in place. A hash
may also catch rows with another key, so the rows caught are only candidates: an exact join or
aggregate over them follows. The rows left aside are certain not to have any of the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import shared_dir

#: The most hashes sent to every task, about 200 MB in memory. With more, every row is a candidate.
MOST_HASHES = 4_000_000


def key_hashes(keys: DataFrame, key: str | Column) -> DataFrame | None:
    """The hashes of ``key`` in ``keys``, stored once; None if they are too many to send."""
    return hashes_of(keys.select(F.xxhash64(key).alias("_hash")), "_hash")


def hashes_of(rows: DataFrame, column: str) -> DataFrame | None:
    """Like :func:`key_hashes`, for a ``column`` that holds the hashes already."""
    shared_dir(rows.sparkSession)
    found = rows.select(F.col(column).alias("_hash")).distinct().checkpoint()
    return found if found.count() <= MOST_HASHES else None


def split(rows: DataFrame, key: str | Column, hashes: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among the hashed ones, and all other rows."""
    if hashes is None:
        return rows, rows.filter(F.lit(False))
    found = F.broadcast(hashes)
    hit = F.xxhash64(key) == F.col("_hash")
    return rows.join(found, hit, "left_semi"), rows.join(found, hit, "left_anti")


def repeated_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Hashes of the keys that more than one row has."""
    counted = rows.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    return hashes_of(counted.filter("_rows > 1"), "_hash")


def distinct_rows(rows: DataFrame, key: str) -> DataFrame:
    """``rows.distinct()`` for a table whose keys mostly occur once: only rows that share a key move."""
    shared, single = split(rows, key, repeated_keys(rows, key))
    return single.unionByName(shared.distinct())
