"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints at most ``distance`` bits apart are found by deletion variants. The 64 bits are cut
into so few segments that one of them differs by one bit at most, for example two segments for
three bits. Each segment is indexed once per bit with that bit left out, so such a pair shares a
variant and meets in an equality join, where its whole distance is checked.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import add_columns
from ledgerline.operators.components import linked_components
from ledgerline.sources.tables import shared_dir


def text_fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's shingles of ``words`` words, as a signed 64-bit number.

    A-Z count as a-z, ASCII white space parts words, and repeated shingles count each time. A
    text with fewer words is one shingle; a text without words, or null, has fingerprint 0.
    A bit is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42).
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    spaced = b" ".join(parts)
    if len(parts) <= words:
        hashes = [xxhash.xxh64_intdigest(spaced, 42)]
    else:
        after = np.cumsum([len(part) + 1 for part in parts])
        starts, ends = [0, *after[:-words].tolist()], (after[words - 1:] - 1).tolist()
        hashes = [xxhash.xxh64_intdigest(spaced[a:b], 42)
                  for a, b in zip(starts, ends, strict=True)]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        block = np.array(hashes[start:start + 65536], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(documents: DataFrame, name: str, words: int = 3) -> DataFrame:
    """``documents`` with the fingerprint of the column ``text`` as the column ``name``."""
    return add_columns(documents, f"`{name}` long", lambda texts: ((text_fingerprint(t, words),) for t in texts), "text")


def close_pairs(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``fingerprint`` values at most ``distance`` bits apart."""
    segments = distance // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]

    def mask(low: int, high: int) -> int:
        return ((1 << high) - (1 << low) + (1 << 63)) % (1 << 64) - (1 << 63)

    # A variant's key is the segment with one bit left out, hashed with that bit's place.
    variants = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*(
            F.struct(
                F.lit(bit).alias("bit"),
                F.col("fingerprint").bitwiseAND(F.lit(mask(low, high) & ~mask(bit, bit + 1))).alias("rest"),
                F.lit(mask(low, high)).alias("segment"))
            for low, high in zip(cuts, cuts[1:]) for bit in range(low, high)
        ))).alias("v"),
    ).select("fingerprint", "v.*")
    a, b = variants.alias("a"), variants.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    within = differing.bitwiseAND(F.col("a.segment"))
    first = F.col("a.bit").isin(cuts[:-1])  # equal segments share every variant: take the first
    return a.join(
        b,
        (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(differing) <= distance) & ((within != 0) | first),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _groups(documents: DataFrame, words: int, distance: int) -> DataFrame:
    """doc_id, fingerprint, component_id and root, a fingerprint that names the group."""
    shared_dir(documents.sparkSession)
    marked = with_fingerprint(documents.select("doc_id", "text"), "fingerprint", words).drop("text").checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = linked_components(close_pairs(distinct, distance))
    rooted = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(least, "root").drop("first"), "fingerprint")


def near_duplicate_groups(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the least doc_id of its near duplicates.

    Documents whose fingerprints differ by ``distance`` bits or fewer are linked, and links are
    followed any number of steps. Each row of ``documents`` gives one row, repeated rows too;
    documents without words have fingerprint 0 and are linked like any other. A group whose ids
    are all null has a null component_id. Columns besides doc_id and text are ignored.
    """
    return _groups(documents, words, distance).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the least doc_id.

    If several rows hold that doc_id, one of those with the least fingerprint stays. Documents
    without doc_id are grouped by their texts like any other.
    """
    groups = _groups(documents, words, distance).checkpoint()
    kept = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")).alias("x")
    ).select(F.col("x.doc_id").alias("kept_id"), F.col("x.fingerprint").alias("kept_fingerprint"))
    shared = groups.groupBy(F.col("doc_id").alias("shared_id")).count().filter(
        "count > 1 or shared_id is null").select("shared_id").checkpoint()
    # Only the ids are kept in memory; the texts stream past them, unsorted.
    alone = kept.join(shared, kept["kept_id"] == shared["shared_id"], "left_anti").hint("shuffle_hash")
    single = documents.join(alone, documents["doc_id"] == alone["kept_id"], "left_semi")
    if shared.isEmpty():
        return single
    # An id of several rows doesn't say which one stays, so their texts are looked at again.
    name = "fingerprint"
    while name in documents.columns:
        name += "_"
    several = with_fingerprint(
        documents.join(shared, documents["doc_id"].eqNullSafe(shared["shared_id"]), "left_semi"), name, words)
    return single.unionByName(several.join(
        kept, several["doc_id"].eqNullSafe(kept["kept_id"]) & (several[name] == kept["kept_fingerprint"]), "left_semi",
    ).dropDuplicates(["doc_id", name]).drop(name))
