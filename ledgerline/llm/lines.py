"""Removing lines that many documents repeat, such as licences, banners and footers.

Most lines occur once, and those never leave the task that reads them. Two Bloom filters, of places
seen once and of places seen twice, are built by every task and merged: a place that both sides have
seen once has been seen twice. The merged second filter then picks out suspected repeats. Only their
digests are shuffled, to be counted exactly and to find the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import add_columns
from ledgerline.sources.tables import new_run_dir

#: Parts that the filters are cut into, so that several tasks can merge them.
PARTS = 32
FILTERS = "part int, once binary, twice binary"


def line_keys(text: str | None, shortest: int) -> list[bytes | None]:
    """A digest of every line of ``text``, None for lines of fewer than ``shortest`` characters.

    ASCII white space around a line and the case of A-Z don't count.
    """
    lines = (line.strip().lower() for line in (text or "").encode().split(b"\n"))
    return [blake2b(line, digest_size=16).digest()
            if len(line) >= 4 * shortest or len(line.decode()) >= shortest else None for line in lines]


def _places(keys: list[bytes], bits: int) -> np.ndarray:
    """The place of every key in a filter of 2**bits places."""
    return np.frombuffer(b"".join(keys), "<u8")[::2] >> np.uint64(64 - bits)


def _marked(places: np.ndarray, bits: int) -> np.ndarray:
    """A filter with these distinct places set, eight in a byte."""
    found = np.zeros(2 ** (bits - 3), np.uint8)
    np.bitwise_or.at(found, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))
    return found


def _packed(part: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), *(pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True)]) for x in (once, twice))],
        ["part", "once", "twice"])


def repeated_places(documents: DataFrame, shortest: int, bits: int, held: int = 4_000_000) -> np.ndarray:
    """The filter of 2**bits places whose lines two or more documents may have."""
    size = 2 ** (bits - 3) // PARTS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters():
            seen, counts = np.unique(np.concatenate(waiting), return_counts=True)
            pair = _marked(seen, bits), _marked(seen[counts > 1], bits)
            for part in range(PARTS):
                once, twice = (x[part * size:(part + 1) * size] for x in pair)
                if once.any():
                    yield _packed(part, once, twice)

        waiting = [np.zeros(0, np.uint64)]
        for batch in batches:
            for text in batch["text"]:
                waiting.append(_places(list({*line_keys(text.as_py(), shortest)} - {None}), bits))
            if sum(map(len, waiting)) > held:
                yield from filters()
                waiting = waiting[:1]
        yield from filters()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filters of equal parts stand together, so one pair is held at a time."""
        last, once, twice = None, np.zeros(0, np.uint8), np.zeros(0, np.uint8)
        for batch in batches:
            for part, *packed in zip(*(batch[name].to_pylist() for name in ("part", "once", "twice"))):
                more, most = (np.frombuffer(pa.decompress(x, size, "zstd"), np.uint8) for x in packed)
                if part == last:
                    once, twice = once | more, twice | most | (once & more)
                else:
                    if last is not None:
                        yield _packed(last, once, twice)
                    last, once, twice = part, more, most
        if last is not None:
            yield _packed(last, once, twice)

    filters = documents.select("text").mapInArrow(fill, FILTERS)
    # First several tasks merge each part, then one; however many tasks read, none merges all.
    for shares in (64, 1):
        filters = filters.repartition("part", F.spark_partition_id() % shares).sortWithinPartitions(
            "part").mapInArrow(merge, FILTERS)
    found = np.zeros(PARTS * size, np.uint8)
    for row in filters.select("part", "twice").collect():
        found[row["part"] * size:(row["part"] + 1) * size] = np.frombuffer(pa.decompress(row["twice"], size, "zstd"), np.uint8)
    return found


def drop_repeated_lines(documents: DataFrame, documents_needed: int = 3, shortest: int = 20,
                        bits: int = 27) -> DataFrame:
    """doc_id, text without repeated lines, n_lines before and n_dropped.

    Lines of ``shortest`` or more characters, in ``documents_needed`` or more documents, stay only
    in the one with the greatest doc_id, there as often as they occur. White space around a line
    and the case of A-Z don't count. A null text is one empty line. Rows with equal doc_id count
    as one document; rows without doc_id count as none and keep their lines.

    The filters have 2**bits places whatever the input. If they fill up, more lines are counted
    exactly, which takes longer and changes nothing.
    """
    spark, run = documents.sparkSession, new_run_dir(documents.sparkSession, "repeated-lines")
    texts = documents.select("doc_id", "text")
    repeated = spark.sparkContext.broadcast(repeated_places(texts.filter("doc_id is not null"), shortest, bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                keys = list({*line_keys(text.as_py(), shortest)} - {None})
                places = _places(keys, bits)
                for at in np.flatnonzero(repeated.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1):
                    ids.append(doc_id)
                    found.append(keys[at])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "line"])

    texts.filter("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        suspect, "doc_id long, line binary").write.parquet(f"{run}/suspects")
    suspects = spark.read.parquet(f"{run}/suspects")
    suspects.groupBy("line").agg(
        F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("kept_in"),
    ).filter(F.col("documents") >= documents_needed).write.parquet(f"{run}/repeated")
    # Both results are written first, so that Spark knows their sizes: small ones are sent to the
    # other side, and otherwise the documents of a very common line are split over several tasks.
    suspects.join(spark.read.parquet(f"{run}/repeated"), "line").filter("doc_id < kept_in").groupBy("doc_id").agg(
        F.collect_set("line").alias("dropped")).write.parquet(f"{run}/dropped")

    def clean(texts: list[str | None], dropped: list[list[bytes] | None]) -> Iterator[tuple[str, int, int]]:
        for text, gone in zip(texts, map(set, (x or () for x in dropped))):
            lines = (text or "").split("\n")
            kept = [x for x, key in zip(lines, line_keys(text, shortest)) if key not in gone] if gone else lines
            yield "\n".join(kept), len(lines), len(lines) - len(kept)

    return add_columns(texts.join(spark.read.parquet(f"{run}/dropped"), "doc_id", "left"),
                       "text string, n_lines long, n_dropped long", clean, "text", "dropped", drop=("dropped",))
