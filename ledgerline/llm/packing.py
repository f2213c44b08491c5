"""Packing documents into sequences of a fixed number of tokens, with little room left.

Only the number of pieces of each length matters for the plan, and there are at most as many
lengths as a sequence has tokens, so the plan is made on the driver from one small histogram.
Exact complements come first: the longest length left is combined with one, two or three lengths
that fill its gap exactly, as often as the counts allow. What has no complement is packed by best
fit. Pieces then find their places in parallel from their number among pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import ROWS, add_columns, tokenizer_file
from ledgerline.llm.vocabularies import word_vocabulary
from ledgerline.sources.tables import shared_dir

#: Id that ends every document.
END = 0


class Pattern(NamedTuple):
    """``times`` sequences that each hold pieces of these lengths, in this order."""

    times: int
    lengths: tuple[int, ...]


def _complement(left: np.ndarray, gap: int, most: int) -> tuple[int, ...]:
    """Up to ``most`` (1 to 3) available lengths that sum to ``gap``, as few as can be; () if none."""
    if left[gap]:
        return (gap,)
    if most == 1:
        return ()
    have = left[:gap] > 0
    pairs = np.flatnonzero(have[1:] & have[:0:-1]) + 1  # a with a and gap - a available
    for a in pairs[::-1]:
        if 2 * a != gap or left[a] > 1:
            return (int(a), gap - int(a))
    if most == 2:
        return ()
    # The sums that two lengths can have, for the rest of each possible third length.
    size = 1 << (2 * gap).bit_length()
    sums = np.fft.irfft(np.fft.rfft(have, size) ** 2, size)[:gap + 1] > 0.5
    for a in np.flatnonzero(have[1:] & sums[gap - 1:0:-1])[::-1] + 1:
        rest = gap - int(a)
        for b in range(min(int(a), rest - 1), (rest - 1) // 2, -1):
            found = (int(a), b, rest - b)
            if left[b] and left[rest - b] and all(left[x] >= n for x, n in Counter(found).items()):
                return found
    return ()


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that use up ``counts`` (pieces by length) in few sequences.

    Filling many gaps with several short pieces can leave too few of those for the rest, so
    complements of up to one, two and three pieces are each tried, and the best plan is kept.
    """
    plans = [_plan(counts, capacity, most) for most in (1, 2, 3)]
    return min(plans, key=lambda patterns: sum(p.times for p in patterns))


def _plan(counts: dict[int, int], capacity: int, most: int) -> list[Pattern]:
    """Each pattern uses up some length, or all but one piece of it, which bounds their number."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns = []

    def take(lengths: tuple[int, ...]) -> None:
        times = min(int(left[x]) // n for x, n in Counter(lengths).items())
        for x in lengths:
            left[x] -= times
        patterns.append(Pattern(times, lengths))

    if left[capacity]:
        take((capacity,))
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1  # the piece to be completed isn't its own complement
            found = _complement(left, capacity - length, most)
            left[length] += 1
            if not found:
                break
            take((length, *found))
    while left.any():
        room, lengths = capacity, []
        while (fitting := np.flatnonzero(left[:room + 1])).size:
            length = int(fitting[-1])
            number = min(int(left[length]), room // length)
            lengths += [length] * number
            left[length] -= number
            room -= length * number
        for x in lengths:
            left[x] += 1
        take(tuple(lengths))
    return patterns


class Places:
    """Where the n-th piece of each length goes: its sequence and its offset there."""

    def __init__(self, patterns: list[Pattern]):
        # By length, for each pattern that holds it: first piece, first sequence, offsets.
        self.starts: dict[int, list[int]] = defaultdict(list)
        self.uses: dict[int, list[tuple[int, int, list[int]]]] = defaultdict(list)
        sequence, used = 0, Counter()
        for times, lengths in patterns:
            offsets, offset = defaultdict(list), 0
            for length in lengths:
                offsets[length].append(offset)
                offset += length
            for length, at in offsets.items():
                self.starts[length].append(used[length])
                self.uses[length].append((used[length], sequence, at))
                used[length] += times * len(at)
            sequence += times

    def of(self, length: int, number: int) -> tuple[int, int]:
        first, sequence, offsets = self.uses[length][bisect_right(self.starts[length], number) - 1]
        turn, slot = divmod(number - first, len(offsets))
        return sequence + turn, offsets[slot]


def tokenized_pieces(documents: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """A row for each piece of each document, with its number among equal lengths in its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, seen = word_vocabulary(vocabulary), TaskContext.get().partitionId(), Counter()
        end = END.to_bytes(4, "little")
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                rows = []
                for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = words.encode(text or "") + end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        length = len(piece) // 4
                        rows.append((doc, start // (4 * capacity), start // 4, length,
                                     zlib.crc32(piece), task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, number long")


def pack_documents(documents: DataFrame, vocabulary: str | None = None,
                   capacity: int = 2048) -> DataFrame:
    """The place of every document in sequences of at most ``capacity`` tokens.

    A document is its ids in the ``tokenizers`` JSON file ``vocabulary``, then id 0; a null or
    empty text is that one id. Only documents longer than ``capacity`` are cut. Returns a row per
    piece: doc_id, piece and start (its number and first token in the document), length,
    ids_crc32, sequence_id, and offset (its first token in the sequence). Repeated rows are
    packed each; columns besides doc_id and text are ignored.
    """
    shared_dir(documents.sparkSession)
    pieces = tokenized_pieces(
        documents, vocabulary or tokenizer_file("word_bpe_49k.json"), capacity).checkpoint()
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")).checkpoint()
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    places = Places(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = pieces.join(
        by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")),
        ["length", "task"],
    ).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number"))
    return add_columns(numbered, "sequence_id long, offset long",
                       lambda lengths, numbers: map(places.of, lengths, numbers),
                       "length", "number", drop=("number",))
