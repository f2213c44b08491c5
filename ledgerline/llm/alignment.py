"""Which tokens of two vocabularies stand for the same stretch of text.

The tokens of both vocabularies cut a text at many of the same places. These *shared ends* close
groups: the fewest tokens of each that spell the same bytes. Inside a group, two tokens are linked
if their bytes overlap.

A very long text is read in byte ranges by several Spark tasks. Each range gives a
:class:`Fragment`, whose groups are closed between its first and last shared end; what stands
before and after them stays open. Composing neighbours closes the groups between them, and since
the order in which neighbours are composed doesn't matter, fragments are composed in a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import ROWS, small_batches, tokenizer_file
from ledgerline.llm.vocabularies import byte_vocabulary, piece_vocabulary
from ledgerline.sources.tables import new_run_dir

#: Byte-level vocabularies start a new word wherever a letter or digit is followed by another sign.
WORD_END = regex.compile(r"(?<=[\p{L}\p{N}])(?=[^\p{L}\p{N}])")
#: Fragments composed at a time, and the most bytes that a text in Spark can have.
FAN, LONGEST = 64, 2**31
NOTHING = np.zeros(0, np.int64)

ALIGNED = "row long, doc_id long, a_tokens array<int>, b_tokens array<int>"
PIECES = "row long, doc_id long, part int, a_text string, a_start long, b_text string, b_start long"
FRAGMENTS = ("row long, doc_id long, part int, a_ids array<int>, a_ends array<long>, b_ids array<int>, "
             "b_ends array<long>, shared array<long>, exact boolean")


class Fragment(NamedTuple):
    """The tokens of both vocabularies in one stretch of a text.

    ``a_ends``, ``b_ends`` and ``shared`` count bytes from the start of the text. Tokens that end
    at or before the first shared end are the open prefix, those after the last the open suffix;
    between them all groups are closed. Without a shared end, everything is open.
    """

    a_ids: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_ends: np.ndarray
    shared: np.ndarray
    exact: bool  # whether the tokens spell the text


NO_TOKENS = Fragment(*[NOTHING] * 5, True)


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of both stretches; ``right`` follows ``left``."""
    after = left.shared[-1] if len(left.shared) else -1
    upto = right.shared[0] if len(right.shared) else LONGEST * 2
    # Only the open suffix of one and the open prefix of the other can still share ends.
    a, b = (np.concatenate([x[np.searchsorted(x, after, "right"):], y[:np.searchsorted(y, upto)]])
            for x, y in ((left.a_ends, right.a_ends), (left.b_ends, right.b_ends)))
    between = np.intersect1d(a, b, assume_unique=True)
    return Fragment(*(np.concatenate([x, y]) for x, y in zip(left[:4], right[:4])),
                    np.concatenate([left.shared, between, right.shared]), left.exact and right.exact)


class Aligner:
    """Two vocabularies: ``a`` of bytes, which reads a space before each text, and ``b`` of pieces."""

    def __init__(self, a: str, b: str):
        self.a, self.b = byte_vocabulary(a), piece_vocabulary(b)

    def fragment(self, a_text: str, a_start: int, b_text: str, b_start: int) -> Fragment:
        """The fragment of a stretch; each vocabulary has its own part of the text to read."""
        a_ids = self.a.encode_plain(a_text if a_start else " " + a_text)
        b_ids = self.b.encode(b_text if b_start else " " + b_text)
        if b_ids is None:
            return NO_TOKENS._replace(exact=False)
        a_ends = a_start + np.cumsum(self.a.sizes[a_ids])
        b_ends = b_start + np.cumsum(self.b.sizes[b_ids])
        first = min(a_start, b_start)
        marks = np.zeros(max([first, *a_ends[-1:], *b_ends[-1:]]) - first + 1, bool)
        marks[a_ends - first] = True
        return Fragment(a_ids, a_ends, b_ids, b_ends, b_ends[marks[b_ends - first]], True)

    def text(self, text: str | None) -> Fragment:
        return self.fragment(text, 0, text, 0) if text else NO_TOKENS

    def ranges(self, text: str, size: int) -> Iterator[tuple[int, str, int, str, int]]:
        """number, a_text, a_start, b_text and b_start of each range of about ``size`` characters.

        Each vocabulary's part begins at the first place, from the range's start on, where that
        vocabulary can begin afresh, so the two parts rarely begin together.
        """
        def a_cut(at: int) -> int:
            found = WORD_END.search(text, at)
            return found.start() if found else len(text)

        def b_cut(at: int) -> int:
            return next((i for i in range(at, len(text)) if self.b.may_part(text[i - 1], text[i])), len(text))

        a_from = b_from = a_bytes = b_bytes = number = 0
        for at in range(size, len(text) + size, size):
            a_to, b_to = (max(a_from, a_cut(at)), max(b_from, b_cut(at))) if at < len(text) else [len(text)] * 2
            a_text, b_text = text[a_from:a_to], text[b_from:b_to]
            yield number, a_text, a_bytes, b_text, b_bytes
            a_bytes += len(a_text.encode()) + (number == 0)
            b_bytes += len(b_text.encode()) + (number == 0)
            a_from, b_from, number = a_to, b_to, number + 1

    def linked(self, a_tokens: np.ndarray, b_tokens: np.ndarray) -> np.ndarray:
        """Every link as one number: the id in ``a`` times 2**32 plus the id in ``b``.

        Two tokens overlap in exactly one of the stretches between neighbouring ends of either.
        """
        a_ids, b_ids = np.maximum(a_tokens, ~a_tokens), np.maximum(b_tokens, ~b_tokens)
        a_ends, b_ends = np.cumsum(self.a.sizes[a_ids]), np.cumsum(self.b.sizes[b_ids])
        marks = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 0, np.int8)
        marks[a_ends] = 1
        marks[b_ends] += 2
        ends = marks[marks > 0]
        a_at, b_at = np.cumsum(ends & 1) - (ends & 1), np.cumsum(ends >> 1) - (ends >> 1)
        return a_ids[a_at].astype(np.int64) << 32 | b_ids[b_at]


@lru_cache(maxsize=1)
def aligner(a: str, b: str) -> Aligner:
    return Aligner(a, b)


def _grouped(found: Fragment) -> tuple[np.ndarray, np.ndarray]:
    """a_tokens and b_tokens of a whole text: its ids, with ``~id`` for the last of each group."""
    if not found.exact:
        return NOTHING, NOTHING
    tokens = found.a_ids.copy(), found.b_ids.copy()
    for ids, ends in zip(tokens, (found.a_ends, found.b_ends)):
        ids[np.searchsorted(ends, found.shared)] ^= -1
    return tokens


def _arrays(column: pa.Array) -> list[np.ndarray]:
    """The lists of a column without nulls as numpy arrays."""
    values, at = column.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *column.value_lengths().to_pylist()])
    return [values[i:j] for i, j in zip(at, at[1:])]


def _slices(batches: Iterator[pa.RecordBatch], names: str) -> Iterator[list[tuple]]:
    """Rows of a few columns, at most ``ROWS`` at a time; lists come as numpy arrays."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield list(zip(*(_arrays(part[n]) if pa.types.is_list(part[n].type) else part[n].to_pylist()
                             for n in names.split())))


def _lists(rows: tuple[np.ndarray, ...], kind: pa.DataType) -> pa.Array:
    """Numpy arrays as one column of lists."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([NOTHING, *rows]), kind, safe=False))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of the columns in ``schema``."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [_lists(c, kinds[t[6:-1]]) if t.startswith("array<") else pa.array(c, kinds[t]) for c, t in zip(columns, types)],
        names=list(names))


def _compose_long(texts: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """The alignment of long texts, whose ranges are read and composed by many tasks."""

    def cut(batches):
        for rows in _slices(batches, "row doc_id text"):
            for row, doc_id, text in rows:
                for piece in aligner(*files).ranges(text, size):
                    yield _batch([(row, doc_id, *piece)], PIECES)

    def read(batches):
        for rows in _slices(batches, "row doc_id part a_text a_start b_text b_start"):
            for row, doc_id, part, *texts in rows:
                yield _batch([(row, doc_id, part, *aligner(*files).fragment(*texts))], FRAGMENTS)

    def join(table: pa.Table) -> pa.Table:
        rows = [row for batch in table.sort_by("part").combine_chunks().to_batches()
                for part in _slices(iter([batch]), "row doc_id part a_ids a_ends b_ids b_ends shared exact")
                for row in part]
        whole = reduce(compose, (Fragment(*row[3:]) for row in rows))
        return pa.Table.from_batches([_batch([(*rows[0][:2], rows[0][2] // FAN, *whole)], FRAGMENTS)])

    def finish(batches):
        for rows in _slices(batches, "row doc_id a_ids a_ends b_ids b_ends shared exact"):
            yield _batch([(row, doc_id, *_grouped(Fragment(*found))) for row, doc_id, *found in rows], ALIGNED)

    fragments = texts.mapInArrow(cut, PIECES).repartition("row", "part").mapInArrow(read, FRAGMENTS)
    ranges = LONGEST // size + 1
    while ranges > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN)).applyInArrow(join, FRAGMENTS)
        ranges = -(-ranges // FAN)
    return fragments.mapInArrow(finish, ALIGNED)


def align_tokens(documents: DataFrame, a: str | None = None, b: str | None = None,
                 size: int = 65_536) -> DataFrame:
    """The tokens of every text in two vocabularies, in groups that spell the same bytes.

    ``a`` is a ``tokenizers`` JSON file of bytes, ``b`` a ``sentencepiece`` model. Returns row (a
    number of its own for each row), doc_id, and the ids a_tokens and b_tokens; the last token of
    each group stands there as ``~id``, which is negative. A text that is null or empty, or that ``b`` can't spell exactly, has
    empty lists. Repeated rows give a row each; columns besides doc_id and text are ignored.
    Texts longer than ``size`` characters are read in ranges of that size. The result is written
    to the shared folder once, because counts and texts are both taken from it.
    """
    files = a or tokenizer_file("byte_bpe_50k.json"), b or tokenizer_file("piece_bpe_32k.model")
    number = F.monotonically_increasing_id() * 2
    long = F.coalesce(F.length("text") > size, F.lit(False))
    texts = small_batches(documents).select(F.col("doc_id").cast("long"), "text")

    def align(batches):
        for rows in _slices(batches, "row doc_id text"):
            yield _batch([(row, doc_id, *_grouped(aligner(*files).text(text))) for row, doc_id, text in rows],
                         ALIGNED)

    short = texts.filter(~long).withColumn("row", number).mapInArrow(align, ALIGNED)
    longer = _compose_long(texts.filter(long).withColumn("row", number + 1), files, size)
    path = new_run_dir(documents.sparkSession, "aligned-tokens")
    short.union(longer).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def count_links(aligned: DataFrame, a: str | None = None, b: str | None = None,
                held: int = 500_000) -> DataFrame:
    """link and documents: in how many texts tokens with these two ids are linked.

    ``link`` is the id in ``a`` times 2**32 plus the id in ``b``. Each task adds up its texts'
    links, passing counts on whenever it holds about ``held``, before they are shuffled.
    """
    files = a or tokenizer_file("byte_bpe_50k.json"), b or tokenizer_file("piece_bpe_32k.model")

    def total(links: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        every, place = np.unique(np.concatenate(links), return_inverse=True)
        return every, np.bincount(place, np.concatenate(counts), len(every)).astype(np.int64)

    def count(batches):
        links, counts, waiting = [NOTHING], [NOTHING], 0
        for rows in _slices(batches, "a_tokens b_tokens"):
            for ids in rows:
                links.append(np.unique(aligner(*files).linked(*ids)))
                counts.append(np.ones(len(links[-1]), np.int64))
                waiting += len(links[-1])
            if waiting > held:
                known = total(links, counts)
                if len(known[0]) > held // 2:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, known)), ["link", "documents"])
                    known = NOTHING, NOTHING
                links, counts, waiting = [known[0]], [known[1]], 0
        yield pa.RecordBatch.from_arrays(list(map(pa.array, total(links, counts))), ["link", "documents"])

    return aligned.select("a_tokens", "b_tokens").mapInArrow(count, "link long, documents long").groupBy("link").agg(
        F.sum("documents").alias("documents"))


def score_links(aligned: DataFrame, a: str | None = None, b: str | None = None,
                most: int = 4_000_000) -> DataFrame:
    """row, n_links, n_best and count_sum of every text in ``aligned``.

    A link's count is the number of texts that have it. ``count_sum`` adds the counts of a text's
    links, and ``n_best`` says how many have the highest count that their id in ``a`` has anywhere.
    Tasks get the counts of about ``most`` links at a time. If there are more, each set of ids in
    ``a`` is looked up in a pass of its own, and the passes are added up.
    """
    spark = aligned.sparkSession
    files = a or tokenizer_file("byte_bpe_50k.json"), b or tokenizer_file("piece_bpe_32k.model")
    path = new_run_dir(spark, "token-links")
    count_links(aligned, *files).write.parquet(path)
    counts = spark.read.parquet(path)
    token = F.shiftright("link", 32)

    # One number for each id in ``a``: how many ids in ``b`` it is linked with.
    cuts, room = [0], most
    for row in sorted(counts.groupBy(token.alias("id")).count().collect()):
        if row["count"] > room:
            cuts.append(row["id"])
            room = most
        room -= row["count"]

    def look_up(low: int, high: int) -> DataFrame:
        part = counts.filter((token >= low) & (token < high)).toArrow().sort_by("link")
        links, documents = (part[name].to_numpy() for name in ("link", "documents"))
        first = np.flatnonzero(np.diff(links >> 32, prepend=-1))
        top = np.maximum.reduceat(documents, first) if len(first) else NOTHING
        best = documents == np.repeat(top, np.diff(first, append=len(links)))
        # A last entry that no link has stands for links of other passes.
        known = spark.sparkContext.broadcast((np.append(links, 2**63 - 1), np.append(documents, 0), np.append(best, False)))

        def score(batches):
            links, documents, best = known.value
            for rows in _slices(batches, "row a_tokens b_tokens"):
                each = [aligner(*files).linked(*ids) for _, *ids in rows]
                every, ends = np.concatenate([NOTHING, *each]), np.cumsum([len(x) for x in each], dtype=np.int64)
                at = np.searchsorted(links, every)
                at[links[at] != every] = len(links) - 1
                sums = (np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[ends], prepend=0) for x in (best, documents))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row for row, *_ in rows], pa.int64()), pa.array(np.diff(ends, prepend=0)), *map(pa.array, sums)],
                    ["row", "n_links", "n_best", "count_sum"])

        return aligned.select("row", "a_tokens", "b_tokens").mapInArrow(
            score, "row long, n_links long, n_best long, count_sum long")

    passes = [look_up(low, high) for low, high in zip(cuts, [*cuts[1:], 2**31])]
    if len(passes) == 1:
        return passes[0]
    return reduce(DataFrame.union, passes).groupBy("row").agg(
        F.max("n_links").alias("n_links"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def written_groups(a_tokens: np.ndarray, b_tokens: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``: the ids in each vocabulary, in order."""
    a_last, b_last = np.flatnonzero(a_tokens < 0), np.flatnonzero(b_tokens < 0)
    # In front of a token stand those of its own vocabulary and, of the other one, whole groups.
    a_at = np.arange(len(a_tokens)) + np.repeat(np.append(0, b_last[:-1] + 1), np.diff(a_last, prepend=-1))
    b_at = np.arange(len(b_tokens)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))
    ids, signs = np.empty(len(a_at) + len(b_at), np.int32), np.full(len(a_at) + len(b_at), ord(","), np.uint8)
    ids[a_at], ids[b_at] = a_tokens, b_tokens
    ids = np.maximum(ids, ~ids)
    signs[a_at[a_last]], signs[b_at[b_last]] = ord("|"), ord(";")
    digits = np.searchsorted(10 ** np.arange(1, 10), ids, "right") + 1
    ends = np.cumsum(digits + 1)
    text = np.empty(ends[-1], np.uint8)
    text[ends - 1] = signs
    place = 2  # from the end of each id and the sign after it
    while len(ids):
        text[ends - place] = ord("0") + ids % 10
        more = digits >= place
        ids, digits, ends, place = ids[more] // 10, digits[more], ends[more], place + 1
    return text[:-1].tobytes()


def digest_groups(aligned: DataFrame) -> DataFrame:
    """row, doc_id, the number of tokens and groups, and groups_sha256 of every text in ``aligned``.

    The digest is that of :func:`written_groups`; a text without tokens has '' instead.
    """
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"

    def digest(batches):
        for rows in _slices(batches, "row doc_id a_tokens b_tokens"):
            yield _batch([(row, doc_id, len(a), len(b), int((a < 0).sum()),
                           sha256(written_groups(a, b)).hexdigest() if len(a) else "")
                          for row, doc_id, a, b in rows], schema)

    return aligned.mapInArrow(digest, schema)
