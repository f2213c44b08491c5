"""Texts with their middle moved to the end, to train models that fill in what is missing.

A text is cut at two places between tokens, which are runs of letters or single other signs. The
places are looked up in a compressed set of all token ends: each stretch of 65,536 characters has
a container of whichever kind is smallest, and running totals say which container holds the n-th end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.batches import add_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Characters that one container covers.
STRETCH = 65_536


class Container(Protocol):
    def select(self, n: int) -> int:
        """The n-th smallest offset, from 0."""


class Listed(NamedTuple):
    """Few offsets, each written out."""

    offsets: np.ndarray

    def select(self, n: int) -> int:
        return int(self.offsets[n])


class Bitmap(NamedTuple):
    """Many offsets: one bit for each possible one, and the bits set before each byte."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, n: int) -> int:
        byte = int(np.searchsorted(self.before, n, "right")) - 1
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[n - self.before[byte]])


class Runs(NamedTuple):
    """Offsets that mostly follow each other: where each run begins, and how many came before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.starts[run] + n - self.before[run])


def container(offsets: np.ndarray) -> Container:
    """The smallest container for sorted offsets below ``STRETCH``; a number takes two bytes."""
    new_runs = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
    if 2 * len(new_runs) <= min(len(offsets), STRETCH // 16):
        return Runs(offsets[new_runs].astype(np.uint16), new_runs.astype(np.uint16))
    if len(offsets) <= STRETCH // 16:
        return Listed(offsets.astype(np.uint16))
    bits = np.zeros(STRETCH, bool)
    bits[offsets] = True
    packed = np.packbits(bits)
    counts = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
    return Bitmap(packed, (counts - np.bitwise_count(packed)).astype(np.uint16))


class TokenEnds:
    """The offsets where a text's tokens end, in order."""

    def __init__(self, text: str):
        self._containers: list[Container] = []
        totals = [0]
        for start in range(0, len(text), STRETCH):
            # One character more shows whether a run of letters goes on in the next stretch.
            signs = np.frombuffer(text[start:start + STRETCH + 1].encode("utf-32-le"), "<u4")
            letters = ((signs | 32) >= 97) & ((signs | 32) <= 122)
            goes_on = letters[:STRETCH] & np.append(letters[1:], False)[:STRETCH]
            ends = np.flatnonzero(~goes_on)
            self._containers.append(container(ends))
            totals.append(totals[-1] + len(ends))
        self._totals = np.array(totals)

    def __len__(self) -> int:
        return int(self._totals[-1])

    def offset(self, tokens: int) -> int:
        """The characters that the first ``tokens`` tokens have."""
        if not tokens:
            return 0
        at = int(np.searchsorted(self._totals, tokens)) - 1
        return at * STRETCH + self._containers[at].select(tokens - 1 - int(self._totals[at])) + 1


class Moved(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def move_middle(doc_id: int | None, text: str | None, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> Moved:
    """One text's arrangement, drawn from ``seed`` and its id; see :func:`move_middles`."""
    text = text or ""
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, two, form, order = (int.from_bytes(drawn[i:i + 4]) for i in range(0, 16, 4))
    ends = TokenEnds(text)
    n = len(ends)
    if not text or form % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Moved(n, "plain", None, None, text)
    low, high = map(ends.offset, sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < suffix_first:
        return Moved(n, "spm", low, high - low, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
    return Moved(n, "psm", low, high - low, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")


def restore_text(form: str, output: str) -> str:
    """The text that ``output`` was made from. Only marks can look like marks, so their first places are right."""
    if form == "plain":
        return output
    second = SUFFIX if form == "psm" else PREFIX
    first, _, rest = output[len(PREFIX):].partition(second)
    other, _, middle = rest.partition(MIDDLE)
    return first + middle + other if form == "psm" else other + middle + first


def move_middles(documents: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """doc_id, n (tokens), form, prefix_chars, middle_chars and output of every whole text.

    Two places between tokens cut a text into prefix, middle and suffix, each marked in ``output``:
    the middle comes last, after prefix and suffix ('psm') or, for ``suffix_first`` percent of
    texts, suffix and prefix ('spm'). ``plain`` percent stay as they are, as do empty texts and
    those that hold a mark; their two lengths are null. A null text is empty. Places and form
    depend on ``seed`` and doc_id alone; rows without doc_id share one draw. Repeated rows give a
    row each; columns besides doc_id and text are ignored.
    """
    def move(ids: list[int | None], texts: list[str | None]) -> Iterator[Moved]:
        return (move_middle(doc_id, text, seed, plain, suffix_first) for doc_id, text in zip(ids, texts))

    return add_columns(documents.select("doc_id", "text"), "n long, form string, prefix_chars long, middle_chars long, output string",
                       move, "doc_id", "text", drop=("text",))


def restore_texts(moved: DataFrame) -> DataFrame:
    """``moved`` with the column ``text``, put back in order from ``form`` and ``output``."""
    return add_columns(moved, "text string",
                       lambda forms, outputs: ((restore_text(*row),) for row in zip(forms, outputs)), "form", "output")
