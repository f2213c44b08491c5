"""Byte-pair encoding of whole texts, long ones in parallel by tree concatenation.

A long text is halved until its parts are short, and threads encode the parts side by side.
Neighbours are then joined pair by pair up the tree. Encoding text up to a cut can differ from
encoding across it, so a window around each join is encoded again and widened until its tokens
agree with those of both sides; the tokens beyond the window are kept. This gives exactly the
ids of the whole text, also where it has no white space for thousands of characters.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.batches import add_columns, tokenizer_file
from ledgerline.llm.vocabularies import ByteVocabulary, byte_vocabulary

#: Where splitting into words goes on alike whether or not the text before is known.
CUT = re.compile(r"(?<=[^\s'])(?=[^'])")
#: Bytes on each side of a join that are encoded again at first, and tokens that must agree there.
WINDOW, AGREEING = 64, 4


class Encoded(NamedTuple):
    text: bytes
    ids: np.ndarray


def _may_part(text: bytes, at: int) -> bool:
    """Whether ``text`` can be parted at this byte."""
    if at < len(text) and (text[at] & 0xC0 == 0x80 or text[at] == 0x27):
        return False
    before = text[max(0, at - 4):at].decode(errors="ignore")[-1:]
    return not before.isspace() and before != "'"


def join(vocabulary: ByteVocabulary, left: Encoded, right: Encoded) -> Encoded:
    """The encoding of both texts as one."""
    text, cut, width = left.text + right.text, len(left.text), WINDOW
    starts = np.concatenate([[0], np.cumsum(vocabulary.sizes[left.ids])])
    ends = cut + np.concatenate([[0], np.cumsum(vocabulary.sizes[right.ids])])
    while True:
        i = max(0, int(np.searchsorted(starts, cut - width, "right")) - 1)
        while i > 0 and not _may_part(text, starts[i]):
            i -= 1
        j = min(len(right.ids), int(np.searchsorted(ends, cut + width)))
        while j < len(right.ids) and not _may_part(text, ends[j]):
            j += 1
        middle = vocabulary.encode(text[starts[i]:ends[j]].decode())
        before, after = left.ids[i:][:AGREEING], right.ids[:j][-AGREEING:]
        if (i == 0 or np.array_equal(middle[:len(before)], before)) and (
                j == len(right.ids) or np.array_equal(middle[-len(after):], after)):
            return Encoded(text, np.concatenate([left.ids[:i], middle, right.ids[j:]]))
        width *= 2


def join_all(vocabulary: ByteVocabulary, parts: list[Encoded]) -> Encoded:
    while len(parts) > 1:
        pairs = [join(vocabulary, *parts[i:i + 2]) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(pairs) * 2:]
    return parts[0]


def halves(text: str, size: int) -> list[str]:
    """``text`` halved until parts have ``size`` characters or can't be cut."""
    found = CUT.search(text, len(text) // 2) if len(text) > size else None
    if not found or found.start() == len(text):
        return [text]
    return halves(text[:found.start()], size) + halves(text[found.start():], size)


@lru_cache(maxsize=1)
def _threads() -> ThreadPoolExecutor:
    return ThreadPoolExecutor(2)


def encode_text(vocabulary: ByteVocabulary, text: str, size: int = 16_384) -> np.ndarray:
    """The ids of ``text``; parts of ``size`` characters are encoded in parallel."""
    parts = halves(text, size)
    if len(parts) == 1:
        return vocabulary.encode(text)
    encoded = _threads().map(vocabulary.encode, parts)
    return join_all(vocabulary, [Encoded(p.encode(), ids) for p, ids in zip(parts, encoded, strict=True)]).ids


def encode_documents(documents: DataFrame, vocabulary: str | None = None,
                     size: int = 16_384) -> DataFrame:
    """doc_id and ids (array of int) of every document's whole text.

    The ids are those of the ``tokenizers`` JSON file ``vocabulary`` without added special
    tokens; a special token written in a text keeps its id. Texts longer than ``size`` characters
    are encoded in parts. A null or empty text has no ids. Each row gives one row, repeated rows
    too, and columns besides doc_id and text are ignored.
    """
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")

    def encode(texts: list[str | None]):
        known = byte_vocabulary(vocabulary)
        return ((encode_text(known, text or "", size),) for text in texts)

    return add_columns(documents.select("doc_id", "text"), "ids array<int>", encode, "text", drop=("text",))


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the column ``text``, decoded from ``ids``; special tokens are written out."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.json")

    def decode(rows: list[list[int] | None]):
        known = byte_vocabulary(vocabulary)
        return ((None if ids is None else known.decode(ids),) for ids in rows)

    return add_columns(encoded, "text string", decode, "ids")
