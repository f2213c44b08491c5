"""Encoding text with the byte-pair vocabularies of ``tokenizers`` JSON files.

A file's vocabulary and merge order are loaded into ``tiktoken``, which merges pairs in the same
order several times faster than the library that the files are written for. The ids are those
that library gives with ``add_special_tokens=False``.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex
import sentencepiece
import tiktoken

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a letter: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _load(path: str, suffix: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes by id, with a space for the suffix that ends words, and the special tokens."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    letters = _byte_of_letter()

    def raw(token: str) -> bytes:
        ends = bool(suffix) and token.endswith(suffix)
        return bytes(map(letters.__getitem__, token.removesuffix(suffix) if ends else token)) + b" " * ends

    return {raw(t): i for t, i in stored["model"]["vocab"].items() if t not in special}, special


class ByteVocabulary:
    """A byte-level vocabulary: any text has ids, and ids give their text back."""

    def __init__(self, path: str):
        ranks, self.special = _load(path, "")
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens=self.special)
        every = ranks | {token.encode(): i for token, i in self.special.items()}
        self.tokens: list[bytes] = [b""] * (max(every.values()) + 1)
        for token, i in every.items():
            self.tokens[i] = token
        self.sizes = np.array([len(token) for token in self.tokens])

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self._encoding.encode(text, allowed_special="all"), np.int32)
        return np.array(self._encoding.encode_ordinary(text), np.int32)

    def encode_plain(self, text: str) -> np.ndarray:
        """The ids of ``text``, in which written special tokens are text like any other."""
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


class WordVocabulary(dict):
    """A vocabulary of lower-case words without white space; ids of words seen are kept.

    The dictionary holds the ids of the first ``most`` words as little-endian 32-bit numbers; what
    it holds changes no result.
    """

    #: A letter run, a digit, or a run of other signs; English endings stand alone.
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    #: Python parts words at these control characters too, the vocabulary doesn't.
    CONTROLS = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str, most: int = 100_000):
        super().__init__()
        ranks, self.special = _load(path, "</w>")
        self.most = most
        self._encoding = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def _ids(self, part: str) -> list[int]:
        if part.isalpha() and part.isascii():
            return self._encoding.encode_ordinary(part.lower() + " ")
        plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        return self._encoding.encode_ordinary(" ".join([*self.PARTS.findall(plain), ""]))

    def __missing__(self, word: str) -> bytes:
        if "<|" in word:
            parts = self._special.split(word)
            ids = [i for at, part in enumerate(parts) if part
                   for i in ([self.special[part]] if at % 2 else self._ids(part))]
        else:
            ids = self._ids(word)
        found = array("I", ids).tobytes()
        if len(word) <= 40 and len(self) < self.most:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        words = regex.split(r"\p{White_Space}+", text) if self.CONTROLS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


class PieceVocabulary:
    """A ``sentencepiece`` vocabulary of pieces, of which some stand for single bytes."""

    SPACE = "\u2581"

    def __init__(self, path: str):
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.tokens = [
            bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace(self.SPACE, " ").encode()
            for i, piece in enumerate(pieces)]
        self.sizes = np.array([len(token) for token in self.tokens])
        #: Neighbouring characters that some piece holds; only between these can tokens be merged.
        self._inside = {piece[i:i + 2].replace(self.SPACE, " ") for piece in pieces for i in range(len(piece) - 1)}

    def encode(self, text: str) -> np.ndarray | None:
        """The ids of ``text``, or None if they would stand for another text."""
        # The model writes a space before each text. A line break after it is a byte of its own, so
        # both can be taken away again.
        ids = self._model.encode("\n" + text, num_threads=1)[2:]
        exact = b"".join(map(self.tokens.__getitem__, ids)) == text.encode()
        return np.array(ids, np.int32) if exact else None

    def may_part(self, before: str, after: str) -> bool:
        """Whether text between these two characters can be parted without changing its tokens."""
        return before + after not in self._inside


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


@lru_cache(maxsize=2)
def word_vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)
