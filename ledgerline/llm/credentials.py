"""Finding secrets in text: passwords and tokens that are assigned, access keys, random strings.

Three kinds follow fixed patterns. The fourth, ``random``, is found by token efficiency: a
tokenizer's vocabulary was learned from ordinary text and code, so it needs few tokens for words
and names but about one for every character or two of a random string. Digests and identifiers
look alike in some ways but are no secrets, and are set aside first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame

from ledgerline.llm.batches import add_columns, tokenizer_file
from ledgerline.llm.spans import Span, outside, printed, sha256

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Hex digests of usual lengths (MD5, SHA-1, SHA-2), and UUIDs.
DIGEST = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}"
    r"|[0-9A-Fa-f]{128}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})")
#: Numbers, also with signs between them, as in dates and order numbers.
NUMBER = re.compile(r"[0-9_/+=-]+")
#: What names and paths look like: words or numbers, joined by capitals or by signs. Random strings can, too.
IDENTIFIER = re.compile(
    r"[_/+=-]*+(?:(?:[A-Z]?[a-z]{2,15}+|[A-Z]{2,15}+|[0-9]++)[_/+=-]*+)++")
PART = re.compile(r"[A-Za-z0-9]+")
#: GPT-2's split pattern, which the vocabulary expects.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def characters_per_token(text: str, vocabulary: str) -> float:
    """Mean number of characters in the tokens of ``text``; ``vocabulary`` is a rank file."""
    return len(text) / len(_encoding(vocabulary).encode_ordinary(text))


def _is_random(text: str, vocabulary: str, most: float) -> bool:
    """Whether a string needs many tokens and is no digest, number or name.

    In what looks like a name, the signs between words are no sign of randomness: only the tokens
    of its parts count, and parts of one token are words.
    """
    if DIGEST.fullmatch(text) or NUMBER.fullmatch(text) or characters_per_token(text, vocabulary) > most:
        return False
    if not IDENTIFIER.fullmatch(text):
        return True
    parts = PART.findall(text)
    tokens = [len(_encoding(vocabulary).encode_ordinary(part)) for part in parts]
    return max(tokens) > 1 and sum(map(len, parts)) <= most * sum(tokens)


def _random_stretches(text: str, vocabulary: str, most: float) -> Iterator[tuple[int, int]]:
    """Start and end of the longest stretches between signs that have no ordinary word in them.

    Parts of up to three characters can be in a stretch, but not at its ends.
    """
    start = end = None
    for m in PART.finditer(text):
        tokens = len(_encoding(vocabulary).encode_ordinary(m[0]))
        if tokens > 1 and len(m[0]) <= most * tokens and not m[0].isdigit():
            start, end = m.start() if start is None else start, m.end()
        elif len(m[0]) > 3 and start is not None:
            yield start, end
            start = None
    if start is not None:
        yield start, end


def find_secrets(text: str, vocabulary: str, most: float = 2.0) -> list[Span]:
    """Secrets in ``text`` by start, then kind; spans of different kinds may overlap.

    An assigned value needs 8 characters. An unbroken string of 20 or more characters is
    ``random`` if its tokens have ``most`` characters or fewer on average, unless it is a digest,
    a number, a name or part of a span of another kind. If the whole string isn't, the same holds
    for each stretch of it between signs, such as a key after a path.
    """
    found = [Span("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 8]
    found += [Span("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    is_free = outside(found)
    for m in UNBROKEN.finditer(text):
        if is_free(*m.span()) and _is_random(m[0], vocabulary, most):
            found.append(Span("random", *m.span()))
        elif not DIGEST.fullmatch(m[0]):
            for a, b in _random_stretches(m[0], vocabulary, most):
                if b - a >= 20 and is_free(m.start() + a, m.start() + b) and _is_random(m[0][a:b], vocabulary, most):
                    found.append(Span("random", m.start() + a, m.start() + b))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan_secrets(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every document's secrets: doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans.

    ``spans`` lists all spans as kind:start:end; ``base_sha256`` is the digest of that list
    without the ``random`` ones. A null or empty text has no spans. Repeated rows stay, and
    columns besides ``doc_id`` and ``text`` are ignored.
    """
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")

    def scan(texts: list[str | None]):
        for text in texts:
            spans = find_secrets(text or "", vocabulary)
            kinds = [s.kind for s in spans]
            yield (*map(kinds.count, KINDS), sha256(printed([s for s in spans if s.kind != "random"])),
                   printed(spans))

    return add_columns(
        documents.select("doc_id", "text"),
        "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string",
        scan, "text", drop=("text",))
