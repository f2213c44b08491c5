"""Spans found in texts, and their printed form."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple


class Span(NamedTuple):
    """``text[start:end]``, in code points, is of this kind."""

    kind: str
    start: int
    end: int


def printed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def outside(spans: list[Span]) -> Callable[[int, int], bool]:
    """Tells whether a stretch of the text overlaps none of ``spans``, however many there are."""
    ordered = sorted(spans, key=lambda s: s.start)
    starts, ends = [s.start for s in ordered], list(accumulate((s.end for s in ordered), max, initial=0))
    return lambda start, end: ends[bisect_left(starts, end)] <= start
