"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in a usual form. A character-level tagger, trained on what they
find in the same documents and on other ways to write it, adds what they miss, such as a phone
number without country code or a card number with a wrong digit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import add_columns
from ledgerline.llm.spans import Span, outside, printed, sha256
from ledgerline.llm.tagging import Tagger, encode

KINDS = ("email", "ip", "card", "phone")

#: The part of an address from its @ on; the name before it is found backwards from there.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME_END = re.compile(r"[A-Za-z0-9._%+-]*")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Characters without which there is no data of these kinds, and how far around them to look.
SIGNS, MARGIN = re.compile(r"[0-9@]"), 20
#: Digits that a span of the tagger needs, so that years and versions aren't taken for data.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}
#: Characters of a window, and how far apart windows start.
WINDOW, STRIDE = 64, 32
#: Characters after which a longer region is parted for training, at the next place outside of a span.
LONG_REGION = 400


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def patterned(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns by kind and start, and those that failed a check of their digits."""
    good, failed, end = [], [], 0
    for m in DOMAIN.finditer(text):
        before = NAME_END.match(text[end:m.start()][::-1]).end() if m.start() - end < 256 else next(
            (i for i in range(m.start() - end) if not NAME_END.fullmatch(text[m.start() - 1 - i])), m.start() - end)
        if before:
            good.append(Span("email", m.start() - before, m.end()))
            end = m.end()
    for m in IP.finditer(text):
        small = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))
        (good if small else failed).append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _digits(m[0])
            right = 16 <= len(digits) <= 19 and passes_luhn(digits)
            (good if right else failed).append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        (good if 8 <= len(_digits(m[0])) <= 15 else failed).append(Span("phone", *m.span()))
    return good, failed


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around digits and @, far enough apart to be read on their own."""
    found: list[tuple[int, int]] = []
    for m in SIGNS.finditer(text):
        if found and m.start() - MARGIN <= found[-1][1]:
            found[-1] = (found[-1][0], min(len(text), m.end() + MARGIN))
        else:
            found.append((max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)))
    return found


def _windows(codes: np.ndarray) -> np.ndarray:
    """Overlapping windows over a region's codes, padded at the end."""
    count = 1 + max(0, -(-(len(codes) - WINDOW) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
    padded[:len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def _tags(length: int, start: int, spans: Iterable[Span]) -> np.ndarray:
    """0 outside of spans; each kind has a tag for the first character and one for the others."""
    tags = np.zeros(length, np.int64)
    for kind, a, b in spans:
        a, b, tag = max(a - start, 0), min(b - start, length), 1 + 2 * KINDS.index(kind)
        if a < b:
            tags[a], tags[a + 1:b] = tag, tag + 1
    return tags


def tag_texts(model: Tagger, texts: list[str]) -> list[list[Span]]:
    """The tagger's spans in each text.

    Windows overlap. A character's scores are averaged over its windows, most weight on those
    where it is far from the edge; then one best path is found through each whole region.
    """
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in regions(text)]
    spans: list[list[Span]] = [[] for _ in texts]
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(float)
    for first in range(0, len(places), 64):
        some = places[first:first + 64]
        cut = [_windows(encode(texts[i][a:b])) for i, a, b in some]
        every = np.concatenate(cut)
        scores = np.concatenate([model.emissions(every[k:k + 512]) for k in range(0, len(every), 512)])
        done = 0
        for (i, a, b), windows in zip(some, cut, strict=True):
            total = np.zeros(((len(windows) - 1) * STRIDE + WINDOW, model.tags))
            weights = np.zeros((len(total), 1))
            for k in range(len(windows)):
                total[k * STRIDE:k * STRIDE + WINDOW] += weight * scores[done + k]
                weights[k * STRIDE:k * STRIDE + WINDOW] += weight
            done += len(windows)
            path = model.best_path((total / weights)[:b - a])
            for at, tag in enumerate(path):
                kind = KINDS[(tag - 1) // 2] if tag else ""
                if tag and tag % 2 == 0 and spans[i] and spans[i][-1].end == a + at and spans[i][-1].kind == kind:
                    spans[i][-1] = spans[i][-1]._replace(end=a + at + 1)
                elif tag % 2:
                    spans[i].append(Span(kind, a + at, a + at + 1))
    return spans


def _rewritten(kind: str, text: str, random: np.random.Generator) -> str:
    """The same kind of data with other digits and, for numbers, other signs between them."""
    digits = [str(d) for d in random.integers(0, 10, sum(c.isdigit() for c in text))]
    if kind == "card" and len(digits) >= 12:
        sign = ["", " ", "-"][random.integers(3)]
        return sign.join("".join(digits[i:i + 4]) for i in range(0, len(digits), 4))
    if kind == "phone" and len(digits) >= 10:
        country, area, a, b = "".join(digits[:-10]), "".join(digits[-10:-7]), "".join(digits[-7:-4]), "".join(digits[-4:])
        sign = [" ", "-", "."][random.integers(3)]
        return [f"+{country or 1} ", "", ""][random.integers(3)] + [f"({area}) ", area + sign][random.integers(2)] + a + sign + b
    left = iter(digits)
    return "".join(next(left) if c.isdigit() and c.isascii() else c for c in text)


def _parted(places: list[tuple[int, int]], spans: list[Span]) -> list[tuple[int, int]]:
    """``places`` with long ones cut in parts, none of them inside of a span."""
    spans, parts, k, reach = sorted(spans, key=lambda s: s.start), [], 0, 0
    for a, b in places:
        while b - a > LONG_REGION:
            cut = a + LONG_REGION
            while k < len(spans) and spans[k].start < max(cut, reach):
                reach, k = max(reach, spans[k].end), k + 1
            cut = min(max(cut, reach), b)
            parts.append((a, cut))
            a = cut
        if a < b:
            parts.append((a, b))
    return parts


def _touched(places: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """Which places overlap a span: more spans start before their end than end before their start."""
    a, b = np.array(places, np.int64).reshape(-1, 2).T
    starts, ends = np.sort([s.start for s in spans]), np.sort([s.end for s in spans])
    return np.searchsorted(starts, b, "left") > np.searchsorted(ends, a, "right")


def training_windows(text: str, random: np.random.Generator, most: int = 8,
                     labelled: bool | None = None) -> list[tuple[str, list[Span]]]:
    """Up to ``most`` random regions of a text with their spans, each also with data written anew.

    Regions with a number that failed its check are left out, as it may be mistyped. If
    ``labelled`` is given, only regions with or only those without spans are drawn.
    """
    good, failed = patterned(text)
    if labelled and not good:
        return []
    places = _parted(regions(text), good + failed)
    wanted = ~_touched(places, failed)
    if labelled is not None:
        wanted &= _touched(places, good) == labelled
    places = [places[k] for k in np.flatnonzero(wanted)]
    found = []
    for k in random.permutation(len(places))[:most]:
        a, b = places[k]
        inside = sorted((s for s in good if a <= s.start and s.end <= b), key=lambda s: s.start)
        inside = [s for n, s in enumerate(inside) if n == 0 or inside[n - 1].end <= s.start]
        found.append((text[a:b], [Span(s.kind, s.start - a, s.end - a) for s in inside]))
        if not inside:
            continue
        parts, spans, at, size = [], [], a, 0
        for s in inside:
            new = _rewritten(s.kind, text[s.start:s.end], random)
            parts += [text[at:s.start], new]
            size += s.start - at
            spans.append(Span(s.kind, size, size + len(new)))
            size, at = size + len(new), s.end
        found.append(("".join([*parts, text[at:b]]), spans))
    return found


def fit_tagger(examples: list[tuple[str, list[Span]]]) -> Tagger | None:
    """A tagger trained on texts with labelled spans; None if there are no spans."""
    if not any(spans for _, spans in examples):
        return None
    codes, tags = [], []
    for text, spans in examples:
        codes.append(_windows(encode(text)))
        padded = np.zeros((len(codes[-1]) - 1) * STRIDE + WINDOW, np.int64)
        padded[:len(text)] = _tags(len(text), 0, spans)
        tags.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
    model = Tagger(1 + 2 * len(KINDS))
    model.fit(np.concatenate(codes), np.concatenate(tags))
    return model


def fit_private_data(documents: DataFrame, windows: int = 3000) -> Tagger | None:
    """A tagger trained on the patterns' spans in the documents; None if these have no such span.

    Regions with and without spans are drawn separately from all documents, about ``windows`` / 2 of
    each at most, so that spans that are rare among other numbers are learned as well. Only these
    regions reach the driver.
    """
    texts = documents.select("text").filter(F.col("text").rlike(SIGNS.pattern))

    def draw(labelled: bool) -> DataFrame:
        def regions_of(texts: list[str]):
            random = np.random.default_rng(len(texts))
            for text in texts:
                found = training_windows(text, random, labelled=labelled)
                yield ([{"text": t, "spans": [s._asdict() for s in spans]} for t, spans in found],)

        drawn = add_columns(
            texts, "examples array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>",
            regions_of, "text", drop=("text",)).select(F.explode("examples").alias("e"))
        if labelled:  # an address can begin outside of its region
            drawn = drawn.filter("size(e.spans) > 0")
        return drawn.filter("length(e.text) < 1000").orderBy(F.xxhash64("e.text")).limit(windows // 2)

    rows = draw(True).union(draw(False)).collect()
    return fit_tagger([(r.e.text, [Span(*s) for s in r.e.spans]) for r in rows])


def private_spans(texts: list[str | None], model: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans and those the tagger adds, which overlap none of them."""
    plain = [text or "" for text in texts]
    tagged = tag_texts(model, plain) if model else [[] for _ in plain]
    results = []
    for text, learned in zip(plain, tagged, strict=True):
        good = patterned(text)[0]
        is_free = outside(good)
        added = [s for s in learned if len(_digits(text[s.start:s.end])) >= LEAST_DIGITS[s.kind]
                 and (s.kind != "email" or "@" in text[s.start:s.end])
                 and is_free(s.start, s.end)]
        results.append((good, added))
    return results


def find_private_data(documents: DataFrame, model: Tagger | None) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans of every document.

    The numbers and ``base_sha256`` count the patterns' spans only; ``spans`` lists all spans as
    kind:start:end by kind, then start. A null or empty text has none. Repeated rows stay, and
    columns besides doc_id and text are ignored.
    """

    def find(texts: list[str | None]):
        for good, added in private_spans(texts, model):
            kinds = [s.kind for s in good]
            every = sorted(good + added, key=lambda s: (KINDS.index(s.kind), s.start))
            yield (*map(kinds.count, KINDS), sha256(printed(good)), printed(every))

    return add_columns(
        documents.select("doc_id", "text"),
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
        find, "text", drop=("text",))


def mask_private_data(documents: DataFrame, model: Tagger | None) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, as in <email>."""

    def mask(texts: list[str | None]):
        for text, (good, added) in zip(texts, private_spans(texts, model), strict=True):
            if not good and not added:
                yield (text,)
                continue
            parts, at = [], 0
            for kind, start, end in sorted(good + added, key=lambda s: (s.start, -s.end)):
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            yield ("".join([*parts, text[at:]]),)

    return add_columns(documents, "text string", mask, "text").select(documents.columns)
