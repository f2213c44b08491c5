"""Base patterns of secrets against a scan position by position, and overlaps against all pairs."""

import random
import re
import time

from ledgerline.llm.batches import tokenizer_file
from ledgerline.llm.credentials import find_secrets
from ledgerline.llm.spans import Span, outside


def test_stretches_outside_all_spans():
    draw = random.Random(7)
    for _ in range(300):
        spans = [Span("x", a := draw.randrange(40), a + draw.randrange(1, 9)) for _ in range(draw.randrange(6))]
        start = draw.randrange(45)
        end = start + draw.randrange(1, 6)
        assert outside(spans)(start, end) == all(s.end <= start or end <= s.start for s in spans)


def test_fixed_patterns_equal_a_scan_of_every_place():
    """Made-up secrets between and inside other text, some too short."""
    draw = random.Random(8)
    pieces = ["password", "API-KEY", "api_key", "token", "=", ": ", '" = "', "AKIA", "AKIAB2C3D4E5F6G7H8", "deadbeef" * 4, "0a" * 15,
              "hunter2hunter2", "short", " ", "\n", "é", "Secret", "passwd:'x/y+z=1_2'"]
    rules = {"assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 8),
             "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32)}
    seen = set()
    for _ in range(400):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        want = []
        for kind, (pattern, good) in rules.items():
            at, known = 0, re.compile(pattern)
            while at < len(text):
                m = known.match(text, at)
                if m and good(m):
                    want.append((kind, *m.span()))
                at = m.end() if m else at + 1
        got = [tuple(s) for s in find_secrets(text, tokenizer_file("byte_bpe_50k.tiktoken")) if s.kind != "random"]
        assert sorted(got) == sorted(want)
        seen |= {kind for kind, *_ in want}
    assert seen == set(rules)


def test_time_follows_the_length_of_a_text():
    line = "token = q8Zr51xKpL0vWm72TnYb and then k3J9-xQ7vB2mZ8wL5tR1pN6s\n"
    find_secrets(line, tokenizer_file("byte_bpe_50k.tiktoken"))
    times = []
    for n in (4_000, 16_000):
        started = time.process_time()
        assert len(find_secrets(line * n, tokenizer_file("byte_bpe_50k.tiktoken"))) >= n
        times.append(time.process_time() - started)
    assert times[1] < 10 * times[0]
