"""Fill-in-the-middle arrangement, compared with cutting texts by a regular expression."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from ledgerline.llm.middles import STRETCH, Bitmap, Listed, Runs, TokenEnds, container, move_middle, move_middles, restore_text, restore_texts

SCHEMA = "doc_id long, text string, form string"


def plain(doc_id, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    drawn = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("offsets, kind", [
    (range(0, STRETCH, 100), Listed), (range(0, STRETCH, 3), Bitmap), (range(5, 60_000), Runs), ([0], Listed), (range(STRETCH), Runs),
])
def test_every_container_finds_its_offsets(offsets, kind):
    found = container(np.array(offsets))
    assert isinstance(found, kind)
    every = range(0, len(offsets), 97)
    assert [found.select(n) for n in every] == [offsets[n] for n in every]


@pytest.mark.parametrize("letters", ["ab", "ab \n", "a漢🦊1", "<PSM> a", "漢"])
def test_ends_and_output_equal_a_plain_cut(letters):
    draw = random.Random(len(letters))
    for size in [1, 2, 5, 300, STRETCH - 1, STRETCH, STRETCH + 1, 3 * STRETCH + 7]:
        text = "".join(draw.choices(letters, k=size))
        ends = [m.end() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text, re.S)]
        known = TokenEnds(text)
        assert len(known) == len(ends)
        at = {0, len(ends) - 1, *range(0, len(ends), len(ends) // 50 + 1)}
        assert [known.offset(n + 1) for n in at] == [ends[n] for n in at]
        for doc_id in range(20 if size < 1000 else 3):
            moved = move_middle(doc_id, text)
            assert moved == plain(doc_id, text)
            assert restore_text(moved.form, moved.output) == text


def test_a_table_is_moved_and_restored(spark):
    texts = ["", None, "a <S> mark", "One two, three!", "One two, three!", "<<<S>M><P", "x" * 200_000] * 5
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, "One two, three!", "clash"), (None, "no id", None)]
    moved = restore_texts(move_middles(spark.createDataFrame(rows, SCHEMA)))
    got = sorted(map(tuple, moved.filter("doc_id is not null").collect()))
    assert got == sorted((i, *plain(i, text or ""), text or "") for i, text, _ in rows if i is not None)
    assert moved.filter("doc_id is null").first().text == "no id"
    assert restore_texts(move_middles(spark.createDataFrame([], SCHEMA))).count() == 0
